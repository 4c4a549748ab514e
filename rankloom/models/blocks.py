"""Block representation of a ranking set, which all trainers use for repeated passes over the data.

Lists are packed once into size-bounded blocks of numpy arrays, which are not shuffled again. A pass transfers
only partial sums. Per-row trainer state is cached alongside the blocks and co-partitioned with them. Blocks are
RDDs because a DataFrame loses its partitioning in a Python map, so joining the state back would need a shuffle.

A list that is too long for a block is split into segments, which are distributed across all tasks. Each segment
receives two small summaries of the rest of its list: one of the preceding rows and one of the following rows.
As a result, lists are never truncated and do not have to fit in a single task.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.models.ranking_set import RankingSet
from rankloom.models.records import (
    FAN_IN,
    Sums,
    to_feature_matrix,
    tree_sum,
    with_buffered_output,
)
from rankloom.operators.joins import Lookup
from rankloom.operators.ndcg import ideal_dcg
from rankloom.operators.ordering import with_row_number
from rankloom.schema import SUBSET, TRAIN, ListColumns
from rankloom.session import run_concurrently
from rankloom.sources.scratch import (
    checkpoint_rows,
    enable_checkpoints,
    new_scratch_path,
)

SEGMENT_ROWS_SETTING = "spark.rankloom.segmentRows"

# Minimum rows to justify a task's overhead, and the approximate maximum of one-byte feature cells per task.
_MIN_TASK_ROWS = 1_000
_MAX_TASK_CELLS = 64_000_000

# Rounds may run sequentially, so a dataset that would exceed this limit is split across more tasks instead.
_MAX_ROUNDS = 32

# The key of a block and its associated records. A block of complete lists has an empty ``list_id``.
_BLOCK_KEY_COLUMNS = ("task", "turn", "list_id", "segment")
_GET_TASK_ID = itemgetter(0)


@dataclass
class Block:
    """A batch of complete lists, or one segment of a long list. Each list's rows are contiguous and in input order.

    ``sizes``, ``held_out`` and ``ideal`` (the ideal DCG) have one entry per list. For a segment, ``offset``
    is the index of its first row in the list, and ``ideal`` is the ideal DCG of the entire list.
    """

    sizes: np.ndarray
    held_out: np.ndarray
    ideal: np.ndarray
    labels: np.ndarray
    features: np.ndarray
    offset: int = 0
    turn: int = 0
    state: dict = field(default_factory=dict)
    before: Any = None
    after: Any = None

    def only(self, lists: np.ndarray) -> "Block":
        """Filter the block to the lists selected by the boolean mask ``lists``."""
        if lists.all():
            return self
        row_mask = self.per_row(lists)
        return Block(
            self.sizes[lists],
            self.held_out[lists],
            self.ideal[lists],
            self.labels[row_mask],
            self.features[row_mask],
        )

    def per_row(self, list_values: np.ndarray) -> np.ndarray:
        """Repeat each list's value for every row in that list."""
        return np.repeat(list_values, self.sizes)

    def list_numbers(self) -> np.ndarray:
        """Return each row's list index within the block."""
        return self.per_row(np.arange(len(self.sizes)))

    def places(self) -> np.ndarray:
        """Return each row's zero-based position within its list, counting only rows in this block."""
        return np.arange(len(self.labels)) - self.per_row(
            np.cumsum(self.sizes) - self.sizes
        )

    def best_first(self, scores: np.ndarray) -> np.ndarray:
        """Return the row indices that sort each list by descending score, breaking ties by input order."""
        # Complex keys sort by list and then by score, and merge sort benefits from the lists already being in order.
        return np.argsort(self.list_numbers() - 1j * scores, kind="stable")

    def ranks(self, scores: np.ndarray) -> np.ndarray:
        """Return each row's zero-based rank within its list, as ordered by ``best_first``."""
        ranks = np.empty(len(scores), dtype=np.int64)
        ranks[self.best_first(scores)] = self.places()
        return ranks

    def dcg(self, ranks: np.ndarray, k: int) -> np.ndarray:
        """Compute the per-list DCG@k of the block's rows at the given ranks. k = 0 disables the cutoff."""
        mask = (self.labels > 0) & ((ranks < k) | (k == 0))
        discounted_gains = gains(self.labels[mask]) * discounts(ranks[mask])
        return np.bincount(self.list_numbers()[mask], discounted_gains, len(self.sizes))

    def ndcg(self, ranks: np.ndarray, k: int, empty_score: float) -> np.ndarray:
        """Compute the block's contribution to each list's NDCG. Summing over a list's segments gives its full NDCG."""
        partial_ndcg = self.dcg(ranks, k) / np.where(self.ideal > 0, self.ideal, 1.0)
        return np.where(self.ideal > 0, partial_ndcg, empty_score * self.openings())

    def openings(self) -> np.ndarray:
        """Return 1 for each list that starts in this block, else 0. The sum over all blocks is the list count."""
        return np.full(len(self.sizes), int(self.offset == 0))


def gains(labels: np.ndarray) -> np.ndarray:
    """Compute the exponential gains of relevance labels."""
    return np.exp2(labels, dtype=np.float64) - 1


def discounts(ranks: np.ndarray) -> np.ndarray:
    """Compute the logarithmic discounts of zero-based ranks."""
    return 1 / np.log2(ranks + 2.0)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class SegmentAggregator:
    """Functions to summarize a segment and to merge the summaries of an earlier and a later range of a list."""

    of: Callable[[Block], Any]
    merge: Callable[[Any, Any], Any]

    def join(self, earlier: Any, later: Any) -> Any:
        """Merge two summaries, treating None as an empty range."""
        if earlier is None or later is None:
            return later if earlier is None else earlier
        return self.merge(earlier, later)


@dataclass
class Blocks:
    """A packed ranking set. ``packed``, ``states`` and ``around`` each map a block key to a subset of its fields.

    ``turns`` is the number of rounds that each task's blocks are divided into. ``most_segments`` is an upper bound
    on the segments per list. Held-out lists can only be present if ``holds_out`` is true.
    """

    spark: SparkSession
    packed: RDD
    turns: int
    most_segments: int
    holds_out: bool
    states: RDD | None = None
    around: RDD | None = None

    def surrounded(self, aggregator: SegmentAggregator | None) -> "Blocks":
        """Attach prefix and suffix summaries to each segment. All passes over the result reuse the same shuffle."""
        if aggregator is None or self.most_segments <= 1:
            return self

        def summarize(placed: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (*key[2:], key, aggregator.of(block)) for key, block in placed if key[2]
            )

        summaries = _prefix_scan_summaries(
            self.placed().mapPartitions(summarize), self.most_segments, aggregator
        )
        return replace(
            self,
            around=summaries.partitionBy(self.packed.getNumPartitions(), _GET_TASK_ID),
        )

    def total(
        self,
        partition_fn: Callable[[Iterator[Block]], Iterable[Sums]],
        aggregator: SegmentAggregator | None = None,
    ) -> Sums | None:
        """Apply ``partition_fn`` to each task's blocks in one pass and sum the results. Return None if there are none."""
        return tree_sum(
            self.surrounded(aggregator).placed().values().mapPartitions(partition_fn)
        )

    def advance(
        self,
        step: Callable[[Block], tuple[dict, Sums]],
        aggregator: SegmentAggregator,
        checkpoint: bool,
    ) -> Sums | None:
        """Apply ``step`` to each ``cached`` block to update its ``state``, and return the total of the partial sums.

        Only the states are persisted again. If an executor is lost, its states are recomputed from the last pass
        that set ``checkpoint``.
        """
        previous_states = self.states
        keyed_blocks = self.surrounded(aggregator).placed()
        step_results = keyed_blocks.mapValues(
            lambda block: dict(zip(("state", "sums"), step(block)))
        )
        self.states = step_results.mapPartitions(
            with_buffered_output(iter), preservesPartitioning=True
        )
        self.states.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if checkpoint:
            self.states.checkpoint()
        try:
            return tree_sum(self.states.values().map(itemgetter("sums")))
        finally:
            _unpersist(previous_states)

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Cache the blocks for the duration of the context. The first pass also checkpoints them."""
        enable_checkpoints(self.spark)
        self.packed.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
        try:
            yield self
        finally:
            _unpersist(self.packed)
            _unpersist(self.states)

    def placed(self) -> RDD[tuple[tuple, Block]]:
        """Return an RDD of (block key, fully assembled block) pairs."""
        rdds = [
            rdd for rdd in (self.around, self.states, self.packed) if rdd is not None
        ]
        # A union of RDDs that share a partitioner concatenates corresponding partitions without a shuffle.
        return reduce(RDD.union, rdds).mapPartitions(
            _assemble_blocks, preservesPartitioning=True
        )


class RoundBlockStore:
    """Block storage partitioned by round, so that each round reads only its own blocks.

    The blocks are written once. When the scores change, only the segment summaries are refreshed.
    """

    def __init__(self, blocks: Blocks) -> None:
        self._blocks = blocks
        self._packed = self._stored_apart(blocks.packed) if blocks.turns > 1 else []

    def lanes(self, around: RDD | None) -> list[RDD[list[Block]]]:
        """Return one RDD per round, with blocks grouped by task and joined to the segment summaries in ``around``."""
        if self._blocks.turns == 1:
            return [
                replace(self._blocks, around=around)
                .placed()
                .mapPartitions(_iter_task_round_blocks)
            ]
        return [self._turn(round_id, around) for round_id in range(self._blocks.turns)]

    def _turn(self, turn: int, around: RDD | None) -> RDD[list[Block]]:
        def unpack(records: Iterator[tuple]) -> Iterator[tuple]:
            for key, payload in records:
                if key[1] == turn:
                    yield from (
                        [(key, payload)]
                        if isinstance(payload, dict)
                        else pickle.loads(payload)
                    )

        records = (
            self._packed[turn] if around is None else around.union(self._packed[turn])
        )
        num_cores = self._blocks.spark.sparkContext.defaultParallelism
        # One round of a partition is too little work to justify a separate task once all cores are busy.
        if around is not None and records.getNumPartitions() > num_cores:
            records = records.coalesce(num_cores)
        return records.mapPartitions(
            lambda partition: _iter_task_round_blocks(
                _assemble_blocks(unpack(partition))
            )
        )

    def _stored_apart(self, records: RDD) -> list[RDD]:
        spark = self._blocks.spark
        num_rounds = self._blocks.turns
        path = new_scratch_path(spark, "turns")
        schema = "task int, turn int, lane binary"
        pickled = records.mapPartitions(_group_by_task_round).map(
            lambda group: (*_get_task_round(group[0]), pickle.dumps(group))
        )
        spark.createDataFrame(pickled, schema).write.partitionBy("turn").parquet(path)
        stored_df = spark.read.schema(schema).parquet(path)
        return [
            self._records(stored_df.filter(F.col("turn") == round_id))
            for round_id in range(num_rounds)
        ]

    def _records(self, stored_df: DataFrame) -> RDD:
        groups = stored_df.rdd.map(lambda row: ((row.task, row.turn), row.lane))
        if self._blocks.most_segments > 1:
            # Co-partition segments with their summaries. Spark reuses this shuffle output in all later passes.
            groups = groups.partitionBy(
                self._blocks.packed.getNumPartitions(), _GET_TASK_ID
            )
        return groups


def _get_task_round(record: tuple) -> tuple[int, int]:
    (task_id, round_id, *_), _ = record
    return task_id, round_id


def _group_by_task_round(records: Iterator[tuple]) -> Iterator[list[tuple]]:
    return (list(group) for _, group in groupby(records, _get_task_round))


def _iter_task_round_blocks(
    placed: Iterator[tuple[tuple, Block]],
) -> Iterator[list[Block]]:
    return ([block for _, block in group] for group in _group_by_task_round(placed))


def _unpersist(rdd: RDD | None) -> None:
    if rdd is not None:
        rdd.unpersist()


def _assemble_blocks(
    records: Iterator[tuple[tuple, dict]],
) -> Iterator[tuple[tuple, Block]]:
    """Merge each key's fields into a block. The record containing the features must come last for its key."""
    pending_fields = defaultdict(dict)
    for key, fields in records:
        if "features" in fields:
            yield key, Block(**fields | pending_fields.pop(key, {}))
        else:
            pending_fields[key] |= {
                name: value for name, value in fields.items() if name != "sums"
            }


def _prefix_scan_summaries(
    summaries: RDD, max_segments: int, aggregator: SegmentAggregator
) -> RDD:
    """Prefix-scan (list, segment, key, summary) records into merged ``before`` and ``after`` summaries per key.

    Each group of FAN_IN consecutive segments is processed in one task. If a list has several groups, each is first
    reduced to a single summary, and the scan recurses to find the prefix and suffix of each group.
    """

    def merge_group(keyed_group: tuple) -> tuple:
        key, (_, _, group_summaries) = keyed_group
        return *key, key, reduce(aggregator.merge, group_summaries)

    def scan_group(group: tuple, group_context: dict) -> Iterator[tuple]:
        _, keys, group_summaries = group
        prefixes = accumulate(
            [group_context.get("before"), *group_summaries[:-1]], aggregator.join
        )
        suffixes = accumulate(
            [group_context.get("after"), *group_summaries[:0:-1]],
            lambda acc, x: aggregator.join(x, acc),
        )
        return zip(
            keys,
            (
                {"before": prefix, "after": suffix}
                for prefix, suffix in zip(prefixes, reversed(list(suffixes)))
            ),
        )

    keyed_summaries = summaries.map(
        lambda entry: ((entry[0], entry[1] // FAN_IN), entry[1:])
    )
    groups = keyed_summaries.groupByKey(summaries.getNumPartitions()).mapValues(
        lambda group: tuple(zip(*sorted(group)))
    )
    if max_segments <= FAN_IN:
        return groups.values().flatMap(lambda group: scan_group(group, {}))
    group_contexts = _prefix_scan_summaries(
        groups.map(merge_group), ceil(max_segments / FAN_IN), aggregator
    )
    return (
        groups.join(group_contexts, summaries.getNumPartitions())
        .values()
        .flatMap(lambda pair: scan_group(*pair))
    )


def pack_lists(
    data: RankingSet,
    cutoff: int,
    block_rows: int,
    prepare: Callable[[Block], Block] = lambda block: block,
    parallelism: int | None = None,
    segment_share: float = 1 / 8,
    encode: Callable[[np.ndarray], np.ndarray] = lambda features: features.astype(
        np.float64, copy=False
    ),
) -> Blocks:
    """Pack the labelled lists into blocks of about ``block_rows`` rows, with ideal DCGs computed at ``cutoff``.

    ``encode`` converts feature rows to a trainer-specific format before the shuffle, and ``prepare`` transforms each
    block before it is stored. Tasks are sized by the encoded bytes. Data that would fit in fewer tasks is still spread
    over ``parallelism`` tasks, by default one per core. A list is split into segments if it would fill more than
    ``segment_share`` of a block; ``SEGMENT_ROWS_SETTING`` can lower that threshold.
    """
    spark = data.rows.sparkSession
    columns = data.columns
    width = len(data.feature_names)
    segment_rows = min(
        int(block_rows * segment_share),
        int(spark.conf.get(SEGMENT_ROWS_SETTING, str(block_rows))),
    )
    is_held_out = F.col(SUBSET) != TRAIN if data.is_split() else F.lit(False)
    rows = data.labelled().select(
        columns.query, columns.order, columns.label, columns.features, is_held_out
    )
    rows = rows.toDF("query", "order", "label", "features", "held_out")
    list_sizes_df = rows.groupBy("query").count()
    row_count, max_list_size = (
        value or 0
        for value in list_sizes_df.agg(F.sum("count"), F.max("count")).first()
    )
    row_template = encode(np.zeros((1, width)))
    preferred_tasks = min(
        ceil(row_count / _MIN_TASK_ROWS),
        parallelism or spark.sparkContext.defaultParallelism,
    )
    required_tasks = row_count * max(
        row_template.nbytes / _MAX_TASK_CELLS, 1 / (block_rows * _MAX_ROUNDS)
    )
    num_tasks = max(preferred_tasks, ceil(required_tasks), 1)
    num_rounds = max(ceil(row_count / num_tasks / block_rows), 1)

    def to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in _group_by_block_key(batches):
            block = prepare(
                replace(_to_block(group, row_template, cutoff), turn=key[1])
            )
            yield pa.record_batch({"record": [pickle.dumps((key, vars(block)))]})

    def pack(df: DataFrame, task: Column, turn: Column) -> DataFrame:
        df = _encode_features(df, width, encode)
        keyed_df = df.withColumns(
            {"task": (task % num_tasks).cast("int"), "turn": turn % num_rounds}
        )
        return keyed_df.repartitionById(num_tasks, "task").mapInArrow(
            to_records, "record binary"
        )

    query_bucket = F.pmod(F.xxhash64("query"), F.lit(num_tasks * num_rounds))
    packed_dfs = []
    if max_list_size > segment_rows:
        long_lists = Lookup.of(
            list_sizes_df.filter(F.col("count") > segment_rows).select("query"),
            ["query"],
        )
        segmented_df = _split_into_segments(
            long_lists.join(rows, "left_semi", salt_by="order"), segment_rows, cutoff
        )
        # Assign adjacent segments to different tasks and rounds, so that a long list is spread evenly across both.
        segment_bucket = query_bucket + F.col("segment")
        packed_dfs.append(
            pack(
                segmented_df,
                segment_bucket,
                F.floor(segment_bucket / num_tasks) + segment_bucket % num_tasks,
            )
        )
        rows = long_lists.join(rows, "left_anti", salt_by="order")
    packed_dfs.append(
        pack(
            rows.selectExpr("*", "'' AS list_id", "0L AS segment"),
            query_bucket,
            F.floor(query_bucket / num_tasks),
        )
    )
    records = reduce(DataFrame.union, packed_dfs).rdd.map(
        lambda row: pickle.loads(row.record)
    )
    packed = records.repartitionAndSortWithinPartitions(num_tasks, _GET_TASK_ID)
    return Blocks(
        spark, packed, num_rounds, ceil(max_list_size / segment_rows), data.is_split()
    )


def _encode_features(
    rows: DataFrame, width: int, encode: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace the ``features`` column with its encoded binary representation."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            if any(column.null_count for column in batch.columns):
                raise ValueError(
                    "a labelled row cannot lack its query, order, label, features or subset"
                )
            buffer = pa.py_buffer(
                encode(to_feature_matrix(batch["features"], width)).tobytes()
            )
            encoded = pa.Array.from_buffers(
                pa.binary(len(buffer) // len(batch)), len(batch), [None, buffer]
            )
            yield batch.drop_columns("features").append_column(
                "features", encoded.cast(pa.binary())
            )

    return rows.mapInArrow(
        with_buffered_output(encode_batches),
        rows.drop("features").schema.toNullable().add("features", "binary"),
    )


def _group_by_block_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Table]]:
    """Group rows by block key. A task's unsorted input fits in memory, so it is fully read before any output."""
    batches_by_key = defaultdict(list)
    for batch in batches:
        indexed_keys = pa.table(batch.select(_BLOCK_KEY_COLUMNS)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        groups = indexed_keys.group_by(
            list(_BLOCK_KEY_COLUMNS), use_threads=False
        ).aggregate([("row", "list")])
        for key, row_indices in zip(
            zip(*(groups[name].to_pylist() for name in _BLOCK_KEY_COLUMNS)),
            groups["row_list"],
        ):
            batches_by_key[key].append(
                batch.drop_columns(_BLOCK_KEY_COLUMNS).take(row_indices.values)
            )
    for key in sorted(batches_by_key):
        yield key, pa.Table.from_batches(batches_by_key.pop(key))


def _split_into_segments(rows: DataFrame, segment_rows: int, cutoff: int) -> DataFrame:
    """Add ``index``, ``list_id``, ``segment`` and list-level ``idcg`` columns to the rows of long lists."""
    rows = checkpoint_rows(rows)
    indexed_df, idcg_lookup = run_concurrently(
        rows.sparkSession,
        lambda: with_row_number(rows, ["query"], ["order"], "index", start=0),
        lambda: Lookup.of(
            ideal_dcg(rows, ListColumns("query", "order"), cutoff), ["query"]
        ),
    )
    return (
        idcg_lookup.join(indexed_df, salt_by="order")
        .fillna(0.0, "idcg")
        .selectExpr(
            "*", "string(query) AS list_id", f"index div {segment_rows} AS segment"
        )
    )


def _to_block(rows: pa.Table, row_template: np.ndarray, cutoff: int) -> Block:
    rows = rows.sort_by([("query", "ascending"), ("order", "ascending")])
    _, list_starts, sizes = np.unique(
        rows["query"].to_numpy(), return_index=True, return_counts=True
    )
    labels = rows["label"].to_numpy().astype(np.int16)
    buffer = rows["features"].combine_chunks().buffers()[-1]
    features = np.ndarray(
        (len(rows), *row_template.shape[1:]), row_template.dtype, buffer
    )
    block = Block(
        sizes,
        rows["held_out"].to_numpy()[list_starts],
        np.zeros(len(sizes)),
        labels,
        features,
    )
    if "index" in rows.column_names:
        return replace(
            block, ideal=rows["idcg"].to_numpy()[:1], offset=rows["index"][0].as_py()
        )
    return replace(block, ideal=block.dcg(block.ranks(labels), cutoff))

"""Exact inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates are hashed into shards and queries into blocks, and a task answers one block from one shard. It keeps a
list for each dimension, sorted by falling magnitude, and reads all lists front to back. What a candidate has not
shown yet cannot outweigh the next entry of each list, which bounds its score from both sides. A query stops once
no outsider's upper bound reaches its k-th lower bound. The shards' winners are then merged.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.arrays import bounds_of, owners, ranges

VEC_ID = "vec_id"
VECTOR = "vector"

_WINNERS = f"query_id long, {VEC_ID} long, score long"

# Queries whose bounds are kept in one matrix. The fewer they are, the sooner they all give a candidate up.
_QUERIES_TOGETHER = 32


def quantized(vector: Column | str, scale: int = 256) -> Column:
    """Each component as ``floor(scale * x)``; null if the vector is, or has a null or non-finite component."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


class SortedLists:
    """One list of (candidate, value) per dimension, with a cursor that only moves forwards.

    ``seen`` holds the values read so far, by candidate and dimension, and ``unseen`` is 1 in the other places.
    """

    def __init__(self, vectors: np.ndarray):
        self._candidates = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._candidates, axis=0)
        self.seen = np.zeros_like(vectors)
        self.unseen = np.ones_like(vectors)
        self.depth = 0

    @property
    def remaining(self) -> int:
        """The entries of each list that are still unread."""
        return len(self._values) - self.depth

    def read(self, entries: int) -> None:
        """Take the next entries of every list."""
        block = slice(self.depth, self.depth + entries)
        np.put_along_axis(
            self.seen, self._candidates[block], self._values[block], axis=0
        )
        np.put_along_axis(self.unseen, self._candidates[block], 0, axis=0)
        self.depth += entries

    def bounds(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each query can still give each candidate."""
        known = queries @ self.seen[candidates].T
        slack = (
            np.abs(queries * self._values[self.depth]) @ self.unseen[candidates].T
            if self.remaining
            else 0
        )
        return known - slack, known + slack

    def resolve(self, candidates: np.ndarray) -> np.ndarray:
        """The whole vectors of some candidates, completed by one sweep of the unread entries."""
        wanted = np.zeros(len(self.seen), bool)
        wanted[candidates] = True
        depths, dimensions = np.nonzero(wanted[self._candidates[self.depth :]])
        depths += self.depth
        whole = self.seen.copy()
        whole[self._candidates[depths, dimensions], dimensions] = self._values[
            depths, dimensions
        ]
        return whole[candidates]


@dataclass
class _Race:
    """Some undecided queries, and the candidates that one of them may still choose."""

    queries: np.ndarray
    candidates: np.ndarray


def select_winners(
    lists: SortedLists,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The (query, candidate) rows of each query's best ``k`` with another id. ``ids`` must ascend."""
    lowest = -np.inf if queries.dtype.kind == "f" else -np.iinfo(np.int64).max
    batches = np.array_split(
        np.arange(len(queries)), ceil(len(queries) / _QUERIES_TOGETHER)
    )
    races, winners = [_Race(batch, np.arange(len(ids))) for batch in batches], []
    k = min(k, len(ids))
    while races:
        lists.read(ceil(lists.remaining / 2))
        for race in races:
            lower, upper = lists.bounds(queries[race.queries], race.candidates)
            own = query_ids[race.queries, None] == ids[race.candidates]
            lower[own] = upper[own] = lowest
            contending = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
            decided = (contending.sum(axis=1) == k) | (lists.remaining == 0)
            best = np.argsort(-lower[decided], axis=1, kind="stable")[:, :k]
            winners.append(
                [np.repeat(race.queries[decided], k), race.candidates[best].ravel()]
            )
            race.queries, race.candidates = (
                race.queries[~decided],
                race.candidates[contending[~decided].any(axis=0)],
            )
        races = [race for race in races if len(race.queries)]
    query, candidate = np.concatenate(winners, axis=1)
    others = query_ids[query] != ids[candidate]
    return query[others], candidate[others]


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    vectors = rows[VECTOR].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[owners(bounds_of(lengths)), ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_shard(block: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return pa.table(
            dict.fromkeys(("query_id", VEC_ID, "score"), np.zeros(0, np.int64))
        )
    shard = shard.sort_by(VEC_ID)
    ids = shard[VEC_ID].to_numpy()
    query_ids = block[VEC_ID].to_numpy()
    vectors = _matrix(shard, width)
    queries = _matrix(block, width)
    reach = (
        np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    ).max()
    if reach >= 2.0**63:
        raise OverflowError(
            "the components are so large that a score may not fit 64 bits"
        )
    # Doubles multiply much faster, and hold integers exactly up to this size.
    exact = np.float64 if reach < 2.0**53 else np.int64
    lists = SortedLists(vectors.astype(exact))
    query, candidate = select_winners(lists, ids, queries.astype(exact), query_ids, k)
    scores = np.einsum(
        "ij,ij->i", queries[query], lists.resolve(candidate).astype(np.int64)
    )
    return pa.table(
        {"query_id": query_ids[query], VEC_ID: ids[candidate], "score": scores}
    )


def _usable(vectors: DataFrame) -> DataFrame:
    whole = F.col(VEC_ID).isNotNull() & F.forall(VECTOR, lambda x: x.isNotNull())
    return vectors.filter(whole).select(
        F.col(VEC_ID).cast("long"), F.col(VECTOR).cast("array<long>")
    )


def _dealt(
    vectors: DataFrame, own: str, own_count: int, other: str, other_count: int
) -> DataFrame:
    """Give each row one number by its id, and a copy for every number of the other side."""
    numbered = _usable(vectors).withColumn(
        own, F.pmod(F.hash(VEC_ID), F.lit(own_count))
    )
    return numbered.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> DataFrame:
    """Each query's ``k`` candidates of highest inner product: query_id, rank (from 1), vec_id and score.

    Both tables have a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id,
    and a query never finds its own id. A task holds about ``shard_rows`` candidates and ``block_rows`` queries.

    Rows with a null id, vector or component take no part. Shorter vectors, empty ones too, are padded with zeros.
    Repeated candidates each take a rank, and queries that share an id share one ranking. With fewer than ``k``
    candidates all are returned, so an empty table gives no rows. Scores beyond 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (query_count, query_width), (count, width) = (
        side.agg(F.count(VECTOR), F.max(F.array_size(VECTOR))).first()
        for side in (queries, candidates)
    )
    width = max(query_width or 1, width or 1)
    shards = max(
        ceil(count / shard_rows),
        candidates.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = max(ceil(query_count / block_rows), 1)
    winners = (
        _dealt(queries, "block", blocks, "shard", shards)
        .groupBy("shard", "block")
        .cogroup(
            _dealt(candidates, "shard", shards, "block", blocks).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, width, k), _WINNERS
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), VEC_ID)
    )
    return winners.select("query_id", rank.alias("rank"), VEC_ID, "score").filter(
        F.col("rank") <= k
    )

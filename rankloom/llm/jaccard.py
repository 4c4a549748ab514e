"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

Every ordering puts rare shingles first. The steps below only prune pairs that cannot meet the threshold.

1. Count the shingles that are unique to each document across the corpus. If they fill its prefix, it has no match.
2. Deduplicate the remaining documents by shingle set, keeping one representative per set.
3. Count the representatives' shingles. Sets whose prefixes overlap under the frequency ordering share a group.
4. Split groups into tiles of bounded size. Within a tile, filter candidate pairs with the additional orderings and
   verify them. A tile emits at most one edge per set, never all pairs.
5. In a large group, first compare only adjacent chunks. Then compare any sets still outside the group's largest
   component with the whole group, so that a large group of near duplicates takes linear work.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.components import connected_components
from rankloom.llm.prefix_filters import Tile
from rankloom.llm.shingles import (
    count_unique_shingles,
    summarize_shingle_set,
    extract_shingles,
)
from rankloom.llm.staging import as_lookup, staged
from rankloom.llm.texts import (
    DOC_ID,
    TEXT,
    columns_with_overrides,
    make_unique_column_name,
)
from rankloom.operators.joins import salted_join
from rankloom.operators.skew import build_hot_key_predicate

_SET_KEY_COLUMNS = ("size", "high", "low")

# Fixed weight added to each set's shingle count when sizing chunks. This also caps the number of small sets per chunk.
_SET_OVERHEAD = 200


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Settings for the Jaccard self-join.

    ``shingle_words`` is the shingle length and ``percent`` is the minimum similarity for a link. The other fields
    do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3
    chunk_shingles: int = 500_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )


def _prefix_length(settings: SimilarityJoinSettings) -> Column:
    return F.expr(f"size * {100 - settings.percent} div 100 + 1")


def _summarize_documents(
    docs: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return each doc_id's row count (``rows``) and the set summary and text hash (``content``) of its chosen row."""
    summary = summarize_shingle_set(TEXT, settings.shingle_words)
    content_hash = F.xxhash64(TEXT)
    row_summaries = docs.select(
        DOC_ID, summary.alias("set"), content_hash.alias("content")
    )
    by_id = row_summaries.groupBy(DOC_ID).agg(
        F.count("*").alias("rows"), F.max(F.struct("set", "content")).alias("chosen")
    )
    return staged(
        by_id.select(DOC_ID, "rows", "chosen.set.*", "chosen.content"), "set-summaries"
    )


def _select_representatives(
    docs: DataFrame, summaries: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return the lowest-id document and the document count (``copies``) of each distinct set that may have a match."""
    unique_counts = count_unique_shingles(
        docs, settings.shingle_words, summaries.agg(F.sum("size")).first()[0] or 0
    )
    # Unique shingle counts are summed over all rows with the same id, so they cannot be used to prune duplicate ids.
    is_candidate = (F.coalesce("private", F.lit(0)) < _prefix_length(settings)) | (
        F.col("rows") > 1
    )
    candidates = (
        summaries.filter(F.col("size") > 0)
        .join(unique_counts, DOC_ID, "left")
        .filter(is_candidate)
    )
    representatives = candidates.groupBy(*_SET_KEY_COLUMNS).agg(
        F.min(DOC_ID).alias(DOC_ID),
        F.min_by("content", DOC_ID).alias("content"),
        F.count("*").alias("copies"),
    )
    return staged(representatives, "representatives")


def _build_shared_sets(
    docs: DataFrame, representatives: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Build the sets in the format ``Tile`` expects, plus ``pivots``: the lowest doc_id of each shared prefix shingle."""
    lookup = as_lookup(representatives.select(DOC_ID, "content"), DOC_ID, "content")
    texts = lookup.join(
        docs.withColumn("content", F.xxhash64(TEXT)), "left_semi", "content"
    ).dropDuplicates([DOC_ID])
    sets = staged(
        texts.select(
            DOC_ID, extract_shingles(TEXT, settings.shingle_words).alias("set")
        ),
        "shingle-sets",
    )
    postings = sets.select(
        DOC_ID,
        F.size("set").cast("long").alias("size"),
        F.explode("set").alias("shingle"),
    )
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min(DOC_ID).alias("pivot")
    )
    counts = staged(counts.filter(F.col("count") > 1), "shingle-counts")

    entries = F.col("entries")
    shared_in_prefix = _prefix_length(settings) - (F.col("size") - F.size(entries))
    shared_sets = (
        salted_join(
            postings,
            counts,
            ["shingle"],
            build_hot_key_predicate(counts, ["shingle"], "count"),
            "inner",
            DOC_ID,
        )
        .groupBy(DOC_ID, "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "pivot", "shingle"))).alias(
                "entries"
            )
        )
        .filter(shared_in_prefix > 0)
        .select(
            DOC_ID,
            "size",
            entries["shingle"].alias("shared"),
            F.transform(
                entries["count"], lambda count: F.floor(F.log2(count)).cast("byte")
            ).alias("frequency"),
            F.array_distinct(
                F.slice(entries["pivot"], 1, shared_in_prefix.cast("int"))
            ).alias("pivots"),
        )
    )
    return staged(shared_sets, "shared-sets")


def _chunk_count(weight: Column, settings: SimilarityJoinSettings) -> Column:
    return F.ceil(weight / settings.chunk_shingles)


def _assign_groups(sets: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Return one row per set and ``group`` it belongs to, with that group's number of ``chunks``.

    Any function of a shingle is a valid group key. Using the lowest pivot of the shingle's pivot maps most shingles
    of a near-duplicate cluster to the same group, so the cluster is compared once instead of once per shingle.
    """
    min_pivots = as_lookup(
        sets.select(F.col(DOC_ID).alias("pivot"), F.array_min("pivots").alias("home")),
        "pivot",
    )
    entries = sets.select(
        DOC_ID,
        (F.col("size") + _SET_OVERHEAD).alias("weight"),
        F.explode("pivots").alias("pivot"),
    )
    members = min_pivots.join(entries, "left", DOC_ID).select(
        DOC_ID, "weight", F.coalesce("home", "pivot").alias("group")
    )
    members = staged(members.distinct(), "group-members")
    sizes = members.groupBy("group").agg(
        F.count("*").alias("sets"),
        _chunk_count(F.sum("weight"), settings).alias("chunks"),
    )
    sizes = staged(sizes.filter(F.col("sets") > 1).drop("sets"), "group-sizes")
    return as_lookup(sizes, "group").join(members, "inner", DOC_ID)


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Assign chunks ``t`` and ``t + 1`` of each group to tile ``t``. A group of one or two chunks fits in one tile."""
    chunk = F.pmod(F.hash(DOC_ID), F.col("chunks"))
    last_tile = F.greatest(F.col("chunks") - 2, F.lit(0))
    tiles = F.sequence(F.greatest(chunk - 1, F.lit(0)), F.least(chunk, last_tile))
    return members.select(
        "group", F.explode(tiles).alias("tile"), DOC_ID, F.col(DOC_ID).alias("label")
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Build tiles that pair each set outside its group's largest component (by weight) with every set in the group."""
    label = F.coalesce("component", DOC_ID).alias("label")
    labelled = staged(
        members.join(components, DOC_ID, "left").select(
            "group", DOC_ID, "weight", label
        ),
        "labels",
    )
    layouts = (
        labelled.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("label", "weight").alias("main"),
            _chunk_count(F.max("weight"), settings).alias("inner"),
            _chunk_count(F.sum("weight") - F.max("weight"), settings).alias("outer"),
        )
    )
    main_chunks = F.col("inner")
    other_chunks = F.col("outer")
    is_main = F.col("label") == F.col("main")
    chunk = F.when(
        is_main, other_chunks + F.pmod(F.hash(DOC_ID), main_chunks)
    ).otherwise(F.pmod(F.hash(DOC_ID), other_chunks))
    partner_chunks = F.sequence(
        F.lit(0),
        F.when(is_main, other_chunks).otherwise(other_chunks + main_chunks) - 1,
    )
    tile = F.least(chunk, "partner") * (other_chunks + main_chunks) + F.greatest(
        chunk, "partner"
    )
    with_layout = as_lookup(
        staged(layouts.filter(other_chunks > 0), "group-layouts"), "group"
    ).join(labelled, "inner", DOC_ID)
    return with_layout.withColumn("partner", F.explode(partner_chunks)).select(
        "group", tile.alias("tile"), DOC_ID, "label"
    )


def _find_edges(
    tiles: DataFrame, sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        nodes, first_indices = np.unique(labels, return_index=True)
        merged_labels = Tile(tile, settings.percent, settings.orders).merged(labels)
        return pa.table({DOC_ID: nodes, "component": merged_labels[first_indices]})

    tiled_sets = tiles.join(sets.drop("pivots"), DOC_ID)
    return tiled_sets.groupBy("group", "tile").applyInArrow(
        find_tile_edges, f"{DOC_ID} long, component long"
    )


def _find_components(
    members: DataFrame, sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    components = connected_components(
        _find_edges(_build_adjacent_tiles(members), sets, settings), DOC_ID
    )
    large_groups = members.filter(F.col("chunks") > 2)
    if large_groups.isEmpty():
        return components
    remaining_edges = _find_edges(
        _build_remaining_tiles(large_groups, components, settings), sets, settings
    )
    return connected_components(remaining_edges.unionByName(components), DOC_ID)


def _count_links(
    members: DataFrame, sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Count each set's ``links`` to documents of other sets. A pair is counted only in its lowest shared group."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        copy_counts = tile["copies"].to_numpy()
        chunk_ids = tile["chunk"].to_numpy()
        links = Tile(tile, settings.percent, settings.orders).link_counts(
            copy_counts, chunk_ids, tile["groups"]
        )
        return pa.table({DOC_ID: tile[DOC_ID], "links": links})

    tiles = (
        members.withColumn("chunk", F.pmod(F.hash(DOC_ID), F.col("chunks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn(
            "tile",
            F.least("chunk", "partner") * F.col("chunks")
            + F.greatest("chunk", "partner"),
        )
        .join(
            members.groupBy(DOC_ID).agg(F.collect_list("group").alias("groups")), DOC_ID
        )
        .withColumn("groups", F.filter("groups", lambda group: group < F.col("group")))
        .join(sets.drop("pivots"), DOC_ID)
    )
    counts = tiles.groupBy("group", "tile").applyInArrow(
        count_tile_links, f"{DOC_ID} long, links long"
    )
    return counts.groupBy(DOC_ID).agg(F.sum("links").alias("links"))


def _assign_components(
    docs: DataFrame, settings: SimilarityJoinSettings, count_links: bool = False
) -> DataFrame:
    """Return the document summaries with ``component_id`` and, if ``count_links`` is set, ``n_links``."""
    docs = docs.select(F.col(DOC_ID).cast("long"), TEXT).filter(
        F.col(DOC_ID).isNotNull()
    )
    summaries = _summarize_documents(docs, settings)
    representatives = _select_representatives(docs, summaries, settings)
    sets = _build_shared_sets(docs, representatives, settings)
    members = _assign_groups(sets, settings)

    set_results = representatives.join(
        _find_components(members, sets, settings), DOC_ID, "left"
    )
    result_cols = [F.coalesce("component", DOC_ID).alias("component_id")]
    if count_links:
        links = _count_links(
            members,
            sets.join(representatives.select(DOC_ID, "copies"), DOC_ID),
            settings,
        )
        set_results = set_results.join(links, DOC_ID, "left")
        result_cols.append(
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        )
    set_lookup = as_lookup(
        staged(set_results.select(*_SET_KEY_COLUMNS, *result_cols), "set-results"),
        *_SET_KEY_COLUMNS,
    )
    doc_results = set_lookup.join(summaries, "left", DOC_ID)
    return doc_results.withColumn(
        "component_id", F.coalesce("component_id", DOC_ID)
    ).fillna(0)


def find_similarity_components(
    docs: DataFrame,
    settings: SimilarityJoinSettings = SimilarityJoinSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return one row per doc_id with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``count_links`` adds ``n_links``, the number of similar documents. This requires verifying every link, which
    takes quadratic work (spread across tiles) in a group of near duplicates. Exact duplicates are only counted.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle length forms a
    single shingle. A null or empty text has no shingles and no links. The similarity threshold is inclusive.

    Rows with a null id are dropped. If several rows share an id, the one with the largest shingle set is used.
    Other columns are ignored.
    """
    columns = [
        DOC_ID,
        F.col("size").alias("n_shingles"),
        "component_id",
        *["n_links"] * count_links,
    ]
    return _assign_components(docs, settings, count_links).select(columns)


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_similarity_components`` component, preserving the input columns.

    Rows with a null id and texts with no words belong to no group and are kept.
    """
    components = _assign_components(docs, settings)
    hash_col = make_unique_column_name(docs, "content")
    is_first = F.col(DOC_ID) == F.col("component_id")
    has_duplicate_id = F.col("rows") > 1
    dropped_ids = staged(
        components.filter(~is_first | has_duplicate_id).select(DOC_ID), "dropped-ids"
    )
    kept_keys = staged(
        components.filter(is_first & has_duplicate_id)
        .select(DOC_ID, "content")
        .toDF(DOC_ID, hash_col),
        "kept-rows",
    )
    hashed = docs.withColumn(hash_col, F.xxhash64(TEXT))
    unique_rows = as_lookup(dropped_ids, DOC_ID).join(hashed, "left_anti", hash_col)
    deduplicated_rows = (
        as_lookup(kept_keys, DOC_ID, hash_col)
        .join(hashed, "left_semi", hash_col)
        .dropDuplicates([DOC_ID])
    )
    return unique_rows.select(columns_with_overrides(docs)).union(
        deduplicated_rows.select(columns_with_overrides(docs))
    )

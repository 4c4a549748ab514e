"""Bounded, deterministic sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.staging import staged
from rankloom.llm.texts import DOC_ID, TEXT
from rankloom.sources.tables import collect_with_limit

LABEL = "label"
MAX_LABELS = 256


@dataclass(frozen=True)
class SampleLimit:
    """The maximum ``texts`` and total ``bytes`` in a sample. Texts over a tenth of the byte limit are excluded."""

    texts: int
    bytes: int


def resolve_binary_labels(labels_df: DataFrame) -> DataFrame:
    """Keep labels of 0 or 1 and deduplicate them to one ``label`` per doc_id, resolving conflicts to 1."""
    return (
        labels_df.filter(F.col(LABEL).isin(0, 1))
        .groupBy(DOC_ID)
        .agg(F.max(LABEL).cast("int").alias(LABEL))
    )


def draw_balanced_sample(
    docs_df: DataFrame, limit: SampleLimit, labels_df: DataFrame | None = None
) -> tuple[pa.Table, dict]:
    """Sample distinct, untruncated texts with their ``label`` in hash order, balancing classes where the data allows.

    Labels come from ``docs_df``, or from ``labels_df`` joined on doc_id. Null or empty texts and null labels are
    skipped, and a text with several labels takes the maximum. Also returns the number of eligible texts per label.
    """
    key = F.xxhash64(TEXT).alias("key")
    size = F.octet_length(TEXT).alias("size")
    keys_df = (
        docs_df.select(key, size, LABEL)
        if labels_df is None
        else docs_df.select(key, size, DOC_ID).join(labels_df, DOC_ID)
    )
    eligible_df = keys_df.filter(
        F.col(LABEL).isNotNull() & F.col("size").between(1, limit.bytes // 10)
    )
    keys_df = staged(
        eligible_df.groupBy("key", "size").agg(F.max(LABEL).alias(LABEL)), "sample-keys"
    )
    label_counts = {
        row[LABEL]: row["count"]
        for row in collect_with_limit(
            keys_df.groupBy(LABEL).count(), MAX_LABELS, "labels"
        )
    }

    class_size = F.coalesce(
        *(
            F.when(F.col(LABEL) == label, count)
            for label, count in label_counts.items()
        ),
        F.lit(0)
    )
    sort_key = F.abs(F.col("key").cast("double")) * class_size
    sampled_keys = keys_df.orderBy(sort_key, "key").limit(limit.texts).toArrow()
    sampled_keys = sampled_keys.filter(
        np.cumsum(sampled_keys["size"].to_numpy()) <= limit.bytes
    )
    sampled_keys_df = F.broadcast(
        docs_df.sparkSession.createDataFrame(sampled_keys, keys_df.schema)
    )
    sample = (
        docs_df.select(key, TEXT)
        .join(sampled_keys_df, "key")
        .dropDuplicates(["key"])
        .toArrow()
    )
    return sample.sort_by("key").select([TEXT, LABEL]).combine_chunks(), label_counts

"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from pyspark.sql import DataFrame

from rankloom.operators.joins import Lookup
from rankloom.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new Parquet table under ``spark.checkpoint.dir`` and read it back.

    The upstream shuffle files are not needed after the write, so Spark is told to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def as_lookup(staged_df: DataFrame, *keys: str) -> Lookup:
    """Wrap a staged table that has one row per key in a ``Lookup``.

    The row count lets joins broadcast the table if it is small, or salt hot keys otherwise.
    """
    return Lookup(staged_df, keys, staged_df.count())

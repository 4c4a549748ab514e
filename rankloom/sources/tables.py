"""Readers for the input tables: Parquet files or directories named ``<table>.parquet`` in one data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankloom.schema import ROW_ID
from rankloom.session import HUGE_METHOD_LIMIT_SETTING, apply_default_setting

# With this many columns or more, whole-stage codegen produces methods too large for the JVM to JIT-compile.
_WIDE_TABLE_COLUMNS = 40

# Consecutive rows kept together when repartitioning a small input; they mostly belong to the same few searches.
_NEIGHBOURS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. For a wide table, also set the session's codegen method size limit if it is unset."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if len(df.columns) >= _WIDE_TABLE_COLUMNS:
        apply_default_setting(spark, HUGE_METHOD_LIMIT_SETTING)
    return df


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or modified."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return f"{','.join(paths)}@{files_df.agg(F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()[0]}"


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return the ``fingerprint_files`` result for the named tables in the data directory."""
    return fingerprint_files(spark, *(f"{data_dir}/{name}.parquet" for name in names))


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled training log and the test log to be ranked."""
    return read_table(spark, data_dir, "train_log"), read_table(
        spark, data_dir, "test_log"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream, including any files added to it later."""
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file source requires a directory or a glob; the braces form a glob that also matches a single file.
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def spread(df: DataFrame, order_column: str = ROW_ID) -> DataFrame:
    """Repartition a scan with too few partitions across all cores, ahead of expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism // 2:
        return df
    return df.repartition(parallelism, F.floor(F.col(order_column) / _NEIGHBOURS))


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side rows, such as model parameters or metrics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def collect_with_limit(df: DataFrame, limit: int, description: str) -> list[dict]:
    """Collect a model table, raising if it exceeds ``limit`` rows and is too large to send to every task."""
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(f"a model may have at most {limit:,} {description}")
    return arrow_table.to_pylist()

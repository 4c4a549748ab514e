"""Shared scratch directory for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rankloom.sources.files import _resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="rankloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it recursively on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the checkpoint root, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_root(spark))


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint so that downstream steps and retries see the same rows."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back. This uses far less storage than a checkpoint."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""SparkSession setup and the default configuration that the jobs are tuned for."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    # Whole-stage codegen over all log columns produces a Java method so large that it is JIT-compiled late or
    # never, and runs ten times slower. Above this limit Spark falls back to generating small methods.
    HUGE_METHOD_LIMIT_SETTING: "3000",
    # Tables have few partitions, so one open writer per partition lets a task write without buffering and sorting.
    MAX_WRITERS_SETTING: "4",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long training runs checkpoint many times, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Target number of column values per sort or aggregation task.
TASK_VALUES = 16_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rankloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_setting(spark: SparkSession, setting: str) -> None:
    """Apply one of the ``DEFAULT_SETTINGS`` to an externally created session, unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, DEFAULT_SETTINGS[setting])


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_num_tasks(spark: SparkSession, values: int) -> int:
    """Estimate the task count for ``values`` values so each partition fits in memory, with at least one per core."""
    return max(ceil(values / TASK_VALUES), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, *steps: Callable, at_once: int | None = None
) -> list:
    """Run independent steps in a thread pool to reduce idle time between Spark jobs, and return their results."""
    with ThreadPoolExecutor(at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]

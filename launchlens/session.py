"""SparkSession setup tuned for these jobs. Every job also works with an externally created session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Each Arrow batch sent to Python is copied several times off-heap. With Spark's 64 MB default, string batches use
# hundreds of megabytes per task.
SMALL_ARROW_BATCH_OPTIONS = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}

SESSION_OPTIONS = {
    **SMALL_ARROW_BATCH_OPTIONS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates several hundred classes, so the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation adds a remote class loader to the class lookups of every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of each column expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _get_single_machine_options(num_cores: int) -> dict[str, str]:
    """Return options for local mode: smaller tasks to use every core, and less sort-based aggregation."""
    return {
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    }


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under spark-submit, which provides it."""
    builder = SparkSession.builder.appName("launchlens").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        for name, value in _get_single_machine_options(sc.defaultParallelism).items():
            if not sc.getConf().contains(name):
                spark.conf.set(name, value)
    return spark


def set_defaults(spark: SparkSession, options: Mapping[str, str]) -> None:
    """Set each option that is not already configured. The values persist for the rest of the session."""
    for name, value in options.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def override_session_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps concurrently and return their results, keeping the cluster busy during query planning.

    Each step inherits the caller's job group and tags. Any exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

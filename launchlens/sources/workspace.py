"""Store intermediate data in the cluster's shared directory so that it survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from launchlens.session import SMALL_ARROW_BATCH_OPTIONS, override_session_options

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STEP_OPTIONS = {
    **SMALL_ARROW_BATCH_OPTIONS,
    # Without eager cleanup, shuffle files accumulate across steps until garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path. PySpark has no public API for these."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def iter_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield a directory's entry names in arbitrary order, for listings that may not fit in memory."""
    file_system, hadoop_path = locate(spark, directory)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, setting the context's checkpoint directory if unset.

    If none is configured, a local session falls back to a temporary directory that is deleted on exit. Any other
    session raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="launchlens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory, for use when the caller specifies no output path."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint in the shared directory, setting the checkpoint directory first if needed."""
    get_shared_folder(df.sparkSession)
    # toDF assigns new expression IDs to the columns. Otherwise, joining the result back to its source may fail.
    return df.toDF(*df.columns).checkpoint()


class ScratchFolder:
    """Temporary directory for a large job's intermediate results, deleted when the ``with`` block exits.

    Writing a table truncates lineage like a checkpoint, so executor loss recomputes at most the current step. The
    output is also compressed and columnar, and the step's shuffle files can be deleted immediately. When a step joins
    two such tables, adaptive query execution splits skewed partitions. To enable this, ``_STEP_OPTIONS`` is applied
    to the session while a step runs, which also affects queries started by other threads during that time. Run the
    job in a ``newSession()`` to isolate them.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_output_path(spark, prefix)
        self._numbers = count()

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize a DataFrame as Parquet. The result is readable until the ``with`` block exits."""
        return self.save_all([df], df.schema, partition_by)

    def save_all(
        self,
        dfs: Iterable[DataFrame],
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append the DataFrames sequentially to one Parquet table and return it as a single scan."""
        path = f"{self._folder}/{next(self._numbers)}"
        has_output = False
        for df in dfs:
            with override_session_options(self._spark, _STEP_OPTIONS):
                df.write.parquet(
                    path, mode="append", partitionBy=list(partition_by) or None
                )
            has_output = True
        return (
            self._spark.read.schema(schema).parquet(path)
            if has_output
            else self._spark.createDataFrame([], schema)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame so that it remains readable after the ``with`` block exits."""
        with override_session_options(self._spark, _STEP_OPTIONS):
            return checkpoint(df)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        file_system, hadoop_path = locate(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

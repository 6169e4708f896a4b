"""Shared utilities for live tables: size-limited micro-batches, RocksDB state and idempotent upserts."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from launchlens.session import override_session_options
from launchlens.sources.schemas import SCHEMAS, conform_to_schema
from launchlens.sources.tables import MAX_PENDING_CHANGES, VersionedFolder, KeyedTable
from launchlens.sources.workspace import locate

BATCH_BYTES_SETTING = "spark.launchlens.batchBytes"
DEFAULT_BATCH_BYTES = 16 << 30
STAGED_FILE_BYTES = 128 << 20
MIN_FILES = 3

# Without a watermark, state is never evicted, so it must be kept off the executor heap.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_batched_stream(
    spark: SparkSession, path: str, table: str, live_folder: str
) -> DataFrame:
    """Stream a table's existing and newly arriving Parquet files using its declared schema.

    Each micro-batch is capped at the session's byte limit and at half the current input size, so an interruption
    never loses all progress. Directories are read in place. Spark cannot split a file across micro-batches, so a
    single-file table is first range-partitioned by arrival time and staged under ``live_folder``. Staging runs once.
    """
    df = conform_to_schema(spark.read.parquet(path), table)
    max_batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    file_system, hadoop_path = locate(spark, path)

    if file_system.getFileStatus(hadoop_path).isFile():
        staging_dir = VersionedFolder(spark, f"{live_folder}/staged/{table}")
        if not staging_dir.latest():
            num_files = math.ceil(
                file_system.getFileStatus(hadoop_path).getLen()
                / min(max_batch_bytes, STAGED_FILE_BYTES)
            )
            range_columns = [
                "loaded_at" if "loaded_at" in df.columns else "dt",
                df.columns[0],
            ]
            with staging_dir.publish("pieces") as staging_path:
                df.repartitionByRange(
                    max(num_files, MIN_FILES), *range_columns
                ).write.parquet(staging_path)
        path = staging_dir.latest().path
        file_system, hadoop_path = locate(spark, path)

    batch_bytes = min(
        max_batch_bytes, file_system.getContentSummary(hadoop_path).getLength() // 2
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class LiveTable:
    """A materialized table and the streaming query that updates it. On restart, the query resumes from its checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. If omitted, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        unset_options = {
            name: value
            for name, value in _STATE_OPTIONS.items()
            if self.spark.conf.get(name, None) is None
        }
        with override_session_options(self.spark, unset_options):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the updated table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def upsert_stream(
    aggregate_df: DataFrame,
    live_folder: str,
    key_columns: Sequence[str],
    max_pending: int = MAX_PENDING_CHANGES,
) -> LiveTable:
    """Create a ``LiveTable`` that upserts the latest row per key from a streaming aggregation."""
    table = KeyedTable(
        aggregate_df.sparkSession,
        f"{live_folder}/table",
        aggregate_df.schema,
        key_columns,
        max_pending=max_pending,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.written_as(f"batch-{batch_id}"):
            # A previous attempt already wrote this batch. Evaluate it with the noop sink so the state store still advances.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, f"batch-{batch_id}")

    writer = aggregate_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{live_folder}/progress"
    )
    return LiveTable(
        aggregate_df.sparkSession, writer.foreachBatch(upsert_batch), table.read
    )

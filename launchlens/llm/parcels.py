"""Binary packing for shuffling billions of small fixed-size records.

Storing a hash and a position as a Spark row takes several times their raw size. To avoid that overhead, all records
from one text slice for one bucket are packed into a single row, with one binary column per field. The more buckets
a corpus needs, the fewer records each packed row holds; the worst case is one row per record.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from launchlens.llm.arrays import mix64, run_offsets

# Each bucket holds the records for about this much text (roughly a million records), regardless of corpus size.
TEXT_BYTES_PER_BUCKET = 8 << 20
# Equal hashes are combined map-side within this much text before the shuffle.
TEXT_BYTES_PER_SLICE = 4 << 20
# Above this many buckets, each task processes several buckets sequentially.
MAX_TASKS = 1 << 17


class BucketLayout:
    """The layout of packed rows that are grouped by ``bucket``.

    Attributes:
        schema: Spark schema of the packed rows.
        tasks: Number of partitions to distribute the buckets over round-robin. Hash partitioning would give some
            partitions several buckets and leave others empty.
    """

    def __init__(
        self, spark: SparkSession, text_bytes: int, dtypes: Mapping[str, np.dtype | str]
    ):
        """``text_bytes`` is the corpus size, and ``dtypes`` maps each field to its NumPy dtype."""
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = max(
            shuffle_partitions, math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET)
        )
        self._types = dtypes
        self.tasks = min(self._buckets, MAX_TASKS)
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])

    def pack(self, keys: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per bucket. Fields may be omitted. Equal 64-bit ``keys`` share a bucket."""
        buckets = (mix64(keys) % self._buckets).astype(
            np.min_scalar_type(self._buckets)
        )
        order = np.argsort(buckets, kind="stable")
        bucket_offsets = run_offsets(buckets[order])
        columns = {
            "bucket": pa.array(buckets[order[bucket_offsets[:-1]]].astype(np.int32))
        }
        for name, dtype in self._types.items():
            values = (
                fields[name].astype(dtype, copy=False).take(order)
                if name in fields
                else np.empty(0, dtype)
            )
            byte_offsets = (
                np.minimum(bucket_offsets, len(values)) * values.itemsize
            ).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(values.view(np.uint8)),
            ]
            columns[name] = pa.Array.from_buffers(
                pa.binary(), len(bucket_offsets) - 1, buffers
            )
        return pa.record_batch(columns)

    def unpack(self, packed_rows: pa.Table, field: str) -> np.ndarray:
        """Return all values of one field from a bucket's packed rows."""
        column = pa.concat_arrays(packed_rows[field].cast(pa.large_binary()).chunks)
        return np.frombuffer(
            column.buffers()[2], np.uint8, column.total_values_length
        ).view(self._types[field])

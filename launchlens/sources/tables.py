"""Versioned, append-only output folders.

Each write creates a new version in a numbered subfolder and becomes visible only once its commit marker exists.
Readers therefore never see partial output, a failed job leaves the previous version intact, and no atomic rename
is needed, so object stores work too. Only one job may write to a folder at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, element_at, rank, split
from pyspark.sql.types import StructType

from launchlens.sources.workspace import list_names, locate

# A version whose label has this prefix is a delta containing only changed rows. A version labeled with a start and
# end date covers that date range. Any other version is a full snapshot.
CHANGES_PREFIX = "changes-"
MAX_PENDING_CHANGES = 8

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d{8})-([\w.-]+)")
_DATE_RANGE_PATTERN = re.compile(r"(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)")
_ALL_DAYS = range(date.min.toordinal(), date.max.toordinal() + 1)


@dataclass(frozen=True)
class OutputVersion:
    """A single write to a versioned output folder."""

    number: int
    label: str
    path: str

    @property
    def days(self) -> range:
        """The date ordinals for which this version supersedes all earlier versions."""
        if match := _DATE_RANGE_PATTERN.fullmatch(self.label):
            first, last = (
                date.fromisoformat(day).toordinal() for day in match.groups()
            )
            return range(first, last + 1)
        return range(0) if self.label.startswith(CHANGES_PREFIX) else _ALL_DAYS


class VersionedFolder:
    """Lists and commits the versions of one output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _started(self) -> list[OutputVersion]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.folder)
        )
        return [
            OutputVersion(int(m[1]), m[2], f"{self.folder}/{m[0]}")
            for m in matches
            if m
        ]

    def newest_first(self, *labels: str) -> Iterator[OutputVersion]:
        """Yield committed versions from newest to oldest, optionally filtered by label."""
        for version in reversed(self._started()):
            if not labels or version.label in labels:
                file_system, marker = locate(
                    self.spark, f"{version.path}/{_COMMIT_MARKER}"
                )
                if file_system.exists(marker):
                    yield version

    def latest(self, *labels: str) -> OutputVersion | None:
        """Return the latest committed version, optionally filtered by label."""
        return next(self.newest_first(*labels), None)

    def current(self) -> tuple[OutputVersion | None, list[OutputVersion]]:
        """Return the latest full snapshot and the deltas committed after it."""
        deltas = []
        for version in self.newest_first():
            if not version.label.startswith(CHANGES_PREFIX):
                return version, deltas
            deltas.append(version)
        return None, deltas

    def live_days(self) -> dict[OutputVersion, list[range]]:
        """Map each committed version that is the latest for some dates to the ordinal ranges of those dates."""
        live_ranges, gaps = {}, [_ALL_DAYS]
        for version in (version for version in self.newest_first() if version.days):
            start, stop = version.days.start, version.days.stop
            if overlaps := [
                overlap
                for gap in gaps
                if (overlap := range(max(gap.start, start), min(gap.stop, stop)))
            ]:
                live_ranges[version] = overlaps
            gaps_before = [range(gap.start, min(gap.stop, start)) for gap in gaps]
            gaps_after = [range(max(gap.start, stop), gap.stop) for gap in gaps]
            if not (gaps := [gap for gap in gaps_before + gaps_after if gap]):
                break
        return live_ranges

    def superseded(self) -> list[OutputVersion]:
        """Return the fully superseded versions, committed or not. New readers do not need them."""
        live_ranges = self.live_days()
        latest_number = max((version.number for version in live_ranges), default=0)
        return [
            version
            for version in self._started()
            if version.number < latest_number and version not in live_ranges
        ]

    @contextmanager
    def publish(self, label: str) -> Iterator[str]:
        """Yield the path of the next version and commit it if the ``with`` block succeeds."""
        number = max((version.number for version in self._started()), default=0) + 1
        name = f"{number:08d}-{label}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, '.', '_' and '-': {label!r}"
            )
        yield f"{self.folder}/{name}"
        file_system, marker = locate(
            self.spark, f"{self.folder}/{name}/{_COMMIT_MARKER}"
        )
        file_system.createNewFile(marker)


def apply_changes(
    base_df: DataFrame, deltas: Sequence[OutputVersion], key: Sequence[str]
) -> DataFrame:
    """Merge ``deltas`` into ``base_df``, taking the rows of each key from the latest delta that contains it."""
    if not deltas:
        return base_df
    changes_df = base_df.sparkSession.read.schema(base_df.schema).parquet(
        *(version.path for version in deltas)
    )
    version_name = element_at(split("_metadata.file_path", "/"), -2)
    latest_df = (
        changes_df.withColumn("_edition", version_name)
        .withColumn(
            "_recency", rank().over(Window.partitionBy(*key).orderBy(desc("_edition")))
        )
        .filter(col("_recency") == 1)
        .select(*base_df.columns)
    )
    return latest_df.unionByName(base_df.join(changes_df, list(key), "left_anti"))


class KeyedTable:
    """A merge-on-read Parquet table that supports upserts by key. Keys must not be null.

    An upsert writes only the changed rows as a delta, and reads merge the deltas into the latest snapshot. The table
    is compacted into a new snapshot once there are more than ``max_pending`` deltas totaling at least half the snapshot
    size. This keeps reads cheap and bounds write amplification. With ``max_pending=0``, every write leaves a snapshot.

    Writes are idempotent: each has a label, such as a batch id, and repeating a label is a no-op, so retries are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        max_pending: int = MAX_PENDING_CHANGES,
    ):
        """Open the table. Files are sorted by ``sort_by`` to enable data skipping for filters on those columns."""
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.sort_by = list(sort_by)
        self.max_pending = max_pending
        self._editions = VersionedFolder(spark, folder)

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        snapshot, deltas = self._editions.current()
        if snapshot is None:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return apply_changes(
            self.spark.read.schema(self.schema).parquet(snapshot.path), deltas, self.key
        )

    def written_as(self, label: str) -> OutputVersion | None:
        """Return the committed version written with this label, if any."""
        return self._editions.latest(f"full-{label}", CHANGES_PREFIX + label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Replace all stored rows for each key in ``df`` and insert the rows with new keys."""
        if not self.written_as(label):
            self._write(
                df,
                CHANGES_PREFIX + label if self._editions.latest() else f"full-{label}",
            )
        snapshot, deltas = self._editions.current()
        if len(deltas) > self.max_pending:
            if not self.max_pending or 2 * sum(map(self._size, deltas)) >= self._size(
                snapshot
            ):
                self._write(self.read(), f"full-through-{label}")

    def _size(self, version: OutputVersion) -> int:
        file_system, hadoop_path = locate(self.spark, version.path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def _write(self, df: DataFrame, label: str) -> None:
        with self._editions.publish(label) as path:
            (
                df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            ).write.parquet(path)

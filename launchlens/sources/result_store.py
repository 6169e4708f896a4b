"""Persistent result store that lets a run skip recomputing finished products."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit

from launchlens.config import PRODUCT_KEY, Settings
from launchlens.operators.details import (
    CURVE_COLUMNS,
    DETAIL_COLUMNS,
    sort_curve,
    sort_level,
)
from launchlens.sources.schemas import SCHEMAS, conform_to_schema
from launchlens.sources.tables import CHANGES_PREFIX, VersionedFolder, apply_changes
from launchlens.sources.workspace import locate, new_output_path

log = logging.getLogger(__name__)

# Each entry also records the run date and attempt that last computed it, and the number of runs that computed it.
STORE_SCHEMA = f"{SCHEMAS['prior_store']}, computed_on date, attempt int, runs int"
# Each product's details hold thousands of values, so limit the products per file to keep read batches small.
PRODUCTS_PER_FILE = 256


class ResultStore:
    """Parquet store with one entry of nested details per product and one subfolder per market.

    Entries whose version differs from ``settings.store_version`` are treated as missing and dropped on the next save.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        folder: str | None = None,
        prior: DataFrame | None = None,
    ):
        """Open the store in ``folder``, or create a new one in the shared folder.

        Until the first save, reads fall back to the read-only ``prior`` entries. These have no market column, so they
        are used only if ``settings.prior_store_market`` matches the current market.
        """
        self.spark = spark
        self.settings = settings
        self.folder = folder or new_output_path(spark, "store")
        self.editions = VersionedFolder(
            spark, f"{self.folder}/market-{settings.market}"
        )
        self._prior = prior if settings.market == settings.prior_store_market else None
        self._label = f"{settings.run_date}-v{settings.store_version}"

    def entries(self, ordered: bool = False) -> DataFrame:
        """Return the entries of all store versions.

        Saved entries already have sorted map keys. The map keys of prior entries are sorted only if ``ordered`` is set.
        """
        snapshot, deltas = self.editions.current()
        if snapshot:
            base_df = self.spark.read.schema(STORE_SCHEMA).parquet(snapshot.path)
        elif self._prior is None:
            base_df = self.spark.createDataFrame([], STORE_SCHEMA).limit(0)
        else:
            base_df = conform_to_schema(self._prior, "prior_store").withColumns(
                {
                    **{name: coalesce(name, create_map()) for name in DETAIL_COLUMNS},
                    "computed_on": lit(None).cast("date"),
                    "attempt": lit(None).cast("int"),
                    "runs": lit(0),
                }
            )
            if ordered:
                sorted_curves = {name: sort_curve(col(name)) for name in CURVE_COLUMNS}
                # Details are much larger in memory than on disk, so the scan alone would yield too few partitions.
                base_df = base_df.repartition(
                    int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                    *PRODUCT_KEY,
                )
                base_df = base_df.withColumns(
                    {"level": sort_level(col("level")), **sorted_curves}
                )
        return apply_changes(base_df, deltas, [*PRODUCT_KEY, "version"])

    def read(self, ordered: bool = False) -> DataFrame:
        """Return the entries of the current store version."""
        return self.entries(ordered).filter(
            col("version") == self.settings.store_version
        )

    def warn_of_other_versions(self) -> None:
        """Log a warning for entries of other store versions, which ``read`` ignores and the next save drops."""
        expected = self.settings.store_version
        for version, count in (
            self.entries()
            .filter(col("version") != expected)
            .groupBy("version")
            .count()
            .collect()
        ):
            log.warning(
                "Store version mismatch: %d entries are of version %d, not %d",
                count,
                version,
                expected,
            )

    def save(self, entries_df: DataFrame) -> None:
        """Replace the store's contents with ``entries_df``. A failed write leaves the store unchanged."""
        with self.editions.publish(self._label) as path:
            entries_df.write.option("maxRecordsPerFile", PRODUCTS_PER_FILE).parquet(
                path
            )

    def save_batch(self, entries_df: DataFrame) -> None:
        """Upsert the given entries without reading or rewriting any others."""
        with self.editions.publish(CHANGES_PREFIX + self._label) as path:
            entries_df.write.option("maxRecordsPerFile", PRODUCTS_PER_FILE).parquet(
                path
            )

    def is_done(self) -> bool:
        """Return whether the run for ``settings.run_date`` has succeeded."""
        file_system, marker = locate(
            self.spark, f"{self.editions.folder}/_done/{self.settings.run_date}"
        )
        return file_system.exists(marker)

    def mark_done(self) -> None:
        """Write the success marker for ``settings.run_date``."""
        file_system, marker = locate(
            self.spark, f"{self.editions.folder}/_done/{self.settings.run_date}"
        )
        file_system.createNewFile(marker)

"""Read warehouse tables from a Parquet directory or the session catalog."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from launchlens.session import run_concurrently
from launchlens.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

# A directory containing each table as <name>.parquet, or a mapping from table names to qualified catalog names.
Source = str | Mapping[str, str]

# These tables may be missing: product names fall back to overrides and IDs, and a new store starts empty.
OPTIONAL_TABLES = ("product_names", "prior_store")
# Spark error conditions that indicate a missing table.
_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def get_database_source(database: str) -> dict[str, str]:
    """Map each default table name to its qualified name in ``database``."""
    return {table: f"{database}.{table}" for table in SCHEMAS}


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a warehouse table from the catalog or from Parquet, depending on ``source``."""
    if isinstance(source, Mapping):
        return spark.table(source[table])
    return spark.read.parquet(f"{source}/{table}.parquet")


def read_optional_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read one of the ``OPTIONAL_TABLES``, logging a warning and returning an empty DataFrame if it is missing.

    An unreadable ``product_names`` table is also treated as empty. A corrupt store raises an error, because
    refreshing without it would drop entries that can no longer be recomputed.
    """
    reason = "the source does not name it"
    if not isinstance(source, Mapping) or table in source:
        try:
            return read_table(spark, source, table)
        except (PySparkException, Py4JJavaError) as error:
            is_missing = (
                isinstance(error, PySparkException)
                and error.getCondition() in _NOT_FOUND_ERRORS
            )
            if not is_missing and table != "product_names":
                raise
            reason = str(getattr(error, "java_exception", error)).splitlines()[0]
    log.warning(
        "Going on without %s, which is missing or unreadable: %s", table, reason
    )
    # limit(0) lets the optimizer treat the result as an empty relation.
    return spark.createDataFrame([], SCHEMAS[table]).limit(0)


def read_tables(
    spark: SparkSession, source: Source, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables by name, listing their files concurrently. Optional tables use ``read_optional_table``."""
    readers = {
        table: read_optional_table if table in OPTIONAL_TABLES else read_table
        for table in tables
    }
    dfs = run_concurrently(
        spark,
        *(partial(reader, spark, source, table) for table, reader in readers.items()),
    )
    return dict(zip(readers, dfs))

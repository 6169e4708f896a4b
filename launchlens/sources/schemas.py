"""Input table schemas and the validation that fails a run on a schema mismatch."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Values of the ledger's direction column.
DEBIT = 0
CREDIT = 1
# Cumulative measures of a KPI row, in tie-breaking order.
MEASURES = (
    "total_users",
    "total_amount",
    "new_users",
    "new_amount",
    "return_users",
    "return_amount",
)

_KPI_COLUMNS = """
    country string, dt date, recorded_launch date,
    total_users bigint, total_amount double,
    new_users bigint, new_amount double,
    return_users bigint, return_amount double"""

SCHEMAS = {
    "spin_kpi": f"product_id bigint, spin_type string, {_KPI_COLUMNS}",
    "box_kpi": f"product_id string, {_KPI_COLUMNS}",
    "spin_ledger": "user_id bigint, dt date, reason_id string, direction int, delta double, loaded_at timestamp_ntz",
    "box_usage": "user_id bigint, dt date, country string, product_id string, amount double, loaded_at timestamp_ntz",
    "tier_snapshot": "user_id bigint, dt date, country string, tier_tag string",
    "product_names": "row_no bigint, raw_id string, name string",
    "name_overrides": "family string, product_id string, name string",
    "category_rules": "family string, category string, kind string, pattern string",
    "prior_store": """
        family string, product_id string, version int,
        level map<string, map<string, map<string, struct<u: bigint, uc: bigint>>>>,
        npu_dn map<string, array<bigint>>, ret_dn map<string, array<bigint>>""",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


@cache
def _get_declared_types(table: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table])
    }


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and select the declared columns, dropping any extras."""
    expected_types = _get_declared_types(table)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )

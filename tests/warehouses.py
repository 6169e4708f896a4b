"""Schemas, row factories and Parquet helpers for building small test warehouses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_DAY = pa.date32()
_MONEY = pa.float64()
_KPI_FIELDS = {
    "country": _TEXT,
    "dt": _DAY,
    "recorded_launch": _DAY,
    "total_users": _LONG,
    "total_amount": _MONEY,
    "new_users": _LONG,
    "new_amount": _MONEY,
    "return_users": _LONG,
    "return_amount": _MONEY,
}
_USER_DAY_FIELDS = {"user_id": _LONG, "dt": _DAY}
_LOADED_AT_FIELD = {"loaded_at": pa.timestamp("us")}
_PRODUCT_FIELDS = {"family": _TEXT, "product_id": _TEXT}
_LEVEL_TYPE = pa.map_(
    _TEXT, pa.map_(_TEXT, pa.map_(_TEXT, pa.struct({"u": _LONG, "uc": _LONG})))
)
_CURVE_TYPE = pa.map_(_TEXT, pa.list_(_LONG))

ARROW_SCHEMAS = {
    "spin_kpi": pa.schema({"product_id": _LONG, "spin_type": _TEXT, **_KPI_FIELDS}),
    "box_kpi": pa.schema({"product_id": _TEXT, **_KPI_FIELDS}),
    "spin_ledger": pa.schema(
        {
            **_USER_DAY_FIELDS,
            "reason_id": _TEXT,
            "direction": pa.int32(),
            "delta": _MONEY,
            **_LOADED_AT_FIELD,
        }
    ),
    "box_usage": pa.schema(
        {
            **_USER_DAY_FIELDS,
            "country": _TEXT,
            "product_id": _TEXT,
            "amount": _MONEY,
            **_LOADED_AT_FIELD,
        }
    ),
    "tier_snapshot": pa.schema(
        {**_USER_DAY_FIELDS, "country": _TEXT, "tier_tag": _TEXT}
    ),
    "product_names": pa.schema({"row_no": _LONG, "raw_id": _TEXT, "name": _TEXT}),
    "name_overrides": pa.schema({**_PRODUCT_FIELDS, "name": _TEXT}),
    "category_rules": pa.schema(
        {"family": _TEXT, "category": _TEXT, "kind": _TEXT, "pattern": _TEXT}
    ),
    "prior_store": pa.schema(
        {
            **_PRODUCT_FIELDS,
            "version": pa.int32(),
            "level": _LEVEL_TYPE,
            "npu_dn": _CURVE_TYPE,
            "ret_dn": _CURVE_TYPE,
        }
    ),
}

# Test rows specify dates as day offsets from this launch date. Its anchor dates are 2023-12-31 and 2024-02-29.
LAUNCH_DATE = date(2024, 3, 15)
ANCHOR_3M, ANCHOR_1M = -75, -15
# The default run date (2024-06-30) and its cutoff date, as day offsets from LAUNCH_DATE.
RUN_DAY, CUTOFF_DAY = 107, 105


def day(day_offset: int | None) -> date | None:
    return None if day_offset is None else LAUNCH_DATE + timedelta(days=day_offset)


def _get_loaded_at(day_offset: int, lag: int) -> datetime:
    return datetime.combine(
        day(day_offset + lag), time(23, 59, 59) if lag % 2 else time()
    )


def make_kpi_rows(
    product,
    days: Iterable[int],
    launch: int | None = 0,
    country: str | None = "JP",
    **metrics,
) -> list[dict]:
    """Return one KPI row for each day offset in ``days``."""
    common_fields = {
        "product_id": product,
        "country": country,
        "recorded_launch": day(launch),
        **metrics,
    }
    return [{"dt": day(day_offset), **common_fields} for day_offset in days]


def make_debit_row(
    user_id, reason_id, day_offset: int, delta, direction: int | None = 0, lag: int = 0
) -> dict:
    row = {
        "user_id": user_id,
        "dt": day(day_offset),
        "reason_id": reason_id,
        "direction": direction,
        "delta": delta,
    }
    return {**row, "loaded_at": _get_loaded_at(day_offset, lag)}


def make_usage_row(
    user_id,
    product_id,
    day_offset: int,
    amount,
    country: str | None = "JP",
    lag: int = 0,
) -> dict:
    row = {
        "user_id": user_id,
        "dt": day(day_offset),
        "country": country,
        "product_id": product_id,
        "amount": amount,
    }
    return {**row, "loaded_at": _get_loaded_at(day_offset, lag)}


def make_snapshot_row(
    user_id, day_offset: int, tier_tag, country: str | None = "JP"
) -> dict:
    return {
        "user_id": user_id,
        "dt": day(day_offset),
        "country": country,
        "tier_tag": tier_tag,
    }


def make_stored_entry(
    family: str, product: str, spend: int = 999, version: int = 8
) -> dict:
    """Return a ``prior_store`` row with metrics for a single tier."""
    level = {"period": {"total": {"Lv_1": {"u": 1, "uc": spend}}}}
    return {"family": family, "product_id": product, "version": version, "level": level}


def write_table(
    path: str | Path, table_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Write rows (dicts, or tuples in column order) to a single Parquet file."""
    schema = ARROW_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_warehouse(
    warehouse_dir: Path, tables: Mapping[str, Iterable[dict | tuple]]
) -> str:
    assert set(tables) <= set(ARROW_SCHEMAS)
    for table_name in ARROW_SCHEMAS:
        write_table(
            warehouse_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(warehouse_dir)


def read_table(warehouse_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{warehouse_dir}/{table_name}.parquet").to_pylist()

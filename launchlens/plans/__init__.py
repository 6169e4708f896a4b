"""Jobs for the daily report. Each takes a SparkSession and a table source, and returns a DataFrame."""

from launchlens.plans.cubes import (
    all_market_box_cube,
    all_market_spin_cube,
    batched_tier_cube,
    box_tier_cube,
    buyer_cumulative_spend,
    buyer_daily_spend,
    buyer_totals,
    classify_buyers,
    cube_from_daily_rows,
    spin_tier_cube,
    tier_cube_run_gate,
)
from launchlens.plans.loads import buyer_day_upsert, partitioned_warehouse_load
from launchlens.plans.products import (
    all_market_summary,
    box_payer_curve,
    box_summary,
    name_dimension,
    product_calendar,
    product_labels,
    spin_payer_curve,
    spin_summary,
)
from launchlens.plans.publishing import catalog_mart_publish, report_change_feed
from launchlens.plans.refresh import (
    incremental_refresh,
    read_result_store,
    refresh_counts,
    refresh_worklist,
    resume_backfill,
    settle_store,
    store_version_rebuild,
)
from launchlens.plans.report import (
    boxes_only_report,
    daily_run_sequence,
    export_report_json,
    product_report,
    quick_report,
)

__all__ = [
    "all_market_box_cube",
    "all_market_spin_cube",
    "all_market_summary",
    "batched_tier_cube",
    "box_payer_curve",
    "box_summary",
    "box_tier_cube",
    "boxes_only_report",
    "buyer_cumulative_spend",
    "buyer_daily_spend",
    "buyer_day_upsert",
    "buyer_totals",
    "catalog_mart_publish",
    "classify_buyers",
    "cube_from_daily_rows",
    "daily_run_sequence",
    "export_report_json",
    "incremental_refresh",
    "name_dimension",
    "partitioned_warehouse_load",
    "product_calendar",
    "product_labels",
    "product_report",
    "quick_report",
    "read_result_store",
    "refresh_counts",
    "refresh_worklist",
    "report_change_feed",
    "resume_backfill",
    "settle_store",
    "spin_payer_curve",
    "spin_summary",
    "spin_tier_cube",
    "store_version_rebuild",
    "tier_cube_run_gate",
]

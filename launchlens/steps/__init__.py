"""Individual steps of the daily pipeline, for tracing a report metric back to its source rows.

These views use the same operators as the jobs, so they match a run's intermediate results exactly.
"""

from launchlens.steps.views import (
    active_flag,
    align_to_launch,
    anchor_date_set,
    attach_details,
    attribute_box_spend,
    attribute_spin_spend,
    buyer_snapshots,
    category_flags,
    compact_tier_cube,
    conform_types,
    days_since_launch,
    dedupe_product_day,
    distinct_users,
    effective_end,
    exclude_suffix,
    expand_horizons,
    first_seen_launch,
    horizon_filter,
    latest_kpi_row,
    launch_lookback,
    ledger_spend,
    merge_results,
    modal_launch,
    modal_launch_row,
    month_end_anchors,
    nest_payer_curves,
    nest_tier_cube,
    normalize_tier,
    order_by_launch,
    order_detail_rows,
    product_lifespan,
    resolve_names,
    scan_bounds,
    scan_box_usage,
    scan_product_kpi,
    scan_spin_ledger,
    scan_tier_snapshot,
    select_products,
    spend_vector,
    summary_record,
    tier_rollup,
    unpivot_tier_methods,
    write_result_store,
)

__all__ = [
    "active_flag",
    "align_to_launch",
    "anchor_date_set",
    "attach_details",
    "attribute_box_spend",
    "attribute_spin_spend",
    "buyer_snapshots",
    "category_flags",
    "compact_tier_cube",
    "conform_types",
    "days_since_launch",
    "dedupe_product_day",
    "distinct_users",
    "effective_end",
    "exclude_suffix",
    "expand_horizons",
    "first_seen_launch",
    "horizon_filter",
    "latest_kpi_row",
    "launch_lookback",
    "ledger_spend",
    "merge_results",
    "modal_launch",
    "modal_launch_row",
    "month_end_anchors",
    "nest_payer_curves",
    "nest_tier_cube",
    "normalize_tier",
    "order_by_launch",
    "order_detail_rows",
    "product_lifespan",
    "resolve_names",
    "scan_bounds",
    "scan_box_usage",
    "scan_product_kpi",
    "scan_spin_ledger",
    "scan_tier_snapshot",
    "select_products",
    "spend_vector",
    "summary_record",
    "tier_rollup",
    "unpivot_tier_methods",
    "write_result_store",
]

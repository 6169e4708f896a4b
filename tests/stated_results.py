"""Map each job that produces an exact result to its reference SQL query."""

from launchlens import analysis, audits, plans, steps, streaming
from launchlens.analysis import sql as analysis_sql
from launchlens.audits import sql as audits_sql
from launchlens.plans import sql as plans_sql
from launchlens.steps import sql as steps_sql
from launchlens.streaming import sql as streaming_sql

REFERENCE_QUERIES = {
    plans.spin_summary: plans_sql.SPIN_SUMMARY,
    plans.box_summary: plans_sql.BOX_SUMMARY,
    plans.all_market_summary: plans_sql.ALL_MARKET_SUMMARY,
    plans.spin_tier_cube: plans_sql.SPIN_TIER_CUBE,
    plans.box_tier_cube: plans_sql.BOX_TIER_CUBE,
    plans.all_market_box_cube: plans_sql.ALL_MARKET_BOX_CUBE,
    plans.all_market_spin_cube: plans_sql.ALL_MARKET_SPIN_CUBE,
    plans.tier_cube_run_gate: plans_sql.WIDE_GATE_TIER_CUBE,
    plans.cube_from_daily_rows: plans_sql.UNFILTERED_BOX_CUBE,
    plans.batched_tier_cube: plans_sql.BATCHED_TIER_CUBE,
    plans.spin_payer_curve: plans_sql.SPIN_PAYER_CURVE,
    plans.box_payer_curve: plans_sql.BOX_PAYER_CURVE,
    plans.name_dimension: plans_sql.NAME_DIMENSION,
    plans.product_labels: plans_sql.PRODUCT_LABELS,
    plans.product_calendar: plans_sql.PRODUCT_CALENDAR,
    plans.buyer_daily_spend: plans_sql.BUYER_DAILY_SPEND,
    plans.buyer_totals: plans_sql.BUYER_TOTALS,
    plans.buyer_cumulative_spend: plans_sql.BUYER_CUMULATIVE_SPEND,
    plans.classify_buyers: plans_sql.CLASSIFIED_BUYERS,
    plans.buyer_day_upsert: plans_sql.BUYER_DAYS_AFTER_TWO_LOADS,
    plans.partitioned_warehouse_load: plans_sql.LOAD_OUTCOMES,
    plans.refresh_worklist: plans_sql.REFRESH_WORKLIST,
    plans.refresh_counts: plans_sql.REFRESH_COUNTS,
    plans.read_result_store: plans_sql.FLAT_RESULT_STORE,
    plans.incremental_refresh: plans_sql.REFRESHED_STORE,
    plans.store_version_rebuild: plans_sql.REBUILT_STORE,
    plans.settle_store: plans_sql.SETTLED_STORE,
    plans.resume_backfill: plans_sql.RESUMED_BACKFILL,
    plans.product_report: plans_sql.PRODUCT_REPORT,
    plans.quick_report: plans_sql.QUICK_REPORT,
    plans.boxes_only_report: plans_sql.BOXES_ONLY_REPORT,
    plans.export_report_json: plans_sql.EXPORTED_METRICS,
    plans.daily_run_sequence: plans_sql.STORE_AFTER_MISSED_DAYS,
    plans.catalog_mart_publish: plans_sql.MART_CONTENTS,
    plans.report_change_feed: plans_sql.TWO_WEEK_REPORT_DIFF,
    audits.source_validation: audits_sql.SOURCE_VALIDATION,
    audits.late_arrival_audit: audits_sql.LATE_ARRIVALS,
    audits.launch_votes: audits_sql.LAUNCH_VOTES,
    audits.anchor_date_coverage: audits_sql.ANCHOR_DATE_COVERAGE,
    audits.unattributed_spend: audits_sql.TRANSACTION_OUTCOMES,
    audits.market_user_gate: audits_sql.MARKET_GATE_COUNTS,
    audits.kpi_spend_reconciliation: audits_sql.KPI_SPEND_RECONCILIATION,
    audits.stale_store_audit: audits_sql.STALE_STORE_ENTRIES,
    audits.report_release_audit: audits_sql.RELEASE_FINDINGS,
    audits.tier_tag_reconciliation: audits_sql.TAGS_AGAINST_OUTLAY,
    analysis.launch_pace_ranking: analysis_sql.LAUNCH_PACE_RANKING,
    analysis.rerun_performance: analysis_sql.PRODUCT_RUNS,
    analysis.payer_mix_by_launch_month: analysis_sql.PAYER_MIX_BY_LAUNCH_MONTH,
    analysis.kpi_daily_increments: analysis_sql.KPI_DAILY_INCREMENTS,
    analysis.daily_market_activity: analysis_sql.DAILY_MARKET_ACTIVITY,
    analysis.top_spenders: analysis_sql.TOP_SPENDERS,
    analysis.spend_concentration: analysis_sql.SPEND_CONCENTRATION,
    analysis.buyer_cohort_retention: analysis_sql.BUYER_COHORT_RETENTION,
    analysis.payer_status_curve: analysis_sql.PAYER_STATUS_CURVE,
    analysis.monthly_spend_bridge: analysis_sql.MONTHLY_SPEND_BRIDGE,
    analysis.payer_survival: analysis_sql.PAYER_SURVIVAL,
    analysis.currency_balance_aging: analysis_sql.CURRENCY_STATEMENT,
    analysis.draw_depth_funnel: analysis_sql.DRAW_DEPTHS,
    analysis.launch_acquisition_value: analysis_sql.ARRIVAL_VALUES,
    analysis.category_tier_rollup: analysis_sql.CATEGORY_TIER_ROLLUP,
    analysis.tier_migration: analysis_sql.TIER_MIGRATION,
    analysis.tier_penetration: analysis_sql.TIER_PENETRATION,
    analysis.tier_at_purchase: analysis_sql.SPEND_BY_TIER_AT_PURCHASE,
    analysis.bucket_spend_tier: analysis_sql.MONTHLY_SPEND_TIERS,
    analysis.spend_based_tier_totals: analysis_sql.SPEND_BASED_TIER_TOTALS,
    analysis.tier_history: analysis_sql.TIER_SPELLS,
    analysis.tier_mix_projection: analysis_sql.TIER_MIX_PROJECTION,
    analysis.product_buyer_overlap: analysis_sql.PRODUCT_BUYER_OVERLAP,
    analysis.audience_groups: analysis_sql.AUDIENCE_GROUPS,
    analysis.next_product_flow: analysis_sql.NEXT_PRODUCT_FLOW,
    analysis.product_flow_rank: analysis_sql.PRODUCT_FLOW_RANK,
    streaming.stream_spin_summary: streaming_sql.CURRENT_SPIN_SUMMARY,
    streaming.stream_box_payer_curve: streaming_sql.BOX_CURVE_WITH_LAUNCH,
    streaming.stream_box_tier_cube: plans_sql.BOX_TIER_CUBE,
    streaming.stream_spin_buyer_totals: streaming_sql.SPIN_BUYER_TOTALS,
    streaming.stream_daily_box_spend: streaming_sql.DAILY_BOX_SPEND,
    streaming.stream_cross_family_days: streaming_sql.CROSS_FAMILY_DAYS,
    streaming.stream_current_tier: streaming_sql.CURRENT_TIERS,
    streaming.stream_tier_crossings: streaming_sql.TIER_CROSSINGS,
    steps.scan_product_kpi: plans_sql.MARKET_KPI_ROWS,
    steps.conform_types: steps_sql.PUBLISHED_KPI_ROWS,
    steps.launch_lookback: steps_sql.RECENT_KPI_ROWS,
    steps.exclude_suffix: steps_sql.DOMESTIC_BOX_ROWS,
    steps.select_products: steps_sql.WORKLIST_KPI_ROWS,
    steps.product_lifespan: steps_sql.KPI_ROWS_WITH_LIFESPAN,
    steps.first_seen_launch: steps_sql.SPIN_LAUNCHES,
    steps.modal_launch: steps_sql.BOX_LAUNCHES,
    steps.latest_kpi_row: steps_sql.LATEST_SPIN_ROWS,
    steps.modal_launch_row: steps_sql.LATEST_BOX_ROWS,
    steps.days_since_launch: steps_sql.KPI_ROWS_WITH_AGE,
    steps.month_end_anchors: steps_sql.TIER_ANCHORS,
    steps.effective_end: steps_sql.EFFECTIVE_ENDS,
    steps.anchor_date_set: audits_sql.ANCHOR_DATES,
    steps.scan_bounds: steps_sql.SCAN_BOUNDS,
    steps.align_to_launch: steps_sql.MATCHING_LAUNCH_KPI_ROWS,
    steps.horizon_filter: steps_sql.CURVE_KPI_ROWS,
    steps.dedupe_product_day: steps_sql.CURVE_DAYS,
    steps.active_flag: steps_sql.ACTIVE_FLAGS,
    steps.order_by_launch: steps_sql.LAUNCH_ORDER,
    steps.summary_record: steps_sql.SUMMARY_RECORDS,
    steps.scan_spin_ledger: steps_sql.LEDGER_ON_SELLING_DAYS,
    steps.scan_box_usage: steps_sql.USAGE_ON_SELLING_DAYS,
    steps.scan_tier_snapshot: steps_sql.ANCHOR_SNAPSHOTS,
    steps.normalize_tier: steps_sql.MARKET_SNAPSHOTS,
    steps.ledger_spend: steps_sql.LEDGER_DEBITS,
    steps.attribute_spin_spend: steps_sql.SPIN_PURCHASES,
    steps.attribute_box_spend: steps_sql.BOX_PURCHASES,
    steps.distinct_users: steps_sql.MARKET_USERS_AND_BUYERS,
    steps.buyer_snapshots: steps_sql.BUYER_SNAPSHOTS,
    steps.unpivot_tier_methods: steps_sql.BUYERS_BY_METHOD,
    steps.spend_vector: steps_sql.BUYER_SPEND_VECTORS,
    steps.expand_horizons: steps_sql.BUYERS_BY_HORIZON,
    steps.tier_rollup: plans_sql.TIER_CUBE,
    steps.order_detail_rows: steps_sql.NUMBERED_DETAIL_ROWS,
    steps.nest_tier_cube: steps_sql.NESTED_TIER_CUBES,
    steps.nest_payer_curves: steps_sql.NESTED_PAYER_CURVES,
    steps.merge_results: steps_sql.MERGED_ENTRIES,
    steps.write_result_store: steps_sql.STORED_DETAILS,
    steps.compact_tier_cube: steps_sql.COMPACT_STORED_CUBES,
    steps.attach_details: steps_sql.REPORTED_STORED_DETAILS,
    steps.resolve_names: steps_sql.DISPLAY_NAMES,
    steps.category_flags: steps_sql.PRODUCT_CATEGORY_FLAGS,
}

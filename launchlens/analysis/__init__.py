"""Analyses that supplement the daily report, built on the same sales, buyer and tier data."""

from launchlens.analysis.audiences import (
    approx_similar_audiences,
    audience_groups,
    next_product_flow,
    product_buyer_overlap,
    product_flow_rank,
)
from launchlens.analysis.journeys import draw_depth_funnel, launch_acquisition_value
from launchlens.analysis.launches import (
    daily_market_activity,
    kpi_daily_increments,
    launch_pace_ranking,
    payer_mix_by_launch_month,
    rerun_performance,
)
from launchlens.analysis.sketches import (
    approx_buyer_reach,
    approx_cumulative_buyers,
    approx_heavy_reasons,
    approx_spend_quantiles,
)
from launchlens.analysis.spenders import (
    buyer_cohort_retention,
    currency_balance_aging,
    monthly_spend_bridge,
    payer_status_curve,
    payer_survival,
    spend_concentration,
    top_spenders,
)
from launchlens.analysis.tiers import (
    bucket_spend_tier,
    category_tier_rollup,
    spend_based_tier_totals,
    tier_at_purchase,
    tier_history,
    tier_migration,
    tier_mix_projection,
    tier_penetration,
)

__all__ = [
    "approx_buyer_reach",
    "approx_cumulative_buyers",
    "approx_heavy_reasons",
    "approx_similar_audiences",
    "approx_spend_quantiles",
    "audience_groups",
    "bucket_spend_tier",
    "buyer_cohort_retention",
    "category_tier_rollup",
    "currency_balance_aging",
    "daily_market_activity",
    "draw_depth_funnel",
    "kpi_daily_increments",
    "launch_acquisition_value",
    "launch_pace_ranking",
    "monthly_spend_bridge",
    "next_product_flow",
    "payer_mix_by_launch_month",
    "payer_status_curve",
    "payer_survival",
    "product_buyer_overlap",
    "product_flow_rank",
    "rerun_performance",
    "spend_based_tier_totals",
    "spend_concentration",
    "tier_at_purchase",
    "tier_history",
    "tier_migration",
    "tier_mix_projection",
    "tier_penetration",
    "top_spenders",
]

"""Data quality checks on the inputs, and audits of the rows that the report includes and excludes."""

from launchlens.audits.attribution import box_name_matching, tier_tag_reconciliation
from launchlens.audits.inputs import (
    anchor_date_coverage,
    late_arrival_audit,
    launch_votes,
    source_validation,
)
from launchlens.audits.results import (
    kpi_spend_reconciliation,
    market_user_gate,
    report_release_audit,
    stale_store_audit,
    unattributed_spend,
)

__all__ = [
    "anchor_date_coverage",
    "box_name_matching",
    "kpi_spend_reconciliation",
    "late_arrival_audit",
    "launch_votes",
    "market_user_gate",
    "report_release_audit",
    "source_validation",
    "stale_store_audit",
    "tier_tag_reconciliation",
    "unattributed_spend",
]

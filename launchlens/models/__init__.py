"""Forecasting, scoring and estimation models trained on historical warehouse data."""

from launchlens.models.payers import (
    buyer_segments,
    next_month_tier,
    payer_value_forecast,
    product_recommendations,
    repeat_purchase_propensity,
)

__all__ = [
    "buyer_segments",
    "next_month_tier",
    "payer_value_forecast",
    "product_recommendations",
    "repeat_purchase_propensity",
]

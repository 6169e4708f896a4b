"""Run settings and shared constants."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

SPIN = "spin"
BOX = "box"
FAMILIES = (SPIN, BOX)

# A product is a spin or a box. A sale is one product in one market.
PRODUCT_KEY = ["family", "product_id"]
SALE_KEY = ["family", "product_id", "country"]
# user_id comes first because sorts are fastest when the leading key has high cardinality.
MARKET_USER_KEY = ["user_id", "country"]


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. Jobs never read the system clock, so the same settings give the same results.

    Attributes:
        run_date: The logical date of the run. All other dates are computed relative to it.
        market: The country code to report on.
        lookback_months: Only products with a recorded launch within this many months are reported.
        lag_days: The warehouse's ingestion lag for a day's transactions, in days.
        fixed_cutoff: An explicit inclusive cutoff date that overrides ``run_date`` minus ``lag_days``.
        active_days: A product is active (on sale) if its latest metrics are at most this many days old.
        horizon: The last day since launch that cubes and curves report individually.
        excluded_suffix: Boxes whose name ends with this suffix are excluded as belonging to another market's shop.
        allowed_boxes: Allowlist of boxes that are reported even if they match ``excluded_suffix``.
        store_version: The format version of the result store. Incrementing it triggers a rebuild.
        prior_store_market: The market the ``prior_store`` table was computed for. Only its store is seeded from it.
    """

    run_date: date = date(2024, 6, 30)
    market: str = "JP"
    lookback_months: int = 36
    lag_days: int = 2
    fixed_cutoff: date | None = None
    active_days: int = 3
    horizon: int = 60
    excluded_suffix: str | None = "KR"
    allowed_boxes: tuple[str, ...] = ("Mossling_KR",)
    store_version: int = 8
    prior_store_market: str | None = "JP"

    def __post_init__(self) -> None:
        for name in ("lookback_months", "lag_days", "active_days", "horizon"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def cutoff(self) -> date:
        """The last transaction date to include."""
        return self.fixed_cutoff or self.run_date - timedelta(days=self.lag_days)

    @property
    def active_since(self) -> date:
        """The activity threshold: products with metrics on or after this date are on sale."""
        return self.run_date - timedelta(days=self.active_days)


DEFAULT_SETTINGS = Settings()

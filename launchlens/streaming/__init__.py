"""Tables updated incrementally with Structured Streaming.

Each ``live_*`` function takes streaming DataFrames from any source and returns a ``LiveTable``. Each ``stream_*``
job runs one against the warehouse files, and resumes from its checkpoint when rerun with the same ``live_folder``.

Data can arrive weeks late and must still be included, so no stream sets a watermark. State consists of one small
row per output key and is stored in RocksDB.
"""

from launchlens.streaming.products import (
    stream_box_payer_curve,
    stream_box_tier_cube,
    stream_daily_box_spend,
    stream_spin_summary,
)
from launchlens.streaming.users import (
    stream_cross_family_days,
    stream_current_tier,
    stream_spin_buyer_totals,
    stream_tier_crossings,
)

__all__ = [
    "stream_box_payer_curve",
    "stream_box_tier_cube",
    "stream_cross_family_days",
    "stream_current_tier",
    "stream_daily_box_spend",
    "stream_spin_buyer_totals",
    "stream_spin_summary",
    "stream_tier_crossings",
]

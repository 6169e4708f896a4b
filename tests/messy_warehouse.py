"""Generate a random warehouse with far more data quality issues than a real one. All IDs, names and values are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

from tests.warehouses import (
    RUN_DAY,
    day,
    make_debit_row,
    make_stored_entry,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)

# Spin ID, box name, launch day and last day. Day 0 is 2024-03-15, and the lookback window starts on day -989.
SALES = [
    (7, "Plain", 0, 20),
    (70, "plain", 0, 60),
    (0, "7", -40, 35),
    (417, 'Quote " and \\ 🎏', 30, 106),
    (585, "疾風 Long", -200, -60),
    (11, "Mossling_KR", 80, 104),
    (12, "Foreign_KR", 75, 103),
    (13, "Ends In The Gap", 70, 95),
    (14, "After Cutoff", 106, 106),
    (15, "Straddles", -1010, -900),
    (16, "Too Old", -1100, -1080),
    (-1, "", -76, -50),
    (9_000_000_000_000_000_001, "Month End ", -15, 10),
    (18, "Year Before", -366, -340),
]
# User IDs large enough to collide if cast to double.
USERS = [90_000_000_000_000_001 + i for i in range(40)]
MARKETS = ["JP"] * 12 + ["KR", "KR", "KR", "jp", "JP ", "", None]
TAGS = [
    None,
    "Lv_0",
    "Non-Paid",
    *(f"Lv_{n}" for n in range(1, 8)),
    "Lv_1",
    "Lv_10",
    "lv_3",
    "",
    '査定"🎏',
]
AMOUNTS = [
    None,
    0.0,
    0.25,
    -0.75,
    1.75,
    -60.5,
    60.0,
    300.0,
    1200.0,
    1800.0,
    6500.25,
    30000.0,
]


def _generate_kpi_rows(
    rng: random.Random, product, launch_day: int, last_day: int
) -> list[dict]:
    rows = []
    for market, launch_lag in (("JP", 0), ("KR", 3)):
        for age in range(last_day - launch_day - launch_lag + 1):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3]) if age else 1):
                metrics = {
                    "total_users": rng.choice([None, age, age, age + 1]),
                    "total_amount": rng.choice(
                        [None, age * 90.25, age * 100.75, age * 100.75]
                    ),
                    **{
                        name: rng.choice([None, 1, 2])
                        for name in ("new_users", "return_users")
                    },
                    **{
                        name: rng.choice(AMOUNTS)
                        for name in ("new_amount", "return_amount")
                    },
                    "spin_type": rng.choice([None, "wheel", "ladder"]),
                }
                recorded_launch = (
                    None
                    if rng.random() < 0.03
                    else launch_day + launch_lag + max(age - 60, 0)
                )
                country = rng.choice(MARKETS) if age and rng.random() < 0.05 else market
                rows += make_kpi_rows(
                    product,
                    [launch_day + launch_lag + age],
                    recorded_launch,
                    country,
                    **metrics,
                ) * rng.choice([1, 1, 1, 2])
    return rows


def _sample_user_id(rng: random.Random) -> int | None:
    """Sample a nullable user ID, skewed so that the first user accounts for about a third of all rows."""
    return USERS[0] if rng.random() < 1 / 3 else rng.choice([*USERS, None])


def _generate_transactions(rng: random.Random) -> tuple[list[dict], list[dict]]:
    ledger, usage = [], []
    for _ in range(1200):
        spin_id, box_name, launch_day, last_day = rng.choice(SALES)
        user_id = _sample_user_id(rng)
        lag = rng.choice([0, 0, 0, 0, 1, 1, 2, 25])
        event_day = min(rng.randint(launch_day - 3, last_day + 3), RUN_DAY - 1)
        reason = rng.choice(
            [
                *[f"{spin_id}"] * 12,
                f"00{spin_id}",
                f" {spin_id} ",
                f"{spin_id}.0",
                f"+{spin_id}",
                f"{spin_id}\n",
            ]
        )
        reason = rng.choice([*[reason] * 20, "", " ", "gift", "9" * 24, "７", None])
        num_copies = rng.choice([1, 1, 1, 2])
        ledger += [
            make_debit_row(
                user_id,
                reason,
                event_day,
                rng.choice(AMOUNTS),
                rng.choice([*[0] * 12, 1, 2, None]),
                lag,
            )
        ] * num_copies
        raw_name = rng.choice(
            [*[box_name] * 16, box_name.upper(), f" {box_name}", "No Launch", None]
        )
        usage += [
            make_usage_row(
                rng.choice([user_id, _sample_user_id(rng)]),
                raw_name,
                event_day,
                rng.choice(AMOUNTS),
                rng.choice(MARKETS),
                lag,
            )
        ] * num_copies
    return ledger, usage


def _generate_snapshots(rng: random.Random) -> list[dict]:
    month_ends = [
        day_offset
        for day_offset in range(-1200, RUN_DAY)
        if (day(day_offset) + timedelta(days=1)).day == 1
    ]
    snapshot_days = month_ends + [
        launch_day + offset
        for _, _, launch_day, _ in SALES[:-1]
        for offset in (0, 0, -1)
    ]
    return [
        make_snapshot_row(
            _sample_user_id(rng),
            rng.choice(snapshot_days),
            rng.choice(TAGS),
            rng.choice(MARKETS),
        )
        for _ in range(3000)
    ]


def generate_messy_tables(seed: int = 5) -> dict[str, list]:
    """Generate rows for every warehouse table, keyed by table name."""
    rng = random.Random(seed)
    ledger, usage = _generate_transactions(rng)
    unsorted_details = {
        "level": {
            "period": {
                "total": {
                    "Non-Paid": {"u": 2, "uc": 5},
                    "Lv_1": {"u": 1, "uc": 0},
                    "": {"u": 1, "uc": 1},
                }
            },
            "1m": {
                "2": {"Lv_2": {"u": 1, "uc": -3}},
                "10": {"Lv_2": {"u": 1, "uc": 4}},
            },
        },
        "npu_dn": {"10": [3, 4], "2": [1, 2]},
        "ret_dn": {},
    }
    name_rows = [
        ("7", "Head"),
        ("7", "Head"),
        (" 7.9 ", "Seven"),
        ("070", " "),
        ("4.17E+2", "回転"),
        ("-0.5", "Zero"),
    ]
    name_rows += [("\t585.", "Early"), ("585", ""), ("585", None)]
    name_rows += [
        (raw_id, "Skipped")
        for raw_id in ("NaN", "1e400", "1e19", "11d", "0x0c", "", None)
    ]
    return {
        "spin_kpi": [
            row
            for spin_id, _, *days in SALES
            for row in _generate_kpi_rows(rng, spin_id, *days)
        ]
        + make_kpi_rows(None, [1, 2]),
        "box_kpi": [
            *(
                row
                for _, box_name, *days in SALES
                for row in _generate_kpi_rows(rng, box_name, *days)
            ),
            *make_kpi_rows(None, [1, 2]),
            *make_kpi_rows("No Launch", [1, 2], launch=None),
            *make_kpi_rows("No Launch", [3, 4], launch=1),
            *make_kpi_rows("Launch After End", [1, 2], launch=9),
        ],
        "spin_ledger": ledger,
        "box_usage": usage,
        "tier_snapshot": _generate_snapshots(rng),
        "product_names": [
            (row_no, *row) for row_no, row in enumerate(name_rows, start=1)
        ],
        "name_overrides": [
            ("spin", "70", "Seventy"),
            ("box", "7", ""),
            ("box", "417", "Misfiled"),
        ],
        "category_rules": [
            ("spin", "outfit", "suffix", "7"),
            ("spin", "outfit", "exact", "417"),
            ("spin", "gilded", "prefix", "7"),
            ("box", "vehicle", "prefix", "疾風"),
            ("box", "relic", "exact", "P_ain"),
            ("box", "streamer", "regex", "Plain"),
            ("box", "unheard-of", "exact", "Plain"),
        ],
        "prior_store": [
            make_stored_entry("spin", "7") | unsorted_details,
            make_stored_entry("spin", "417"),
            make_stored_entry("spin", "70", version=7),
            make_stored_entry("box", "Plain", version=7),
            make_stored_entry("box", "Plain") | {"level": None},
            make_stored_entry("box", "plain", version=11),
            make_stored_entry("box", "Withdrawn") | unsorted_details | {"level": {}},
        ],
    }

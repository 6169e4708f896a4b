"""Reference DuckDB SQL for the expected output of each step under the default settings."""

from launchlens.plans.sql import (
    ACTIVE_SINCE,
    BUYER_CUMULATIVE_SPEND,
    CLASSIFIED_BUYERS,
    CUTOFF,
    FRESH_METRICS,
    MEASURES_DESC_ORDER,
    LAUNCH_ROWS,
    MARKET_KPI_ROWS,
    MEASURES,
    NAMED_LEAF,
    PAIR_LEAF,
    PRODUCT_ANCHORS,
    PRODUCT_CALENDAR,
    PRODUCT_LABELS,
    PURCHASES,
    QUICK_REPORT,
    REFRESH_WORKLIST,
    REFRESHED_STORE,
    REPORT_HEADLINES,
    STORED_ENTRIES,
    STORED_METRICS,
    SUMMARY,
    TIER_CUBE,
    TAG_TO_TIER_EXPR,
    TIERED_PURCHASES,
    TRUNCATED_MEASURES,
    with_json_details_sql,
)

PUBLISHED_KPI_ROWS = f"""
SELECT family, product_id, country, CAST(dt AS VARCHAR) AS dt, CAST(recorded_launch AS VARCHAR) AS recorded_launch,
       {TRUNCATED_MEASURES}, spin_type
FROM ({MARKET_KPI_ROWS})"""

RECENT_KPI_ROWS = (
    f"SELECT * FROM ({MARKET_KPI_ROWS}) WHERE recorded_launch >= DATE '2021-06-30'"
)

DOMESTIC_BOX_ROWS = f"""
SELECT * FROM ({MARKET_KPI_ROWS})
WHERE family = 'box' AND (NOT ends_with(product_id, 'KR') OR product_id = 'Mossling_KR')"""

WORKLIST_KPI_ROWS = f"SELECT * FROM ({MARKET_KPI_ROWS}) SEMI JOIN ({REFRESH_WORKLIST}) USING (family, product_id)"

KPI_ROWS_WITH_LIFESPAN = f"""
SELECT *, min(dt) OVER sale AS first_dt, max(dt) OVER sale AS end_date
FROM ({MARKET_KPI_ROWS}) WINDOW sale AS (PARTITION BY family, product_id)"""

SPIN_LAUNCHES = (
    f"SELECT product_id, launch FROM ({PRODUCT_CALENDAR}) WHERE family = 'spin'"
)
BOX_LAUNCHES = (
    f"SELECT product_id, launch FROM ({PRODUCT_CALENDAR}) WHERE family = 'box'"
)
LATEST_SPIN_ROWS = f"SELECT product_id, dt, {MEASURES}, spin_type FROM ({LAUNCH_ROWS}) WHERE family = 'spin'"
LATEST_BOX_ROWS = f"SELECT product_id, launch, dt, {MEASURES} FROM ({LAUNCH_ROWS}) WHERE family = 'box'"

KPI_ROWS_WITH_AGE = f"""
SELECT k.*, launch, CAST(dt - launch AS INTEGER) AS day_n
FROM ({MARKET_KPI_ROWS}) k JOIN ({PRODUCT_CALENDAR}) USING (family, product_id)"""

TIER_ANCHORS = (
    f"SELECT family, product_id, launch, anchor_3m, anchor_1m FROM ({PRODUCT_CALENDAR})"
)
EFFECTIVE_ENDS = (
    f"SELECT family, product_id, end_date, eff_end FROM ({PRODUCT_CALENDAR})"
)

SCAN_BOUNDS = f"""
SELECT family, coalesce(min(launch), {CUTOFF}) AS scan_from, coalesce(max(eff_end), {CUTOFF}) AS scan_to
FROM (SELECT unnest(['spin', 'box']) AS family) LEFT JOIN ({PRODUCT_CALENDAR}) USING (family) GROUP BY family"""

MATCHING_LAUNCH_KPI_ROWS = f"SELECT * EXCLUDE (launch) FROM ({KPI_ROWS_WITH_AGE}) WHERE recorded_launch = launch"
CURVE_KPI_ROWS = f"SELECT * FROM ({MATCHING_LAUNCH_KPI_ROWS}) WHERE dt - recorded_launch BETWEEN 0 AND 60 AND dt <= {CUTOFF}"

CURVE_DAYS = f"""
SELECT * EXCLUDE (country, recorded_launch) FROM ({CURVE_KPI_ROWS})
QUALIFY row_number() OVER (PARTITION BY family, product_id, dt ORDER BY {MEASURES_DESC_ORDER}) = 1"""

ACTIVE_FLAGS = f"SELECT family, product_id, last_dt, last_dt >= {ACTIVE_SINCE} AS active FROM ({SUMMARY})"
LAUNCH_ORDER = f"SELECT family, product_id, launch, position FROM ({SUMMARY})"

SUMMARY_RECORDS = f"""
SELECT family, product_id, position, spin_type, launch, end_date, days, active,
       total_u, total_uc, npu_u, npu_uc, ret_u, ret_uc
FROM ({REPORT_HEADLINES})"""

LEDGER_ON_SELLING_DAYS = f"""
SELECT * FROM spin_ledger
WHERE EXISTS (SELECT 1 FROM ({PRODUCT_CALENDAR}) WHERE family = 'spin' AND dt BETWEEN launch AND eff_end)"""

USAGE_ON_SELLING_DAYS = f"""
SELECT * FROM box_usage u
WHERE u.country = 'JP'
  AND EXISTS (SELECT 1 FROM ({PRODUCT_CALENDAR}) WHERE family = 'box' AND dt BETWEEN launch AND eff_end)"""

MARKET_SNAPSHOTS = f"""
SELECT user_id, country, dt, {TAG_TO_TIER_EXPR} AS pay_level
FROM tier_snapshot WHERE country = 'JP' AND user_id IS NOT NULL"""

ANCHOR_SNAPSHOTS = (
    f"SELECT * FROM ({MARKET_SNAPSHOTS}) SEMI JOIN ({PRODUCT_ANCHORS}) USING (dt)"
)
BUYER_SNAPSHOTS = (
    f"SELECT * FROM ({ANCHOR_SNAPSHOTS}) SEMI JOIN ({PURCHASES}) USING (user_id)"
)

LEDGER_DEBITS = """
SELECT user_id, dt, reason_id, abs(coalesce(delta, 0)) AS spend
FROM spin_ledger WHERE direction = 0 AND user_id IS NOT NULL"""

SPIN_PURCHASES = f"SELECT product_id, user_id, dt, day_n, spend FROM ({PURCHASES}) WHERE family = 'spin'"
BOX_PURCHASES = f"SELECT product_id, user_id, dt, day_n, spend FROM ({PURCHASES}) WHERE family = 'box'"

MARKET_USERS_AND_BUYERS = f"""
SELECT user_id, s.user_id IS NOT NULL AS in_market, p.user_id IS NOT NULL AS is_buyer
FROM (SELECT DISTINCT user_id FROM ({ANCHOR_SNAPSHOTS})) s
FULL JOIN (SELECT DISTINCT user_id FROM ({PURCHASES})) p USING (user_id)"""

BUYERS_BY_METHOD = f"""
SELECT family, product_id, user_id, first_day, total,
       unnest(['period', '3m', '1m']) AS method, unnest([lv_period, lv_3m, lv_1m]) AS pay_level
FROM ({CLASSIFIED_BUYERS})"""

BUYER_SPEND_VECTORS = f"""
SELECT family, product_id, user_id, lv_period, lv_3m, lv_1m, c.first_day, list_append(cum_spend, c.total) AS spends
FROM ({CLASSIFIED_BUYERS}) c JOIN ({BUYER_CUMULATIVE_SPEND}) USING (family, product_id, user_id)"""

BUYERS_BY_HORIZON = f"""
SELECT family, product_id, user_id, lv_period, lv_3m, lv_1m,
       CASE WHEN n = -1 THEN 'total' ELSE CAST(n AS VARCHAR) END AS d_preset, sum(spend) AS spend
FROM (SELECT *, unnest(range(-1, 61)) AS n FROM ({TIERED_PURCHASES}) WHERE in_market)
WHERE n = -1 OR day_n <= n GROUP BY ALL"""

NUMBERED_DETAIL_ROWS = f"""
SELECT family, product_id, 'level' AS detail, method, d_preset, pay_level, users, total_uc,
       CAST(row_number() OVER (PARTITION BY family, product_id ORDER BY method, d_preset, pay_level) AS INTEGER)
           AS position
FROM ({TIER_CUBE})
UNION ALL
SELECT family, product_id, section, NULL, d_preset, NULL, users, spend,
       CAST(row_number() OVER (PARTITION BY family, product_id, section ORDER BY CAST(d_preset AS INTEGER)) AS INTEGER)
FROM ({FRESH_METRICS}) WHERE section IN ('npu_dn', 'ret_dn')"""

_FRESH_DETAILS = with_json_details_sql(
    f"SELECT family, product_id FROM ({PRODUCT_CALENDAR})", FRESH_METRICS, NAMED_LEAF
)
NESTED_TIER_CUBES = (
    f"SELECT family, product_id, level FROM ({_FRESH_DETAILS}) WHERE level <> '{{}}'"
)
NESTED_PAYER_CURVES = f"SELECT family, product_id, npu_dn, ret_dn FROM ({_FRESH_DETAILS}) WHERE npu_dn <> '{{}}'"

MERGED_ENTRIES = f"SELECT * EXCLUDE (origin) FROM ({REFRESHED_STORE})"

_STORED_PRODUCTS = f"SELECT family, product_id, version FROM ({STORED_ENTRIES})"
STORED_DETAILS = with_json_details_sql(_STORED_PRODUCTS, STORED_METRICS, NAMED_LEAF)

COMPACT_STORED_CUBES = f"""
SELECT family, product_id, level FROM ({with_json_details_sql(_STORED_PRODUCTS, STORED_METRICS, PAIR_LEAF)})"""

REPORTED_STORED_DETAILS = (
    f"SELECT family, product_id, level, npu_dn, ret_dn FROM ({QUICK_REPORT})"
)
DISPLAY_NAMES = f"SELECT family, product_id, name, name_source FROM ({PRODUCT_LABELS})"
PRODUCT_CATEGORY_FLAGS = f"SELECT * EXCLUDE (name, name_source) FROM ({PRODUCT_LABELS})"

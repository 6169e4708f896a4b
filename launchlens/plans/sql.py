"""Reference DuckDB SQL for the expected output of the report jobs under the default settings.

The queries are direct, unoptimized translations of the definitions and are used to verify the jobs'
algorithms. They expect the warehouse tables to be registered as views.
"""

CUTOFF = "DATE '2024-06-28'"
ACTIVE_SINCE = "DATE '2024-06-27'"
TIER_LIST = "['Non-Paid', 'Lv_1', 'Lv_2', 'Lv_3', 'Lv_4', 'Lv_5', 'Lv_6', 'Lv_7']"
TAG_TO_TIER_EXPR = (
    "CASE WHEN tier_tag IS NULL OR tier_tag = 'Lv_0' THEN 'Non-Paid' ELSE tier_tag END"
)
TIER_DESC_ORDER = (
    f"list_position({TIER_LIST}, pay_level) DESC NULLS LAST, pay_level DESC"
)
REASON_TO_SPIN_ID_EXPR = (
    "CASE WHEN regexp_full_match(reason_id, ' *[0-9]+ *') "
    "THEN CAST(TRY_CAST(trim(reason_id, ' ') AS BIGINT) AS VARCHAR) END"
)
MEASURES_DESC_ORDER = """
    total_users DESC NULLS LAST, total_amount DESC NULLS LAST, new_users DESC NULLS LAST,
    new_amount DESC NULLS LAST, return_users DESC NULLS LAST, return_amount DESC NULLS LAST,
    spin_type DESC NULLS LAST"""
MEASURES = (
    "total_users, total_amount, new_users, new_amount, return_users, return_amount"
)
TRUNCATED_MEASURES = """
    total_users, CAST(trunc(total_amount) AS BIGINT) AS total_amount,
    new_users, CAST(trunc(new_amount) AS BIGINT) AS new_amount,
    return_users, CAST(trunc(return_amount) AS BIGINT) AS return_amount"""
CATEGORY_FLAGS = (
    "cat_streamer, cat_cartoon, cat_outfit, cat_gilded, cat_vehicle, cat_relic"
)

KPI_ROWS = f"""
SELECT 'spin' AS family, CAST(product_id AS VARCHAR) AS product_id, country, dt, recorded_launch, {MEASURES}, spin_type
FROM spin_kpi WHERE product_id IS NOT NULL
UNION ALL
SELECT 'box', product_id, country, dt, recorded_launch, {MEASURES}, NULL
FROM box_kpi WHERE product_id IS NOT NULL"""

MARKET_KPI_ROWS = f"SELECT * FROM ({KPI_ROWS}) WHERE country = 'JP'"


def _launch_rows_sql(kpi: str) -> str:
    """Select the latest KPI row for the launch of each product and market, adding ``launch`` and ``end_date``."""
    return f"""
    SELECT * FROM (
        SELECT *,
               CASE WHEN family = 'spin' THEN min(dt) OVER sale ELSE recorded_launch END AS launch,
               max(dt) OVER sale AS end_date,
               CASE WHEN family = 'spin' THEN 0
                    ELSE count(*) OVER (PARTITION BY family, product_id, country, recorded_launch) END AS votes
        FROM ({kpi}) WHERE country IS NOT NULL
        WINDOW sale AS (PARTITION BY family, product_id, country))
    QUALIFY row_number() OVER (
        PARTITION BY family, product_id, country
        ORDER BY votes DESC, launch NULLS FIRST, dt DESC, {MEASURES_DESC_ORDER}) = 1"""


def _all_summaries_sql(kpi: str, run_date: str) -> str:
    recent_kpi = f"SELECT * FROM ({kpi}) WHERE recorded_launch >= DATE '{run_date}' - INTERVAL 36 MONTH"
    return f"""
    SELECT family, product_id, country, spin_type, launch, end_date, dt AS last_dt,
           CAST(end_date - launch AS INTEGER) AS duration, {TRUNCATED_MEASURES}
    FROM ({_launch_rows_sql(recent_kpi)})"""


def _market_summary_sql(kpi: str, run_date: str) -> str:
    return f"""
    SELECT * EXCLUDE (country),
           CAST(row_number() OVER (PARTITION BY family ORDER BY launch DESC, product_id) AS INTEGER) AS position
    FROM ({_all_summaries_sql(kpi, run_date)})
    WHERE country = 'JP' AND (family = 'spin' OR NOT ends_with(product_id, 'KR') OR product_id = 'Mossling_KR')"""


def _calendars_sql(kpi: str, cutoff: str) -> str:
    return f"""
    SELECT family, product_id, country, launch, end_date, least(end_date, {cutoff}) AS eff_end,
           last_day(launch - INTERVAL 3 MONTH) AS anchor_3m, last_day(launch - INTERVAL 1 MONTH) AS anchor_1m
    FROM ({_launch_rows_sql(kpi)})"""


LAUNCH_ROWS = _launch_rows_sql(MARKET_KPI_ROWS)
SUMMARY = _market_summary_sql(KPI_ROWS, "2024-06-30")

SPIN_SUMMARY = f"""
SELECT product_id, position, spin_type, launch, end_date, last_dt, duration, {MEASURES}
FROM ({SUMMARY}) WHERE family = 'spin'"""

BOX_SUMMARY = f"""
SELECT product_id, position, launch, end_date, last_dt, duration, {MEASURES}
FROM ({SUMMARY}) WHERE family = 'box'"""

ALL_MARKET_SUMMARY = f"""
SELECT * EXCLUDE (spin_type),
       CAST(launch - min(launch) OVER same_product AS INTEGER) AS launch_lag,
       CAST(count(*) OVER same_product AS INTEGER) AS markets
FROM ({_all_summaries_sql(KPI_ROWS, "2024-06-30")})
WINDOW same_product AS (PARTITION BY family, product_id)"""

ALL_MARKET_CALENDAR = _calendars_sql(KPI_ROWS, CUTOFF)
PRODUCT_CALENDAR = (
    f"SELECT * EXCLUDE (country) FROM ({ALL_MARKET_CALENDAR}) WHERE country = 'JP'"
)

NAME_DIMENSION = r"""
WITH numbered AS (
    SELECT row_no, name, TRY_CAST(trunc(TRY_CAST(regexp_extract(
        raw_id, '^[\s\pZ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\pZ]*$', 1) AS DOUBLE)) AS BIGINT) AS id
    FROM product_names WHERE row_no >= 3 AND name <> '')
SELECT CAST(id AS VARCHAR) AS product_id, name, row_no FROM numbered WHERE id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY id)"""

PRODUCT_CATEGORIES = f"""
SELECT DISTINCT p.family, p.product_id, r.category
FROM (SELECT DISTINCT family, product_id FROM ({KPI_ROWS})) p
JOIN category_rules r ON r.family = p.family AND (
    (r.kind = 'exact' AND p.product_id = r.pattern)
    OR (r.kind = 'prefix' AND starts_with(p.product_id, r.pattern))
    OR (r.kind = 'suffix' AND ends_with(p.product_id, r.pattern)))
WHERE r.category IN ('streamer', 'cartoon', 'outfit', 'gilded', 'vehicle', 'relic')"""

PRODUCT_LABELS = f"""
SELECT p.family, p.product_id, coalesce(o.name, s.name, p.product_id) AS name,
       CASE WHEN o.name IS NOT NULL THEN 'override' WHEN s.name IS NOT NULL THEN 'sheet' ELSE 'id' END AS name_source,
       count(*) FILTER (category = 'streamer') > 0 AS cat_streamer,
       count(*) FILTER (category = 'cartoon') > 0 AS cat_cartoon,
       count(*) FILTER (category = 'outfit') > 0 AS cat_outfit,
       count(*) FILTER (category = 'gilded') > 0 AS cat_gilded,
       count(*) FILTER (category = 'vehicle') > 0 AS cat_vehicle,
       count(*) FILTER (category = 'relic') > 0 AS cat_relic
FROM (SELECT DISTINCT family, product_id FROM ({KPI_ROWS})) p
LEFT JOIN name_overrides o ON o.family = p.family AND o.product_id = p.product_id
LEFT JOIN ({NAME_DIMENSION}) s ON p.family = 'spin' AND s.product_id = p.product_id
LEFT JOIN ({PRODUCT_CATEGORIES}) c ON c.family = p.family AND c.product_id = p.product_id
GROUP BY p.family, p.product_id, o.name, s.name"""

TRANSACTIONS = f"""
SELECT 'spin' AS family, {REASON_TO_SPIN_ID_EXPR} AS product_id, 'JP' AS country, user_id, dt, loaded_at,
       abs(coalesce(delta, 0)) AS spend
FROM spin_ledger WHERE direction = 0 AND user_id IS NOT NULL
UNION ALL
SELECT 'box', product_id, country, user_id, dt, loaded_at, trunc(coalesce(amount, 0))
FROM box_usage WHERE user_id IS NOT NULL"""

_MATCHED_TRANSACTIONS = f"""
SELECT *, CAST(dt - launch AS INTEGER) AS day_n
FROM ({TRANSACTIONS}) JOIN ({ALL_MARKET_CALENDAR}) USING (family, product_id, country)"""

ALL_MARKET_PURCHASES = (
    f"SELECT * FROM ({_MATCHED_TRANSACTIONS}) WHERE dt BETWEEN launch AND eff_end"
)
PURCHASES = f"SELECT * FROM ({ALL_MARKET_PURCHASES}) WHERE country = 'JP'"

BUYER_DAILY_SPEND = f"""
SELECT family, product_id, user_id, dt, day_n, count(*) AS purchases, sum(spend) AS spend
FROM ({PURCHASES}) GROUP BY ALL"""

BUYER_TOTALS = f"""
SELECT family, product_id, user_id, min(dt) AS first_dt, min(day_n) AS first_day, max(day_n) AS last_day,
       count(*) AS purchase_days, sum(spend) AS total
FROM ({BUYER_DAILY_SPEND}) GROUP BY ALL"""

BUYER_CUMULATIVE_SPEND = f"""
SELECT family, product_id, user_id, first_day, list(so_far ORDER BY n) AS cum_spend, total
FROM (SELECT family, product_id, user_id, n, min(day_n) AS first_day, sum(spend) AS total,
             sum(CASE WHEN day_n <= n THEN spend ELSE 0 END) AS so_far
      FROM (SELECT *, unnest(range(61)) AS n FROM ({BUYER_DAILY_SPEND})) GROUP BY ALL)
GROUP BY ALL"""

DAILY_TIERS = f"""
SELECT * FROM (SELECT user_id, country, dt, {TAG_TO_TIER_EXPR} AS pay_level FROM tier_snapshot)
WHERE user_id IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, country, dt ORDER BY {TIER_DESC_ORDER}) = 1"""


def _with_tiers_sql(purchases: str) -> str:
    """Join each purchase to the buyer's tiers on the three anchor dates and flag buyers found in the market."""
    return f"""
    WITH tiers AS ({DAILY_TIERS})
    SELECT p.*, coalesce(a.pay_level, b.pay_level, c.pay_level) IS NOT NULL AS in_market,
           coalesce(a.pay_level, 'Non-Paid') AS lv_period,
           coalesce(b.pay_level, 'Non-Paid') AS lv_3m,
           coalesce(c.pay_level, 'Non-Paid') AS lv_1m
    FROM ({purchases}) p
    LEFT JOIN tiers a ON a.user_id = p.user_id AND a.country = p.country AND a.dt = p.launch
    LEFT JOIN tiers b ON b.user_id = p.user_id AND b.country = p.country AND b.dt = p.anchor_3m
    LEFT JOIN tiers c ON c.user_id = p.user_id AND c.country = p.country AND c.dt = p.anchor_1m"""


def _cube_sql(tiered_purchases: str, group_keys: str = "family, product_id") -> str:
    """Explode each purchase by method and covering horizon, then aggregate. Horizon -1 is the full sale period."""
    return f"""
    SELECT {group_keys}, method, CASE WHEN n = -1 THEN 'total' ELSE CAST(n AS VARCHAR) END AS d_preset, pay_level,
           count(DISTINCT user_id) AS users,
           CAST(trunc(sum(CASE WHEN n = -1 OR day_n >= 0 THEN spend ELSE 0 END)) AS BIGINT) AS total_uc
    FROM (SELECT *, unnest(range(-1, 61)) AS n
          FROM (SELECT {group_keys}, user_id, day_n, spend,
                       unnest(['period', '3m', '1m']) AS method, unnest([lv_period, lv_3m, lv_1m]) AS pay_level
                FROM ({tiered_purchases})))
    WHERE n = -1 OR day_n <= n
    GROUP BY {group_keys}, method, n, pay_level"""


TIERED_PURCHASES = _with_tiers_sql(PURCHASES)

CLASSIFIED_BUYERS = f"""
SELECT family, product_id, user_id, min(day_n) AS first_day, sum(spend) AS total, lv_period, lv_3m, lv_1m
FROM ({TIERED_PURCHASES}) WHERE in_market GROUP BY ALL"""

TIER_CUBE = _cube_sql(f"SELECT * FROM ({TIERED_PURCHASES}) WHERE in_market")
SPIN_TIER_CUBE = f"SELECT * EXCLUDE (family) FROM ({TIER_CUBE}) WHERE family = 'spin'"
BOX_TIER_CUBE = f"SELECT * EXCLUDE (family) FROM ({TIER_CUBE}) WHERE family = 'box'"

ALL_MARKET_BOX_CUBE = _cube_sql(
    f"SELECT * FROM ({_with_tiers_sql(ALL_MARKET_PURCHASES)}) WHERE in_market AND family = 'box'",
    "country, product_id",
)

_ALL_MARKET_DEBITS = f"""
SELECT *, CAST(dt - launch AS INTEGER) AS day_n
FROM (SELECT * EXCLUDE (country) FROM ({TRANSACTIONS})) JOIN ({ALL_MARKET_CALENDAR}) USING (family, product_id)
WHERE family = 'spin' AND dt BETWEEN launch AND eff_end"""

ALL_MARKET_SPIN_CUBE = _cube_sql(
    f"SELECT * FROM ({_with_tiers_sql(_ALL_MARKET_DEBITS)}) WHERE in_market",
    "country, product_id",
)

PRODUCT_ANCHORS = f"""
SELECT family, product_id, unnest([launch, anchor_3m, anchor_1m]) AS dt
FROM ({PRODUCT_CALENDAR}) WHERE launch IS NOT NULL"""

FAMILY_MARKET_USERS = f"""
SELECT DISTINCT family, user_id
FROM tier_snapshot JOIN (SELECT DISTINCT family, dt FROM ({PRODUCT_ANCHORS})) USING (dt)
WHERE country = 'JP' AND user_id IS NOT NULL"""

WIDE_GATE_TIER_CUBE = _cube_sql(
    f"SELECT * FROM ({TIERED_PURCHASES}) JOIN ({FAMILY_MARKET_USERS}) USING (family, user_id)"
)

UNFILTERED_BOX_CUBE = _cube_sql(
    f"""
    SELECT * REPLACE (coalesce(nullif(lv_period, ''), 'Non-Paid') AS lv_period,
                      coalesce(nullif(lv_3m, ''), 'Non-Paid') AS lv_3m,
                      coalesce(nullif(lv_1m, ''), 'Non-Paid') AS lv_1m)
    FROM ({_with_tiers_sql(_MATCHED_TRANSACTIONS)}) WHERE family = 'box' AND country = 'JP' AND launch IS NOT NULL""",
    "product_id",
)


def _payer_curves_sql(kpi: str, cutoff: str) -> str:
    return f"""
    SELECT family, product_id, CAST(dt - launch AS INTEGER) AS d_preset,
           new_users AS npu_u, CAST(trunc(new_amount) AS BIGINT) AS npu_uc,
           return_users AS ret_u, CAST(trunc(return_amount) AS BIGINT) AS ret_uc, launch
    FROM ({kpi}) JOIN ({_calendars_sql(kpi, cutoff)}) USING (family, product_id)
    WHERE recorded_launch = launch AND dt - launch BETWEEN 0 AND 60 AND dt <= {cutoff}
    QUALIFY row_number() OVER (PARTITION BY family, product_id, dt ORDER BY {MEASURES_DESC_ORDER}) = 1"""


PAYER_CURVES = _payer_curves_sql(MARKET_KPI_ROWS, CUTOFF)
SPIN_PAYER_CURVE = (
    f"SELECT * EXCLUDE (family, launch) FROM ({PAYER_CURVES}) WHERE family = 'spin'"
)
BOX_PAYER_CURVE = (
    f"SELECT * EXCLUDE (family, launch) FROM ({PAYER_CURVES}) WHERE family = 'box'"
)

STORED_ENTRIES = "SELECT * FROM prior_store WHERE version = 8"

_REFRESH_REASONS = f"""
SELECT s.*, CASE WHEN last_dt >= {ACTIVE_SINCE} THEN 'active' WHEN e.version IS NULL THEN 'new' END AS reason
FROM ({SUMMARY}) s LEFT JOIN ({STORED_ENTRIES}) e USING (family, product_id)"""

REFRESH_WORKLIST = f"SELECT family, product_id, reason FROM ({_REFRESH_REASONS}) WHERE reason IS NOT NULL"

REFRESH_COUNTS = f"""
SELECT family, count(product_id) AS products,
       count(*) FILTER (reason = 'active') AS active_products,
       count(*) FILTER (reason = 'new') AS new_products,
       count(product_id) FILTER (reason IS NULL) AS reused_products,
       coalesce(min(launch) FILTER (reason IS NOT NULL), {CUTOFF}) AS scan_from,
       least(max(end_date) FILTER (reason IS NOT NULL), {CUTOFF}) AS scan_to
FROM (SELECT unnest(['spin', 'box']) AS family) LEFT JOIN ({_REFRESH_REASONS}) USING (family)
GROUP BY family"""

BATCHED_TIER_CUBE = f"""
WITH members AS (
    SELECT family, product_id, launch, end_date,
           (row_number() OVER (PARTITION BY family ORDER BY reason, position) - 1) // 20 AS batch
    FROM ({_REFRESH_REASONS}) WHERE reason IS NOT NULL),
bounds AS (SELECT family, batch, min(launch) AS lo, max(end_date) AS hi FROM members GROUP BY ALL),
batch_days AS (
    SELECT DISTINCT family, batch,
           unnest([launch, last_day(launch - INTERVAL 3 MONTH), last_day(launch - INTERVAL 1 MONTH)]) AS dt
    FROM members),
seen AS (
    SELECT family, batch, user_id, dt, {TAG_TO_TIER_EXPR} AS tier
    FROM tier_snapshot JOIN batch_days USING (dt) WHERE country = 'JP'),
admitted AS (
    SELECT *, unnest(range(-1, 61)) AS n
    FROM ({PURCHASES})
    JOIN (SELECT family, product_id, batch FROM members) USING (family, product_id)
    JOIN bounds USING (family, batch)
    JOIN (SELECT DISTINCT family, batch, user_id FROM seen) USING (family, batch, user_id)
    WHERE dt BETWEEN lo AND hi),
buyers AS (
    SELECT family, product_id, batch, user_id, launch, anchor_3m, anchor_1m, n, sum(spend) AS spend
    FROM admitted WHERE n = -1 OR day_n <= n GROUP BY ALL),
combinations AS (
    SELECT u.family, u.product_id, u.n, u.spend,
           unnest(['period', '3m', '1m']) AS method, unnest([a.tier, b.tier, c.tier]) AS tier
    FROM buyers u
    LEFT JOIN seen a ON a.family = u.family AND a.batch = u.batch AND a.user_id = u.user_id AND a.dt = u.launch
    LEFT JOIN seen b ON b.family = u.family AND b.batch = u.batch AND b.user_id = u.user_id AND b.dt = u.anchor_3m
    LEFT JOIN seen c ON c.family = u.family AND c.batch = u.batch AND c.user_id = u.user_id AND c.dt = u.anchor_1m)
SELECT family, product_id, method, CASE WHEN n = -1 THEN 'total' ELSE CAST(n AS VARCHAR) END AS d_preset,
       coalesce(tier, 'Non-Paid') AS pay_level, count(*) AS users, CAST(trunc(sum(spend)) AS BIGINT) AS total_uc
FROM combinations GROUP BY ALL"""

# Nested details flattened to rows of (family, product_id, section, d_preset, pay_level, users, spend).
STORED_METRICS = f"""
WITH entries AS ({STORED_ENTRIES}),
methods AS (SELECT family, product_id, unnest(map_entries(level)) AS m FROM entries),
horizons AS (SELECT family, product_id, m.key AS section, unnest(map_entries(m.value)) AS h FROM methods),
cells AS (SELECT family, product_id, section, h.key AS d_preset, unnest(map_entries(h.value)) AS c FROM horizons),
points AS (
    SELECT family, product_id, 'npu_dn' AS section, unnest(map_entries(npu_dn)) AS d FROM entries
    UNION ALL
    SELECT family, product_id, 'ret_dn', unnest(map_entries(ret_dn)) FROM entries)
SELECT family, product_id, section, d_preset, c.key AS pay_level, c.value.u AS users, c.value.uc AS spend FROM cells
UNION ALL
SELECT family, product_id, section, d.key, '', d.value[1], d.value[2] FROM points"""


def _detail_metrics_sql(cube: str, curves: str) -> str:
    return f"""
    SELECT family, product_id, method AS section, d_preset, pay_level, users, total_uc AS spend FROM ({cube})
    UNION ALL
    SELECT family, product_id, unnest(['npu_dn', 'ret_dn']), CAST(d_preset AS VARCHAR), '',
           unnest([coalesce(npu_u, 0), coalesce(ret_u, 0)]), unnest([coalesce(npu_uc, 0), coalesce(ret_uc, 0)])
    FROM ({curves})"""


FRESH_METRICS = _detail_metrics_sql(TIER_CUBE, PAYER_CURVES)

REFRESHED_METRICS = f"""
SELECT * FROM ({FRESH_METRICS}) SEMI JOIN ({REFRESH_WORKLIST}) USING (family, product_id)
UNION ALL
SELECT * FROM ({STORED_METRICS}) ANTI JOIN ({REFRESH_WORKLIST}) USING (family, product_id)"""

FLAT_RESULT_STORE = f"""
SELECT * FROM ({STORED_METRICS})
UNION ALL
SELECT family, product_id, 'empty', '', '', 0, 0
FROM ({STORED_ENTRIES}) ANTI JOIN ({STORED_METRICS}) USING (family, product_id)"""

PAIR_LEAF = "'[' || users || ',' || spend || ']'"
NAMED_LEAF = """'{"u":' || users || ',"uc":' || spend || '}'"""


def _json_object_sql(key: str, value: str, order_by: str) -> str:
    return f"'{{' || string_agg(CAST(to_json({key}) AS VARCHAR) || ':' || {value}, ',' ORDER BY {order_by}) || '}}'"


def with_json_details_sql(products: str, metrics: str, leaf_expr: str) -> str:
    """Join products to their flat ``metrics``, nested as JSON strings in ``level``, ``npu_dn`` and ``ret_dn``."""
    return f"""
    WITH figures AS ({metrics}),
    horizons AS (
        SELECT family, product_id, section, d_preset, {_json_object_sql("pay_level", leaf_expr, "pay_level")} AS body
        FROM figures WHERE section NOT IN ('npu_dn', 'ret_dn') GROUP BY ALL),
    methods AS (
        SELECT family, product_id, section, {_json_object_sql("d_preset", "body", "d_preset")} AS body
        FROM horizons GROUP BY ALL),
    levels AS (
        SELECT family, product_id, {_json_object_sql("section", "body", "section")} AS body FROM methods GROUP BY ALL),
    curves AS (
        SELECT family, product_id, section,
               {_json_object_sql("d_preset", PAIR_LEAF, "TRY_CAST(d_preset AS INTEGER)")} AS body
        FROM figures WHERE section IN ('npu_dn', 'ret_dn') GROUP BY ALL)
    SELECT p.*, coalesce(l.body, '{{}}') AS level, coalesce(n.body, '{{}}') AS npu_dn,
           coalesce(r.body, '{{}}') AS ret_dn
    FROM ({products}) p
    LEFT JOIN levels l ON l.family = p.family AND l.product_id = p.product_id
    LEFT JOIN curves n ON n.family = p.family AND n.product_id = p.product_id AND n.section = 'npu_dn'
    LEFT JOIN curves r ON r.family = p.family AND r.product_id = p.product_id AND r.section = 'ret_dn'"""


REFRESHED_PRODUCTS = f"""
SELECT family, product_id, 'fresh' AS origin FROM ({REFRESH_WORKLIST})
UNION ALL
SELECT family, product_id, 'stored' FROM ({STORED_ENTRIES}) ANTI JOIN ({REFRESH_WORKLIST}) USING (family, product_id)"""

REFRESHED_STORE = with_json_details_sql(
    REFRESHED_PRODUCTS, REFRESHED_METRICS, NAMED_LEAF
)

REBUILT_STORE = with_json_details_sql(
    f"SELECT family, product_id, (SELECT coalesce(max(version), 8) + 1 FROM prior_store) AS version FROM ({SUMMARY})",
    FRESH_METRICS,
    NAMED_LEAF,
)

RESUMED_BACKFILL = with_json_details_sql(
    f"""
    SELECT family, product_id, CASE WHEN family = 'spin' AND last_dt < {ACTIVE_SINCE} THEN 1 ELSE 2 END AS attempt
    FROM ({SUMMARY})""",
    FRESH_METRICS,
    NAMED_LEAF,
)

SETTLED_STORE = f"""
WITH entries AS (
    SELECT family, product_id, coalesce(end_date + 47 <= DATE '2024-06-30', false) AS due
    FROM ({STORED_ENTRIES}) LEFT JOIN ({SUMMARY}) USING (family, product_id)),
figures AS (SELECT *, true AS due FROM ({FRESH_METRICS}) UNION ALL SELECT *, false FROM ({STORED_METRICS}))
SELECT family, product_id, CASE WHEN due THEN DATE '2024-06-30' END AS computed_on, CAST(due AS INTEGER) AS runs,
       CAST(coalesce(sum(users) FILTER (section = 'period' AND d_preset = 'total'), 0) AS BIGINT) AS users,
       CAST(coalesce(sum(spend) FILTER (section = 'period' AND d_preset = 'total'), 0) AS BIGINT) AS total_uc,
       CAST(count(*) FILTER (section = 'npu_dn') AS INTEGER) AS curve_days
FROM entries LEFT JOIN figures USING (family, product_id, due) GROUP BY ALL"""

REPORT_HEADLINES = f"""
SELECT family, product_id, position, name, spin_type, launch, end_date, duration AS days,
       last_dt >= {ACTIVE_SINCE} AS active,
       coalesce(total_users, 0) AS total_u, coalesce(total_amount, 0) AS total_uc,
       coalesce(new_users, 0) AS npu_u, coalesce(new_amount, 0) AS npu_uc,
       coalesce(return_users, 0) AS ret_u, coalesce(return_amount, 0) AS ret_uc, {CATEGORY_FLAGS}
FROM ({SUMMARY}) JOIN ({PRODUCT_LABELS}) USING (family, product_id)"""

PRODUCT_REPORT = with_json_details_sql(REPORT_HEADLINES, REFRESHED_METRICS, PAIR_LEAF)
QUICK_REPORT = with_json_details_sql(REPORT_HEADLINES, STORED_METRICS, PAIR_LEAF)

BOXES_ONLY_REPORT = f"""
SELECT * FROM ({PRODUCT_REPORT}) WHERE family = 'box'
UNION ALL
SELECT * FROM ({QUICK_REPORT}) WHERE family = 'spin'"""

EXPORTED_METRICS = f"""
WITH records AS ({REPORT_HEADLINES})
SELECT *, '2024-06-28' AS cutoff, '2024-06-30 09:00' AS generated_at FROM (
    SELECT family, product_id, name, section, d_preset, pay_level, users, spend
    FROM records JOIN ({REFRESHED_METRICS}) USING (family, product_id)
    UNION ALL
    SELECT family, product_id, name, unnest(['total', 'npu', 'ret']), '', '',
           unnest([total_u, npu_u, ret_u]), unnest([total_uc, npu_uc, ret_uc])
    FROM records)"""


def _run_results_sql(run_date: str) -> str:
    """Select the results a run on ``run_date`` would store if it recomputed every product in its summary."""
    run_date_expr = f"DATE '{run_date}'"
    kpi = f"SELECT * FROM ({MARKET_KPI_ROWS}) WHERE dt < {run_date_expr}"
    calendars = _calendars_sql(kpi, f"{run_date_expr} - 2")
    purchases = f"""
        SELECT * FROM ({TRANSACTIONS}) JOIN ({calendars}) USING (family, product_id, country)
        WHERE loaded_at < {run_date_expr} AND dt BETWEEN launch AND eff_end"""
    return f"""
    WITH cells AS (
        SELECT family, product_id, lv_period, count(DISTINCT user_id) AS users, trunc(sum(spend)) AS spend
        FROM ({_with_tiers_sql(purchases)}) WHERE in_market GROUP BY ALL),
    totals AS (
        SELECT family, product_id, CAST(sum(users) AS BIGINT) AS users, CAST(sum(spend) AS BIGINT) AS total_uc
        FROM cells GROUP BY ALL),
    curves AS (
        SELECT family, product_id, count(DISTINCT dt) AS curve_days
        FROM ({kpi}) JOIN ({calendars}) USING (family, product_id)
        WHERE recorded_launch = launch AND dt - launch BETWEEN 0 AND 60 AND dt <= {run_date_expr} - 2 GROUP BY ALL)
    SELECT family, product_id, {run_date_expr} AS run_date, last_dt >= {run_date_expr} - 3 AS active, coalesce(users, 0) AS users,
           coalesce(total_uc, 0) AS total_uc, CAST(coalesce(curve_days, 0) AS INTEGER) AS curve_days
    FROM ({_market_summary_sql(kpi, run_date)})
    LEFT JOIN totals USING (family, product_id) LEFT JOIN curves USING (family, product_id)"""


STORE_AFTER_MISSED_DAYS = f"""
WITH computed AS (
    SELECT * FROM (
        ({_run_results_sql("2024-06-10")}) UNION ALL ({_run_results_sql("2024-06-11")}) UNION ALL ({_run_results_sql("2024-06-30")}))
    QUALIFY active OR run_date = min(run_date) OVER (PARTITION BY family, product_id))
SELECT family, product_id, max(run_date) AS computed_on, CAST(count(*) AS INTEGER) AS runs,
       arg_max(users, run_date) AS users, arg_max(total_uc, run_date) AS total_uc,
       arg_max(curve_days, run_date) AS curve_days
FROM computed GROUP BY ALL"""

BUYER_DAYS_AFTER_TWO_LOADS = f"""
SELECT family, product_id, user_id, dt, count(*) AS purchases, sum(spend) AS spend,
       CASE WHEN max(loaded_at) < TIMESTAMP '2024-06-01' THEN 'kept'
            WHEN min(loaded_at) >= TIMESTAMP '2024-06-01' THEN 'inserted' ELSE 'updated' END AS outcome
FROM ({PURCHASES}) GROUP BY ALL"""

LOAD_OUTCOMES = """
SELECT table_name, dt,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN country IS NULL THEN 'no_market'
            WHEN product IS NULL THEN 'no_product' ELSE 'loaded' END AS outcome,
       count(*) AS row_count, count(DISTINCT user_id) AS users, sum(coalesce(money, 0)) AS amount
FROM (SELECT 'spin_ledger' AS table_name, dt, user_id, '' AS country, reason_id AS product, delta AS money
      FROM spin_ledger
      UNION ALL SELECT 'box_usage', dt, user_id, country, product_id, amount FROM box_usage
      UNION ALL SELECT 'tier_snapshot', dt, user_id, country, '', 0 FROM tier_snapshot)
GROUP BY ALL"""

MART_CONTENTS = f"""
SELECT family, product_id, name, launch, active, total_uc,
       count(*) FILTER (section IN ('period', '3m', '1m')) AS cells,
       count(*) FILTER (section IN ('npu_dn', 'ret_dn')) AS curve_points,
       CAST(coalesce(sum(users) FILTER (section = 'period' AND d_preset = 'total'), 0) AS BIGINT) AS cube_users,
       CAST(coalesce(sum(spend) FILTER (section = 'period' AND d_preset = 'total'), 0) AS BIGINT) AS cube_uc,
       max(TRY_CAST(d_preset AS INTEGER)) FILTER (section IN ('npu_dn', 'ret_dn')) AS last_curve_day
FROM ({REPORT_HEADLINES}) LEFT JOIN ({REFRESHED_METRICS}) USING (family, product_id) GROUP BY ALL"""


def _report_version_sql(run_date: str) -> str:
    """Select the report metrics a run on ``run_date`` builds from an empty store, with each product's launch date."""
    run_date_expr = f"DATE '{run_date}'"
    kpi = f"SELECT * FROM ({MARKET_KPI_ROWS}) WHERE dt < {run_date_expr}"
    cutoff = f"{run_date_expr} - 2"
    purchases = f"""
        SELECT *, dt - launch AS day_n
        FROM ({TRANSACTIONS}) JOIN ({_calendars_sql(kpi, cutoff)}) USING (family, product_id, country)
        WHERE loaded_at < {run_date_expr} AND dt BETWEEN launch AND eff_end"""
    cube = _cube_sql(f"SELECT * FROM ({_with_tiers_sql(purchases)}) WHERE in_market")
    return f"""
    WITH records AS ({_market_summary_sql(kpi, run_date)})
    SELECT family, product_id, launch, section, d_preset, pay_level, users, spend
    FROM records JOIN ({_detail_metrics_sql(cube, _payer_curves_sql(kpi, cutoff))}) USING (family, product_id)
    UNION ALL
    SELECT family, product_id, launch, unnest(['total', 'npu', 'ret']), '', '',
           unnest([coalesce(x, 0) FOR x IN [total_users, new_users, return_users]]),
           unnest([coalesce(x, 0) FOR x IN [total_amount, new_amount, return_amount]])
    FROM records"""


TWO_WEEK_REPORT_DIFF = f"""
WITH earlier AS MATERIALIZED ({_report_version_sql("2024-06-16")}), later AS MATERIALIZED ({_report_version_sql("2024-06-30")}),
in_both AS (SELECT DISTINCT family, product_id, launch FROM earlier SEMI JOIN later USING (family, product_id))
SELECT family, product_id, section, d_preset, pay_level,
       CASE WHEN e.launch IS NULL THEN 'added' WHEN l.launch IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.users AS users_before, e.spend AS spend_before, l.users, l.spend,
       coalesce(b.launch + TRY_CAST(d_preset AS INTEGER) <= DATE '2024-06-14', false) AS restated
FROM earlier e FULL JOIN later l USING (family, product_id, section, d_preset, pay_level)
LEFT JOIN in_both b USING (family, product_id)
WHERE e.users IS DISTINCT FROM l.users OR e.spend IS DISTINCT FROM l.spend"""

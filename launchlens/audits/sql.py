"""DuckDB reference queries that give the expected output of each audit under the default settings."""

from launchlens.plans.sql import (
    BUYER_TOTALS,
    CLASSIFIED_BUYERS,
    CUTOFF,
    DAILY_TIERS,
    FAMILY_MARKET_USERS,
    MARKET_KPI_ROWS,
    MEASURES,
    PRODUCT_ANCHORS,
    PRODUCT_CALENDAR,
    PRODUCT_LABELS,
    PRODUCT_REPORT,
    REFRESH_WORKLIST,
    REASON_TO_SPIN_ID_EXPR,
    STORED_ENTRIES,
    STORED_METRICS,
    SUMMARY,
    TIER_CUBE,
    TIER_LIST,
)


def _build_table_checks_sql(
    table: str, columns: str, conditions: dict[str, str], key_columns: str | None = None
) -> str:
    conditions = {
        "rows": "true",
        **{f"null_{name}": f"{name} IS NULL" for name in columns.split(", ")},
        **conditions,
    }
    count_exprs = {
        check: f"count(*) FILTER ({condition})"
        for check, condition in conditions.items()
    }
    for check, distinct_columns in {
        "repeated_rows": columns,
        "repeated_keys": key_columns,
    }.items():
        if distinct_columns:
            count_exprs[check] = (
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {distinct_columns} FROM {table}))"
            )
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{check}' AS check_name, {count_expr} AS row_count,
               ({count_expr}) / nullif(count(*), 0) AS share
        FROM {table}""" for check, count_expr in count_exprs.items())


_KPI_COLUMNS = f"product_id, country, dt, recorded_launch, {MEASURES}"
_KPI_CHECKS = {"before_launch": "dt < recorded_launch"}

SOURCE_VALIDATION = " UNION ALL ".join(
    [
        _build_table_checks_sql(
            "spin_kpi",
            f"{_KPI_COLUMNS}, spin_type",
            _KPI_CHECKS,
            "product_id, country, dt",
        ),
        _build_table_checks_sql(
            "box_kpi", _KPI_COLUMNS, _KPI_CHECKS, "product_id, country, dt"
        ),
        _build_table_checks_sql(
            "spin_ledger",
            "user_id, dt, reason_id, direction, delta, loaded_at",
            {
                "non_numeric_reason": "NOT regexp_full_match(trim(reason_id, ' '), '[0-9]+')",
                "unknown_direction": "direction NOT IN (0, 1)",
            },
        ),
        _build_table_checks_sql(
            "box_usage",
            "user_id, dt, country, product_id, amount, loaded_at",
            {"negative_amount": "amount < 0"},
        ),
        _build_table_checks_sql(
            "tier_snapshot",
            "user_id, dt, country, tier_tag",
            {
                "unknown_tag": f"tier_tag <> 'Lv_0' AND NOT list_contains({TIER_LIST}, tier_tag)"
            },
            "user_id, country, dt",
        ),
    ]
)

LATE_ARRIVALS = """
WITH lags AS (
    SELECT 'spin_ledger' AS table_name, dt, CAST(loaded_at AS DATE) - dt AS lag, abs(delta) AS size FROM spin_ledger
    UNION ALL
    SELECT 'box_usage', dt, CAST(loaded_at AS DATE) - dt, abs(amount) FROM box_usage),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, dt ORDER BY lag) AS k,
           count(*) OVER (PARTITION BY table_name, dt) AS n
    FROM lags)
SELECT table_name, dt, count(*) AS row_count, count(*) FILTER (lag >= 2) AS late_rows,
       coalesce(sum(size) FILTER (lag >= 2), 0) AS late_amount, CAST(max(lag) AS INTEGER) AS max_lag,
       CAST(min(lag) FILTER (100 * k >= 99 * n) AS INTEGER) AS lag_99
FROM ranked GROUP BY ALL"""

LAUNCH_VOTES = f"""
SELECT family, product_id, recorded_launch, votes, first_dt, last_dt,
       CAST(row_number() OVER (PARTITION BY family, product_id ORDER BY votes DESC, recorded_launch) AS INTEGER)
           AS vote_rank,
       CAST(recorded_launch - launch AS INTEGER) AS shift_days
FROM (SELECT family, product_id, recorded_launch, count(*) AS votes, min(dt) AS first_dt, max(dt) AS last_dt
      FROM ({MARKET_KPI_ROWS}) WHERE recorded_launch IS NOT NULL GROUP BY ALL)
JOIN ({PRODUCT_CALENDAR}) USING (family, product_id)"""

ANCHOR_DATES = f"SELECT dt AS anchor_date, count(*) AS products FROM ({PRODUCT_ANCHORS}) GROUP BY dt"

ANCHOR_DATE_COVERAGE = f"""
SELECT anchor_date, products, CAST(coalesce(sum(copies), 0) AS BIGINT) AS snapshot_rows, count(user_id) AS users,
       count(*) FILTER (copies > 1) AS repeated_users
FROM ({ANCHOR_DATES})
LEFT JOIN (SELECT dt, user_id, count(*) AS copies FROM tier_snapshot
           WHERE country = 'JP' AND user_id IS NOT NULL GROUP BY ALL) ON dt = anchor_date
GROUP BY ALL"""

TRANSACTION_OUTCOMES = f"""
WITH transactions AS (
    SELECT 'spin' AS family, {REASON_TO_SPIN_ID_EXPR} AS product_id, user_id, dt, direction, 'JP' AS country,
           abs(coalesce(delta, 0)) AS amount
    FROM spin_ledger
    UNION ALL
    SELECT 'box', product_id, user_id, dt, 0, country, trunc(coalesce(amount, 0)) FROM box_usage)
SELECT family, CAST(date_trunc('month', dt) AS DATE) AS month_start,
       CASE WHEN direction IS DISTINCT FROM 0 THEN 'not_spend'
            WHEN country IS DISTINCT FROM 'JP' THEN 'other_market'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN end_date IS NULL THEN 'unknown_product'
            WHEN launch IS NULL THEN 'no_launch'
            WHEN dt < launch THEN 'before_launch'
            WHEN dt > end_date THEN 'after_end'
            WHEN dt > {CUTOFF} THEN 'after_cutoff'
            WHEN lv_period IS NULL THEN 'no_snapshot'
            ELSE 'counted' END AS outcome,
       count(*) AS row_count, sum(amount) AS amount
FROM transactions
LEFT JOIN ({PRODUCT_CALENDAR}) USING (family, product_id)
LEFT JOIN ({CLASSIFIED_BUYERS}) USING (family, product_id, user_id)
GROUP BY ALL"""

MARKET_GATE_COUNTS = f"""
SELECT family, product_id, count(*) AS buyers, sum(total) AS spend,
       count(own) AS product_buyers, coalesce(sum(total) FILTER (own), 0) AS product_spend,
       count(wide) AS run_buyers, coalesce(sum(total) FILTER (wide), 0) AS run_spend
FROM ({BUYER_TOTALS})
LEFT JOIN (SELECT family, product_id, user_id, true AS own FROM ({CLASSIFIED_BUYERS}))
    USING (family, product_id, user_id)
LEFT JOIN (SELECT *, true AS wide FROM ({FAMILY_MARKET_USERS})) USING (family, user_id)
GROUP BY ALL"""

KPI_SPEND_RECONCILIATION = f"""
SELECT * EXCLUDE (same_launch), txn_users - kpi_users AS users_gap, txn_uc - kpi_uc AS uc_gap,
       txn_uc / nullif(kpi_uc, 0) AS uc_ratio, same_launch
FROM (SELECT family, product_id, total_users AS kpi_users, total_amount AS kpi_uc, count(user_id) AS txn_users,
             CAST(trunc(coalesce(sum(total), 0)) AS BIGINT) AS txn_uc,
             coalesce(s.launch = c.launch, false) AS same_launch
      FROM ({SUMMARY}) s
      JOIN ({PRODUCT_CALENDAR}) c USING (family, product_id)
      LEFT JOIN ({CLASSIFIED_BUYERS}) USING (family, product_id)
      GROUP BY ALL)"""

STALE_STORE_ENTRIES = f"""
WITH stored AS (
    SELECT * EXCLUDE (section), section AS method FROM ({STORED_METRICS}) WHERE section NOT IN ('npu_dn', 'ret_dn')),
cells AS (
    SELECT family, product_id,
           CASE WHEN s.users IS NULL THEN 'missing' WHEN f.users IS NULL THEN 'extra'
                WHEN s.users = f.users AND s.spend = f.total_uc THEN 'same' ELSE 'changed' END AS kind
    FROM stored s FULL JOIN ({TIER_CUBE}) f USING (family, product_id, method, d_preset, pay_level))
SELECT family, product_id,
       count(*) FILTER (kind = 'same') AS same_cells, count(*) FILTER (kind = 'changed') AS changed_cells,
       count(*) FILTER (kind = 'missing') AS missing_cells, count(*) FILTER (kind = 'extra') AS extra_cells,
       count(*) FILTER (kind <> 'same') > 0 AS stale, count(reason) > 0 AS will_refresh
FROM (SELECT family, product_id FROM ({STORED_ENTRIES}))
LEFT JOIN cells USING (family, product_id)
LEFT JOIN ({REFRESH_WORKLIST}) USING (family, product_id)
GROUP BY ALL"""

RELEASE_FINDINGS = f"""
WITH labels AS ({PRODUCT_LABELS}),
records AS (
    SELECT r.*, name_source, last_dt, count(*) OVER (PARTITION BY family, r.name) AS namesakes
    FROM ({PRODUCT_REPORT}) r JOIN labels USING (family, product_id) JOIN ({SUMMARY}) USING (family, product_id))
SELECT * FROM (
    SELECT unnest([CASE WHEN family = 'spin' AND name_source = 'id' THEN 'unnamed' END,
                   CASE WHEN namesakes > 1 THEN 'shared_name' END,
                   CASE WHEN total_u > 0 AND level = '{{}}' THEN 'no_cube' END,
                   CASE WHEN total_u > 0 AND '{{}}' IN (npu_dn, ret_dn) THEN 'no_curve' END,
                   CASE WHEN family = 'box' AND last_dt < end_date THEN 'frozen_totals' END]) AS finding,
           family, product_id AS subject, total_uc
    FROM records)
WHERE finding IS NOT NULL
UNION
SELECT 'unused_override', family, product_id, NULL FROM name_overrides ANTI JOIN labels USING (family, product_id)
UNION
SELECT 'unused_rule', family, pattern, NULL FROM category_rules r
WHERE category NOT IN ('streamer', 'cartoon', 'outfit', 'gilded', 'vehicle', 'relic') OR NOT EXISTS (
    SELECT 1 FROM labels p
    WHERE p.family = r.family AND CASE kind WHEN 'exact' THEN product_id = pattern
                                            WHEN 'prefix' THEN starts_with(product_id, pattern)
                                            WHEN 'suffix' THEN ends_with(product_id, pattern) END)"""

TAGS_AGAINST_OUTLAY = f"""
WITH measured AS (
    SELECT t.*, coalesce(sum(abs(delta)), 0) AS outlay
    FROM ({DAILY_TIERS}) t
    LEFT JOIN (FROM spin_ledger WHERE direction = 0) l ON l.user_id = t.user_id AND l.dt BETWEEN t.dt - 29 AND t.dt
    GROUP BY ALL),
counted AS (
    SELECT country, CAST(date_trunc('month', dt) AS DATE) AS month_start, pay_level AS tagged_level,
           {TIER_LIST}[1 + len([x FOR x IN [0, 1200, 3000, 6000, 18000, 30000, 60000] IF outlay > x])] AS spend_level,
           count(*) AS snapshots, count(DISTINCT user_id) AS users, avg(outlay) AS mean_outlay
    FROM measured GROUP BY 1, 2, 3, 4)
SELECT *, snapshots / sum(snapshots) OVER (PARTITION BY country, month_start, tagged_level) AS share FROM counted"""

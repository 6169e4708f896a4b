"""Reference DuckDB SQL for the expected contents of the live tables once all input has been processed."""

from launchlens.plans.sql import (
    ACTIVE_SINCE,
    DAILY_TIERS,
    TIER_DESC_ORDER,
    MEASURES,
    PAYER_CURVES,
    PURCHASES,
    SPIN_SUMMARY,
)

CURRENT_SPIN_SUMMARY = f"""
SELECT product_id, spin_type, launch, end_date, end_date >= {ACTIVE_SINCE} AS active, {MEASURES}
FROM ({SPIN_SUMMARY})"""

BOX_CURVE_WITH_LAUNCH = (
    f"SELECT * EXCLUDE (family) FROM ({PAYER_CURVES}) WHERE family = 'box'"
)

SPIN_BUYER_TOTALS = f"""
SELECT product_id, user_id, min(day_n) AS first_day, max(day_n) AS last_day, count(*) AS purchases, sum(spend) AS total
FROM ({PURCHASES}) WHERE family = 'spin' GROUP BY ALL"""

DAILY_BOX_SPEND = """
SELECT country, product_id, dt, count(*) FILTER (NOT late) AS purchases,
       count(DISTINCT user_id) FILTER (NOT late) AS buyers,
       CAST(coalesce(sum(trunc(amount)) FILTER (NOT late), 0) AS BIGINT) AS spend,
       count(*) FILTER (late) AS late_purchases,
       CAST(coalesce(sum(trunc(amount)) FILTER (late), 0) AS BIGINT) AS late_spend
FROM (SELECT *, CAST(loaded_at AS DATE) - dt >= 2 AS late FROM box_usage)
WHERE country IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""

CROSS_FAMILY_DAYS = """
SELECT user_id, dt, ledger_rows, usage_rows, ledger_spend, usage_spend
FROM (SELECT user_id, dt, count(*) AS ledger_rows, coalesce(sum(abs(delta)), 0) AS ledger_spend
      FROM spin_ledger WHERE direction = 0 GROUP BY ALL)
JOIN (SELECT user_id, dt, count(*) AS usage_rows, CAST(coalesce(sum(trunc(amount)), 0) AS BIGINT) AS usage_spend
      FROM box_usage WHERE country = 'JP' GROUP BY ALL) USING (user_id, dt)"""

CURRENT_TIERS = f"""
SELECT user_id, country, min(dt) AS first_dt, max(dt) AS last_dt, arg_max(pay_level, dt) AS pay_level,
       first(pay_level ORDER BY {TIER_DESC_ORDER}) AS peak_level
FROM ({DAILY_TIERS}) GROUP BY user_id, country"""

TIER_CROSSINGS = """
WITH days AS (
    SELECT user_id, CAST(date_trunc('month', dt) AS DATE) AS month_start, dt, coalesce(sum(abs(delta)), 0) AS spend
    FROM spin_ledger WHERE direction = 0 AND user_id IS NOT NULL GROUP BY ALL),
running AS (SELECT *, sum(spend) OVER (PARTITION BY user_id, month_start ORDER BY dt) AS so_far FROM days)
SELECT user_id, month_start, pay_level, min(dt) AS crossed_on, arg_min(so_far, dt) AS running_spend
FROM (SELECT *, unnest(['Lv_2', 'Lv_3', 'Lv_4', 'Lv_5', 'Lv_6', 'Lv_7']) AS pay_level,
             unnest([1200, 3000, 6000, 18000, 30000, 60000]) AS threshold
      FROM running)
WHERE so_far > threshold GROUP BY ALL"""

"""DuckDB SQL reference implementations of the exact analyses, using the default settings."""

from launchlens.plans.sql import (
    BUYER_DAILY_SPEND,
    BUYER_TOTALS,
    CLASSIFIED_BUYERS,
    CUTOFF,
    DAILY_TIERS,
    KPI_ROWS,
    MARKET_KPI_ROWS,
    PRODUCT_CALENDAR,
    PRODUCT_CATEGORIES,
    SUMMARY,
    TIER_CUBE,
    TIER_LIST,
    TAG_TO_TIER_EXPR,
    TIERED_PURCHASES,
    TRANSACTIONS,
)

_SPEND_TIER_EXPR = """
    CASE WHEN spend = 0 THEN 'Non-Paid' WHEN spend IS NULL THEN 'Lv_7'
         ELSE 'Lv_' || (1 + len(list_filter([1200, 3000, 6000, 18000, 30000, 60000], lambda top: spend > top))) END"""

LAUNCH_PACE_RANKING = f"""
WITH sums AS (
    SELECT family, product_id, d_preset, CAST(sum(users) AS BIGINT) AS users, CAST(sum(total_uc) AS BIGINT) AS uc
    FROM ({TIER_CUBE}) WHERE method = 'period' GROUP BY ALL),
paces AS (
    SELECT p.family, p.product_id, horizon, coalesce(h.users, 0) AS users, coalesce(h.uc, 0) AS total_uc, t.uc AS sale
    FROM (SELECT *, unnest([0, 7, 14, 30, 60]) AS horizon FROM ({PRODUCT_CALENDAR})) p
    LEFT JOIN sums h ON h.family = p.family AND h.product_id = p.product_id AND h.d_preset = CAST(horizon AS VARCHAR)
    LEFT JOIN sums t ON t.family = p.family AND t.product_id = p.product_id AND t.d_preset = 'total'
    WHERE launch + horizon <= {CUTOFF})
SELECT * EXCLUDE (sale), rank() OVER (PARTITION BY family, horizon ORDER BY total_uc DESC) AS pace_rank,
       count(*) OVER (PARTITION BY family, horizon) AS peers, total_uc / nullif(sale, 0) AS share_of_sale
FROM paces"""

PAYER_MIX_BY_LAUNCH_MONTH = f"""
WITH months AS (
    SELECT family, CAST(date_trunc('month', launch) AS DATE) AS launch_month, count(*) AS products,
           CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_uc,
           CAST(coalesce(sum(new_amount), 0) AS BIGINT) AS npu_uc,
           CAST(coalesce(sum(return_amount), 0) AS BIGINT) AS ret_uc,
           first(product_id ORDER BY coalesce(total_amount, 0) DESC, product_id) AS top_product
    FROM ({SUMMARY}) GROUP BY ALL)
SELECT m.* EXCLUDE (top_product), m.npu_uc / nullif(m.total_uc, 0) AS npu_share,
       m.ret_uc / nullif(m.total_uc, 0) AS ret_share, m.top_product, y.total_uc AS total_uc_year_before
FROM months m LEFT JOIN months y ON y.family = m.family AND y.launch_month = m.launch_month - INTERVAL 12 MONTH"""

KPI_DAILY_INCREMENTS = f"""
WITH days AS (
    SELECT family, product_id, country, dt, true AS reported, max(total_users) AS users, max(total_amount) AS amount
    FROM ({KPI_ROWS}) WHERE country IS NOT NULL GROUP BY ALL),
spine AS (
    SELECT family, product_id, country, CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt
    FROM days GROUP BY family, product_id, country),
filled AS (
    SELECT family, product_id, country, dt, coalesce(reported, false) AS reported,
           coalesce(last_value(users IGNORE NULLS) OVER series, 0) AS cum_users,
           coalesce(last_value(amount IGNORE NULLS) OVER series, 0) AS cum_amount
    FROM spine LEFT JOIN days USING (family, product_id, country, dt)
    WINDOW series AS (PARTITION BY family, product_id, country ORDER BY dt))
SELECT *, cum_users - lag(cum_users, 1, 0) OVER series AS added_users,
       cum_amount - lag(cum_amount, 1, 0) OVER series AS added_amount
FROM filled WINDOW series AS (PARTITION BY family, product_id, country ORDER BY dt)"""

DAILY_MARKET_ACTIVITY = f"""
WITH sales AS ({PRODUCT_CALENDAR}),
spine AS (
    SELECT family, CAST(unnest(generate_series(min(launch), {CUTOFF}, INTERVAL 1 DAY)) AS DATE) AS dt
    FROM sales GROUP BY family),
offer AS (
    SELECT family, dt, count(*) FILTER (dt BETWEEN launch AND eff_end) AS products_on_sale,
           count(*) FILTER (dt = launch) AS launches
    FROM spine JOIN sales USING (family) GROUP BY ALL),
demand AS (
    SELECT family, dt + CAST(later AS INTEGER) AS dt, count(DISTINCT user_id) FILTER (later = 0) AS buyers,
           sum(spend) FILTER (later = 0) AS spend, count(DISTINCT user_id) AS buyers_30d
    FROM (SELECT *, unnest(range(30)) AS later FROM ({BUYER_DAILY_SPEND})) GROUP BY 1, 2)
SELECT offer.*, coalesce(buyers, 0) AS buyers, coalesce(spend, 0) AS spend, coalesce(buyers_30d, 0) AS buyers_30d
FROM offer LEFT JOIN demand USING (family, dt)"""

TOP_SPENDERS = f"""
SELECT family, product_id,
       CAST(row_number() OVER (PARTITION BY family, product_id ORDER BY total DESC, user_id) AS INTEGER) AS position,
       user_id, total, lv_period, total / nullif(sum(total) OVER (PARTITION BY family, product_id), 0) AS spend_share
FROM ({CLASSIFIED_BUYERS}) QUALIFY position <= 10"""

SPEND_CONCENTRATION = f"""
SELECT family, product_id, n AS buyers, sum(total) AS spend,
       min(total) FILTER (100 * k >= 50 * n) AS p50, min(total) FILTER (100 * k >= 90 * n) AS p90,
       min(total) FILTER (100 * k >= 99 * n) AS p99,
       sum(total) FILTER (k > n - (n + 99) // 100) / sum(total) AS top_share,
       sum((2 * k - n - 1) * total) / (n * sum(total)) AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY family, product_id ORDER BY total) AS k,
             count(*) OVER (PARTITION BY family, product_id) AS n
      FROM ({BUYER_TOTALS}) WHERE total > 0)
GROUP BY family, product_id, n"""

BUYER_COHORT_RETENTION = f"""
WITH days AS (
    SELECT user_id, dt, spend, CAST(date_trunc('month', min(dt) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
    FROM ({BUYER_DAILY_SPEND})),
spine AS (
    SELECT cohort_month, CAST(unnest(range(date_diff('month', cohort_month, {CUTOFF}) + 1)) AS INTEGER) AS months_since,
           count(DISTINCT user_id) AS cohort_users
    FROM days GROUP BY cohort_month),
months AS (
    SELECT s.*, count(DISTINCT user_id) AS active_users, coalesce(sum(spend), 0) AS spend
    FROM spine s
    LEFT JOIN days d ON d.cohort_month = s.cohort_month AND date_diff('month', d.cohort_month, dt) = months_since
    GROUP BY ALL)
SELECT *, active_users / cohort_users AS retention,
       sum(spend) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_users AS cum_spend_per_user
FROM months"""

PAYER_STATUS_CURVE = f"""
WITH days AS ({BUYER_DAILY_SPEND}),
statuses AS (
    SELECT b.family, b.product_id, b.user_id,
           CASE WHEN max(d.dt) IS NULL THEN 'new' WHEN first_dt - max(d.dt) > 30 THEN 'returning'
                ELSE 'continuing' END AS status
    FROM ({BUYER_TOTALS}) b LEFT JOIN days d ON d.user_id = b.user_id AND d.dt < b.first_dt
    GROUP BY b.family, b.product_id, b.user_id, first_dt)
SELECT family, product_id, status, CAST(n AS INTEGER) AS d_preset, count(DISTINCT user_id) AS users, sum(spend) AS spend
FROM (SELECT *, unnest(range(day_n, 61)) AS n FROM days JOIN statuses USING (family, product_id, user_id))
GROUP BY ALL"""

CATEGORY_TIER_ROLLUP = f"""
WITH buyers AS ({CLASSIFIED_BUYERS}),
members AS (
    SELECT buyers.*, coalesce(category, 'other') AS category
    FROM buyers LEFT JOIN ({PRODUCT_CATEGORIES}) USING (family, product_id)
    UNION ALL
    SELECT *, 'all' FROM buyers),
whole AS (
    SELECT category, count(DISTINCT user_id) AS category_buyers, sum(total) AS all_spend FROM members GROUP BY ALL)
SELECT category, lv_period AS pay_level, count(DISTINCT (family, product_id)) AS products,
       count(DISTINCT user_id) AS buyers, sum(total) AS spend, category_buyers,
       sum(total) / nullif(all_spend, 0) AS spend_share
FROM members JOIN whole USING (category) GROUP BY category, lv_period, category_buyers, all_spend"""

TIER_MIGRATION = f"""
SELECT *, buyers / sum(buyers) OVER (PARTITION BY family, product_id, baseline, from_level) AS share,
       CASE sign(list_position({TIER_LIST}, to_level) - list_position({TIER_LIST}, from_level))
            WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' ELSE 'unknown' END AS move
FROM (SELECT family, product_id, baseline, from_level, lv_period AS to_level, count(*) AS buyers, sum(total) AS spend
      FROM (SELECT *, unnest(['3m', '1m']) AS baseline, unnest([lv_3m, lv_1m]) AS from_level FROM ({CLASSIFIED_BUYERS}))
      GROUP BY ALL)"""

TIER_PENETRATION = f"""
SELECT *, buyers / market_users AS penetration, spend / nullif(buyers, 0) AS spend_per_buyer
FROM (SELECT family, product_id, pay_level, count(*) AS market_users, count(total) AS buyers,
             coalesce(sum(total), 0) AS spend
      FROM ({PRODUCT_CALENDAR}) JOIN ({DAILY_TIERS}) ON country = 'JP' AND dt = launch
      LEFT JOIN ({BUYER_TOTALS}) USING (family, product_id, user_id)
      GROUP BY ALL)"""

SPEND_BY_TIER_AT_PURCHASE = f"""
SELECT family, product_id, pay_level, count(*) AS buyer_days, count(DISTINCT d.user_id) AS buyers, sum(spend) AS spend,
       CAST(max(d.dt - t.dt) AS INTEGER) AS max_age_days
FROM ({BUYER_DAILY_SPEND}) d
ASOF JOIN (SELECT * FROM ({DAILY_TIERS}) WHERE country = 'JP') t ON d.user_id = t.user_id AND d.dt >= t.dt
GROUP BY ALL"""

MONTHLY_SPEND_TIERS = f"""
SELECT *, {_SPEND_TIER_EXPR} AS pay_level
FROM (SELECT user_id, CAST(date_trunc('month', dt) AS DATE) AS month_start, sum(amount) AS spend
      FROM (SELECT user_id, dt, abs(delta) AS amount FROM spin_ledger WHERE direction = 0
            UNION ALL
            SELECT user_id, dt, amount FROM box_usage)
      WHERE user_id IS NOT NULL GROUP BY ALL)"""

SPEND_BASED_TIER_TOTALS = f"""
WITH outlays AS (
    SELECT family, product_id, total,
           coalesce(sum(abs(delta)) FILTER (dt BETWEEN launch AND eff_end), 0) * 30 / (eff_end - launch + 1) AS during,
           coalesce(sum(abs(delta)) FILTER (date_diff('month', dt, launch) BETWEEN 1 AND 3), 0) / 3 AS three_months,
           coalesce(sum(abs(delta)) FILTER (date_diff('month', dt, launch) = 1), 0) AS one_month
    FROM ({BUYER_TOTALS}) b JOIN ({PRODUCT_CALENDAR}) USING (family, product_id)
    LEFT JOIN spin_ledger l ON l.user_id = b.user_id AND direction = 0
    GROUP BY family, product_id, b.user_id, total, launch, eff_end)
SELECT family, product_id, method, pay_level, count(*) AS users, CAST(trunc(sum(total)) AS BIGINT) AS total_uc
FROM (SELECT *, {_SPEND_TIER_EXPR} AS pay_level
      FROM (SELECT *, unnest(['period', '3m', '1m']) AS method, unnest([during, three_months, one_month]) AS spend
            FROM outlays))
GROUP BY ALL"""

TIER_SPELLS = f"""
WITH spells AS (
    SELECT user_id, country, pay_level, min(dt) AS valid_from, max(dt) AS last_seen, count(*) AS snapshot_days
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, country ORDER BY dt)
                    - row_number() OVER (PARTITION BY user_id, country, pay_level ORDER BY dt) AS spell
          FROM ({DAILY_TIERS}))
    GROUP BY user_id, country, pay_level, spell)
SELECT user_id, country, valid_from, lead(valid_from) OVER in_order AS valid_to, last_seen, pay_level,
       lag(pay_level) OVER in_order AS previous_level, snapshot_days
FROM spells WINDOW in_order AS (PARTITION BY user_id, country ORDER BY valid_from)"""

MONTH_END_TIERS = f"""
SELECT user_id, country, dt, max(list_position({TIER_LIST}, {TAG_TO_TIER_EXPR})) - 1 AS tier
FROM tier_snapshot WHERE user_id IS NOT NULL AND country IS NOT NULL AND dt = last_day(dt)
GROUP BY ALL HAVING tier IS NOT NULL"""

TIER_MIX_PROJECTION = f"""
WITH RECURSIVE tiers AS ({MONTH_END_TIERS}),
chances AS (
    SELECT country, tier, target, moves / sum(moves) OVER (PARTITION BY country, tier) AS chance
    FROM (SELECT a.country, a.tier, b.tier AS target, count(*) AS moves
          FROM tiers a JOIN tiers b ON a.user_id = b.user_id AND a.country = b.country AND b.dt = last_day(a.dt + 1)
          GROUP BY ALL)),
mixes AS (
    SELECT country, 0 AS months_ahead, tier, CAST(count(*) AS DOUBLE) AS users
    FROM tiers WHERE dt = DATE '2024-05-31' GROUP BY country, tier
    UNION ALL
    SELECT country, months_ahead + 1, coalesce(target, tier), sum(users * coalesce(chance, 1))
    FROM mixes LEFT JOIN chances USING (country, tier) WHERE months_ahead < 12 GROUP BY ALL)
SELECT country, months_ahead, {TIER_LIST}[tier + 1] AS pay_level, coalesce(users, 0) AS expected_users
FROM (SELECT *, unnest(range(8)) AS tier FROM (SELECT DISTINCT country, months_ahead FROM mixes))
LEFT JOIN mixes USING (country, months_ahead, tier)"""

ALL_AUDIENCE_OVERLAPS = f"""
WITH buyers AS (SELECT *, count(*) OVER (PARTITION BY family, product_id) AS n FROM ({BUYER_TOTALS}))
SELECT *, shared_buyers / (buyers_a + buyers_b - shared_buyers) AS jaccard,
       shared_buyers * (SELECT count(DISTINCT user_id) FROM buyers) / (buyers_a * buyers_b) AS lift
FROM (SELECT a.family AS family_a, a.product_id AS product_a, b.family AS family_b, b.product_id AS product_b,
             a.n AS buyers_a, b.n AS buyers_b, count(*) AS shared_buyers
      FROM buyers a JOIN buyers b ON a.user_id = b.user_id AND (a.family, a.product_id) < (b.family, b.product_id)
      GROUP BY ALL)"""

PRODUCT_BUYER_OVERLAP = (
    f"SELECT * FROM ({ALL_AUDIENCE_OVERLAPS}) WHERE shared_buyers >= 10"
)

AUDIENCE_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([[family_a, product_a], [family_b, product_b]]) AS here,
           unnest([[family_b, product_b], [family_a, product_a]]) AS there
    FROM ({ALL_AUDIENCE_OVERLAPS}) WHERE 5 * shared_buyers >= buyers_a + buyers_b - shared_buyers),
reachable AS (
    SELECT [family, product_id] AS origin, [family, product_id] AS here FROM ({BUYER_TOTALS})
    UNION
    SELECT origin, there FROM reachable JOIN links USING (here))
SELECT origin[1] AS family, origin[2] AS product_id, least_member[1] AS group_family, least_member[2] AS group_product,
       group_size, (SELECT count(*) FROM links WHERE here = origin) AS links
FROM (SELECT origin, min(here) AS least_member, count(*) AS group_size FROM reachable GROUP BY origin)"""

NEXT_PRODUCT_FLOW = f"""
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_dt, family, product_id) AS step
    FROM ({BUYER_TOTALS}))
SELECT *, users / sum(users) OVER (PARTITION BY from_family, from_product) AS share
FROM (SELECT a.family AS from_family, a.product_id AS from_product, b.family AS to_family, b.product_id AS to_product,
             count(*) AS users, avg(b.first_dt - a.first_dt) AS mean_gap_days
      FROM steps a JOIN steps b ON a.user_id = b.user_id AND b.step = a.step + 1 GROUP BY ALL)"""

# PageRank by power iteration: after 200 iterations the error is below 0.85^200, or about 1e-14.
PRODUCT_FLOW_RANK = f"""
WITH RECURSIVE edges AS MATERIALIZED ({NEXT_PRODUCT_FLOW}),
nodes AS MATERIALIZED (
    SELECT family, product_id, count(*) OVER () AS n,
           (SELECT count(*) FROM edges WHERE to_family = family AND to_product = product_id) AS in_products,
           (SELECT count(*) FROM edges WHERE from_family = family AND from_product = product_id) AS out_products
    FROM (SELECT DISTINCT family, product_id FROM ({BUYER_TOTALS}))),
ranks AS (
    SELECT 0 AS step, family, product_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, family, product_id,
           0.15 / n + 0.85 * coalesce(inflow, 0) + 0.85 / n * sum(if(out_products = 0, score, 0)) OVER ()
    FROM ranks JOIN nodes USING (family, product_id)
    LEFT JOIN (SELECT to_family AS family, to_product AS product_id, sum(share * score) AS inflow
               FROM ranks r JOIN edges ON from_family = r.family AND from_product = r.product_id GROUP BY 1, 2)
        USING (family, product_id)
    WHERE step < 200)
SELECT family, product_id, score, in_products, out_products
FROM ranks JOIN nodes USING (family, product_id) WHERE step = 200"""

PRODUCT_RUNS = f"""
WITH days AS (SELECT DISTINCT family, product_id, dt FROM ({MARKET_KPI_ROWS})),
starts AS (
    SELECT family, product_id, dt AS first_dt,
           CAST(row_number() OVER (PARTITION BY family, product_id ORDER BY dt) AS INTEGER) AS run_no
    FROM days d
    WHERE NOT EXISTS (
        SELECT 1 FROM days e WHERE e.family = d.family AND e.product_id = d.product_id AND d.dt - e.dt IN (1, 2, 3))),
runs AS (
    SELECT d.family, d.product_id, run_no, first_dt, max(dt) AS last_dt
    FROM days d ASOF JOIN starts s ON d.family = s.family AND d.product_id = s.product_id AND dt >= first_dt
    GROUP BY ALL),
bought AS (
    SELECT *, run_no > min(run_no) OVER (PARTITION BY family, product_id, user_id) AS again
    FROM ({TRANSACTIONS}) JOIN runs USING (family, product_id)
    WHERE country = 'JP' AND dt BETWEEN first_dt AND least(last_dt, {CUTOFF})),
figures AS (
    SELECT family, product_id, run_no, r.first_dt, r.last_dt,
           count(DISTINCT user_id) AS buyers, coalesce(sum(spend), 0) AS spend,
           count(DISTINCT user_id) FILTER (again) AS repeat_buyers,
           coalesce(sum(spend) FILTER (again), 0) AS repeat_spend
    FROM runs r LEFT JOIN bought USING (family, product_id, run_no) GROUP BY ALL)
SELECT *, spend / nullif(arg_min(spend, run_no) OVER (PARTITION BY family, product_id), 0) AS spend_vs_first
FROM figures"""

MONTHLY_SPEND_BRIDGE = f"""
WITH bought AS (
    SELECT user_id, CAST(date_trunc('month', dt) AS DATE) AS month_start, sum(spend) AS spend
    FROM ({BUYER_DAILY_SPEND}) GROUP BY ALL),
before AS (SELECT user_id, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start, spend AS earlier FROM bought),
firsts AS (SELECT user_id, min(month_start) AS first_month FROM bought GROUP BY ALL),
tiers AS (SELECT user_id, dt + 1 AS month_start, pay_level AS tier FROM ({DAILY_TIERS}) WHERE country = 'JP')
SELECT month_start, coalesce(tier, 'Non-Paid') AS pay_level,
       CASE WHEN month_start = first_month THEN 'new' WHEN earlier IS NULL THEN 'returning'
            WHEN spend IS NULL THEN 'lapsed' WHEN spend > earlier THEN 'up' WHEN spend < earlier THEN 'down'
            ELSE 'same' END AS movement,
       count(*) AS users, sum(coalesce(earlier, 0)) AS spend_before, sum(coalesce(spend, 0)) AS spend,
       sum(coalesce(spend, 0) - coalesce(earlier, 0)) AS spend_change
FROM (SELECT * FROM bought FULL JOIN before USING (user_id, month_start))
JOIN firsts USING (user_id) LEFT JOIN tiers USING (user_id, month_start)
WHERE month_start <= {CUTOFF} GROUP BY ALL"""

PAYER_SURVIVAL = f"""
WITH days AS (
    SELECT *, dt - lag(dt) OVER own AS since, lead(dt) OVER own - dt AS until
    FROM (SELECT DISTINCT user_id, dt FROM ({BUYER_DAILY_SPEND})) WINDOW own AS (PARTITION BY user_id ORDER BY dt)),
spells AS (
    SELECT CASE WHEN s.since IS NULL THEN 'new' ELSE 'returning' END AS status,
           coalesce(t.pay_level, 'Non-Paid') AS pay_level, e.dt + 30 <= {CUTOFF} AS has_lapsed,
           CAST(least(e.dt + 30, {CUTOFF}) - s.dt AS INTEGER) AS length
    FROM (SELECT * FROM days WHERE since IS NULL OR since > 30) s
    ASOF JOIN (SELECT * FROM days WHERE until IS NULL OR until > 30) e ON s.user_id = e.user_id AND s.dt <= e.dt
    ASOF LEFT JOIN (SELECT * FROM ({DAILY_TIERS}) WHERE country = 'JP') t ON s.user_id = t.user_id AND s.dt >= t.dt),
lengths AS (
    SELECT status, pay_level, days, count(*) AS at_risk, count(*) FILTER (length = days AND has_lapsed) AS lapsed,
           count(*) FILTER (length = days AND NOT has_lapsed) AS still_open
    FROM (SELECT DISTINCT status, pay_level, length AS days FROM spells) JOIN spells USING (status, pay_level)
    WHERE length >= days GROUP BY ALL)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY status, pay_level ORDER BY days) AS survival FROM lengths"""

CURRENCY_STATEMENT = f"""
WITH days AS (
    SELECT user_id, dt, sum(direction * abs(coalesce(delta, 0))) AS credited,
           sum((1 - direction) * abs(coalesce(delta, 0))) AS spent
    FROM spin_ledger WHERE user_id IS NOT NULL AND direction IN (0, 1) AND dt <= {CUTOFF} GROUP BY ALL),
balances AS (
    SELECT *, sum(credited) OVER own AS credit_to,
           list_reduce(list(credited - spent) OVER own, lambda held, change: greatest(held + change, 0), 0.0::DOUBLE)
               AS held
    FROM days WINDOW own AS (PARTITION BY user_id ORDER BY dt)),
ranges AS (
    SELECT *, credit_to - held AS taken_to,
           lag(credit_to - held, 1, 0) OVER (PARTITION BY user_id ORDER BY dt) AS taken_from
    FROM balances),
takings AS (
    SELECT c.dt AS credited_on, s.dt AS spent_on,
           least(c.credit_to, s.taken_to) - greatest(c.credit_to - c.credited, s.taken_from) AS size
    FROM ranges c JOIN ranges s USING (user_id) WHERE size > 0),
holdings AS (
    SELECT dt, dt AS credited_on, credited AS change FROM days
    UNION ALL SELECT spent_on, credited_on, -size FROM takings),
months AS (
    SELECT CAST(month AS DATE) AS month_start, least(last_day(month), {CUTOFF}) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(dt)), {CUTOFF}, INTERVAL 1 MONTH)) AS month FROM days))
SELECT month_start, credited, consumed, spent - consumed AS unfunded, balance, mean_days_held, mean_age_days
FROM months,
LATERAL (SELECT coalesce(sum(credited), 0) AS credited, coalesce(sum(spent), 0) AS spent
         FROM days WHERE dt BETWEEN month_start AND month_end),
LATERAL (SELECT coalesce(sum(size), 0) AS consumed, sum(size * (spent_on - credited_on)) / sum(size) AS mean_days_held
         FROM takings WHERE spent_on BETWEEN month_start AND month_end),
LATERAL (SELECT sum(change) AS balance,
                sum(change * (month_end - credited_on)) / nullif(sum(change), 0) AS mean_age_days
         FROM holdings WHERE dt <= month_end)"""

ARRIVAL_VALUES = f"""
WITH days AS ({BUYER_DAILY_SPEND}),
visits AS (
    SELECT *, lag(dt) OVER (PARTITION BY user_id ORDER BY dt) AS previous
    FROM (FROM days QUALIFY row_number() OVER (PARTITION BY user_id, dt ORDER BY spend DESC, family, product_id) = 1)),
arrivals AS (
    SELECT *, lead(dt, 1, DATE '9999-01-01') OVER (PARTITION BY user_id ORDER BY dt) AS next_arrival
    FROM visits WHERE previous IS NULL OR dt - previous > 30),
owned AS (
    SELECT a.family, a.product_id, if(previous IS NULL, 'new', 'returning') AS status, horizon, a.user_id, a.dt,
           d.spend, d.family = a.family AND d.product_id = a.product_id AS own
    FROM (SELECT *, unnest([30, 90, 180]) AS horizon FROM arrivals) a
    JOIN days d ON d.user_id = a.user_id AND d.dt BETWEEN a.dt AND a.dt + horizon AND d.dt < next_arrival
    WHERE a.dt + horizon <= {CUTOFF})
SELECT family, product_id, status, horizon, count(DISTINCT (user_id, dt)) AS arrivals,
       sum(if(own, spend, 0)) AS own_spend, sum(if(own, 0, spend)) AS other_spend,
       sum(spend) / count(DISTINCT (user_id, dt)) AS value_per_arrival
FROM owned GROUP BY ALL"""

DRAW_DEPTHS = f"""
WITH draws AS (
    SELECT family, product_id, lv_period AS pay_level, spend, row_number() OVER so_far AS draw_no,
           sum(spend) OVER so_far AS paid, dt - lag(dt) OVER so_far AS wait, lead(dt) OVER so_far IS NULL AS is_last
    FROM ({TIERED_PURCHASES}) WHERE in_market AND spend > 0
    WINDOW so_far AS (PARTITION BY family, product_id, user_id ORDER BY dt, loaded_at, spend ROWS UNBOUNDED PRECEDING))
SELECT family, product_id, pay_level, draw_no, count(*) AS buyers, count(*) FILTER (is_last) AS stopped,
       count(*) / max(count(*)) OVER (PARTITION BY family, product_id, pay_level) AS reach, sum(spend) AS spend,
       list(paid ORDER BY paid)[(count(*) + 1) // 2] AS median_paid, avg(wait) AS mean_wait_days
FROM draws GROUP BY family, product_id, pay_level, draw_no"""

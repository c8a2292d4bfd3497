"""Reference SQL of the subscription analyses, for DuckDB over the raw tables.

Shares are rounded half up with the same integer arithmetic as the Spark jobs
(``floor((2 * n * 10^p + d) / (2 * d)) / 10^p``), so both sides give the same
double.
"""

from tablecraft.plans.sql_text import round_half_up

_PLAN_NAME = """CASE {col} WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly'
                WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END"""

CUSTOMER_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count FROM subscriptions"

TRIALS_BY_MONTH_SQL = """
SELECT strftime(start_date, '%m') AS months, CAST(COUNT(*) AS BIGINT) AS trial_count
FROM subscriptions WHERE plan_id = 0 GROUP BY 1 ORDER BY 1
"""

TRIALS_BY_MONTH_FIXED_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS trial_count
FROM subscriptions WHERE plan_id = 0 GROUP BY 1 ORDER BY 1
"""

EVENTS_AFTER_SQL = f"""
SELECT {_PLAN_NAME.format(col="plan_id")} AS plan_name, CAST(COUNT(*) AS BIGINT) AS event_count
FROM subscriptions WHERE start_date > DATE '2020-12-31' AND plan_id BETWEEN 0 AND 4
GROUP BY 1
"""

CHURN_RATE_SQL = f"""
WITH t AS (SELECT COUNT(DISTINCT customer_id) AS total,
                  COUNT(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END) AS churned FROM subscriptions)
SELECT CAST(churned AS BIGINT) AS churned_count,
       CASE WHEN total > 0 THEN {round_half_up("churned * 100", "total", 1)} END AS churn_pct
FROM t
"""

_TRIALS = """
trials AS (SELECT customer_id, MAX(start_date) AS trial_date FROM subscriptions WHERE plan_id = 0 GROUP BY customer_id)
"""

CHURN_AFTER_TRIAL_SQL = f"""
WITH {_TRIALS},
hits AS (SELECT COUNT(*) AS n FROM trials t
         WHERE EXISTS (SELECT 1 FROM subscriptions s
                       WHERE s.customer_id = t.customer_id AND s.plan_id = 4 AND s.start_date > t.trial_date)),
total AS (SELECT COUNT(*) AS n FROM trials)
SELECT CAST(hits.n AS BIGINT) AS churned_after_trial_count,
       CASE WHEN total.n > 0 THEN {round_half_up("hits.n * 100", "total.n", 1)} END AS pct
FROM hits, total
"""

PLAN_AFTER_TRIAL_SQL = f"""
WITH {_TRIALS},
hits AS (SELECT COUNT(*) AS n FROM trials t
         WHERE EXISTS (SELECT 1 FROM subscriptions s
                       WHERE s.customer_id = t.customer_id AND s.plan_id > 0 AND s.start_date > t.trial_date)),
total AS (SELECT COUNT(*) AS n FROM trials)
SELECT CAST(hits.n AS BIGINT) AS stay_after_trial_count,
       CASE WHEN total.n > 0 THEN {round_half_up("hits.n * 100", "total.n", 1)} END AS pct
FROM hits, total
"""

_NEXT = f"""
{_TRIALS},
nxt AS (
  SELECT t.customer_id, (
    SELECT s.plan_id FROM subscriptions s
    WHERE s.customer_id = t.customer_id AND s.start_date > t.trial_date
    ORDER BY s.start_date, s.plan_id LIMIT 1) AS next_plan
  FROM trials t
)
"""

CHURN_AFTER_TRIAL_FIXED_SQL = f"""
WITH {_NEXT},
c AS (SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE next_plan = 4) AS churned FROM nxt)
SELECT CAST(churned AS BIGINT) AS churned_count,
       CASE WHEN total > 0 THEN {round_half_up("churned * 100", "total", 1)} END AS pct
FROM c
"""

PLAN_AFTER_TRIAL_FIXED_SQL = f"""
WITH {_NEXT},
total AS (SELECT COUNT(*) AS n FROM nxt),
by_plan AS (SELECT next_plan, COUNT(*) AS n FROM nxt WHERE next_plan IS NOT NULL GROUP BY next_plan)
SELECT CAST(b.next_plan AS BIGINT) AS plan_id, {_PLAN_NAME.format(col="b.next_plan")} AS plan_name,
       CAST(b.n AS BIGINT) AS customer_count, {round_half_up("b.n * 100", "total.n", 1)} AS pct
FROM by_plan b, total
"""


ANNUAL_UPGRADES_SQL = """
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM subscriptions WHERE plan_id = 3 AND start_date <= DATE '2020-12-31'
"""

_YYYYMMDD = "(year({d}) * 10000 + month({d}) * 100 + day({d}))"

_GAPS = """
firsts AS (SELECT customer_id, MIN(start_date) AS first_date FROM subscriptions GROUP BY customer_id),
gaps AS (SELECT {gap} AS gap FROM subscriptions s JOIN firsts f ON s.customer_id = f.customer_id WHERE s.plan_id = 3)
"""

_NUMBER_GAP = _YYYYMMDD.format(d="s.start_date") + " - " + _YYYYMMDD.format(d="f.first_date")
_DAY_GAP = "date_diff('day', f.first_date, s.start_date)"


def _time_to_annual(gap: str) -> str:
    return f"""
WITH {_GAPS.format(gap=gap)}
SELECT CASE WHEN COUNT(*) > 0 THEN {round_half_up("SUM(gap)", "COUNT(*)", 0)} END AS avg_days FROM gaps
"""


def _buckets(gap: str) -> str:
    return f"""
WITH {_GAPS.format(gap=gap)},
labelled AS (
  SELECT gap, CASE WHEN gap BETWEEN 0 AND 30 THEN '0-30 days'
                   WHEN gap BETWEEN 31 AND 360
                     THEN CAST((CAST(ceil(gap / 30.0) AS BIGINT) - 1) * 30 + 1 AS VARCHAR) || '-'
                          || CAST(CAST(ceil(gap / 30.0) AS BIGINT) * 30 AS VARCHAR) || ' days'
                   ELSE '361+ days' END AS period
  FROM gaps
)
SELECT period, CAST(COUNT(*) AS BIGINT) AS customer_count FROM labelled GROUP BY period ORDER BY MIN(gap)
"""


TIME_TO_ANNUAL_SQL = _time_to_annual(_NUMBER_GAP)
TIME_TO_ANNUAL_FIXED_SQL = _time_to_annual(_DAY_GAP)
TIME_TO_ANNUAL_BUCKETS_SQL = _buckets(_NUMBER_GAP)
TIME_TO_ANNUAL_BUCKETS_FIXED_SQL = _buckets(_DAY_GAP)

DOWNGRADES_SQL = """
WITH y AS (SELECT DISTINCT customer_id, start_date, plan_id FROM subscriptions WHERE year(start_date) = 2020),
p AS (SELECT customer_id, plan_id,
             LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan FROM y)
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count FROM p WHERE plan_id = 1 AND prev_plan = 3
"""

DOWNGRADES_FIXED_SQL = """
WITH d AS (SELECT DISTINCT customer_id, start_date, plan_id FROM subscriptions),
p AS (SELECT customer_id, plan_id, start_date,
             LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan FROM d)
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM p WHERE plan_id = 1 AND prev_plan = 2 AND year(start_date) = 2020
"""

MONTHLY_PLAN_MIX_SQL = f"""
WITH bounds AS (SELECT MIN(start_date) AS lo, MAX(start_date) AS hi FROM subscriptions),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS m
        FROM bounds)
),
ranked AS (
  SELECT m.month_end, s.plan_id,
         ROW_NUMBER() OVER (PARTITION BY m.month_end, s.customer_id ORDER BY s.start_date DESC, s.plan_id DESC) AS rn
  FROM months m JOIN subscriptions s ON s.start_date <= m.month_end
),
cur AS (SELECT month_end, plan_id FROM ranked WHERE rn = 1),
total AS (SELECT month_end, COUNT(*) AS n FROM cur GROUP BY month_end),
by_plan AS (SELECT month_end, plan_id, COUNT(*) AS n FROM cur GROUP BY month_end, plan_id)
SELECT b.month_end, {_PLAN_NAME.format(col="b.plan_id")} AS plan_name, CAST(b.n AS BIGINT) AS customer_count,
       {round_half_up("b.n * 100", "t.n", 1)} AS pct
FROM by_plan b JOIN total t ON b.month_end = t.month_end
WHERE b.plan_id BETWEEN 0 AND 4
"""

MONTHLY_CHURN_SQL = """
WITH bounds AS (SELECT MIN(start_date) AS lo, MAX(start_date) AS hi FROM subscriptions),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS m
        FROM bounds)
),
ranked AS (
  SELECT m.month_end, s.plan_id,
         ROW_NUMBER() OVER (PARTITION BY m.month_end, s.customer_id ORDER BY s.start_date DESC, s.plan_id DESC) AS rn
  FROM months m JOIN subscriptions s ON s.start_date <= m.month_end
),
active AS (
  SELECT CAST(last_day(month_end + INTERVAL 1 MONTH) AS DATE) AS month_end, COUNT(*) AS n
  FROM ranked WHERE rn = 1 AND plan_id BETWEEN 0 AND 3 GROUP BY 1
),
churned AS (
  SELECT CAST(last_day(start_date) AS DATE) AS month_end, COUNT(DISTINCT customer_id) AS n
  FROM subscriptions WHERE plan_id = 4 GROUP BY 1
)
SELECT m.month_end, CAST(COALESCE(c.n, 0) AS BIGINT) AS churned, CAST(COALESCE(a.n, 0) AS BIGINT) AS active_at_start,
       CASE WHEN COALESCE(a.n, 0) > 0 THEN """ + round_half_up("COALESCE(c.n, 0) * 100", "a.n", 1) + """ END AS churn_pct
FROM months m LEFT JOIN active a ON a.month_end = m.month_end LEFT JOIN churned c ON c.month_end = m.month_end
"""

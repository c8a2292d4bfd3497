"""Reference SQL of customer classes, favourite items and the upgrade funnel, for DuckDB over the raw tables."""

from tablecraft.plans.sql_text import round_half_up

CUSTOMER_CLASSES_SQL = """
WITH spent AS (
    SELECT upper(strip_accents(trim(customer_id))) AS customer_id, SUM(price) AS total_spent
    FROM diner_sales JOIN menu USING (product_id) GROUP BY ALL HAVING SUM(price) > 0
), compared AS (
    SELECT a.customer_id, a.total_spent, COUNT(*) FILTER (b.total_spent > a.total_spent) AS richer,
           SUM(b.total_spent) FILTER (b.total_spent >= a.total_spent) AS up_to,
           COALESCE(SUM(b.total_spent) FILTER (b.total_spent > a.total_spent), 0) AS above, SUM(b.total_spent) AS everything
    FROM spent a CROSS JOIN spent b GROUP BY ALL
)
SELECT customer_id, CAST(total_spent AS BIGINT) AS total_spent, CAST(1 + richer AS BIGINT) AS spend_rank,
       CAST(up_to AS DOUBLE) * 100 / everything AS cumulative_pct,
       CASE WHEN above * 100 < 80 * everything THEN 'A' WHEN above * 100 < 95 * everything THEN 'B' ELSE 'C' END AS value_class
FROM compared
"""

TOP_ITEMS_SQL = """
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, CAST(COUNT(*) AS BIGINT) AS purchases
FROM diner_sales JOIN menu USING (product_id) GROUP BY customer_id, product_id, product_name QUALIFY rank <= 3
"""

UPGRADE_FUNNEL_SQL = f"""
WITH one AS (
    SELECT customer_id, MIN(start_date) AS day1 FROM subscriptions WHERE plan_id = 0 GROUP BY customer_id
), two AS (
    SELECT customer_id, day1, (SELECT MIN(start_date) FROM subscriptions s
        WHERE s.customer_id = one.customer_id AND plan_id IN (1, 2) AND start_date > day1 AND start_date <= day1 + 360) AS day2 FROM one
), three AS (
    SELECT customer_id, day1, day2, (SELECT MIN(start_date) FROM subscriptions s
        WHERE s.customer_id = two.customer_id AND plan_id = 3 AND start_date > day2 AND start_date <= day1 + 360) AS day3 FROM two
), reached AS (
    SELECT 1 AS step, 'trial' AS step_name, COUNT(day1) AS n, AVG(day1 - day1) AS avg_days FROM three
    UNION ALL SELECT 2, 'monthly', COUNT(day2), AVG(day2 - day1) FROM three
    UNION ALL SELECT 3, 'annual', COUNT(day3), AVG(day3 - day1) FROM three
), compared AS (SELECT *, FIRST(n) OVER (ORDER BY step) AS n1, LAG(n) OVER (ORDER BY step) AS before FROM reached)
SELECT step, step_name, CAST(n AS BIGINT) AS customers, CASE WHEN n1 > 0 THEN {round_half_up('n * 100', 'n1', 1)} END AS pct_of_first,
       CASE WHEN before > 0 THEN {round_half_up('n * 100', 'before', 1)} END AS pct_of_previous, avg_days
FROM compared
"""

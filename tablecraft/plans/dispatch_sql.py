"""Reference SQL of the road load and of orders after a delivery, for DuckDB over the raw tables."""

from tablecraft.plans.delivery_sql import ACCEPTED_RATINGS_SQL, CLEAN_RUNNER_ORDERS_FIXED_SQL

# A peak begins with an hour or with a delivery, so those moments are looked at one by one.
PEAK_LOAD_SQL = f"""
WITH trips AS (
    SELECT order_id, runner_id, pickup_time AS begun, pickup_time + to_minutes(duration) AS done FROM ({CLEAN_RUNNER_ORDERS_FIXED_SQL})
    WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0
), hours AS (
    SELECT DISTINCT UNNEST(generate_series(date_trunc('hour', begun), done - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM trips
), moments AS (
    SELECT hour_start, hour_start AS moment FROM hours UNION SELECT date_trunc('hour', begun), begun FROM trips
), loads AS (
    SELECT hour_start, moment, COUNT(*) AS deliveries, COUNT(DISTINCT runner_id) AS runners
    FROM moments JOIN trips ON begun <= moment AND moment < done GROUP BY ALL
)
SELECT hour_start, MAX(deliveries) AS peak_deliveries, MAX(runners) AS peak_runners FROM loads GROUP BY hour_start
"""

REORDER_BY_RATING_SQL = f"""
WITH placed AS (
    SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id
), judged AS (
    SELECT order_id, (SELECT MIN(later.order_time) FROM placed later
        WHERE later.customer_id = placed.customer_id AND later.order_time > placed.order_time) - order_time AS gap
    FROM placed WHERE order_id IN (SELECT order_id FROM ({CLEAN_RUNNER_ORDERS_FIXED_SQL}) WHERE cancellation IS NULL)
        AND order_time <= (SELECT MAX(order_time) FROM customer_orders) - INTERVAL 30 DAY
), rated AS (
    SELECT rating, CASE WHEN epoch(gap) <= 30 * 86400 THEN epoch(gap) END AS waited
    FROM judged LEFT JOIN (SELECT DISTINCT order_id, rating FROM ({ACCEPTED_RATINGS_SQL})) USING (order_id)
)
SELECT rating, COUNT(*) AS orders, COUNT(waited) AS reordered, COUNT(waited) * 100 / COUNT(*) AS reordered_pct, AVG(waited) / 86400 AS avg_days_to_next
FROM rated GROUP BY rating
"""

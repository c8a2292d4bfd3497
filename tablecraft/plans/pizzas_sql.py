"""Reference SQL of the pizza menu and ingredient analyses, for DuckDB.

Unlike the Spark plans, which work per distinct (pizza, exclusions, extras)
combination, these statements number every order row and compute its result
row by row, so the two formulations check each other.
"""

from tablecraft.plans.delivery_sql import CLEAN_CUSTOMER_ORDERS_FIXED_SQL, CLEAN_RUNNER_ORDERS_FIXED_SQL

ADD_PIZZA_PRODUCT_SQL = """
SELECT pizza_id, pizza_name, toppings FROM pizza_menu
UNION ALL
SELECT (SELECT MAX(pizza_id) + 1 FROM pizza_menu), 'Supreme',
       (SELECT string_agg(CAST(topping_id AS VARCHAR), ',' ORDER BY topping_id)
        FROM (SELECT DISTINCT topping_id FROM pizza_toppings))
"""

PIZZA_INGREDIENT_NAMES_SQL = """
WITH items AS (
  SELECT pizza_id, TRY_CAST(trim(raw_item) AS BIGINT) AS tid
  FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS raw_item FROM pizza_menu)
),
names AS (
  SELECT i.pizza_id, array_to_string(list_sort(list_distinct(list(t.topping_name))), ', ') AS ingredients
  FROM items i JOIN pizza_toppings t ON t.topping_id = i.tid
  GROUP BY i.pizza_id
)
SELECT p.pizza_id, p.pizza_name, COALESCE(n.ingredients, '') AS ingredients
FROM pizza_menu p LEFT JOIN names n ON n.pizza_id = p.pizza_id
"""

_NUMBERED = f"""
co AS (
  SELECT row_number() OVER () AS rid, c.*, m.pizza_name, m.toppings
  FROM ({CLEAN_CUSTOMER_ORDERS_FIXED_SQL}) c JOIN pizza_menu m ON c.pizza_id = m.pizza_id
)
"""


def _list_items(col: str) -> str:
    return f"""
  SELECT rid, pos, TRY_CAST(trim(raw_item) AS BIGINT) AS tid FROM (
    SELECT rid, unnest(string_split({col}, ',')) AS raw_item, generate_subscripts(string_split({col}, ','), 1) AS pos
    FROM co WHERE {col} IS NOT NULL)
"""


ORDER_LINE_LABELS_SQL = f"""
WITH {_NUMBERED},
x AS ({_list_items("exclusions")}),
e AS ({_list_items("extras")}),
xn AS (SELECT x.rid, string_agg(t.topping_name, ', ' ORDER BY x.pos) AS names
       FROM x JOIN pizza_toppings t ON t.topping_id = x.tid GROUP BY x.rid),
en AS (SELECT e.rid, string_agg(t.topping_name, ', ' ORDER BY e.pos) AS names
       FROM e JOIN pizza_toppings t ON t.topping_id = e.tid GROUP BY e.rid)
SELECT co.order_id, co.pizza_id,
       co.pizza_name
       || CASE WHEN co.exclusions IS NOT NULL THEN ' - Exclude ' || COALESCE(xn.names, '') ELSE '' END
       || CASE WHEN co.extras IS NOT NULL THEN ' - Extra ' || COALESCE(en.names, '') ELSE '' END AS label
FROM co LEFT JOIN xn ON xn.rid = co.rid LEFT JOIN en ON en.rid = co.rid
"""

_QUANTITIES = f"""
recipe AS (SELECT DISTINCT rid, tid FROM ({_list_items("toppings")}) WHERE tid IS NOT NULL),
excl AS (SELECT DISTINCT rid, tid FROM ({_list_items("exclusions")}) WHERE tid IS NOT NULL),
extra AS (SELECT rid, tid FROM ({_list_items("extras")}) WHERE tid IS NOT NULL),
q AS (
  SELECT rid, tid, SUM(q) AS q FROM (
    SELECT r.rid, r.tid, 1 AS q FROM recipe r
    WHERE NOT EXISTS (SELECT 1 FROM excl x WHERE x.rid = r.rid AND x.tid = r.tid)
    UNION ALL
    SELECT rid, tid, 1 AS q FROM extra
  ) GROUP BY rid, tid
)
"""

ORDER_INGREDIENT_LISTS_SQL = f"""
WITH {_NUMBERED}, {_QUANTITIES},
named AS (SELECT q.rid, t.topping_name, q.q FROM q JOIN pizza_toppings t ON t.topping_id = q.tid WHERE q.q > 0),
lists AS (
  SELECT rid, string_agg(CASE WHEN q >= 2 THEN CAST(q AS VARCHAR) || 'x' || topping_name ELSE topping_name END,
                         ', ' ORDER BY topping_name, q) AS txt
  FROM named GROUP BY rid
)
SELECT co.order_id, co.pizza_id, co.pizza_name || ': ' || COALESCE(lists.txt, '') AS ingredients
FROM co LEFT JOIN lists ON lists.rid = co.rid
"""

INGREDIENT_USAGE_SQL = f"""
WITH ro AS ({CLEAN_RUNNER_ORDERS_FIXED_SQL}),
co AS (
  SELECT row_number() OVER () AS rid, c.*, m.pizza_name, m.toppings
  FROM ({CLEAN_CUSTOMER_ORDERS_FIXED_SQL}) c
  JOIN pizza_menu m ON c.pizza_id = m.pizza_id
  WHERE c.order_id IN (SELECT order_id FROM ro WHERE cancellation IS NULL)
),
{_QUANTITIES}
SELECT t.topping_name, CAST(SUM(q.q) AS BIGINT) AS quantity
FROM q JOIN pizza_toppings t ON t.topping_id = q.tid
GROUP BY t.topping_name HAVING SUM(q.q) > 0
ORDER BY quantity DESC
"""

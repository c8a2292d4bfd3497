"""Declared schemas of the raw input tables.

Jobs never infer a schema: each raw table is read with the ``StructType``
below, so a file with a drifted column type fails at the scan instead of
producing silently different results downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Restaurant loyalty
DINER_SALES = _schema(("customer_id", StringType()), ("order_date", DateType()), ("product_id", LongType()))
MENU = _schema(("product_id", LongType()), ("product_name", StringType()), ("price", IntegerType()))
MEMBERS = _schema(("customer_id", StringType()), ("join_date", DateType()))

# Pizza delivery
CUSTOMER_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("pizza_id", LongType()),
    ("exclusions", StringType()),
    ("extras", StringType()),
    ("order_time", TimestampNTZType()),
)
RUNNER_ORDERS = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", StringType()),
    ("distance", StringType()),
    ("duration", StringType()),
    ("cancellation", StringType()),
)
RUNNERS = _schema(("runner_id", LongType()), ("registration_date", DateType()))
ORDER_RATINGS = _schema(("order_id", LongType()), ("runner_id", LongType()), ("rating", IntegerType()))
PIZZA_MENU = _schema(("pizza_id", LongType()), ("pizza_name", StringType()), ("toppings", StringType()))
PIZZA_TOPPINGS = _schema(("topping_id", LongType()), ("topping_name", StringType()))

# Subscriptions
PLANS = _schema(("plan_id", LongType()), ("plan_name", StringType()), ("price", DecimalType(5, 2)))
SUBSCRIPTIONS = _schema(("customer_id", LongType()), ("plan_id", LongType()), ("start_date", DateType()))

# Layoffs
LAYOFFS = _schema(
    ("company", StringType()),
    ("location", StringType()),
    ("industry", StringType()),
    ("total_laid_off", IntegerType()),
    ("percentage_laid_off", StringType()),
    ("date", StringType()),
    ("stage", StringType()),
    ("country", StringType()),
    ("funds_raised_millions", DoubleType()),
)

# Call centre
CALL_CENTER = _schema(
    ("id", StringType()),
    ("customer_name", StringType()),
    ("sentiment", StringType()),
    ("csat_score", IntegerType()),
    ("call_timestamp", StringType()),
    ("reason", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("channel", StringType()),
    ("response_time", StringType()),
    ("call_duration_in_minutes", LongType()),
    ("call_center", StringType()),
)

RAW_TABLES: dict[str, StructType] = {
    "diner_sales": DINER_SALES,
    "menu": MENU,
    "members": MEMBERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "order_ratings": ORDER_RATINGS,
    "pizza_menu": PIZZA_MENU,
    "pizza_toppings": PIZZA_TOPPINGS,
    "plans": PLANS,
    "subscriptions": SUBSCRIPTIONS,
    "layoffs": LAYOFFS,
    "call_center": CALL_CENTER,
}

# Dimension tables of fixed size: broadcast candidates once their row count is checked.
FIXED_DIMENSIONS = ("menu", "pizza_menu", "pizza_toppings")

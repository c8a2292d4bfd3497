"""Pizza delivery: cleaning of raw order and delivery records, and their analyses.

Two grains meet here: ``customer_orders`` has one row per pizza (identical rows
are real duplicate pizzas), ``runner_orders`` one row per delivery. Joining
them repeats a delivery once per pizza. The "reference" analyses keep that
pizza weighting, as the original SQL does; the ``*_fixed`` variants reduce to
one row per order where the question is about orders.

Plans reduce the pizza rows to per-order counts with a partial aggregate
before joining deliveries whenever the result needs only counts, so the join
shuffles one row per order instead of one per pizza. ``order_id`` is the join
key, which no single order can skew (an order has a handful of pizzas).

Cleaning is a single projection per table (no shuffle). Text that a cleaner
cannot read raises an error in the task rather than turning into NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.dates import aligned_week_start, monday_week_start, parse_timestamp_strict
from tablecraft.functions.numbers import exact_mean, rounded_ratio
from tablecraft.functions.shape import conform
from tablecraft.functions.text import leading_int, split_items
from tablecraft.operators.cleaning import nullify, strip_units
from tablecraft.operators.constraints import split_valid
from tablecraft.operators.joins import bounded_broadcast
from tablecraft.operators.lists import item_frequencies
from tablecraft.plans._io import load
from tablecraft.sources.sinks import write_table

CUSTOMER_ORDERS_COLUMNS = (
    "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz"
)
RUNNER_ORDERS_COLUMNS = (
    "order_id bigint, runner_id bigint, pickup_time timestamp_ntz, distance decimal(5,1), duration int, "
    "cancellation string"
)
REPORT_COLUMNS = (
    "customer_id bigint, order_id bigint, runner_id bigint, rating int, order_time timestamp_ntz, "
    "pickup_time timestamp_ntz, time_btw_order_and_pickup bigint, duration int, avg_speed double, "
    "number_of_pizza bigint"
)

# Fixed pizza prices: pizza 1 costs 12, pizza 2 costs 10, any other pizza earns nothing.
PIZZA_PRICES = {1: 12, 2: 10}
# Charge per extra topping, and the surcharge for topping 4 (cheese) among the extras.
EXTRA_CHARGE = 1
CHEESE_TOPPING = "4"
# Runner pay per km of delivery distance.
RUNNER_RATE_PER_KM = Decimal("0.30")
SIGNUP_WEEK_ANCHOR = dt.date(2021, 1, 1)
MAX_MENU_ROWS = 100_000


# Cleaning -----------------------------------------------------------------


def clean_customer_orders(raw: DataFrame, blank_exclusions_as_none: bool = False) -> DataFrame:
    """Sentinel spellings of "no list" to NULL.

    exclusions: exactly 'null' becomes NULL ('' too when
    ``blank_exclusions_as_none``); extras: exactly 'null' or '' becomes NULL.
    Matching is exact and the step is idempotent.
    """
    exclusion_sentinels = ["null", ""] if blank_exclusions_as_none else ["null"]
    cleaned = nullify(raw, {"exclusions": exclusion_sentinels, "extras": ["null", ""]})
    return conform(cleaned, CUSTOMER_ORDERS_COLUMNS)


# Unit spellings removed from durations by the original cleaning, in its order.
REFERENCE_DURATION_UNITS = ["minutes", "minute", "mins"]
DISTANCE_UNITS = ["km"]


def clean_runner_orders(raw: DataFrame, duration_rule: str = "reference") -> DataFrame:
    """Type the raw delivery records.

    'null' becomes NULL in pickup_time, distance, duration and cancellation, and
    '' too in cancellation. pickup_time is parsed as a zoneless timestamp and
    distance read in km after removing 'km'. ``duration_rule`` is "reference"
    (only spellings with 'minute' are read, others become NULL) or
    "leading_number" (the number at the start of any spelling).
    """
    df = nullify(raw, {"pickup_time": ["null"], "distance": ["null"], "duration": ["null"], "cancellation": ["null", ""]})
    df = strip_units(df, "distance", DISTANCE_UNITS, "decimal(5,1)")
    if duration_rule == "reference":
        # Only spellings containing 'minute' are read; every other spelling becomes NULL.
        minutes = df.withColumn("duration", F.when(F.col("duration").contains("minute"), F.col("duration")))
        df = strip_units(minutes, "duration", REFERENCE_DURATION_UNITS, "int")
    elif duration_rule == "leading_number":
        df = df.withColumn("duration", leading_int(F.col("duration"), "duration"))
    else:
        raise ValueError(f"unknown duration rule {duration_rule!r}")
    df = df.withColumn("pickup_time", parse_timestamp_strict(F.col("pickup_time"), "pickup_time"))
    return conform(df, RUNNER_ORDERS_COLUMNS)


def _delivered(runner_orders: DataFrame) -> DataFrame:
    return runner_orders.filter(F.col("cancellation").isNull())


def _price(pizza_id: Column) -> Column:
    price = F.lit(0)
    for pid, amount in sorted(PIZZA_PRICES.items(), reverse=True):
        price = F.when(pizza_id == pid, F.lit(amount)).otherwise(price)
    return price


def _minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes elapsed; the times have no zone, so the session's zone and its clock changes play no part."""
    return (end - start).cast("interval minute").cast("bigint")


def _pizza_menu(pizza_menu: DataFrame) -> DataFrame:
    return bounded_broadcast(pizza_menu.select("pizza_id", "pizza_name"), MAX_MENU_ROWS)


# Counts -------------------------------------------------------------------


def pizza_count(orders: DataFrame) -> DataFrame:
    """Pizzas ordered, every row counted."""
    return conform(orders.agg(F.count(F.lit(1)).alias("pizza_count")), "pizza_count bigint")


def unique_orders(orders: DataFrame) -> DataFrame:
    """Distinct pizza ids ordered (what the original SQL reports as unique orders)."""
    return conform(orders.agg(F.count_distinct("pizza_id").alias("unique_orders")), "unique_orders bigint")


def unique_orders_fixed(orders: DataFrame) -> DataFrame:
    """Distinct orders placed."""
    return conform(orders.agg(F.count_distinct("order_id").alias("unique_orders")), "unique_orders bigint")


def orders_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Delivered orders per runner."""
    out = _delivered(runner_orders).groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_orders"))
    return conform(out, "runner_id bigint, successful_orders bigint")


def _pizzas_per_order(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))


def by_pizza(orders: DataFrame, runner_orders: DataFrame, pizza_menu: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza name."""
    pizzas = _delivered_pizzas(orders, runner_orders).join(_pizza_menu(pizza_menu), on="pizza_id", how="inner")
    out = pizzas.groupBy("pizza_name").agg(F.count(F.lit(1)).alias("delivered"))
    return conform(out, "pizza_name string, delivered bigint")


def customer_mix(orders: DataFrame, pizza_menu: DataFrame) -> DataFrame:
    """Pizzas of each type per customer, cancelled orders included."""
    out = (
        orders.join(_pizza_menu(pizza_menu), on="pizza_id", how="inner")
        .groupBy("customer_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("pizza_ordered"))
    )
    return conform(out, "customer_id bigint, pizza_name string, pizza_ordered bigint")


def order_sizes(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Pizzas in each delivered order, largest first."""
    sizes = _pizzas_per_order(orders).join(_delivered(runner_orders).select("order_id"), "order_id", "left_semi")
    out = sizes.withColumnRenamed("n", "pizza_count").orderBy(F.col("pizza_count").desc())
    return conform(out, "order_id bigint, pizza_count bigint")


def _delivered_pizzas(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    return orders.join(_delivered(runner_orders).select("order_id"), on="order_id", how="left_semi")


def changes(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with any change and with none."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    out = _delivered_pizzas(orders, runner_orders).groupBy("customer_id").agg(
        F.count_if(changed).alias("pizza_changes"), F.count_if(~changed).alias("pizza_nochanges")
    )
    return conform(out, "customer_id bigint, pizza_changes bigint, pizza_nochanges bigint")


def both_changes(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per delivered order, pizzas with both exclusions and extras; zeros kept."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    out = (
        _delivered_pizzas(orders, runner_orders)
        .groupBy("order_id")
        .agg(F.count_if(both).alias("pizza_2change"))
        .orderBy(F.col("pizza_2change").desc())
    )
    return conform(out, "order_id bigint, pizza_2change bigint")


def hourly_volume(orders: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of the day."""
    out = orders.groupBy(F.hour("order_time").alias("order_hour")).agg(F.count(F.lit(1)).alias("pizza_ordered"))
    return conform(out.orderBy("order_hour"), "order_hour int, pizza_ordered bigint")


def weekday_volume(orders: DataFrame) -> DataFrame:
    """Pizza rows per weekday; day 1 is Sunday."""
    out = (
        orders.groupBy(
            F.dayofweek("order_time").alias("day_number"),
            F.date_format(F.col("order_time").cast("date"), "EEEE").alias("day_of_week"),
        )
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy("day_number")
    )
    return conform(out, "day_number int, day_of_week string, total_orders bigint")


def runner_signups(runners: DataFrame) -> DataFrame:
    """Runner sign-ups per Monday-based week."""
    out = runners.groupBy(monday_week_start(F.col("registration_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("sign_up")
    )
    return conform(out.orderBy("week_start"), "week_start date, sign_up bigint")


def runner_signups_fixed(runners: DataFrame, anchor: dt.date = SIGNUP_WEEK_ANCHOR) -> DataFrame:
    """Runner sign-ups per seven-day week aligned to ``anchor``."""
    out = runners.groupBy(aligned_week_start(F.col("registration_date"), anchor).alias("week_start")).agg(
        F.count(F.lit(1)).alias("sign_up")
    )
    return conform(out.orderBy("week_start"), "week_start date, sign_up bigint")


# Times and distances ------------------------------------------------------


def _picked_up(runner_orders: DataFrame) -> DataFrame:
    return _delivered(runner_orders).filter(F.col("pickup_time").isNotNull())


def pickup_time(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean whole minutes from order to pickup per runner, one value per pizza."""
    joined = orders.select("order_id", "order_time").join(
        _picked_up(runner_orders).select("order_id", "runner_id", "pickup_time"), "order_id"
    )
    minutes = _minutes_between(F.col("order_time"), F.col("pickup_time"))
    out = joined.groupBy("runner_id").agg(exact_mean(F.sum(minutes), F.count(minutes)).alias("avg_time"))
    return conform(out, "runner_id bigint, avg_time double")


def pickup_time_fixed(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean whole minutes from order to pickup per runner, one value per order."""
    placed = orders.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    joined = placed.join(_picked_up(runner_orders).select("order_id", "runner_id", "pickup_time"), "order_id")
    minutes = _minutes_between(F.col("order_time"), F.col("pickup_time"))
    out = joined.groupBy("runner_id").agg(exact_mean(F.sum(minutes), F.count(minutes)).alias("avg_time"))
    return conform(out, "runner_id bigint, avg_time double")


def prep_time(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per delivered order with a pickup: its pizzas beside the mean minutes from order to pickup."""
    joined = orders.select("order_id", "order_time").join(
        _picked_up(runner_orders).select("order_id", "pickup_time"), "order_id"
    )
    minutes = _minutes_between(F.col("order_time"), F.col("pickup_time"))
    out = (
        joined.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("pizza_num"), exact_mean(F.sum(minutes), F.count(minutes)).alias("avg_time"))
        .orderBy("pizza_num")
    )
    return conform(out, "order_id bigint, pizza_num bigint, avg_time double")


def _with_distance(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Customer and known distance of every pizza's order."""
    known = runner_orders.filter(F.col("distance").isNotNull()).select("order_id", "distance")
    return orders.select("order_id", "customer_id").join(known, "order_id")


def customer_distance(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, one value per pizza."""
    out = _with_distance(orders, runner_orders).groupBy("customer_id").agg(
        exact_mean(F.sum("distance"), F.count("distance")).alias("avg_distance")
    )
    return conform(out, "customer_id bigint, avg_distance double")


def customer_distance_fixed(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, each order once."""
    # The join has already brought an order's rows together, so the distinct moves none of them.
    out = _with_distance(orders, runner_orders).distinct().groupBy("customer_id").agg(
        exact_mean(F.sum("distance"), F.count("distance")).alias("avg_distance")
    )
    return conform(out, "customer_id bigint, avg_distance double")


def duration_range(runner_orders: DataFrame) -> DataFrame:
    """Longest and shortest known durations and their difference."""
    out = runner_orders.agg(F.max("duration").alias("max_duration"), F.min("duration").alias("min_duration"))
    out = out.withColumn("time_diff", F.col("max_duration") - F.col("min_duration"))
    return conform(out, "max_duration int, min_duration int, time_diff int")


def _speed() -> Column:
    return F.when(F.col("duration") > 0, F.col("distance").cast("double") / F.col("duration"))


def speed(runner_orders: DataFrame) -> DataFrame:
    """Km per minute of each delivery with known distance and duration."""
    known = runner_orders.filter(F.col("distance").isNotNull() & F.col("duration").isNotNull())
    out = known.withColumn("avg_speed", _speed())
    return conform(out, "runner_id bigint, order_id bigint, distance decimal(5,1), duration int, avg_speed double")


def success_rate(runner_orders: DataFrame) -> DataFrame:
    """Per runner: assigned orders, delivered orders and the delivered percentage."""
    out = runner_orders.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("cancellation").isNull()).alias("successful_deliveries"),
    )
    pct = F.try_divide(F.col("successful_deliveries").cast("double"), F.col("total_deliveries")) * 100
    return conform(out.withColumn("successful_percentage", pct), "runner_id bigint, total_deliveries bigint, "
                   "successful_deliveries bigint, successful_percentage double")


# Toppings in lists --------------------------------------------------------


def top_extras(orders: DataFrame, max_items: int | None = None) -> DataFrame:
    """How often each extra topping id occurs, most common first."""
    out = item_frequencies(orders, "extras", "extra", max_items).orderBy(F.col("count").desc())
    return conform(out, "extra string, count bigint")


def top_exclusions(orders: DataFrame, max_items: int | None = None) -> DataFrame:
    """How often each excluded topping id occurs, most common first."""
    out = item_frequencies(orders, "exclusions", "excl", max_items).orderBy(F.col("count").desc())
    return conform(out, "excl string, count bigint")


# Revenue ------------------------------------------------------------------


def revenue(orders: DataFrame) -> DataFrame:
    """Fixed-price revenue over all ordered pizzas."""
    return conform(orders.agg(F.sum(_price(F.col("pizza_id"))).alias("revenue")), "revenue bigint")


def revenue_fixed(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Fixed-price revenue over delivered pizzas."""
    out = _delivered_pizzas(orders, runner_orders).agg(F.sum(_price(F.col("pizza_id"))).alias("revenue"))
    return conform(out, "revenue bigint")


def revenue_extras(orders: DataFrame) -> DataFrame:
    """Revenue with 1 for any extras and 1 more when an untrimmed item is exactly the cheese id."""
    has_extras = F.col("extras").isNotNull()
    cheese = F.coalesce(F.array_contains(F.split(F.col("extras"), ","), CHEESE_TOPPING), F.lit(False))
    earned = _price(F.col("pizza_id")) + F.when(has_extras, EXTRA_CHARGE).otherwise(0) + F.when(cheese, 1).otherwise(0)
    return conform(orders.agg(F.sum(earned).alias("revenue")), "revenue bigint")


def revenue_extras_fixed(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered revenue with 1 per extra item and 1 more when a trimmed item is the cheese id."""
    items = split_items(F.col("extras"))
    n_items = F.when(F.col("extras").isNotNull(), F.size(items)).otherwise(0)
    cheese = F.coalesce(F.array_contains(items, CHEESE_TOPPING), F.lit(False))
    earned = _price(F.col("pizza_id")) + n_items * EXTRA_CHARGE + F.when(cheese, 1).otherwise(0)
    out = _delivered_pizzas(orders, runner_orders).agg(F.sum(earned).alias("revenue"))
    return conform(out, "revenue bigint")


def net_revenue(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Sum over delivered pizzas of price minus runner pay on the order's distance (pay repeated per pizza)."""
    per_pizza = orders.select("order_id", "pizza_id").join(
        _delivered(runner_orders).select("order_id", "distance"), "order_id"
    )
    net = _price(F.col("pizza_id")).cast("decimal(10,2)") - F.lit(RUNNER_RATE_PER_KM) * F.col("distance")
    out = per_pizza.agg(F.sum(net).cast("double").alias("leftover"))
    return conform(out, "leftover double")


def net_revenue_fixed(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered income minus runner pay, each delivery's distance paid once."""
    delivered = _delivered(runner_orders).select("order_id", "distance")
    per_order = orders.groupBy("order_id").agg(F.sum(_price(F.col("pizza_id"))).alias("income"))
    joined = per_order.join(delivered, "order_id")
    cost = F.coalesce(F.sum(F.lit(RUNNER_RATE_PER_KM) * F.col("distance")), F.lit(Decimal("0")))
    out = joined.agg((F.sum("income").cast("decimal(38,3)") - cost).cast("double").alias("leftover"))
    return conform(out, "leftover double")


# Ratings and the delivery report ------------------------------------------

# Smallest and largest rating the ratings table accepts.
MIN_RATING, MAX_RATING = 1, 5


def rating_rules() -> dict[str, Column]:
    """The ratings table's rule: a rating is present and between 1 and 5, by reason of rejection."""
    return {
        "rating is null": F.col("rating").isNotNull(),
        "rating out of range": F.col("rating").between(MIN_RATING, MAX_RATING),
    }


def validate_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted ratings, rejected ratings with a reason) under the ratings table's rule."""
    accepted, rejected = split_valid(raw.select("order_id", "runner_id", "rating"), rating_rules())
    return conform(accepted, "order_id bigint, runner_id bigint, rating int"), rejected


# Accepted ratings are whole numbers from 1 to 5, so an order has at most five distinct ones and
# 60 (divisible by 1, 2, 3, 4 and 5) times the mean of an order's distinct ratings is a whole number.
RATING_MEAN_SCALE = 60


def runner_ratings(runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per runner: delivered orders, how many were rated, their mean rating and the rated share.

    A rating counts for a delivered order when it names the runner who
    delivered it; ratings of cancelled or unknown orders, or naming another
    runner, are left out. An order rated more than once gets the mean of its
    distinct ratings, so an exact resubmission counts once and every rated
    order weighs the same in its runner's mean; an order's distinct ratings are
    gathered as bits of one integer. The mean is rounded half up to
    two decimals from exact integer sums (60 times each order's mean), the
    share to one decimal; the mean is NULL for a runner with no rated order.
    """
    # The distinct ratings of an order as bits of one integer: a hash aggregate with a single shuffle.
    seen = ratings.groupBy("order_id", "runner_id").agg(
        F.bit_or(F.expr("shiftleft(1, rating)")).alias("_seen")
    )
    has = [F.shiftright(F.col("_seen"), r).bitwiseAND(F.lit(1)) for r in range(MIN_RATING, MAX_RATING + 1)]
    total = sum((h * r for h, r in zip(has, range(MIN_RATING, MAX_RATING + 1))), F.lit(0))
    per_order = seen.select(
        "order_id", "runner_id", (total * RATING_MEAN_SCALE / F.bit_count("_seen")).cast("long").alias("scaled")
    )
    delivered = _delivered(runner_orders).select("order_id", "runner_id")
    rated = delivered.join(per_order, ["order_id", "runner_id"], "left")
    out = rated.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("scaled").alias("rated_orders"),
        F.sum("scaled").alias("_scaled_sum"),
    )
    out = out.select(
        "runner_id",
        "delivered_orders",
        "rated_orders",
        rounded_ratio(F.col("_scaled_sum"), F.col("rated_orders") * RATING_MEAN_SCALE, 2).alias("avg_rating"),
        rounded_ratio(F.col("rated_orders") * 100, F.col("delivered_orders"), 1).alias("rated_pct"),
    )
    return conform(
        out, "runner_id bigint, delivered_orders bigint, rated_orders bigint, avg_rating double, rated_pct double"
    )


def report(orders: DataFrame, runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivered pizza and matching rating (as the original SQL joins them).

    The pizzas of an order are counted with a window over the order, after the
    join with its delivery: both are partitioned by order id, an order holds a
    handful of pizzas, and the order rows are read once.
    """
    delivered = _delivered(runner_orders).select("order_id", "runner_id", "pickup_time", "duration", "distance")
    pizzas = orders.select("customer_id", "order_id", "order_time").join(delivered, "order_id")
    sized = pizzas.withColumn("number_of_pizza", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    rows = sized.join(ratings.select("order_id", "rating"), "order_id", "left")
    out = rows.withColumns(
        {
            "time_btw_order_and_pickup": _minutes_between(F.col("order_time"), F.col("pickup_time")),
            "avg_speed": _speed(),
        }
    )
    return conform(out, REPORT_COLUMNS)


def report_fixed(orders: DataFrame, runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivered order and matching rating."""
    per_order = orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("number_of_pizza"),
    )
    delivered = _delivered(runner_orders).select("order_id", "runner_id", "pickup_time", "duration", "distance")
    rows = per_order.join(delivered, "order_id").join(ratings.select("order_id", "rating"), "order_id", "left")
    out = rows.withColumns(
        {
            "time_btw_order_and_pickup": _minutes_between(F.col("order_time"), F.col("pickup_time")),
            "avg_speed": _speed(),
        }
    )
    return conform(out, REPORT_COLUMNS)


# Jobs: (spark, root folder of the raw tables) -> result DataFrame. ----------


def _orders(spark, root, blank_exclusions_as_none=False) -> DataFrame:
    return clean_customer_orders(*load(spark, root, "customer_orders"), blank_exclusions_as_none=blank_exclusions_as_none)


def _runs(spark, root, duration_rule="reference") -> DataFrame:
    return clean_runner_orders(*load(spark, root, "runner_orders"), duration_rule=duration_rule)


def _accepted_ratings(spark, root) -> DataFrame:
    return validate_ratings(*load(spark, root, "order_ratings"))[0]


def clean_customer_orders_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the cleaned pizza order lines (blank exclusions kept as a value)."""
    return write_table(_orders(spark, root), "customer_orders_clean", out)


def clean_customer_orders_fixed_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the cleaned pizza order lines with blank exclusions read as none."""
    return write_table(_orders(spark, root, True), "customer_orders_clean_blank_as_none", out)


def clean_runner_orders_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the typed delivery records, durations read as the original cleaning does."""
    return write_table(_runs(spark, root), "runner_orders_clean", out)


def clean_runner_orders_fixed_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the typed delivery records, every duration spelling read as its minutes."""
    return write_table(_runs(spark, root, "leading_number"), "runner_orders_clean_all_durations", out)


def load_order_ratings_job(
    spark: SparkSession, root: str, out: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Store valid ratings in the ratings table and rejected rows, with reasons, in a quarantine table."""
    accepted, rejected = validate_ratings(*load(spark, root, "order_ratings"))
    write_table(rejected, "order_ratings_rejected", quarantine)
    return write_table(accepted, "order_ratings", out)


def pizza_count_job(spark: SparkSession, root: str) -> DataFrame:
    return pizza_count(*load(spark, root, "customer_orders"))


def unique_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_orders(*load(spark, root, "customer_orders"))


def unique_orders_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_orders_fixed(*load(spark, root, "customer_orders"))


def orders_by_runner_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_runner(_runs(spark, root))


def by_pizza_job(spark: SparkSession, root: str) -> DataFrame:
    return by_pizza(_orders(spark, root), _runs(spark, root), *load(spark, root, "pizza_menu"))


def customer_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_mix(_orders(spark, root), *load(spark, root, "pizza_menu"))


def order_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return order_sizes(_orders(spark, root), _runs(spark, root))


def changes_job(spark: SparkSession, root: str) -> DataFrame:
    return changes(_orders(spark, root), _runs(spark, root))


def both_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return both_changes(_orders(spark, root), _runs(spark, root))


def hourly_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_volume(*load(spark, root, "customer_orders"))


def weekday_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_volume(*load(spark, root, "customer_orders"))


def runner_signups_job(spark: SparkSession, root: str) -> DataFrame:
    return runner_signups(*load(spark, root, "runners"))


def runner_signups_fixed_job(spark: SparkSession, root: str, anchor: dt.date = SIGNUP_WEEK_ANCHOR) -> DataFrame:
    return runner_signups_fixed(*load(spark, root, "runners"), anchor=anchor)


def pickup_time_job(spark: SparkSession, root: str) -> DataFrame:
    return pickup_time(_orders(spark, root), _runs(spark, root))


def pickup_time_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return pickup_time_fixed(_orders(spark, root, True), _runs(spark, root, "leading_number"))


def prep_time_job(spark: SparkSession, root: str) -> DataFrame:
    return prep_time(_orders(spark, root), _runs(spark, root))


def customer_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_distance(_orders(spark, root), _runs(spark, root))


def customer_distance_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_distance_fixed(_orders(spark, root, True), _runs(spark, root, "leading_number"))


def duration_range_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_range(_runs(spark, root))


def speed_job(spark: SparkSession, root: str) -> DataFrame:
    return speed(_runs(spark, root))


def success_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return success_rate(_runs(spark, root))


def top_extras_all_job(spark: SparkSession, root: str) -> DataFrame:
    return top_extras(_orders(spark, root, True), max_items=None)


def top_exclusions_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return top_exclusions(_orders(spark, root, True), max_items=None)


def revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue(*load(spark, root, "customer_orders"))


def revenue_extras_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_extras(_orders(spark, root))


def revenue_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_fixed(_orders(spark, root, True), _runs(spark, root, "leading_number"))


def revenue_extras_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_extras_fixed(_orders(spark, root, True), _runs(spark, root, "leading_number"))


def report_job(spark: SparkSession, root: str) -> DataFrame:
    return report(_orders(spark, root), _runs(spark, root), _accepted_ratings(spark, root))


def report_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return report_fixed(_orders(spark, root, True), _runs(spark, root, "leading_number"), _accepted_ratings(spark, root))


def net_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return net_revenue(_orders(spark, root), _runs(spark, root))


def net_revenue_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return net_revenue_fixed(_orders(spark, root, True), _runs(spark, root, "leading_number"))


def runner_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return runner_ratings(_runs(spark, root, "leading_number"), _accepted_ratings(spark, root))

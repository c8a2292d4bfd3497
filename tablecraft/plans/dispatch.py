"""Deliveries over time: how many are on the road at once, and whether customers come back after one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.numbers import exact_mean
from tablecraft.functions.shape import conform
from tablecraft.operators.nearest import nearest_to_anchor
from tablecraft.plans._io import load
from tablecraft.plans.delivery import clean_runner_orders, validate_ratings
from tablecraft.session import stored


def most_at_once(spans: DataFrame, output: str) -> DataFrame:
    """(hour_start, output): the most spans (hour_start, start, end) of an hour that overlap at one moment.

    Starts add one and ends take one off. They are summed by moment before they are put in
    order, so an hour is at most as long as it has seconds, whatever the number of spans.
    """
    changes = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    moments = spans.select("hour_start", changes).groupBy("hour_start", "at").agg(F.sum("change").alias("change"))
    under_way = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    return moments.withColumn("n", under_way).groupBy("hour_start").agg(F.max("n").alias(output))


def peak_load(runner_orders: DataFrame) -> DataFrame:
    """For every hour with deliveries, the most deliveries and the most runners on the road at one moment."""
    end = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))
    trips = runner_orders.where("cancellation is null and pickup_time is not null and duration > 0").select("runner_id", F.col("pickup_time").alias("begun"), end.alias("done"))
    # Zoneless times in whole hours since 1970, so that no clock change plays a part.
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    hours = lambda time: F.floor((time - epoch).cast("interval second").cast("decimal(20,6)") / 3600).cast("int")
    last = hours(F.col("done") - F.expr("INTERVAL 0.000001 SECOND"))
    split = trips.select("runner_id", "begun", "done", F.explode(F.sequence(hours(F.col("begun")), last)).alias("hour"))
    hour = epoch + F.make_dt_interval(hours=F.col("hour"))
    split = split.withColumn("hour_start", hour).select("runner_id", "hour_start", F.greatest("begun", "hour_start").alias("start"), F.least("done", F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("end"))
    deliveries = most_at_once(split, "peak_deliveries")

    # A runner with several orders is on the road from the first start to the last end of those that meet.
    distinct = split.groupBy("runner_id", "hour_start", "start").agg(F.max("end").alias("end"))
    own = Window.partitionBy("runner_id", "hour_start").orderBy("start")
    apart = F.coalesce(F.col("start") > F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    outings = distinct.withColumn("apart", apart.cast("int")).withColumn("outing", F.sum("apart").over(own)).groupBy("runner_id", "hour_start", "outing").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return conform(deliveries.join(most_at_once(outings, "peak_runners"), "hour_start"), "hour_start timestamp_ntz, peak_deliveries bigint, peak_runners bigint")


def reorder_by_rating(orders: DataFrame, runner_orders: DataFrame, ratings: DataFrame, days: int = 30) -> DataFrame:
    """For each rating of a delivery, and for none, how many customers order again within ``days``, and how soon.

    Orders too recent to have had that time are left out. An order with several different
    ratings counts once under each.
    """
    window = F.make_dt_interval(days=F.lit(days))
    delivered = runner_orders.where("cancellation is null").select("order_id").distinct().withColumn("delivered", F.lit(True))
    first = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"))
    placed = stored(first.join(delivered, "order_id", "left"))
    latest = placed.agg(F.max("order_time")).first()[0]
    judged = placed.where(F.col("delivered") & (F.col("order_time") <= F.lit(latest).cast("timestamp_ntz") - window))
    later = nearest_to_anchor(judged, placed.select("customer_id", F.col("order_time").alias("next_time")), "customer_id", "order_time", "next_time", same_time=False, by_month=True)
    gap = (F.col("next_time") - F.col("order_time")).cast("interval second").cast("decimal(20,6)")
    waited = later.select("order_id", F.when(gap <= days * 86400, gap).alias("waited"))
    rated = waited.join(ratings.select("order_id", "rating").distinct(), "order_id", "left")
    found = rated.groupBy("rating").agg(F.count("*").alias("orders"), F.count("waited").alias("reordered"), F.sum("waited").alias("seconds"))
    return conform(
        found.select("rating", "orders", "reordered", (F.col("reordered") * 100 / F.col("orders")).alias("reordered_pct"), (exact_mean(F.col("seconds"), F.col("reordered")) / 86400).alias("avg_days_to_next")),
        "rating int, orders bigint, reordered bigint, reordered_pct double, avg_days_to_next double",
    )


# Jobs: (spark, root folder of the raw tables) -> result DataFrame.


def peak_load_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_load(clean_runner_orders(*load(spark, root, "runner_orders"), duration_rule="leading_number"))


def reorder_by_rating_job(spark: SparkSession, root: str) -> DataFrame:
    orders, runs, ratings = load(spark, root, "customer_orders", "runner_orders", "order_ratings")
    return reorder_by_rating(orders, clean_runner_orders(runs, duration_rule="leading_number"), validate_ratings(ratings)[0])

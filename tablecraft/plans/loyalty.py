"""Restaurant loyalty analyses over ``diner_sales``, ``menu`` and ``members``.

``diner_sales`` is a bag of purchases (identical rows are separate purchases)
and is the largest table; one customer may own a large share of it. The plans
therefore:

* join the fixed-size ``menu`` by broadcast after checking its row count, so
  the sales rows are never shuffled for that join;
* keep only members' sales before anything is shuffled where only members count
  (a broadcast semi-join while the member list is small enough);
* reduce those sales to per-(customer, day, product) counts with a map-side
  partial aggregate before joining ``members`` or ranking, so a heavy customer
  turns into at most one row per day and product before any shuffle;
* take per-customer "first" rows with aggregates instead of windows over raw
  rows.

Customer codes are compared exactly: 'C0001', 'c0001' and 'C0001 ' are three
customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.shape import conform
from tablecraft.operators.joins import bounded_broadcast
from tablecraft.operators.cleaning import expand_counts
from tablecraft.operators.dealing import tasks_for
from tablecraft.operators.nearest import nearest_to_anchor
from tablecraft.operators.ranking import first_per_key, weighted_rank
from tablecraft.plans._io import load
from tablecraft.sources.sinks import write_table

# Largest menu that is broadcast to every task; a larger menu is shuffle-joined.
MAX_MENU_ROWS = 100_000
# Largest member list that is broadcast; beyond it the join shuffles (skew split by AQE).
MAX_BROADCAST_MEMBERS = 1_000_000
# Products with an id up to this value are bonus products and earn double points.
BONUS_PRODUCT_MAX_ID = 1
POINTS_PER_UNIT = 10
PROMO_DAYS_AFTER_JOIN = 6
PROMO_CUTOFF = dt.date(2021, 1, 31)

MEMBERSHIP_COLUMNS = "customer_id string, order_date date, product_name string, price int, member string"
MEMBERSHIP_RANK_COLUMNS = MEMBERSHIP_COLUMNS + ", rank int"


def _menu(menu: DataFrame) -> DataFrame:
    return bounded_broadcast(menu.select("product_id", "product_name", "price"), MAX_MENU_ROWS)


def priced_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales of products on the menu, with name and price; other sales drop out."""
    return sales.join(_menu(menu), on="product_id", how="inner")


def _on_menu(sales: DataFrame, checked_menu: DataFrame) -> DataFrame:
    """Sales of products on an already size-checked menu."""
    return sales.join(checked_menu.select("product_id"), on="product_id", how="left_semi")


def _members(members: DataFrame) -> DataFrame:
    return bounded_broadcast(members.select("customer_id", "join_date"), MAX_BROADCAST_MEMBERS)


def _points_rate(product_id) -> F.Column:
    return F.when(product_id <= BONUS_PRODUCT_MAX_ID, 2 * POINTS_PER_UNIT).otherwise(POINTS_PER_UNIT)


def total_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu prices per customer over purchases of menu products."""
    out = priced_sales(sales, menu).groupBy("customer_id").agg(F.sum("price").alias("total_spent"))
    return conform(out, "customer_id string, total_spent bigint")


def visit_count(sales: DataFrame) -> DataFrame:
    """Purchase rows per customer (every purchase counts, menu or not)."""
    out = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("visit_count"))
    return conform(out, "customer_id string, visit_count bigint")


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct purchase days per customer."""
    days = sales.select("customer_id", "order_date").repartition(tasks_for(sales), "customer_id", "order_date").distinct()
    out = days.groupBy("customer_id").agg(F.count("order_date").alias("visit_days"))
    return conform(out, "customer_id string, visit_days bigint")


def first_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The item of each customer's earliest purchase day; the smallest product id that day."""
    dim = _menu(menu)
    first = first_per_key(_on_menu(sales, dim), ["customer_id"], ["order_date", "product_id"])
    out = first.join(dim, on="product_id", how="inner")
    return conform(out, "customer_id string, product_name string")


def item_popularity(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases per menu product, most bought first."""
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchase_count"))
    out = counts.join(_menu(menu), on="product_id", how="inner").orderBy(F.col("purchase_count").desc())
    return conform(out, "product_name string, purchase_count bigint")


def favourite_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought menu item; ties to the smaller name, then the smaller id."""
    counts = (
        priced_sales(sales, menu)
        .groupBy("customer_id", "product_id", "product_name")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    best = first_per_key(
        counts,
        ["customer_id"],
        [F.negative(F.col("purchase_count")), "product_name", "product_id"],
        carry=["purchase_count"],
    )
    return conform(best, "customer_id string, product_id bigint, purchase_count bigint, product_name string")


def first_after_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's first purchase on or after joining: the day, and the smallest product id that day."""
    dim, known = _menu(menu), _members(members)
    first_of_day = _on_menu(sales, dim).groupBy("customer_id", "order_date").agg(F.min("product_id").alias("product_id"))
    first = nearest_to_anchor(known, _of_members(first_of_day, known), "customer_id", "join_date", "order_date", ["product_id"])
    return conform(first.join(dim, on="product_id", how="inner"), "customer_id string, order_date date, product_name string")


def last_before_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase of each member on their last purchase day strictly before joining.

    Sales are counted once per (customer, day, product), so a day is a list no longer than
    the menu. The last day's list is expanded back to one row per purchase.
    """
    known = _members(members)
    counts = sales.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
    days = _of_members(counts, known).join(_menu(menu), "product_id").groupBy("customer_id", "order_date").agg(F.collect_list(F.struct("product_name", "n")).alias("bought"))
    last = nearest_to_anchor(known, days, "customer_id", "join_date", "order_date", ["bought"], after=False, same_time=False)
    out = expand_counts(last.select("customer_id", "order_date", F.inline("bought")), "n", 1, "_copy")
    return conform(out, "customer_id string, order_date date, product_name string")


def _of_members(grouped: DataFrame, checked_members: DataFrame) -> DataFrame:
    """Groups of members only. The optimizer moves this semi-join below the grouping when it can broadcast it."""
    return grouped.join(checked_members.select("customer_id"), on="customer_id", how="left_semi")


def _member_daily_counts(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' purchases of menu products per (customer, day, product), with name, price and join date."""
    known = _members(members)
    counts = sales.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return _of_members(counts, known).join(_menu(menu), "product_id").join(known, "customer_id")


def pre_member_spend(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member strictly before joining."""
    before = _member_daily_counts(sales, menu, members).filter(F.col("order_date") < F.col("join_date"))
    out = before.groupBy("customer_id").agg(
        F.sum("n").alias("item_count"), F.sum(F.col("price") * F.col("n")).alias("spent")
    )
    return conform(out, "customer_id string, item_count bigint, spent bigint")


def _points(sales: DataFrame, menu: DataFrame) -> DataFrame:
    earned = F.col("price").cast("long") * _points_rate(F.col("product_id"))
    return priced_sales(sales, menu).groupBy("customer_id").agg(F.sum(earned).alias("points"))


def points(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Points of members over all their purchases: 10 per unit of price, 20 for bonus products."""
    return conform(_of_members(_points(sales, menu), _members(members)), "customer_id string, points bigint")


def points_all_customers(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Points for every customer, member or not, at the same rates."""
    return conform(_points(sales, menu), "customer_id string, points bigint")


def promo_points(
    sales: DataFrame, menu: DataFrame, members: DataFrame, cutoff: dt.date = PROMO_CUTOFF
) -> DataFrame:
    """Member points up to ``cutoff``, doubled on everything in the first week from the join date."""
    joined = _member_daily_counts(sales.filter(F.col("order_date") <= F.lit(cutoff)), menu, members)
    in_promo = F.col("order_date").between(F.col("join_date"), F.date_add(F.col("join_date"), PROMO_DAYS_AFTER_JOIN))
    rate = F.when(in_promo, 2 * POINTS_PER_UNIT).otherwise(_points_rate(F.col("product_id")))
    out = joined.groupBy("customer_id").agg(
        F.sum(F.col("price").cast("long") * rate * F.col("n")).alias("total_points")
    )
    return conform(out, "customer_id string, total_points bigint")


def membership(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase of a menu product, flagged 'Y' when the buyer was a member that day."""
    joined = priced_sales(sales, menu).join(_members(members), on="customer_id", how="left")
    return conform(_flag(joined), MEMBERSHIP_COLUMNS)


def _flag(joined: DataFrame) -> DataFrame:
    is_member = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    return joined.withColumn("member", F.when(is_member, "Y").otherwise("N"))


def _ranked(counts: DataFrame) -> DataFrame:
    """One row per counted sale, with its rank among the customer's sales by day, then product name."""
    return expand_counts(weighted_rank(counts, ["customer_id"], ["order_date", "product_name"], "n", "rank"), "n", 1, "_copy")


def _with_unranked(ranked: DataFrame, others: DataFrame) -> DataFrame:
    return conform(ranked, MEMBERSHIP_RANK_COLUMNS).unionByName(
        conform(others.withColumn("rank", F.lit(None).cast("int")), MEMBERSHIP_RANK_COLUMNS)
    )


def membership_rank(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Membership rows with the rank of each member purchase among all the customer's purchases.

    Only members' sales are counted and ranked. Those of other customers, which have no
    rank, come from a second scan and are not shuffled for it.
    """
    ranked = _ranked(_flag(_member_daily_counts(sales, menu, members)))
    ranked = ranked.withColumn("rank", F.when(F.col("member") == "Y", F.col("rank")))
    others = priced_sales(sales, menu).join(_members(members).select("customer_id"), "customer_id", "left_anti")
    return _with_unranked(ranked, others.withColumn("member", F.lit("N")))


def membership_rank_fixed(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Membership rows with the rank of each member purchase among purchases made as a member.

    Only the purchases made as a member are counted and ranked; the others come from a second scan.
    """
    flagged = _flag(_member_daily_counts(sales, menu, members)).filter(F.col("member") == "Y")
    others = membership(sales, menu, members).filter(F.col("member") == "N")
    return _with_unranked(_ranked(flagged), others)


def monthly_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Per calendar month: purchases, distinct buying customers and menu revenue.

    Every purchase counts; revenue adds the menu price of purchases of priced
    menu products (0 when there are none). The menu is joined by broadcast on
    the map side, purchases are dealt out and combined per (month, customer), and a
    second, small aggregate counts the customers of each month, so no distinct
    aggregate over raw rows is needed and a heavy customer is one row per month.
    """
    month = F.trunc("order_date", "month").alias("month_start")
    priced = sales.join(_menu(menu).select("product_id", "price"), on="product_id", how="left").select(month, "customer_id", "price")
    per_customer = priced.repartition(tasks_for(sales), "month_start", "customer_id").groupBy("month_start", "customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")
    )
    out = per_customer.groupBy("month_start").agg(
        F.sum("purchases").alias("purchases"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
    )
    return conform(out.orderBy("month_start"), "month_start date, purchases bigint, customers bigint, revenue bigint")


# Jobs: (spark, root folder of the raw tables) -> result DataFrame.


def total_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return total_spend(*load(spark, root, "diner_sales", "menu"))


def visit_count_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_count(*load(spark, root, "diner_sales"))


def visit_days_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_days(*load(spark, root, "diner_sales"))


def first_item_job(spark: SparkSession, root: str) -> DataFrame:
    return first_item(*load(spark, root, "diner_sales", "menu"))


def item_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    return item_popularity(*load(spark, root, "diner_sales", "menu"))


def favourite_item_job(spark: SparkSession, root: str) -> DataFrame:
    return favourite_item(*load(spark, root, "diner_sales", "menu"))


def first_after_join_job(spark: SparkSession, root: str) -> DataFrame:
    return first_after_join(*load(spark, root, "diner_sales", "menu", "members"))


def last_before_join_job(spark: SparkSession, root: str) -> DataFrame:
    return last_before_join(*load(spark, root, "diner_sales", "menu", "members"))


def pre_member_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return pre_member_spend(*load(spark, root, "diner_sales", "menu", "members"))


def points_job(spark: SparkSession, root: str) -> DataFrame:
    return points(*load(spark, root, "diner_sales", "menu", "members"))


def points_all_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return points_all_customers(*load(spark, root, "diner_sales", "menu"))


def promo_points_job(spark: SparkSession, root: str, cutoff: dt.date = PROMO_CUTOFF) -> DataFrame:
    return promo_points(*load(spark, root, "diner_sales", "menu", "members"), cutoff=cutoff)


def membership_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the membership table."""
    return write_table(membership(*load(spark, root, "diner_sales", "menu", "members")), "membership", out)


def membership_rank_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the membership table with ranks counted over all purchases."""
    table = membership_rank(*load(spark, root, "diner_sales", "menu", "members"))
    return write_table(table, "membership_rank", out)


def membership_rank_fixed_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the membership table with ranks counted over member purchases only."""
    table = membership_rank_fixed(*load(spark, root, "diner_sales", "menu", "members"))
    return write_table(table, "membership_rank", out)


def monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales(*load(spark, root, "diner_sales", "menu"))

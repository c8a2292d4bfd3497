"""Subscription analyses over the plan-change log ``subscriptions``.

A row starts a plan for a customer; the plan holds until the customer's next
row. Plans are 0 trial, 1 basic monthly, 2 pro monthly, 3 pro annual and
4 churn. Most questions reduce to one aggregate per customer (latest trial
date, latest churn date, first date, sums of gaps), which Spark combines on the
map side, so a customer with a very long history never lands whole in one
task. Only "the row just before" needs an ordered window; it runs on distinct
(customer, date, plan) rows, which bounds each customer's window by the
calendar times the number of plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.dates import yyyymmdd
from tablecraft.functions.numbers import rounded_ratio
from tablecraft.functions.shape import conform
from tablecraft.operators.lifecycle import (
    bucket_label,
    funnel_counts,
    next_after_latest,
    previous_state,
    share_of_rows,
    state_as_of,
    state_spans,
    states_at_month_ends,
    time_to_event,
)
from tablecraft.plans._io import load

TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
# Plan names by plan id.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
DEFAULT_CUTOFF = dt.date(2020, 12, 31)
DEFAULT_YEAR = 2020
BUCKET_DAYS = 30
LAST_BUCKET_UPPER = 360
OVERFLOW_BUCKET = "361+ days"


def plan_name(plan_id: Column) -> Column:
    """Name of a plan id; NULL for an id without a name."""
    name = None
    for pid, text in PLAN_NAMES.items():
        name = F.when(plan_id == pid, F.lit(text)) if name is None else name.when(plan_id == pid, F.lit(text))
    return name


def customer_count(subs: DataFrame) -> DataFrame:
    """Distinct customers ever seen."""
    return conform(subs.agg(F.count_distinct("customer_id").alias("customer_count")), "customer_count bigint")


def trials_by_month(subs: DataFrame) -> DataFrame:
    """Trial starts per month number '01'..'12', years merged."""
    out = (
        subs.filter(F.col("plan_id") == TRIAL)
        .groupBy(F.date_format("start_date", "MM").alias("months"))
        .agg(F.count(F.lit(1)).alias("trial_count"))
        .orderBy("months")
    )
    return conform(out, "months string, trial_count bigint")


def trials_by_month_fixed(subs: DataFrame) -> DataFrame:
    """Trial starts per calendar month, years kept apart."""
    out = (
        subs.filter(F.col("plan_id") == TRIAL)
        .groupBy(F.trunc("start_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("trial_count"))
        .orderBy("month_start")
    )
    return conform(out, "month_start date, trial_count bigint")


def events_after(subs: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Plan start events strictly after ``cutoff``, per plan name."""
    named = subs.filter(F.col("start_date") > F.lit(cutoff)).withColumn("plan_name", plan_name(F.col("plan_id")))
    out = named.filter(F.col("plan_name").isNotNull()).groupBy("plan_name").agg(F.count(F.lit(1)).alias("event_count"))
    return conform(out, "plan_name string, event_count bigint")


def churn_rate(subs: DataFrame) -> DataFrame:
    """Customers who ever churned, and their share of all customers (one decimal)."""
    per_customer = subs.groupBy("customer_id").agg(F.max(F.col("plan_id") == CHURN).alias("churned_count"))
    totals = funnel_counts(per_customer, ["churned_count"])
    out = totals.withColumn("churn_pct", rounded_ratio(F.col("churned_count") * 100, F.col("entities"), 1))
    return conform(out, "churned_count bigint, churn_pct double")


def _trial_summary(subs: DataFrame) -> DataFrame:
    """Per customer: latest trial date, latest churn date and latest non-trial date."""
    date, plan = F.col("start_date"), F.col("plan_id")
    return subs.groupBy("customer_id").agg(
        F.max(F.when(plan == TRIAL, date)).alias("trial_date"),
        F.max(F.when(plan == CHURN, date)).alias("last_churn"),
        F.max(F.when(plan > TRIAL, date)).alias("last_paid_or_churn"),
    )


def churn_after_trial(subs: DataFrame) -> DataFrame:
    """Trial customers with a churn row at any date after their trial, and their share."""
    trials = _trial_summary(subs).filter(F.col("trial_date").isNotNull())
    flags = trials.select((F.col("last_churn") > F.col("trial_date")).alias("churned_after_trial_count"))
    totals = funnel_counts(flags, ["churned_after_trial_count"])
    out = totals.withColumn("pct", rounded_ratio(F.col("churned_after_trial_count") * 100, F.col("entities"), 1))
    return conform(out, "churned_after_trial_count bigint, pct double")


def plan_after_trial(subs: DataFrame) -> DataFrame:
    """Trial customers with any later row of a plan above trial (churn included), and their share."""
    trials = _trial_summary(subs).filter(F.col("trial_date").isNotNull())
    flags = trials.select((F.col("last_paid_or_churn") > F.col("trial_date")).alias("stay_after_trial_count"))
    totals = funnel_counts(flags, ["stay_after_trial_count"])
    out = totals.withColumn("pct", rounded_ratio(F.col("stay_after_trial_count") * 100, F.col("entities"), 1))
    return conform(out, "stay_after_trial_count bigint, pct double")


def next_plan_after_trial(subs: DataFrame) -> DataFrame:
    """Per trial customer: the latest trial date and the plan of the first row after it (NULL if none)."""
    nxt = next_after_latest(subs, "customer_id", "start_date", "plan_id", TRIAL)
    return nxt.select("customer_id", F.col("anchor_time").alias("trial_date"), "next_time", "next_state")


def churn_after_trial_fixed(subs: DataFrame) -> DataFrame:
    """Trial customers whose very next plan is churn, and their share of trial customers."""
    flags = next_plan_after_trial(subs).select((F.col("next_state") == CHURN).alias("churned_count"))
    totals = funnel_counts(flags, ["churned_count"])
    out = totals.withColumn("pct", rounded_ratio(F.col("churned_count") * 100, F.col("entities"), 1))
    return conform(out, "churned_count bigint, pct double")


def plan_after_trial_fixed(subs: DataFrame) -> DataFrame:
    """Trial customers by the plan they move to right after the trial, with shares of all trial customers."""
    by_next = next_plan_after_trial(subs).groupBy(F.col("next_state").alias("plan_id")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    with_pct = share_of_rows(by_next, "customer_count", 1)
    out = with_pct.filter(F.col("plan_id").isNotNull()).withColumn("plan_name", plan_name(F.col("plan_id")))
    return conform(out, "plan_id bigint, plan_name string, customer_count bigint, pct double")


def plan_snapshot(subs: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Customers by current plan at ``cutoff``, among customers seen by then, with shares."""
    current = state_as_of(subs, "customer_id", "start_date", "plan_id", cutoff)
    by_plan = current.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customer_count"))
    named = share_of_rows(by_plan, "customer_count", 1).withColumn("plan_name", plan_name(F.col("plan_id")))
    out = named.filter(F.col("plan_name").isNotNull())
    return conform(out, "plan_name string, customer_count bigint, pct double")


def monthly_plan_mix(subs: DataFrame) -> DataFrame:
    """Customers by plan at the end of every month, among customers seen by then, with shares.

    The plan snapshot taken at each month end from the first to the last month
    of the log: a customer's plan is their latest row on or before the month
    end (on one day the largest plan), churn included. Shares are of all
    customers seen by that month end, rounded half up to one decimal. The
    counts come from +1/-1 changes per plan span, so no per-customer row is
    repeated for every month.
    """
    spans = state_spans(subs, "customer_id", "start_date", "plan_id")
    counts = states_at_month_ends(spans, "start_date", "plan_id", "customer_count")
    total = F.sum("customer_count").over(Window.partitionBy("month_end"))
    shared = counts.withColumn("pct", rounded_ratio(F.col("customer_count") * 100, total, 1))
    named = shared.withColumn("plan_name", plan_name(F.col("plan_id"))).filter(F.col("plan_name").isNotNull())
    out = named.orderBy("month_end", "plan_id")
    return conform(out, "month_end date, plan_name string, customer_count bigint, pct double")


def monthly_churn(subs: DataFrame) -> DataFrame:
    """Per month: customers who churned in it, customers active at the end of the month before, and the rate.

    A customer churns in a month when they have a churn row dated in it;
    active customers hold a trial or paid plan (not churn) at the previous
    month end, by the same rule as the plan mix. The rate is churned / active
    x 100, rounded half up to one decimal, NULL when nobody was active (the
    first month); a customer who starts and churns within one month counts as
    churned but was not active before it. Every month of the log has a row.

    Churn months are read from the churn rows alone (a filter pushed to the
    scan); active customers come from the plan spans. Each month-end count row adds
    its month as seen and its active customers to the next month; churned
    customers add one each; a single aggregate per month combines them, and
    the month after the log's last month, seen by no count row, is dropped.
    """
    spans = state_spans(subs, "customer_id", "start_date", "plan_id")
    churn_months = (
        subs.filter(F.col("plan_id") == CHURN)
        .select(F.last_day("start_date").alias("month_end"), "customer_id")
        .distinct()
        .select("month_end", F.lit(0).cast("long").alias("active"), F.lit(1).cast("long").alias("churned"),
                F.lit(False).alias("seen"))
    )
    counts = states_at_month_ends(spans, "start_date", "plan_id", "customers")
    active = F.when(F.col("plan_id").between(TRIAL, PRO_ANNUAL), F.col("customers")).otherwise(F.lit(0)).cast("long")
    zero = F.lit(0).cast("long")
    from_counts = counts.select(
        F.inline(
            F.array(
                F.struct(F.col("month_end"), zero.alias("active"), zero.alias("churned"), F.lit(True).alias("seen")),
                F.struct(
                    F.last_day(F.add_months("month_end", 1)).alias("month_end"),
                    active.alias("active"),
                    zero.alias("churned"),
                    F.lit(False).alias("seen"),
                ),
            )
        )
    )
    per_month = from_counts.unionByName(churn_months).groupBy("month_end").agg(
        F.sum("active").alias("active_at_start"), F.sum("churned").alias("churned"), F.max("seen").alias("seen")
    )
    out = per_month.filter(F.col("seen")).withColumn(
        "churn_pct", rounded_ratio(F.col("churned") * 100, F.col("active_at_start"), 1)
    )
    return conform(out.orderBy("month_end"), "month_end date, churned bigint, active_at_start bigint, churn_pct double")


def annual_upgrades(subs: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, start: dt.date | None = None) -> DataFrame:
    """Customers with an annual plan started on or before ``cutoff`` (and on or after ``start`` if given)."""
    rows = subs.filter((F.col("plan_id") == PRO_ANNUAL) & (F.col("start_date") <= F.lit(cutoff)))
    if start is not None:
        rows = rows.filter(F.col("start_date") >= F.lit(start))
    return conform(rows.agg(F.count_distinct("customer_id").alias("customer_count")), "customer_count bigint")


def _day_number(date: Column, calendar_days: bool) -> Column:
    """Days since 1970 (real days) or the YYYYMMDD number (the original database's date arithmetic)."""
    return F.unix_date(date) if calendar_days else yyyymmdd(date)


def time_to_annual(subs: DataFrame, calendar_days: bool = False) -> DataFrame:
    """Mean gap from each customer's first row to each of their annual rows, rounded to a whole number.

    Per customer, the gaps sum to ``sum(N(annual dates)) - k * N(first)``, so
    one aggregate per customer suffices: no join and no window.
    """
    number = _day_number(F.col("start_date"), calendar_days)
    is_annual = F.col("plan_id") == PRO_ANNUAL
    per_customer = subs.groupBy("customer_id").agg(
        _day_number(F.min("start_date"), calendar_days).alias("first"),
        F.sum(F.when(is_annual, number)).alias("annual_sum"),
        F.count_if(is_annual).alias("annual_rows"),
    )
    gap_sum = F.col("annual_sum") - F.col("annual_rows") * F.col("first")
    totals = per_customer.agg(F.sum(gap_sum).alias("gaps"), F.sum("annual_rows").alias("rows"))
    out = totals.withColumn("avg_days", rounded_ratio(F.col("gaps"), F.col("rows"), 0))
    return conform(out, "avg_days double")


def time_to_annual_buckets(subs: DataFrame, calendar_days: bool = False) -> DataFrame:
    """Annual rows counted in 30-wide buckets of their gap from the customer's first row."""

    def gap(first: Column, date: Column) -> Column:
        return _day_number(date, calendar_days) - _day_number(first, calendar_days)

    annual = time_to_event(subs, "customer_id", "start_date", F.col("plan_id") == PRO_ANNUAL, gap)
    labelled = annual.select("gap", "rows").withColumn(
        "period", bucket_label(F.col("gap"), BUCKET_DAYS, LAST_BUCKET_UPPER, OVERFLOW_BUCKET)
    )
    out = (
        labelled.groupBy("period")
        .agg(F.sum("rows").alias("customer_count"), F.min("gap").alias("smallest"))
        .orderBy("smallest")
    )
    return conform(out, "period string, customer_count bigint")


def downgrades(
    subs: DataFrame, year: int = DEFAULT_YEAR, from_plan: int = PRO_ANNUAL, to_plan: int = BASIC_MONTHLY
) -> DataFrame:
    """Customers whose rows within ``year`` show ``from_plan`` directly followed by ``to_plan``.

    Rows outside the year are removed before ordering, as the original SQL does.
    """
    in_year = subs.filter(F.col("start_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))
    prev = previous_state(in_year, "customer_id", "start_date", "plan_id")
    hits = prev.filter((F.col("plan_id") == to_plan) & (F.col("previous_state") == from_plan))
    return conform(hits.agg(F.count_distinct("customer_id").alias("customer_count")), "customer_count bigint")


def downgrades_fixed(
    subs: DataFrame, year: int = DEFAULT_YEAR, from_plan: int = PRO_MONTHLY, to_plan: int = BASIC_MONTHLY
) -> DataFrame:
    """Customers with a ``to_plan`` row in ``year`` directly after a ``from_plan`` row of any date."""
    prev = previous_state(subs, "customer_id", "start_date", "plan_id")
    hits = prev.filter(
        (F.col("plan_id") == to_plan) & (F.col("previous_state") == from_plan) & (F.year("start_date") == year)
    )
    return conform(hits.agg(F.count_distinct("customer_id").alias("customer_count")), "customer_count bigint")


# Jobs: (spark, root folder of the raw tables) -> result DataFrame.


def _subs(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "subscriptions")[0]


def customer_count_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_count(_subs(spark, root))


def trials_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return trials_by_month(_subs(spark, root))


def trials_by_month_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return trials_by_month_fixed(_subs(spark, root))


def events_after_job(spark: SparkSession, root: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return events_after(_subs(spark, root), cutoff)


def churn_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_rate(_subs(spark, root))


def churn_after_trial_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_after_trial(_subs(spark, root))


def churn_after_trial_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_after_trial_fixed(_subs(spark, root))


def plan_after_trial_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_after_trial(_subs(spark, root))


def plan_after_trial_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_after_trial_fixed(_subs(spark, root))


def plan_snapshot_job(spark: SparkSession, root: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return plan_snapshot(_subs(spark, root), cutoff)


def annual_upgrades_job(spark: SparkSession, root: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return annual_upgrades(_subs(spark, root), cutoff)


def time_to_annual_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_annual(_subs(spark, root))


def time_to_annual_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_annual(_subs(spark, root), calendar_days=True)


def time_to_annual_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_annual_buckets(_subs(spark, root))


def time_to_annual_buckets_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_annual_buckets(_subs(spark, root), calendar_days=True)


def downgrades_job(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return downgrades(_subs(spark, root), year)


def downgrades_fixed_job(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return downgrades_fixed(_subs(spark, root), year)


def monthly_plan_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_plan_mix(_subs(spark, root))


def monthly_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_churn(_subs(spark, root))

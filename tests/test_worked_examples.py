"""Analyses on a few made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from tablecraft.plans import delivery, layoffs, loyalty, subscriptions
from tablecraft.schemas import CUSTOMER_ORDERS, DINER_SALES, LAYOFFS, MEMBERS, MENU, RUNNER_ORDERS, SUBSCRIPTIONS


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def kitchen(spark):
    noon = dt.datetime(2021, 5, 3, 12)
    orders = [
        (1, 10, 1, "", None, noon), (1, 10, 2, "4", "1", noon),
        (2, 11, 1, "null", "null", noon), (3, 11, 1, "2", None, noon),
    ]
    runs = [
        (1, 7, "2021-05-03 12:20:30", "10km", "25 minutes", None),
        (2, 7, "2021-05-03 12:30:00", "4.5 km", "10 minutes", ""),
        (3, 7, "null", "null", "null", "Customer Cancellation"),
    ]
    return (
        delivery.clean_customer_orders(spark.createDataFrame(orders, CUSTOMER_ORDERS)),
        delivery.clean_runner_orders(spark.createDataFrame(runs, RUNNER_ORDERS)),
    )


def test_changed_pizzas(kitchen):
    assert sorted(rows(delivery.changes(*kitchen))) == [(10, 2, 0), (11, 0, 1)]
    assert rows(delivery.both_changes(*kitchen)) == [(1, 1), (2, 0)]


def test_order_sizes_start_with_the_largest(kitchen):
    assert rows(delivery.order_sizes(*kitchen)) == [(1, 2), (2, 1)]


def test_preparation_time_starts_with_small_orders(kitchen):
    assert rows(delivery.prep_time(*kitchen)) == [(2, 1, 30.0), (1, 2, 20.0)]


def test_speed_and_revenue(kitchen):
    orders, runs = kitchen
    assert sorted((r.order_id, r.avg_speed) for r in delivery.speed(runs).collect()) == [(1, 0.4), (2, 0.45)]
    assert delivery.revenue_extras(orders).first().revenue == 12 + 10 + 1 + 12 + 12


def test_minutes_do_not_depend_on_the_session_zone(spark):
    order = [(1, 10, 1, None, None, dt.datetime(2021, 3, 14, 1, 50))]
    run = [(1, 7, "2021-03-14 02:20:00", "1km", "5 minutes", None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Los_Angeles"):  # clocks there skipped the hour from two to three that night
            spark.conf.set("spark.sql.session.timeZone", name)
            orders = delivery.clean_customer_orders(spark.createDataFrame(order, CUSTOMER_ORDERS))
            runs = delivery.clean_runner_orders(spark.createDataFrame(run, RUNNER_ORDERS))
            assert delivery.prep_time(orders, runs).first().avg_time == 30.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.fixture(scope="module")
def diner(spark):
    day = lambda d: dt.date(2021, 5, d)
    sales = [("M1", day(8), 1), ("M1", day(8), 1), ("M1", day(9), 2), ("M1", day(10), 2), ("N1", day(10), 1)]
    return (
        spark.createDataFrame(sales, DINER_SALES),
        spark.createDataFrame([(1, "Lentil soup", 7), (2, "Flatbread", 4)], MENU),
        spark.createDataFrame([("M1", day(10))], MEMBERS),
    )


def test_spending_before_joining(diner):
    assert rows(loyalty.pre_member_spend(*diner)) == [("M1", 3, 18)]


def test_membership_and_ranks(diner):
    flags = sorted((r.customer_id, r.order_date.day, r.member) for r in loyalty.membership(*diner).collect())
    assert flags == [("M1", 8, "N"), ("M1", 8, "N"), ("M1", 9, "N"), ("M1", 10, "Y"), ("N1", 10, "N")]
    ranks = lambda df: [r["rank"] for r in df.collect() if r.member == "Y"]
    assert ranks(loyalty.membership_rank(*diner)) == [4]
    assert ranks(loyalty.membership_rank_fixed(*diner)) == [1]


def test_plans_at_the_end_of_the_year(spark):
    log = [(1, 0, dt.date(2020, 2, 1)), (1, 1, dt.date(2020, 2, 8)), (2, 0, dt.date(2020, 12, 30)), (3, 0, dt.date(2020, 3, 1)), (3, 4, dt.date(2020, 3, 8)), (4, 0, dt.date(2021, 1, 1))]
    found = subscriptions.plan_snapshot(spark.createDataFrame(log, SUBSCRIPTIONS))
    assert sorted((r[0], r[1]) for r in found.collect()) == [("basic monthly", 1), ("churn", 1), ("trial", 1)]


def test_shutdowns_and_duplicates_of_layoffs(spark):
    row = lambda share, funds: ("Acme", "Oslo", "Food", 5, share, "1/2/2023", "Seed", "Norway", funds)
    raw = spark.createDataFrame([row("1", 3.0), row("1", 3.0), row("1", 3.0), row("1d", 9.0), row("1.0", 5.0)], LAYOFFS)
    assert sorted(r.row_num for r in layoffs.duplicates_audit(raw).collect()) == [2, 3]
    assert [r.funds_raised_millions for r in layoffs.shutdowns(layoffs.clean_layoffs(raw)).collect()] == [5.0, 3.0]

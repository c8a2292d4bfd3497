"""Where the original SQL and the question it answers disagree, both readings exist.

Each test builds a small table on which the two readings give different
answers and checks both. All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablecraft.plans import delivery, layoffs, loyalty, subscriptions
from tablecraft.schemas import CUSTOMER_ORDERS, DINER_SALES, LAYOFFS, MEMBERS, MENU, RUNNER_ORDERS, SUBSCRIPTIONS

D = dt.date


def _sales(spark):
    rows = [
        ("C1", D(2021, 1, 3), 1), ("C1", D(2021, 1, 3), 2), ("C1", D(2021, 1, 3), 2),
        ("C1", D(2021, 1, 9), 3), ("C1", D(2021, 1, 10), 2), ("C1", D(2021, 1, 16), 2), ("C1", D(2021, 2, 1), 1),
        ("c1", D(2021, 1, 4), 1), ("C2", D(2021, 1, 5), 41),
    ]
    menu = [(1, "Lentil soup", 7), (2, "Flatbread", 4), (3, "Baked trout", 18)]
    members = [("C1", D(2021, 1, 9)), ("C9", D(2021, 1, 3))]
    return (
        spark.createDataFrame(rows, DINER_SALES),
        spark.createDataFrame(menu, MENU),
        spark.createDataFrame(members, MEMBERS),
    )


def test_visits_are_rows_in_the_original_and_days_in_the_question(spark):
    sales, _, _ = _sales(spark)
    counts = {r.customer_id: r.visit_count for r in loyalty.visit_count(sales).collect()}
    days = {r.customer_id: r.visit_days for r in loyalty.visit_days(sales).collect()}
    assert counts == {"C1": 7, "c1": 1, "C2": 1}
    assert days == {"C1": 5, "c1": 1, "C2": 1}


def test_member_rank_counts_earlier_purchases_only_in_the_original(spark):
    sales, menu, members = _sales(spark)
    original = loyalty.membership_rank(sales, menu, members).filter("customer_id = 'C1' AND member = 'Y'")
    fixed = loyalty.membership_rank_fixed(sales, menu, members).filter("customer_id = 'C1' AND member = 'Y'")
    assert min(r["rank"] for r in original.collect()) == 4
    assert sorted(r["rank"] for r in fixed.collect()) == [1, 2, 3, 4]


def test_promo_week_and_points(spark):
    sales, menu, members = _sales(spark)
    promo = {r.customer_id: r.total_points for r in loyalty.promo_points(sales, menu, members).collect()}
    # Jan 3 before joining: 7*20 + 2*4*10 = 220; Jan 9 and 10 in the promo week: 18*20 + 4*20 = 440;
    # Jan 16 after it: 40. Feb 1 is after the cutoff.
    assert promo == {"C1": 700}
    everyone = {r.customer_id: r.points for r in loyalty.points_all_customers(sales, menu).collect()}
    assert set(everyone) == {"C1", "c1"}
    assert everyone["C1"] == {r.customer_id: r.points for r in loyalty.points(sales, menu, members).collect()}["C1"]


def _orders(spark):
    ts = dt.datetime(2021, 1, 1, 18, 0, 0)
    co = [
        (1, 101, 1, "", "null", ts), (1, 101, 1, "", "null", ts), (1, 101, 2, "4", "1, 4", ts),
        (2, 102, 2, "null", "4,1", ts), (3, 101, 1, "2, 6", "", ts),
    ]
    ro = [
        (1, 1, "2021-01-01 18:20:30", "10km", "25 mins", ""),
        (2, 1, "2021-01-01 18:10:00", "4.5 km", "10minutes", "null"),
        (3, 2, "null", "null", "null", "Customer Cancellation"),
    ]
    return spark.createDataFrame(co, CUSTOMER_ORDERS), spark.createDataFrame(ro, RUNNER_ORDERS)


def test_duration_spellings_without_minute_are_lost_only_in_the_original(spark):
    _, ro = _orders(spark)
    original = {r.order_id: r.duration for r in delivery.clean_runner_orders(ro).collect()}
    fixed = {r.order_id: r.duration for r in delivery.clean_runner_orders(ro, "leading_number").collect()}
    assert original == {1: None, 2: 10, 3: None}
    assert fixed == {1: 25, 2: 10, 3: None}


def test_blank_exclusions_count_as_changes_only_in_the_original(spark):
    co, ro = _orders(spark)
    runs = delivery.clean_runner_orders(ro)
    original = delivery.clean_customer_orders(co)
    fixed = delivery.clean_customer_orders(co, blank_exclusions_as_none=True)
    changed = {r.customer_id: (r.pizza_changes, r.pizza_nochanges) for r in delivery.changes(original, runs).collect()}
    assert changed == {101: (3, 0), 102: (1, 0)}
    excl = {r.excl: r["count"] for r in delivery.top_exclusions(original).collect()}
    excl_fixed = {r.excl: r["count"] for r in delivery.top_exclusions(fixed).collect()}
    assert excl[""] == 2 and "" not in excl_fixed


def test_distance_and_pay_are_weighted_by_pizzas_only_in_the_original(spark):
    co, ro = _orders(spark)
    orders = delivery.clean_customer_orders(co, True)
    runs = delivery.clean_runner_orders(ro, "leading_number")
    weighted = {r.customer_id: r.avg_distance for r in delivery.customer_distance(orders, runs).collect()}
    per_order = {r.customer_id: r.avg_distance for r in delivery.customer_distance_fixed(orders, runs).collect()}
    assert weighted == {101: 10.0, 102: 4.5} == per_order
    net = delivery.net_revenue(orders, runs).first().leftover
    net_fixed = delivery.net_revenue_fixed(orders, runs).first().leftover
    # Pizzas 12 + 12 + 10 on order 1 and 10 on order 2: income 44. Pay 0.30 km per pizza vs per order.
    assert Decimal(str(net)) == Decimal("44") - Decimal("0.30") * (3 * 10 + Decimal("4.5"))
    assert Decimal(str(net_fixed)) == Decimal("44") - Decimal("0.30") * (10 + Decimal("4.5"))


def test_extras_are_charged_per_pizza_in_the_original_and_per_item_in_the_question(spark):
    co, ro = _orders(spark)
    original = delivery.revenue_extras(delivery.clean_customer_orders(co)).first().revenue
    fixed = delivery.revenue_extras_fixed(
        delivery.clean_customer_orders(co, True), delivery.clean_runner_orders(ro, "leading_number")
    ).first().revenue
    # Original: all five pizzas (12+12+10+10+12) + 1 per pizza with extras (2) + cheese only where '4' is unspaced (1).
    assert original == 56 + 2 + 1
    # Question: delivered pizzas (12+12+10+10) + 1 per item (4) + cheese on both lists (2).
    assert fixed == 44 + 4 + 2


def _subs(spark):
    rows = [
        (1, 0, D(2019, 12, 1)), (1, 2, D(2019, 12, 8)), (1, 1, D(2020, 3, 1)),
        (2, 0, D(2020, 1, 1)), (2, 3, D(2020, 1, 8)), (2, 1, D(2020, 6, 1)), (2, 1, D(2020, 6, 1)),
        (3, 0, D(2020, 2, 1)), (3, 4, D(2020, 2, 8)),
        (4, 0, D(2020, 2, 1)), (4, 1, D(2020, 2, 8)), (4, 4, D(2020, 9, 1)),
    ]
    return spark.createDataFrame(rows, SUBSCRIPTIONS)


def test_downgrades_in_original_and_question(spark):
    subs = _subs(spark)
    assert subscriptions.downgrades(subs).first().customer_count == 1
    assert subscriptions.downgrades_fixed(subs).first().customer_count == 1
    # The original filters to the year first, so customer 1's pro monthly plan of 2019 is not seen.
    assert subscriptions.downgrades(subs, from_plan=2).first().customer_count == 0


def test_churn_after_trial_any_time_versus_next(spark):
    subs = _subs(spark)
    assert subscriptions.churn_after_trial(subs).first().churned_after_trial_count == 2
    fixed = subscriptions.churn_after_trial_fixed(subs).first()
    assert (fixed.churned_count, fixed.pct) == (1, 25.0)
    mix = {r.plan_id: (r.plan_name, r.customer_count, r.pct) for r in subscriptions.plan_after_trial_fixed(subs).collect()}
    assert mix == {1: ("basic monthly", 1, 25.0), 2: ("pro monthly", 1, 25.0), 3: ("pro annual", 1, 25.0), 4: ("churn", 1, 25.0)}


def test_time_to_annual_numbers_versus_days(spark):
    subs = _subs(spark)
    assert subscriptions.time_to_annual(subs).first().avg_days == 7.0
    assert subscriptions.time_to_annual(subs, calendar_days=True).first().avg_days == 7.0
    crossing = spark.createDataFrame([(9, 0, D(2020, 12, 25)), (9, 3, D(2021, 1, 1))], SUBSCRIPTIONS)
    assert subscriptions.time_to_annual(crossing).first().avg_days == 8876.0
    assert subscriptions.time_to_annual(crossing, calendar_days=True).first().avg_days == 7.0


def test_company_totals_by_date_versus_by_year(spark):
    rows = [
        ("Acme", "X", "Retail", 10, "0.1", "3/1/2022", "Seed", "US", 1.0),
        ("Acme", "X", "Retail", 20, "0.2", "9/1/2022", "Seed", "US", 1.0),
        ("Beta", "X", "Retail", 25, "1", "5/1/2022", "Seed", "US", 2.0),
    ]
    t = layoffs.clean_layoffs(spark.createDataFrame(rows, LAYOFFS))
    by_date = layoffs.ranked(layoffs.company_date_totals(t)).collect()
    by_year = layoffs.ranked(layoffs.company_year_totals(t)).collect()
    assert sorted((r.company, r.total_laid_off, r.ranking) for r in by_date) == [("Acme", 10, 3), ("Acme", 20, 2), ("Beta", 25, 1)]
    assert sorted((r.company, r.total_laid_off, r.ranking) for r in by_year) == [("Acme", 30, 1), ("Beta", 25, 2)]


def test_clean_layoffs_keeps_rows_equal_only_after_trimming(spark):
    rows = [
        ("Acme ", "X", "", 10, None, "1/2/2022", None, "United States.", None),
        (" Acme", "X", "", 10, None, "1/2/2022", None, "United States.", None),
        ("Acme", "X", "crypto", None, None, "01/02/2022", None, "United States", None),
    ]
    t = layoffs.clean_layoffs(spark.createDataFrame(rows, LAYOFFS))
    out = t.collect()
    assert len(out) == 2
    assert {(r.company, r.industry, r.country, r.date) for r in out} == {("Acme", "Crypto", "United States", D(2022, 1, 2))}
    audit = layoffs.duplicates_audit(spark.createDataFrame(rows + rows[:1], LAYOFFS)).collect()
    assert [(r.company, r.row_num) for r in audit] == [("Acme ", 2)]
    assert t.filter(F.col("industry").isNull()).count() == 0

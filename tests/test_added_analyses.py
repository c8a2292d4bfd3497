"""Monthly sales, runner ratings, monthly plan mix and churn, satisfaction by
reason and service levels by centre, on small tables built here with odd rows."""

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from tablecraft.operators.lifecycle import state_spans, states_at_month_ends
from tablecraft.plans.calls import csat_by_reason, sla_by_center
from tablecraft.plans.delivery import runner_ratings
from tablecraft.plans.loyalty import monthly_sales
from tablecraft.plans.subscriptions import monthly_churn, monthly_plan_mix


def _month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    ends = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        ends.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return ends


def _brute_force_month_ends(rows):
    """Count of entities per (month end, state): latest row on or before it, ties to the largest state."""
    first = min(d for _, d, _ in rows)
    last = max(d for _, d, _ in rows)
    counts = Counter()
    for month_end in _month_ends(first, last):
        current = {}
        for key, day, state in rows:
            if day <= month_end and (key not in current or (day, state) > current[key]):
                current[key] = (day, state)
        counts.update((month_end, state) for _, state in current.values())
    return counts


def test_states_at_month_ends_match_brute_force(spark):
    rng = random.Random(7)
    start = dt.date(2020, 1, 1)
    rows = []
    for key in range(40):
        day = start + dt.timedelta(days=rng.randrange(400))
        for _ in range(rng.randrange(1, 6)):
            rows.append((key, day, rng.randrange(5)))
            if rng.random() < 0.2:
                rows.append(rows[-1])  # exact repeat
            if rng.random() < 0.2:
                rows.append((key, day, rng.randrange(5)))  # second state on the same day
            day = day + dt.timedelta(days=rng.choice([0, 1, 7, 30, 31, 45, 200]))
    log = spark.createDataFrame(rows, "k bigint, d date, s bigint")
    got = states_at_month_ends(state_spans(log, "k", "d", "s"), "d", "s", "n").collect()
    assert {(r.month_end, r.s): r.n for r in got} == dict(_brute_force_month_ends(rows))


def test_state_spans_collapse_a_day_to_its_largest_state(spark):
    log = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), 0), (1, dt.date(2020, 1, 8), 1), (1, dt.date(2020, 1, 8), 4), (1, dt.date(2020, 1, 8), 4)],
        "k bigint, d date, s bigint",
    )
    got = sorted((r.d, r.s, r.until) for r in state_spans(log, "k", "d", "s").collect())
    assert got == [(dt.date(2020, 1, 1), 0, dt.date(2020, 1, 8)), (dt.date(2020, 1, 8), 4, None)]


def test_monthly_plan_mix_shares_count_churned_customers(spark):
    subs = spark.createDataFrame(
        [
            (1, 0, dt.date(2020, 1, 1)),
            (1, 1, dt.date(2020, 1, 8)),
            (1, 4, dt.date(2020, 3, 10)),
            (2, 0, dt.date(2020, 1, 30)),
            (2, 3, dt.date(2020, 2, 6)),
            (3, 0, dt.date(2020, 3, 31)),
        ],
        "customer_id bigint, plan_id bigint, start_date date",
    )
    got = [(r.month_end, r.plan_name, r.customer_count, r.pct) for r in monthly_plan_mix(subs).collect()]
    assert got == [
        (dt.date(2020, 1, 31), "trial", 1, 50.0),
        (dt.date(2020, 1, 31), "basic monthly", 1, 50.0),
        (dt.date(2020, 2, 29), "basic monthly", 1, 50.0),
        (dt.date(2020, 2, 29), "pro annual", 1, 50.0),
        (dt.date(2020, 3, 31), "trial", 1, 33.3),
        (dt.date(2020, 3, 31), "pro annual", 1, 33.3),
        (dt.date(2020, 3, 31), "churn", 1, 33.3),
    ]


def test_monthly_churn_counts_each_churning_customer_once_per_month(spark):
    subs = spark.createDataFrame(
        [
            (1, 0, dt.date(2020, 1, 1)),
            (1, 1, dt.date(2020, 1, 8)),
            (1, 4, dt.date(2020, 3, 10)),
            (1, 4, dt.date(2020, 3, 10)),  # exact repeat
            (1, 4, dt.date(2020, 3, 20)),  # second churn row in the same month
            (2, 0, dt.date(2020, 1, 30)),
            (2, 4, dt.date(2020, 2, 6)),
            (3, 0, dt.date(2020, 3, 31)),
            (4, 0, dt.date(2020, 2, 1)),
            (4, 4, dt.date(2020, 2, 5)),  # starts and churns within February
            (5, 0, dt.date(2020, 2, 10)),
            (5, 1, dt.date(2020, 2, 17)),
        ],
        "customer_id bigint, plan_id bigint, start_date date",
    )
    got = [tuple(r) for r in monthly_churn(subs).collect()]
    assert got == [
        (dt.date(2020, 1, 31), 0, 0, None),
        (dt.date(2020, 2, 29), 2, 2, 100.0),
        (dt.date(2020, 3, 31), 1, 2, 50.0),
    ]


def test_runner_ratings_count_matching_delivered_orders_once(spark):
    runs = spark.createDataFrame(
        [
            (1, 10, None),
            (2, 10, None),
            (3, 10, None),
            (4, 10, "Customer Cancellation"),
            (5, 20, None),
        ],
        "order_id bigint, runner_id bigint, cancellation string",
    )
    ratings = spark.createDataFrame(
        [
            (1, 10, 4),
            (1, 10, 4),  # exact resubmission: counts once
            (2, 10, 5),
            (2, 10, 2),  # changed rating: the order's mean of 5 and 2
            (3, 99, 5),  # names another runner: left out
            (4, 10, 1),  # cancelled order: left out
            (6, 20, 3),  # no such delivery: left out
        ],
        "order_id bigint, runner_id bigint, rating int",
    )
    got = {r.runner_id: tuple(r)[1:] for r in runner_ratings(runs, ratings).collect()}
    # runner 10: orders 1, 2, 3 delivered; 1 and 2 rated with means 4 and 3.5.
    assert got == {10: (3, 2, 3.75, 66.7), 20: (1, 0, None, 0.0)}


def _half_up(value: Fraction, places: int) -> float:
    exact = Decimal(value.numerator) / Decimal(value.denominator)
    return float(exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_runner_ratings_match_exact_means_of_distinct_ratings(spark):
    rng = random.Random(11)
    runs, ratings = [], []
    for order in range(300):
        runner = rng.randrange(6)
        runs.append((order, runner, None if rng.random() < 0.9 else "Restaurant Cancellation"))
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2, 3, 6])):
            ratings.append((order, runner if rng.random() < 0.95 else runner + 100, rng.randrange(1, 6)))
    got = {r.runner_id: tuple(r)[1:] for r in runner_ratings(
        spark.createDataFrame(runs, "order_id bigint, runner_id bigint, cancellation string"),
        spark.createDataFrame(ratings, "order_id bigint, runner_id bigint, rating int"),
    ).collect()}
    want = {}
    for runner in {r for _, r, c in runs if c is None}:
        delivered = [o for o, r, c in runs if r == runner and c is None]
        means = []
        for o in delivered:
            distinct = {x for oo, rr, x in ratings if oo == o and rr == runner}
            if distinct:
                means.append(Fraction(sum(distinct), len(distinct)))
        avg = _half_up(sum(means, Fraction(0)) / len(means), 2) if means else None
        want[runner] = (len(delivered), len(means), avg, _half_up(Fraction(100 * len(means), len(delivered)), 1))
    assert got == want


def test_monthly_sales_price_only_menu_products(spark):
    sales = spark.createDataFrame(
        [
            ("A", dt.date(2021, 1, 3), 1),
            ("A", dt.date(2021, 1, 3), 1),
            ("a", dt.date(2021, 1, 9), 2),  # lowercase code: another customer
            ("B", dt.date(2021, 1, 20), 3),  # product with no price
            ("B", dt.date(2021, 2, 1), 42),  # product missing from the menu
        ],
        "customer_id string, order_date date, product_id bigint",
    )
    menu = spark.createDataFrame(
        [(1, "Lentil soup", 7), (2, "Flatbread", 4), (3, "Baked trout", None)], "product_id bigint, product_name string, price int"
    )
    got = [tuple(r) for r in monthly_sales(sales, menu).collect()]
    assert got == [(dt.date(2021, 1, 1), 4, 3, 18), (dt.date(2021, 2, 1), 1, 1, 0)]


def test_monthly_sales_match_brute_force_with_a_heavy_customer(spark):
    rng = random.Random(13)
    prices = {1: 7, 2: 4, 3: None, 4: 18}
    rows = []
    for _ in range(2000):
        customer = "HEAVY" if rng.random() < 0.35 else f"C{rng.randrange(60):03d}"
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(150))
        rows.append((customer, day, rng.choice([1, 1, 2, 3, 4, 42])))  # 42 is not on the menu
    rows += rows[:50]  # identical rows are separate purchases
    sales = spark.createDataFrame(rows, "customer_id string, order_date date, product_id bigint")
    menu = spark.createDataFrame(
        [(p, f"item {p}", price) for p, price in prices.items()], "product_id bigint, product_name string, price int"
    )
    got = [tuple(r) for r in monthly_sales(sales, menu).collect()]
    months = sorted({d.replace(day=1) for _, d, _ in rows})
    want = []
    for m in months:
        month_rows = [(c, p) for c, d, p in rows if d.replace(day=1) == m]
        revenue = sum(prices.get(p) or 0 for _, p in month_rows)
        want.append((m, len(month_rows), len({c for c, _ in month_rows}), revenue))
    assert got == want


def test_calls_by_reason_and_service_level(spark):
    calls = spark.createDataFrame(
        [
            ("North", "Billing", 3, "Within SLA"),
            ("North", "Billing", 4, "Above SLA"),
            ("North", "Outage", None, "Above SLA"),
            ("South", "Outage", None, None),
            ("South", "Billing", 8, "Below SLA"),
        ],
        "call_center string, reason string, csat_score int, response_time string",
    )
    reasons = {r.reason: tuple(r)[1:] for r in csat_by_reason(calls).collect()}
    assert reasons == {"Billing": (3, 3, 5.0), "Outage": (2, 0, None)}
    centres = {r.call_center: tuple(r)[1:] for r in sla_by_center(calls).collect()}
    assert centres == {"North": (3, 1, 0, 2, 66.7), "South": (2, 0, 1, 0, 0.0)}

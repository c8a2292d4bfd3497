"""Properties that must hold whatever the data: exact arithmetic, partitioning
independence and totals that agree between analyses."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tablecraft.functions.numbers import rounded_ratio
from tablecraft.operators.ranking import first_per_key, last_per_key
from tablecraft.plans import layoffs, loyalty, subscriptions
from tablecraft.plans._io import load


def _half_up(n: int, d: int, places: int) -> float:
    scaled = Fraction(n, d) * 10**places
    return float(int(scaled + Fraction(1, 2))) / 10**places


def test_rounded_ratio_matches_fractions(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 10**9), rnd.randint(1, 10**6), rnd.choice([0, 1, 2])) for _ in range(2000)]
    rows += [(n, d, p) for n, d, p in [(1, 8, 2), (5, 8, 2), (107, 40, 2), (1, 2, 0), (3, 2, 0), (1, 20, 1)]]
    df = spark.createDataFrame(rows, "n long, d long, p int")
    out = df.select(
        "n", "d", "p",
        F.when(F.col("p") == 0, rounded_ratio(F.col("n"), F.col("d"), 0))
        .when(F.col("p") == 1, rounded_ratio(F.col("n"), F.col("d"), 1))
        .otherwise(rounded_ratio(F.col("n"), F.col("d"), 2)).alias("v"),
    ).collect()
    assert all(r.v == _half_up(r.n, r.d, r.p) for r in out)


def test_packed_first_and_last_match_brute_force(spark):
    rnd = random.Random(5)
    days = [dt.date(1, 1, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(2021, 6, 1), dt.date(9999, 12, 31)]
    longs = [-(2**63), -1, 0, 1, 2**63 - 1]
    rows = [(rnd.randint(0, 9), rnd.choice(days), rnd.choice(longs), rnd.randint(-5, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, d date, x long, i int")
    first = {r.k: (r.d, r.x, r.i) for r in first_per_key(df, ["k"], ["d", "x", "i"]).collect()}
    last = {r.k: (r.d, r.x, r.i) for r in last_per_key(df, ["k"], ["d", "x", "i"]).collect()}
    for k in {r[0] for r in rows}:
        mine = [r[1:] for r in rows if r[0] == k]
        assert first[k] == min(mine) and last[k] == max(mine)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, root_odd):
    sales, menu, members = load(spark, root_odd, "diner_sales", "menu", "members")
    shuffled = sales.repartition(7, F.rand(3))
    assert _bag(loyalty.membership_rank(sales, menu, members)) == _bag(loyalty.membership_rank(shuffled, menu, members))
    assert _bag(loyalty.favourite_item(sales, menu)) == _bag(loyalty.favourite_item(shuffled, menu))
    subs = load(spark, root_odd, "subscriptions")[0]
    subs_shuffled = subs.repartition(5, F.rand(9))
    assert _bag(subscriptions.plan_after_trial_fixed(subs)) == _bag(subscriptions.plan_after_trial_fixed(subs_shuffled))


def test_bucket_counts_sum_to_annual_rows(spark, root_odd):
    subs = load(spark, root_odd, "subscriptions")[0]
    annual = subs.filter("plan_id = 3").count()
    for days in (False, True):
        buckets = subscriptions.time_to_annual_buckets(subs, calendar_days=days)
        assert buckets.agg(F.sum("customer_count")).first()[0] == annual


def test_last_running_total_equals_dated_total(spark, root_odd):
    t = layoffs.clean_layoffs(load(spark, root_odd, "layoffs")[0])
    rolling = layoffs.rolling_total(t).collect()
    dated = t.filter(F.col("date").isNotNull()).agg(F.sum("total_laid_off")).first()[0]
    assert rolling[-1].rolling_total == dated
    assert [r.month for r in rolling] == sorted(r.month for r in rolling)


def test_duplicate_audit_counts_what_deduplication_removes(spark, root_odd):
    raw = load(spark, root_odd, "layoffs")[0]
    assert layoffs.duplicates_audit(raw).count() == raw.count() - raw.dropDuplicates().count()


def test_shuffle_paths_beyond_broadcast_bounds_give_the_same_results(spark, root_odd, monkeypatch):
    from tablecraft.plans import delivery, pizzas

    sales, menu, members = load(spark, root_odd, "diner_sales", "menu", "members")
    co = delivery.clean_customer_orders(load(spark, root_odd, "customer_orders")[0], True)
    ro = delivery.clean_runner_orders(load(spark, root_odd, "runner_orders")[0], "leading_number")
    pizza_menu, toppings = load(spark, root_odd, "pizza_menu", "pizza_toppings")
    cases = {
        "first_after_join": lambda: loyalty.first_after_join(sales, menu, members),
        "membership_rank": lambda: loyalty.membership_rank(sales, menu, members),
        "promo_points": lambda: loyalty.promo_points(sales, menu, members),
        "by_pizza": lambda: delivery.by_pizza(co, ro, pizza_menu),
        "line_labels": lambda: pizzas.line_labels(co, pizza_menu, toppings),
        "ingredient_usage": lambda: pizzas.ingredient_usage(co, ro, pizza_menu, toppings),
    }
    broadcast = {name: _bag(build()) for name, build in cases.items()}
    monkeypatch.setattr(loyalty, "MAX_BROADCAST_MEMBERS", 0)
    monkeypatch.setattr(loyalty, "MAX_MENU_ROWS", 0)
    monkeypatch.setattr(delivery, "MAX_MENU_ROWS", 0)
    monkeypatch.setattr(pizzas, "MAX_MENU_ROWS", 0)
    monkeypatch.setattr(pizzas, "MAX_TOPPINGS", 0)
    for name, build in cases.items():
        df = build()
        assert "broadcast" not in df._jdf.queryExecution().analyzed().toString().lower(), name
        assert _bag(df) == broadcast[name], name

"""Nearest rows, best rows, running totals, funnels, spellings and checked writes against brute force on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablecraft.functions.text import folded
from tablecraft.operators.constraints import write_enforced
from tablecraft.operators.lifecycle import funnel
from tablecraft.operators.nearest import nearest_to_anchor
from tablecraft.operators.ranking import running_totals, top_k_per_group
from tablecraft.operators.spelling import alike_pairs

EPOCH = dt.datetime(2021, 1, 1)


@pytest.mark.parametrize("by_month", [False, True])
@pytest.mark.parametrize("after, same_time, largest", [(True, True, False), (True, False, True), (False, True, True), (False, False, False)])
def test_nearest_rows(spark, after, same_time, largest, by_month):
    rng = random.Random(after + 2 * same_time)
    moment = lambda: rng.choice([None, *[EPOCH + dt.timedelta(hours=rng.randrange(24 * 200))] * 15])
    rows = [(rng.choice("aaabc"), moment(), rng.randrange(3)) for _ in range(80)]
    rows += [(k, t, rng.randrange(5)) for k, t, _ in rows[:40]] + [(None, EPOCH, 1)]
    anchors = [(i, rng.choice(["a", "a", "b", "d", None]), rng.choice([moment(), rng.choice(rows)[1]])) for i in range(150)]
    found = nearest_to_anchor(
        spark.createDataFrame(anchors, "id int, k string, at timestamp_ntz"), spark.createDataFrame(rows, "k string, t timestamp_ntz, v int"),
        "k", "at", "t", ["v"], after=after, same_time=same_time, largest=largest, by_month=by_month,
    )
    expected = []
    for i, k, at in anchors:
        near = [(t, v) for key, t, v in rows if key == k and None not in (k, t, at) and (t == at and same_time or (t > at if after else t < at))]
        time = (min if after else max)((t for t, _ in near), default=None)
        expected.append((i, k, at, time, (max if largest else min)((v for t, v in near if t == time), default=None)))
    assert sorted(tuple(r) for r in found.collect()) == expected


@pytest.mark.parametrize("ties", ["row_number", "rank", "dense_rank"])
def test_best_rows_of_a_group_that_holds_most(spark, ties):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.8 else str(rng.randrange(9)), rng.randrange(40), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(6)
    best = top_k_per_group(df, ["g"], [F.desc("v")] + [F.asc("i")] * (ties == "row_number"), 3, ties)
    expected = set()
    for g, v, i in rows:
        above = [(w, j) for h, w, j in rows if h == g and (w > v or w == v and j < i and ties == "row_number")]
        rank = 1 + (len({w for w, _ in above}) if ties == "dense_rank" else len(above))
        if rank <= 3:
            expected.add((g, v, i, rank))
    assert {tuple(r) for r in best.collect()} == expected
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.rindex("Exchange hashpartitioning"):]  # before the shuffle


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_over_ranges(spark, descending):
    rng = random.Random(6)
    rows = [(rng.choice([None, rng.randrange(-400, 400)]), rng.choice([None, 1, 5]), 1) for _ in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so small a table is one range
    try:
        found = running_totals(spark.createDataFrame(rows, "o int, v long, n int"), "o", ["v", "n"], descending)
        found = {r.o: (r.v, r.n) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    place = lambda o: (-1e9 if o is None else o) * (-1 if descending else 1)
    upto = lambda o: [r for r in rows if place(r[0]) <= place(o)]
    assert found == {o: (sum(v or 0 for _, v, _ in upto(o)), len(upto(o))) for o in {r[0] for r in rows}}


def test_funnel_takes_steps_in_order_and_in_time(spark):
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(n)
    log = [(1, 0, "a"), (1, 5, "b"), (1, 9, "c"), (2, 0, "b"), (2, 3, "a"), (2, 3, "b"), (2, 4, "b"), (2, 4, "c"), (3, 0, "a"), (3, 11, "b"), (4, 0, "c"), (5, 2, "a"), (5, 1, "a"), (5, 11, "b"), (5, 12, "c")]
    rows = spark.createDataFrame([(k, day(n), s) for k, n, s in log + log[:3]], "k int, d date, s string")
    found = funnel(rows, "k", "d", [F.col("s") == s for s in "abc"], days=10)
    assert {r.k: tuple(d and (d - day(0)).days for d in r[1:]) for r in found.collect()} == {1: (0, 5, 9), 2: (3, 4, None), 3: (0, None, None), 4: (None, None, None), 5: (1, 11, None)}


def test_texts_without_case_and_accents(spark):
    texts = [" Ά1 ", "ά1", "É", "é", "ñandú", "Йод", "Straße", None, "가"]
    found = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(folded(F.col("t"))).collect()]
    assert found == ["Α1", "Α1", "E", "E", "NANDU", "ИОД", "STRASSE", None, "가"]


def test_plain_texts_skip_the_search_for_accents(spark):
    texts = [" a B-1  ", "", "  ", "\tx", "ae\u0301", "x\u0301"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(folded(F.col("t")).alias("code"))
    assert [r.code for r in rows.collect()] == ["A B-1", "", "", "\tX", "AE", "X"]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CASE WHEN (octet_length") < plan.index("translate(")


def test_spellings_of_one_name(spark):
    names = ["Acme Labs", "ACME labs", "AcmeLabs", "Acme", "Acme-Labs Europe", "Akme Labs", "Acme Lab", "Acme Labs Inc", "Abc", "Abd", "", "--", None, "Northwind", "Nrothwind", "Nortwind", "Norrthwind"]
    rows = spark.createDataFrame([("c", n) for n in names * 2] + [("d", "Acme Lab")], "kind string, name string")
    found = {(r.a, r.b): r.likeness for r in alike_pairs(rows, "kind", "name").collect()}
    letters = ["ACME labs", "Acme Labs", "AcmeLabs"]
    expected = {(a, b): "same letters" for a in letters for b in letters if a < b}
    pair = lambda a, b: (min(a, b), max(a, b))
    for phrase in ("Acme Labs", "ACME labs"):
        expected |= {pair(phrase, b): "more words" for b in ("Acme", "Acme-Labs Europe", "Acme Labs Inc")}
    expected |= {pair("Acme", b): "more words" for b in ("Acme Lab", "Acme-Labs Europe", "Acme Labs Inc")}
    expected |= {pair(a, b): "one letter" for a in letters for b in ("Akme Labs", "Acme Lab")}
    expected |= {pair("Northwind", b): "one letter" for b in ("Nortwind", "Norrthwind")}
    assert found == expected


def test_only_whole_tables_are_stored(spark, tmp_path):
    rows = spark.range(10).withColumn("v", F.when(F.col("id") != 3, F.col("id")))
    target = str(tmp_path / "deep" / "table")
    with pytest.raises(ValueError, match="v is missing': 1"):
        write_enforced(rows, "numbers", {"v is missing": F.col("v").isNotNull()}, target)
    with pytest.raises(ValueError, match="11 rows were expected, but 10 arrived"):
        write_enforced(rows, "numbers", {}, target, rows=11)
    assert not (tmp_path / "deep").exists()
    assert write_enforced(rows, "numbers", {"id is negative": F.col("id") >= 0}, target, rows=10).count() == 10
    with pytest.raises(FileExistsError):
        write_enforced(rows, "numbers", {}, target)

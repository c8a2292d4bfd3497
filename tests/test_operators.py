"""Operators on small tables built here, including NULL keys, ties and repeats."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tablecraft.functions.dates import aligned_week_start, monday_week_start, parse_us_date, yyyymmdd
from tablecraft.functions.numbers import exact_mean, rounded_ratio
from tablecraft.operators.cleaning import (
    canonicalize,
    deduplicate,
    delete_where,
    expand_counts,
    fill_from_peers,
    find_duplicates,
    nullify,
    strip_trailing,
)
from tablecraft.operators.constraints import enforce, split_valid
from tablecraft.operators.joins import bounded_broadcast, has_at_most
from tablecraft.operators.lifecycle import (
    bucket_label,
    next_after,
    next_after_latest,
    previous_state,
    state_as_of,
    time_to_event,
)
from tablecraft.operators.lists import explode_list, item_frequencies, ordered_concat
from tablecraft.operators.ranking import dense_rank_by_value, first_per_key, running_total, weighted_rank
from tablecraft.schemas import LAYOFFS
from tablecraft.sources import append_rows, read_csv, stage, write_table

FAILURES = (PySparkException, Py4JJavaError)


def test_nullify_matches_exact_spellings_only(spark):
    df = spark.createDataFrame([("null",), ("NULL",), (" null",), ("",), (None,), ("4",)], "v string")
    out = [r.v for r in nullify(df, {"v": ["null", ""]}).collect()]
    assert out == [None, "NULL", " null", None, None, "4"]


def test_delete_where_keeps_unknown_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert sorted(r.x or 0 for r in delete_where(df, F.col("x") > 2).collect()) == [0, 1]


def test_canonicalize_ignores_case_and_strip_trailing_only_on_prefix(spark):
    df = spark.createDataFrame(
        [("crypto", "United States."), ("Crypto Currency", "United States..."), ("Fintech", "Chad.")], "i string, c string"
    )
    out = strip_trailing(canonicalize(df, "i", {"Crypto": "Crypto"}), "c", ".", "United States").collect()
    assert [(r.i, r.c) for r in out] == [("Crypto", "United States"), ("Crypto", "United States"), ("Fintech", "Chad.")]


def test_find_duplicates_counts_surplus_with_null_keys(spark):
    rows = [("a", None)] * 3 + [("a", 1)] * 2 + [(None, None)] * 4 + [("b", 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = find_duplicates(df).collect()
    got = sorted((r.k or "", r.v or 0, r.row_num) for r in out)
    assert got == sorted(
        [("a", 0, 2), ("a", 0, 3), ("a", 1, 2), ("", 0, 2), ("", 0, 3), ("", 0, 4)]
    )
    assert len(out) == df.count() - deduplicate(df).count()


def test_expand_counts_in_small_chunks_matches_brute_force(spark):
    df = spark.createDataFrame([("x", 7), ("y", 1), ("z", 2)], "k string, n long")
    out = expand_counts(df, "n", 2, "i", chunk=3).select("k", "i").collect()
    assert sorted((r.k, r.i) for r in out) == [("x", i) for i in range(2, 8)] + [("z", 2)]


def test_deduplicate_is_idempotent(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    once = deduplicate(df)
    assert once.count() == 2
    assert deduplicate(once).exceptAll(once).count() == 0


def test_fill_from_peers_takes_smallest_donor_and_skips_null_keys(spark):
    df = spark.createDataFrame(
        [("A", None), ("A", "Retail"), ("A", "Food"), ("B", None), (None, None), (None, "Travel")], "company string, industry string"
    )
    out = sorted((r.company or "", r.industry or "") for r in fill_from_peers(df, "company", "industry").collect())
    assert out == [("", ""), ("", "Travel"), ("A", "Food"), ("A", "Food"), ("A", "Retail"), ("B", "")]


def test_rounded_ratio_is_half_up_on_the_exact_ratio(spark):
    # 107/40 = 2.675 exactly; a binary double of it is just below, half up on the exact ratio gives 2.68.
    df = spark.createDataFrame([(107, 40, 2), (1, 2, 0), (5, 2, 0), (1, 3, 2), (2, 3, 1), (0, 0, 1), (None, 4, 1)], "n long, d long, p int")
    got = [
        r.v
        for r in df.select(
            F.when(F.col("p") == 2, rounded_ratio(F.col("n"), F.col("d"), 2))
            .when(F.col("p") == 1, rounded_ratio(F.col("n"), F.col("d"), 1))
            .otherwise(rounded_ratio(F.col("n"), F.col("d"), 0))
            .alias("v")
        ).collect()
    ]
    assert got == [2.68, 1.0, 3.0, 0.33, 0.7, None, None]


def test_exact_mean_of_empty_group_is_null(spark):
    df = spark.createDataFrame([(None,)], "x int")
    assert df.agg(exact_mean(F.sum("x"), F.count("x")).alias("m")).first().m is None


def test_bucket_label_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [0, 30, 31, 60, 61, 359, 360, 361, 8870, -1]], "g long")
    labels = [r.p for r in df.select(bucket_label(F.col("g"), 30, 360, "361+ days").alias("p")).collect()]
    assert labels == [
        "0-30 days", "0-30 days", "31-60 days", "31-60 days", "61-90 days",
        "331-360 days", "331-360 days", "361+ days", "361+ days", "361+ days",
    ]


def test_week_starts(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 4),), (dt.date(2021, 1, 10),), (dt.date(2020, 12, 31),), (dt.date(2021, 1, 1),)], "d date"
    )
    out = df.select(monday_week_start(F.col("d")).alias("m"), aligned_week_start(F.col("d"), "2021-01-01").alias("a")).collect()
    assert [r.m for r in out] == [dt.date(2021, 1, 4), dt.date(2021, 1, 4), dt.date(2020, 12, 28), dt.date(2020, 12, 28)]
    assert [r.a for r in out] == [dt.date(2021, 1, 1), dt.date(2021, 1, 8), dt.date(2020, 12, 25), dt.date(2021, 1, 1)]


def test_us_dates_parse_padded_and_unpadded_and_fail_on_junk(spark):
    df = spark.createDataFrame([("3/6/2023",), ("03/06/2023",), ("12/31/2022",), (None,)], "s string")
    out = [r.d for r in df.select(parse_us_date(F.col("s")).alias("d")).collect()]
    assert out == [dt.date(2023, 3, 6), dt.date(2023, 3, 6), dt.date(2022, 12, 31), None]
    bad = spark.createDataFrame([("2023-03-06",)], "s string")
    with pytest.raises(FAILURES):
        bad.select(parse_us_date(F.col("s"))).collect()


def test_yyyymmdd_difference_is_not_days(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2020, 2, 1))], "a date, b date")
    row = df.select((yyyymmdd(F.col("b")) - yyyymmdd(F.col("a"))).alias("g"), F.datediff("b", "a").alias("d")).first()
    assert (row.g, row.d) == (70, 1)


def test_first_per_key_breaks_ties_by_later_order_items(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2021, 1, 1), 3, "c"), ("A", dt.date(2021, 1, 1), 2, "b"), ("A", dt.date(2021, 1, 2), 1, "a"), ("B", dt.date(2021, 1, 5), 9, "z")],
        "k string, d date, p long, name string",
    )
    out = {r.k: (r.d, r.p, r.name) for r in first_per_key(df, ["k"], ["d", "p"], carry=["name"]).collect()}
    assert out == {"A": (dt.date(2021, 1, 1), 2, "b"), "B": (dt.date(2021, 1, 5), 9, "z")}


def test_weighted_rank_equals_sql_rank_on_raw_rows(spark):
    rnd = random.Random(7)
    # The extra column x makes the counted rows finer than the sort key, so ties span several of them.
    rows = [(rnd.choice("xyz"), rnd.randint(1, 5), rnd.choice("ab"), rnd.randint(0, 2)) for _ in range(300)]
    raw = spark.createDataFrame(rows, "k string, d int, n string, x int")
    keys = raw.groupBy("k", "d", "n", "x").agg(F.count(F.lit(1)).alias("w"))
    fast = weighted_rank(keys, ["k"], ["d", "n"], "w", "r").select("k", "d", "n", "x", "r")
    brute = raw.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy("d", "n"))).distinct()
    assert fast.exceptAll(brute).count() == 0
    assert brute.exceptAll(fast).count() == 0


def test_dense_rank_by_value_matches_window_with_nulls_last(spark):
    rows = [(2020, 10), (2020, 10), (2020, 5), (2020, None), (2021, 7), (2021, None), (2021, None), (2020, 12)]
    df = spark.createDataFrame(rows, "y int, t long")
    fast = dense_rank_by_value(df, ["y"], "t", "r")
    brute = df.withColumn("r", F.dense_rank().over(Window.partitionBy("y").orderBy(F.col("t").desc_nulls_last())))
    assert fast.exceptAll(brute).count() == 0 and brute.exceptAll(fast).count() == 0


def test_running_total_skips_nulls(spark):
    df = spark.createDataFrame([("2022-01", 5), ("2022-02", None), ("2022-03", 7)], "m string, v long")
    assert [r.rt for r in running_total(df, "m", "v", "rt").orderBy("m").collect()] == [5, 5, 12]


def test_state_as_of_and_next_after(spark):
    log = spark.createDataFrame(
        [(1, 0, dt.date(2020, 1, 1)), (1, 1, dt.date(2020, 1, 8)), (1, 4, dt.date(2020, 1, 8)), (2, 0, dt.date(2020, 5, 1))],
        "c long, s long, t date",
    )
    snap = {r.c: r.s for r in state_as_of(log, "c", "t", "s", dt.date(2020, 12, 31)).collect()}
    assert snap == {1: 4, 2: 0}
    anchors = log.filter("s = 0").select("c", F.col("t").alias("at"))
    nxt = {r.c: r.next_state for r in next_after(log, anchors, "c", "t", "s", "at").collect()}
    assert nxt == {1: 1, 2: None}


def _random_log(seed: int):
    rng = random.Random(seed)
    rows = []
    for c in range(30):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(60))
        for _ in range(rng.randrange(1, 6)):
            rows.append((c, rng.choice([0, 0, 1, 2, 3, 4]), day))
            if rng.random() < 0.3:
                rows.append(rows[-1])  # exact repeat
            if rng.random() < 0.3:
                rows.append((c, rng.randrange(5), day))  # another state on the same day
            day = day + dt.timedelta(days=rng.choice([0, 1, 7, 30]))
    return rows


def test_next_after_latest_matches_brute_force(spark):
    rows = _random_log(3)
    log = spark.createDataFrame(rows, "c long, s long, t date")
    got = {r.c: (r.anchor_time, r.next_time, r.next_state) for r in next_after_latest(log, "c", "t", "s", 0).collect()}
    want = {}
    for c in {r[0] for r in rows}:
        anchor = max((t for k, s, t in rows if k == c and s == 0), default=None)
        if anchor is None:
            continue
        later = sorted((t, s) for k, s, t in rows if k == c and t > anchor)
        want[c] = (anchor, *later[0]) if later else (anchor, None, None)
    assert got == want


def test_time_to_event_counts_every_target_row(spark):
    rows = _random_log(5)
    log = spark.createDataFrame(rows, "c long, s long, t date")
    out = time_to_event(log, "c", "t", F.col("s") == 3, lambda first, t: F.datediff(t, first)).collect()
    got = sorted((r.c, r.gap, r.rows) for r in out)
    first = {c: min(t for k, _, t in rows if k == c) for c in {r[0] for r in rows}}
    counts = {}
    for c, s, t in rows:
        if s == 3:
            counts[(c, (t - first[c]).days)] = counts.get((c, (t - first[c]).days), 0) + 1
    assert got == sorted((c, gap, n) for (c, gap), n in counts.items())


def test_previous_state_ignores_exact_repeats(spark):
    log = spark.createDataFrame([(1, 2, dt.date(2020, 1, 1)), (1, 2, dt.date(2020, 1, 1)), (1, 1, dt.date(2020, 2, 1))], "c long, s long, t date")
    rows = previous_state(log, "c", "t", "s").orderBy("t").collect()
    assert [(r.s, r.previous_state) for r in rows] == [(2, None), (1, 2)]


def test_explode_list_caps_items_and_keeps_blanks(spark):
    df = spark.createDataFrame([("1, 2, 2,4, 5",), ("",), (None,)], "l string")
    assert [r.i for r in explode_list(df, "l", "i", max_items=4).collect()] == ["1", "2", "2", "4", ""]
    freq = {r.i: r["count"] for r in item_frequencies(df, "l", "i").collect()}
    assert freq == {"1": 1, "2": 2, "4": 1, "5": 1, "": 1}


def test_split_valid_puts_every_row_in_one_output(spark):
    df = spark.createDataFrame([(1,), (None,), (0,), (6,), (5,)], "rating int")
    rules = {"rating is null": F.col("rating").isNotNull(), "rating out of range": F.col("rating").between(1, 5)}
    ok, bad = split_valid(df, rules)
    assert sorted(r.rating for r in ok.collect()) == [1, 5]
    assert sorted((-1 if r.rating is None else r.rating, r.reason) for r in bad.collect()) == [
        (-1, "rating is null"), (0, "rating out of range"), (6, "rating out of range")
    ]
    with pytest.raises(ValueError):
        enforce(df, rules)
    assert enforce(ok, rules) is ok


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(5)
    assert has_at_most(small, 5) and not has_at_most(small, 4)
    hinted = bounded_broadcast(small, 10)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert bounded_broadcast(small, 2) is small


def test_size_check_runs_again_for_a_file_rewritten_under_the_same_name(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = os.path.join(tempfile.mkdtemp(prefix="size-check-"), "dim.parquet")
    pq.write_table(pa.table({"k": list(range(3))}), path)
    assert has_at_most(spark.read.parquet(path), 5)
    pq.write_table(pa.table({"k": list(range(1000))}), path)
    assert not has_at_most(spark.read.parquet(path), 5)


def test_csv_import_and_table_round_trip(spark):
    work = tempfile.mkdtemp(prefix="roundtrip-")
    # Made-up layoff rows for the round trip, including NULLs.
    rows = [("Acme", "Oslo", "Crypto", 10, "0.1", "3/6/2023", "Seed", "Norway", 1.5),
            (None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, LAYOFFS)
    df.write.option("header", True).csv(os.path.join(work, "csv"))
    back = read_csv(spark, os.path.join(work, "csv"), LAYOFFS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    stored = write_table(df, "t", path=os.path.join(work, "table"))
    copy = stage(stored, "t_copy", path=os.path.join(work, "copy"))
    assert copy.count() == 2
    assert append_rows(copy, df).count() == 4


def test_ordered_concat_sorts_numbers_numerically(spark):
    df = spark.createDataFrame([("a", 10), ("a", 2), ("a", 1), ("b", 3)], "g string, v long")
    out = {r.g: r.s for r in ordered_concat(df, ["g"], "v", ",", "s").collect()}
    assert out == {"a": "1,2,10", "b": "3"}

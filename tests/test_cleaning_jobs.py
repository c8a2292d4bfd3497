"""Cleaning jobs: unreadable text fails the job, stored tables and quarantine are written."""

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablecraft.plans import delivery, layoffs
from tablecraft.plans._io import load
from tablecraft.schemas import RUNNER_ORDERS

FAILURES = (PySparkException, Py4JJavaError)


def _runs(spark, pickup="2021-01-01 18:20:30", distance="10km", duration="25 mins"):
    return spark.createDataFrame([(1, 1, pickup, distance, duration, None)], RUNNER_ORDERS)


@pytest.mark.parametrize(
    "field, text",
    [("pickup", "2021-01-01T18:20"), ("pickup", "2021-02-30 10:00:00"), ("distance", "ten km"), ("distance", "")],
)
def test_unreadable_pickup_or_distance_fails(spark, field, text):
    raw = _runs(spark, **{field: text})
    with pytest.raises(FAILURES):
        delivery.clean_runner_orders(raw).collect()


def test_unreadable_durations_fail_under_both_rules(spark):
    with pytest.raises(FAILURES):
        delivery.clean_runner_orders(_runs(spark, duration="half a minute")).collect()
    with pytest.raises(FAILURES):
        delivery.clean_runner_orders(_runs(spark, duration="mins"), "leading_number").collect()
    # Without 'minute' the original rule gives NULL rather than reading the text.
    assert delivery.clean_runner_orders(_runs(spark, duration="quick")).first().duration is None


def test_cleaning_customer_orders_is_idempotent(spark, root_odd):
    raw = load(spark, root_odd, "customer_orders")[0]
    for blank in (False, True):
        once = delivery.clean_customer_orders(raw, blank)
        twice = delivery.clean_customer_orders(once, blank)
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_ratings_job_stores_accepted_and_quarantines_the_rest(spark, root_odd):
    work = tempfile.mkdtemp(prefix="ratings-")
    accepted = delivery.load_order_ratings_job(
        spark, root_odd, out=os.path.join(work, "ratings"), quarantine=os.path.join(work, "rejected")
    )
    rejected = spark.read.parquet(os.path.join(work, "rejected"))
    raw = load(spark, root_odd, "order_ratings")[0]
    assert accepted.count() + rejected.count() == raw.count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"rating is null", "rating out of range"}
    assert accepted.filter(~F.col("rating").between(1, 5) | F.col("rating").isNull()).count() == 0


def test_layoffs_job_stages_a_copy_and_stores_the_clean_table(spark, root_odd):
    work = tempfile.mkdtemp(prefix="layoffs-")
    staging, out = os.path.join(work, "staging"), os.path.join(work, "clean")
    cleaned = layoffs.clean_layoffs_job(spark, root_odd, out=out, staging=staging)
    raw = load(spark, root_odd, "layoffs")[0]
    assert spark.read.parquet(staging).exceptAll(raw).count() == 0
    assert cleaned.exceptAll(layoffs.clean_layoffs(raw)).count() == 0
    with pytest.raises(FAILURES):
        layoffs.clean_layoffs_job(spark, root_odd, out=out, staging=os.path.join(work, "staging2"))

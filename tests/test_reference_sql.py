"""Every analysis with reference SQL gives the same rows on Spark and on DuckDB.

Run on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

import pytest

from tablecraft.catalog import JOBS, REFERENCE_SQL
from tablecraft.verify import compare, duckdb_connection

CASES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module")
def connections(root_small, root_odd):
    return {"small": (root_small, duckdb_connection(root_small)), "odd": (root_odd, duckdb_connection(root_odd))}


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, connections, name, dataset):
    root, con = connections[dataset]
    result = JOBS[name](spark, root)
    assert compare(result, con, REFERENCE_SQL[name]) == []


SETTING_SENSITIVE = [
    "clean_runner_orders",
    "clean_calls",
    "delivery_hourly_volume",
    "delivery_weekday_volume",
    "delivery_pickup_time",
    "delivery_report",
    "layoffs_by_month",
    "subs_time_to_annual_buckets_fixed",
    "calls_csat_by_region",
]


@pytest.mark.parametrize("name", SETTING_SENSITIVE)
def test_results_do_not_depend_on_session_settings(spark, connections, name):
    root, con = connections["odd"]
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert compare(JOBS[name](spark, root), con, REFERENCE_SQL[name]) == []
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)

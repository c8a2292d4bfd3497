"""Writing every report from once-cleaned stored tables gives the same rows as each job alone."""

import os
import tempfile

from tablecraft.catalog import JOBS
from tablecraft.plans.reports import REPORT_NAMES, write_reports


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_match_the_jobs(spark, root_odd):
    assert set(REPORT_NAMES) <= set(JOBS)
    assert set(JOBS) - set(REPORT_NAMES) == {
        "clean_customer_orders", "clean_customer_orders_fixed", "clean_runner_orders",
        "clean_runner_orders_fixed", "load_order_ratings", "clean_layoffs", "clean_calls",
    }
    out = tempfile.mkdtemp(prefix="reports-") + "/run"
    written = write_reports(spark, root_odd, out)
    assert set(written) == set(REPORT_NAMES)
    for name, folder in written.items():
        assert _bag(spark.read.parquet(folder)) == _bag(JOBS[name](spark, root_odd)), name


def test_a_single_report_cleans_only_what_it_reads(spark, root_odd):
    out = tempfile.mkdtemp(prefix="reports-") + "/run"
    write_reports(spark, root_odd, out, ["calls_by_channel"])
    assert os.listdir(os.path.join(out, "_clean")) == ["calls"]

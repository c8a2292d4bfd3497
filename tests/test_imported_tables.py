"""Jobs give the same rows from imported CSV exports as from the Parquet tables, and cleaning has its options."""

import os
import tempfile
from collections import Counter

import pytest

from tablecraft import __main__ as command_line
from tablecraft.plans import calls, layoffs
from tablecraft.schemas import CALL_CENTER, LAYOFFS
from tablecraft.sources import from_rows, read_table
from tablecraft.sources.tables import EXPORT_HEADERS


@pytest.mark.parametrize("name, job", [("layoffs", layoffs.clean_layoffs_job), ("call_center", calls.clean_calls_job)])
def test_jobs_read_imported_exports(spark, root_small, monkeypatch, name, job):
    folder = tempfile.mkdtemp(prefix="exports-")
    options = {"header": True, "escape": '"', "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    read_table(spark, root_small, name).withColumnsRenamed(EXPORT_HEADERS).write.options(**options).csv(f"{folder}/csv")
    monkeypatch.setattr(command_line, "command_line_session", lambda: spark)
    command_line.main(["import", name, "--csv", f"{folder}/csv", "--root", folder])
    found, expected = (Counter(job(spark, root).collect()) for root in (folder, root_small))
    assert found == expected and os.path.isdir(f"{folder}/{name}.parquet")


def test_blank_scores_count_as_zero_only_on_request(spark):
    call = lambda i, score: (str(i), "n", "s", score, "1/2/2024", "r", "c", "st", "ch", "Within SLA", 5, "North")
    raw = from_rows(spark, [call(1, 8), call(2, None)], CALL_CENTER)
    assert calls.csat_by_center(calls.clean_calls(raw)).first().avg_score == 8
    assert calls.csat_by_center(calls.clean_calls(raw, blank_as_zero=True)).first().avg_score == 4


def test_collation_merges_spellings_only_on_request(spark):
    # Made up: one company in two spellings, whose second row lacks the industry.
    rows = [("Café Uno", "Oslo", "Food", 5, None, "1/2/2023", "Seed", "Norway", None), ("CAFE UNO", "Oslo", None, 6, None, "1/3/2023", "Seed", "Norway", None), ("cafe uno", "OSLO", None, 6, None, "1/3/2023", "seed", "Norway", None)]
    raw = from_rows(spark, rows, LAYOFFS)
    assert sorted(r.industry or "" for r in layoffs.clean_layoffs(raw).collect()) == ["", "", "Food"]
    merged = layoffs.clean_layoffs(raw, collation="UNICODE_CI_AI")
    assert [r.industry for r in merged.collect()] == ["Food", "Food"]
    assert merged.schema == layoffs.clean_layoffs(raw).schema

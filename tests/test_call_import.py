"""Exported call records arrive complete, with every value as it was."""

import os
import tempfile

import pytest

from tablecraft.plans.calls import DURATION_HEADER, import_records
from tablecraft.schemas import CALL_CENTER
from tablecraft.sources import from_rows

# Made up, to hold everything that a careless reader of CSV files would change.
VALUES = [None, "", " ", "a,b", '"', '""', 'a"b', "\\", '\\"', "x\\", "a\nb", "a\r\nb", "\r", " x ", "é", "#c", "\t", "\\N", "null", '"a",\n']


@pytest.fixture(scope="module")
def exported(spark):
    rows = [(str(i), v, v, None if i % 2 else i, v, v, v, v, v, v, i if i % 3 else None, v) for i, v in enumerate(VALUES)]
    folder = os.path.join(tempfile.mkdtemp(prefix="calls-"), "csv")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    from_rows(spark, rows, CALL_CENTER).withColumnRenamed("call_duration_in_minutes", DURATION_HEADER).repartition(3).write.options(**options).csv(folder)
    return folder, rows


def test_every_value_comes_back(spark, exported):
    folder, rows = exported
    table = import_records(spark, folder, len(rows))
    assert table.schema == CALL_CENTER
    assert sorted((tuple(r) for r in table.collect()), key=lambda r: int(r[0])) == rows


def test_missing_records_are_an_error(spark, exported):
    with pytest.raises(ValueError, match="21 rows were expected, but 20 arrived"):
        import_records(spark, exported[0], 21)

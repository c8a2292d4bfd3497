"""CSV files read by many tasks give the records that one reader of the whole file finds."""

import csv
import io
import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablecraft.sources import read_csv
from tablecraft.sources.csv_records import lines_of, open_parts, read_records


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of 1,000 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_values_across_parts(spark, tmp_path, small_parts):
    rng = random.Random(4)
    # Made up: values that hold what ends or hides a record, some longer than several parts.
    value = lambda: rng.choice(["", "a", 'say "yes"', "x,y", "two\nlines", "\n", '"', "\r\n", "ä\n" * rng.choice([1, 1, 1000]), " outer "])
    expected = []
    for file, size in enumerate([0, 1, 150, 150, 3]):
        rows = [(str(1000 * file + i), value(), value()) for i in range(size)]
        text = io.StringIO(newline="")
        csv.writer(text, lineterminator="\n", quoting=csv.QUOTE_NONNUMERIC).writerows([("id", "first name", "note"), *rows])
        (tmp_path / f"part{file}.csv").write_bytes(text.getvalue().encode())
        expected += rows
    schema = StructType([StructField(name, StringType()) for name in ("id", "first name", "note")])
    assert sum(open_parts(lines_of(spark, str(tmp_path))).values()) > 5
    assert read_records(spark, str(tmp_path)).where("first").count() == 5
    found = read_csv(spark, str(tmp_path), schema)
    assert found.rdd.getNumPartitions() > 5
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_rows_that_do_not_fit_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,n\nx,1\ny,z\n")
    schema = StructType([StructField("id", StringType()), StructField("n", LongType())])
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path), schema).collect()
    (tmp_path / "a.csv").write_text("id,m\nx,1\n")
    with pytest.raises(Exception, match="not the header"):
        read_csv(spark, str(tmp_path), schema).collect()
    (tmp_path / "a.csv").write_text("id,n\n\nx,1\n,\n")
    assert [tuple(r) for r in read_csv(spark, str(tmp_path), schema).collect()] == [("x", 1), (None, None)]

"""Scans of raw tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablecraft.schemas import RAW_TABLES
from tablecraft.sources.csv_records import read_records

#: What the CSV reader gives for a quoted empty value, to tell it from a missing one.
QUOTED_EMPTY = "\x02empty\x03"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema.

    Column pruning and filter pushdown reach the Parquet reader because the
    scan is left lazy; callers select and filter after this call.
    """
    declared = schema if schema is not None else RAW_TABLES[name]
    return spark.read.schema(declared).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Import a CSV export with a declared schema; rows that do not fit fail the read.

    Values may hold commas, quotes (doubled) and line breaks, and keep their outer spaces.
    An empty value is NULL, and a quoted empty one is the empty text. With ``header``, each
    file begins with the column names. Large files are read by many tasks.
    """
    options = {"mode": "FAILFAST", "multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', "emptyValue": QUOTED_EMPTY, "maxCharsPerColumn": "-1"}
    ddl = lambda kind: ", ".join(f"`{f.name}` {kind or f.dataType.simpleString()}" for f in schema)
    rows = read_records(spark, path)
    if header:
        found = F.from_csv("record", ddl("string"), options)
        named = reduce(and_, [F.lower(found.getField(f.name)) == f.name.lower() for f in schema])
        wrong = F.raise_error(F.concat(F.lit("not the header of this table: "), "record")).cast("boolean")
        rows = rows.where(F.when(~F.col("first"), True).when(named, False).otherwise(wrong))
    rows = rows.select(F.from_csv("record", ddl(None), options).alias("row")).select("row.*")
    texts = {f.name: F.when(F.col(f"`{f.name}`") != QUOTED_EMPTY, F.col(f"`{f.name}`")).when(F.col(f"`{f.name}`").isNotNull(), "") for f in schema if isinstance(f.dataType, StringType)}
    return rows.withColumns(texts)


#: Columns whose header in exported files differs from their name.
EXPORT_HEADERS = {"call_duration_in_minutes": "call duration in minutes"}


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Raw table ``name`` from exported CSV files with headers, with the columns and types that the jobs expect."""
    schema = RAW_TABLES[name]
    header = StructType([StructField(EXPORT_HEADERS.get(f.name, f.name), f.dataType) for f in schema])
    return read_csv(spark, path, header).toDF(*schema.names)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType) -> DataFrame:
    """Typed table from literal rows (seed data, small lookup tables)."""
    return spark.createDataFrame(list(rows), schema)

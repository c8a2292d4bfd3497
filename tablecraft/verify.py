"""Comparing a Spark result with the same result computed by DuckDB.

DuckDB reads the raw Parquet files directly, as views named after the tables,
and runs the analysis's reference SQL. Rows are compared as bags (order
ignored), with a relative tolerance on floating point values.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame

from tablecraft.schemas import RAW_TABLES

# DuckDB type names for the Spark types used in results.
_SPARK_TO_DUCKDB = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}


def duckdb_connection(root: str):
    """In-memory DuckDB with one view per raw table present under ``root``."""
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _duck_type(spark_type: str) -> str:
    if spark_type.startswith("decimal"):
        return spark_type.upper().replace(" ", "")
    return _SPARK_TO_DUCKDB.get(spark_type, spark_type.upper())


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df: DataFrame, con, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    problems: list[str] = []
    spark_cols = [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]
    rel = con.sql(sql)
    duck_cols = list(zip(rel.columns, [str(t) for t in rel.types]))
    expected_cols = [(n, _duck_type(t)) for n, t in spark_cols]
    if [(n, t.upper()) for n, t in duck_cols] != [(n, t.upper()) for n, t in expected_cols]:
        problems.append(f"schema: spark {expected_cols} vs sql {duck_cols}")
    got = sorted((tuple(_norm(v) for v in row) for row in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=_sort_key)
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} vs sql {len(want)}")
    mismatched = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_close(x, y) for x, y in zip(g, w))]
    if mismatched:
        problems.append(f"{len(mismatched)} differing rows, first: spark {mismatched[0][0]} vs sql {mismatched[0][1]}")
    return problems

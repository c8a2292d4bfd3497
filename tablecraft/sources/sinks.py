"""Writing result tables.

A written table is read back and returned, so the caller continues from the
stored files instead of recomputing the lineage that produced them.

Writes never replace existing files: without an explicit path a table goes to
a new run folder under the session's shared table area, and an explicit path
must not exist yet (unless the caller asks for another save mode).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablecraft.session import table_path


def new_run_path(df: DataFrame, name: str) -> str:
    """A folder for one run's copy of table ``name`` in the shared table area."""
    run = f"run-{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"
    return f"{table_path(df.sparkSession, name)}/{run}"


def write_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    group_rows: int | None = None,
) -> DataFrame:
    """Store ``df`` as Parquet and return the stored table.

    ``path`` defaults to a new run folder under the shared table area. The
    target must not be a path that ``df`` itself reads. A task holds a whole row
    group in memory when it writes and reads; where rows are megabytes long,
    ``group_rows`` limits their number in one.
    """
    spark = df.sparkSession
    target = path if path is not None else new_run_path(df, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def stage(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Working copy of a raw table, so that cleaning never touches the original."""
    return write_table(df, name, path=path)


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union of a table and new rows, matched by column name."""
    return df.unionByName(rows)

"""Joining a large fact table to a small dimension.

A dimension is broadcast only after its row count has been checked against a
bound. The check is a plain count: each task counts its rows and sends one
partial count, and a file scan reads no column data for it. (A limit before
the count would instead move up to ``max_rows + 1`` rows from every task into
a single one.) Beyond the bound the join is left to the planner, which
shuffles both sides and, with adaptive execution, splits skewed partitions of
the fact side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

# Results of size checks of file-backed tables, by (input files, their total size in bytes, plan,
# bound). Parquet files are written once; a file rewritten in place under the same name almost always
# changes the total size, which makes the check run again.
_CHECKED: dict[tuple, bool] = {}


def _scan_bytes(df: DataFrame) -> int:
    """Plan-time size estimate of ``df``; for a file scan, the total length of its files (no job runs)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows, from a map-side partial count.

    The answer for a table read from files is remembered for the same files,
    total file size and plan; a table with new, other or resized files is
    checked again.
    """
    files = tuple(sorted(df.inputFiles()))
    key = (files, _scan_bytes(df), df.semanticHash(), max_rows) if files else None
    if key is not None and key in _CHECKED:
        return _CHECKED[key]
    small = df.count() <= max_rows
    if key is not None:
        _CHECKED[key] = small
    return small


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it is proven small, otherwise unchanged."""
    return F.broadcast(dim) if has_at_most(dim, max_rows) else dim

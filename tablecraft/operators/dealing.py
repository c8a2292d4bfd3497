"""Dealing the rows of large tables out to tasks of bounded size.

An aggregate with nearly as many groups as rows gains nothing from combining rows before the
shuffle: a task that reads a large file then only holds most of its rows in memory. Rows that
are dealt out by group first, to a number of tasks that follows their count, are grouped right
there, without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task gets, on average, at most.
TASK_ROWS = 500_000
#: A value is frequent from this part of a task's rows on, or from the smallest share of all rows that Spark looks for.
FREQUENT, LEAST_SHARE = 1 / 10, 1e-4


def tasks_for(*tables: DataFrame) -> int:
    """The number of tasks for the rows of all ``tables``. Counting a file scan reads no column data."""
    return 1 + sum(table.count() for table in tables) // TASK_ROWS


def frequent(table: DataFrame, column: str, tasks: int) -> DataFrame:
    """All values of ``column``, but NULL, that take up a good part of one of ``tasks``, and perhaps some others.

    There are at most ten for each task. They are found in one scan, without a shuffle of rows.
    """
    found = table.stat.freqItems([column], max(FREQUENT / tasks, LEAST_SHARE))
    return found.select(F.explode(f"{column}_freqItems").alias(column)).dropna()

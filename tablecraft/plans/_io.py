"""Loading the raw tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.sources.tables import read_table


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Lazy scans of the named raw tables under ``root``."""
    return [read_table(spark, root, name) for name in names]

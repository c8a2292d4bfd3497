"""Fixing the output schema of a job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELD = re.compile(r"\s*(\w+)\s+(\w+(?:\(\s*\d+\s*,\s*\d+\s*\))?)\s*(?:,|$)")


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """``"a bigint, b decimal(5,1)"`` -> ``[("a", "bigint"), ("b", "decimal(5,1)")]``."""
    fields = _FIELD.findall(spec)
    if not fields:
        raise ValueError(f"no columns in {spec!r}")
    return fields


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select exactly the columns of ``spec``, in order, cast to their declared types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in parse_columns(spec)])

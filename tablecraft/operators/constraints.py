"""Row rules checked before a table is stored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablecraft.sources.sinks import new_run_path


def rejection_reason(rules: Mapping[str, Column]) -> Column:
    """The first broken rule's reason, or NULL when a row passes every rule.

    ``rules`` maps a reason to the condition a valid row satisfies; a condition
    that is NULL counts as broken.
    """
    reason = None
    for text, ok in rules.items():
        broken = ~F.coalesce(ok, F.lit(False))
        reason = F.when(broken, F.lit(text)) if reason is None else reason.when(broken, F.lit(text))
    return reason


def split_valid(df: DataFrame, rules: Mapping[str, Column], reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with their reason). Every input row lands in exactly one."""
    tagged = df.withColumn(reason_col, rejection_reason(rules))
    accepted = tagged.filter(F.col(reason_col).isNull()).drop(reason_col)
    rejected = tagged.filter(F.col(reason_col).isNotNull())
    return accepted, rejected


def enforce(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Raise before any write if a row breaks a rule; otherwise return ``df`` unchanged.

    Counts the violations of all rules in one aggregate pass.
    """
    counts = df.agg(*[F.count_if(~F.coalesce(ok, F.lit(False))).alias(f"r{i}") for i, ok in enumerate(rules.values())])
    row = counts.first()
    broken = {text: row[f"r{i}"] for i, text in enumerate(rules) if row[f"r{i}"]}
    if broken:
        raise ValueError(f"rows break table rules: {broken}")
    return df


def write_enforced(df: DataFrame, name: str, rules: Mapping[str, Column], path: str | None = None, rows: int | None = None) -> DataFrame:
    """Store ``df`` as Parquet if all its rows keep the rules, and return the stored table; else raise and leave no table.

    ``rows`` is their expected number, if known. Everything is counted while writing, so ``df``
    is computed once. The files are written beside the table and moved into place when the
    counts are right. ``path`` must not exist yet; by default it is a new run folder.
    """
    spark, seen = df.sparkSession, Observation()
    broken = [F.count_if(~F.coalesce(ok, F.lit(False))).alias(f"r{i}") for i, ok in enumerate(rules.values())]
    target, unchecked = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path or new_run_path(df, name), new_run_path(df, f"{name}_unchecked")))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(f"{target} exists already")
    df.observe(seen, F.count("*").alias("rows"), *broken).write.parquet(unchecked.toString())
    counts = seen.get
    problems = {text: counts[f"r{i}"] for i, text in enumerate(rules) if counts[f"r{i}"]}
    if rows is not None and counts["rows"] != rows:
        problems[f"{rows} rows were expected, but {counts['rows']} arrived"] = abs(rows - counts["rows"])
    if not problems:
        files.mkdirs(target.getParent())
        if files.rename(unchecked, target):
            return spark.read.schema(df.schema).parquet(target.toString())
        problems["the table could not be moved into place"] = counts["rows"]
    files.delete(unchecked, True)
    raise ValueError(f"table {name} was not stored, with rows at fault: {problems}")

"""Cleaning steps as DataFrame -> DataFrame functions.

Raw tables are immutable inputs; each step returns a new lazy DataFrame.
Successive column rewrites collapse into one projection in the optimizer, so a
chain of these steps costs a single pass over the data. Steps that compare
rows (deduplication, duplicate audit, filling from peers) aggregate first, so
a heavily repeated key is combined on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.text import strict_number

# Rows generated per task when expanding a repeated group back into rows.
EXPANSION_CHUNK = 100_000


def nullify(df: DataFrame, sentinels: Mapping[str, Iterable[str]]) -> DataFrame:
    """Turn exact sentinel spellings (such as 'null' or '') into NULL, per column."""
    return df.withColumns(
        {
            name: F.when(F.col(name).isin(list(values)), F.lit(None).cast("string")).otherwise(F.col(name))
            for name, values in sentinels.items()
        }
    )


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns on rows where ``condition`` is true; other rows keep their values."""
    return df.withColumns(
        {name: F.when(condition, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is unknown stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces."""
    return df.withColumns({name: F.trim(F.col(name)) for name in columns})


def canonicalize(df: DataFrame, column: str, prefixes: Mapping[str, str]) -> DataFrame:
    """Fold spelling variants: a value starting with a prefix (case ignored) becomes its label."""
    value = F.col(column)
    rewritten = None
    for prefix, label in prefixes.items():
        test = F.lower(value).startswith(prefix.lower())
        rewritten = F.when(test, F.lit(label)) if rewritten is None else rewritten.when(test, F.lit(label))
    return df.withColumn(column, rewritten.otherwise(value))


def strip_trailing(df: DataFrame, column: str, char: str, prefix: str) -> DataFrame:
    """Remove every trailing ``char`` from values starting with ``prefix`` (exact case)."""
    value = F.col(column)
    return update_where(df, value.startswith(prefix), {column: F.rtrim(value, F.lit(char))})


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn exactly '' into NULL."""
    return nullify(df, {name: [""] for name in columns})


def drop_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where every one of ``columns`` is NULL."""
    return df.dropna(how="all", subset=list(columns))


def strip_units(df: DataFrame, column: str, units: Sequence[str], dtype: str) -> DataFrame:
    """Read numbers written with units ('23.4 km', '10minutes'): remove each unit text, trim, cast.

    Units are removed in the order given (put longer spellings first). Text
    that is still not a number fails the job; NULL stays NULL.
    """
    text = F.col(column)
    for unit in units:
        text = F.replace(text, F.lit(unit), F.lit(""))
    return df.withColumn(column, strict_number(F.trim(text), dtype, F.col(column), column))


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key (all columns by default); NULL equals NULL.

    Runs as a hash aggregate with a map-side partial step, so a key repeated a
    billion times is reduced to one row per task before the shuffle.
    """
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def expand_counts(df: DataFrame, count_col: str, first: int, out_col: str, chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """One row per number ``first .. count_col`` of each input row, in chunks.

    Each input row is first split into chunks of at most ``chunk`` numbers, and
    the chunks are redistributed before being expanded, so a group with a huge
    count is expanded by many tasks instead of one.
    """
    chunk_starts = F.sequence(F.lit(first), F.col(count_col), F.lit(chunk))
    chunks = df.filter(F.col(count_col) >= first).withColumn("_chunk_start", F.explode(chunk_starts))
    chunks = chunks.repartition("_chunk_start", *[c for c in df.columns if c != count_col])
    numbers = F.sequence(F.col("_chunk_start"), F.least(F.col("_chunk_start") + (chunk - 1), F.col(count_col)))
    return chunks.withColumn(out_col, F.explode(numbers)).drop("_chunk_start")


def find_duplicates(df: DataFrame, keys: Sequence[str] | None = None, number_col: str = "row_num") -> DataFrame:
    """The surplus copies of rows that are identical on ``keys`` (all columns by default).

    A group of k identical rows yields k - 1 rows numbered 2..k; NULL matches
    NULL. Groups are counted with a partial aggregate, then only the surplus is
    expanded back into rows.
    """
    cols = list(keys) if keys else df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1)
    surplus = expand_counts(counted, "_copies", 2, number_col)
    return surplus.select(*cols, F.col(number_col).cast("int").alias(number_col))


def fill_from_peers(df: DataFrame, key: str, column: str, donors: DataFrame | None = None) -> DataFrame:
    """Fill NULL ``column`` values with the smallest non-NULL value among rows of the same key.

    ``donors`` (default: ``df`` itself) supplies the values. Rows with a NULL
    key are not filled. The donor table is aggregated to one row per key
    before the join, so a key shared by many rows costs one lookup row.
    """
    source = donors if donors is not None else df
    lookup = (
        source.filter(F.col(key).isNotNull() & F.col(column).isNotNull())
        .groupBy(key)
        .agg(F.min(column).alias("_peer_value"))
    )
    joined = df.join(lookup, on=key, how="left")
    return joined.withColumn(column, F.coalesce(F.col(column), F.col("_peer_value"))).drop("_peer_value").select(
        *df.columns
    )

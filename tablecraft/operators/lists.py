"""Comma-separated lists stored as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.text import split_items


def explode_list(
    df: DataFrame, column: str, out_col: str, max_items: int | None = None, trim: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per item of a comma list, for rows where the list is not NULL.

    ``max_items`` reads only the first items of each list; items are trimmed
    unless ``trim`` is false. The explode is a generator inside the scan stage:
    no join to a numbers table and no shuffle.
    """
    return df.filter(F.col(column).isNotNull()).select(
        *keep, F.explode(split_items(F.col(column), max_items, trim)).alias(out_col)
    )


def item_frequencies(df: DataFrame, column: str, out_col: str, max_items: int | None = None) -> DataFrame:
    """How often each trimmed item occurs over all lists, repeats within a list included."""
    items = explode_list(df, column, out_col, max_items=max_items)
    return items.groupBy(out_col).agg(F.count(F.lit(1)).alias("count"))


def ordered_concat(df: DataFrame, group: list[str], column: str, sep: str, out_col: str) -> DataFrame:
    """Concatenate a group's values, sorted in their own type (numbers numerically), as text.

    Meant for groups of bounded size (a recipe, a list of a dimension's ids):
    each group's values are gathered into one array.
    """
    values = F.sort_array(F.collect_list(F.col(column)))
    return df.groupBy(*group).agg(F.array_join(F.transform(values, lambda v: v.cast("string")), sep).alias(out_col))

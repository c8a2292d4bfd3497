"""Per-key extremes, ranks and running totals.

Per-key "first" and "latest" rows are computed with aggregates rather than a
window, because an aggregate is combined on the map side: one key holding a
third of all rows still leaves one row per task before the shuffle. When the
sort columns are dates and whole numbers they are packed into one exact
decimal whose order is their lexicographic order, so the aggregate is a hash
aggregate; other sort columns use ``min(struct(...))``, a sort aggregate. Windows are applied only to tables that have first
been reduced to distinct sort keys, so a window partition is bounded by the
number of distinct keys (calendar days, menu items, distinct totals), not by
the number of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import stored


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the smallest ``order`` tuple (ties broken by the order's later items).

    Returns the keys, then the order columns and ``carry`` columns of the chosen row.
    Rows with a NULL order column are not candidates; a key with no candidate
    gets NULLs.
    """
    return _extreme_per_key(df, keys, order, carry, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the largest ``order`` tuple."""
    return _extreme_per_key(df, keys, order, carry, F.max)


_PACKABLE_BITS = {"date": 32, "int": 32, "bigint": 64}
_MAX_PACKED_BITS = 125


def _packable(df: DataFrame, order, carry) -> list[tuple[str, int]] | None:
    """(column, bits) of each order column when all fit one decimal key, else None."""
    if carry or not all(isinstance(c, str) for c in order):
        return None
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    fields = [(c, _PACKABLE_BITS.get(types.get(c, ""), 0)) for c in order]
    if any(bits == 0 for _, bits in fields) or sum(bits for _, bits in fields) > _MAX_PACKED_BITS:
        return None
    return fields


def _big(n: int) -> Column:
    return F.lit(Decimal(n)).cast("decimal(38,0)")


def _pack(df: DataFrame, fields: list[tuple[str, int]]):
    """One exact decimal whose order is the lexicographic order of the fields (NULL if any is NULL)."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    packed = _big(0)
    for name, bits in fields:
        raw = F.unix_date(F.col(name)) if types[name] == "date" else F.col(name)
        shifted = raw.cast("decimal(38,0)") + _big(2 ** (bits - 1))
        packed = packed * _big(2**bits) + shifted
    return packed


def _unpack(packed, df: DataFrame, fields: list[tuple[str, int]]) -> list:
    """Inverse of ``_pack``: the original columns, in order."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    out = []
    rest = packed
    for name, bits in reversed(fields):
        base = _big(2**bits)
        part = F.pmod(rest, base)
        rest = ((rest - part) / base).cast("decimal(38,0)")
        value = (part - _big(2 ** (bits - 1))).cast("bigint")
        if types[name] == "date":
            value = F.date_from_unix_date(value.cast("int"))
        else:
            value = value.cast(types[name])
        out.append(value.alias(name))
    return list(reversed(out))


def _extreme_per_key(df, keys, order, carry, agg) -> DataFrame:
    fields = _packable(df, order, carry)
    if fields is not None:
        # Integral and date order columns are packed into one exact decimal, which keeps their
        # lexicographic order and lets Spark use a hash aggregate (a struct forces a sort aggregate).
        best = df.groupBy(*keys).agg(agg(_pack(df, fields)).alias("_best"))
        return best.select(*[F.col(k) for k in keys], *_unpack(F.col("_best"), df, fields))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(c).alias(c) for c in carry]
    complete = F.when(F.greatest(*[c.isNull().cast("int") for c in order_cols], F.lit(0)) == 0, F.struct(*fields))
    best = df.groupBy(*keys).agg(agg(complete).alias("_best"))
    names = [c if isinstance(c, str) else f"_o{i}" for i, c in enumerate(order)]
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best._o{i}").alias(names[i]) for i in range(len(order))]
    out += [F.col(f"_best.{c}").alias(c) for c in carry]
    return best.select(*out)


def dense_rank_by_value(
    df: DataFrame, group: Sequence[str], value: str, rank_col: str = "ranking", descending: bool = True
) -> DataFrame:
    """Dense rank of ``value`` within each group; NULL values rank after every number.

    The rank of a value depends only on the distinct values of its group, so
    the window runs over distinct (group, value) pairs and the ranks are joined
    back. A group with many rows but few distinct values stays small.
    """
    distinct_values = df.select(*group, value).distinct()
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    ranks = distinct_values.withColumn(rank_col, F.dense_rank().over(Window.partitionBy(*group).orderBy(order)))
    condition = None
    for c in [*group, value]:
        eq = F.col(f"rows.{c}").eqNullSafe(F.col(f"ranks.{c}"))
        condition = eq if condition is None else condition & eq
    joined = df.alias("rows").join(ranks.alias("ranks"), on=condition, how="inner")
    return joined.select(
        *[F.col(f"rows.{c}") for c in df.columns], F.col(f"ranks.{rank_col}").cast("int").alias(rank_col)
    )


def top_k_dense(
    df: DataFrame, group: Sequence[str], value: str, k: int, rank_col: str = "ranking"
) -> DataFrame:
    """Rows whose dense rank of ``value`` (largest first) within the group is at most ``k``; ties kept."""
    ranked = dense_rank_by_value(df, group, value, rank_col)
    return ranked.filter(F.col(rank_col) <= k)


def running_total(df: DataFrame, order: str, value: str, out_col: str) -> DataFrame:
    """Cumulative sum of ``value`` over all rows whose ``order`` is less than or equal.

    Meant for a table already reduced to one row per period (months), so the
    single unpartitioned window holds one row per period.
    """
    window = Window.orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out_col, F.sum(value).over(window))


def weighted_rank(
    keys: DataFrame, partition: Sequence[str], order: Sequence[str], weight: str, out_col: str
) -> DataFrame:
    """SQL ``RANK()`` of raw rows, computed on a table of distinct rows with their counts.

    ``keys`` holds distinct rows (possibly finer than ``order``) with the number
    of raw rows each stands for in ``weight``. A row's rank is one plus the
    weight of rows that sort strictly before it: the running weight including
    all rows tied with it, minus the weight of its ties, plus one.
    """
    running = Window.partitionBy(*partition).orderBy(*order)
    ties = Window.partitionBy(*partition, *order)
    rank = F.sum(weight).over(running) - F.sum(weight).over(ties) + 1
    return keys.withColumn(out_col, rank.cast("int"))


RANKS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, ties: str = "row_number", rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank_col`` in ``order`` within their group is at most ``k``.

    ``ties`` names how equal rows are ranked: one after the other (``row_number``; complete the
    order for a repeatable choice), alike with a gap after them (``rank``) or without (``dense_rank``).
    Spark drops what is not among a task's own best before the shuffle, so a group of any
    size arrives as ``k`` rows from each task, and ties.
    """
    rank = RANKS[ties]().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def running_totals(df: DataFrame, order: str, values: Sequence[str], descending: bool = False) -> DataFrame:
    """Sums of ``values`` over all rows up to each different ``order``, where these may be very many.

    Returns one row for each different ``order``, with every value's sum so far in place of the
    value. The rows are dealt into ranges of ``order``, each of which is summed by a task of its
    own, and gets the totals of the ranges before it. They are stored in between, because
    Spark draws new limits whenever it deals out ranges. NULL values add nothing, and a NULL
    order is the smallest.
    """
    along = F.col(order).desc() if descending else F.col(order).asc()
    totals = df.groupBy(order).agg(*[F.sum(v).alias(v) for v in values])
    ranges = stored(totals.repartitionByRange(along).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(*[F.sum(v).alias(v) for v in values]).select("_range", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy("_range").orderBy(along).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranges.select("_range", order, *[F.sum(v).over(within).alias(v) for v in values])
    return summed.join(F.broadcast(offsets), "_range").select(order, *[(F.coalesce(v, F.lit(0)) + F.col(f"_before_{v}")).alias(v) for v in values])

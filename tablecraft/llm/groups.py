"""Shared steps of the pair-finding operators: comparing the rows of a bucket, and connected components.

A bucket may hold any share of all rows. ``tiled`` cuts crowded buckets into square
tiles of bounded size, so that many tasks share the comparisons of one bucket, and
``whole_groups`` hands a task's sorted rows on in batches of complete tiles. What a
tile reports is at most a few rows for each of its rows, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.joins import bounded_broadcast
from tablecraft.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder, without its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_same(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal columns, where null equals null; the right side adds its other columns."""
    names = {c: unused(left, f"right_{c}") for c in on}
    right = right.withColumnsRenamed(names)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()])
    return left.join(right, same, how).drop(*names.values())


def rank_by_bucket(rows: DataFrame, groups: Sequence[str], bucket: Column, order: Sequence[str], output: str = "rank") -> DataFrame:
    """``rows`` with their rank (from 1) in ``order`` within ``groups``, where one group may hold all rows.

    ``bucket`` must not fall as ``order`` rises and have a few thousand values at most. Rows
    are ranked within their bucket, and the counts of the buckets before it are added.
    """
    b = unused(rows, "bucket")
    rows = rows.withColumn(b, bucket)
    counts = rows.groupBy(*groups, b).count()
    before = Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    n = unused(rows, "before")
    offsets = counts.select(*groups, b, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(n))
    within = F.row_number().over(Window.partitionBy(*groups, b).orderBy(*order))
    return join_same(rows.withColumn(output, within), offsets, [*groups, b]).withColumn(output, F.col(output) + F.col(n)).drop(b, n)


def tiled(rows: DataFrame, bucket: Sequence[str], spread: Column, most: int) -> DataFrame:
    """``rows`` with columns ``low``, ``high`` and ``side`` that deal each bucket's comparisons into tiles.

    A bucket of up to ``most`` rows is one tile, (0, 0). A larger one is cut into parts of
    about ``most`` rows by the hash ``spread``; tile (p, p) compares the rows of part p with
    each other, and tile (p, q) those of part p (side 0) with those of part q (side 1). So
    every pair of a bucket meets in exactly one tile. Rows are sorted by bucket and tile.

    ``rows`` is computed twice. The crowded buckets are counted first, because as long as
    they are few enough to broadcast, all rows are shuffled once only.
    """
    crowded = rows.groupBy(*bucket).count().where(F.col("count") > most).select(*bucket, F.ceil(F.col("count") / most).cast("int").alias("parts"))
    crowded = bounded_broadcast(stored(crowded))
    part = F.pmod(spread, F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = (
        rows.join(crowded, list(bucket), "left")
        .select(*rows.columns, F.coalesce(part, F.lit(0)).alias("part"), other.alias("other"))
        .select(*rows.columns, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), (F.col("part") > F.col("other")).cast("int").alias("side"))
    )
    tile = [*bucket, "low", "high"]
    return dealt.repartition(*tile).sortWithinPartitions(*tile, "side")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that never part a group, with the positions where their groups start."""
    kept: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        table = pa.Table.from_batches(kept)
        at = starts(table)
        if len(at) > 1:
            yield table.slice(0, at[-1]), at[:-1]
            kept = table.slice(at[-1]).combine_chunks().to_batches()
    if kept:
        table = pa.Table.from_batches(kept)
        yield table, starts(table)


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest position that each of ``n`` rows reaches over the links a[i]-b[i]."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        np.minimum.at(label, before, label)  # a row takes its former representative along
        label = label[label]
        if (label == before).all():
            break
    return label


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of undirected links between longs: (node, root), root the smallest node reached.

    Alternates two steps until nothing changes. Each links the neighbours of a node to its
    smallest neighbour: first those above the node, then those below it. The number of steps
    grows with the logarithm of the graph's size. A node that is its own root has no row.
    """
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    mark = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
    before = mark(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        upper = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = upper.groupBy("u").agg(F.min("v").alias("m"))
        lower = upper.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").unionByName(least.select("u", F.col("m").alias("v")))
        edges = stored(lower.distinct())
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))

"""Mixing sources to target weights with a time-varying curriculum.

**How much.** Each source has a share of the words, limited to a few times the words
it has; what a limited source leaves is shared out among the others by weight. A
source's documents are taken whole, all of them equally often, and some once more:
how many of each size follows from one pass over the source's sizes that carries the
rounding error along, and which ones from a hash.

**When.** A source's weight runs linearly over training, from ``1 + tilt`` to
``1 - tilt`` times its mean. Integrating it gives the words due by any time; inverting
that gives each copy's training position, from the share of its source's words that
come before it: a running sum in the order of a second hash, so that a document's time
does not depend on whether it was chosen. Sorting by position by range puts the mix in
training order.

Sizes are words: stretches without ASCII white space (null: 0). Reruns agree, as all
choices follow hashes of key and text. Repeated rows are chosen together, for the same
positions. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.groups import join_same, stored, unused
from tablecraft.operators.joins import bounded_broadcast

#: Weights given to the sources in order, over and over, and how each one's weight tilts towards the start.
WEIGHTS = (5.0, 2.0, 1.0)
TILTS = (0.5, 0.0, -0.5)
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target words of each source from its total: sizes (source, source_size) to (..., tilt, target).

    Each target is the smaller of ``most`` times the source's size and its weight times a
    common level. Sources reach their limit in the order of limit over weight, so the level
    follows from running sums in that order. The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int"))
    each = sizes.select("*", pick(weights).alias("weight"), pick(tilts).alias("tilt"), (most * F.col("source_size")).cast("double").alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = each.withColumn("level", left / F.sum("weight").over(after))
    free = F.col("limit") > F.col("level") * F.col("weight")
    # The level is that of the first source within its limit; for later ones the expression is lower.
    level = level.withColumn("level", F.max(F.when(free, F.col("level"))).over(whole))
    return level.select("source", "source_size", "tilt", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def copies_by_size(sizes: pd.DataFrame) -> pd.DataFrame:
    """How often a source takes its documents of each size: all ``copies`` times, ``extra`` of them once more."""
    sizes = sizes.sort_values("size", ascending=False)
    total, target = int(sizes["source_size"].iloc[0]), float(sizes["target"].iloc[0])
    copies = int(target / total + 1e-9) if total else 1
    share, owed, extra = (max(target / total - copies, 0.0) if total else 0.0), 0.0, []
    for size, count in zip(sizes["size"].tolist(), sizes["documents"].tolist()):
        owed += share * count * size
        extra.append(min(max(round(owed / size), 0), count) if size else round(share * count))
        owed -= extra[-1] * size
    return sizes.assign(copies=copies, extra=np.array(extra, np.int64))


def turn(chance: Column) -> Column:
    """Place of a document in its source's order, independent of ``chance``."""
    return F.xxhash64(chance, F.lit("turn"))


def running_sum(rows: DataFrame, groups: Sequence[str], order: str, amount: Column) -> DataFrame:
    """``rows`` with ``so_far``, the sum of ``amount`` in the group up to the row, and ``whole``, that of the group.

    ``order`` holds hashes. Their leading bits cut each group into buckets, so that a group of any size is shared out.
    """
    rows = rows.withColumns({"amount": amount, "bucket": F.shiftright(order, 52)})
    sums = rows.groupBy(*groups, "bucket").agg(F.sum("amount").alias("sum"))
    alike = Window.partitionBy(*groups)
    before = F.coalesce(F.sum("sum").over(alike.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.select(*groups, "bucket", before.alias("before"), F.sum("sum").over(alike).alias("whole"))
    within = F.sum("amount").over(Window.partitionBy(*groups, "bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = join_same(rows.withColumn("so_far", within), sums, [*groups, "bucket"])
    return summed.withColumn("so_far", F.col("so_far") + F.col("before")).drop("amount", "bucket", "before")


def plan_sizes(rows: DataFrame, weights: Sequence[float], tilts: Sequence[float], most: int) -> tuple[DataFrame, DataFrame]:
    """How often documents are taken, from rows (source, size, chance, same), ``same`` counting equal documents.

    The first table has a source's (source, source_size, tilt, target, copies): all its documents are taken
    ``copies`` times. The second has (source, size, bar): those whose ``chance`` is at most ``bar`` are taken once more.
    """
    sizes = rows.groupBy("source", "size").agg(F.sum("same").alias("documents"))
    targets = source_targets(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights, tilts, most)
    sizes = join_same(sizes, targets, ["source"])
    plan = stored(sizes.groupBy("source").applyInPandas(copies_by_size, sizes.select("*", F.lit(0).cast("long").alias("copies"), F.lit(0).cast("long").alias("extra")).schema))
    sources = plan.select("source", "source_size", "tilt", "target", "copies").distinct()
    every = plan.where("extra > 0 and extra = documents").select("source", "size", F.lit(2**63 - 1).alias("bar"))
    some = plan.where("extra > 0 and extra < documents").select("source", "size", "extra")
    ranked = running_sum(join_same(rows, some, ["source", "size"]), ["source", "size"], "chance", F.col("same"))
    last = ranked.where("so_far >= extra and so_far - same < extra").select("source", "size", F.col("chance").alias("bar"))
    return sources, stored(every.unionByName(last))


def placed(rows: DataFrame, weights: Sequence[float], tilts: Sequence[float], most: int) -> DataFrame:
    """Part of each document in the mix, from rows (source, size, chance, same): (source, size, chance, part)."""
    sources, bars = plan_sizes(rows, weights, tilts, most)
    once_more = F.coalesce((F.col("chance") <= F.col("bar")).cast("long"), F.lit(0))
    taken = join_same(join_same(rows, bars, ["source", "size"], "left"), bounded_broadcast(sources), ["source"])
    taken = taken.withColumns({"copies": F.col("copies") + once_more, "order": turn(F.col("chance"))}).drop("bar")
    words = F.col("size") * F.col("same")
    # Documents with equally many copies run through all their words once per copy, so each such run is even, and so is their sum.
    taken = running_sum(taken, ["source", "copies"], "order", words)
    first = F.when(F.col("whole") > 0, (F.col("so_far") - words / 2) / F.col("whole")).otherwise(F.col("order") / 2.0**64 + 0.5)
    each = F.transform(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1), lambda i: position((i + F.col("first")) / F.col("copies"), F.col("tilt")))
    positions = F.when(F.col("copies") > 0, each).otherwise(F.array().cast("array<double>")).alias("positions")
    return taken.withColumn("first", first).select("source", "size", "chance", F.struct("size", "source_size", "target", "copies", positions).alias("part"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS, most: int = MOST_REPEATS, output: str = "mix") -> DataFrame:
    """``docs`` with their part in the mix in column ``output`` (replacing one of that name).

    It holds the document's ``size``, its source's ``source_size`` and ``target``, how many
    ``copies`` of it the mix takes (0: none), and the training ``positions`` of those copies,
    from 0 to 1. The mix is planned on sizes and hashes; texts are joined to it once.
    """
    docs = docs.drop(output)
    name = {c: unused(docs, f"mix_{c}") for c in ("source", "size", "chance", "part")}
    sized = docs.withColumns({name["source"]: F.col(source), name["size"]: word_count(F.col(text)), name["chance"]: F.xxhash64(F.col(key), F.col(text))})
    rows = sized.groupBy(*[F.col(name[c]).alias(c) for c in ("source", "size", "chance")]).agg(F.count("*").alias("same"))
    parts = placed(stored(rows), weights, tilts, most).withColumnsRenamed(name)
    mixed = join_same(sized, parts, [name["source"], name["size"], name["chance"]])
    return mixed.withColumn(output, F.col(name["part"])).drop(*name.values())


def in_training_order(docs: DataFrame, at: str = "position", **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for every copy taken, with its training position in column ``at``, sorted by it."""
    docs = docs.drop(at)
    part = unused(docs, "mix")
    return mix(docs, output=part, **options).select(*docs.columns, F.explode(F.col(part)["positions"]).alias(at)).orderBy(at)


def position(share: Column, tilt: Column) -> Column:
    """Time by which a source has given ``share`` of its words, its weight running from 1 + tilt to 1 - tilt."""
    # Words due by time t are t + tilt * (t - t^2); this form of the root also holds for a tilt of 0.
    rise = 1 + tilt
    return 2 * share / (rise + F.sqrt(rise * rise - 4 * tilt * share))

"""The row nearest in time to each anchor: the first after it, or the last before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_to_anchor(anchors: DataFrame, rows: DataFrame, key: str, at: str, time: str, carry: Sequence[str] = (), after: bool = True, same_time: bool = True, largest: bool = False, by_month: bool = False) -> DataFrame:
    """``anchors`` with ``time`` and ``carry`` of the row of the same ``key`` nearest to ``at``, NULL where there is none.

    The row may lie at the anchor's very time unless ``same_time`` is false. Of several at one
    time the one with the smallest ``carry`` is taken, or the ``largest``.

    Both tables are put in one order of time, and each row is handed on to the anchors it
    comes next to. So neither the rows of a key nor its anchors are multiplied by each other.
    A key's rows are first reduced to one for each time. Where times are not dates, and a key
    may have any number of them, ``by_month`` sorts each month by itself and passes the last
    row of a month on to the next; this reads both tables twice.
    """
    pick = F.max if largest else F.min
    reduced = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(time).alias("_time")).agg(pick(F.struct(F.lit(0), *carry)).alias("_carried"))
    reduced = reduced.withColumn("_row", F.struct(F.col("_time").alias(time), "_carried")).drop("_carried")
    events = anchors.select(F.col(key).alias("_key"), F.col(at).alias("_time"), F.struct("*").alias("_anchor")).unionByName(reduced, allowMissingColumns=True)
    spans = ["_key", "_span"] if by_month else ["_key"]
    events = events.withColumn("_span", F.trunc(F.col("_time").cast("date"), "month")) if by_month else events
    along = (lambda c: F.col(c).desc()) if after else (lambda c: F.col(c).asc())
    # At one time, what comes first in this order is seen by what follows.
    first = F.col("_anchor").isNotNull() if same_time else F.col("_anchor").isNull()
    seen = Window.partitionBy(*spans).orderBy(along("_time"), first).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_near", F.last("_row", ignorenulls=True).over(seen)).where("_anchor is not null")
    if by_month:
        edge = (F.min_by if after else F.max_by)("_row", F.when(F.col("_row").isNotNull(), F.col("_time")))
        earlier = Window.partitionBy("_key").orderBy(along("_span")).rowsBetween(Window.unboundedPreceding, -1)
        edges = events.groupBy(*spans).agg(edge.alias("_edge")).select(*spans, F.last("_edge", ignorenulls=True).over(earlier).alias("_outer"))
        found = found.join(edges, spans, "left").withColumn("_near", F.coalesce("_near", "_outer"))
    near = F.when(F.col("_key").isNotNull() & F.col("_time").isNotNull(), F.col("_near"))
    return found.select("_anchor", near.alias("_near")).select("_anchor.*", F.col(f"_near.`{time}`").alias(time), *[F.col(f"_near._carried.`{c}`").alias(c) for c in carry])

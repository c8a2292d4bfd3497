"""Dealing documents into shards that all have the corpus's mixture of sources.

Within each source the rows are shuffled by a seeded hash and ranked; a row's
fractional rank is its rank over its source's number of rows. Sorted by fractional
rank, every stretch holds the sources in proportion, so cutting that order into equal
parts gives shards of the same mixture whose row counts differ by one at most.

No source is ever in one task: ranks are taken within hash buckets. Null sources are a
source of their own. Repeated rows get slots of their own. Everything runs as Spark
SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.groups import join_same, rank_by_bucket, stored, unused


def proportional_shards(rows: DataFrame, shards: int, source: str = "source", shuffle_by: Sequence[str] = ("doc_id",), seed: int = 0) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot`` in it (from 0, without gaps); columns of these names are replaced.

    ``shuffle_by`` names the columns that tell rows apart. All columns of ``rows`` are
    stored and shuffled, so give it keys and sizes and leave texts out.
    """
    rows = rows.drop("shard", "slot")
    chance, rank, count, at = (unused(rows, c) for c in ("chance", "rank", "count_of_source", "fraction"))
    rows = stored(rows.withColumn(chance, F.xxhash64(F.lit(seed), *shuffle_by)))
    counts = rows.groupBy(source).agg(F.count("*").alias(count))
    ranked = rank_by_bucket(rows, [source], F.shiftright(chance, 52), [chance, *shuffle_by], rank)
    placed = join_same(ranked, counts, [source]).withColumn(at, (F.col(rank) - 0.5) / F.col(count))
    placed = rank_by_bucket(placed.drop(rank, count), [], F.floor(F.col(at) * 4096), [at, source, chance, *shuffle_by], rank)
    total = rows.count()
    placed = placed.withColumn(rank, F.col(rank) - 1).withColumn("shard", F.expr(f"cast(`{rank}` * {shards} div {max(total, 1)} as int)"))
    return placed.withColumn("slot", F.expr(f"`{rank}` - (shard * {total}L + {shards - 1}) div {shards}")).drop(chance, rank, at)

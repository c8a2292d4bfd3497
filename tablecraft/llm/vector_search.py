"""Exact top-k search by inner product with ball trees.

The candidates are dealt into shards by hash, and each shard is a ball tree. A query
visits the nodes of a tree in the order of their upper bound, the inner product with
the ball's centre plus the query's length times the radius, and stops when the best
bound left is below its k-th score.

The k-th scores are shared between shards: every query first searches one shard, and
what it finds there is the bar that all the other shards start from. Queries come in
blocks, so neither side has to fit into one task, whatever its size.

Vectors are rounded down to integers after scaling, so scores are exact; those that
64 bits can't hold count as the largest, or least, that they can. Ties go to the
smaller key. Vectors that are null or hold null or non-finite components, and rows with a
null key, take no part; a query is not its own candidate. Equal rows count once. Vectors
of different lengths are not compared.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.groups import stored

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 256
LARGEST = 2**63 - 1
FOUND = "query_id long, vec_id long, score long"


class Ball(NamedTuple):
    """A node: its centre and radius, and either two children or the rows of a leaf."""

    centre: np.ndarray
    radius: float
    children: tuple[Ball, Ball] | None
    rows: np.ndarray


def ball_tree(x: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Ball:
    """Tree over the given rows of ``x``, halved again and again along the line between two far points."""
    points = x[rows]
    centre = points.mean(axis=0)
    radius = float(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))
    if len(rows) <= leaf_rows or radius == 0:
        return Ball(centre, radius, None, rows)
    a = points[((points - centre) ** 2).sum(axis=1).argmax()]
    b = points[((points - a) ** 2).sum(axis=1).argmax()]
    order = np.argsort(points @ (b - a), kind="stable")
    half = len(rows) // 2
    return Ball(centre, radius, (ball_tree(x, rows[order[:half]], leaf_rows), ball_tree(x, rows[order[half:]], leaf_rows)), rows)


def products(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, held to what 64 bits can hold."""
    about = x.astype(float) @ query.astype(float)
    # Sums of integers wrap around, so they are exact whenever the result fits.
    return np.where(about >= 2.0**63, LARGEST, np.where(about <= -(2.0**63), -LARGEST, x @ query))


def search(tree: Ball, x: np.ndarray, keys: np.ndarray, query: np.ndarray, own: int, k: int, bar: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys and scores of the k best candidates that reach ``bar``, best first.

    ``x`` and ``query`` are integers, or floats if these hold all scores exactly.
    """
    scores_of = np.matmul if x.dtype == float else products
    length = float(np.linalg.norm(query.astype(float)))
    # Bounds are rounded, scores are integers: half a unit, and more where numbers are large, keeps every tie.
    slack = 0.5 if x.dtype == float else 0.5 + 1e-12 * length * (float(np.linalg.norm(tree.centre)) + tree.radius)
    bound = lambda ball: float(query @ ball.centre) + length * ball.radius
    best, scores = np.empty(0, np.int64), np.empty(0, x.dtype)
    waiting = [(-bound(tree), 0, tree)]
    pushed = 0
    while waiting:
        least, _, ball = heapq.heappop(waiting)
        if -least < bar - slack:
            break
        if ball.children:
            for child in ball.children:
                pushed += 1
                heapq.heappush(waiting, (-bound(child), pushed, child))
            continue
        found = scores_of(x[ball.rows], query)
        good = np.flatnonzero(found >= bar)
        good = good[keys[ball.rows[good]] != own]
        if not len(good):
            continue
        best, scores = np.append(best, keys[ball.rows[good]]), np.append(scores, found[good])
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        if len(best) == k:
            bar = max(bar, scores[-1])
    return best, scores


def integers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null unless all are finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def shard_search(k: int):
    """Function that searches one shard for one block of queries, for use on co-grouped rows."""

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        none = np.empty(0, np.int64)
        found = [(none, none, none)]
        if len(candidates) and len(queries):
            rows = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            x, keys, q = rows(candidates), candidates["key"].to_numpy(), rows(queries)
            tree = ball_tree(x.astype(float), np.arange(len(x)))
            largest = lambda values: max(float(np.abs(values.astype(float)).max(initial=0)), 1.0)
            if x.shape[1] * largest(x) * largest(q) < 2**53:
                x, q = x.astype(float), q.astype(float)
            for own, query, bar in zip(queries["key"].to_pylist(), q, queries["bar"].to_pylist()):
                best, scores = search(tree, x, keys, query, own, k, -np.inf if bar is None else bar)
                found.append((np.full(len(best), own), best, scores.astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    return run


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256, shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best candidates of every query, all of them if there are fewer."""
    clean = lambda df: df.select(F.col(key).cast("long").alias("key"), integers(F.col(vector), scale).alias("vector")).where("key is not null and size(vector) > 0").distinct()
    x, q = stored(clean(candidates)), stored(clean(queries))
    shards, blocks = max(1, -(-x.count() // shard_rows)), max(1, -(-q.count() // block_queries))
    place = lambda n: F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")
    size = F.size("vector").alias("size")
    x = x.select("*", size, place(shards).alias("shard"))
    q = q.select("*", size, place(blocks).alias("block"), F.pmod(F.xxhash64("key", F.lit(1)), F.lit(shards)).cast("int").alias("home"))
    everywhere = x.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    group = ["size", "shard", "block"]

    def visit(asked: DataFrame) -> DataFrame:
        return everywhere.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(shard_search(k), FOUND)

    first = stored(visit(q.withColumn("shard", F.col("home")).withColumn("bar", F.lit(None).cast("long"))))
    # The k-th score so far; a query that has found fewer than k has no bar yet.
    bars = first.groupBy(F.col("query_id").alias("key")).agg(F.when(F.count("*") >= k, F.min("score")).alias("bar"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home")))
    rest = visit(q.join(bars, "key", "left").withColumn("shard", others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

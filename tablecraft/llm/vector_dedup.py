"""Near-duplicate embeddings by hashing to the E8 lattice.

Every vector is projected at random to a few times eight dimensions, and each eight are
decoded to the nearest point of the E8 lattice, the densest packing there is in eight
dimensions. The points together name a cell. The vector enters that cell and the
neighbouring cells that it lies closest to, in several tables with projections of their
own. Vectors that share a cell are compared by their cosine in double precision, so no
link falls below the threshold.

With two lattices a table, unrelated vectors share a cell about once in 800 pairs; with
one, at the same recall, about once in 45. More lattices and tables suit larger inputs.

Equal vectors are one row from the start. Vectors that share several cells are counted
in the first of them only, so a task returns sums and a few links, never its pairs.
Vectors of different lengths don't link, nor do those that are null, zero or hold null
or non-finite components. With the default parameters a pair at the threshold of 0.9 is
found with probability 0.98, a closer one more surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.groups import components, spanning, stored, tiled, whole_groups

TABLES = 8
LATTICES = 2
PROBES = 3
#: Distance unit of the lattice, for unit vectors of 64 dimensions.
WIDTH = 0.25
TILE_ROWS = 4096

#: The 240 shortest vectors of E8, which lead to a cell's neighbours.
STEPS = np.array(
    [v for v in product((-1.0, 0.0, 1.0), repeat=8) if np.abs(v).sum() == 2]
    + [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
)


def nearest_d8(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: where rounding gives an odd one, the worst coordinate rounds the other way."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest points of E8, which is D8 and D8 shifted by one half."""
    whole, half = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(unit: np.ndarray, tables: int, lattices: int, probes: int, width: float, seed: int = 0) -> np.ndarray:
    """Hashed cells that each unit vector enters: its own and its ``probes`` closest neighbours, table after table."""
    rng = np.random.default_rng(seed)
    n, size = unit.shape
    unit = np.pad(unit, ((0, 0), (0, max(0, 8 * lattices - size))))
    found = []
    for _ in range(tables):
        basis = np.linalg.qr(rng.normal(size=(unit.shape[1], 8 * lattices)))[0]
        mixer = rng.integers(0, 2**62, (lattices, 8)) * 2 + 1
        x = (unit @ basis / (width * np.sqrt(64 / unit.shape[1]))).reshape(-1, 8)
        own = nearest_e8(x)
        towards = ((x - own) @ STEPS.T).reshape(n, -1)
        closest = np.argpartition(-towards, probes - 1, axis=1)[:, :probes]
        # The hash is linear, so a step to a neighbour adds the step's own hash.
        home = (2 * own).astype(np.int64).reshape(n, -1) @ mixer.ravel() + rng.integers(2**62)
        steps = (mixer @ (2 * STEPS).astype(np.int64).T).ravel()
        found += [home[:, None], home[:, None] + steps[closest]]
    return (np.concatenate(found, axis=1) >> 32).astype(np.int32)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of an array column of equal lengths as doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and some not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def links(vectors: np.ndarray, copies: np.ndarray, entered: np.ndarray, cell: int, side: np.ndarray, crossing: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows' numbers of linked vectors that are counted in this cell, and the smallest position each row reaches.

    ``entered`` holds each row's cells by table. In a ``crossing`` tile only vectors of
    different sides are compared.
    """
    n = len(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    counts, a_all, b_all = np.zeros(n, np.int64), [], []
    for start in range(0, n, 512):
        close = unit[start : start + 512] @ unit.T >= threshold
        a, b = np.nonzero(close)
        a += start
        kept = (side[a] < side[b]) if crossing else (a < b)
        a, b = a[kept], b[kept]
        for i in range(0, len(a), 50_000):
            x, y = a[i : i + 50_000], b[i : i + 50_000]
            shared = (entered[x][:, :, :, None] == entered[y][:, :, None, :]).any(axis=3)
            first = np.where(shared, entered[x], np.iinfo(np.int32).max).min(axis=(1, 2)) == cell
            x, y = x[first], y[first]
            np.add.at(counts, x, copies[y])
            np.add.at(counts, y, copies[x])
            a_all.append(x)
            b_all.append(y)
    joined = (np.concatenate(a_all), np.concatenate(b_all)) if a_all else (np.empty(0, int), np.empty(0, int))
    return counts, spanning(*joined, n)


def near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9, tables: int = TABLES, lattices: int = LATTICES, probes: int = PROBES, width: float = WIDTH, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Every row's ``key``, ``n_links`` (other rows linked directly) and ``component_id`` (smallest key reachable, its own included)."""
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    good = usable(F.col("vector"))
    classes = rows.where(good).groupBy("vector").agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = matrix(part["vector"])
                found = cells(x / np.linalg.norm(x, axis=1)[:, None], tables, lattices, probes, width)
                yield part.append_column("entered", pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel())))

    narrow = classes.select("id", "copies", "vector")
    entered = narrow.mapInArrow(enter, narrow.select("*", F.array().cast("array<int>").alias("entered")).schema)
    dealt = tiled(entered.select("*", F.size("vector").alias("size"), F.explode(F.array_distinct("entered")).alias("cell")), ["size", "cell"], F.xxhash64("id"), tile_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["size", "cell", "low", "high"]):
            ids, copies, side, cell, low, high = (table[c].to_numpy() for c in ("id", "copies", "side", "cell", "low", "high"))
            vectors = table["vector"].combine_chunks()
            entered = table["entered"].combine_chunks().flatten().to_numpy().reshape(len(table), tables, -1)
            found = []
            for a, b in zip(starts, [*starts[1:], len(table)]):
                if b - a > 1:
                    counts, root = links(matrix(vectors[a:b]), copies[a:b], entered[a:b], cell[a], side[a:b], low[a] != high[a], threshold)
                    some = np.flatnonzero(counts)
                    found.append((ids[a:b][some], ids[a:b][root[some]], counts[some]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["id", "root", "links"])

    linked = stored(dealt.mapInArrow(compare, "id long, root long, links long"))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(linked, "id", "root").withColumnRenamed("node", "id")
    classes = classes.join(counts, "id", "left").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    names = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    known = classes.join(names, "root").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where(~good).select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return rows.where(good).join(known, "vector").select(F.col("key").alias(key), "n_links", "component_id").unionByName(alone)

"""Near-duplicate documents by SimHash, compared as bit planes.

A fingerprint has one bit for each bit of a 64-bit hash, set where over half of the
text's word shingles have it set. Documents are linked when their fingerprints differ
in at most ``radius`` bits, and near duplicates are the connected components.

Equal fingerprints are one row from the start, so copies cost nothing further. Cut into
``radius + 2`` bands of bits, two fingerprints within the radius agree on at least two
bands, so only those that share a pair of bands are compared. For a radius of 3 a pair
has 25 bits, which leaves some 600 of 20 billion fingerprints to compare with each
other; single bands would leave 300,000. The comparison is bit-sliced: 64
fingerprints lie across one machine word per bit, a carry-save counter of words adds
up all 64 distances at once, and a block is abandoned as soon as all of its counters
have passed the radius.

Words are stretches without ASCII white space, A-Z lower-cased. A text with fewer
words than a shingle is one shingle; an empty or null text has the fingerprint 0 and
links like any other. Repeated rows are in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.groups import components, spanning, stored, tiled, whole_groups
from tablecraft.sources import write_table

BITS = 64
SEED = 42
#: Fingerprints sharing a pair of bands that one task compares with each other.
TILE_ROWS = 8192


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every shingle of the text, repeats included."""
    found = text.lower().split()
    if len(found) <= words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found), SEED)] if found else [], np.uint64)
    parts = map(b" ".join, zip(*(found[i:] for i in range(words))))
    return np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array the bits set in over half of its hashes; 0 for an empty one."""
    result = np.zeros(len(hashes), np.uint64)
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    sizes, joined = sizes[full], np.concatenate(hashes)
    # Eight one-byte counters lie in a word; a run of 255 hashes cannot overflow them.
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    starts = np.repeat(np.cumsum(sizes) - sizes - 255 * first_run, runs) + 255 * np.arange(runs.sum())
    for bit in range(8):
        lanes = joined >> np.uint64(bit) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8), first_run, axis=0, dtype=np.int64)
        for byte in range(8):
            result[full] |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text as a long."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        done, waiting, size = [], [], 0
        for value in texts:
            waiting.append(shingle_hashes(value.as_py() or b"", shingle_words))
            size += len(waiting[-1])
            if size > 500_000:
                done.append(majority_bits(waiting))
                waiting, size = [], 0
        return pa.array(np.concatenate([*done, majority_bits(waiting)]).view(np.int64))

    return run(text.cast("binary"))


def close_pairs(values: np.ndarray, starts: np.ndarray, side: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of rows of one group that differ in at most ``radius`` bits; sides must differ where a group has both.

    ``values`` are uint64, sorted by group; ``starts`` are the groups' first positions.
    """
    n = len(values)
    ends = np.append(starts[1:], n)
    group = np.repeat(np.arange(len(starts)), ends - starts)
    two_sided = np.logical_or.reduceat(side == 1, starts) & np.logical_or.reduceat(side == 0, starts)
    # Row i is compared with the rows after it, or with all rows of the other side.
    begin = np.arange(1, n + 1)
    split = starts + np.add.reduceat(side == 0, starts)
    crossing = two_sided[group]
    begin = np.where(crossing, split[group], begin)
    end = np.where(crossing & (side == 1), begin, ends[group])
    blocks = -(-n // 64)
    bits = np.zeros((BITS, blocks * 64), np.uint8)
    bits[:, :n] = (values[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]).astype(np.uint8) & 1
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    first, last = begin // 64, np.where(end > begin, (end - 1) // 64, begin // 64 - 1)
    counts = np.maximum(last - first + 1, 0)
    found_i, found_j = [], []
    edges = np.searchsorted(np.cumsum(counts), np.arange(1_000_000, counts.sum(), 1_000_000)) if len(counts) else []
    for rows in np.split(np.arange(n), edges):
        c = counts[rows]
        row = np.repeat(rows, c)
        block = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c) + first[row]
        full = np.uint64(2**64 - 1)
        low = np.clip(begin[row] - 64 * block, 0, 63).astype(np.uint64)
        high = np.clip(64 * (block + 1) - end[row], 0, 63).astype(np.uint64)
        over = ~((full << low) & (full >> high))  # lanes outside the range count as far
        counter = carry_save_counter(radius, len(row))
        query = values[row]
        for bit in range(BITS):
            carry = planes[bit][block] ^ (np.uint64(0) - (query >> np.uint64(bit) & np.uint64(1)))
            for digit in counter:
                digit ^= carry
                carry &= ~digit
            over |= carry
            if bit % 8 == 7:
                near = over != full
                if not near.all():
                    row, block, over, query = row[near], block[near], over[near], query[near]
                    counter = [digit[near] for digit in counter]
                if not len(row):
                    break
        lanes = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") if len(row) else np.zeros((0, 64), np.uint8)
        at, lane = np.nonzero(lanes)
        found_i.append(row[at])
        found_j.append(64 * block[at] + lane)
    return np.concatenate(found_i), np.concatenate(found_j)


def carry_save_counter(radius: int, n: int) -> list[np.ndarray]:
    """Binary counters, one array per digit, that overflow at the count ``radius + 1``."""
    digits = (radius + 1).bit_length() if (radius + 1) & radius else radius.bit_length()
    start = 2**digits - (radius + 1)
    return [np.full(n, 2**64 - 1 if start >> d & 1 else 0, np.uint64) for d in range(digits)]


def band_pairs(radius: int) -> list[int]:
    """Masks, as signed 64-bit integers, of every two of ``radius + 2`` bands of bits."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    bands = [2**b - 2**a for a, b in zip(cuts, cuts[1:])]
    return [(a | b) - (2**BITS if (a | b) >> (BITS - 1) else 0) for a, b in combinations(bands, 2)]


def linked_fingerprints(fingerprints: DataFrame, radius: int, column: str = "fingerprint", tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    Every pair within the radius is found; a task returns only as many of its links as
    keep what they connect connected.
    """
    rows = fingerprints.select(F.col(column).alias("fingerprint")).distinct()
    parts = [F.struct(F.lit(i).alias("bands"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value")) for i, mask in enumerate(band_pairs(radius))]
    rows = rows.select("fingerprint", F.inline(F.array(*parts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bands", "value", "low", "high"]):
            values = table["fingerprint"].to_numpy()
            i, j = close_pairs(values.view(np.uint64), starts, table["side"].to_numpy(), radius)
            root = spanning(i, j, len(values))
            linked = np.flatnonzero(root != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], names=["a", "b"])

    return tiled(rows, ["bands", "value"], F.xxhash64("fingerprint"), tile_rows).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Every document's ``key``, its ``fingerprint`` and ``component_id``, the smallest key of its component."""
    rows = stored(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    return with_components(rows, radius).select(F.col("key").alias(key), "fingerprint", "component_id")


def with_components(rows: DataFrame, radius: int) -> DataFrame:
    """Rows (key, fingerprint, ...) with the smallest key of their component as ``component_id``."""
    roots = components(linked_fingerprints(rows, radius), "a", "b")
    classes = rows.groupBy("fingerprint").agg(F.min("key").alias("first_key")).join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    classes = classes.withColumn("root", F.coalesce("root", "fingerprint"))
    names = classes.join(classes.groupBy("root").agg(F.min("first_key").alias("component_id")), "root").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each component, the one of the smallest key (of several such rows, one).

    The rows are written once with their fingerprints and a row number, because neither
    the key nor the text need tell two rows apart.
    """
    numbered = write_table(docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint"), F.monotonically_increasing_id().alias("number")), "fingerprinted")
    rows = numbered.select("number", "fingerprint", "key")
    first = F.min(F.struct(F.col("key").isNull().alias("none"), "key", "number"))
    roots = components(linked_fingerprints(rows, radius), "a", "b").withColumnRenamed("node", "fingerprint")
    classes = rows.groupBy("fingerprint").agg(first.alias("first")).join(roots, "fingerprint", "left")
    kept = classes.groupBy(F.coalesce("root", "fingerprint").alias("root")).agg(F.min("first").alias("first")).select("first.number")
    return numbered.join(kept, "number", "left_semi").select("row.*")

"""Removing passages that an earlier document has as well.

A window is a number of consecutive words, 50 unless told otherwise. A word goes if it lies
in a window whose words also stand, in that order, in a document with a smaller key.

Most text repeats nothing, so windows aren't compared directly. Shorter runs of words, the
anchors, are hashed first, and only where they start at a position that is in a difference
cover of a period. Such a cover has two residues for every distance, that far apart. So
wherever two equal windows lie, an anchor of the one meets an anchor of the other at the
same offset. Anchors that only one document has are dropped. Around the others, matches are
extended: every whole window with such an anchor in it is hashed, and the smallest key that
has it decides. Of equal texts only the first goes through this, as the others are gone whole.

Words are stretches without ASCII white space, compared by case, by 64-bit hashes. A null or
empty text has none. Rows with one key count as one document: what repeats an earlier
document in one of them goes in all, at the same places. Rows without a key keep all their
words, and take none from others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.groups import stored

#: Difference covers by period: every distance below the period is that of two of its numbers.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
FACTOR = np.array([0x9E3779B97F4A7C15], np.uint64)
WHITE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of a text whose words are in memory at once, and rows that a task hands on at once.
PIECE, ROWS = 1 << 20, 1 << 20
#: Parts that the rows of one hash are dealt into.
PARTS = 16


def pieces(text: pa.Scalar) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    data, start = text.as_py() or b"", 0
    while start < len(data):
        gap = WHITE.search(data, start + PIECE)
        end = gap.end() if gap else len(data)
        yield data[start:end].split()
        start = end


def word_hashes(text: pa.Scalar) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in pieces(text))])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, by its start: put together from runs of 1, 2, 4, ... words."""
    count, whole, at = max(len(words) - size + 1, 0), 0, 0
    part, factor, length = words, FACTOR, 1
    while length <= size and count:
        if size & length:
            whole = whole * factor + part[at : at + count]
            at += length
        part, factor, length = part[:-length] * factor + part[length:], factor * factor, 2 * length
    return np.asarray(whole, np.uint64).view(np.int64) if count else np.empty(0, np.int64)


def hashed(docs: DataFrame, runs: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Rows (key, hash, at) of the runs of words that ``runs`` picks from each row (key, text as binary, ...)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, *columns = batch.columns
            rows, found, size = [], [], 0
            for row in range(len(batch)):
                found.append(runs(*(column[row] for column in columns)))
                rows.append(np.full(len(found[-1][0]), row))
                size += len(rows[-1])
                if size > ROWS or row == len(batch) - 1:
                    hashes, at = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([keys.take(pa.array(np.concatenate(rows))), pa.array(hashes), pa.array(at.astype(np.int32))], ["key", "hash", "at"])
                    rows, found, size = [], [], 0

    return docs.mapInArrow(each, f"key {docs.schema['key'].dataType.simpleString()}, hash long, at int")


def with_first(runs: DataFrame) -> DataFrame:
    """The rows of ``runs`` whose hash more than one key has, with the ``first`` of these keys.

    A hash may be that of a very common passage, so its rows are dealt into parts by key
    before they are joined with what was found about it.
    """
    runs = runs.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("int"))
    parts = F.bit_or(F.expr("shiftleft(1L, part)"))
    common = runs.groupBy("hash").agg(F.min("key").alias("first"), F.max("key").alias("last"), parts.alias("parts")).where("first < last")
    common = common.select("hash", "first", F.explode(F.expr(f"filter(sequence(0, {PARTS - 1}), p -> getbit(parts, p) = 1)")).alias("part"))
    return runs.join(common, ["hash", "part"]).drop("part")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Starts of the windows in rows (id, text) that a smaller key has too, by ``id``, a struct of the key.

    ``repeated`` is null where the whole text is a copy of that of a smaller key.
    """
    period = max(p for p in COVERS if 3 * p <= 2 * window or p == 1)
    anchor, cover = window - period + 1, np.isin(np.arange(period), COVERS[period])

    def anchors(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        hashes = run_hashes(word_hashes(text), anchor)
        at = np.flatnonzero(np.resize(cover, len(hashes)))
        return hashes[at], at

    def windows(text: pa.Scalar, shared: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        hashes, shared = run_hashes(word_hashes(text), window), shared.values.to_numpy()
        more = np.zeros(len(hashes) + 1, np.int64)  # shared anchors that a window has and the one before it hasn't
        np.add.at(more, np.clip(shared - (window - anchor), 0, len(hashes)), 1)
        np.add.at(more, np.clip(shared + 1, 0, len(hashes)), -1)
        at = np.flatnonzero(more[:-1].cumsum())
        return hashes[at], at

    key, text = F.col("id.key").alias("key"), F.col("text").cast("binary").alias("text")
    texts = docs.select(key, F.sha2("text", 256).alias("hash")).where("key is not null")
    copies = stored(with_first(texts).where("key > first").select("key").distinct())
    # Runs are hashed twice, to find the common ones and to look them up; keeping them would take as much room as the texts.
    runs = hashed(docs.select(key, text).where("key is not null"), anchors)
    shared = stored(with_first(runs).groupBy("key").agg(F.collect_list("at").alias("shared")))
    near = docs.join(shared.join(copies, "key", "left_anti").select(F.struct("key").alias("id"), "shared"), "id")
    runs = hashed(near.select(key, text, "shared"), windows)
    later = with_first(runs).where("key > first")
    repeated = later.groupBy("key").agg(F.collect_list("at").alias("repeated"))
    return repeated.unionByName(copies, allowMissingColumns=True).select(F.struct("key").alias("id"), "repeated", F.lit(True).alias("found"))


def kept_words(text: pa.Scalar, starts: np.ndarray | None, window: int) -> tuple[int, int, bytes]:
    """Number of words, of those in a window at one of ``starts`` (None: in any window), and the others."""
    if starts is None:
        total = sum(map(len, pieces(text)))
        if total >= window:
            return total, total, b""
        starts = np.empty(0, np.int64)
    ends = np.zeros(int(starts.max(initial=-window)) + window + 1, np.int64)  # windows that start at a word, less those that end before it
    np.add.at(ends, starts, 1)
    np.add.at(ends, starts + window, -1)
    kept, total, left = ends.cumsum() == 0, 0, []
    for words in pieces(text):
        keep = kept[total : total + len(words)]
        left += [*compress(words, keep), *words[len(keep) :]] if len(starts) else [b" ".join(words)] if words else []
        total += len(words)
    return total, int((~kept).sum()), b" ".join(left)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50, output: str = "kept") -> DataFrame:
    """``docs`` with a struct ``output``: the text's ``words``, how many are ``removed``, and the ``text`` of the others.

    The words of that text are joined by single spaces. A column named like ``output`` is replaced.
    """

    @F.arrow_udf("struct<words:long,removed:long,text:string>")
    def judged(texts: pa.Array, repeated: pa.Array, found: pa.Array) -> pa.Array:
        nothing = np.empty(0, np.int64)
        starts = (nothing if not any_found.as_py() else None if at.values is None else at.values.to_numpy() for at, any_found in zip(repeated, found))
        words, removed, left = zip(*(kept_words(t, s, window) for t, s in zip(texts, starts)))
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())], ["words", "removed", "text"])

    docs = docs.drop(output)
    others = [c for c in docs.columns if c not in (key, text)]
    # The id is a struct so that both joins with the texts find them shuffled alike, null keys included.
    rows = docs.select(F.struct(F.col(key).alias("key")).alias("id"), F.col(text).alias("text"), *([F.struct(*others).alias("row")] if others else []))
    found = rows.join(repeated_windows(rows.select("id", "text"), window), "id", "left")
    source = {key: F.col("id.key"), text: F.col("text")}
    return found.select(*[source.get(c, F.col(f"row.`{c}`") if others else None).alias(c) for c in docs.columns], judged(F.col("text").cast("binary"), F.col("repeated"), F.col("found")).alias(output))

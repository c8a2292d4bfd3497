"""Records of CSV files whose values may hold line breaks, with many tasks to a file.

A line break ends a record unless it stands between quotes, so where records end depends on
the number of quotes since the start of the file. Spark's own reader for such files therefore
gives each file to one task. Here every task reads a part of a file by lines. A first scan
counts the quotes of each part, and their running sum tells for every part whether it begins
inside a value. A second scan then puts lines together to records. The few records that lie
across parts are joined from their pieces afterwards.

Quotes inside values must be doubled, and values that hold quotes must be quoted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of ``pieces``: whole records have no ``place``; others are numbered by part, and within it 0 (its start) or 1 (its end).
PIECES = "record string, first boolean, file string, part long, place int"


def lines_of(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the ``file`` and ``part`` they lie in, and whether their number of quotes is ``odd``."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    where = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part")]
    return spark.read.text(path, lineSep="\n").select("value", *where, (quotes % 2 == 1).alias("odd"))


def open_parts(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """For each part whether it begins inside a value; as many as Spark lists itself to plan the scan."""
    parts = lines.groupBy("file", "part").agg(F.count_if("odd").alias("odd"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return {(r["file"], r["part"]): r["open"] for r in parts.select("file", "part", F.coalesce(F.sum("odd").over(before) % 2 == 1, F.lit(False)).alias("open")).collect()}


def pieces(lines: DataFrame, begins_open: dict[tuple[str, int], bool]) -> DataFrame:
    """Records put together within their part, and what is left at the parts' ends; ``first`` marks what begins a file."""
    shared = lines.sparkSession.sparkContext.broadcast(begins_open)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, at, rest, head, starts = shared.value, None, [], False, False

        def batch_of(texts: list[str] | pa.Array, where: tuple[str, int], place: int | None = None, first: bool = False) -> pa.RecordBatch:
            n = len(texts)
            firsts = np.zeros(n, bool)
            firsts[:1] = first
            return pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(firsts), pa.array([where[0]] * n, pa.string()), pa.array([where[1]] * n, pa.int64()), pa.array([place] * n, pa.int32())], ["record", "first", "file", "part", "place"])

        for batch in batches:
            if not len(batch):
                continue
            files, parts = batch["file"].to_pylist(), batch["part"].to_numpy()
            changes = [i for i in range(1, len(files)) if parts[i] != parts[i - 1] or files[i] != files[i - 1]]
            for start, stop in zip([0, *changes], [*changes, len(batch)]):
                where = (files[start], int(parts[start]))
                if where != at:
                    if rest:
                        yield batch_of(["\n".join(rest)], at, 0 if head else 1, starts)
                    if where not in known:
                        raise RuntimeError("Spark has dealt the files into other parts since they were counted; read them again")
                    at, rest, head, starts = where, [], known[where], where[1] == 0
                odd = batch["odd"][start:stop].to_numpy(zero_copy_only=False)
                values = batch["value"][start:stop]
                if not odd.any() and not rest and not head:
                    yield batch_of(values, at, None, starts)
                    starts = False
                    continue
                inside = (odd.cumsum() + (bool(rest) or head)) % 2 == 1
                texts, done, begin = values.to_pylist(), [], 0
                for end in np.flatnonzero(~inside).tolist():
                    record = "\n".join([*rest, *texts[begin : end + 1]])
                    rest, begin = [], end + 1
                    if head:
                        yield batch_of([record], at, 0, starts)
                        head, starts = False, False
                    else:
                        done.append(record)
                rest += texts[begin:]
                if done:
                    yield batch_of(done, at, None, starts)
                    starts = False
        if rest:
            yield batch_of(["\n".join(rest)], at, 0 if head else 1, starts)

    return lines.mapInArrow(run, PIECES)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, first): every record's text, and whether it is the first one of its file. Empty lines are no records."""
    lines = lines_of(spark, path)
    begins_open = open_parts(lines)
    found = pieces(lines, begins_open)
    whole = found.where("place is null and record <> ''").select("record", "first")
    if not any(begins_open.values()):
        return whole
    order = Window.partitionBy("file").orderBy("part", "place")
    begun = F.count_if(F.col("place") == 1).over(order)
    parts = found.where("place is not null").withColumn("number", begun)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "place", "record"))), lambda p: p["record"]), "\n")
    return whole.unionByName(parts.groupBy("file", "number").agg(text.alias("record"), F.max("first").alias("first")).select("record", "first"))

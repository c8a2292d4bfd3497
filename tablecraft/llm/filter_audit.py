"""What each of several document filters removes, in every order that they could run in.

Documents are counted by which filters they fail: for n filters a tensor of 2 x 2 x ... x 2
numbers, one axis a filter (0: passed, 1: failed). Every figure of every step is then a
contraction of that tensor: along each axis it takes those that pass, those that fail, or
all. So texts are read once, however many orders there are.

Filters are columns that are true where a document fails. A null counts as passed, a null
part as the empty text. A repeated row counts each time. Without rows there are no parts,
so the result is empty. Other columns of the input play no role.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.groups import join_same, stored

PASSED, FAILED, ALL = (1, 0), (0, 1), (1, 1)
WHITE = r"[\x20\x09-\x0D]+"


def contracted(counts: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Numbers from tensors ``counts`` (measure, one axis a filter) for each of ``picks`` (pick, filter, 2), by measure."""
    axes = "abcdefghijklmnopqrstuvw"[: picks.shape[1]]
    return np.einsum(f"y{axes},{','.join(f'z{a}' for a in axes)}->yz", counts, *picks.transpose(1, 0, 2))


def steps(filters: int) -> pd.DataFrame:
    """Every step of every order: the ``order``, the step's filter ``at``, and what its figures pick along each axis."""

    def row(order: tuple[int, ...], step: int) -> dict:
        before, at = order[:step], order[step]
        pick = lambda this, earlier, later: [this if f == at else earlier if f in before else later for f in range(filters)]
        return {
            "order": order, "step": step + 1, "at": at,
            "kept": pick(PASSED, PASSED, ALL), "removed": pick(FAILED, PASSED, ALL),
            "failing": pick(FAILED, ALL, ALL), "unique_fails": pick(FAILED, PASSED, PASSED),
        }

    return pd.DataFrame([row(order, step) for order in permutations(range(filters)) for step in range(filters)])


def interactions(docs: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """Figures of every step of every order of ``filters``, for each value of ``part``.

    ``filters`` and ``marks`` name true-or-false columns. Each row has its ``filter_order``
    (the filters' names joined), the ``step`` from 1, and counts of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter but removed before),
    ``unique_fails`` (failing its filter alone), ``shapley`` (what the filter removes, summed
    over all orders), and for each mark ``<mark>_lost``, the marked among the removed.
    """
    flag = lambda name: F.coalesce(F.col(name), F.lit(False))
    tally = docs.groupBy(F.coalesce(part, F.lit("")).alias("part"), *[flag(f).cast("int").alias(f"fails_{i}") for i, f in enumerate(filters)])
    tally = tally.agg(F.count("*").alias("count_0"), *[F.count_if(flag(m)).alias(f"count_{i}") for i, m in enumerate(marks, 1)])
    figures = ["kept", "removed", "redundant", "unique_fails", "shapley", *[f"{m}_lost" for m in marks]]
    names = list(filters)

    def audit(found: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros([1 + len(marks)] + [2] * len(names), np.int64)
        at = tuple(found[f"fails_{i}"] for i in range(len(names)))
        for i in range(len(counts)):
            counts[(i, *at)] = found[f"count_{i}"]
        out = steps(len(names))
        number = lambda column: contracted(counts, np.array(out[column].tolist(), np.int64))
        removed = number("removed")
        out["kept"], out["removed"], out["unique_fails"] = number("kept")[0], removed[0], number("unique_fails")[0]
        out["redundant"] = number("failing")[0] - removed[0]
        out["shapley"] = out.groupby("at")["removed"].transform("sum")
        for mark, lost in zip(marks, removed[1:]):
            out[f"{mark}_lost"] = lost
        out["filter_order"] = ["".join(names[f] for f in order) for order in out["order"]]
        return out.assign(part=found["part"].iloc[0])[["part", "filter_order", "step", *figures]]

    return tally.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {', '.join(f'`{f}` long' for f in figures)}")


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text: short (A), repetitive (B), written in capitals (C), holding symbols (D).

    A null text is an empty one. Words are stretches without ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    count = F.size(words)
    return {
        "A": count < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * count,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with the failures of ``text_failures`` and of E, a text that a smaller doc_id has as well.

    ``good`` and ``toxic`` tell what ``labels`` say of it; unlabelled documents are neither.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", "lang", F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(name) for name, c in text_failures(F.col("text")).items()]))
    # Stored, so that a very common text is split over tasks when it is joined.
    first = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return join_same(rows.join(first, "digest", "left").withColumn("E", F.col("doc_id") > F.col("first")), marks, ["doc_id"], "left").drop("digest", "first")

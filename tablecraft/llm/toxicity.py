"""Toxicity of documents by their nearest labelled examples under the TF-IDF cosine of telling words.

**Features.** Words and four-letter word beginnings, lower-cased. From a bounded sample
of labelled documents those are kept that clearly speak for the label. Their document
frequencies are counted over all documents. Other words only say what a text is about, and
finding neighbours by them misses more. So toxic texts without a feature are not found,
not even copies of an example.

**Search.** The examples lie in an inverted index whose posting lists are cut into
blocks of examples; each block stores the largest weight it holds for a term. These
maxima bound the similarity of any example in a block, so blocks are scored in falling
order of their bound until no bound exceeds the k-th best similarity found. The result
is the exact k nearest examples.

**Score.** The neighbours vote with weights that rise with their similarity, and the
label's frequency among examples without any feature counts as one more vote. A document
without features gets that frequency itself, so null and empty texts have a score too.
The neighbours are returned as evidence.

Rows with a null label or key teach nothing, nor do keys with contradicting labels.
Without any usable label every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.groups import stored, unused

WORDS = re.compile(r"[^\W\d_]+").findall
#: Labelled documents that examples and features are taken from, at most.
SAMPLE_ROWS = 20_000
#: Features kept, at most: the most telling ones.
MOST_FEATURES = 4096
#: Features occurring in fewer sampled documents are not considered.
LEAST_DOCUMENTS = 3
#: Share of the kept features that may be telling by chance alone.
FALSE_FEATURES = 0.05
NEIGHBOURS = 15
BLOCK = 64
#: Weight of the prior against the neighbours' votes.
PRIOR_WEIGHT = 1.0


def features(text: str | None) -> set[str]:
    """Distinct words of a text, and their first four letters with a dash."""
    words = set(WORDS(text.lower())) if text else set()
    return words | {w[:4] + "-" for w in words if len(w) > 3}


class Index(NamedTuple):
    """Labelled examples as unit TF-IDF vectors, by feature and by block of examples."""

    idf: dict[str, tuple[int, float]]
    weights: np.ndarray  # feature x example
    maxima: np.ndarray  # feature x block
    keys: np.ndarray
    labels: np.ndarray
    prior: float

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and weights of a text's features; the weights have length 1."""
        words = WORDS(text.lower()) if text else []
        distinct = set(words)
        if not any(w in self.idf or w[:4] + "-" in self.idf for w in distinct):
            return np.empty(0, int), np.empty(0)
        return self.weigh(Counter(f for w in words for f in (w, w[:4] + "-") if f in self.idf))

    def weigh(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        known = [(*self.idf[f], n) for f, n in sorted(counts.items()) if f in self.idf]
        at, idf, n = (np.array(x) for x in zip(*known)) if known else (np.empty(0, int), np.empty(0), np.empty(0))
        weights = idf * (1 + np.log(np.maximum(n, 1)))
        return at.astype(int), weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of the highest cosine above 0, best first, ties to the earlier example."""
        bounds = weights @ self.maxima[at]
        order = np.argsort(-bounds, kind="stable")
        best, similarity, done = np.empty(0, int), np.empty(0), 0
        step = 4
        while done < len(order) and bounds[order[done]] > 1e-12 and (len(best) < k or bounds[order[done]] >= similarity[-1] - 1e-12):
            blocks = np.sort(order[done : done + step])
            done, step = done + step, 2 * step
            rows = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(self.keys)]
            found = weights @ self.weights[at][:, rows]
            best, similarity = np.append(best, rows), np.append(similarity, found)
            keep = np.lexsort((best, -similarity))[:k]
            best, similarity = best[keep], similarity[keep]
        return best[similarity > 1e-12], similarity[similarity > 1e-12]

    def score(self, text: str | None, k: int) -> tuple[float, np.ndarray, np.ndarray]:
        at, weights = self.vector(text)
        if not len(at):
            return self.prior, np.empty(0, int), np.empty(0)
        best, similarity = self.nearest(at, weights, k)
        votes = similarity / (1.0 - similarity + 0.1)  # the inverse of the distance
        score = (votes @ self.labels[best] + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
        return float(score), best, similarity


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> DataFrame:
    """(key, label, text) of at most ``rows`` labelled documents, chosen by hash."""
    clear = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.min(label).alias("label"), F.max(label).alias("most"))
    chosen = clear.where("label = most").orderBy(F.xxhash64("key"), "key").limit(rows).select("key", "label")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "key").dropDuplicates(["key"]))


def count_features(texts: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """(feature, label, documents) over rows (text, label), counted within tasks before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            names = [[k[i] for k in counts] for i in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(names[0], pa.string()), pa.array(names[1], pa.int32()), pa.array(list(counts.values()), pa.int64())], names=["feature", "label", "documents"])

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                found = features(text.as_py())
                counts.update((f, label) for f in (found if wanted is None else found & wanted))
                if len(counts) > 500_000:
                    yield flush()
                    counts.clear()
        yield flush()

    return texts.select("text", F.col("label").cast("int")).mapInArrow(run, "feature string, label int, documents long").groupBy("feature", "label").agg(F.sum("documents").alias("documents"))


def telling_features(sample: DataFrame, most: int = MOST_FEATURES, false_share: float = FALSE_FEATURES) -> list[str]:
    """Features that occur mostly in documents with the label, and more often there than chance explains.

    The chance of a feature's counts is bounded by Chernoff's inequality, and the
    Benjamini-Hochberg rule keeps as many features as ``false_share`` allows.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []
    with_label = F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("documents"))), F.lit(0))
    table = stored(count_features(sample).groupBy("feature").agg(with_label.alias("a"), F.sum("documents").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS))
    rate, share = toxic / (toxic + clean), F.col("a") / F.col("n")
    absent = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    surprise = F.col("n") * (share * F.log(share / rate) + absent)
    telling = table.where((2 * F.col("a") > F.col("n")) & (share > rate)).withColumn("surprise", surprise)
    best = telling.orderBy(F.desc("surprise"), "feature").limit(most).collect()
    tested = table.count()
    passed = [i for i, r in enumerate(best, 1) if r["surprise"] >= np.log(tested / (i * false_share))]
    return [r["feature"] for r in best[: max(passed, default=0)]]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Index:
    """Index over a bounded sample of the labelled documents, with document frequencies over all of ``docs``."""
    sample = labelled_sample(docs, labels, key, text, label, sample_rows)
    chosen = telling_features(sample)
    everything = docs.select(F.col(text).alias("text"), F.lit(0).alias("label"))
    known = frozenset(chosen)
    held = {r["feature"]: r["documents"] for r in count_features(everything, known | {""}).collect()} if known else {}
    total = docs.count()
    idf = {f: (i, float(np.log((1 + total) / (1 + held.get(f, 0))) + 1)) for i, f in enumerate(chosen)}
    empty = Index(idf, np.zeros((len(idf), 0)), np.zeros((len(idf), 0)), np.empty(0, object), np.empty(0), 0.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [empty.vector(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], pa.array([v[0] for v in vectors], pa.list_(pa.int32())), pa.array([v[1] for v in vectors], pa.list_(pa.float64()))], names=["key", "label", "at", "weights"])

    # At most sample_rows short vectors reach the driver.
    rows = sample.select(F.col("key").cast("string"), F.col("label").cast("int"), "text").mapInArrow(describe, "key string, label int, at array<int>, weights array<double>").collect()
    rows.sort(key=lambda r: (len(r["at"]) and min(r["at"]), r["key"]))  # examples of a kind share blocks
    bare = [r["label"] for r in rows if not r["at"]]
    rows = [r for r in rows if r["at"]]
    weights = np.zeros((len(idf), len(rows)), np.float64)
    for i, r in enumerate(rows):
        weights[r["at"], i] = r["weights"]
    padded = np.pad(weights, ((0, 0), (0, -len(rows) % BLOCK)))
    maxima = padded.reshape(len(idf), -1, BLOCK).max(axis=2) if rows else np.zeros((len(idf), 0))
    prior = sum(bare) / len(bare) if bare else 0.0
    return Index(idf, weights, maxima, np.array([r["key"] for r in rows], object), np.array([r["label"] for r in rows], np.float64), prior)


def toxicity(spark, text: Column, index: Index, neighbours: int = NEIGHBOURS) -> Column:
    """``struct<score, evidence>``: the score from 0 to 1 and the nearest examples with their similarity and label."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score:double,evidence:array<struct<example:string,similarity:double,label:int>>>")
    def run(texts: pa.Array) -> pa.Array:
        index = shared.value
        result = []
        for value in texts:
            score, best, similarity = index.score(value.as_py(), neighbours)
            result.append({"score": score, "evidence": [{"example": index.keys[i], "similarity": float(s), "label": int(index.labels[i])} for i, s in zip(best[:3], similarity)]})
        return pa.array(result, pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct([("example", pa.string()), ("similarity", pa.float64()), ("label", pa.int32())])))]))

    return run(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    found = unused(docs, "toxicity")
    scored = docs.withColumn(found, toxicity(docs.sparkSession, F.col(text), fit(docs, labels, key, text)))
    return scored.where(F.col(found)["score"] < threshold).drop(found)

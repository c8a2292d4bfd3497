"""Preparing a corpus for training: filter, deduplicate, redact, mix and tokenise.

``STAGES`` names the steps in order. Each takes the documents its predecessor kept and
the folder of the corpus tables, and returns the documents that go on (the last one:
their tokens). ``run`` applies them all; every stage's result is written as Parquet
under the session's shared folder and read again, so a lost executor repeats only part
of one stage.

A null text is an empty one: it is not toxic, and as empty texts are alike, one of them
stays. Of repeated rows one stays, too. Without documents, every table is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm import bpe, mixing, secret_scan, simhash, toxicity
from tablecraft.llm.queries import corpus
from tablecraft.sources import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose nearest labelled examples don't mark them as toxic."""
    return toxicity.drop_toxic(docs, corpus(spark, root, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle_words=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: a row for every time a document is taken, with its ``position`` in training."""
    return mixing.in_training_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Key, source and token ids of every document of the mix, in training order.

    Files are not read in the order in which they were written, so the rows keep their position.
    Documents that have none yet stay in any order.
    """
    mixed = "position" in docs.columns
    docs = docs.select("doc_id", "source", "text", *["position"] * mixed)
    # Sorted before they are encoded: Spark looks at all rows once more to deal them into ranges.
    return bpe.encode(docs.orderBy("position") if mixed else docs, bpe.default_vocabulary_path()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the prepared corpus in the folder ``root``."""
    docs = corpus(spark, root)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, root), f"corpus_{name.replace(' ', '_')}")
    return docs

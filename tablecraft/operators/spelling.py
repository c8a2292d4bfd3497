"""Pairs of names that are probably spellings of one, found without comparing all names with each other.

Names are compared by their words, unbroken runs of letters and digits, without regard to
case and accents. Each way of being alike is an equal key of the two names, so all pairs come
from joins on that key:

* the same letters: the words without gaps;
* more words: the words of one, and the first words of the other;
* one letter: for a letter replaced, what is left without it and its place; for one added,
  the shorter name, and the longer one without that letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.text import folded
from tablecraft.session import stored

#: Ways of being alike, the surest first.
LIKENESS = ("same letters", "more words", "one letter")
#: Letters and digits that names have at least if one of them may differ.
LEAST_LETTERS = 5


def alike_pairs(names: DataFrame, group: str, name: str) -> DataFrame:
    """(group, a, b, likeness) for all pairs of names of one ``group`` that are alike, ``a`` before ``b`` in binary order.

    ``likeness`` is the first of LIKENESS that holds. Repeated names count once; NULL and names without words are left out.
    """
    words = F.regexp_extract_all(folded(F.col(name)), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    known = names.select(F.col(group).alias("g"), F.col(name).alias("name"), words.alias("words")).where("size(words) > 0").dropDuplicates(["g", "name"])
    known = stored(known.select("g", "name", "words", F.array_join("words", "").alias("letters")))
    key = lambda df, value: df.select("g", value.alias("key"), "name")
    letters, length = F.col("letters"), F.length("letters")

    def pairs(kind: int, left: DataFrame, right: DataFrame) -> DataFrame:
        both = left.join(right.withColumnRenamed("name", "other"), ["g", "key"]).where("name <> other")
        return both.select("g", F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b"), F.lit(kind).alias("kind"))

    phrase = lambda array: F.array_join(array, " ")
    starts: Column = F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda n: phrase(F.slice("words", 1, n))))
    long = known.where(length >= LEAST_LETTERS)
    without = long.select("g", "name", "letters", F.explode(F.sequence(F.lit(1), length)).alias("i"))
    rest = F.concat(F.substring(letters, F.lit(1), F.col("i") - 1), F.substring(letters, F.col("i") + 1, length))
    replaced = key(without, F.concat_ws(" ", "i", rest))
    found = (
        pairs(0, key(known, letters), key(known, letters))
        .unionByName(pairs(1, key(known, phrase("words")), key(known.where("size(words) > 1"), starts)))
        .unionByName(pairs(2, replaced, replaced))
        .unionByName(pairs(2, key(long, letters), key(without.where(length > LEAST_LETTERS), rest)))
    )
    first = found.groupBy("g", "a", "b").agg(F.min("kind").alias("kind"))
    return first.select(F.col("g").alias(group), "a", "b", F.element_at(F.array(*map(F.lit, LIKENESS)), F.col("kind") + 1).alias("likeness"))

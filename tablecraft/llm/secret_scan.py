"""Secrets in whole texts, found through a trigram inverted index.

From every rule's regular expression follow literals of which a match must hold one,
as an AND of ORs; each literal becomes the AND of its trigrams. A first pass lists the
documents of each such trigram (the postings), and intersecting and uniting the lists
leaves the documents that can match a rule at all. Only there does the rule's
expression run. A rule without a mandatory trigram, such as a run of hexadecimal
digits, scans every text.

Everything runs as Spark SQL expressions. Positions are code points, ends exclusive.
Null texts count as empty. Rows are matched by key and text hash, so repeated rows and
null keys get the result of their own text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.groups import join_same, stored, unused
from tablecraft.operators.joins import bounded_broadcast


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Formats that public services document for their credentials.
MORE_RULES = (
    Rule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 60),
)
#: Literals that a group of alternatives may expand to before it is cut there.
MOST_LITERALS = 64


def literal_query(pattern: str) -> list[set[str]]:
    """Lower-case literals of three characters or more that a match needs: one of each set."""
    clauses: list[set[str]] = []

    def expand(node) -> set[str] | None:
        """All texts that the node matches, or None when they are not few."""
        kind, value = node
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN:
            return {chr(v).lower() for k, v in value} if len(value) <= 8 and all(k is op.LITERAL for k, v in value) else None
        if kind is op.SUBPATTERN:
            return every(value[-1])
        if kind is op.BRANCH:
            options = [every(part) for part in value[1]]
            return None if None in options else set().union(*options)
        if kind is op.MAX_REPEAT and value[1] == 1:
            inner = every(value[2])
            return None if inner is None else inner | ({""} if value[0] == 0 else set())
        return None

    def every(nodes) -> set[str] | None:
        texts = {""}
        for node in nodes:
            more = expand(node)
            if more is None or len(texts) * len(more) > MOST_LITERALS:
                return None
            texts = {a + b for a, b in product(texts, more)}
        return texts

    def close(texts: set[str]) -> set[str]:
        if all(len(t) >= 3 for t in texts):
            clauses.append(texts)
        return {""}

    def walk(nodes) -> None:
        texts = {""}
        for node in nodes:
            more = expand(node)
            if more is None or len(texts) * len(more) > MOST_LITERALS:
                texts = close(texts)
                if more is None and node[0] is op.SUBPATTERN:
                    walk(node[1][-1])
                    continue
            if more is not None:
                texts = {a + b for a, b in product(texts, more)}
        close(texts)

    walk(_parser.parse(pattern))
    return clauses


def trigrams(literal: str) -> list[str]:
    return sorted({literal[i : i + 3] for i in range(len(literal) - 2)})


def candidates(docs: DataFrame, key: Sequence[str], text: str, rules: Sequence[Rule]) -> DataFrame:
    """Key columns of the documents that hold a rule's trigrams, with the names of those rules as ``rules``."""
    spark = docs.sparkSession
    wanted = [(r.kind, i, literal, t) for r in rules for i, clause in enumerate(literal_query(r.pattern)) for literal in sorted(clause) for t in trigrams(literal)]
    queries = spark.createDataFrame(wanted, "kind string, clause int, literal string, trigram string")
    needed = queries.groupBy("kind", "clause", "literal").agg(F.count("*").alias("needed"))
    clauses = queries.groupBy("kind").agg(F.countDistinct("clause").alias("clauses"))
    # The lambda binds the lower-cased text, so it is made once for all trigrams.
    held = F.transform(F.array(F.lower(text)), lambda low: F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in sorted({w[3] for w in wanted})])))[0]
    # Dealt by document once; all the groupings below keep that partitioning.
    postings = docs.select(*key, F.explode(held).alias("trigram")).repartition(*key).distinct()
    # Intersect the postings of a literal's trigrams, unite the literals of a clause, intersect the clauses.
    literals = postings.join(F.broadcast(queries), "trigram").groupBy(*key, "kind", "clause", "literal").agg(F.count("*").alias("found"))
    literals = literals.join(F.broadcast(needed), ["kind", "clause", "literal"]).where("found = needed")
    kinds = literals.groupBy(*key, "kind").agg(F.countDistinct("clause").alias("met")).join(F.broadcast(clauses), "kind").where("met = clauses")
    return kinds.groupBy(*key).agg(F.collect_set("kind").alias("rules"))


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """Spans of one rule's matches: leftmost, not overlapping, those too short dropped."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("between"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    none = F.array().cast(SPANS)

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["between"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(x["part"]) >= rule.least, F.array(span).cast(SPANS)).otherwise(none)
        return F.struct(F.coalesce(end, start).alias("at"), F.concat(state["spans"], kept).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(found, start, add, lambda state: state["spans"])


SPANS = "array<struct<start:int,rule:int,kind:string,end:int>>"


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = BASE_RULES + MORE_RULES, output: str = "secrets") -> DataFrame:
    """``docs`` with all secrets of their text in column ``output`` (replacing one of that name), by start, then rule."""
    docs = docs.drop(output)
    value = F.coalesce(F.col(text), F.lit(""))
    id_, hash_, found_ = (unused(docs, name) for name in ("key", "hash", "rules"))
    keyed = docs.withColumns({id_: F.col(key).cast("string"), hash_: F.xxhash64(value)})
    indexed = [r for r in rules if literal_query(r.pattern)]
    found = stored(candidates(keyed, [id_, hash_], text, indexed)).withColumnRenamed("rules", found_)
    marked = join_same(keyed, bounded_broadcast(found), [id_, hash_], "left")
    each = []
    for i, rule in enumerate(rules):
        possible = F.array_contains(found_, rule.kind) if rule in indexed else value.rlike(rule.pattern)
        each.append(F.when(possible, spans_of(value, rule, i)).otherwise(F.array().cast(SPANS)))
    return marked.withColumn(output, F.array_sort(F.concat(*each))).drop(id_, hash_, found_)


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in their text replaced by ``mark``; overlapping secrets by one mark. No row goes."""
    spans = unused(docs, "secrets")
    value = F.col(text)

    def add(state: Column, span: Column) -> Column:
        apart = F.concat(state["text"], value.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], apart).otherwise(state["text"]).alias("text"))

    rest = lambda state: F.concat(state["text"], value.substr(state["at"] + 1, F.length(value)))
    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add, rest)
    found = find_secrets(docs, key, text, output=spans)
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(value)).select(*docs.columns)

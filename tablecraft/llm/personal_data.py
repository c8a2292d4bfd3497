"""Personal data in whole texts: strict patterns, and a skip-chain random field for other mentions.

The patterns find email addresses, IP addresses, card numbers and phone numbers that are
written in full. The same item often returns in a form that no pattern accepts, such as a
phone number without its country code. A conditional random field over the text's tokens
with digits, and those that repeat an address, finds those. Its factors are

* a token's shape,
* neighbouring tokens, as in a linear chain, and
* tokens of the same characters anywhere in the text, which all share one hidden label
  (the skip edges, through a hub, so that a token repeated n times needs n edges). The
  label is known if a pattern matched one of them. Runs of neighbouring tokens are joined
  and compared with the matches by their digits, phone numbers also without their first
  ones. Addresses are compared with "at" for the @, and by the name alone if it has a
  digit or mark; a plain word such as "contact" is only taken with its host.

Tokens in a pattern's match are fixed to its kind, and those in a match that failed its
check (a wrong card digit, say) to "none". Loopy sum-product message passing carries
these labels through the document. The factors' weights are trained piece by piece from
counts over a bounded sample of documents, labelled by the patterns. They are rates, which
don't grow with the sample, and bounded so that a token's shape and neighbours together
weigh less than its being a repeat of a match. A text without any
pattern's match gives every factor reason to say "none", so it is done at once.

Matches of the patterns always stay. Positions are code points, ends exclusive. Null and
empty texts hold nothing.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LABELS = NONE + 1
#: Documents that the weights are counted on, about.
SAMPLE_ROWS = 20_000
#: Token shapes that have a weight of their own, at most.
MOST_SHAPES = 10_000
PASSES = 8
#: Counts assumed before any is seen, for labels that differ and that agree across an edge.
PRIOR_COUNTS = {"chain": (0.5, 5.0), "same": (0.005, 20.0)}
#: Bounds on an edge's weight. A repeat's edge outweighs the token's shape and both its neighbours.
MOST_WEIGHT = {"chain": 2.0, "same": 8.0}
#: Weight of "none" for a token of any shape, and what a shape can add to it.
LEAST_NONE, MOST_SHAPE = 1.0, 2.0
SPANS = "array<struct<kind_no:int,start:int,end:int,kind:string,base:boolean>>"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only start where a run of digits does, so longer runs are not tried again from within.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"[A-Za-z0-9]+(?:[._%-][A-Za-z0-9]+)*")
MARKS = re.compile(r"[^A-Za-z0-9]")
GAP = re.compile(r"[\x20().-]{1,3}")
#: What stands between the name and the host of an address.
AT = re.compile(r"@|[\x20(\[]{1,2}(?:at|AT|@)[\x20)\]]{1,2}")
#: Letters and digits that a repeat has at least.
LEAST_REPEAT = 6


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ so that long words cost one look each."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span(0, start, domain.end())
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Matches of the strict patterns by kind and start, and those that failed their check."""
    good, bad = list(emails(text)), []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            (good if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))) else bad).append(Span(1, *m.span()))
        for m in CARD.finditer(text):
            digits = MARKS.sub("", m[0]) if m.end() - m.start() >= 16 else ""
            if 16 <= len(digits) <= 19:
                (good if passes_luhn(digits) else bad).append(Span(2, *m.span()))
        for m in PHONE.finditer(text):
            (good if 8 <= len(DIGIT.findall(m[0])) <= 15 else bad).append(Span(3, *m.span()))
    return good, bad


class Field(NamedTuple):
    """A document's tokens with digits or of a matched address, as a graph."""

    tokens: list[tuple[int, int]]
    shapes: list[str]
    fixed: np.ndarray  # label of each token that is known, else -1
    chain: list[tuple[int, int]]
    same: list[list[int]]  # tokens of equal mentions


def shape(token: str) -> str:
    return "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in token[:24])


def address_mentions(text: str, words: list[re.Match], good: list[Span]) -> dict[str, list[tuple[int, ...]]]:
    """Positions in ``words`` of each matched address and its repeats: name and host, or the name alone."""
    hosts = defaultdict(set)
    for s in good:
        if s.kind == 0:
            name, host = text[s.start : s.end].lower().split("@")
            hosts[(TOKEN.findall(name) or [""])[-1]].add(host)
    found = defaultdict(list)
    for i, m in enumerate(words if hosts else []):
        name = m[0].lower()
        if name in hosts:
            gap = AT.match(text, m.end())
            host = gap and DOMAIN.match(text, gap.end())
            repeated = host and host[0].lower() in hosts[name]
            j = next((j for j in range(i + 1, min(i + 3, len(words))) if words[j].start() == gap.end()), None) if repeated else None
            if j is not None:
                found[name].append((i, j))
            elif len(MARKS.sub("", name)) >= LEAST_REPEAT and not name.isalpha():
                found[name].append((i,))
    return found


def number_mentions(letters: list[str], linked: set[int], text: str, good: list[Span]) -> dict[str, list[int]]:
    """Tokens of each matched number and its repeats; ``linked`` are the tokens with a neighbour after them."""
    known = {}
    for s in good:
        if s.kind:
            digits = MARKS.sub("", text[s.start : s.end])
            for first in range(len(digits) - LEAST_REPEAT + 1 if s.kind == 3 else 1):
                known.setdefault(digits[first:], digits)
    longest, found, i = max(map(len, known), default=0), defaultdict(list), 0
    while known and i < len(letters):
        joined, end, number = "", i, ""
        for j in range(i, len(letters)):
            joined += letters[j]
            if not letters[j].isdigit() or len(joined) > longest + 1:
                break
            # Inside a country, a zero may stand for its code.
            match = known.get(joined) or known.get(joined.removeprefix("0"))
            if match:
                end, number = j + 1, match
            if j not in linked:
                break
        if number:
            found[number].extend(range(i, end))
        i = max(end, i + 1)
    return found


def field(text: str, good: list[Span], bad: list[Span]) -> Field:
    words = list(TOKEN.finditer(text))
    addresses = address_mentions(text, words, good)
    named = {i for mentions in addresses.values() for mention in mentions for i in mention}
    kept = [i for i, m in enumerate(words) if i in named or DIGIT.search(m[0])]
    found, place = [words[i] for i in kept], {i: n for n, i in enumerate(kept)}
    pairs = {(place[m[0]], place[m[1]]) for mentions in addresses.values() for m in mentions if len(m) > 1}
    tokens = [m.span() for m in found]
    letters = [MARKS.sub("", m[0]).lower() for m in found]
    chain = [(i, i + 1) for i, ((_, a), (b, _)) in enumerate(zip(tokens, tokens[1:])) if (i, i + 1) in pairs or b - a <= 3 and GAP.fullmatch(text, a, b)]
    numbers = number_mentions(letters, {i for i, _ in chain}, text, good)
    fixed = np.full(len(tokens), -1)
    starts = np.array([a for a, _ in tokens])
    for label, spans in ((NONE, bad), (None, good)):
        for s in spans:
            fixed[np.searchsorted(starts, s.start) : np.searchsorted(starts, s.end)] = s.kind if label is None else label
        if label == NONE:  # a card written with dots is a failed IP address, but still a card
            fixed[[i for group in numbers.values() for i in group]] = -1
    alike = defaultdict(list)
    for i, m in enumerate(found):
        if len(letters[i]) >= LEAST_REPEAT and text[m.start() - 1 : m.start()] != "@" and kept[i] not in named:  # a mail host says nothing about a person
            alike[letters[i]].append(i)
    same = [*([place[i] for m in mentions for i in m] for mentions in addresses.values()), *numbers.values(), *alike.values()]
    return Field(tokens, [shape(m[0]) for m in found], fixed, chain, [g for g in same if len(g) > 1])


class Weights(NamedTuple):
    """Log potentials of the factors."""

    shapes: dict[str, float]  # how much more often a shape is "none" than in a match
    chain: np.ndarray
    same: np.ndarray


def factors_in(text: str) -> Iterator[tuple[str, str, str]]:
    """Factors of a text as (factor, a, b): shapes in and outside matches, and label pairs of neighbours and of equal tokens.

    A repeat that no pattern accepts may be what is looked for, so it is no evidence.
    """
    f = field(text, *pattern_spans(text))
    label = np.where(f.fixed < 0, NONE, f.fixed).tolist()
    repeats = {i for g in f.same if any(label[j] != NONE for j in g) for i in g if f.fixed[i] < 0}
    yield from (("shape", s, "none" if label[i] == NONE else "match") for i, s in enumerate(f.shapes) if i not in repeats)
    yield from (("chain", str(label[i]), str(label[j])) for i, j in f.chain if i not in repeats and j not in repeats)
    yield from (("same", str(label[i]), str(label[j])) for g in f.same for i, j in zip(g, g[1:]) if min(f.fixed[i], f.fixed[j]) >= 0)


def count_factors(texts: DataFrame) -> DataFrame:
    """(factor, a, b, n): how often each of the texts' factors occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(factors_in(text.as_py() or ""))
        columns = [[k[i] for k in counts] for i in range(3)]
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns), pa.array(list(counts.values()), pa.int64())], names=["factor", "a", "b", "n"])

    return texts.mapInArrow(run, "factor string, a string, b string, n long").groupBy("factor", "a", "b").agg(F.sum("n").alias("n"))


def weigh(counts: dict[tuple[str, str, str], int]) -> Weights:
    """Weights from the number of times that each factor occurs."""
    tables = {name: np.where(np.eye(LABELS) > 0, agree, differ) for name, (differ, agree) in PRIOR_COUNTS.items()}
    for (factor, a, b), n in counts.items():
        if factor in tables:
            tables[factor][int(a), int(b)] += n
    edges = {}
    for name, t in tables.items():
        # How much rarer it is that two labels meet than that each meets its own kind.
        t = t + t.T
        edges[name] = np.clip(np.log(t / np.sqrt(np.outer(t.diagonal(), t.diagonal()))), -MOST_WEIGHT[name], 0.0)
    odds = lambda s: np.log((1 + counts.get(("shape", s, "none"), 0)) / (1 + counts.get(("shape", s, "match"), 0)))
    return Weights({s: float(np.clip(odds(s), 0.0, MOST_SHAPE)) for factor, s, _ in counts if factor == "shape"}, edges["chain"], edges["same"])


def sample_bound(rows: int, total: int) -> int:
    """Bound under which about ``rows`` of ``total`` 64-bit hashes lie."""
    return 2**64 * rows // total - 2**63


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> Weights:
    """Weights from the factors' counts over about ``sample_rows`` documents, chosen by the hash of their key.

    Copies of one text have keys of their own, so many copies don't enter the sample together.
    """
    total = docs.count()
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if total > sample_rows:
        chosen = chosen.where(F.xxhash64("key") < sample_bound(sample_rows, total))
    rows = count_factors(chosen.select("text")).orderBy(F.col("factor") == "shape", F.desc("n"), "a", "b").limit(2 * MOST_SHAPES + 2 * LABELS**2).collect()
    return weigh({(r["factor"], r["a"], r["b"]): r["n"] for r in rows})


def labels(f: Field, w: Weights) -> np.ndarray:
    """Most probable label of each token after loopy message passing."""
    n = len(f.tokens)
    own = np.zeros((n + len(f.same), LABELS))
    own[:n, NONE] = [LEAST_NONE + w.shapes.get(s, 0.0) for s in f.shapes]
    known = np.flatnonzero(f.fixed >= 0)
    own[known] = -30.0
    own[known, f.fixed[known]] = 0.0
    for hub, group in enumerate(f.same, n):
        seen = {int(f.fixed[i]) for i in group} - {-1}
        if len(seen) == 1:
            own[hub] = -30.0
            own[hub, seen.pop()] = 0.0
    ends = np.array(f.chain + [(i, n + hub) for hub, group in enumerate(f.same) for i in group], int).reshape(-1, 2)
    factors = np.concatenate((np.repeat(w.chain[None], len(f.chain), 0), np.repeat(w.same[None], len(ends) - len(f.chain), 0)))
    source, target = np.concatenate((ends[:, 0], ends[:, 1])), np.concatenate((ends[:, 1], ends[:, 0]))
    factors = np.concatenate((factors, factors.transpose(0, 2, 1)))
    messages, back = np.zeros((len(source), LABELS)), np.roll(np.arange(len(source)), len(ends))
    for _ in range(PASSES):
        belief = own.copy()
        np.add.at(belief, target, messages)
        messages = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + factors, axis=1)
        messages -= messages.max(axis=1, keepdims=True)
    np.add.at(own, target, messages)
    return own[:n].argmax(axis=1)


def spans(text: str, w: Weights) -> list[tuple[Span, bool]]:
    """All spans of a text by kind and start, with whether a strict pattern found them."""
    good, bad = pattern_spans(text)
    found = [(s, True) for s in good]
    if good:
        f = field(text, good, bad)
        if (f.fixed < 0).any():
            label, linked, more = labels(f, w), set(f.chain), []
            for i, (start, end) in enumerate(f.tokens):
                if f.fixed[i] < 0 and label[i] != NONE:
                    joins = more and (i - 1, i) in linked and more[-1][1] == i - 1 and more[-1][0].kind == label[i]
                    first = more.pop()[0].start if joins else start
                    more.append((Span(int(label[i]), first, end), i))
            found += [(s, False) for s, _ in more]
    return sorted(found)


def personal_data(spark, text: Column, weights: Weights) -> Column:
    """Spans of personal data in a text as an array of structs, by kind as in KINDS, then start."""
    shared = spark.sparkContext.broadcast(weights)
    kind = pa.list_(pa.struct([("kind_no", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("base", pa.bool_())]))

    @F.arrow_udf(SPANS)
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind_no": s.kind, "start": s.start, "end": s.end, "kind": KINDS[s.kind], "base": base} for s, base in spans(t.as_py() or "", shared.value)] for t in texts], kind)

    return run(text)

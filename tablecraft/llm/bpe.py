"""Byte-pair encoding and decoding of whole texts with a pair occurrence index.

A task remembers the distinct stretches between white space that it has met. The
words of new ones are merged together: their symbols lie in one array, an index maps every mergeable pair to all its positions
in that array, and the merge ranks are applied in ascending order. Applying a rank
replaces all occurrences of its pair at once and moves the neighbouring pairs to
the lists of their new ranks. A word is therefore merged once per task, however
often it occurs, and no step depends on the length of a text.

The vocabulary file is a ``tokenizers`` JSON file of the kind "BPE with word ends":
NFC and lower-casing, a split pattern whose matches are the words, byte-level
symbols. Its merge list must be in training order (a merge only uses symbols made
by earlier merges), which ``Vocabulary`` checks, because that is what makes one
ascending sweep over the ranks equal to merging each word by itself.

Null and empty texts have no tokens and decode to the empty string. Text that
spells a special token becomes that token's id. Other columns pass through.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_RANK = np.int32(2**31 - 1)
#: Distinct stretches between white space that a task remembers before it starts afresh; this bounds its memory.
REMEMBERED_WORDS = 300_000
#: Ids in all of these, as a stretch can be a whole text.
REMEMBERED_IDS = 2_000_000


def default_vocabulary_path() -> str:
    """The word-end BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Merges and symbols of a vocabulary file, as arrays."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        alphabet = byte_alphabet()
        self.inner = np.array([ids[c] for c in alphabet], np.int32)
        self.final = np.array([ids[c + end] for c in alphabet], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array([ids[s] for s in part], np.int64) for part in (*zip(*pairs), ["".join(p) for p in pairs]))
        first_made = np.full(len(self.tokens), -1)
        first_made[made] = np.arange(len(made))
        if (np.maximum(first_made[left], first_made[right]) >= np.arange(len(made))).any() or len(np.unique(made)) < len(made):
            raise ValueError("the merges of this vocabulary are not in training order")
        self.made, self.doubles = made.astype(np.int32), left == right
        self.width = len(self.tokens)
        keys = left * self.width + right
        self.rank_of_key = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank_of_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; NO_RANK where the pair has none."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of_key[at], NO_RANK)


class PairIndex:
    """Positions of every mergeable pair in an array of symbols, by rank."""

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]):
        self.v = vocabulary
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        self.starts = ends - lengths
        n = len(data)
        self.symbols = np.append(self.v.inner[data], np.int32(0))
        self.symbols[ends - 1] = self.v.final[data[ends - 1]]
        # Links to the neighbours within a word; n stands for "none".
        self.next = np.arange(1, n + 2, dtype=np.int32)
        self.next[ends - 1] = n
        self.previous = np.arange(-1, n, dtype=np.int32)
        self.previous[self.starts] = n
        self.alive = np.ones(n, bool)
        self.rank = np.full(n + 1, NO_RANK, np.int32)
        inner = np.flatnonzero(self.next[:n] < n)
        self.rank[inner] = self.v.ranks(self.symbols[inner], self.symbols[inner + 1])
        self.lists: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        self.enlist(inner)

    def enlist(self, positions: np.ndarray) -> None:
        """Add positions to the lists of their pairs' ranks."""
        ranks = self.rank[positions]
        positions, ranks = positions[ranks < NO_RANK], ranks[ranks < NO_RANK]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            self.lists[rank].append(positions[a:b])

    def apply(self, rank: int) -> None:
        """Merge all occurrences of one pair, leftmost first, and update the lists of the pairs beside them."""
        found = self.lists.pop(rank)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        at = at[self.rank[at] == rank]
        if len(found) > 1 or self.v.doubles[rank]:
            at = np.unique(at)
        if self.v.doubles[rank] and len(at) > 1:
            # In a run such as "aaa" every other occurrence overlaps the one before it.
            joined = np.append(False, self.next[at[:-1]] == at[1:])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(joined, 0, place))) % 2 == 0]
        if not len(at):
            return
        n, gone = len(self.alive), self.next[at]
        after = self.next[gone]
        self.symbols[at] = self.v.made[rank]
        self.alive[gone] = False
        self.rank[gone] = NO_RANK
        self.next[at] = after
        self.previous[after] = at
        before = self.previous[at]
        touched = np.concatenate((at[after < n], before[before < n]))
        self.rank[at] = NO_RANK
        self.rank[touched] = self.v.ranks(self.symbols[touched], self.symbols[self.next[touched]])
        self.enlist(touched)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply every active rank; return the ids of all words on end and each word's number of ids."""
        for rank in range(len(self.v.made)):
            if rank in self.lists:
                self.apply(rank)
        counts = np.add.reduceat(self.alive, self.starts, dtype=np.int64)
        return self.symbols[:-1][self.alive], counts


class Encoder:
    """Encodes texts within one task and remembers the stretches between white space that it has merged."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_WORDS, remembered_ids: int = REMEMBERED_IDS):
        self.v, self.remembered, self.remembered_ids = vocabulary, remembered, remembered_ids
        self.words = regex.compile(vocabulary.pattern).findall
        self.visible = regex.compile(r"\S+").findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        self.places: defaultdict[str, int] = defaultdict()
        self.places.default_factory = self.places.__len__
        for token in self.v.special:
            self.places[" " + token]  # no stretch of text starts with a space
        self.ids = np.array(list(self.v.special.values()), np.int32)
        self.counts = np.ones(len(self.ids), np.int64)

    def stretches(self, text: str) -> list[str]:
        if self.special and "<" in text and self.special.search(text):
            return [w for part in self.special.split(text) for w in ([" " + part] if part in self.v.special else self.stretches(part))]
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # Letters are lower-cased one by one, so a final sigma has no form of its own.
        text = text.replace("Σ", "σ").lower()
        # str.split also divides at four control characters that are not white space.
        return self.visible(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def learn(self, known: int) -> None:
        """Merge the words of the stretches met since there were ``known`` of them."""
        words = [self.words(s) for s in islice(self.places, known, None)]
        ids, counts = PairIndex(self.v, [w.encode() for each in words for w in each]).merge()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.append(0, np.cumsum(counts))[np.cumsum(sizes)]
        self.ids = np.concatenate((self.ids, ids))
        self.counts = np.concatenate((self.counts, np.diff(ends, prepend=0)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and where each text's ids start (with the end as last entry)."""
        if len(self.places) > self.remembered or len(self.ids) > self.remembered_ids:
            self.forget()
        known, lookup = len(self.places), self.places.__getitem__
        found = [np.array(list(map(lookup, self.stretches(t))), np.int32) if t else np.empty(0, np.int32) for t in texts]
        if len(self.places) > known:
            self.learn(known)
        starts = np.cumsum(self.counts) - self.counts
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.concatenate(found) if found else np.empty(0, np.int32)
        counts = self.counts[flat]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(starts[flat] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.append(0, ends)[np.append(0, np.cumsum(sizes))]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """Tokens of the ids, special ones included, with a space between them."""
    return " ".join(map(vocabulary.tokens.__getitem__, ids.tolist()))


def pieces(batch: pa.RecordBatch, text_column: str, most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``most_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[text_column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of their text as ``array<int>`` in column ``output`` (replacing one of that name)."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kept = docs.drop(output)
    schema = kept.select("*", F.array().cast("array<int>").alias(output)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(shared.value))
        for batch in (part for whole in batches for part in pieces(whole, text)):
            ids, starts = encoder.encode(batch[text].to_pylist())
            yield batch.append_column(output, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())))

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary_path: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``encoded`` with the text of column ``ids`` in column ``output``; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("string")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(shared.value)
        for column in columns:
            yield pa.array([None if x is None else decode_ids(vocabulary, np.array(x, np.int32)) for x in column.to_pylist()], pa.string())

    return encoded.withColumn(output, run(F.col(ids)))


def round_trip_digests(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens and SHA-256 of the ids and of the decoded text of every document.

    For comparing tokenisations between systems without storing the tokens. The ids
    are hashed as little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    narrow = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    schema = narrow.select(key, F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"), F.lit("").alias("decoded_sha256")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        encoder = Encoder(vocabulary)
        for batch in (part for whole in batches for part in pieces(whole, "text")):
            ids, starts = encoder.encode(batch["text"].to_pylist())
            each = [ids[a:b] for a, b in zip(starts.tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                batch[key],
                pa.array(np.diff(starts), pa.int64()),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each], pa.string()),
                pa.array([hashlib.sha256(decode_ids(vocabulary, x).encode()).hexdigest() for x in each], pa.string()),
            ], names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return narrow.mapInArrow(run, schema)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()

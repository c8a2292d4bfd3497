"""Aligning the tokens of two tokenizers over the same text.

A byte-level vocabulary (A) and one of word pieces (B) both cut a text, with a space before
it, into tokens without gaps. Their tokens are put in one order by start, and a group ends
where a start reaches the running maximum of the ends so far: there both have a boundary.
Within a group every token is linked with the tokens of the other side that it overlaps.

How often two ids are linked in the whole corpus shows which tokens correspond. These counts
grow with the corpus, so they are a table, never a variable of one process. Documents are
worked on in blocks of a few megabytes: a block adds up its links by pair of ids before they
are summed over all blocks, and then gets back the totals of its own pairs only.

No token of either side reaches from a word into the space after it, so each different word
of a block is tokenized and aligned once, and documents are sums over their words.

Without tokens, with zeros in all columns, are texts that are null, empty, or that a
tokenizer does not give back byte by byte. Special tokens inside texts are ordinary text.
Repeated rows are aligned, and their links counted, each by itself. An empty table gives none.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.sources import write_table

#: How the byte-level vocabulary splits a text before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after anything but white space, unless it is the last character. Words start there.
GAP = re.compile("(?<=[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]) (?!\\Z)")
#: Bytes of text in a block of documents, unless a single one has more.
BLOCK = 4 << 20
#: Blocks that a task has in memory at once when they are stored, and on average when they get their totals.
BLOCKS_AT_ONCE = 4
FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def default_vocabulary_paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


@cache
def tokenizers(path_a: str, path_b: str) -> tuple[tiktoken.Encoding, list[bytes], sentencepiece.SentencePieceProcessor, list[bytes]]:
    """Both tokenizers, each with the bytes of its tokens by id."""
    with open(path_a, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    b = sentencepiece.SentencePieceProcessor(model_file=path_b)
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError(f"{path_b} has pieces that reach from one word into the next")
    bytes_b = [bytes([int(piece[3:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    return tiktoken.Encoding("bytes", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={}), sorted(ranks, key=ranks.get), b, bytes_b


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of tokens given by their lengths in bytes, both sides covering the same bytes.

    Returns the group of each A token and of each B token, and the positions of each link's A and B token.
    """
    ends = np.concatenate((lengths_a.cumsum(), lengths_b.cumsum()))
    starts = ends - np.concatenate((lengths_a, lengths_b))
    side = np.arange(len(ends)) >= len(lengths_a)
    order = np.lexsort((side, starts))
    starts, side = starts[order], side[order]
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), np.int64)
    group[1:] = (starts[1:] >= reach[:-1]).cumsum()
    # The token of either side that holds a start is the latest to have begun, so every different start is one link.
    last = np.append(starts[1:] != starts[:-1], True)[: len(starts)]
    return group[~side], group[side], (~side).cumsum()[last] - 1, side.cumsum()[last] - 1


@cache
def decimals(most: int) -> np.ndarray:
    """Every number below ``most`` in decimal before each of the marks ``,|;``, as rows of bytes with zeros in front."""
    width = len(str(most)) + 1
    return np.frombuffer("".join(f"{i}{mark}".rjust(width, "\0") for i in range(most) for mark in ",|;").encode(), np.uint8).reshape(most, 3, width)


def spelled(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> list[bytes]:
    """The groups of each word as text, ``a1,a2|b1;a3|b2,b3``; ``ends`` are the words' ends in tokens of both sides, ``numbers`` the ``decimals``."""
    # A token stands after those before it on its side, and after the other side's in earlier groups (B: and in its own).
    place_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")
    closes = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)].astype(int)
    cells = np.empty((len(ids_a) + len(ids_b), numbers.shape[2]), np.uint8)
    cells[place_a], cells[place_b] = numbers[ids_a, closes(group_a)], numbers[ids_b, 2 * closes(group_b)]
    text = cells[cells > 0].tobytes()
    stops = np.append(0, np.count_nonzero(cells, axis=1).cumsum())[ends].tolist()
    return [text[start : stop - 1] if stop > start else b"" for start, stop in zip([0, *stops], stops)]


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive ``values``, ``sizes`` of them at a time."""
    return np.diff(np.append(0, values.cumsum())[np.append(0, sizes.cumsum())])


def aligned_block(texts: list[str | None], path_a: str, path_b: str) -> dict[str, np.ndarray | list[str] | bytes]:
    """What is kept of a block of documents: their figures, and the means to add up counts of linked ids.

    ``pairs`` are the different pairs of linked ids (A times 2^32, plus B) with their ``times``.
    ``word_links`` has the places in ``pairs`` of the links of each different word, ``word_sizes``
    their numbers. ``words`` are the documents' words, packed, ``doc_words`` their numbers.
    """
    a, bytes_a, b, bytes_b = tokenizers(path_a, path_b)
    index: dict[str, int] = {}
    docs = [np.array([index.setdefault(word, len(index)) for word in GAP.split(text)] if text else [], np.int64) for text in texts]
    ids_a, ids_b = [a.encode_ordinary(f" {word}") for word in index], b.encode(list(index), num_threads=1)
    given_back = np.array([b"".join([bytes_a[i] for i in x]) == b"".join([bytes_b[i] for i in y]) == f" {word}".encode() for word, x, y in zip(index, ids_a, ids_b)], bool)
    for word in np.flatnonzero(~given_back):
        ids_a[word] = ids_b[word] = []
    docs = [words if given_back[words].all() else words[:0] for words in docs]

    flat = lambda ids: np.array([i for word in ids for i in word], np.int64)
    n_a, n_b = (np.array([len(word) for word in ids], np.int64) for ids in (ids_a, ids_b))
    all_a, all_b = flat(ids_a), flat(ids_b)
    group_a, group_b, link_a, link_b = align(np.array([len(t) for t in bytes_a])[all_a], np.array([len(t) for t in bytes_b])[all_b])
    text = spelled(all_a, all_b, group_a, group_b, (n_a + n_b).cumsum(), decimals(max(len(bytes_a), len(bytes_b))))
    # Words end where groups do, so their links follow each other.
    n_links = np.diff(np.searchsorted(link_a, n_a.cumsum()), prepend=0)
    n_groups = np.diff(np.append(-1, group_a)[n_a.cumsum()], prepend=-1)

    doc_words = np.array([len(words) for words in docs], np.int64)
    words = np.concatenate([np.empty(0, np.int64), *docs])
    pairs, places = np.unique(all_a[link_a] << 32 | all_b[link_b], return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, places, np.repeat(np.bincount(words, minlength=len(index)), n_links))
    packed = np.sort(np.repeat(np.arange(len(docs)), doc_words) * len(index) + words)  # sorted, they differ little and pack well
    return {
        **{name: sums(each[words], doc_words) for name, each in (("n_a", n_a), ("n_b", n_b), ("n_groups", n_groups), ("n_links", n_links))},
        "groups_sha256": [hashlib.sha256(b";".join([text[word] for word in doc])).hexdigest() if len(doc) else "" for doc in docs],
        "pairs": pairs, "times": times, "word_links": places.astype(np.int32), "word_sizes": n_links.astype(np.int32),
        "doc_words": doc_words, "words": pa.compress(np.diff(packed, prepend=0).astype(np.int32), "zstd", asbytes=True),
    }


ROW = f"""block string, {", ".join(f"{f} array<long>" for f in FIGURES)}, groups_sha256 array<string>, pairs array<long>, times array<long>,
    word_links array<int>, word_sizes array<int>, doc_words array<long>, words binary"""


def aligned_blocks(docs: DataFrame, path_a: str, path_b: str, block_bytes: int = BLOCK) -> DataFrame:
    """Rows of ``aligned_block`` for rows (key, text), each with the name of its ``block`` and its documents' ``keys``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                starts = np.flatnonzero(np.diff(size.cumsum() // block_bytes, prepend=-1))
                for start, stop in zip(starts, [*starts[1:], len(batch)]):
                    keys, texts = (column[start:stop] for column in batch.columns)
                    found = {"block": uuid.uuid4().hex, **aligned_block(texts.to_pylist(), path_a, path_b)}
                    columns = [pa.ListArray.from_arrays([0, len(keys)], keys), *(pa.array([value]) for value in found.values())]
                    yield pa.RecordBatch.from_arrays(columns, ["keys", *found])

    return docs.mapInArrow(each, f"keys array<{docs.schema['key'].dataType.simpleString()}>, {ROW}")


def alignment(docs: DataFrame, path_a: str, path_b: str, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK) -> DataFrame:
    """For each document its ``key``, the numbers of tokens, groups and links, and a digest of its groups.

    A pair's count is how many links of the corpus join its two ids. ``n_best`` are the
    document's links whose count is the highest of their B id, ``count_sum`` adds up the
    counts of all its links. ``path_a`` is a file of ranks, ``path_b`` a model of pieces.
    """
    blocks = write_table(aligned_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), path_a, path_b, block_bytes), "aligned_blocks", group_rows=BLOCKS_AT_ONCE)
    tasks = 1 + blocks.count() // BLOCKS_AT_ONCE
    links = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "link")).select("block", "place", "link.*")
    totals = links.groupBy("pairs").agg(F.sum("times").alias("total"))
    partners = Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF))  # a B id has no more of them than A has ids
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(partners))
    known = links.join(totals, "pairs").repartition(tasks, "block").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("totals"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cell = {name: batch[name][row] for name in batch.schema.names}
                array = lambda name: cell[name].values.to_numpy()
                sizes, doc_words = array("word_sizes"), array("doc_words")
                words = np.frombuffer(pa.decompress(cell["words"].as_py(), 4 * int(doc_words.sum()), "zstd"), np.int32).cumsum(dtype=np.int64) % max(len(sizes), 1)
                found = cell["totals"].values
                add = lambda name: sums(sums(found.field(name).cast(pa.int64()).to_numpy()[array("word_links")], sizes)[words], doc_words) if len(words) else np.zeros(len(doc_words), np.int64)
                columns = [cell[name].values for name in ("keys", *FIGURES, "groups_sha256")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(add("best")), pa.array(add("total"))], [key, *FIGURES, "groups_sha256", "n_best", "count_sum"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {', '.join(f'{f} long' for f in FIGURES)}, groups_sha256 string, n_best long, count_sum long"
    return blocks.drop("pairs", "times").repartition(tasks, "block").join(known, "block", "left").mapInArrow(finish, schema)

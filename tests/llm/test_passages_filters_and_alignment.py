"""Repeated passages, filter orders and token alignment against brute force on small made-up tables."""

import hashlib
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablecraft.llm import filter_audit, passage_dedup, token_alignment
from tablecraft.sources import write_table


def passages(rows, window):
    """(words, removed, kept text) of each row (key, text), by looking at every window of every document."""
    words = [(key, (text or "").encode().split()) for key, text in rows]
    first = {}
    for key, found in words:
        for i in range(len(found) - window + 1):
            run = tuple(found[i : i + window])
            first[run] = min(first.get(run, key), key)
    out = []
    for key, found in words:
        gone = set()
        for i in range(len(found) - window + 1):
            if first[tuple(found[i : i + window])] < key:
                gone |= set(range(i, i + window))
        out.append((key, len(found), len(gone), b" ".join(w for i, w in enumerate(found) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("window", [2, 5, 12, 50])
def test_repeated_passages_go(spark, window):
    rng = random.Random(window)
    words = [f"w{i}" for i in range(3000)]
    shared = [rng.choices(words, k=n) for n in (window, window, window - 1, 3 * window)]
    texts = []
    for _ in range(60):
        parts = [rng.choices(words, k=rng.randrange(3 * window)) for _ in range(4)]
        parts.insert(rng.randrange(4), rng.choice(shared))
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for part in parts for w in part))
    texts += [texts[3], texts[3], None, "", " \n ", "a " * 4 * window, "a " * 3 * window, f" {texts[5]} end", "ß " * window, "SS " * window]
    keys = rng.sample(range(1000), len(texts))
    rows = spark.createDataFrame([(k, t, "x") for k, t in zip(keys, texts)], "id long, text string, key string")
    found = passage_dedup.without_repeats(rows, key="id", window=window)
    assert found.columns == ["id", "text", "key", "kept"]
    assert sorted((r.id, *r.kept) for r in found.collect()) == sorted(passages(zip(keys, texts), window))


def test_passages_of_rows_with_one_key_or_none(spark):
    rows = [(2, "a b c d"), (2, "a b c d"), (1, "b c d"), (None, "b c d"), (None, "a b c d"), (3, "b c d e")]
    found = passage_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=3)
    assert Counter((r.doc_id, r.kept.text) for r in found.collect()) == Counter([(2, "a"), (2, "a"), (1, "b c d"), (None, "b c d"), (None, "a b c d"), (3, "e")])
    assert passage_dedup.without_repeats(found.drop("kept").where("false")).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(passage_dedup, "PIECE", 7)
    text = pa.scalar(b"  one two\nthree  averyveryverylongword four ")
    assert [w for piece in passage_dedup.pieces(text) for w in piece] == text.as_py().split()
    assert passage_dedup.kept_words(text, np.array([1]), 2) == (5, 2, b"one averyveryverylongword four")


@pytest.mark.parametrize("period", passage_dedup.COVERS)
def test_covers_have_every_distance(period):
    cover = passage_dedup.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_every_order_of_filters(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None, ""]), *(rng.choice([True, False, False, None]) for _ in range(4)), 7) for _ in range(300)]
    found = filter_audit.interactions(spark.createDataFrame(rows, "count_0 string, P boolean, Q boolean, R boolean, good boolean, step int"), "PQR", "count_0", ["good"])
    expected, taken = {}, Counter()
    for order in permutations(range(3)):
        for part in ("x", "y", ""):
            docs = [r for r in rows if (r[0] or "") == part]
            for step, f in enumerate(order):
                left = [r for r in docs if not any(r[1 + g] for g in order[:step])]
                gone = [r for r in left if r[1 + f]]
                taken[part, f] += len(gone)
                expected[part, "".join("PQR"[g] for g in order), step + 1] = [
                    len(left) - len(gone), len(gone), sum(bool(r[1 + f]) for r in docs) - len(gone),
                    sum(bool(r[1 + f]) and sum(map(bool, r[1:4])) == 1 for r in docs), f, sum(bool(r[4]) for r in gone),
                ]
    for (part, *_), figures in expected.items():
        figures[4] = taken[part, figures[4]]
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.shapley, r.good_lost] for r in found.collect()} == expected


def test_failures_of_documents(spark):
    long = " ".join(f"w{i}" for i in range(100))
    texts = {1: long, 2: long, 3: None, 4: "", 5: long.replace("w1", "w2"), 6: f"\n{long} $", 7: long.upper(), 8: " ".join(["a b"] * 50)}
    docs = spark.createDataFrame([(k, t, "en", 0) for k, t in texts.items()] + [(1, long, "en", 0)], "doc_id long, text string, lang string, A int")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.document_failures(docs, labels).collect()
    failed = sorted((r.doc_id, "".join(f for f in "ABCDE" if r[f]), r.good, r.toxic) for r in found if r.doc_id < 3)
    assert failed == [(1, "", True, False), (1, "", True, False), (2, "E", None, True)]
    assert {r.doc_id: "".join(f for f in "ABCDE" if r[f]) for r in found if r.doc_id > 2} == {3: "A", 4: "AE", 5: "", 6: "D", 7: "C", 8: "B"}
    assert filter_audit.interactions(filter_audit.document_failures(docs.where("false"), labels), "ABCDE", "lang").count() == 0


def merged(a, b):
    """Groups and links of two lists of token lengths, by walking along both."""
    groups, links, i, j, end_a, end_b = [([0], [0])], [(0, 0)], 0, 0, a[0], b[0]
    while i < len(a) - 1 or j < len(b) - 1:
        both = end_a == end_b
        if both:
            groups.append(([], []))
        if both or end_a < end_b:
            i += 1
        if both or end_b < end_a:
            j += 1
        if both or end_a < end_b:
            groups[-1][0].append(i)
        if both or end_b < end_a:
            groups[-1][1].append(j)
        end_a, end_b = sum(a[: i + 1]), sum(b[: j + 1])
        links.append((i, j))
    return groups, links


def test_tokens_are_linked_where_they_overlap():
    rng = random.Random(1)
    for _ in range(50):
        total = rng.randrange(1, 40)
        cut = lambda: np.diff([0, *sorted(rng.sample(range(1, total), rng.randrange(total))), total])
        a, b = cut(), cut()
        group_a, group_b, link_a, link_b = token_alignment.align(a, b)
        groups, links = merged(a.tolist(), b.tolist())
        assert list(zip(link_a, link_b)) == links
        assert [(np.flatnonzero(group_a == g).tolist(), np.flatnonzero(group_b == g).tolist()) for g in range(len(groups))] == groups


#: Made up, to hold what tokenizers treat specially.
TEXTS = [None, "", " ", "a  b", "a\n  b c", " x", "  x y ", "\t", "a\t b", "<s> </s> <|endoftext|> x", "\x00 a", "中文 中文中文", "é ﬁ x", "▁ a ▁b", "a\x1c b \x85 c", "don't  stop\r\n 12 34", "x" * 3000, "a 　 b", "<0x41> a", "the cat and the other cat", "the cat and the other cat"]


@pytest.mark.parametrize("block_bytes", [10, 1 << 20])
def test_alignment_equals_whole_texts_at_once(spark, block_bytes):
    paths = token_alignment.default_vocabulary_paths()
    a, bytes_a, b, bytes_b = token_alignment.tokenizers(*paths)
    counts, docs = Counter(), []
    for text in TEXTS:
        ids_a, ids_b = (a.encode_ordinary(f" {text}"), b.encode(text)) if text else ([], [])
        if not text or not b"".join(bytes_a[i] for i in ids_a) == b"".join(bytes_b[i] for i in ids_b) == f" {text}".encode():
            docs.append(None)
            continue
        groups, links = merged([len(bytes_a[i]) for i in ids_a], [len(bytes_b[i]) for i in ids_b])
        docs.append((ids_a, ids_b, groups, [(ids_a[i], ids_b[j]) for i, j in links]))
        counts.update(docs[-1][3])
    best = {j: max(n for (_, other), n in counts.items() if other == j) for _, j in counts}
    expected = []
    for doc in docs:
        if doc is None:
            expected.append((0, 0, 0, 0, "", 0, 0))
            continue
        ids_a, ids_b, groups, links = doc
        text = ";".join(f"{','.join(str(ids_a[i]) for i in x)}|{','.join(str(ids_b[j]) for j in y)}" for x, y in groups)
        expected.append((len(ids_a), len(ids_b), len(groups), len(links), hashlib.sha256(text.encode()).hexdigest(), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links)))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "key long, text string, block string")
    found = token_alignment.alignment(rows, *paths, key="key", block_bytes=block_bytes)
    assert [tuple(r[1:]) for r in found.orderBy("key").collect()] == expected
    assert token_alignment.alignment(rows.where("false"), *paths, key="key").count() == 0


def test_few_blocks_of_aligned_documents_are_in_memory_at_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "write_table", lambda df, name, **how: write_table(df, name, str(tmp_path / name), **how))
    rows = spark.createDataFrame([(i, f"number {i} of some short texts") for i in range(30)], "doc_id long, text string").coalesce(1)
    found = token_alignment.alignment(rows, *token_alignment.default_vocabulary_paths(), block_bytes=1)
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "aligned_blocks").glob("*.parquet")]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 30 and max(groups) == token_alignment.BLOCKS_AT_ONCE
    assert "hashpartitioning(block#" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 8), REPARTITION_BY_NUM" in plan
    assert found.count() == 30

"""The queries on whole corpus tables with nulls and odd texts, against plain re-computations."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from test_passages_filters_and_alignment import passages
from test_text_operators import secrets, strict_personal_data

from tablecraft.llm import bpe, queries


@pytest.fixture(scope="module")
def documents(root_odd):
    return pq.read_table(f"{root_odd}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents}


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def digest(text):
    return sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def components(links):
    """Smallest key that each key reaches, from a table of which keys are linked (both in ascending order)."""
    found = np.arange(len(links))
    while True:
        least = np.where(links, found, len(links)).min(axis=1)
        if (least == found).all():
            return found
        found = least


def test_tokens_of_documents(spark, root_odd, texts):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(bpe.default_vocabulary_path())
    known.no_truncation()
    known.no_padding()
    expected = []
    for key, text in texts.items():
        ids = known.encode(text, add_special_tokens=False).ids
        expected.append((key, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), digest(known.decode(ids, skip_special_tokens=False))))
    assert rows(queries.tokenize_documents(spark, root_odd), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected)


def test_secrets_of_documents(spark, root_odd, texts):
    kinds, expected = ["assign", "access", "hex"], []
    for key, text in texts.items():
        found = secrets(text)
        expected.append((key, *[sum(k == i for _, k, _ in found) for i in range(3)], digest(",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in found))))
    assert rows(queries.secrets_in_documents(spark, root_odd), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(expected)


def test_personal_data_of_documents(spark, root_odd, texts):
    found = {r.doc_id: r for r in queries.personal_data_in_documents(spark, root_odd).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        spans, r = strict_personal_data(text), found[key]
        assert Counter(k for k, _, _ in spans) == Counter(email=r.n_email, ip=r.n_ip, card=r.n_card, phone=r.n_phone)
        written = [f"{k}:{s}:{e}" for k, s, e in spans]
        assert r.base_sha256 == digest(",".join(written)) and set(written) <= set(r.spans.split(","))


def test_near_duplicates_of_documents(spark, root_odd, texts):
    keys, prints = sorted(texts), []
    for key in keys:
        found = words(re.sub("[A-Z]+", lambda m: m[0].lower(), texts[key]))
        hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
        bits = np.unpackbits(np.array(hashes, ">u8").view("u1").reshape(-1, 8), axis=1)
        prints.append(2 * bits.sum(axis=0, dtype=int) > len(hashes))
    x = np.array(prints).astype(int)
    differing = x @ (1 - x).T + (1 - x) @ x.T
    expected = [(k, np.packbits(p).tobytes().hex(), keys[c]) for k, p, c in zip(keys, prints, components(differing <= 3))]
    assert rows(queries.simhash_components(spark, root_odd), "doc_id", "fingerprint", "component_id") == expected


def test_repeated_passages_of_documents(spark, root_odd, texts):
    expected = [(key, n, removed, digest(kept)) for key, n, removed, kept in passages(texts.items(), 50)]
    assert rows(queries.remove_repeated_passages(spark, root_odd), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected)


def test_shards_of_documents(spark, root_odd, texts):
    found = queries.shard_documents(spark, root_odd)
    assert rows(found, "doc_id", "size", "text_crc32") == sorted((k, len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in texts.items())
    slots = defaultdict(list)
    for shard, slot in rows(found, "shard", "slot"):
        slots[shard].append(slot)
    assert sorted(slots) == list(range(16)) and all(s == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(texts) // 16, -(-len(texts) // 16)}


def test_mixture_of_documents(spark, root_odd, documents):
    sizes = defaultdict(dict)
    for r in documents:
        sizes[r["source"]][r["doc_id"]] = len(words(r["text"] or ""))
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(sources, [5, 2, 1] * len(sources)))
    has = {s: sum(sizes[s].values()) for s in sources}
    full, target = set(), {}
    while True:
        left = sum(has.values()) - sum(3 * has[s] for s in full)
        target = {s: 3 * has[s] if s in full else left * weight[s] / sum(weight[o] for o in sources if o not in full) for s in sources}
        above = {s for s in sources if target[s] > 3 * has[s]}
        if not above:
            break
        full |= above
    found = {r.doc_id: r for r in queries.mix_documents(spark, root_odd).collect()}
    assert len(found) == len(documents)
    for s in sources:
        for key, size in sizes[s].items():
            r = found[key]
            assert (r.size, r.source_size) == (size, has[s]) and r.target == pytest.approx(target[s]) and 0 <= r.taken <= 3 * size
        assert abs(sum(found[key].taken for key in sizes[s]) - target[s]) <= max(sizes[s].values())


def test_toxicity_of_documents(spark, root_odd, texts):
    found = queries.toxicity_of_documents(spark, root_odd).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_filters_on_documents(spark, root_odd, documents):
    seen, failing = {}, Counter()
    for r in sorted(documents, key=lambda r: r["doc_id"]):
        text = r["text"] or ""
        found = words(text)
        fails = [len(found) < 100, 100 * len(set(found)) < 80 * len(found), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), text in seen]
        seen[text] = True
        failing[r["lang"] or "", "".join(f for f, bad in zip("ABCDE", fails) if bad)] += 1
    expected = []
    for part in {p for p, _ in failing}:
        for order in map("".join, permutations("ABCDE")):
            for step, f in enumerate(order, 1):
                count = lambda test: sum(n for (p, fails), n in failing.items() if p == part and test(set(fails)))
                before = set(order[: step - 1])
                expected.append((part, order, step, count(lambda x: not x & (before | {f})), count(lambda x: f in x and not x & before), count(lambda x: f in x and bool(x & before)), count(lambda x: x == {f})))
    assert rows(queries.audit_filters(spark, root_odd), "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails") == sorted(expected)


def test_verdicts_on_pages(spark, root_odd):
    urls = {r["page_id"]: r["url"] for r in pq.read_table(f"{root_odd}/pages.parquet").to_pylist()}
    found = queries.judge_pages(spark, root_odd).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", urls[r.page_id] or "").groups(default="")
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fitting = [(len(h + p), h + p, v) for v, h, p in queries.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, r.verdict))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict) and verdict in ("allow", "block")


def test_search_and_links_of_embeddings(spark, root_odd):
    table = {r["vec_id"]: r["embedding"] for r in pq.read_table(f"{root_odd}/embeddings.parquet").to_pylist()}
    good = sorted(k for k, v in table.items() if v and None not in v and np.isfinite(v).all())
    x = np.array([table[k] for k in good], dtype=float)
    whole = np.floor(256 * x).astype(int)
    best = []
    for i, key in enumerate(good):
        if key % 50 == 0:
            scores = sorted((-int(s), k) for k, s in zip(good, whole @ whole[i]) if k != key)[:5]
            best += [(key, n, k, -s) for n, (s, k) in enumerate(scores, 1)]
    assert rows(queries.search_vectors(spark, root_odd), "query_id", "rank", "vec_id", "score") == best

    lengths = np.linalg.norm(x, axis=1)
    unit = x / np.where(lengths == 0, 1, lengths)[:, None]
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, True)
    linked = {k: (int(n) - 1, good[c]) for k, n, c in zip(good, close.sum(axis=1), components(close))}
    expected = [(k, *linked.get(k, (0, k)), linked.get(k, (0, k))[1] == k) for k in sorted(table)]
    assert rows(queries.near_duplicate_vectors(spark, root_odd), "vec_id", "n_links", "component_id", "kept") == expected

"""Operators on documents against plain re-computations on small made-up texts, odd rows included."""

import os
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tablecraft.llm import bpe, mixing, personal_data, secret_scan, sharding, simhash, toxicity

#: Invented credentials, cards and addresses.
TEXTS = [
    (1, None), (2, ""), (3, "   \n\t"), (4, "One two"), (5, "One two"), (None, "No key at all here"),
    (6, 'token: token: abcdefghij PassWord="zzzzzzzzz" \U0001f600 api_key=:x apikey= \'AKIAAKIAAKIAAKIA\''),
    (7, "Token=12345678 \U0001f600 " + "a" * 40 + " x" + "0" * 31), (7, "secret==aaaaaaaaaa AKIA123"),
    (8, "a@b.c_d@e.f x@@y.z 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (743) 555-3824 or 555-3824"),
    (9, "<|endoftext|> It's <|ENDOFTEXT|> ΣΑΣ İ é\x1cx aaaa aaaaa 123 !!! " + "long " * 20000),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names that the operators use themselves.
    rows = [(i, t, None if n % 4 == 0 else f"s{n % 3}", 1, "x") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, key string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_bpe_equals_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer

    path = bpe.default_vocabulary_path()
    known = Tokenizer.from_file(path)
    found = bpe.decode(bpe.encode(docs, path), path)
    for r in found.collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == known.decode(ids, skip_special_tokens=False)
    assert found.columns == [*docs.columns, "token_ids", "decoded"]
    assert bpe.round_trip_digests(empty, path).count() == 0


def secrets(text):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_secrets_equal_a_full_scan(docs, empty):
    for r in secret_scan.find_secrets(docs).collect():
        assert [(s.start, s.rule, s.end) for s in r.secrets] == secrets(r.text or "")
    clean = secret_scan.redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS)
    assert not any(secrets(r.text or "") for r in clean.collect())
    assert secret_scan.redact(empty).count() == 0


def test_trigram_queries_follow_from_the_expressions():
    assert secret_scan.literal_query("(abcd|xyz)[0-9]+end") == [{"abcd", "xyz"}, {"end"}]
    assert secret_scan.literal_query("[a-f]+") == []


def strict_personal_data(text):
    digits = lambda m: re.sub(r"\D", "", m)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, good) in checks.items() for m in re.finditer(p, text) if good(m[0])]


def test_strict_personal_data_equals_plain_patterns():
    for text in [t or "" for _, t in TEXTS] + ["9" * 5000, "a" * 5000 + "@", "1.2.3." * 300]:
        assert [(personal_data.KINDS[s.kind], s.start, s.end) for s in personal_data.pattern_spans(text)[0]] == strict_personal_data(text)


def test_skip_edges_find_repeated_mentions(spark, docs):
    weights = personal_data.fit(docs)
    text = "Call +1 (743) 555-3824 now. Later (743) 555-3824 again, in 2021."
    more = [text[s.start : s.end] for s, base in personal_data.spans(text, weights) if not base]
    assert len(more) == 1 and more[0].endswith("555-3824")
    assert personal_data.spans("Nothing but 555-3824 and 555-3824", weights) == []
    found = docs.select(personal_data.personal_data(spark, F.col("text"), weights).alias("p")).collect()
    assert sum(len(r.p) > 0 for r in found) == 1


def added(text, weights):
    return [text[s.start : s.end] for s, base in personal_data.spans(text, weights) if not base]


def test_repeats_are_found_however_common_their_shape_is():
    # Invented phone numbers, most of them never written in full.
    counts = Counter()
    for i in range(5000):
        counts.update(personal_data.factors_in(f"Call 555-{i:04} or 12 556-{i:04}." + (f" Also +1 (743) 557-{i:04}, so 557-{i:04}." if i % 50 == 0 else "")))
    weights = personal_data.weigh(counts)
    assert added("Call +1 (743) 555-3824. Again: 555-3824, room 12 555-3824, or 555-3824. Not 555-9999.", weights) == ["555-3824"] * 3


@pytest.mark.parametrize("text, repeat", [
    # Invented numbers and addresses.
    ("Call +1 743 555 3824. Or 743 555 3824 then", "743 555 3824"),
    ("Call +44 20 7946 0958. Or 020 7946 0958 then", "020 7946 0958"),
    ("Card 4111 1111 1111 1111, again 4111.1111.1111.1111", "4111.1111.1111.1111"),
    ("Mail jane.doe@example.com, that is jane.doe at example.com", "jane.doe at example.com"),
    ("Mail contact@example.com to contact us, or contact (at) example.com", "contact (at) example.com"),
    ("Mail jane.doe@example.com. Thanks, jane.doe", "jane.doe"),
])
def test_repeats_in_another_form_are_found(text, repeat):
    assert added(text, personal_data.weigh({})) == [repeat]


def test_rare_tokens_beside_a_match_need_no_repeat_elsewhere():
    # An invented number with its extension.
    assert added("Call +1 (743) 555-3824 x22 now", personal_data.weigh({})) == ["x22"]


def test_samples_of_huge_corpora_are_not_empty():
    for total in (30_000, 10**12):
        assert (personal_data.sample_bound(20_000, total) + 2**63) / 2**64 * total == pytest.approx(20_000)


def test_simhash_components_equal_all_pairs(docs, empty):
    found = {r.text: r for r in docs.select("doc_id", "text").join(simhash.near_duplicates(docs), "doc_id").collect()}

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert found["One two"].component_id == 4
    assert found[""].component_id == found["   \n\t"].component_id == 1
    assert found["One two"].fingerprint & (2**64 - 1) == fingerprint("One two")
    prints = {fingerprint(t) for _, t in TEXTS}
    kept = simhash.keep_one(docs)
    assert kept.count() == len(prints) and kept.columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_crowded_buckets_in_tiles_lose_no_link(spark):
    near = spark.createDataFrame([(sum(1 << b for b in range(i % 3, 60, 7 + i % 2)) ^ (1 << i),) for i in range(40)], "fingerprint long").distinct()
    values = [r.fingerprint for r in near.collect()]
    sizes = []
    for tile_rows in (8192, 3):
        roots = simhash.components(simhash.linked_fingerprints(near, 3, tile_rows=tile_rows), "a", "b")
        sizes.append(sorted((r.node, r.root) for r in roots.collect()))
    linked = {a for a in values for b in values if a != b and (a ^ b).bit_count() <= 3}
    assert sizes[0] == sizes[1] and {n for pair in sizes[0] for n in pair} == linked


def test_shards_are_equal_and_keep_the_mixture(spark, docs, empty):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 10 < 8, "small").alias("source"))
    dealt = sharding.proportional_shards(rows, 16).toPandas()
    sizes = dealt.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1 and len(sizes) == 16
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    per = dealt[dealt.source == "big"].groupby("shard").size()
    assert per.max() - per.min() <= 2
    assert sharding.proportional_shards(docs.drop("text"), 4).count() == len(TEXTS)
    assert sharding.proportional_shards(empty.drop("text"), 4).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    words = F.array_join(F.transform(F.sequence(F.lit(1), (F.col("id") * 37 % 90 + 1).cast("int")), lambda i: F.lit("w")), " ")
    rows = spark.range(1200).select(F.col("id").alias("doc_id"), words.alias("text"), F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit("c"), F.lit(None)), (F.when(F.col("id") < 60, 1).otherwise(F.col("id") % 3 + 2)).cast("int")).alias("source"))
    mixed = mixing.mix(rows).select("doc_id", "source", "mix.*").toPandas()
    assert mixed.groupby("source", dropna=False).target.first().sum() == pytest.approx(mixed["size"].sum())
    for _, part in mixed.groupby("source", dropna=False):
        assert (part["size"] * part.copies).sum() == pytest.approx(part.target.iloc[0], abs=50)
        assert part.copies.max() <= 3 and part.target.iloc[0] <= 3 * part["size"].sum() + 1e-6
    assert all(0 <= p <= 1 for ps in mixed.positions for p in ps)
    assert mixing.in_training_order(docs).columns == [*docs.columns, "position"]
    assert mixing.in_training_order(empty).count() == 0


def test_words_follow_the_schedule_of_their_source(spark):
    # Many documents share each size.
    text = F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 4 + 3).cast("int")), " ")
    name = F.when(F.col("id") < 9000, "a").when(F.col("id") < 10500, "b").otherwise("c")
    rows = spark.range(18000).select(F.col("id").alias("doc_id"), text.alias("text"), name.alias("source"))
    taken = mixing.mix(rows).select("source", "mix.size", F.explode("mix.positions").alias("at")).toPandas()
    for source, tilt in zip("abc", mixing.TILTS):
        part = taken[taken.source == source]
        for t in (i / 10 for i in range(1, 11)):
            assert part["size"][part["at"] <= t].sum() == pytest.approx(part["size"].sum() * (t + tilt * (t - t * t)), abs=15)


@pytest.fixture(scope="module")
def spoken(spark):
    # "grumble" and "snarlish" stand for insults; words of digits-free letters are noise.
    noise = lambda i: " ".join("".join(chr(97 + (i * 7 + j * k) % 26) for k in range(2, 7)) for j in range(12))
    rows = [(i, noise(i) + (" grumble snarlish" if i % 5 == 0 else ""), i % 5 == 0) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, bad boolean")


def test_toxicity_on_held_out_rows(spark, spoken, docs, empty):
    labels = spoken.where("doc_id % 4 <> 0").select("doc_id", F.col("bad").cast("int").alias("toxic"))
    index = toxicity.fit(spoken, labels.unionByName(spark.createDataFrame([(None, 1), (3, None), (1, 1)], "doc_id long, toxic int")))
    scored = spoken.select("bad", "doc_id", toxicity.toxicity(spark, F.col("text"), index)["score"].alias("score")).where("doc_id % 4 = 0").collect()
    assert all((r.score >= 0.5) == r.bad for r in scored)
    assert all(0 <= index.score(t, 15)[0] <= 1 for _, t in TEXTS)
    assert toxicity.drop_toxic(docs, labels.where("false")).count() == len(TEXTS)
    assert toxicity.drop_toxic(empty, labels).count() == 0


def test_block_maxima_give_the_exact_neighbours(spark, spoken):
    import numpy as np

    rng = np.random.default_rng(3)
    weights = rng.random((12, 500)) * (rng.random((12, 500)) < 0.3)
    maxima = np.pad(weights, ((0, 0), (0, -500 % toxicity.BLOCK))).reshape(12, -1, toxicity.BLOCK).max(axis=2)
    index = toxicity.Index({}, weights, maxima, np.arange(500), np.zeros(500), 0.0)
    for _ in range(30):
        at, query = np.sort(rng.choice(12, 3, replace=False)), rng.random(3)
        exact = query @ weights[at]
        best, similarity = index.nearest(at, query, 7)
        assert best.tolist() == np.lexsort((np.arange(500), -exact))[:7].tolist()
        assert similarity == pytest.approx(exact[best])


def test_odd_tables_pass_through_the_pipeline_steps(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    kept = simhash.keep_one(docs)
    assert 0 < secret_scan.redact(kept).count() == kept.count() < docs.count()


def test_personal_data_in_extreme_texts():
    import time

    # Made up: address parts of thousands of digits, and very many addresses of one name.
    assert personal_data.pattern_spans("0" * 5000 + ".1.1.1 " + "9" * 5000 + ".1.1.1")[0][0].kind == 1
    text = " ".join(f"info@host{i}.example" for i in range(20_000)) + " or info at host7.example"
    began = time.process_time()
    found = personal_data.spans(text, personal_data.weigh({}))
    assert len(found) == 20_001 and not found[-1][1]
    assert time.process_time() - began < 10


def test_remembered_texts_are_bounded(monkeypatch):
    vocabulary = bpe.Vocabulary(bpe.read_vocabulary(bpe.default_vocabulary_path()))
    texts = ["".join(chr(0x4E00 + (i * j * 31 + j) % 5000) for j in range(1, 400)) for i in range(300)]
    whole, small = bpe.Encoder(vocabulary), bpe.Encoder(vocabulary, remembered_ids=5000)
    for i in range(0, len(texts), 10):
        (a, starts), (b, again) = (encoder.encode(texts[i : i + 10]) for encoder in (whole, small))
        assert a.tolist() == b.tolist() and starts.tolist() == again.tolist()
        assert len(small.ids) < 5000 + 3 * 10 * 400 + 10


def test_the_pipeline_keeps_the_training_order(spark, tmp_path):
    import corpus_pipeline

    rows = spark.range(600).select(
        F.col("id").alias("doc_id"),
        F.array_join(F.transform(F.sequence(F.lit(1), (F.col("id") % 40 + 20).cast("int")), lambda i: F.conv(F.hex(F.abs(F.xxhash64(i, "id"))), 16, 36)), " ").alias("text"),
        F.lit("en").alias("lang"), F.when(F.col("id") < 300, "a").when(F.col("id") < 500, "b").alias("source"), F.lit(0).alias("n_chars"),
    )
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so small a table is one file
    try:
        tokens = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tokens.columns == ["doc_id", "source", "position", "token_ids"]
    files = tokens.select(F.input_file_name().alias("file"), "position", "source").toPandas()
    assert files.file.nunique() > 1
    spans = files.groupby("file").position.agg(["min", "max"]).sort_index()
    assert (spans["max"].to_numpy()[:-1] <= spans["min"].to_numpy()[1:]).all()
    assert all(part.position.is_monotonic_increasing for _, part in files.groupby("file", sort=False))
    # The first source weighs more at the start of training, the last one at its end.
    assert files[files.source == "a"].position.mean() < files[files.source == "b"].position.mean() < files[files.source.isna()].position.mean()

"""Vector search, vector near-dedup and URL rules against brute force on small made-up tables."""

import numpy as np
import pytest

from tablecraft.llm import url_filter, vector_dedup, vector_search

ODD = [(9001, None), (9002, [1.0, None]), (9003, [float("nan"), 1.0]), (9004, [float("inf"), 1.0]), (9005, []), (9006, [0.0, 0.0])]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 64))
    x[500:] = x[:100] + 0.15 * rng.normal(size=(100, 64))
    x[:20] = x[20]  # one vector many times
    return x / np.linalg.norm(x, axis=1)[:, None]


def table(spark, x):
    return spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + [(i, v, 1) for i, v in ODD], "vec_id long, embedding array<double>, score int")


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 70, "block_queries": 5}])
def test_search_equals_brute_force(spark, vectors, sizes):
    rows = table(spark, vectors)
    found = {tuple(r) for r in vector_search.top_k(rows, rows.where("vec_id % 20 = 0"), k=5, **sizes).collect()}
    x, ids = np.floor(256 * vectors).astype(int), np.arange(len(vectors))
    expected = set()
    for q in range(0, len(x), 20):
        order = [i for i in np.lexsort((ids, -(x @ x[q]))) if i != q][:5]
        expected |= {(q, n, int(i), int(x[i] @ x[q])) for n, i in enumerate(order, 1)}
    assert found == expected | {(9006, *r[1:]) for r in found if r[0] == 9006}


def test_search_returns_all_when_there_are_fewer(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0]), (None, [3.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_k(rows, rows.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]


@pytest.mark.parametrize("size", [3e5, 1e6, 1e300])
def test_search_with_large_components(spark, size):
    x = np.random.default_rng(2).integers(-size, size, (300, 16)) if size < 1e9 else np.full((300, 16), size)
    rows = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = [tuple(r) for r in vector_search.top_k(rows, rows.where("vec_id < 3"), k=4).orderBy("query_id", "rank").collect()]
    exact = [[sum(256 * 256 * int(a) * int(b) for a, b in zip(x[q], v)) for v in x] if size < 1e9 else [2**63 - 1] * len(x) for q in range(3)]
    best = [sorted((-s, i) for i, s in enumerate(scores) if i != q)[:4] for q, scores in enumerate(exact)]
    assert found == [(q, n, i, -s) for q in range(3) for n, (s, i) in enumerate(best[q], 1)]


@pytest.mark.parametrize("tile_rows", [4096, 7])
def test_links_equal_all_pairs(spark, vectors, tile_rows):
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(table(spark, vectors), tile_rows=tile_rows).collect()}
    close = vectors @ vectors.T >= 0.9
    np.fill_diagonal(close, False)
    assert [found[i].n_links for i in range(len(vectors))] == close.sum(axis=1).tolist()
    assert all(found[i].component_id == 0 for i in range(21))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _ in ODD)


def test_recall_at_the_threshold(spark):
    rng = np.random.default_rng(5)
    a, b = (v / np.linalg.norm(v, axis=1)[:, None] for v in rng.normal(size=(2, 1000, 64)))
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.905 * a + np.sqrt(1 - 0.905**2) * b / np.linalg.norm(b, axis=1)[:, None]
    found = vector_dedup.near_duplicates(table(spark, np.concatenate((a, b))))
    assert found.where("n_links > 0").count() >= 0.9 * 2000


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 8))
    own = vector_dedup.nearest_e8(x)
    others = own[:, None] + vector_dedup.STEPS
    assert (((x - own) ** 2).sum(axis=1)[:, None] <= ((x[:, None] - others) ** 2).sum(axis=2) + 1e-9).all()


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("block", "shop.test", "/a/"), ("allow", "www.shop.test", "/a/"), ("block", "test", "/b/c/"), ("allow", "test", "/")], "verdict string, host string, path string")
    urls = [None, "", "no scheme", "http://SHOP.test/a/x?q=/b/", "https://m.www.shop.test/a/", "http://shop.test/a", "x://y.test/b/c/d", "x://y.test", "http://shop.test.org/a/", "http://eshop.test/a/"]
    rows = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls + urls[3:4])], "page_id int, url string, full string")
    found = url_filter.judge(rows, rules, default="unknown")
    assert found.columns == ["page_id", "url", "full", "host", "path", "rule", "verdict"]
    verdicts = [r.verdict for r in found.orderBy("page_id").collect()]
    assert verdicts == ["unknown"] * 3 + ["block", "allow", "allow", "block", "unknown", "unknown", "allow", "block"]
    assert url_filter.judge(rows.where("false"), rules).count() == 0
    assert url_filter.judge(rows, rules.where("false")).where("verdict = 'allow'").count() == rows.count()

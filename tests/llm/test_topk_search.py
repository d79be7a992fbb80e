"""Top-k search against scoring everything."""

import numpy as np
import pytest

from marginflow.llm import topk_search


def brute(vectors, queries, k):
    wide = max(len(v) for v in vectors.values())
    full = {i: np.pad(np.array(v, int), (0, wide - len(v))) for i, v in vectors.items()}
    out = []
    for q in queries:
        best = sorted((-int(full[q] @ full[i]), i) for i in full if i != q)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("spread, offset", [(3, 0), (1000, 0), (10, 50), (2**28, 0)])
def test_equals_brute_force(spark, monkeypatch, spread, offset):
    monkeypatch.setattr(topk_search, "BLOCK", 16)
    monkeypatch.setattr(topk_search, "GROUP", 150)
    monkeypatch.setattr(topk_search, "QUERIES", 7)
    rng = np.random.default_rng(spread)
    vectors = {int(i): (rng.integers(-spread, spread + 1, 8) + offset).tolist() for i in rng.permutation(500)}
    vectors |= {i: [1] * 8 for i in range(600, 660)} | {700: [], 701: [5]}  # ties and short ones
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, values array<long>")
    found = topk_search.top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    assert sorted(map(tuple, found)) == brute(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (3, [0, 1])], "vec_id long, values array<long>")
    assert [tuple(r) for r in topk_search.top_k(table, table.where("vec_id = 0"), 5).collect()] == [(0, 1, 3, 2)]
    assert topk_search.top_k(table.limit(0), table.limit(0), 5).count() == 0

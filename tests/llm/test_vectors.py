"""Vector groups and hard negatives against all pairs in double precision, on made-up vectors."""

import numpy as np
import pytest

from marginflow.llm import embedding_dedup, hard_negatives, queries

SCHEMA = "vec_id long, embedding array<double>, label int, n string"


def made_up_vectors(n: int, seed: int = 3) -> list[tuple]:
    """Clusters of near-equal vectors of all lengths; every third one sits between clusters."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(12, 16))
    out = []
    for i in range(n):
        x = centres[i % 12] + rnd.normal(size=16) * rnd.choice([0.0, 0.1, 0.35])
        if i % 3 == 0:
            x += centres[(i + 1) % 12] * rnd.random()
        out.append((i, (x * rnd.choice([1e-3, 1, 50])).tolist(), int(rnd.integers(3) // 2), "x"))
    return out


ODD = [(1000, None, 0, ""), (1001, [], 0, ""), (1002, [0.0] * 16, 0, ""), (1003, [1.0, None], 0, ""),
       (1004, [float("nan")] * 16, 0, ""), (1005, [float("inf")] * 16, 0, ""), (1006, [1.0] * 16, None, ""),
       (None, [1.0] * 16, 0, ""), (1007, [1.0, 2.0], 0, ""), (1008, [2.0, 4.0, 0.0], 0, "")]


def all_pairs(rows, threshold: float) -> dict:
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and None not in r[1]
              and np.isfinite(r[1]).all() and any(r[1])]
    x = np.stack([np.pad(r[1], (0, 16 - len(r[1]))) for r in usable])
    ids, labels = np.array([r[0] for r in usable]), np.array([r[2] for r in usable])
    close = (x @ x.T / np.linalg.norm(x, axis=1) / np.linalg.norm(x, axis=1)[:, None] >= threshold)
    close &= (labels == labels[:, None]) & ~np.eye(len(x), dtype=bool)
    group = ids.copy()
    for _ in range(len(x)):
        group = np.minimum(group, np.where(close, group, ids.max()).min(axis=1))
    found = {r[0]: (0, r[0]) for r in rows}
    return found | {int(i): (int(n), int(g)) for i, n, g in zip(ids, close.sum(axis=1), group)}


@pytest.mark.parametrize("tile", [1 << 14, 40])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rows = made_up_vectors(400) + ODD
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    assert len(found) == len(rows)
    want = all_pairs(rows, 0.93)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert 50 < sum(r.kept for r in found) < 350


def test_bounds_hold_and_leave_few_pairs_open():
    x = embedding_dedup.unit(np.random.default_rng(1).normal(size=(300, 48)) ** 3)
    coded = embedding_dedup.Quantised(x)
    near, off = coded.products(slice(0, 300), coded)
    assert (np.abs(near - x @ x.T) <= off).all()
    assert off.max() < 0.05


def test_equal_vectors_are_one_group(spark):
    rows = [(i, [0.25, -0.5, 3.0], 7, "") for i in range(700)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(699, 0)}


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.near_duplicates(none, 0.93).collect() == []
    assert queries.contrastive_negatives(none).collect() == []


def every_negative(rows, positives: int, negatives: int) -> list[tuple]:
    rows = [r for r in rows if None not in (r[0], r[1], r[2]) and None not in r[1] and np.isfinite(r[1]).all()]
    x = np.stack([np.pad(np.floor(256 * np.array(r[1], float)), (0, 16 - len(r[1]))) for r in rows]).astype(int)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    out = []
    for i in np.flatnonzero(ids % 100 == 0):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:positives]:
            far = [j for j in order if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out += [(int(ids[i]), int(ids[p]), k, int(ids[j]), int(score[p]), int(score[j]))
                    for k, j in enumerate(far[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [1 << 14, 50])
def test_negatives_equal_those_of_all_scores(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "GROUP", max(1, tile // 25))
    rows = made_up_vectors(700, seed=8) + ODD
    found = queries.contrastive_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    want = every_negative(rows, 5, 10)
    assert len(want) > 100
    assert sorted(tuple(r) for r in found) == want


def test_summaries_bound_scores_and_leave_few():
    rnd = np.random.default_rng(4)
    x = np.rint(np.repeat(rnd.normal(size=(2000, 4)), 16, axis=1) * 90 + rnd.normal(size=(2000, 64)) * 9).astype(np.int64)
    exact, spreads = x[:50] @ x.T, []
    for segments in hard_negatives.SEGMENTS:
        mean, deviation = hard_negatives.summary(x, segments)
        off = np.abs(mean[:50] @ mean.T - exact)
        spread = deviation[:50] @ deviation.T
        assert (off <= spread + 1e-6).all()
        spreads.append(spread.mean())
    assert spreads == sorted(spreads, reverse=True)
    found = hard_negatives.Searched(np.arange(2000), x)
    levels = [(m[0], d[0]) for m, d in found.summaries]
    left = found.candidates(np.arange(2000), levels, float(np.sqrt((x[0] ** 2).sum())), np.array([(0, 10**6)]), 10)
    assert set(np.argsort(-np.where(exact[0] <= 10**6, exact[0], -1), kind="stable")[:10]) <= set(left)
    assert len(left) < 400


def test_large_whole_numbers_are_exact(spark):
    big = 1 << 29
    rows = [(0, [big, big + 1], 1), (1, [big, big], 1), (2, [big // 2, big // 2 + 1], 2), (3, [big // 2, big // 2], 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>, label int")
    found = hard_negatives.hard_negatives(vectors, vectors["vec_id"] == 0).orderBy("rank").collect()
    assert [(r.negative_id, r.negative_score) for r in found] == [
        (i, sum(a * b for a, b in zip(rows[0][1], rows[i][1]))) for i in (2, 3)]

"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import xxhash

from marginflow.llm import simhash
from marginflow.llm.components import components


def slow_fingerprint(text, each):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    grams = [b" ".join(words[i:i + each]) for i in range(max(1, len(words) - each + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return simhash.signed(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))


def groups_of(prints, most):
    """Brute force: the smallest id that each id reaches."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= most and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \t\n", "One", "one two three", "A b C d e F g", "é É ü x y z " * 9, "a b c d e"):
        for each in (1, 4):
            assert simhash.text_fingerprint(text, each) == slow_fingerprint(text, each)


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for k in range(150):
        text = [rng.choice(words) for _ in range(rng.choice((3, 40, 90)))]
        rows.append((k, " ".join(text), "x"))
        if k % 3 == 0:  # a near copy: one word differs
            text[rng.randrange(len(text))] = "changed"
            rows.append((1000 + k, " ".join(text), None))
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, rows[0][1], "x"), (2003, rows[0][1].upper(), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    for most in (0, 4, 8):
        found = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, most).collect()}
        prints = {i: slow_fingerprint(t, 4) for i, t, _ in rows}
        assert {i: r.fingerprint for i, r in found.items()} == prints
        assert {i: r.component_id for i, r in found.items()} == groups_of(prints, most)


def test_close_pairs_are_complete_in_a_dense_group(spark):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(2**62))
    prints = {centre}
    while len(prints) < 120:
        x = centre
        for b in rng.choice(64, int(rng.integers(1, 5)), replace=False):
            x ^= 1 << int(b)
        prints.add(simhash.signed(x & (2**64 - 1)))
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {(r.a, r.b) for r in simhash.close_pairs(table, 4).collect()}
    assert found == {(a, b) for a in prints for b in prints
                     if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 4}


def test_radii_cover_every_distance():
    cost = np.array([[0, 1, 9, 30], [0, 5, 6, 7], [0, 2, 20, 90]])
    price, radii = simhash.choose_radii(cost, 1)
    assert sum(radii) == 1 and price == min(
        cost[0, a + 1] + cost[1, b + 1] + cost[2, c + 1]
        for a in range(-1, 3) for b in range(-1, 3) for c in range(-1, 3) if a + b + c == 1)


def test_empty_table_and_null_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty, 4, 4).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (None, "c d e f g"), (7, "a b")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs, 4, 0).collect()}
    assert found == {(None, 7), (None, None), (7, 7)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3), (200, 199)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 160)}, 199: 199, 200: 199}

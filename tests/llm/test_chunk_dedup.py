"""Repeated passages planted in made-up texts."""

import random

import numpy as np
import pyarrow as pa

from marginflow.llm import chunk_dedup
from marginflow.llm.texts import chunks


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghéü") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_planted_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(4)
    shared = [words(rng, 60) for _ in range(20)]
    rows = [(k, f"{words(rng, 100)} {shared[k % 20]}\n{words(rng, 30)}") for k in range(60)]
    rows += [(k, words(rng, 150)) for k in range(100, 140)] + [(200, None), (201, ""), (None, shared[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    passages = chunk_dedup.repeated_passages(docs, 25)
    text, at = dict(rows), {p: t for t, p in enumerate(shared)}
    found = passages.collect()
    assert {r.doc_id for r in found} == set(range(20, 60))
    for r in found:
        assert r.first_key == r.doc_id % 20 and text[r.doc_id][r.start:r.end] in text[r.first_key]
        assert len(text[r.doc_id][r.start:r.end].split()) >= r.n_words - 1 >= 24
    left = {r.doc_id: r for r in chunk_dedup.without_passages(docs, passages).collect()}
    for k, r in left.items():
        cut = r.removed[0]
        assert r.text == text[k][:cut.start] + text[k][cut.end:] and r.first_keys == [k % 20]
    assert len(at) == 20


def test_exact_copies_and_repeats_inside_one_text(spark):
    rng = random.Random(6)
    a, b = words(rng, 80), words(rng, 80)
    docs = spark.createDataFrame([(1, a), (2, a), (3, f"{b} {b}")], "doc_id long, text string")
    found = {r.doc_id: r for r in chunk_dedup.repeated_passages(docs, 25).collect()}
    assert set(found) == {2, 3} and (found[2].start, found[2].end, found[2].first_key) == (0, len(a), 1)
    assert found[3].first_key == 3 and found[3].start >= len(b)


def test_passages_of_short_words_are_found_from_end_to_end(spark):
    rng = random.Random(5)

    def short(n):
        return " ".join("".join(rng.choice("abcdefghéü") for _ in range(rng.randint(2, 4))) for _ in range(n))
    shared = [short(40) for _ in range(20)]
    rows = [(k, f"{short(60)} #{k} {shared[k % 20]} {k}# {short(60)}") for k in range(40)]
    found = chunk_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 38).collect()
    assert {r.doc_id: (rows[r.doc_id][1][r.start:r.end].strip(), r.n_words, r.first_key) for r in found} == \
        {k: (shared[k - 20], 40, k - 20) for k in range(20, 40)}


def test_chunks_of_a_text_do_not_depend_on_its_neighbours():
    rng = random.Random(7)
    texts = [words(rng, n) for n in (1, 40, 3, 200)] + ["", "ab" * 5000, " "]
    alone = [np.concatenate([chunk_dedup.chunk_starts(c) for c in chunks(pa.array([t]))]).tolist() for t in texts]
    together = next(chunks(pa.array(texts)))
    starts = chunk_dedup.chunk_starts(together)
    for k, own in enumerate(alone):
        a, b = together.bounds[k], together.bounds[k + 1]
        assert (starts[(starts >= a) & (starts < b)] - a).tolist() == own


def test_insertion_only_changes_chunks_around_it():
    text = words(random.Random(8), 500)
    changed = text[:1000] + "inserted" + text[1000:]

    def pieces(t):
        raw = t.encode()
        cuts = [*chunk_dedup.chunk_starts(next(chunks(pa.array([t])))), len(raw)]
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]
    before, after = pieces(text), pieces(changed)
    assert b"".join(after) == changed.encode() and len(set(before) - set(after)) <= 4

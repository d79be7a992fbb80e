"""Token pieces against the tokenizer itself, and packings against their capacity."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marginflow.llm import packing, tokens

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", None, " ", "a", "don't  stop\n\n now\t\tx", "trailing \n", "é ü ñ — “quote” 123 4567", "\0 nul \0", "x" * 4000,
       "word " * 3000, "a   b c", "line.\nNext line's end. ", "  lead", "日本語 テスト 😀 😀😀",
       "one<|endoftext|>two <|endoftext|>", "<|endoftext|>", "<|endoftext", "a <|END|> b"]


@pytest.fixture(scope="module")
def pieces(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    return tokens.token_pieces(docs, f"{FOLDER}/byte_bpe_50k.tiktoken",
                               tokens.added_tokens(f"{FOLDER}/byte_bpe_50k.json"), 1024, 2, ["doc_id"]).collect()


def test_pieces_join_to_the_ids_of_the_whole_text(pieces):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for k, text in enumerate(ODD):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.length for p in own[1:]] == [1024] * (len(own) - 1) and 0 < own[0].length <= 1024
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(8)
    lengths = [rng.choice((1, 1000, 1024, rng.randint(1, 1024), rng.randint(1, 300))) for _ in range(3000)]
    rows = spark.createDataFrame([(7, n) for n in lengths], "doc_id long, length long")
    packed = packing.pack(rows, 1024, block_items=500).collect()
    assert sorted(r.length for r in packed) == sorted(lengths)
    bins = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert bins.get(r.sequence_id, 0) == r.offset
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 1024 and len(bins) <= 1.02 * sum(lengths) / 1024 + 6


def test_genetic_steps_keep_all_items_and_never_lose_the_best():
    rng = np.random.default_rng(0)
    lengths = rng.integers(100, 700, 400)
    first = packing.evolve(lengths, [], 1024, rng, 1, 0)
    better = packing.evolve(lengths, [first], 1024, rng, 5, 60)
    for bins in (first, better):
        assert len(bins) == 400 and packing.fills(lengths, bins).max() <= 1024
    assert packing.fitness(lengths, better, 1024) >= packing.fitness(lengths, first, 1024)


def test_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long"), 1024).count() == 0


def test_genetic_steps_beat_best_fit_where_it_fails():
    """Triples that fill a sequence exactly: best-fit takes the wrong partners for many."""
    rng = np.random.default_rng(2)
    a, b = rng.integers(200, 420, (2, 400))
    lengths = rng.permutation(np.concatenate([a, b, 1024 - a - b]))
    best_fit = packing.evolve(lengths, [], 1024, rng, 1, 0).max() + 1
    evolved = packing.evolve(lengths, [], 1024, rng, 4, 12)
    assert packing.fills(lengths, evolved).max() <= 1024 and len(evolved) == 1200
    assert best_fit >= 1.03 * 400 and evolved.max() + 1 < 400 + 0.5 * (best_fit - 400)

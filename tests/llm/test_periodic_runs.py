"""Periodic runs of words against a search of every period, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from marginflow.llm import queries
from marginflow.llm.periodic_runs import periodic_runs, searched


def every_period(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), found by trying each period at each word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def without_repeats(words: list[str], runs) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(rnd: random.Random) -> list[str]:
    words = [str(rnd.randrange(rnd.choice([1, 2, 3, 5, 60]))) for _ in range(rnd.randrange(80))]
    if words and rnd.random() < 0.6:
        start, period = rnd.randrange(len(words)), rnd.randrange(1, 12)
        words = words[:start] + (words[start: start + period] * 20)[: rnd.randrange(60)] + words[start:]
    return words * rnd.choice([1, 1, 1, 2, 3])


def test_runs_equal_those_of_every_period():
    rnd = random.Random(5)
    for _ in range(400):
        texts = [made_up_words(rnd) for _ in range(3)]
        for words, found in zip(texts, searched([" ".join(w).encode() for w in texts], 12)):
            want = every_period(words)
            assert [tuple(r.values()) for r in found["runs"]] == want
            assert found["collapsed"] == without_repeats(words, want)


def test_fibonacci_words_have_many_overlapping_runs():
    a, b = ["x"], ["x", "y"]
    for _ in range(11):
        a, b = b, b + a
    found, = searched([" ".join(b).encode()], 12)
    assert [tuple(r.values()) for r in found["runs"]] == every_period(b)


def test_very_long_repetition():
    found, = searched([b"again and " * 150_000], 12)
    assert found == {"runs": [{"start": 0, "length": 300_000, "period": 2}], "collapsed": "again and"}


def test_odd_texts_and_extra_columns(spark):
    song = "la la la la la la la la la la la la"
    rows = [(1, None, "x"), (2, "", "y"), (3, " \t\n ", None), (4, song, "z"), (4, f" {song} !", "z"), (None, "é", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).collect()
    assert [(len(r.found.runs), r.found.collapsed) for r in found] == [
        (0, ""), (0, ""), (0, ""), (1, "la"), (0, "la la la la la la la la la la la la !"), (0, "é")]
    report = queries.word_run_report(docs).collect()
    assert [tuple(r)[1:6] for r in report if r.n_runs] == [(1, 0, 12, 1, 12_000)]
    assert queries.word_run_report(docs.limit(0)).collect() == []


def test_short_runs_are_refused():
    with pytest.raises(ValueError):
        periodic_runs(F.lit("x"), least=5)

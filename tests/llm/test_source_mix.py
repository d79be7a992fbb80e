"""Source mixing: targets against a plain water-filling, totals against targets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marginflow.llm import source_mix


def targets(sizes, weights, cap):
    """Plain rounds of clamping and sharing."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(cap * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        new = {s for s in names if s not in full and rest * weight[s] / open_ > cap * sizes[s]}
        if not new:
            return {s: cap * sizes[s] if s in full else rest * weight[s] / open_ for s in names}
        full |= new


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(["w"] * rng.choice((0, 1, 5, 30, 400))), rng.choice(["a", "a", "a", "b", "c", "Z", "é", None]), k)
            for k in range(600)]
    rows += [(1000, None, "a", 0), (1001, "tiny\tone", "small", 0), (1002, "x y z", "b", 0), (1002, "x y z", "b", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_takes_meet_the_targets(docs):
    taken = source_mix.mix(docs, keep=["doc_id", "source"]).withColumn(
        "taken", F.col("size") * F.col("copies") + F.col("part")).collect()
    assert len(taken) == docs.count()
    sizes = {}
    for r in docs.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    want = targets(sizes, (1, 2, 3), 3)
    for source in sizes:
        own = [r for r in taken if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.taken for r in own) - want[source]) <= 2
    assert all(r.taken <= 3 * r.size and r.part < max(1, r.size) for r in taken)
    assert sorted(map(str, taken)) == sorted(map(str, source_mix.mix(docs, keep=["doc_id", "source"]).withColumn(
        "taken", F.col("size") * F.col("copies") + F.col("part")).collect()))


def test_mixed_documents_hold_what_was_taken(docs):
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = F.coalesce(F.regexp_count("text", F.lit(source_mix.WORD)), F.lit(0))
    got = {r[0]: r[1] for r in mixed.groupBy("doc_id").agg(F.sum(words)).collect()}
    taken = source_mix.mix(docs, keep=["doc_id"]).groupBy("doc_id").agg(
        F.sum(F.col("size") * F.col("copies") + F.col("part"))).collect()
    assert {k: v for k, v in got.items() if v} == {r[0]: r[1] for r in taken if r[1]}


def test_empty_tables(spark):
    for rows in ([], [(1, None, None)], [(1, "", "a"), (2, " ", None)]):
        table = spark.createDataFrame(rows, "doc_id long, text string, source string")
        assert source_mix.mix(table).count() == len(rows)


def test_numbering_is_gapless_and_ordered(spark):
    rows = spark.range(5000).withColumn("x", F.col("id") % 97)
    got = [r.x for r in source_mix.numbered(rows, [F.col("x").desc(), F.col("id")]).orderBy("number").collect()]
    assert got == sorted(got, reverse=True)
    assert [r[0] for r in source_mix.numbered(rows, [F.col("x")]).select("number").orderBy("number").collect()] == list(range(5000))

"""Resharding: cheapest flow, even sizes, gapless slots and untouched files."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginflow.llm import queries, resharding
from marginflow.session import run_dir


def test_flow_is_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(30):
        supply, cost = rng.integers(0, 4, 3), rng.integers(0, 6, (3, 3)).astype(float)
        capacity = np.array([4, 3, 4])
        flow = resharding.cheapest_flow(supply, capacity, cost)
        assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= capacity).all() and (flow >= 0).all()
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        ways = (w for w in itertools.product(range(3), repeat=len(units)) if (np.bincount(w, minlength=3) <= capacity).all()) \
            if units else [()]
        assert (flow * cost).sum() == min(sum(cost[i, j] for i, j in zip(units, w)) for w in ways)


def test_sizes_are_even_and_slots_gapless(spark):
    rows = spark.range(4000).select("id", (F.col("id") * 7919 % 1000 + 16).alias("size"),
                                    F.when(F.col("id") % 9 == 0, None).otherwise(F.col("id") % 5).alias("old"))
    placed = resharding.reshard(rows, F.col("old"), 8).toPandas()
    assert len(placed) == 4000 and placed.id.is_unique
    load = placed.groupby("shard")["size"].sum()
    assert len(load) == 8 and load.max() - load.min() <= load.mean() / 1000
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    stay = sum(min(placed[placed.old_shard == k]["size"].sum(), load.mean()) for k in range(8))
    assert placed[placed.old_shard == placed["shard"]]["size"].sum() == pytest.approx(stay, rel=0.01)


def test_only_affected_shards_are_rewritten(spark):
    rows = spark.createDataFrame([(k, 10, k % 3) for k in range(30)] + [(k, 10, 3) for k in range(30, 50)],
                                 "id long, size long, old int")
    folder = run_dir(spark, "shards")
    even = resharding.reshard(rows.where("id < 30"), F.col("old"), 3)
    assert resharding.rewrite_affected(even, folder + "/none") == []
    placed = resharding.reshard(rows, F.col("old"), 5)
    affected = resharding.rewrite_affected(placed, folder + "/some")
    assert affected == [3, 4]
    assert spark.read.parquet(folder + "/some").count() == placed.where("shard in (3, 4)").count() == 20


def test_rows_come_from_new_files_or_untouched_old_ones(spark):
    rows = spark.createDataFrame([(k, 10, k % 3 if k < 30 else 3) for k in range(50)], "id long, size long, old int")
    placed = resharding.reshard(rows, F.col("old"), 5)
    stored = resharding.rewrite(placed)
    assert sorted(stored.collect()) == sorted(placed.select(stored.columns).collect())
    assert {r[0] for r in stored.where(F.input_file_name().contains("/shard=")).select("shard").collect()} == {3, 4}


def test_documents_are_written_to_their_new_shards(spark, tmp_path):
    texts = {k: None if k % 50 == 0 else f"text {k} " * (k % 7) for k in range(600)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("lang", F.lit("en"))
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    listed = queries.balanced_shards(spark, str(tmp_path))
    in_files = spark.read.parquet(*listed.inputFiles()).where(F.input_file_name().contains("/shard=")).select(
        "doc_id", "text", "lang", F.regexp_extract(F.input_file_name(), r"/shard=(\d+)/", 1).cast("int")).collect()
    assert len(in_files) == 600 and {r.doc_id: r.text for r in in_files} == texts
    assert {r.doc_id: r[3] for r in in_files} == {r.doc_id: r["shard"] for r in listed.collect()}
    assert {r.lang for r in in_files} == {"en"}


def test_empty_and_repeated_rows(spark):
    assert resharding.reshard(spark.createDataFrame([], "size long"), F.lit(0), 4).count() == 0
    placed = resharding.reshard(spark.createDataFrame([(5,)] * 40, "size long"), F.lit(None), 4)
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} == {10}

"""Hard negatives: for each anchor and positive, close vectors of other labels.

Every vector is summarised in segments by their means and deviations.  The inner
product of two vectors is the means' product, plus or minus at most the product of
the deviations, so summaries of ever more segments narrow down which vectors can be
among the best in a range of scores.  Only those left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.tables import save_table
from marginflow.llm.vectors import matrix, tile_of, tiles

TILE = 1 << 14  # vectors that one task searches
GROUP = 1 << 14  # anchors that one task answers
SEGMENTS = (1, 4, 16)  # coarse to fine
ANY_SCORE = (-(2**62), 2**62)
FOUND = "anchor_id long, range int, vec_id long, score long"


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean and deviation, scaled so that their products add up to inner products."""
    width = -(-vectors.shape[1] // segments)
    parts = np.pad(vectors.astype(float), ((0, 0), (0, width * segments - vectors.shape[1])))
    parts = parts.reshape(len(vectors), segments, width)
    mean = parts.mean(axis=2, keepdims=True)
    return mean[..., 0] * np.sqrt(width), np.sqrt(((parts - mean) ** 2).sum(axis=2))


def kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


class Searched:
    """Vectors of one task with their summaries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.summaries = [summary(vectors, n) for n in SEGMENTS]
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))

    def candidates(self, rows: np.ndarray, anchor: list[tuple[np.ndarray, np.ndarray]], length: float,
                   ranges: np.ndarray, k: int) -> np.ndarray:
        """The ``rows`` that can be among the ``k`` highest scores within any of the ranges (lowest, highest)."""
        for (means, deviations), (mean, deviation) in zip(self.summaries, anchor):
            middle = means[rows] @ mean
            spread = deviations[rows] @ deviation + self.length[rows] * length * 1e-12 + 0.5
            low, high = middle - spread, middle + spread
            keep = np.zeros(len(rows), bool)
            for lowest, highest in ranges:
                inside = (low >= lowest) & (high <= highest)
                keep |= (low <= highest) & (high >= max(lowest, kth_largest(low[inside], k)))
            rows = rows[keep]
        return rows

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        few = len(rows) < len(self.ids) // 4
        return self.vectors[rows] @ anchor if few else (self.vectors @ anchor)[rows]


def best_in_ranges(found: Searched, allowed: np.ndarray, anchor_id: int, anchor: np.ndarray, levels: list,
                   ranges: list[tuple[int, int]], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each range, the ``k`` highest scores in it, ties to the smaller id: its number, vector ids and scores."""
    rows = found.candidates(allowed, levels, float(np.sqrt((anchor.astype(float) ** 2).sum())), np.array(ranges), k)
    rows = rows[found.ids[rows] != anchor_id]
    score = found.scores(rows, anchor).astype(np.int64)
    for number, (lowest, highest) in enumerate(ranges):
        inside = np.flatnonzero((score >= lowest) & (score <= highest))
        inside = inside[score[inside] >= kth_largest(score[inside], k)]
        top = inside[np.lexsort((found.ids[rows[inside]], -score[inside]))][:k]
        yield number, found.ids[rows[top]], score[top]


def exact_kind(*vectors: np.ndarray) -> type:
    """The fastest number type in which inner products of these whole numbers are exact."""
    most = max(float((v.astype(float) ** 2).sum(axis=1).max(initial=0)) for v in vectors)
    return np.float32 if most < 2**24 else np.float64 if most < 2**52 else np.int64


def best_matches(anchors: DataFrame, vectors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each anchor and each of its score ranges, the ``k`` best vectors of the same or of other labels.

    ``anchors`` has anchor_id, values, label and ``ranges`` (lowest and
    highest score of each).  Returns anchor_id, ``range`` (its number),
    vec_id, score and rank.
    """
    def shelved(rows: DataFrame) -> DataFrame:  # anchors only meet vectors of their shelf
        return rows.withColumn("shelf", F.col("label") if same_label else F.lit(0))

    anchors, vectors = shelved(anchors), shelved(vectors)
    sizes = save_table(tiles(vectors, "shelf", TILE, "tiles").join(tiles(anchors, "shelf", GROUP, "groups"), "shelf"),
                       "tiles")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    cell = ["shelf", "tile", "group"]
    asked = (anchors.join(sizes, "shelf").withColumn("group", tile_of("anchor_id", "groups"))
             .select("*", every("tiles").alias("tile")))
    searched = (vectors.join(sizes.selectExpr("shelf", "tiles AS all_tiles", "groups AS all_groups"), "shelf")
                .withColumn("tile", tile_of("vec_id", "all_tiles")).select("*", every("all_groups").alias("group")))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        out = [np.zeros((4, 0), np.int64)]
        if len(a) and len(b):
            wide = max(matrix(x["values"]).shape[1] for x in (a, b))
            asking, there = (matrix(x["values"], wide) for x in (a, b))
            kind = exact_kind(asking, there)
            levels = [summary(asking, n) for n in SEGMENTS]
            found = Searched(b["vec_id"].to_numpy(), there.astype(kind))
            ids, labels, theirs = a["anchor_id"].to_numpy(), a["label"].to_numpy(), b["label"].to_numpy()
            asking, ranges = asking.astype(kind), a["ranges"].to_pylist()
            for label in np.unique(labels):
                allowed = np.flatnonzero((theirs == label) == same_label)
                for i in np.flatnonzero(labels == label):
                    for number, vec, score in best_in_ranges(
                            found, allowed, ids[i], asking[i], [(m[i], d[i]) for m, d in levels],
                            [(r["lowest"], r["highest"]) for r in ranges[i]], k):
                        out.append(np.stack([np.full(len(vec), ids[i]), np.full(len(vec), number), vec, score]))
        anchor, number, vec, score = np.concatenate(out, axis=1)
        return pa.table({"anchor_id": anchor, "range": number.astype(np.int32), "vec_id": vec, "score": score})

    best = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")  # k rows from each tile
    return (asked.groupBy(*cell).cogroup(searched.groupBy(*cell)).applyInArrow(search, FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def _percent(score: str, percent: int) -> str:
    """SQL for so many percent of a long, rounded down, without overflow."""
    rest = f"pmod({score}, 100L)"
    return f"({score} - {rest}) DIV 100 * {percent} + {rest} * {percent} DIV 100"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """The closest vectors of other labels for each anchor and each of its closest ones of the same label.

    ``vectors`` has vec_id, ``values`` (array of long) and label; ``anchors``
    says which rows are anchors.  A negative's score, the inner product with
    the anchor, lies between ``lowest`` and ``highest`` percent of the
    positive's.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; ties go to the smaller id.  Rows with a
    null take no part, shorter vectors count as filled up with zeros, and
    scores must fit a long.  Of rows that repeat an anchor's id, the one with
    the smallest label and values asks.
    """
    vectors = vectors.select("vec_id", "values", "label").where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND values IS NOT NULL AND forall(values, x -> x IS NOT NULL)")
    asking = (vectors.where(anchors).groupBy(F.col("vec_id").alias("anchor_id"))
              .agg(F.min(F.struct("label", "values")).alias("row")).select("anchor_id", "row.*"))

    anything = F.lit(ANY_SCORE[0]).alias("lowest"), F.lit(ANY_SCORE[1]).alias("highest")
    near = save_table(best_matches(asking.withColumn("ranges", F.array(F.struct(*anything))), vectors, True, positives)
                      .selectExpr("anchor_id", "rank", "vec_id AS positive_id", "score AS positive_score",
                                  f"-({_percent('-score', lowest)}) AS lowest",
                                  f"{_percent('score', highest)} AS highest"), "positives")
    ranges = near.groupBy("anchor_id").agg(F.transform(  # at most ``positives`` rows each
        F.array_sort(F.collect_list(F.struct("rank", "lowest", "highest"))),
        lambda p: F.struct(p["lowest"].alias("lowest"), p["highest"].alias("highest"))).alias("ranges"))
    far = best_matches(asking.join(ranges, "anchor_id"), vectors, False, negatives)
    return (far.withColumnRenamed("rank", "place").withColumn("rank", F.col("range") + 1)
            .join(near, ["anchor_id", "rank"])
            .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))

"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are kept in blocks of neighbouring ids.  A block knows the largest and
smallest value of each component, which bounds any query's score in it.  Each
query visits blocks from the highest bound down and stops once no bound can
reach its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.tables import save_table

BLOCK = 256  # vectors in a block
GROUP = 1 << 14  # vectors that one task searches
QUERIES = 1 << 10  # queries that one task answers
FOUND = "query_id long, vec_id long, score long"


def bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The highest score that each query could have in each block."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best other vectors of each query, ties to the smaller id: query ids, vector ids and scores.

    ``ids`` ascend.  All queries that still need their next-best block are
    scored against it together.
    """
    cuts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    bound = bounds(queries, high, low)
    order = np.argsort(-bound, axis=1, kind="stable")
    lowest = np.iinfo(np.int64).min
    best = np.full((len(queries), k), lowest)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    open_, rank = np.arange(len(queries)), 0
    while len(open_) and rank < len(cuts):
        block = order[open_, rank]
        needed = (bound[open_, block] >= best[open_, -1]) | (best[open_, -1] == lowest)
        open_, block = open_[needed], block[needed]
        for b in np.unique(block):
            who, own = open_[block == b], slice(cuts[b], cuts[b] + BLOCK)
            score = queries[who] @ vectors[own].T
            other = np.broadcast_to(ids[own], score.shape)
            self_ = other == query_ids[who, None]
            score = np.concatenate([best[who], np.where(self_, lowest, score)], axis=1)
            other = np.concatenate([best_ids[who], np.where(self_, np.iinfo(np.int64).max, other)], axis=1)
            top = np.lexsort((other, -np.maximum(score, lowest + 1)), axis=1)[:, :k]
            best[who], best_ids[who] = np.take_along_axis(score, top, 1), np.take_along_axis(other, top, 1)
        rank += 1
    found = best_ids < np.iinfo(np.int64).max
    return np.repeat(query_ids, found.sum(axis=1)), best_ids[found], best[found]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all vectors but its own.

    Both tables have vec_id and ``values`` (array of long); shorter arrays
    count as filled up with zeros.  Returns query_id, rank (from 1), vec_id and
    score.  Scores must fit a long.
    """
    def dealt(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        """Ranges of neighbouring ids, of about ``size`` rows each."""
        parts = max(1, -(-rows.count() // size))
        return save_table(rows.repartitionByRange(parts, "vec_id").withColumn("part", F.spark_partition_id()),
                          "vectors"), parts

    (blocks, n_blocks), (asked, n_asked) = dealt(vectors, GROUP), dealt(queries, QUERIES)
    cells = ["block_part", "query_part"]
    blocks = blocks.select("vec_id", "values", F.col("part").alias("block_part"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))).alias("query_part"))
    asked = asked.select("vec_id", "values", F.col("part").alias("query_part"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block_part"))

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        b = b.sort_values("vec_id")
        wide = max(a["values"].map(len).max(), b["values"].map(len).max())
        matrix = [np.stack([np.pad(v, (0, wide - len(v))) for v in x["values"]]).astype(np.int64) for x in (a, b)]
        if max(float(np.abs(m).max(initial=0)) for m in matrix) ** 2 * wide < 2**52:
            matrix = [m.astype(float) for m in matrix]  # exact for such values, and faster
        found = search_blocks(a["vec_id"].to_numpy(), matrix[0], b["vec_id"].to_numpy(), matrix[1], k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found))).astype("int64")

    found = asked.groupBy(*cells).cogroup(blocks.groupBy(*cells)).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")  # k rows for each range of blocks
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

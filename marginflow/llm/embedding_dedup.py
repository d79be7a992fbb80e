"""Near-duplicate groups of vectors by cosine similarity, within labels.

Vectors of a label are compared tile by tile.  A tile product runs on vectors
quantised to 8 bits; each vector's own quantisation error bounds how far a product
can be from the cosine.  Only pairs whose bounds lie on both sides of the
threshold are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.components import components
from marginflow.llm.tables import save_table
from marginflow.llm.vectors import is_finite, matrix, tile_of, tiles

TILE = 1 << 14  # vectors in a tile; a task compares two tiles
BLOCK_CELLS = 1 << 22  # of a tile product held at once
PAIRS = 1 << 16  # computed again at once
SLACK = 1e-5  # covers rounding in the scaled products


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; none may be zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class Quantised:
    """Unit vectors as 8-bit numbers with a scale each, and a bound on what rounding took away."""

    def __init__(self, vectors: np.ndarray):
        scale = np.abs(vectors).max(axis=1, keepdims=True, initial=0) / 127
        self.codes = np.rint(vectors / scale).astype(np.int8)
        self.scale = scale.astype(np.float32)[:, 0]
        self.error = np.sqrt(((vectors - self.codes * scale) ** 2).sum(axis=1)).astype(np.float32)

    def products(self, rows: slice, other: Quantised) -> tuple[np.ndarray, np.ndarray]:
        """Approximate cosines of some rows with all of ``other``, and the most that each may be off."""
        kind = np.float32 if self.codes.shape[1] <= 1024 else np.float64  # sums of 8-bit products are exact in it
        near = self.codes[rows].astype(kind) @ other.codes.astype(kind).T
        near *= self.scale[rows, None]
        near *= other.scale
        error = self.error[rows, None]
        return near, error + (1 + error) * other.error + SLACK


def close_pairs(left: np.ndarray, right: np.ndarray | None, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of unit vectors (row of ``left``, row of ``right``) with a cosine of ``threshold`` or more.

    Without ``right``, each pair within ``left`` comes once.
    """
    a = Quantised(left)
    b, other = (a, left) if right is None else (Quantised(right), right)
    step = max(1, BLOCK_CELLS // max(len(other), 1))
    for start in range(0, len(left), step):
        near, off = a.products(slice(start, start + step), b)
        i, j = np.nonzero(near + off >= threshold)
        sure = near[i, j] - off[i, j] >= threshold
        i += start
        if right is None:
            i, j, sure = i[i < j], j[i < j], sure[i < j]
        open_ = np.flatnonzero(~sure)
        for part in np.split(open_, range(PAIRS, len(open_), PAIRS)):
            sure[part] = np.einsum("pd,pd->p", left[i[part]], other[j[part]]) >= threshold
        yield i[sure], j[sure]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of each a and b in place; ``root`` holds the smallest member that each row is known to reach."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root != root[root]).any():
            root[:] = root[root]


def linked(ids: np.ndarray, vectors: np.ndarray, second: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """Links of the vectors of one or two tiles: each linked vector's id, its number of links and a member of its group.

    ``second`` marks the rows of the second tile; only links between both
    tiles count then.
    """
    order = np.lexsort((ids, second))
    ids, vectors, cut = ids[order], unit(vectors[order]), len(ids) - int(second.sum())
    count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    both = 0 < cut < len(ids)
    for i, j in close_pairs(vectors[:cut] if both else vectors, vectors[cut:] if both else None, threshold):
        j = j + cut if both else j
        count += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        join_roots(root, i, j)
    found = count > 0
    return {"vec_id": ids[found], "n": count[found], "peer": ids[root[found]]}


def near_duplicates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Groups vectors of equal label that are linked by steps of at least ``threshold`` in cosine.

    ``vectors`` has vec_id, ``embedding`` (array of numbers) and label.
    Returns one row per vector: vec_id, ``n_links`` (vectors linked directly),
    ``component_id`` (the smallest id in its group) and ``kept`` (true for
    that one).  Vectors that are null, zero, empty or hold a null or
    non-finite component, and those of a null label or id, link with nothing.
    Shorter vectors count as filled up with zeros.  Rows that repeat an id
    share all their links.
    """
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = (vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")))
    cells = (rows.join(tiles(rows, "label", TILE, "tiles"), "label").withColumn("tile", tile_of("vec_id", "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("label", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                     (F.col("tile") > F.col("other")).alias("second"), "vec_id", "embedding"))

    def compare(cell: pa.Table) -> pa.Table:
        second = cell["second"].to_numpy()
        if cell["low"][0] != cell["high"][0] and second.all() | ~second.any():  # one of the tiles is empty
            cell, second = cell.slice(0, 0), second[:0]
        return pa.table(linked(cell["vec_id"].to_numpy(), matrix(cell["embedding"]), second, threshold))

    found = save_table(cells.groupBy("label", "low", "high").applyInArrow(compare, "vec_id long, n long, peer long"),
                       "links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("peer").alias("b")))
    return (vectors.select("vec_id")
            .join(found.groupBy("vec_id").agg(F.sum("n").alias("n_links")), "vec_id", "left")
            .join(groups.select(F.col("node").alias("vec_id"), F.col("root").alias("component_id")), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

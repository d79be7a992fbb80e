"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.tables import save_table


def _nearest(edges: DataFrame) -> DataFrame:
    """Joins each edge (a, b) with ``low``: the smallest of a and all that a is linked to."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has integer columns a and b; direction, repeats and self-links
    do not matter, and links with a null are ignored.  Returns node and root.
    Every round hooks each node's larger neighbours to its smallest one, then
    each node's smaller neighbours likewise, until nothing changes; the edges
    of a round are never more than those before it.  A node with very many
    links only meets partial minima and joins, which can be split.
    """
    edges = save_table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or found[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = found
        both = edges.union(edges.select("b", "a"))
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _nearest(large)
        edges = save_table(small.select("b", "low").union(small.select("a", "low")).where("b <> low")
                           .toDF("a", "b").distinct(), "links")

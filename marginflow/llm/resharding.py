"""Moving rows to new shards of equal size while moving the fewest bytes.

Old shard sizes and new capacities make a minimum-cost flow: bytes that stay
cost nothing, bytes that move cost one each.  Blocks of rows then follow the
flow, and only the files of shards that gained or lost rows are rewritten.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.tables import save_table
from marginflow.session import run_dir

BLOCKS = 2048  # blocks of each old shard; their sizes are all that the driver sees
FILE_BYTES = 1 << 27  # of rows in each file of a shard


def cheapest_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Units sent from each source to each sink so that all supply arrives at the least total cost.

    The capacities must hold the supply.  Each step sends as much as it can
    along the cheapest path that is left, which may undo earlier choices.
    """
    supply, capacity = supply.astype(np.int64), capacity.astype(np.int64)
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        from_source = np.where(supply > 0, 0.0, np.inf)
        through, before = np.full((2, len(supply)), -1)  # the sink by which a source is reached, and from which source
        while True:
            reach = from_source[:, None] + cost
            to_sink, giver = reach.min(axis=0), reach.argmin(axis=0)
            back = np.where(flow > 0, to_sink - cost, np.inf)
            closer = back.min(axis=1) < from_source - 1e-9
            if not closer.any():
                break
            from_source[closer], through[closer] = back.min(axis=1)[closer], back.argmin(axis=1)[closer]
            before[closer] = giver[through[closer]]
        sink = int(np.argmin(np.where(capacity > 0, to_sink, np.inf)))
        path, source = [(int(giver[sink]), sink)], int(giver[sink])
        while through[source] >= 0:
            path += [(source, int(through[source])), (int(before[source]), int(through[source]))]
            source = int(before[source])
        amount = min(int(supply[source]), int(capacity[sink]), *(int(flow[e]) for e in path[1::2]))
        for k, edge in enumerate(path):
            flow[edge] += -amount if k % 2 else amount
        supply[source] -= amount
        capacity[sink] -= amount
    return flow


def place_blocks(old: np.ndarray, size: np.ndarray, shards: int) -> np.ndarray:
    """The new shard of each block, given its old one and its bytes.

    Blocks follow the cheapest flow, large ones first; blocks then change
    between the fullest and the emptiest shard while that evens them out.
    """
    n_old = int(old.max(initial=0)) + 1
    even = np.full(shards, -(-int(size.sum()) // shards))
    cost = (np.arange(n_old)[:, None] != np.arange(shards)).astype(float)
    left = cheapest_flow(np.bincount(old, size, n_old), even, cost).astype(float)
    left[left == 0] = -np.inf
    shard = np.zeros(len(old), int)
    for b in np.argsort(-size, kind="stable"):
        shard[b] = int(np.argmax(left[old[b]])) if np.isfinite(left[old[b]]).any() else old[b] % shards
        left[old[b], shard[b]] -= size[b]
    load = np.bincount(shard, size, shards)
    while True:
        full, empty = int(np.argmax(load)), int(np.argmin(load))
        own = np.flatnonzero((shard == full) & (size > 0) & (size < load[full] - load[empty]))
        if not len(own):
            return shard
        b = own[np.argmin(np.abs(size[own] - (load[full] - load[empty]) / 2))]
        shard[b] = empty
        load[full] -= size[b]
        load[empty] += size[b]


def reshard(rows: DataFrame, current: Column, shards: int, row_key: Column | None = None) -> DataFrame:
    """Places rows into ``shards`` shards of near-equal bytes, moving few of them.

    ``rows`` has ``size``, each row's bytes; ``current`` is a row's old shard,
    an integer from 0, null counting as 0.  Adds old_shard, shard and slot, the row's gapless
    place in its shard.  Repeated rows are placed one by one.

    ``row_key`` tells rows apart in the same way each time that they are read, as
    their file and place in it do.  Without it, rows are numbered and saved first.
    """
    rows = rows.withColumn("old_shard", F.coalesce(current.cast("int"), F.lit(0)))
    if row_key is None:
        rows = save_table(rows.withColumn("_row", F.monotonically_increasing_id()), "sized")
    else:
        rows = rows.withColumn("_row", row_key)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(BLOCKS)).cast("int"))
    blocks = (rows.groupBy("old_shard", "_block").agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
              .orderBy("old_shard", "_block").toPandas())
    shard = place_blocks(blocks["old_shard"].to_numpy(int), blocks["size"].to_numpy(np.int64), shards)
    blocks["shard"] = shard
    blocks["first"] = blocks.groupby("shard")["rows"].cumsum() - blocks["rows"]
    blocks["file"] = blocks.groupby("shard")["size"].cumsum() // FILE_BYTES
    table = rows.sparkSession.createDataFrame(
        list(zip(*(blocks[c].tolist() for c in ("old_shard", "_block", "shard", "first", "file")))),
        "old_shard int, _block int, shard int, _first long, _file long")
    # Blocks are whole within a file, so rows move once, both to be numbered and to be written.
    files = 2 * len(blocks[["shard", "file"]].drop_duplicates())  # twice as many tasks, so that few get several
    in_block = Window.partitionBy("shard", "_file", "old_shard", "_block").orderBy("_row")
    return (rows.join(F.broadcast(table), ["old_shard", "_block"]).repartition(max(files, 1), "shard", "_file")
            .withColumn("slot", F.row_number().over(in_block) - 1 + F.col("_first"))
            .drop("_row", "_block", "_first", "_file"))


def rewrite_affected(placed: DataFrame, folder: str) -> list[int]:
    """Writes the shards that gained or lost rows under ``folder``, one subfolder each, and returns their numbers.

    The other shards' old files stay valid as they are.
    """
    moved = placed.where("shard <> old_shard")
    affected = sorted(r[0] for r in moved.select("shard").union(moved.select("old_shard")).distinct().collect())
    placed.where(F.col("shard").isin(affected)).write.partitionBy("shard").parquet(folder)
    return affected


def rewrite(placed: DataFrame) -> DataFrame:
    """Writes the affected shards in the shared folder and returns all rows as the shards' files now hold them.

    Rows of affected shards are read back from their new files, all others from the old ones.
    """
    folder = run_dir(placed.sparkSession, "shards")
    affected = rewrite_affected(placed, folder)
    written = placed.sparkSession.read.schema(placed.schema).parquet(folder)
    return written.unionByName(placed.where(~F.col("old_shard").isin(affected)))

"""Packing pieces into as few sequences as possible with a grouping genetic algorithm.

Pieces are dealt into blocks of bounded size.  Every block is packed by several
islands, each a small population in a task of its own; between rounds, each
island's best packing migrates to the next one.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.tables import save_table

ISLAND = "block long, island int, items array<long>, lengths array<int>, bins array<int>, score double"


def best_fit(lengths: np.ndarray, order: np.ndarray, capacity: int, bins: np.ndarray, free: list[int]) -> None:
    """Puts the items of ``order`` one by one into the fullest bin that takes them; ``free`` is each bin's space."""
    by_space: dict[int, list[int]] = {}
    spaces = 0  # bit s is set while a bin with s free places exists
    for b, space in enumerate(free):
        by_space.setdefault(space, []).append(b)
        spaces |= 1 << space
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            b, space = len(free), capacity
            free.append(capacity)
        bins[item] = b
        free[b] = space - length
        by_space.setdefault(free[b], []).append(b)
        spaces |= 1 << free[b]


def fills(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return np.bincount(bins, lengths)


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Higher is better: fewer bins first, then fuller full ones."""
    full = fills(lengths, bins) / capacity
    return float((full**2).mean() - len(full)) if len(full) else 0.0


def exchange(lengths: np.ndarray, bins: np.ndarray, loose: list[int], free: list[int]) -> list[int]:
    """Puts longer loose items in place of shorter packed ones where a bin then fills up; returns what is loose then.

    Full bins stay as they are.
    """
    loose = sorted(loose, key=lengths.__getitem__)
    sizes = lengths[loose].tolist()
    room = np.array(free)
    some = np.flatnonzero((bins >= 0) & (room[bins] > 0))
    for item in some[np.argsort(room[bins[some]], kind="stable")].tolist():
        b, own = int(bins[item]), int(lengths[item])
        at = bisect_right(sizes, own + free[b]) - 1
        if free[b] and at >= 0 and sizes[at] > own:
            other = loose.pop(at)
            free[b] -= sizes.pop(at) - own
            bins[other], bins[item] = b, -1
            at = bisect_right(sizes, own)
            sizes.insert(at, own)
            loose.insert(at, item)
    return loose


def crossover(lengths: np.ndarray, host: np.ndarray, guest: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """Injects some of the guest's best-filled bins whole into the host.

    Host bins that hold an injected item again are dissolved, as are some of
    the worst-filled ones.  Displaced items first change places with shorter
    ones where that fills a bin, and are then best-fitted, longest first.
    """
    filled = fills(lengths, guest)
    few = max(1, len(filled) // 50)
    chosen = np.zeros(len(filled), bool)
    chosen[rng.choice(np.flatnonzero(filled >= np.quantile(filled, 0.5)), few)] = True
    injected = chosen[guest]
    dissolved = np.zeros(host.max() + 1, bool)
    dissolved[host[injected]] = True
    own = fills(lengths, host)
    dissolved[np.argsort(own + rng.uniform(0, capacity / 50, len(own)))[:few]] = True
    displaced = np.flatnonzero(dissolved[host] & ~injected)
    child = np.where(injected, guest + len(dissolved), host)
    placed = np.ones(len(host), bool)
    placed[displaced] = False
    _, child[placed] = np.unique(child[placed], return_inverse=True)
    child[displaced] = -1
    free = (capacity - np.bincount(child[placed], lengths[placed])).astype(int).tolist()
    displaced = np.array(exchange(lengths, child, displaced.tolist(), free), int)
    best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], capacity, child, free)
    return child


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, rng: np.random.Generator,
           population: int, generations: int) -> np.ndarray:
    """The best packing after some generations; the population starts from ``elites`` and best-fit packings."""
    people = [e for e in elites if len(e)]
    while len(people) < population:
        noise = rng.uniform(0, 0.2, len(lengths)) * bool(people)
        bins, free = np.zeros(len(lengths), int), []
        best_fit(lengths, np.argsort(-lengths * (1 - noise), kind="stable"), capacity, bins, free)
        people.append(bins)
    scores = [fitness(lengths, p, capacity) for p in people]
    for _ in range(generations):
        a, b = rng.choice(len(people), 2, replace=False)
        host, guest = (a, b) if scores[a] >= scores[b] else (b, a)
        child = crossover(lengths, people[host], people[guest], capacity, rng)
        score, worst = fitness(lengths, child, capacity), int(np.argmin(scores))
        if score > scores[worst]:
            people[worst], scores[worst] = child, score
    return people[int(np.argmax(scores))]


def _islands(rows: DataFrame, capacity: int, seed: int, population: int, generations: int) -> DataFrame:
    """Runs every island of every block; ``elites`` holds the packings it starts from."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], int)
                rng = np.random.default_rng([seed, row["block"], row["island"]])
                bins = evolve(lengths, [np.array(e, int) for e in row["elites"]], capacity, rng, population,
                              generations)
                row |= {"bins": bins.tolist(), "score": fitness(lengths, bins, capacity)}
                del row["elites"]
                yield pa.RecordBatch.from_pylist([row], pa.schema([
                    ("block", pa.int64()), ("island", pa.int32()), ("items", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int32())), ("bins", pa.list_(pa.int32())), ("score", pa.float64())]))

    return rows.select("block", "island", "items", "lengths", "elites").mapInArrow(run, ISLAND)


def pack(pieces: DataFrame, capacity: int, block_items: int = 4000, islands: int = 2, rounds: int = 2,
         population: int = 4, generations: int = 12, seed: int = 3) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column ``length``).

    Offsets in a sequence are gapless from 0.  A piece that fills a sequence
    has it alone; blocks of about ``block_items`` others are packed apart, so
    equal or repeated rows cannot gather in one task.
    """
    pieces = save_table(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    loose = pieces.where(F.col("length") < capacity)
    blocks = max(1, round(loose.count() / block_items))
    state = (loose.groupBy(F.pmod(F.xxhash64("_row"), F.lit(blocks)).alias("block"))
             .agg(F.sort_array(F.collect_list(F.struct("_row", F.col("length").cast("int").alias("length")))).alias("x"))
             .select("block", F.col("x._row").alias("items"), F.col("x.length").alias("lengths"),
                     F.explode(F.lit(list(range(islands)))).alias("island"),
                     F.array().cast("array<array<int>>").alias("elites")))
    for k in range(rounds):
        # One island is seconds of work on few bytes, so they are dealt to tasks by number, not by size.
        tasks = min(blocks * islands, 4 * pieces.sparkSession.sparkContext.defaultParallelism + blocks // 16)
        state = save_table(_islands(state.repartition(tasks, "block", "island"), capacity, seed + k, population,
                                    generations), "islands")
        guests = state.select("block", ((F.col("island") + 1) % islands).alias("island"), F.col("bins").alias("guest"))
        if k < rounds - 1:
            state = state.join(guests, ["block", "island"]).withColumn("elites", F.array("bins", "guest"))
    best = state.groupBy("block").agg(F.max_by(F.struct("items", "lengths", "bins"), F.struct("score", "island")).alias("x"))
    placed = best.select("block", F.explode(F.arrays_zip("x.items", "x.lengths", "x.bins")).alias("i")).select(
        F.col("i.items").alias("_row"), F.col("i.lengths").alias("_length"),
        (F.col("block") * (1 << 20) + F.col("i.bins")).alias("sequence_id"))
    ahead = F.sum("_length").over(Window.partitionBy("sequence_id").orderBy("_row")) - F.col("_length")
    return (pieces.join(placed.withColumn("offset", ahead), "_row", "left")
            .withColumn("sequence_id", F.coalesce("sequence_id", -1 - F.col("_row")))
            .withColumn("offset", F.coalesce("offset", F.lit(0))).drop("_row", "_length"))

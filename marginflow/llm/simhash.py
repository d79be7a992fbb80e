"""Near-duplicate groups by SimHash fingerprints.

Fingerprints within a few bits of each other are found with a generalised
pigeonhole: correlated bits share a partition, each partition gets its own
threshold by dynamic programming over estimated candidate counts, and only
pairs that agree within the threshold of some partition are verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marginflow.llm.components import components
from marginflow.llm.tables import save_table

HASH_SEED = 42
ROW_COST = 3.0  # a shuffled key costs as much as verifying this many candidates

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8) * 256


def text_fingerprint(text: str | None, words_each: int) -> int:
    """The 64-bit SimHash of a whole text's word shingles, as a signed integer.

    ASCII letters are lower-cased.  A text of fewer words has one shingle of
    all of them; one without words, or null, gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    each = min(words_each, len(words))
    shingles = [line[a:b] for a, b in zip(starts[: len(words) - each + 1].tolist(), ends[each - 1:].tolist())]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    places = (hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel()
    ones = np.einsum("pv,vb->pb", np.bincount(places, minlength=2048).reshape(8, 256), _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_each: int) -> Column:
    """The SimHash of a text column as a long."""
    @arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), words_each) for t in column], pa.int64())

    return simhash(text)


@dataclass(frozen=True)
class Part:
    """Some of the 64 bits; two fingerprints are compared if they differ there in ``radius`` bits or fewer."""
    bits: tuple[int, ...]
    radius: int

    @property
    def mask(self) -> int:
        return signed(sum(1 << b for b in self.bits))

    def flips(self, radius: int) -> list[int]:
        """All changes of up to ``radius`` of the bits."""
        return [signed(sum(1 << b for b in chosen)) for r in range(radius + 1) for chosen in combinations(self.bits, r)]


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how many have both set; over all rows."""
    def partial(batches):
        total = np.zeros(64 * 64)
        for batch in batches:
            raw = np.ascontiguousarray(batch["fingerprint"].to_numpy(zero_copy_only=False)).view(np.uint8)
            bits = np.unpackbits(raw.reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += (bits.T @ bits).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(64 * 64)), pa.array(total.astype(np.int64))],
                                         ["at", "both"])

    both = np.zeros(64 * 64)
    for row in (prints.select("fingerprint").mapInArrow(partial, "at long, both long")
                .groupBy("at").agg(F.sum("both").alias("both")).collect()):
        both[row["at"]] = row["both"]
    return prints.count(), both.reshape(64, 64)


def correlated_groups(n: int, both: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Splits the 64 bits into ``parts`` groups of near-equal size, correlated bits together."""
    rate = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9))
    alike = np.abs(both / max(n, 1) - np.outer(rate, rate)) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        group = [max(free, key=lambda b: (sum(alike[b, c] for c in free if c != b), -b))]
        free.discard(group[0])
        while len(group) < width:
            group.append(max(free, key=lambda b: (sum(alike[b, c] for c in group), -b)))
            free.discard(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def equal_pairs(prints: DataFrame, masks: list[int]) -> list[int]:
    """For each mask, how many pairs of fingerprints agree on all its bits; counted over all rows."""
    keys = prints.select(F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])))
    found = keys.groupBy("pos", "col").count().groupBy("pos").agg(
        F.sum(F.expr("count * (count - 1) / 2")).alias("pairs")).collect()
    pairs = {r["pos"]: int(r["pairs"]) for r in found}
    return [pairs.get(k, 0) for k in range(len(masks))]


def within(differ: np.ndarray, most: int) -> np.ndarray:
    """P(at most t bits differ) for t up to ``most``, from each bit's chance to differ."""
    chance = np.zeros(len(differ) + 1)
    chance[0] = 1
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    return np.cumsum(chance)[: most + 1]


def choose_radii(cost: np.ndarray, total: int) -> tuple[float, list[int]]:
    """The cheapest radii that add up to ``total``.

    ``cost[i, r + 1]`` is part i's cost at radius r; radius -1 leaves the part out.
    """
    best = {0: (0.0, [])}
    for row in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, radii) in best.items():
            for r, c in enumerate(row, -1):
                step[spent + r] = min(step.get(spent + r, (np.inf, [])), (so_far + float(c), radii + [r]))
        best = step
    return best[total]


def plan_parts(prints: DataFrame, max_bits: int, choices: tuple[int, ...] = (1, 2, 3, 4)) -> list[Part]:
    """Partitions and radii of the least estimated work for these fingerprints.

    If the radii of m parts add up to ``max_bits - m + 1``, any two
    fingerprints within ``max_bits`` are within the radius of at least one part.
    """
    n, both = bit_statistics(prints)
    rate = np.diag(both) / max(n, 1)
    options = [correlated_groups(n, both, m) for m in choices if (m > 1 or max_bits == 0) and m <= max_bits + 1]
    equal = iter(equal_pairs(prints, [Part(g, 0).mask for groups in options for g in groups]))
    plans = []
    for groups in options:
        cost = np.zeros((len(groups), max_bits + 2))
        for i, group in enumerate(groups):
            chance = within(2 * rate[list(group)] * (1 - rate[list(group)]), max_bits)
            same = max(next(equal), 0.5)
            for r in range(max_bits + 1):
                keys = sum(comb(len(group), k) for k in range(r // 2 + 1)) + sum(
                    comb(len(group), k) for k in range((r + 1) // 2 + 1))
                cost[i, r + 1] = same * min(chance[r] / max(chance[0], 1e-30), 1e12) + ROW_COST * n * keys
        price, radii = choose_radii(cost, max_bits - len(groups) + 1)
        plans.append((price, [Part(g, r) for g, r in zip(groups, radii) if r >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in ``max_bits`` bits or fewer.

    Each side of the join flips up to half of a part's radius, so that two
    keys meet in the middle; the join itself verifies the whole distance.
    """
    parts = plan_parts(prints, max_bits)
    spark = prints.sparkSession

    def keys(name: str, radius) -> DataFrame:
        flips = [(k, p.mask, f) for k, p in enumerate(parts) for f in p.flips(radius(p.radius))]
        table = F.broadcast(spark.createDataFrame(flips, "part int, mask long, flip long"))
        return (prints.select(F.col("fingerprint").alias(name), F.explode(F.lit(list(range(len(parts))))).alias("part"))
                .join(table, "part")
                .select(name, "part", F.col(name).bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("key")))

    left, right = keys("a", lambda r: (r + 1) // 2), keys("b", lambda r: r // 2)
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (left.join(right, (left["part"] == right["part"]) & (left["key"] == right["key"]) & near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words_each: int, max_bits: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of ``max_bits`` bits or fewer.

    Returns one row per document: the key, ``fingerprint`` (long) and
    ``component_id``, the smallest key in its group.  Documents of one
    fingerprint count once in the search.  Null and empty texts share
    fingerprint 0; a null key never names a group that has another one.
    """
    prints = save_table(docs.select(F.col(key), fingerprint(F.col(text), words_each).alias("fingerprint")),
                        "fingerprints")
    distinct = save_table(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    roots = components(close_pairs(distinct, max_bits))
    linked = roots.join(distinct, F.col("node") == F.col("fingerprint"))
    named = (linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root")
             .select("fingerprint", "component_id"))
    # Saved, so that the join below is free to split a fingerprint that very many documents share.
    groups = save_table(distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")), "groups")
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")

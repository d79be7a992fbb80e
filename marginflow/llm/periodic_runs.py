"""Periodic runs of words, found on a grammar of each text.

A run is a stretch in which words one period apart are identical, at least two
periods and some number of words long, that no neighbouring word extends.  Re-Pair
replaces repeated pairs of symbols by rules until none repeats; what is left is
joined by halves.  Every stretch then crosses the boundary of exactly one rule
inside which it lies whole, so each distinct rule is searched at its boundary once
and its runs hold wherever the rule is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

LEAST_WORDS = 12
GRAM = 4  # words; a run of 8 or more repeats some so many words next to any boundary that it crosses
CHUNK_BYTES = 1 << 21  # of texts searched together
SLICE = 1 << 20  # candidates looked at together
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def rules(ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All uses of all rules: each rule's number, and where its use starts, is divided and ends.

    ``ids`` are word numbers that no two texts share, so each text gets a
    grammar of its own.  Pairs that are more frequent than those they overlap
    are replaced together, which a pair-by-pair order would do one by one.
    """
    symbols, at = ids.astype(np.int64), np.arange(len(ids) + 1)
    next_symbol = int(ids.max(initial=-1)) + 1
    open_ = np.arange(max(len(symbols) - 1, 0))  # where a pair may be a repeated one
    while len(open_):
        _, pair, count = np.unique(symbols[open_] * next_symbol + symbols[open_ + 1], return_inverse=True,
                                   return_counts=True)
        again = count[pair] > 1
        open_, weight = open_[again], (count[pair] * len(count) + pair + 1)[again]
        if not len(open_):
            break
        around = np.zeros(len(symbols) + 2, np.int64)
        around[open_ + 1] = weight
        new = np.append(True, (np.diff(open_) != 1) | (np.diff(weight) != 0))
        nth = open_ - open_[new][np.cumsum(new) - 1]  # in a row of equal pairs, which overlap
        chosen = (nth % 2 == 0) & ((nth > 0) | (around[open_] < weight)) & (around[open_ + 2] <= weight)
        first = open_[chosen]
        _, rule = np.unique(weight[chosen], return_inverse=True)
        yield next_symbol + rule, np.stack([at[first], at[first + 1], at[first + 2]])
        symbols[first] = next_symbol + rule
        next_symbol += int(rule.max()) + 1
        stay = np.ones(len(symbols) + 1, bool)
        stay[first + 1] = False
        touched = np.zeros(len(symbols), bool)
        touched[open_] = touched[first] = touched[np.maximum(first - 1, 0)] = True
        symbols, at = symbols[stay[:-1]], at[stay]
        open_ = np.flatnonzero(touched[stay[:-1]][:-1])
    while True:
        owner = np.searchsorted(bounds, at[:-1], "right")
        nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
        first = np.flatnonzero((nth[:-1] % 2 == 0) & (owner[1:] == owner[:-1]))
        if not len(first):
            return
        yield next_symbol + np.arange(len(first)), np.stack([at[first], at[first + 1], at[first + 2]])
        next_symbol += len(first)
        at = np.delete(at, first + 1)


class Matches:
    """Compares any two places of the same text by names of their next 1, 2, 4, ... words.

    Equal stretches have equal names; a stretch that occurs once has a name of
    its own, so longer names are only made where shorter ones repeat.
    """

    def __init__(self, ids: np.ndarray):
        own = -np.arange(1, len(ids) + 2)
        self.names = [np.append(ids, own[-1]).astype(np.int64)]
        repeated = np.arange(len(ids))
        while len(repeated):
            last, half = self.names[-1], 1 << (len(self.names) - 1)
            there = np.zeros(len(ids) + 1, bool)
            there[repeated] = True
            repeated = repeated[there[np.minimum(repeated + half, len(ids))]]
            _, name, count = np.unique(last[repeated] * (len(ids) + 1) + last[repeated + half], return_inverse=True,
                                       return_counts=True)
            again = count[name] > 1
            repeated = repeated[again]
            self.names.append(own.copy())
            self.names[-1][repeated] = name[again]

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; a < b."""
        same = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            same += (self.names[k][a + same] == self.names[k][b + same]).astype(np.int64) << k
        return same

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``; a < b."""
        same = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            x = a - same - (1 << k)
            found = self.names[k][np.maximum(x, 0)] == self.names[k][np.maximum(x, 0) + b - a]
            same += (found & (x >= 0)).astype(np.int64) << k
        return same


def crossing(start: np.ndarray, cut: np.ndarray, end: np.ndarray, match: Matches, least: int) -> np.ndarray:
    """The runs inside start..end that cross cut, for many such rules: rule, start, end and period.

    A run repeats the words on one side of the boundary one period later or
    earlier; these places are looked up and each stretch is measured whole.
    """
    gram = match.names[2] if len(match.names) > 2 else -np.arange(1, len(match.names[0]) + 1)
    places = np.flatnonzero(gram >= 0)
    n = len(gram) + 1
    keys = np.sort(gram[places] * n + places)
    most, found = (end - start) // 2, []
    for offset, later in ((-GRAM, True), (-1, True), (1 - GRAM, False), (0, False)):
        at = cut + offset
        usable = np.flatnonzero((at >= start) & (at + GRAM <= end))
        usable = usable[gram[at[usable]] >= 0]
        x, widest = at[usable], most[usable]
        from_ = x + 1 if later else np.maximum(start[usable], x - widest)
        to = np.minimum(end[usable] - GRAM, x + widest) + 1 if later else x
        low = np.searchsorted(keys, gram[x] * n + from_)
        total = np.cumsum(np.maximum(np.searchsorted(keys, gram[x] * n + to) - low, 0))
        for a in range(0, int(total[-1]) if len(total) else 0, SLICE):
            each = np.arange(a, min(a + SLICE, int(total[-1])))
            which = np.searchsorted(total, each, "right")
            other = keys[low[which] + each - np.where(which > 0, total[which - 1], 0)] % n
            rule, left, right = usable[which], np.minimum(x[which], other), np.maximum(x[which], other)
            period = right - left
            first = np.maximum(left - match.backward(left, right), start[rule])
            last = np.minimum(right + match.forward(left, right), end[rule])
            good = (last - first >= np.maximum(2 * period, least)) & (first < cut[rule]) & (last > cut[rule])
            found.append(np.stack([rule, first, last, period])[:, good])
    runs = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.append(True, (np.diff(runs[:3]) != 0).any(axis=0))[: runs.shape[1]]]  # the smallest period


def find_runs(ids: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of the texts, by start and period: start, end and period in words of the chunk."""
    match = Matches(ids)
    if len(match.names) <= 2:
        return np.zeros((3, 0), np.int64)
    gram = match.names[2]
    places = np.flatnonzero(gram >= 0)
    places = places[np.lexsort((places, gram[places]))]
    same = gram[places[1:]] == gram[places[:-1]]
    again = np.full(len(ids) + 1, len(ids) + GRAM)  # where words repeated from here on end for the second time
    again[places[:-1][same]] = places[1:][same] + GRAM
    again = np.minimum.accumulate(again[::-1])[::-1]
    uses = [np.append(rule[None], span, axis=0)[:, (span[2] - span[0] >= least) & (again[span[0]] <= span[2])]
            for rule, span in rules(ids, bounds)]
    if not uses:
        return np.zeros((3, 0), np.int64)
    rule, start, cut, end = np.concatenate(uses, axis=1)
    names, first, number = np.unique(rule, return_index=True, return_inverse=True)
    inner = crossing(start[first], cut[first], end[first], match, least)
    low, high = np.searchsorted(inner[0], number), np.searchsorted(inner[0], number, "right")
    use = np.repeat(np.arange(len(number)), high - low)
    each = np.arange(len(use)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[use]
    moved = inner[1:3, each] + (start - start[first][number])[use]
    period = inner[3, each]
    order = np.lexsort((-moved[1], moved[0], period))
    begin, stop, period = moved[0][order], moved[1][order], period[order]
    reach = period * (len(ids) + 1) + stop  # grows within a period only where a run reaches further
    whole = reach > np.append(-1, np.maximum.accumulate(reach)[:-1]) if len(reach) else np.zeros(0, bool)
    runs = np.stack([begin, stop, period])[:, whole]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def searched(texts: list[bytes], least: int) -> Iterator[dict]:
    """The runs of each text and the text without their repetitions."""
    words = [t.split() for t in texts]
    bounds = np.append(0, np.cumsum([len(w) for w in words]))
    flat = [w for each in words for w in each]
    codes = pa.array(flat, pa.large_binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    _, ids = np.unique(owner * (len(flat) + 1) + codes, return_inverse=True)
    start, end, period = find_runs(ids, bounds, least)
    repeats = np.zeros(len(flat) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.cumsum(repeats) == 0
    cuts = np.searchsorted(start, bounds)
    for i, each in enumerate(words):
        own = slice(cuts[i], cuts[i + 1])
        if own.start < own.stop:
            each = [w for w, k in zip(each, kept[bounds[i]: bounds[i + 1]].tolist()) if k]
        yield {"runs": [{"start": s, "length": n, "period": p} for s, n, p in zip(
            (start[own] - bounds[i]).tolist(), (end - start)[own].tolist(), period[own].tolist())],
            "collapsed": b" ".join(each).decode()}


def periodic_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """Each text's runs of ``least`` words or more, and its words without the repetitions.

    Words are separated by ASCII white space.  ``runs`` lists start (word
    number from 0), length and smallest period by start, then period;
    ``collapsed`` joins by single spaces the words that no run holds after its
    first period.  A null or empty text has no runs and an empty rest.  Long
    texts are searched whole, in memory of some 100 bytes a word.  ``least``
    must be 12 or more.
    """
    if least < LEAST_WORDS:
        raise ValueError(f"runs of fewer than {LEAST_WORDS} words are not searched")

    @arrow_udf(FOUND)
    def runs_of(column: pa.Array) -> pa.Array:
        texts = [(t or "").encode() for t in column.to_pylist()]
        out, size, first = [], 0, 0
        for i, t in enumerate(texts):
            size += len(t)
            if size > CHUNK_BYTES or i + 1 == len(texts):
                out.extend(searched(texts[first: i + 1], least))
                size, first = 0, i + 1
        return pa.array(out, pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())]))

    return runs_of(text)

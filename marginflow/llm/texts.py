"""Words, lines and n-grams of many texts at once, as numpy arrays.

A chunk holds the UTF-8 bytes of several whole texts in one array.  Hashes of
any span come from one prefix sum, so no word is ever a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_TURN = np.uint64(0xD6E8FEB86659FD93)


def powers(n: int) -> np.ndarray:
    """Powers 0..n of the hash base (row 0) and of its inverse (row 1), modulo 2**64."""
    steps = np.ones((2, n + 1), np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return np.multiply.accumulate(steps, axis=1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _TURN
    return h ^ (h >> np.uint64(29))


def pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Order-dependent hash of two hash arrays."""
    return mixed(a) * np.uint64(3) + b


class Texts:
    """Whole texts as one byte array; ``bounds[i]:bounds[i + 1]`` is text i."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, powers_: np.ndarray):
        self.data, self.bounds, self._powers = data, bounds, powers_
        inside = ~SPACE[data]
        first = np.zeros(len(data) + 1, bool)
        first[bounds] = True
        after = np.append(inside[1:], False)
        before = np.append(False, inside[:-1])[: len(data)]
        self.starts = np.flatnonzero(inside & (~before | first[:-1]))
        self.ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        self.word_bounds = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * self._powers[0, : len(self.data)], out=out[1:])
        return out

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes give equal hashes."""
        return mixed((self._prefix[ends] - self._prefix[starts]) * self._powers[1, starts])

    @cached_property
    def words(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def owners(self, bounds: np.ndarray) -> np.ndarray:
        """The text number of each item, given the items' bounds by text."""
        return np.repeat(np.arange(len(self)), np.diff(bounds))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` by text."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    running = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
    return running[bounds[1:]] - running[bounds[:-1]]


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in order, in chunks of about ``most`` bytes; null is empty.

    No text is cut: one longer than ``most`` makes a chunk of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, where, what = column.buffers()
    n = len(column)
    bounds = np.frombuffer(where, np.int64)[column.offset: column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(what, np.uint8) if what is not None and what.size else np.zeros(0, np.uint8)
    cuts = [0]
    while cuts[-1] < n:
        full = int(np.searchsorted(bounds, bounds[cuts[-1]] + most, "right")) - 1
        cuts.append(max(cuts[-1] + 1, full))
    table = powers(max((bounds[b] - bounds[a] for a, b in zip(cuts, cuts[1:])), default=0))
    for a, b in zip(cuts, cuts[1:]):
        yield Texts(data[bounds[a]: bounds[b]], bounds[a: b + 1] - bounds[a], table)

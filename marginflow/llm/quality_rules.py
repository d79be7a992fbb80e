"""Quality rules: countable signals and a learned verdict against fixed limits.

The verdict is a logistic regression over hashed word and character n-grams,
trained on labelled rows and calibrated on rows it was not trained on.  All
signals of a text are computed in the same pass over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marginflow.llm.quality_classifier import (SCALE, FtrlSettings, labelled_sample, train_ftrl, training_rows,
                                               word_ngrams)
from marginflow.llm.texts import SPACE, Texts, chunks, mixed, pairs, totals

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATING = "struct<" + ", ".join(f"{c}: bigint" for c in SIGNALS) + ", quality: double>"


@dataclass(frozen=True)
class QualityLimits:
    """A text is kept if it is within every limit."""
    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -35, 35)))


def char_ngrams(texts: Texts, bits: int) -> Iterator[np.ndarray]:
    """Feature numbers of the byte pairs and triples that start at each byte; none crosses two texts."""
    data = np.concatenate([texts.data, np.zeros(2, np.uint8)]).astype(np.uint64)
    ends = texts.bounds[1:][np.diff(texts.bounds) > 0]
    second, third = data[1:-1].copy(), data[2:].copy()
    second[ends - 1] = third[ends - 1] = third[np.maximum(ends - 2, 0)] = 0
    grams = data[:-2] << np.uint64(8) | second
    for code in (grams, grams << np.uint64(8) | third | np.uint64(1 << 30)):
        yield (mixed(code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _families(texts: Texts, bits: int) -> list[tuple[list[np.ndarray], np.ndarray]]:
    """The n-grams by what they are counted over: words, then bytes."""
    return [(list(word_ngrams(texts, bits)), texts.word_bounds), (list(char_ngrams(texts, bits)), texts.bounds)]


def ngram_vectors(column: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct word and character n-grams with their scaled frequencies."""
    for texts in chunks(column):
        families = [(np.stack(grams), bounds) for grams, bounds in _families(texts, bits)]
        for k in range(len(texts)):
            index, value = [], []
            for grams, bounds in families:
                own = grams[:, bounds[k]: bounds[k + 1]]
                index.append(own.ravel())
                value.append(np.full(own.size, SCALE / max(1, own.shape[1])))
            distinct, at = np.unique(np.concatenate(index), return_inverse=True)
            yield distinct, np.bincount(at, np.concatenate(value), len(distinct))


def margins(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """The sparse dot product of each text's n-gram frequencies with the weights, plus the bias."""
    bits = (len(weights) - 1).bit_length() - 1
    out = np.full(len(texts), weights[-1])
    for grams, bounds in _families(texts, bits):
        out += SCALE * totals(sum(weights[g] for g in grams), bounds) / np.maximum(np.diff(bounds), 1)
    return out


def calibration(margin: np.ndarray, label: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and offset of a sigmoid that turns margins into probabilities (Newton steps).

    Labels are softened by the class sizes, so that a perfect split stays finite.
    """
    ones = label.sum()
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (len(label) - ones + 2))
    x, theta = np.stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -35, 35)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, x @ (p - target) + 1e-3 * (theta - [1, 0])), -1, 1)
    return float(max(theta[0], 1e-3)), float(theta[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = 4000,
                      settings: FtrlSettings = FtrlSettings(passes=3)) -> QualityModel:
    """Trains on four fifths of at most ``most`` labelled documents and calibrates on the rest.

    With no labelled rows every text gets probability one half.
    """
    sample = labelled_sample(docs, labels, "quality", most)
    rows = training_rows(sample, lambda column: ngram_vectors(column, settings.bits))
    held = rows[::5]
    weights = train_ftrl([r for k, r in enumerate(rows) if k % 5], settings)
    if not held:
        return QualityModel(weights, 1.0, 0.0)
    margin = np.array([weights[i] @ v for i, v, _ in held]) + weights[-1]
    return QualityModel(weights, *calibration(margin, np.array([y for _, _, y in held])))


def repeated_lines(texts: Texts) -> np.ndarray:
    """By text: lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.bounds[:-1], breaks + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.append(starts[1:], len(texts.data)), len(texts.data))
    ends = np.where(texts.data[ends - 1] == 10, ends - 1, ends) if len(starts) else ends
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(texts.bounds, starts, "right") - 1
    _, first = np.unique(pairs(texts.span_hashes(starts, ends), owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))


def repeated_words(texts: Texts) -> np.ndarray:
    """By text: words inside three-word windows that occur at least twice in the text."""
    words, owner = texts.words, texts.owners(texts.word_bounds)
    covered = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        key = pairs(pairs(pairs(words[whole], words[whole + 1]), words[whole + 2]), owner[whole].astype(np.uint64))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = whole[np.concatenate([order[1:][same], order[:-1][same]])]
        for k in range(3):
            covered[again + k] = True
    return totals(covered[: len(words)], texts.word_bounds)


def _rate(column: pa.Array, model: QualityModel) -> pa.Array:
    parts = []
    for texts in chunks(column):
        characters = ~SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)
        parts.append([np.diff(texts.word_bounds), totals(characters, texts.bounds),
                      totals(SYMBOLS[texts.data], texts.bounds), repeated_lines(texts), repeated_words(texts),
                      model.probability(margins(texts, model.weights))])
    columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0)] * (len(SIGNALS) + 1)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns[:-1]] + [pa.array(columns[-1])],
                                      names=[*SIGNALS, "quality"])


def rating(text: Column, model: QualityModel) -> Column:
    """The signals and the calibrated quality of a whole text, as a struct; null counts as empty."""
    @arrow_udf(RATING)
    def rate(column: pa.Array) -> pa.Array:
        return _rate(column, model)

    return rate(text)


def within_base_limits(rated: Column, limits: QualityLimits = QualityLimits()) -> Column:
    """Whether the countable signals pass, whatever the model says."""
    return ((rated["n_words"] >= limits.min_words)
            & (100 * rated["n_repeat_words"] <= limits.max_repeat_percent * rated["n_words"]))


def passes(rated: Column, limits: QualityLimits = QualityLimits()) -> Column:
    """Whether a text is kept: within the countable limits and likely of good quality."""
    return within_base_limits(rated, limits) & (rated["quality"] >= F.lit(limits.min_quality))

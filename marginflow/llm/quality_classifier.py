"""Text quality as a probability: hashed word n-grams and logistic regression.

The model is trained with follow-the-regularised-leader (FTRL-proximal) updates
on a bounded sample of labelled texts, and scores every text as a sparse dot
product of its n-gram frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marginflow.llm.texts import Texts, chunks, mixed, pairs, totals

SCALE = 16.0  # n-gram frequencies are multiplied by this, so that steps are of a usual size


@dataclass(frozen=True)
class FtrlSettings:
    bits: int = 18  # the model has 2**bits weights
    alpha: float = 0.3
    beta: float = 0.05
    l1: float = 0.001
    l2: float = 0.01
    passes: int = 4
    seed: int = 11


def word_shapes(texts: Texts) -> np.ndarray:
    """A hash of each word's shape: which kinds of characters follow each other.

    Letter case, digits and each ASCII symbol are kinds of their own.
    """
    codes = np.random.default_rng(5).integers(1, 2**63, (256, 256), dtype=np.uint64)
    kinds = np.arange(256)
    kinds[ord("a"): ord("z") + 1] = kinds[128:] = ord("a")
    kinds[ord("A"): ord("Z") + 1] = ord("A")
    kinds[ord("0"): ord("9") + 1] = ord("0")
    kind = kinds[texts.data]
    before = np.append(0, kind[:-1])[: len(kind)]
    before[texts.starts] = 0
    steps = np.where(kind != before, codes[before, kind], np.uint64(0))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(steps)])
    return running[texts.ends] - running[texts.starts]


def word_ngrams(texts: Texts, bits: int) -> Iterator[np.ndarray]:
    """Feature numbers below 2**bits, one array for each kind of n-gram, one entry for each word.

    Kinds: the word; the word with its predecessor; the word's shape with its
    predecessor's and whether the two words are the same.
    """
    words = texts.words
    first = texts.word_bounds[:-1][np.diff(texts.word_bounds) > 0]
    previous = np.append(np.uint64(0), words[:-1])[: len(words)]
    previous[first] = 0
    shapes = word_shapes(texts)
    before = np.append(np.uint64(0), shapes[:-1])[: len(words)]
    before[first] = 0
    for kind, grams in enumerate((words, pairs(previous, words),
                                  pairs(pairs(before, shapes), (previous == words).astype(np.uint64)))):
        yield (mixed(grams + np.uint64(kind)) >> np.uint64(64 - bits)).astype(np.int64)


def frequencies(column: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's sparse vector: distinct feature numbers and their scaled frequencies."""
    for texts in chunks(column):
        grams = np.stack(list(word_ngrams(texts, bits)))
        for a, b in zip(texts.word_bounds[:-1], texts.word_bounds[1:]):
            index, count = np.unique(grams[:, a:b], return_counts=True)
            yield index, count * (SCALE / max(1, b - a))


def train_ftrl(rows: Iterable[tuple[np.ndarray, np.ndarray, int]], settings: FtrlSettings) -> np.ndarray:
    """Weights after the FTRL-proximal passes; the last one is the bias.

    A class that has no rows leaves a model that always answers the other one.
    """
    rows = list(rows)
    size = 1 << settings.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    rng = np.random.default_rng(settings.seed)

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for k in rng.permutation(len(rows)):
            index, value, label = rows[k]
            index, value = np.append(index, size), np.append(value, 1.0)
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            grown = n[index] + gradient**2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / settings.alpha * w
            n[index] = grown
    return weights(np.arange(size + 1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents, the same ones at each run: those of the smallest id hashes.

    Rows whose id, text or label is null are no examples.  Columns: text, label.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def training_rows(sample: DataFrame, vectors: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]
                  ) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """The sparse vectors and labels of a bounded sample, made by the executors.

    ``vectors`` gives each text's distinct feature numbers and their values.
    """
    def run(batches):
        for batch in batches:
            index, value = zip(*vectors(batch["text"])) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.astype(np.int32) for i in index], pa.list_(pa.int32())),
                 pa.array([v.astype(np.float32) for v in value], pa.list_(pa.float32())), batch["label"]],
                ["index", "value", "label"])

    rows = sample.mapInArrow(run, "index array<int>, value array<float>, label int").toArrow()
    return [(i.values.to_numpy().astype(np.int64), v.values.to_numpy().astype(float), y.as_py())
            for i, v, y in zip(rows["index"], rows["value"], rows["label"])]


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 6000,
        settings: FtrlSettings = FtrlSettings()) -> np.ndarray:
    """Trains on at most ``most`` labelled documents."""
    sample = labelled_sample(docs, labels, label, most)
    return train_ftrl(training_rows(sample, lambda column: frequencies(column, settings.bits)), settings)


def scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text of an Arrow column; null counts as empty."""
    bits, out = (len(weights) - 1).bit_length() - 1, []
    for texts in chunks(column):
        grams = sum(weights[g] for g in word_ngrams(texts, bits))
        n = np.diff(texts.word_bounds)
        out.append(weights[-1] + SCALE * totals(grams, texts.word_bounds) / np.maximum(n, 1))
    return 1 / (1 + np.exp(-np.clip(np.concatenate(out or [np.zeros(0)]), -35, 35)))


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability that a text has label 1; whole texts are read, an empty or null one gets the bias."""
    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(scores(column, weights))

    return score(text)

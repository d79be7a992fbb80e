"""Quality signals against plain Python, and models against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marginflow.llm import quality_classifier, quality_rules
from marginflow.llm.texts import chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "a b a b a b a b\n\na b a b\r\na b a b", "x\x0by\x0cz #1 <b>&", "ü é|ñ\n ü é|ñ\nü é|ñ",
       "\n".join(["same line here"] * 5), "a" * 5000, "a b c " * 3000, "   x"]


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts: usual sentences (1) and words ending in symbols (0)."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for k in range(400):
        good = k % 4 != 0
        text = [rng.choice(words) + ("" if good else rng.choice(("***", "$$$", "%%"))) for _ in range(rng.randint(20, 150))]
        rows.append((k, " ".join(text), int(good)))
    return rows


def signals(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def test_signals_match_plain_python(spark, labelled):
    texts = ODD + [t for _, t, _ in labelled[:40]] + [f"{t}\n{t}" for _, t, _ in labelled[:5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_rules.QualityModel(np.zeros(257), 1.0, 0.0)
    rated = docs.select("doc_id", quality_rules.rating(docs.text, model).alias("r")).collect()
    assert {r.doc_id: tuple(r.r[c] for c in quality_rules.SIGNALS) for r in rated} == {
        k: signals(t) for k, t in enumerate(texts)}


def test_chunks_do_not_change_words():
    column = pa.array(ODD * 3)
    whole = [x.words for x in chunks(column)]
    cut = [x.words for x in chunks(column, 10)]
    assert len(cut) > len(whole) and (np.concatenate(cut) == np.concatenate(whole)).all()


def test_rules_keep_good_and_reject_bad_held_out_texts(spark, labelled):
    docs = spark.createDataFrame([r[:2] for r in labelled], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled[:300]] + [(None, 1), (5000, 0), (1, None)],
                                   "doc_id long, quality int")
    model = quality_rules.fit_quality_model(docs, labels)
    rated = docs.select("doc_id", quality_rules.rating(docs.text, model).alias("r"))
    limits = quality_rules.QualityLimits(min_words=0)
    kept = {r.doc_id for r in rated.where(quality_rules.passes(rated.r, limits)).collect()}
    assert {i for i, _, y in labelled[300:] if y} == {i for i in kept if i >= 300}


def test_classifier_on_held_out_texts(spark, labelled):
    docs = spark.createDataFrame([r[:2] for r in labelled] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled[:300]], "doc_id long, quality int")
    weights = quality_classifier.fit(docs, labels)
    assert (weights == quality_classifier.fit(docs, labels)).all()
    score = {r[0]: r[1] for r in docs.select("doc_id", quality_classifier.quality_score(docs.text, weights)).collect()}
    assert all((score[i] >= 0.7) == bool(y) for i, _, y in labelled[300:]) and 0 <= score[999] <= 1


def test_models_without_labels_answer_one_half(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_rules.fit_quality_model(docs, labels)
    assert docs.select(quality_rules.rating(docs.text, model).quality).first()[0] == 0.5
    weights = quality_classifier.fit(docs, labels)
    assert docs.select(quality_classifier.quality_score(docs.text, weights)).first()[0] == 0.5


def test_calibration_gives_observed_shares():
    rng = np.random.default_rng(0)
    margin = rng.normal(0, 3, 4000)
    label = (rng.random(4000) < 1 / (1 + np.exp(-(0.5 * margin + 1)))).astype(int)
    slope, offset = quality_rules.calibration(margin, label)
    assert abs(slope - 0.5) < 0.1 and abs(offset - 1) < 0.2

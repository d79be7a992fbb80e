"""The corpus pipeline on a small made-up corpus with odd rows."""

import random

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) for _ in range(600)]
    docs, labels = [], []
    for k in range(240):
        bad = k % 6 == 0
        text = " ".join(rng.choice(words) + ("***" if bad else "") for _ in range(rng.randint(60, 200)))
        docs.append((k, text, "en", rng.choice(["a", "b", None]), len(text), "extra"))
        labels.append((k, int(not bad), 0))
    docs[7] = (7, docs[7][1] + " write to made.up@example.org", "en", "a", 0, "extra")
    docs += [(300 + k, docs[1][1], "en", "b", 0, None) for k in range(5)] + [docs[2], docs[2]]
    docs += [(400, None, None, None, None, None), (401, "", "", "", 0, ""), (None, docs[3][1], None, "a", 1, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, size string").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_work(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.save_table(stage(spark, docs, folder), "stage")
        kept.append(docs)
        assert stage is corpus_pipeline.pack_sequences or docs.columns == columns
    good = [r.doc_id for r in kept[0].collect()]
    assert {k for k in good if k is not None and k < 240} == {k for k in range(240) if k % 6}
    one = [r.doc_id for r in kept[1].collect()]
    assert sorted(one) == [k for k in range(240) if k % 6]
    text = {r.doc_id: r.text for r in kept[2].collect()}
    assert text[7].endswith("write to [EMAIL]")
    assert {r.doc_id for r in kept[3].collect()} <= set(one)
    packed = kept[4].toPandas()
    assert (packed.ids.map(len) == 4 * packed.length).all()
    assert (packed.groupby("sequence_id")["length"].sum() <= 1024).all()
    assert np.isin(packed.doc_id, one).all()

"""The corpus queries on small made-up tables, odd rows and extra columns included, against plain Python."""

import hashlib
import os
import zlib

import pytest
from tokenizers import Tokenizer

from marginflow.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, slot int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with nulls, clashing column names and a few labelled texts of two kinds."""
    good = [" ".join(f"the {w} river runs past {w} fields {i}" for w in ("old", "wide", "slow", "green")) for i in range(60)]
    bad = ["buy cheap pills now click click " * (i % 5 + 1) for i in range(60)]
    texts = [None, "", " \n", "Mail ana@example.com or call +55 11 91234-5678.", "Card 4111 1111 1111 1111 at 10.0.0.1, 10.0.0.300",
             "end<|endoftext|>mark", "é " * 3000, *good, *bad]
    rows = [(i, t, None, "ab"[i % 2], 1, 7, "s", None) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 67), 0) for i in range(7, len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, texts


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int"),
                         ("embeddings", "vec_id long, embedding array<float>, label int"),
                         ("pages", "page_id long, url string, html string")):
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_personal_data(spark, folder):
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder[0]).collect()}
    text = folder[1][3]
    mail, phone = text.index("ana@"), text.index("+55")
    spans = f"email:{mail}:{mail + 15},phone:{phone}:{phone + 17}"
    assert (found[3].n_email, found[3].n_phone, found[3].n_ip) == (1, 1, 0)
    assert found[3].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (found[4].n_card, found[4].n_ip) == (1, 1)
    assert found[0].base_sha256 == found[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_packed_sequences(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = sorted(queries.packed_sequences(spark, folder[0]).collect(), key=lambda r: (r.doc_id, r.piece))
    for doc_id, text in enumerate(folder[1]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for r in (r for r in found if r.doc_id == doc_id):
            own = b"".join(i.to_bytes(4, "little") for i in ids[r.start: r.start + r.length])
            assert r.ids_crc32 == zlib.crc32(own)
        assert sum(r.length for r in found if r.doc_id == doc_id) == len(ids)


def test_shards_keep_columns_whose_names_clash(spark, folder):
    found = queries.balanced_shards(spark, folder[0]).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(folder[1])}
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_quality_queries(spark, folder):
    scored = {r.doc_id: r for r in queries.document_quality(spark, folder[0]).collect()}
    assert len(scored) == len(folder[1]) and all(0 <= r.score <= 1 for r in scored.values())
    held_out = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in scored}
    assert {i: r.held_out for i, r in scored.items()} == held_out
    judged = [r.predicted == (i < 67) for i, r in scored.items() if i >= 7 and held_out[i]]
    assert sum(judged) >= 0.9 * len(judged) > 10
    rules = {r.doc_id: r for r in queries.quality_rule_verdicts(spark, folder[0]).collect()}
    assert rules[0].n_words == rules[1].n_words == 0 and rules[0].base_failed and not rules[0].kept
    assert rules[6].n_words == rules[6].word_chars == rules[6].n_repeat_words == 3000 and rules[6].base_failed


def test_source_mix_and_duplicate_groups(spark, folder):
    mixed = queries.source_mixture(spark, folder[0]).collect()
    assert {r.doc_id: r.size for r in mixed} == {i: len((t or "").split()) for i, t in enumerate(folder[1])}
    assert all(0 <= r.taken <= 3 * r.size for r in mixed)
    groups = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder[0]).collect()}
    assert groups[0].fingerprint == "0" * 16 and groups[2].component_id == 0


@pytest.mark.parametrize("query", [
    queries.near_duplicate_groups, queries.document_quality, queries.source_mixture, queries.personal_data_spans,
    queries.packed_sequences, queries.quality_rule_verdicts, queries.page_main_text, queries.nearest_vectors,
    queries.repeated_passages, queries.balanced_shards, queries.near_duplicate_vectors], ids=lambda q: q.__name__)
def test_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []

"""The corpus operators over a folder of tables, each with production settings.

Every function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm import (chunk_dedup, embedding_dedup, hard_negatives, html_text, packing, periodic_runs,
                            personal_data, quality_classifier, quality_rules, resharding, simhash, source_mix, tokens,
                            topk_search)
from marginflow.llm.vectors import is_finite

BASE_KINDS = ("email", "ip", "card", "phone")
SEQUENCE_TOKENS = 1024
END_TOKEN = 2
KEEP_SCORE = 0.7
NEIGHBOURS = 5
NEAR_COSINE = 0.93
PASSAGE_WORDS = 25
SHARDS = 40
ROW_BYTES = 16  # stored with each text
SHARD_COLUMNS = {"size", "shard", "old_shard", "slot", "file_shard", "file_row"}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are kept for judging a model: a fixed quarter by the id's checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), words_each=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, by a model that never saw the held-out labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    weights = quality_classifier.fit(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         quality_classifier.quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    taken = source_mix.mix(read(spark, folder, "documents"), keep=["doc_id"])
    return taken.withColumn("taken", F.col("size") * F.col("copies") + F.col("part"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = read(spark, folder, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_pieces(docs: DataFrame) -> DataFrame:
    """The documents' token ids in pieces that fit a sequence; the tokenizer's files are in ``TOKENIZER_DIR``."""
    files = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return tokens.token_pieces(docs, f"{files}.tiktoken", tokens.added_tokens(f"{files}.json"), SEQUENCE_TOKENS,
                               END_TOKEN, keep=["doc_id"])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences; token ids as a checksum."""
    pieces = document_pieces(read(spark, folder, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality signals and whether it is kept."""
    docs = read(spark, folder, "documents")
    model = quality_rules.fit_quality_model(docs, read(spark, folder, "labels"))
    rated = docs.select("doc_id", quality_rules.rating(F.col("text"), model).alias("rated"))
    return rated.select("doc_id", *[f"rated.{c}" for c in quality_rules.SIGNALS], "rated.quality",
                        (~quality_rules.within_base_limits(F.col("rated"))).alias("base_failed"),
                        quality_rules.passes(F.col("rated")).alias("kept"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = read(spark, folder, "pages")
    text = pages.select("page_id", "url", html_text.main_text(F.col("html"), html_text.train_labeller()).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """The usable embeddings in steps of 1/256, as ``values``; those with a null or non-finite part are left out."""
    return embeddings.where(is_finite(F.col("embedding"))).withColumn(
        "values", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))).drop("embedding")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by integer inner product."""
    vectors = whole_numbers(read(spark, folder, "embeddings")).select("vec_id", "values")
    return topk_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), NEIGHBOURS)


def contrastive_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding, by integer inner product."""
    return hard_negatives.hard_negatives(whole_numbers(embeddings), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near-duplicate group among those of its label."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"), NEAR_COSINE)


def word_run_report(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs of words: their number, the longest, and checksums of all and of the rest."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                         F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return found.selectExpr("doc_id", "n_runs", "-longest.col2 AS start", "longest.length AS length",
                            "-longest.col3 AS period", "1000 * longest.length DIV -longest.col3 AS exponent_milli",
                            "runs_sha256", "collapsed_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages that an earlier document or place has, and their texts without them."""
    docs = read(spark, folder, "documents")
    return chunk_dedup.without_passages(docs, chunk_dedup.repeated_passages(docs, PASSAGE_WORDS))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Moves all documents to new shards of near-equal bytes and lists them as the shards' files hold them.

    A document's old shard is that of its file.  Where the documents have a
    column of a name that the shards use, it is stored with ``_given`` behind it.
    """
    docs = read(spark, folder, "documents")
    docs = docs.withColumnsRenamed({c: f"{c}_given" for c in docs.columns if c in SHARD_COLUMNS})
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(text) + ROW_BYTES).cast("long").alias("size")
    rows = docs.select(
        "*", size, (F.crc32(F.col("_metadata.file_name").cast("binary")) % SHARDS).alias("file_shard"),
        F.struct("_metadata.file_path", "_metadata.row_index").alias("file_row"))
    placed = resharding.reshard(rows, F.col("file_shard"), SHARDS, F.col("file_row"))
    stored = resharding.rewrite(placed.drop("size", "file_shard", "file_row"))
    return stored.select("old_shard", "doc_id", size, F.crc32(text).alias("text_crc32"), "shard", "slot",
                         F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))

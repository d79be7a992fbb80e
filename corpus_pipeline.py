"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
it kept and ``folder`` holds the tables.  All but the last return the columns
of ``docs``; each result is written as Parquet and read again by the next.
A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm import packing, personal_data, quality_rules, simhash, source_mix
from marginflow.llm.queries import SEQUENCE_TOKENS, document_pieces, read
from marginflow.llm.tables import save_table


def with_text(docs: DataFrame, text) -> DataFrame:
    """Replaces the texts, and their lengths where the table has ``n_chars``."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that pass the quality rules; the model learns from the labelled ones."""
    model = quality_rules.fit_quality_model(docs, read(spark, folder, "labels"))
    return docs.where(quality_rules.passes(quality_rules.rating(F.col("text"), model)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest id, null last.

    Rows are numbered first, so repeated and null ids cannot keep two or none.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.monotonically_increasing_id())
    rows = save_table(docs.select(F.struct(*docs.columns).alias("row"), order.alias("key")), "rows")
    groups = simhash.near_duplicates(rows.select("key", F.col("row.text").alias("text")), words_each=4, max_bits=4,
                                     key="key")
    first = groups.where("key = component_id").select("key")
    return rows.join(first, "key", "left_semi").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in all texts by its kind."""
    return with_text(docs, personal_data.redacted(F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights."""
    mixed = source_mix.mixed_documents(docs)
    return with_text(mixed, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' token ids into training sequences: one row per piece, with its place and ids."""
    return packing.pack(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Repeated passages across documents, found by content-defined chunks.

A gear rolling hash over the last 16 bytes marks where chunks begin, so the
same passage falls into the same chunks wherever it stands, and an insertion
only changes the chunks around it.  Chunks are deduplicated by digest: the
first one stays, in the order of documents and places.  Runs of repeated chunks
then grow into the chunks around them as far as the text before and after the
first ones is the same, since a passage rarely begins and ends with a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marginflow.llm.tables import save_table
from marginflow.llm.texts import Texts, chunks

GEAR = np.random.default_rng(9).integers(0, 2**16, 256, dtype=np.uint16)
REACH = 20  # a chunk begins where the hash is lowest within this many bytes to both sides
CHUNKS = "start int, end int, near int, digest long"
SPACES = " \t\n\r\v\f"


def chunk_starts(texts: Texts) -> np.ndarray:
    """Byte positions where chunks begin, each text's own start included.

    Chunks are longer than ``REACH`` bytes, but for a text's first; a stretch that only
    repeats one short pattern has no single lowest place and stays one chunk.
    """
    gap = REACH + 16
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    at = np.arange(len(texts.data)) + gap * (owner + 1)  # texts stand apart, so that none affects another
    rolled = np.zeros(len(texts.data) + gap * (len(texts) + 1), np.uint16)
    rolled[at] = GEAR[texts.data]
    for step in (1, 2, 4, 8):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint16(step))
    height = np.full(len(rolled), 2**16, np.uint32)
    height[at] = np.where((texts.data & 0xC0) == 0x80, 2**16, rolled[at].astype(np.uint32))
    lowest, width = height, 1
    while width < REACH:  # lowest[i]: the least of height[i : i + width]
        step = min(width, REACH - width)
        lowest = np.minimum(lowest, np.append(lowest[step:], np.full(step, 2**16, np.uint32)))
        width += step
    here = height[at]
    return np.union1d(texts.bounds[:-1][np.diff(texts.bounds) > 0],
                      np.flatnonzero((here < lowest[at + 1]) & (here < lowest[at - REACH])))


def chunk_table(docs: DataFrame, key: str) -> DataFrame:
    """All chunks of all whole texts: key, start and end in code points, near and digest.

    ``near`` is how far a repeated passage can reach beyond the chunk if the chunks next to it are not repeated:
    were it to hold one of them and all that decides on that one's border, that chunk would be repeated as well.
    """
    def run(batches):
        for batch in batches:
            done = 0
            for texts in chunks(batch["text"]):
                starts = chunk_starts(texts)
                ends = np.append(starts[1:], len(texts.data))[: len(starts)]
                owner = np.searchsorted(texts.bounds, starts, "right") - 1
                points = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
                before = points[texts.bounds[owner]]
                length = np.concatenate([[0], points[ends] - points[starts], [0]])
                near = np.maximum(length[:-2], length[2:]) + REACH + 16
                columns = [points[starts] - before, points[ends] - before, near]
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(owner + done)), *[pa.array(c.astype(np.int32)) for c in columns],
                     pa.array(texts.span_hashes(starts, ends).view(np.int64))],
                    [key, "start", "end", "near", "digest"])
                done += len(texts)

    kind = dict(docs.dtypes)[key]
    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, {CHUNKS}")


def alike(a: str, b: str) -> int:
    """How many characters are the same from the start of both texts."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def inside_word(text: str, at: int) -> bool:
    return 0 < at < len(text) and text[at - 1] not in SPACES and text[at] not in SPACES


def grown(text: str, ends: list[dict], min_words: int) -> list[dict]:
    """The passages of one text, given both ends of each run and what stands there at the first occurrence.

    Runs grow by whole words; those that then meet are one passage.
    """
    found: list[dict] = []
    for run in ends:
        start, end, beyond = run["start"], run["end"], run["beyond"]
        if run["after"]:
            end += alike(text[end: end + len(beyond)], beyond)
            while end > run["end"] and inside_word(text, end):
                end -= 1
        else:
            start -= alike(text[max(0, start - len(beyond)): start][::-1], beyond[::-1])
            while start < run["start"] and inside_word(text, start):
                start += 1
        found.append({"start": start, "end": end, "first_key": run["first_key"]})
    out: list[dict] = []
    for span in sorted(found, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1] |= {k: pick(out[-1][k], span[k]) for k, pick in (("end", max), ("first_key", min))}
        else:
            out.append(span)
    for p in out:
        p["n_words"] = len(text[p["start"]: p["end"]].encode().split()) - inside_word(text, p["start"])
    return [p for p in out if p["n_words"] >= min_words]


def repeated_passages(docs: DataFrame, min_words: int, key: str = "doc_id") -> DataFrame:
    """Passages of at least ``min_words`` words that stood earlier, in this or another document.

    A passage is found if it holds a whole chunk.  Returns the key, start and end (code points, exclusive), n_words and
    ``first_key``, the document that keeps the passage.  Documents come in the
    order of their keys.  Null and empty texts have no passages; rows with a
    null key are left out, as they could not be named.
    """
    found = save_table(chunk_table(docs.where(F.col(key).isNotNull()), key), "chunks")
    kept = (found.groupBy("digest").agg(F.min(F.struct(key, "start")).alias("first"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    again = found.join(kept, "digest").where(F.struct(key, "start") != F.col("first"))
    in_text = Window.partitionBy(key).orderBy("start")
    gap = (F.col("start") != F.lag("end", 1, -1).over(in_text)).cast("int")
    source = F.col(f"first.{key}").alias("source")
    runs = save_table(
        again.select(key, "start", "end", "near", "first", gap.alias("gap")).withColumn("run", F.sum("gap").over(in_text))
        .groupBy(key, "run").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.min(f"first.{key}").alias("first_key"),
            F.min(F.struct("start", F.lit(False).alias("after"), source, F.col("first.start").alias("at"), "near")).alias("head"),
            F.max(F.struct(F.col("end").alias("start"), F.lit(True).alias("after"), source,
                           (F.col("first.start") + F.col("end") - F.col("start")).alias("at"), "near")).alias("tail"))
        .drop("run"), "runs")
    ends = runs.select(key, "start", "end", "first_key", F.explode(F.array("head", "tail")).alias("side")).select(
        key, "start", "end", "first_key", "side.after", "side.source", "side.at", "side.near")
    # Texts are always joined in the same form, so that Spark deals them out once for all joins.
    texts, place = docs.select(key, "text"), ["source", "after", "at"]
    beyond = F.when(F.col("after"), F.substring("text", F.col("at") + 1, F.col("near"))).otherwise(
        F.substring("text", F.greatest(F.col("at") - F.col("near"), F.lit(0)) + 1, F.least("at", "near")))
    sources = (texts.join(ends.groupBy(*place).agg(F.max("near").alias("near")).withColumnRenamed("source", key), key)
               .select(F.col(key).alias("source"), "after", "at", beyond.alias("beyond")))
    by_text = ends.drop("near").join(sources, place).groupBy(key).agg(
        F.collect_list(F.struct("start", "end", "first_key", "after", "beyond")).alias("ends"))
    kind = dict(docs.dtypes)[key]

    @arrow_udf(f"array<struct<start:int,end:int,n_words:bigint,first_key:{kind}>>")
    def passages(text: pa.Array, ends: pa.Array) -> pa.Array:
        fields = [("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int64()),
                  ("first_key", ends.type.value_type.field("first_key").type)]
        return pa.array((grown(t.as_py(), e.as_py(), min_words) for t, e in zip(text, ends)), pa.list_(pa.struct(fields)))

    return texts.join(by_text, key).select(key, F.inline(passages("text", "ends")))


def without_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that have passages, without them.

    Returns the key, the remaining ``text``, ``removed`` (the passages in
    order: start, end, n_words, first_key) and the same documents' ids as ``first_keys``.
    """
    @arrow_udf("string")
    def cut(text: pa.Array, removed: pa.Array) -> pa.Array:
        out = []  # UTF-8, as Python strings of a whole batch would take up to four times the space
        for whole, spans in zip(text, removed):
            whole, spans = whole.as_py(), spans.as_py()
            ends = [0, *[s["end"] for s in spans]]
            starts = [*[s["start"] for s in spans], len(whole)]
            out.append("".join(whole[a:b] for a, b in zip(ends, starts)).encode())
        return pa.array(out, pa.string())

    by_text = passages.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "n_words", "first_key"))).alias("removed"))
    return docs.select(key, "text").join(by_text, key).select(
        key, cut("text", "removed").alias("text"), "removed", F.array_distinct("removed.first_key").alias("first_keys"))

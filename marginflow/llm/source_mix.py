"""Mixing sources to target weights, with DataFrame functions only.

Targets come from capped water-filling: a source whose share would need more
than ``max_epochs`` passes over its texts is clamped there, and its excess goes
to the others by weight until no source is above its cap.  A target is met by
whole repetitions of every document, one more of a seeded selection, and a
fractional repetition of the one document where the selection ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.tables import WORD, save_table

BUCKET_BITS = 12  # a source's draws are first searched in 2**12 ranges, then within one


def numbered(rows: DataFrame, order: list[Column], name: str = "number") -> DataFrame:
    """Numbers rows from 0 in ``order`` without bringing them into one task."""
    placed = save_table(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "numbered")
    before = F.sum("count").over(Window.orderBy("_part")) - F.col("count")
    first = placed.groupBy("_part").count().select("_part", before.alias("_first"))  # one row per partition
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return placed.withColumn(name, place).join(first, "_part").withColumn(
        name, F.col(name) + F.col("_first")).drop("_part", "_first")


def water_level(sources: DataFrame, max_epochs: int) -> float:
    """The words per unit of weight that every source gets unless it is capped.

    ``sources`` has size and weight.  Each round clamps the sources above their
    cap and shares what is left by weight; the level only rises, so it ends.
    """
    cap, level = F.col("size") * max_epochs, -1.0
    total = sources.agg(F.sum("size")).first()[0] or 0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        used, free = sources.agg(F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
                                 ).first()
        rise = (total - (used or 0)) / free if free else level
        if rise <= level:
            return max(level, 0.0)
        level = rise


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17,
        keep: list[str] | None = None) -> DataFrame:
    """What a mix takes of each document.

    Sources in code-point order, null last, get ``weights`` in turn.  Sizes are
    words of ``text`` (null: none).  Returns the columns ``keep`` (default: all)
    and size, source_size, target (the source's), copies (whole repetitions)
    and part (words of one more, fractional repetition); columns of ``docs``
    with these names are replaced.  Equal rows draw the same number and share
    the end of a selection.  Reruns agree.
    """
    keep = [c for c in (docs.columns if keep is None else keep)
            if c not in ("size", "source_size", "target", "copies", "part")]
    rows = docs.select(*keep, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.col("source").alias("_source"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_draw"))
    sized = save_table(rows.select("_source", "_draw", "size"), "sized")  # texts are read again, not stored again
    bucket = F.shiftright("_draw", 64 - BUCKET_BITS)
    ranges = save_table(sized.groupBy("_source", bucket.alias("_range")).agg(F.sum("size").alias("words")), "ranges")

    sources = numbered(ranges.groupBy("_source").agg(F.sum("words").alias("size")), [F.col("_source").asc_nulls_last()])
    turn = F.array(*map(F.lit, weights))
    sources = save_table(sources.withColumn("weight", F.get(turn, F.col("number") % len(weights))), "sources")
    target = F.least(F.col("size") * F.lit(float(max_epochs)), F.col("weight") * F.lit(water_level(sources, max_epochs)))
    whole = F.coalesce(F.floor(F.try_divide(target, F.col("size"))), F.lit(0))
    sources = sources.select("_source", F.col("size").alias("source_size"), target.alias("target"),
                             whole.alias("_whole"), F.round(target - whole * F.col("size")).cast("long").alias("_rest"))

    def where_rest_ends(groups: DataFrame, order: str) -> DataFrame:
        """The group in which the running sum of words passes the rest; ``_before`` is the sum ahead of it."""
        running = F.sum("words").over(Window.partitionBy("_source").orderBy(order))
        return (groups.withColumn("_before", F.col("_before") + running - F.col("words"))
                .where("_before <= _rest AND _rest < _before + words"))

    def same_source(a: DataFrame, b: DataFrame, more: Column | None = None, how: str = "inner") -> DataFrame:
        b = b.withColumnRenamed("_source", "_other")
        on = F.col("_source").eqNullSafe(F.col("_other"))
        return a.join(b, on if more is None else on & more, how).drop("_other")

    last_range = where_rest_ends(same_source(ranges, sources.select("_source", "_rest")).withColumn("_before", F.lit(0)),
                                 "_range").select("_source", F.col("_range").alias("_last"), "_rest", "_before")
    draws = same_source(sized, last_range, bucket == F.col("_last")).groupBy(
        "_source", "_draw", "_rest", "_before").agg(F.sum("size").alias("words"), F.count("*").alias("_rows"))
    ends = where_rest_ends(draws, "_draw").select(
        "_source", F.col("_draw").alias("_end"), F.expr("(_rest - _before) div _rows").alias("_part"))
    plan = save_table(same_source(sources, ends, how="left"), "mix-plan")

    more = F.col("_end").isNull() | (F.col("_draw") < F.col("_end"))
    return same_source(rows, plan).select(
        *keep, "size", "source_size", "target", (F.col("_whole") + more.cast("int")).cast("int").alias("copies"),
        F.when(F.col("_draw") == F.col("_end"), F.col("_part")).otherwise(0).alias("part"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of ``docs``.

    A fractional repetition is the document's first words, white space kept.
    """
    taken = mix(docs.withColumn("_whole_row", F.struct("*")), keep=["_whole_row"], **settings)
    words = F.explode(F.concat(F.array_repeat("size", F.col("copies")),
                               F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<bigint>"))))
    rows = taken.select("_whole_row", F.col("size").alias("_size"), words.alias("_words")).select(
        "_whole_row.*", "_size", "_words")
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1,
                                 F.col("_words").cast("int")), "")
    return rows.withColumn("text", F.when(F.col("_words") < F.col("_size"), first).otherwise(F.col("text"))
                           ).select(*docs.columns)

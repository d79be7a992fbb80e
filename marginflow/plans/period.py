"""Period (day-of-month range) reports in one pass over the order lines.

P&L lines are first summed per (product, name, category, brand, day): at most
one row per product variant and day, whatever the order volume.  That small
table is materialized; the period rule and every period report then read it
instead of the lines.  It keeps the line-level column names (``quantity``,
``gross``, ``net``, ``cost``, ``seq`` as the group's first line, ``is_gift``
false), so the product, brand, kit and purchase-guide reports apply to it as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.operators.materialize import materialize
from marginflow.plans.pnl import PNL_COLUMNS, _pnl_finish, is_pl

DAY_KEYS = ("sku", "sku_name", "category", "brand", "day")


def daily_groups(enriched: DataFrame) -> DataFrame:
    """P&L lines summed per product variant and day of month."""
    return materialize(
        enriched.where(is_pl())
        .groupBy(*DAY_KEYS)
        .agg(F.sum("quantity").alias("quantity"), F.sum("gross").alias("gross"),
             F.sum("net").alias("net"), F.sum("cost").alias("cost"), F.min("seq").alias("seq"))
        .withColumn("is_gift", F.lit(False))
    )


def day_window(groups: DataFrame, lo: int, hi: int) -> DataFrame:
    """The period slider's rule on day groups: with fewer than two P&L days,
    or when lo and hi are the first and last of them, nothing is filtered;
    otherwise only days lo..hi are kept."""
    days = groups.agg(F.struct(
        F.count_distinct("day").alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi")
    ).alias("d")).scalar()
    keep_all = (days["n"] < 2) | ((F.lit(lo) == days["lo"]) & (F.lit(hi) == days["hi"]))
    return groups.where(keep_all | F.col("day").between(lo, hi))


def day_set_groups(enriched: DataFrame) -> DataFrame:
    """All lines (gifts included) summed by the set of days on which their order has
    lines, and by day; ``orders`` counts the orders with that set.

    The set is a bit mask.  Nearly all orders have one day, so the saved table
    stays small however many orders there are, and still tells how many
    different orders any range of days holds.
    """
    pl = is_pl()
    giveaway = pl & (F.col("net") == 0) & (F.col("cost") > 0)
    by_day = enriched.groupBy("order_id", "day").agg(
        F.sum(F.when(pl, F.col("gross"))).alias("gross"), F.sum(F.when(pl, F.col("net"))).alias("net"),
        F.sum(F.when(pl, F.col("cost"))).alias("cost"), F.sum(F.when(giveaway, F.col("cost"))).alias("giveaway"),
        F.max(pl).alias("has_pl"))
    sums = ("gross", "net", "cost", "giveaway")
    orders = by_day.groupBy("order_id").agg(  # at most 32 days each
        F.bit_or(F.expr("shiftleft(1L, day)")).alias("days"), F.collect_list(F.struct("day", *sums, "has_pl")).alias("each"))
    return materialize(orders.select("days", F.explode("each").alias("x")).select("days", "x.*").groupBy("days", "day").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("has_pl").alias("has_pl"), F.count("*").alias("orders")))


def period_pnl_summary(enriched: DataFrame, lo: int, hi: int) -> DataFrame:
    """P&L of the period's lines in one pass over the lines: the saved groups
    give the P&L days for the slider rule and, once filtered, the sums, the
    distinct orders and the largest kept P&L day."""
    groups = day_set_groups(enriched)
    days = groups.where("has_pl").agg(F.struct(
        F.count_distinct("day").alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi")
    ).alias("d")).scalar()
    keep_all = (days["n"] < 2) | ((F.lit(lo) == days["lo"]) & (F.lit(hi) == days["hi"]))
    kept = groups.where(keep_all | F.col("day").between(lo, hi)).groupBy("days").agg(
        *[F.sum(c).alias(f"_{c}") for c in ("gross", "net", "cost", "giveaway")], F.max("orders").alias("orders"),
        F.max(F.when(F.col("has_pl"), F.col("day"))).alias("_max_day"))
    agg = kept.agg(*[F.sum(c).alias(c) for c in ("_gross", "_net", "_cost", "_giveaway")],
                   F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.max("_max_day").alias("_max_day"))
    return _pnl_finish(agg).select(F.lit(lo).cast("int").alias("lo"), F.lit(hi).cast("int").alias("hi"),
                                   *PNL_COLUMNS)

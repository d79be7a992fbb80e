"""Profit and loss over enriched lines.

Sums run on exact decimals and are cast to double once, so the figures do not
depend on how Spark splits the work.  Profit = net − cost; margin = profit /
net, or 0 when net is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.rules import DEFAULT_RULES, ShopRules

PNL_COLUMNS = ("gross", "discounts", "net", "cost", "giveaway_cost", "profit", "margin", "orders", "n_days")


def is_pl() -> Column:
    """P&L lines are the non-gift lines."""
    return ~F.col("is_gift")


def is_giveaway() -> Column:
    """Campaign giveaways: P&L lines given away free that still carry a cost."""
    return is_pl() & (F.col("net") == 0) & (F.col("cost") > 0)


def margin_of(profit: Column, net: Column) -> Column:
    """profit / net as a double, 0 when net is 0."""
    return F.when(net == 0, F.lit(0.0)).otherwise(profit.cast("double") / net.cast("double"))


def _pnl_aggs() -> list[Column]:
    pl = is_pl()
    return [
        F.sum(F.when(pl, F.col("gross"))).alias("_gross"),
        F.sum(F.when(pl, F.col("net"))).alias("_net"),
        F.sum(F.when(pl, F.col("cost"))).alias("_cost"),
        F.sum(F.when(is_giveaway(), F.col("cost"))).alias("_giveaway"),
        F.count_distinct("order_id").alias("orders"),
        F.max(F.when(pl, F.col("day"))).alias("_max_day"),
    ]


def _pnl_finish(agg: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    zero = F.lit(0)
    gross = F.coalesce(F.col("_gross"), zero)
    net = F.coalesce(F.col("_net"), zero)
    cost = F.coalesce(F.col("_cost"), zero)
    profit = net - cost
    return agg.select(
        *keys,
        gross.cast("double").alias("gross"),
        (gross - net).cast("double").alias("discounts"),
        net.cast("double").alias("net"),
        cost.cast("double").alias("cost"),
        F.coalesce(F.col("_giveaway"), zero).cast("double").alias("giveaway_cost"),
        profit.cast("double").alias("profit"),
        margin_of(profit, net).alias("margin"),
        F.col("orders").cast("bigint").alias("orders"),
        F.coalesce(F.col("_max_day"), F.lit(1)).cast("int").alias("n_days"),
    )


def pnl_summary(enriched: DataFrame) -> DataFrame:
    """One row: gross, discounts, net, cost, giveaway cost, profit, margin,
    orders (gift-only orders included) and n_days (largest P&L day, 1 if none)."""
    return _pnl_finish(enriched.agg(*_pnl_aggs()))


def monthly_pnl(enriched: DataFrame) -> DataFrame:
    """P&L per local calendar month; lines with an unreadable date belong to none."""
    dated = enriched.where(F.col("order_date").isNotNull())
    agg = dated.groupBy(F.trunc("order_date", "month").alias("month")).agg(*_pnl_aggs())
    return _pnl_finish(agg, ("month",))


def day_filter(enriched: DataFrame, lo: int, hi: int) -> DataFrame:
    """The dashboard's period slider over days of month.

    With fewer than two distinct P&L days, or when ``lo``/``hi`` are the
    smallest and largest of them, nothing is filtered (so gift-only lines
    outside that range still count); otherwise all lines, gifts included,
    with lo ≤ day ≤ hi are kept.  The bounds are scalar subqueries.
    """
    days = enriched.where(is_pl()).agg(F.struct(
        F.count_distinct("day").alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi")
    ).alias("d")).scalar()
    n_days, first, last = days["n"], days["lo"], days["hi"]
    keep_all = (n_days < 2) | ((F.lit(lo) == first) & (F.lit(hi) == last))
    return enriched.where(keep_all | F.col("day").between(lo, hi))


def period_pnl_summary(enriched: DataFrame, lo: int, hi: int) -> DataFrame:
    """P&L of the lines kept by ``day_filter``; n_days stays the largest kept day."""
    summary = pnl_summary(day_filter(enriched, lo, hi))
    return summary.select(F.lit(lo).cast("int").alias("lo"), F.lit(hi).cast("int").alias("hi"), *PNL_COLUMNS)


def pnl_statement(summary: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """The P&L statement as six labelled rows with each line's share."""
    items = rules.statement_items
    g, d, n, c = F.col("gross"), F.col("discounts"), F.col("net"), F.col("cost")
    def row(pos, item, value, share):
        return F.struct(F.lit(pos).alias("position"), F.lit(item).alias("item"),
                        value.cast("double").alias("value"), share.cast("double").alias("share"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row(1, items[0], g, none),
        row(2, items[1], d, F.when(g != 0, d / g)),
        row(3, items[2], n, none),
        row(4, items[3], c, F.when(n != 0, c / n)),
        row(5, items[4], F.col("giveaway_cost"), none),
        row(6, items[5], F.col("profit"), F.col("margin")),
    )
    return summary.select(F.inline(rows)).select(
        F.col("position").cast("int"), "item", F.col("value").cast("double"),
        F.col("share").cast("double"))


def pnl_bridge(summary: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Signed steps of the revenue-to-profit bridge chart."""
    s = rules.bridge_steps
    def row(pos, step, value, measure):
        return F.struct(F.lit(pos).alias("position"), F.lit(step).alias("step"),
                        value.cast("double").alias("value"), F.lit(measure).alias("measure"))

    rows = F.array(
        row(1, s[0], F.col("gross"), "absolute"),
        row(2, s[1], -F.col("discounts"), "relative"),
        row(3, s[2], F.col("net"), "total"),
        row(4, s[3], -F.col("cost"), "relative"),
        row(5, s[4], F.col("profit"), "total"),
    )
    return summary.select(F.inline(rows)).select(
        F.col("position").cast("int"), "step", F.col("value").cast("double"), "measure")


def daily_sales(enriched: DataFrame) -> DataFrame:
    """Net, cost and profit of P&L lines by day of month (day 0 = unreadable time)."""
    agg = enriched.where(is_pl()).groupBy("day").agg(
        F.sum("net").alias("_net"), F.sum("cost").alias("_cost"))
    return agg.select(
        F.col("day").cast("int"),
        F.col("_net").cast("double").alias("net"),
        F.col("_cost").cast("double").alias("cost"),
        (F.col("_net") - F.col("_cost")).cast("double").alias("profit"),
    )

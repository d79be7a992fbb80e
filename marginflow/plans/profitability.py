"""Profitability by product, brand and kit, each with a suggested action.

The action compares each group's margin with the report's benchmark: the
plain mean of the margins of its groups with net > 0.  Margins are summed as
decimals, so their order does not matter, and a gap to the mean within the
rounding error of the divisions counts as equal.  The
grouped report is materialized once (it has one row per group), so the
benchmark subquery reads that small result instead of the order lines again;
no report row is brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.operators.materialize import materialize
from marginflow.plans.pnl import is_pl, margin_of
from marginflow.rules import DEFAULT_RULES, ShopRules

_MARGIN_SUM = "decimal(38,18)"
_ROUNDING = 2.0**-50  # bounds the relative error of the margins and their mean


def _grouped(pl_lines: DataFrame, keys: list[str], with_gross: bool) -> DataFrame:
    aggs = [F.sum("quantity").alias("_quantity")]
    if with_gross:
        aggs.append(F.sum("gross").alias("_gross"))
    aggs += [F.sum("net").alias("_net"), F.sum("cost").alias("_cost")]
    g = materialize(pl_lines.groupBy(*keys).agg(*aggs))
    profit = F.col("_net") - F.col("_cost")
    return g.withColumn("_profit", profit).withColumn("_margin", margin_of(profit, F.col("_net")))


def _with_action(report: DataFrame, good_label: str, rules: ShopRules) -> DataFrame:
    """Label each row: review when profit ≤ 0, ``good_label`` when its margin
    reaches the benchmark, keep otherwise."""
    margin = F.col("_margin")
    positive = report.where(F.col("_net") > 0)
    bench = positive.agg(F.struct(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.sum(margin.cast(_MARGIN_SUM)).cast("double").alias("s"),
        F.sum(F.abs(margin).cast(_MARGIN_SUM)).cast("double").alias("size")).alias("b")).scalar()
    n, total = bench["n"], bench["s"]
    slack = (F.abs(margin) * n + bench["size"]) * _ROUNDING
    reaches = (n > 0) & (margin * n >= total - slack)
    action: Column = (
        F.when(F.col("_profit") <= 0, F.lit(rules.action_review))
        .when(reaches, F.lit(good_label))
        .otherwise(F.lit(rules.action_keep))
    )
    return report.withColumn("action", action)


def _stock(report: DataFrame, stock: DataFrame, key: str) -> DataFrame:
    """Attach availability rounded half-to-even, 0 when the key is unknown.

    ``stock`` has one row per key, so the left join keeps the row count.
    """
    dim = stock.select(F.col(key).alias("_stock_key"), F.col("available").alias("_available"))
    joined = report.join(dim, report[key] == dim["_stock_key"], "left")
    return joined.withColumn(
        "stock", F.coalesce(F.bround(F.col("_available"), 0), F.lit(0)).cast("bigint"))


def product_profitability(enriched: DataFrame, skus: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Per (sku, name, category, brand): units, gross, net, cost, profit,
    margin, stock and action.  Groups with net ≤ 0 are kept."""
    report = _grouped(enriched.where(is_pl()), ["sku", "sku_name", "category", "brand"], True)
    report = _with_action(_stock(report, skus, "sku"), rules.action_replicate, rules)
    return report.select(
        "sku", "sku_name", "category", "brand",
        F.col("_quantity").cast("double").alias("quantity"),
        F.col("_gross").cast("double").alias("gross"),
        F.col("_net").cast("double").alias("net"),
        F.col("_cost").cast("double").alias("cost"),
        F.col("_profit").cast("double").alias("profit"),
        F.col("_margin").alias("margin"),
        "stock", "action",
    )


def brand_profitability(enriched: DataFrame, brands: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Per brand ('' is a brand): units, net, cost, profit, margin, brand-level
    stock and action; only brands with net > 0."""
    report = _grouped(enriched.where(is_pl()), ["brand"], False)
    report = _with_action(_stock(report, brands, "brand"), rules.action_expand, rules)
    return report.where(F.col("_net") > 0).select(
        "brand",
        F.col("_quantity").cast("double").alias("quantity"),
        F.col("_net").cast("double").alias("net"),
        F.col("_cost").cast("double").alias("cost"),
        F.col("_profit").cast("double").alias("profit"),
        F.col("_margin").alias("margin"),
        "stock", "action",
    )


def kit_profitability(enriched: DataFrame, skus: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Per kit or wholesale (sku, name): units, net, cost, profit, margin,
    stock and action; only groups with net > 0."""
    kits = enriched.where(is_pl() & F.col("category").isin(*rules.kit_categories))
    report = _grouped(kits, ["sku", "sku_name"], False)
    report = _with_action(_stock(report, skus, "sku"), rules.action_replicate, rules)
    return report.where(F.col("_net") > 0).select(
        "sku", "sku_name",
        F.col("_quantity").cast("double").alias("quantity"),
        F.col("_net").cast("double").alias("net"),
        F.col("_cost").cast("double").alias("cost"),
        F.col("_profit").cast("double").alias("profit"),
        F.col("_margin").alias("margin"),
        "stock", "action",
    )

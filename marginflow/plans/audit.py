"""Cost-coverage audits over enriched lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.plans.pnl import is_giveaway, is_pl
from marginflow.rules import DEFAULT_RULES, ShopRules


def cost_source_mix(enriched: DataFrame) -> DataFrame:
    """Lines, units, cost and net supplied by each cost-cascade step (gift
    lines included)."""
    return enriched.groupBy("cost_source").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("double").alias("quantity"),
        F.sum("cost").cast("double").alias("cost"),
        F.sum("net").cast("double").alias("net"),
    )


def uncosted_products(enriched: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Products whose P&L lines found no cost anywhere in the cascade, with
    their volume, so the cost tables can be fixed."""
    return (
        enriched.where(is_pl() & (F.col("cost_source") == rules.source_none))
        .groupBy("sku")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.sum("quantity").cast("double").alias("quantity"),
            F.sum("net").cast("double").alias("net"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
        )
    )


def campaign_giveaways(enriched: DataFrame) -> DataFrame:
    """P&L lines given away free that still carry a cost."""
    return enriched.where(is_giveaway()).select(
        "seq", "order_id", "sku", F.col("quantity").cast("double").alias("quantity"),
        F.col("cost").cast("double").alias("cost"))

"""Marketing and ranking views: channels and the dashboard's top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.operators.materialize import materialize
from marginflow.plans.orders import ranked
from marginflow.plans.pnl import is_pl


def channel_performance(enriched: DataFrame) -> DataFrame:
    """Per channel of P&L lines: net, distinct orders, cost, profit, margin
    (null when net is 0), net per order and share of all P&L net (null when
    that total is 0).  An order whose lines carry different channels counts in
    each of them."""
    g = materialize(enriched.where(is_pl()).groupBy("channel").agg(
        F.sum("net").alias("_net"), F.count_distinct("order_id").alias("orders"),
        F.sum("cost").alias("_cost")))
    total = g.agg(F.sum("_net").alias("t")).scalar()
    net = F.col("_net").cast("double")
    profit = F.col("_net") - F.col("_cost")
    return g.select(
        "channel", net.alias("net"), F.col("orders").cast("bigint").alias("orders"),
        F.col("_cost").cast("double").alias("cost"),
        profit.cast("double").alias("profit"),
        F.when(F.col("_net") != 0, profit.cast("double") / net).alias("margin"),
        (net / F.col("orders")).alias("ticket"),
        F.when(total != 0, net / total.cast("double")).alias("share"),
    )


MEASURES = ("net", "profit", "margin", "quantity")


def top_products(products: DataFrame, by: str = "net", categories: tuple[str, ...] | None = None,
                 actions: tuple[str, ...] | None = None, k: int = 60) -> DataFrame:
    """Products filtered by category and action, top ``k`` by a measure."""
    if by not in MEASURES:
        raise ValueError(f"unknown measure {by!r}; choose one of {MEASURES}")
    chosen = products
    if categories is not None:
        chosen = chosen.where(F.col("category").isin(*categories))
    if actions is not None:
        chosen = chosen.where(F.col("action").isin(*actions))
    order = [F.col(by).desc(), F.col("sku").asc(), F.col("sku_name").asc(), F.col("category").asc(),
             F.col("brand").asc()]
    return ranked(chosen, order, k).select(
        "rank", "sku", "sku_name", "category", "brand", "quantity", "net", "profit", "margin",
        "action", "stock")


def top_brands(brands: DataFrame, k: int = 15) -> DataFrame:
    """The brands with the highest net revenue."""
    return ranked(brands, [F.col("net").desc(), F.col("brand").asc()], k).select(
        "rank", "brand", "net", "profit", "margin", "action")


def top_kits(kits: DataFrame, k: int = 20) -> DataFrame:
    """The kits with the highest net revenue."""
    return ranked(kits, [F.col("net").desc(), F.col("sku").asc(), F.col("sku_name").asc()], k).select(
        "rank", "sku", "sku_name", "net", "margin", "action")

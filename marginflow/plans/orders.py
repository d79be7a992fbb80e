"""Order-level views: one summary row per order, and the payment, coupon and
state breakdowns built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.plans.pnl import margin_of

# Order attributes taken from the order's first line (lowest seq) where not null.
FIRST_SEEN = ("order_date", "state", "status", "payment_value", "payment_method", "installments",
              "channel", "medium", "coupon_group")


def order_summary(enriched: DataFrame) -> DataFrame:
    """Per order, over all its enriched lines (gifts included): first-seen
    attributes, summed shipping (repeated per line, so multiplied), items,
    gross, net and cost, profit, margin and the most frequent category
    (ties to the smallest label)."""
    firsts = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in FIRST_SEEN]
    agg = enriched.groupBy("order_id").agg(
        *firsts,
        F.sum("shipping_value").alias("_shipping"),
        F.sum("quantity").alias("_items"),
        F.sum("gross").alias("_gross"),
        F.sum("net").alias("_net"),
        F.sum("cost").alias("_cost"),
        F.mode("category", deterministic=True).alias("main_category"),
    )
    profit = F.col("_net") - F.col("_cost")
    return agg.select(
        "order_id", "order_date", "state", "status",
        F.col("payment_value").cast("double").alias("payment_value"),
        "payment_method", F.col("installments").cast("int").alias("installments"),
        "channel", "medium", "coupon_group",
        F.col("_shipping").cast("double").alias("shipping_value"),
        F.col("_items").cast("double").alias("items"),
        F.col("_gross").cast("double").alias("gross"),
        F.col("_net").cast("double").alias("net"),
        F.col("_cost").cast("double").alias("cost"),
        profit.cast("double").alias("profit"),
        margin_of(profit, F.col("_net")).alias("margin"),
        "main_category",
    )


def _order_net_by(orders: DataFrame, key: str) -> DataFrame:
    # Order nets carry at most six decimals, so they are summed as exact decimals.
    return orders.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum(F.col("net").cast("decimal(38,6)")).cast("double").alias("net"),
    )


def payment_mix(orders: DataFrame) -> DataFrame:
    """Orders and net revenue by payment method ('' is a method)."""
    return _order_net_by(orders, "payment_method").select("payment_method", "orders", "net")


def ranked(df: DataFrame, order_cols: list, k: int) -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1."""
    top = df.orderBy(*order_cols).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order_cols)).cast("int").alias("rank"), "*")


def top_coupons(orders: DataFrame, k: int = 15) -> DataFrame:
    """The coupon families with the highest order net revenue."""
    g = _order_net_by(orders.where(F.col("coupon_group") != ""), "coupon_group")
    return ranked(g, [F.col("net").desc(), F.col("coupon_group").asc()], k).select(
        "rank", "coupon_group", "orders", "net")


def top_states(orders: DataFrame, k: int = 10) -> DataFrame:
    """The delivery states with the highest order net revenue ('' is a state)."""
    g = _order_net_by(orders, "state")
    return ranked(g, [F.col("net").desc(), F.col("state").asc()], k).select("rank", "state", "orders", "net")

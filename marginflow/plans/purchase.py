"""The 30-day purchase guide: sales rate, projected demand, suggested purchase,
days of cover and a priority per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.operators.materialize import materialize
from marginflow.plans.pnl import is_pl
from marginflow.rules import DEFAULT_RULES, ShopRules


_COUNTED = "decimal(24,6)"  # units, for exact comparisons


def round_half_even_ratio(num: Column, den: Column, times: Column | int = 1) -> Column:
    """num × times / den rounded half to even, exactly, for decimal num and den > 0 and a whole number of times.

    A double division gives a first guess; one correction step with exact
    decimal arithmetic fixes it, so ties (x.5) are recognised exactly.
    """
    num = num * times
    q0 = F.floor(num.cast("double") / den.cast("double")).cast("decimal(38,0)")
    r0 = num - q0 * den
    q1 = q0 - F.when(r0 < 0, 1).otherwise(0) + F.when(r0 >= den, 1).otherwise(0)
    r1 = num - q1 * den
    up = F.when(r1 * 2 > den, 1).when((r1 * 2 == den) & (F.pmod(q1, F.lit(2)) != 0), 1).otherwise(0)
    return (q1 + up).cast("bigint")


def purchase_guide(enriched: DataFrame, skus: DataFrame, n_days: Column | int | None = None,
                   rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Per sold product: name (first seen), quantity, net, cost, profit, daily
    rate over ``n_days`` (default: the P&L's n_days, the largest day of the
    given P&L lines), 30-day projection,
    available stock, suggested purchase, days of cover and priority.

    Products without sales never appear.
    """
    grouped = materialize(
        enriched.where(is_pl())
        .groupBy("sku")
        .agg(F.min_by("sku_name", "seq").alias("name"),
             F.sum("quantity").alias("_q"), F.sum("net").alias("_net"), F.sum("cost").alias("_cost"),
             F.max("day").alias("_max_day"))
    )
    if n_days is None:
        # The largest P&L day, read from the per-product maxima.
        n_days = grouped.agg(F.coalesce(F.max("_max_day"), F.lit(1)).alias("n")).scalar()
    n = F.greatest(F.lit(n_days) if isinstance(n_days, int) else n_days, F.lit(1))
    guide = grouped.where(F.col("_q") > 0)
    dim = skus.select(F.col("sku").alias("_stock_sku"), F.col("available").alias("_available"))
    guide = guide.join(dim, guide["sku"] == dim["_stock_sku"], "left")
    available = F.coalesce(F.col("_available"), F.lit(0))
    profit = F.col("_net") - F.col("_cost")
    rate = F.col("_q").cast("double") / n
    projection = rate * F.lit(rules.horizon_days)
    cover = F.when(F.col("_q") == 0, F.lit(rules.no_sales_cover).cast("bigint")).otherwise(
        round_half_even_ratio(*[x.try_cast(_COUNTED) for x in (available, F.col("_q"))], n))
    out = guide.select(
        "sku", "name",
        F.col("_q").cast("double").alias("quantity"),
        F.col("_net").cast("double").alias("net"),
        F.col("_cost").cast("double").alias("cost"),
        profit.alias("_profit"),
        rate.alias("rate"),
        projection.alias("projection"),
        available.cast("double").alias("available"),
        cover.alias("cover"),
    )
    out = out.withColumn("suggestion", F.greatest(F.col("projection") - F.col("available"), F.lit(0.0)))
    c, p = F.col("cover"), F.col("_profit")
    priority = (
        F.when((p > rules.urgent_profit) & (c < rules.short_cover_days), F.lit(rules.priority_urgent))
        .when((c < rules.short_cover_days) | ((p > rules.high_profit) & (c < rules.medium_cover_days)),
              F.lit(rules.priority_high))
        .when(c < rules.medium_cover_days, F.lit(rules.priority_medium))
        .otherwise(F.lit(rules.priority_ok))
    )
    return out.select(
        "sku", "name", "quantity", "net", "cost", p.cast("double").alias("profit"), "rate",
        "projection", "available", "suggestion", "cover", priority.alias("priority"))


def stockout_alerts(guide: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Number of products at urgent and at high stock-out risk."""
    return guide.agg(
        F.count_if(F.col("priority") == rules.priority_urgent).cast("bigint").alias("urgent"),
        F.count_if(F.col("priority") == rules.priority_high).cast("bigint").alias("high"),
    )


def purchase_list(guide: DataFrame, priorities: tuple[str, ...] | None = None,
                  rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Products to buy for the chosen priorities (default urgent and high),
    numbered by priority, then suggestion descending, then code.

    The list has at most one row per catalog product, so numbering it in one
    ordered window is bounded by the catalog size.
    """
    if priorities is None:
        priorities = (rules.priority_urgent, rules.priority_high)
    order = [F.col("priority").asc(), F.col("suggestion").desc(), F.col("sku").asc()]
    chosen = guide.where(F.col("priority").isin(*priorities))
    return chosen.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "sku", "name", "quantity", "rate", "projection", "available", "suggestion", "priority",
    )

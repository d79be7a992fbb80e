"""Views across months: what changed after a month's close, why profit moved, how good
past purchase projections were, and what customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.amounts import parse_amount_sql
from marginflow.functions.labels import is_cancelled_sql, is_gift_sql
from marginflow.functions.text import sql_str, strip_ws_sql
from marginflow.functions.timeparse import add_created_parts
from marginflow.operators.materialize import materialize
from marginflow.plans.pnl import is_pl
from marginflow.rules import DEFAULT_RULES, ShopRules


def post_close_adjustments(export: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Orders whose revenue differs from what it was when their month was closed.

    An order's month is that of its first landed row with a readable time; it
    closes at the next month's local midnight.  Both revenues sum the current
    version of each line, without cancelled lines and gifts; ``reason`` is
    'late' (nothing had landed by then), 'cancelled' or 'changed'.  All rows of
    an order meet in one shuffle.
    """
    counts = f"NOT {is_cancelled_sql('status', rules)} AND NOT {is_gift_sql('sku', rules)}"
    timed = add_created_parts(
        export.select("seq", "order_id", "sku_raw", "created_raw", "status", "line_total", "ingested_at"),
        "created_raw", rules.local_zone)
    rows = timed.selectExpr(
        "seq", "order_id", "sku_raw", "ingested_at", "trunc(order_date, 'month') AS own_month",
        f"{is_cancelled_sql('status', rules)} AS cancelled", f"coalesce({strip_ws_sql('sku_raw')}, '') AS sku", "status",
        f"{parse_amount_sql('line_total')} AS line_total")
    rows = rows.selectExpr("*", f"CASE WHEN {counts} THEN line_total ELSE line_total * 0 END AS net")
    dated = F.when(F.col("own_month").isNotNull(), F.col("seq"))
    closes = F.expr(f"to_utc_timestamp(add_months(month, 1), {sql_str(rules.local_zone)})")
    known = (rows.withColumn("month", F.min_by("own_month", dated).over(Window.partitionBy("order_id")))
             .where("month IS NOT NULL").withColumn("in_time", F.coalesce(F.col("ingested_at") < closes, F.lit(False))))
    before = F.when(F.col("in_time"), F.col("seq"))
    lines = known.groupBy("order_id", "month", "sku_raw").agg(
        F.max_by("net", "seq").alias("net"), F.max_by("cancelled", "seq").alias("cancelled"),
        F.max_by("net", before).alias("closed"), F.max("in_time").alias("in_time"))
    orders = lines.groupBy("order_id", "month").agg(
        F.coalesce(F.sum("closed"), F.lit(0)).alias("closed"), F.sum("net").alias("net"),
        F.max("in_time").alias("in_time"), F.min("cancelled").alias("cancelled"))
    return orders.where("closed != net").selectExpr(
        "order_id", "month", "CAST(closed AS double) AS closed_net", "CAST(net AS double) AS current_net",
        "CAST(net - closed AS double) AS adjustment",
        "CASE WHEN NOT in_time THEN 'late' WHEN cancelled THEN 'cancelled' ELSE 'changed' END AS reason")


def _dated(enriched: DataFrame) -> DataFrame:
    return enriched.where(is_pl() & F.col("order_date").isNotNull())


def profit_change_drivers(enriched: DataFrame) -> DataFrame:
    """Each product's profit change from one month to the next, split into volume, price and cost.

    Monthly sums are saved once; a month's row then meets those of the month
    before by moving the latter one month on, without a join.
    """
    sums = materialize(_dated(enriched).groupBy(F.trunc("order_date", "month").alias("month"), "sku").agg(
        F.sum("quantity").alias("q"), F.sum("net").alias("n"), F.sum("cost").alias("c")))
    span = sums.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last")).alias("s")).scalar()
    now = sums.selectExpr("month", "sku", "q", "n", "c", "q * 0 AS q0", "n * 0 AS n0", "c * 0 AS c0")
    then = sums.selectExpr("add_months(month, 1) AS month", "sku", "q * 0 AS q", "n * 0 AS n", "c * 0 AS c",
                           "q AS q0", "n AS n0", "c AS c0")
    both = (now.unionByName(then).where((F.col("month") > span["first"]) & (F.col("month") <= span["last"]))
            .groupBy("month", "sku").agg(*[F.sum(x).cast("double").alias(x) for x in ("q", "n", "c", "q0", "n0", "c0")],
                                         F.sum(F.col("n") - F.col("c")).cast("double").alias("profit"),
                                         F.sum(F.col("n0") - F.col("c0")).cast("double").alias("previous_profit")))

    def effect(value: str, otherwise: str) -> str:
        return f"round(CASE WHEN q > 0 AND q0 > 0 THEN {value} ELSE {otherwise} END, 6)"

    return both.selectExpr(
        "month", "sku", "profit", "previous_profit",
        f"{effect('(q - q0) * previous_profit / q0', 'profit - previous_profit')} AS volume_effect",
        f"{effect('n - q * n0 / q0', '0D')} AS price_effect", f"{effect('q * c0 / q0 - c', '0D')} AS cost_effect")


def purchase_guide_backtest(enriched: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """The purchase guide's projection for each past month against the units sold after it.

    Sales are summed by product and date once.  A date counts for its own month
    and for the one or two months whose following days include it.
    """
    days = materialize(_dated(enriched).groupBy("sku", "order_date").agg(F.sum("quantity").alias("q")))
    latest = days.agg(F.max("order_date")).scalar()
    months = (days.groupBy(F.trunc("order_date", "month").alias("month"))
              .agg(F.dayofmonth(F.max("order_date")).alias("n_days"))
              .where(F.date_add(F.last_day("month"), rules.horizon_days) <= latest))
    spread = (days.withColumn("back", F.explode(F.array(*map(F.lit, range(3)))))
              .withColumn("month", F.expr("add_months(trunc(order_date, 'month'), -back)"))
              .withColumn("after", F.datediff("order_date", F.last_day("month"))))
    sums = spread.where((F.col("back") == 0) | F.col("after").between(1, rules.horizon_days)).groupBy("month", "sku").agg(
        F.sum(F.when(F.col("back") == 0, F.col("q")).otherwise(0)).cast("double").alias("quantity"),
        F.sum(F.when(F.col("back") > 0, F.col("q")).otherwise(0)).cast("double").alias("actual"))
    projection = F.col("quantity") / F.col("n_days") * rules.horizon_days
    return (sums.where("quantity > 0 OR actual > 0").join(months, "month")
            .select("month", "sku", "quantity", projection.alias("projection"), "actual",
                    (projection - F.col("actual")).alias("error")))


def kit_candidates(enriched: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Pairs of single products that share orders, with how much more often than
    by chance, and the profit of both in these orders.

    Lines are summed by order and product first; an order's products are then
    paired within the order, so a product that is in very many orders adds
    rows, not pairs.
    """
    single = is_pl() & (F.col("sku") != "") & ~F.col("category").isin(*rules.kit_categories)
    bought = materialize(enriched.where(single).groupBy("order_id", "sku").agg(
        F.sum(F.col("net") - F.col("cost")).alias("profit")))
    total = bought.agg(F.count_distinct("order_id")).scalar()
    orders = bought.groupBy("sku").agg(F.count("*").alias("orders"))
    a, b = (bought.select("order_id", F.col("sku").alias(f"sku_{x}"), F.col("profit").alias(f"profit_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(
        F.count("*").alias("orders_together"), F.sum(F.col("profit_a") + F.col("profit_b")).alias("profit"))
    for x in "ab":
        pairs = pairs.join(orders.select(F.col("sku").alias(f"sku_{x}"), F.col("orders").alias(f"orders_{x}")), f"sku_{x}")
    lift = F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"),
                        F.col("profit").cast("double").alias("profit"))

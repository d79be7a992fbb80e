"""Every dashboard report in one run, each written once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.operators.cost_tables import CostTables
from marginflow.plans import audit, marketing, orders, pnl, profitability, purchase


def write_dashboard(enriched: DataFrame, costs: CostTables, target: str, lo: int | None = None,
                    hi: int | None = None) -> DataFrame:
    """Write every report under ``target`` and return one row for each: report,
    path, rows, and the sums of its ``net`` and ``cost`` columns (null where it
    has none).

    ``enriched`` should be a saved table, as several reports read it.  With
    ``lo`` or ``hi`` the period reports use the days of month from ``lo`` (or
    the 1st) to ``hi`` (or the last).  Reports built on others read those back.
    """
    whole = lo is None and hi is None
    selected = enriched if whole else pnl.day_filter(enriched, 1 if lo is None else lo, 31 if hi is None else hi)
    index = []

    def save(name: str, report: DataFrame) -> DataFrame:
        path = f"{target}/{name}"
        report.write.mode("overwrite").parquet(path)
        saved = report.sparkSession.read.schema(report.schema).parquet(path)
        sums = [F.sum(c).cast("double") if c in saved.columns else F.lit(None).cast("double") for c in ("net", "cost")]
        index.append(saved.agg(F.count("*").alias("rows"), sums[0].alias("net"), sums[1].alias("cost")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows", "net", "cost"))
        return saved

    summary = save("pnl_summary", pnl.pnl_summary(selected))
    save("pnl_statement", pnl.pnl_statement(summary))
    save("pnl_bridge", pnl.pnl_bridge(summary))
    save("daily_sales", pnl.daily_sales(selected))
    by_order = save("order_summary", orders.order_summary(enriched))
    save("payment_mix", orders.payment_mix(by_order))
    save("top_coupons", orders.top_coupons(by_order))
    save("top_states", orders.top_states(by_order))
    save("top_products", marketing.top_products(
        save("product_profitability", profitability.product_profitability(selected, costs.skus))))
    save("top_brands", marketing.top_brands(
        save("brand_profitability", profitability.brand_profitability(selected, costs.brands))))
    save("top_kits", marketing.top_kits(
        save("kit_profitability", profitability.kit_profitability(selected, costs.skus))))
    guide = save("purchase_guide", purchase.purchase_guide(selected, costs.skus))
    save("stockout_alerts", purchase.stockout_alerts(guide))
    save("purchase_list", purchase.purchase_list(guide))
    save("channel_performance", marketing.channel_performance(selected))
    save("cost_source_mix", audit.cost_source_mix(enriched))
    return reduce(DataFrame.unionByName, index)

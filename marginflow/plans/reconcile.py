"""Checks between sources: orders in export and documents, and costs before and after an upload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.amounts import AMOUNT, parse_amount_sql, product_sql
from marginflow.functions.labels import is_cancelled_sql
from marginflow.functions.text import strip_ws_sql
from marginflow.operators.upsert import upsert_order_lines
from marginflow.plans.pnl import is_pl
from marginflow.rules import DEFAULT_RULES, ShopRules
from marginflow.sources.documents import flatten_documents, order_totals


def reconcile_orders(export: DataFrame, docs: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Each order's status and net value on both sides, and whether they disagree.

    The export side counts the current version of each line; the document
    side the newest good document.  A side without the order has nulls, and
    orders on one side only are no conflicts.
    """
    def status(x):
        return f"coalesce({strip_ws_sql(x)}, '')"

    exported = (upsert_order_lines(export.select("seq", "order_id", "sku_raw", "status", "line_total"))
                .selectExpr("order_id", "seq", f"{status('status')} AS status",
                            f"{parse_amount_sql('line_total')} AS line_total")
                .groupBy("order_id").agg(F.max_by("status", "seq").alias("export_status"),
                                         F.sum("line_total").alias("export_sum")))
    newest = order_totals(docs).groupBy("order_id").agg(
        F.max("seq").alias("doc_seq"), F.max_by(F.expr(status("status")), "seq").alias("document_status"))
    sums = flatten_documents(docs).groupBy("order_id", F.col("seq").alias("doc_seq")).agg(
        F.sum("line_total").alias("document_sum"))
    documents = newest.join(sums, ["order_id", "doc_seq"], "left").withColumn(
        "document_sum", F.coalesce("document_sum", F.lit(0).cast(AMOUNT)))
    both = "export_status IS NOT NULL AND document_status IS NOT NULL"
    return exported.join(documents, "order_id", "full").selectExpr(
        "order_id", "export_status", "document_status",
        "CAST(export_sum AS double) AS export_net", "CAST(document_sum AS double) AS document_net",
        f"{both} AND {is_cancelled_sql('export_status', rules)} != {is_cancelled_sql('document_status', rules)}"
        " AS cancel_conflict",
        f"{both} AND export_sum != document_sum AS value_conflict")


def cost_update_impact(enriched: DataFrame, new_stock: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Each product's cost and profit now and after ``new_stock`` (sku, unit_cost) replaces the stock costs.

    Stock costs are the cascade's last step, so only lines that found theirs
    there, or none, can change.  Lines are summed by product before the new
    costs are joined.
    """
    open_line = F.col("cost_source").isin(rules.source_stock, rules.source_none)
    zero = F.lit(0).cast(AMOUNT)
    sums = enriched.where(is_pl()).groupBy("sku").agg(
        F.sum("quantity").alias("quantity"), F.sum("net").alias("net"), F.sum("cost").alias("cost"),
        F.sum(F.when(open_line, 0).otherwise(F.col("cost"))).alias("fixed_cost"),
        F.sum(F.when(open_line, F.col("quantity")).otherwise(zero)).alias("open_quantity"),
        F.count_if(open_line).alias("open_lines"))
    new = new_stock.select(F.col("sku").alias("new_sku"), F.col("unit_cost").alias("new_cost"))
    after = F.col("fixed_cost") + F.expr(product_sql("coalesce(new_cost, 0)", "open_quantity"))
    return sums.join(new, F.col("sku") == F.col("new_sku"), "left").withColumn("after", after).selectExpr(
        "sku", "CAST(quantity AS double) AS quantity", "CAST(net AS double) AS net",
        "CAST(cost AS double) AS cost_before", "CAST(after AS double) AS cost_after",
        "CAST(net - cost AS double) AS profit_before", "CAST(net - after AS double) AS profit_after",
        "CASE WHEN new_sku IS NULL THEN open_lines ELSE 0L END AS lines_uncosted_after")

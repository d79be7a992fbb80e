"""From landed order lines to the enriched lines every report reads.

``conform_export`` types the raw sales export (texts conformed, amounts
parsed, local order date derived); ``enrich_lines`` drops cancelled lines and
adds the time, label and cost columns.  Document-sourced lines are brought to
the same conformed shape by ``marginflow.sources.documents.conform_document_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.amounts import parse_amount_sql, product_sql
from marginflow.functions.labels import (category_sql, channel_sql, coupon_group_sql, is_cancelled_sql,
                                         is_prime_sql)
from marginflow.functions.text import blank_missing, blank_missing_sql, ident, strip_ws_sql
from marginflow.functions.timeparse import add_created_parts
from marginflow.operators.costing import CostLookups, attach_costs
from marginflow.rules import DEFAULT_RULES, ShopRules

AMOUNT_COLUMNS = ("quantity", "list_price", "selling_price", "line_total", "payment_value",
                  "shipping_value", "order_total", "discount_total")

PLAIN_TEXT_COLUMNS = ("sku_name", "category_path", "discount_names", "coupon",
                      "utm_source", "utm_medium", "utm_campaign", "state", "city")

# Column order of the typed order-line store.
CONFORMED_COLUMNS = (
    "seq", "order_id", "created_raw", "status", "sku", "sku_name", "category_path", "quantity",
    "list_price", "selling_price", "line_total", "payment_value", "shipping_value", "order_total",
    "discount_total", "discount_names", "coupon", "payment_method", "installments", "utm_source",
    "utm_medium", "utm_campaign", "state", "city", "ingested_at", "order_date",
)


def installments_sql(x: str) -> str:
    """Instalment count from text; null when the trimmed text is not an integer."""
    s = strip_ws_sql(x)
    return f"(CASE WHEN {s} RLIKE r'^[+-]?[0-9]+$' THEN try_cast({s} AS int) END)"


def conform_export(raw: DataFrame, rules: ShopRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the raw sales export without dropping, merging or deduplicating rows.

    The order id is copied and the code trimmed, null as ''.  In other text
    columns null, 'nan' and 'None' become ''; status, creation text and payment
    name are also trimmed of any white space; amounts are parsed;
    ``order_date`` is the local date of the creation time.  Columns
    in ``keep`` follow as they are.
    """
    def trimmed(c):
        return strip_ws_sql(blank_missing_sql(ident(c)))

    exprs = {
        "seq": "seq",
        "order_id": "order_id",
        "created_raw": trimmed("created_raw"),
        "status": trimmed("status"),
        "sku": f"coalesce({strip_ws_sql('sku_raw')}, '')",
        "payment_method": trimmed("payment_method"),
        "installments": installments_sql("installments"),
        "ingested_at": "ingested_at",
        "order_date": "_c_order_date",
    }
    for c in PLAIN_TEXT_COLUMNS:
        exprs[c] = blank_missing_sql(ident(c))
    for c in AMOUNT_COLUMNS:
        exprs[c] = parse_amount_sql(ident(c))
    timed = add_created_parts(raw, trimmed("created_raw"), rules.local_zone, prefix="_c_")
    return timed.selectExpr(*[f"{exprs[c]} AS {ident(c)}" for c in CONFORMED_COLUMNS], *keep)


def exclude_cancelled(lines: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Drop lines whose status mentions a cancellation; null and blank stay."""
    return lines.where(f"NOT {is_cancelled_sql('status', rules)}")


def enrich_lines(conformed: DataFrame, lookups: CostLookups, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Non-cancelled lines with time, labels, measures, unit cost and brand.

    Amounts stay exact decimals: ``gross`` = list price × quantity, ``net`` =
    line total, ``cost`` = unit cost × quantity.  P&L lines are those with
    ``is_gift`` false.
    """
    kept = exclude_cancelled(conformed.drop("order_date"), rules)
    timed = add_created_parts(kept, "created_raw", rules.local_zone)
    labelled = timed.selectExpr(
        "seq", "order_id", "sku", "sku_name", "created_ts", "order_date", "day",
        f"{category_sql('category_path', rules)} AS category",
        f"{channel_sql('utm_source', rules)} AS channel",
        f"{channel_sql('utm_medium', rules)} AS medium",
        f"{coupon_group_sql('coupon', rules)} AS coupon_group",
        f"{is_prime_sql('discount_names', rules)} AS is_prime",
        "quantity", "list_price", f"{product_sql('list_price', 'quantity')} AS gross", "line_total AS net",
        "status", "payment_method", "installments", "payment_value", "shipping_value",
        "state", "city",
    )
    costed = attach_costs(labelled, lookups, rules)
    return costed.withColumn("cost", F.expr(product_sql("unit_cost", "quantity")))


# Columns of the published enriched-line table, in order.
ENRICHED_COLUMNS = (
    "seq", "order_id", "sku", "sku_name", "created_ts", "order_date", "day", "category", "channel",
    "medium", "coupon_group", "is_prime", "quantity", "list_price", "gross", "net", "unit_cost",
    "cost", "cost_source", "is_gift", "brand", "status", "payment_method", "installments",
    "payment_value", "shipping_value", "state", "city",
)

_DOUBLE_COLUMNS = ("quantity", "list_price", "gross", "net", "unit_cost", "cost", "payment_value",
                   "shipping_value")


def published_enriched(enriched: DataFrame) -> DataFrame:
    """Enriched lines with amounts as doubles, for readers outside the reports."""
    return enriched.select(*[
        F.col(c).cast("double").alias(c) if c in _DOUBLE_COLUMNS else F.col(c)
        for c in ENRICHED_COLUMNS
    ])


def published_store(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order lines with amounts as doubles, in the store's column order;
    codes that stand for a missing value are ''."""
    return typed.select(*[
        F.col(c).cast("double").alias(c) if c in AMOUNT_COLUMNS else blank_missing(c).alias(c) if c == "sku" else F.col(c)
        for c in (*keep, *CONFORMED_COLUMNS)
    ])


def write_order_store(typed: DataFrame, path: str) -> DataFrame:
    """Write typed order lines as a store partitioned by local order date.

    A rerun replaces the whole store rather than appending to it.  The
    rebalance hint lets adaptive execution gather each date's rows into
    well-sized files and split a date that is too large for one task.  Returns
    the store as read back with its declared schema.
    """
    typed.hint("rebalance", "order_date").write.mode("overwrite").partitionBy("order_date").parquet(path)
    return typed.sparkSession.read.schema(typed.schema).parquet(path)

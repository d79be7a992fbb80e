"""Order listing pages: the ids a listing call returned and the advertised total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.text import strip_ws_sql
from marginflow.sources.documents import good_documents


def scan_listing(pages: DataFrame) -> DataFrame:
    """One row per listed entry: ``seq, position, page, fetched_at, order_id,
    advertised_total``.  Repeated pages and ids repeated across pages all
    appear; empty or null lists give nothing."""
    return pages.selectExpr("seq", "page", "fetched_at", "paging.total AS advertised_total",
                            "posexplode(list) AS (position, entry)").selectExpr(
        "seq", "CAST(position AS int) AS position", "page", "fetched_at",
        "entry.orderId AS order_id", "advertised_total")


def unfetched_listed_orders(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Listed order ids whose document never landed (as a good document), with
    how often they were listed, when first seen and the latest advertised total.

    An anti join on the order id: both sides are shuffled by id, so neither
    needs to fit in memory.
    """
    listed = scan_listing(pages).where(f"order_id IS NOT NULL AND {strip_ws_sql('order_id')} <> ''")
    landed = good_documents(docs, fields="").select("order_id").distinct()
    missing = listed.join(landed, "order_id", "left_anti")
    return missing.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.min("fetched_at").alias("first_fetched"),
        F.max_by("advertised_total", "seq").alias("last_advertised_total"),
    )

"""Time-window selections over order lines and order documents, the store's
freshness, and the lines of the same-day backfill.

Instants (``as_of``, ``start``, ``end``, ``cursor``) are Columns, so callers
can pass literals or scalar subqueries such as "the latest landing time".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.amounts import AMOUNT, parse_amount_sql
from marginflow.functions.timeparse import add_created_parts
from marginflow.rules import DEFAULT_RULES, ShopRules
from marginflow.sources.documents import flatten_documents, good_documents


def local_midnight(as_of: Column, zone: str = DEFAULT_RULES.local_zone) -> Column:
    """The instant of midnight, in ``zone``, of ``as_of``'s local date."""
    local_date = F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone), as_of))
    wall = local_date.cast("timestamp_ntz")
    return F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")


def utc_month_start(as_of: Column) -> Column:
    """00:00 UTC on the first day of ``as_of``'s UTC month."""
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), as_of)
    first = F.date_trunc("MONTH", utc_wall).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), first).cast("timestamp")


def window_bounds(preset: str, as_of: Column, rules: ShopRules = DEFAULT_RULES) -> tuple[Column, Column]:
    """Bounds of a preset window ending at ``as_of``: 'today' starts at local
    midnight, 'month' at the UTC month start."""
    if preset == "today":
        return local_midnight(as_of, rules.local_zone), as_of
    if preset == "month":
        return utc_month_start(as_of), as_of
    raise ValueError(f"unknown window preset {preset!r}; use 'today' or 'month'")


def created_window_lines(lines: DataFrame, start: Column, end: Column,
                         rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Order lines whose creation instant lies in [start, end]; unreadable
    times never match."""
    timed = add_created_parts(lines.select("seq", "order_id", "created_raw"), "created_raw", rules.local_zone)
    return timed.where(F.col("created_ts").between(start, end)).select("seq", "order_id", "created_ts")


def newest_orders(docs: DataFrame, start: Column, end: Column, k: int = 500) -> DataFrame:
    """The ``k`` most recently created orders in [start, end], judged on each
    order's latest good document, newest first, ties by order id."""
    latest = (
        good_documents(docs, fields="creationDate string")
        .groupBy("order_id")
        .agg(F.max("seq").alias("seq"), F.max_by("created_ts", "seq").alias("created_ts"))
        .where(F.col("created_ts").between(start, end))
    )
    order = [F.col("created_ts").desc(), F.col("order_id").asc()]
    top = latest.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "order_id", "created_ts", "seq")


def incremental_lookback(docs: DataFrame, cursor: Column, as_of: Column,
                         rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Document lines a sync cycle must (re)load: documents created from the
    lookback before ``cursor`` up to ``as_of``; every landed version counts."""
    lines = flatten_documents(docs)
    low = cursor - F.expr(f"INTERVAL {int(rules.lookback_minutes)} MINUTES")
    return lines.where(F.col("created_ts").between(low, as_of))


def table_freshness(lines: DataFrame, as_of: Column, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Size and age of the stored order-line table (cancelled lines included);
    live when written less than the freshness limit ago.  The age is the full
    elapsed time, never wrapped at 24 hours."""
    agg = lines.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.max("ingested_at").alias("last_ingested"),
    )
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("last_ingested"))) / F.lit(60_000_000.0)
    return agg.select("rows", "orders", "last_ingested", age.alias("age_min"),
                      (age < F.lit(rules.live_minutes)).alias("is_live"))


BACKFILL_KEYS, BACKFILL_ORDER = ["order_id", "sku"], ["_rank", "src_seq", "_pos"]


def export_versions(export: DataFrame) -> DataFrame:
    """The sales export's lines as a backfilled store keeps them."""
    return export.selectExpr(
        "order_id", "sku_raw AS sku", "'export' AS source", "seq AS src_seq",
        "0 AS _rank", "0 AS _pos", *[f"coalesce({c}, '') AS {c}" for c in ("status", "created_raw", "sku_name")],
        f"{parse_amount_sql('quantity')} AS quantity", f"{parse_amount_sql('line_total')} AS line_total")


def todays_versions(docs: DataFrame, as_of: Column, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Lines of documents created between local midnight and ``as_of``; they
    come after every line of the export."""
    start, end = window_bounds("today", as_of, rules)
    return flatten_documents(docs).where(F.col("created_ts").between(start, end)).selectExpr(
        "order_id", "sku", "'document' AS source", "seq AS src_seq", "1 AS _rank",
        "item_pos AS _pos", "status", "created_raw", "sku_name",
        f"CAST(quantity AS {AMOUNT}) AS quantity", "line_total")


def published_backfill(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "coalesce(order_id, '') AS order_id", "coalesce(sku, '') AS sku", "source", "src_seq", "status",
        "created_raw", "sku_name", "CAST(quantity AS double) AS quantity", "CAST(line_total AS double) AS line_total")


def latest(df: DataFrame, col: str) -> Column:
    """The column's largest value, as a scalar subquery."""
    return df.agg(F.max(col).alias("m")).scalar()


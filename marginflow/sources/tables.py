"""Declared schemas of the raw inputs and a reader for a folder of Parquet tables.

Every table carries ``seq``: the row's landing or file position, unique and
sortable.  Where row order decides a result (first or last wins) ``seq`` is
that order, because Spark itself keeps no row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TEXT_LINE_COLUMNS = (
    "order_id", "created_raw", "status", "sku_raw", "sku_name", "category_path", "quantity",
    "list_price", "selling_price", "line_total", "payment_value", "shipping_value", "order_total",
    "discount_total", "discount_names", "coupon", "payment_method", "installments", "utm_source",
    "utm_medium", "utm_campaign", "state", "city",
)

# The sales export as landed: every field is text.
ORDER_LINES = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in _TEXT_LINE_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType())]
)

# Order documents landed from the shop platform, one JSON text per row.
ORDER_DOCS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

# Order listing pages: ids newest first and the advertised total.
LISTING_PAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("list", T.ArrayType(T.StructType([T.StructField("orderId", T.StringType())]))),
    T.StructField("paging", T.StructType([T.StructField("total", T.LongType())])),
])

# The ERP stock ledger; all text.
STOCK_LEDGER = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType())
       for c in ("sku", "warehouse", "unit_cost", "balance", "reserved", "brand")]
)

# The kit cost file, one raw text line per row.
KIT_COST_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Promotion spreadsheets as a grid of cells.
PROMO_SHEET = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sheet_id", T.StringType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

# Confirmed unit costs declared per product code; seq is the declared priority.
COST_OVERRIDES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sku_key", T.StringType()),
    T.StructField("validity", T.StringType()),
    T.StructField("unit_cost", T.DecimalType(18, 6)),
])

# Uploaded CSV files, one text line per row in file order.
CSV_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "order_lines_csv": CSV_LINES,
    "stock_ledger_csv": CSV_LINES,
    "order_lines": ORDER_LINES,
    "order_docs": ORDER_DOCS,
    "listing_pages": LISTING_PAGES,
    "stock_ledger": STOCK_LEDGER,
    "kit_cost_lines": KIT_COST_LINES,
    "promo_sheet": PROMO_SHEET,
    "cost_overrides": COST_OVERRIDES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))

"""The shop's CSV exports: the sales export and the stock ledger.

Both are ``;``-separated UTF-8 files (a byte-order mark is tolerated) whose
header names are in Portuguese or as the shop platform exports them.  Every
field is read as text; headers are trimmed and mapped to this package's
column names, and the row's position becomes ``seq`` so that "last row wins"
rules keep the file's order.  Blank cells are read as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.sources.tables import ORDER_LINES, STOCK_LEDGER

# Sales-export header names and the column each one feeds.
SALES_HEADERS = {
    "Order": "order_id", "Creation Date": "created_raw", "Status": "status",
    "Reference Code": "sku_raw", "SKU Name": "sku_name", "Category Ids Sku": "category_path",
    "Quantity_SKU": "quantity", "SKU Value": "list_price", "SKU Selling Price": "selling_price",
    "SKU Total Price": "line_total", "Payment Value": "payment_value", "Shipping Value": "shipping_value",
    "Total Value": "order_total", "Discounts Totals": "discount_total", "Discounts Names": "discount_names",
    "Coupon": "coupon", "Payment System Name": "payment_method", "Installments": "installments",
    "UtmSource": "utm_source", "UtmMedium": "utm_medium", "UtmCampaign": "utm_campaign",
    "UF": "state", "City": "city",
}

# Stock-ledger header names and the column each one feeds (brand is optional).
STOCK_HEADERS = {
    "Código": "sku", "Almoxarifado": "warehouse", "Custo unit. líquido": "unit_cost",
    "Saldo": "balance", "Reservado": "reserved", "MARP_NOM": "brand",
}


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = (spark.read.option("header", "true").option("sep", ";").option("quote", '"')
           .option("escape", '"').option("encoding", "UTF-8").option("inferSchema", "false")
           .csv(path))
    # Header padding is trimmed; the dots in names such as "Custo unit. líquido"
    # would read as struct access, so columns are renamed positionally.
    names = [c.replace("\ufeff", "").strip() for c in raw.columns]
    return raw.toDF(*names)


def _with_position(df: DataFrame) -> DataFrame:
    """Rows in file order with ``seq``, a unique increasing number.

    The position (file, block start, row id within the block's task) orders
    rows as they stand in the files; a distributed range sort on it followed
    by ``monotonically_increasing_id`` numbers them without a single-task step.
    """
    pos = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                   F.monotonically_increasing_id())
    return df.withColumn("_pos", pos).orderBy("_pos").withColumn("seq", F.monotonically_increasing_id())


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sales export as raw order lines (all text, ``seq`` in file order)."""
    raw = _with_position(_read_text_csv(spark, path))
    cols = []
    for field in ORDER_LINES.fields:
        if field.name in ("seq", "ingested_at"):
            continue
        header = next((h for h, c in SALES_HEADERS.items() if c == field.name), None)
        src = F.col(f"`{header}`") if header in raw.columns else F.lit(None).cast("string")
        cols.append(F.coalesce(src, F.lit("")).alias(field.name))
    return raw.select("seq", *cols, F.lit(None).cast("timestamp").alias("ingested_at"))


def read_stock_csv(spark: SparkSession, path: str) -> DataFrame:
    """The stock ledger (all text, ``seq`` in file order; blank brand when the
    file has no brand column)."""
    raw = _with_position(_read_text_csv(spark, path))
    cols = []
    for field in STOCK_LEDGER.fields:
        if field.name == "seq":
            continue
        header = next(h for h, c in STOCK_HEADERS.items() if c == field.name)
        src = F.col(f"`{header}`") if header in raw.columns else F.lit(None).cast("string")
        cols.append(F.coalesce(src, F.lit("")).alias(field.name))
    return raw.select("seq", *cols)


def read_kit_file(spark: SparkSession, path: str) -> DataFrame:
    """The kit cost file as ``(seq, line)`` rows in file order, ready for
    ``kit_file_records`` (bad bytes are replaced, not fatal)."""
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = _with_position(raw).select("seq", F.regexp_replace("value", "\r$", "").alias("line"))
    return lines


def read_order_documents(spark: SparkSession, path: str) -> DataFrame:
    """Landed order documents, one JSON text per line, as ``(seq, landed_at,
    doc)``; a document's landing time is its file's modification time."""
    raw = spark.read.text(path)
    return _with_position(raw.withColumn("landed_at", F.col("_metadata.file_modification_time"))).select(
        "seq", "landed_at", F.col("value").alias("doc"))

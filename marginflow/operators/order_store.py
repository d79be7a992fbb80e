"""One lasting table of order lines, fed by uploaded files, the sales export and order documents.

The last line per order and untrimmed code is current: uploads come first, then the
export, then documents; within a source, later rows come later.  Items missing from
a newer version stay, and a cancelled version replaces earlier ones.  The table
keeps every column that any source or file has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marginflow.functions.amounts import AMOUNT, parse_amount_sql
from marginflow.operators.enrich import AMOUNT_COLUMNS, CONFORMED_COLUMNS, conform_export
from marginflow.operators.merged_table import MergedTable
from marginflow.rules import DEFAULT_RULES, ShopRules
from marginflow.sources.documents import conform_document_lines, flatten_documents
from marginflow.sources.uploads import sales_records

SOURCES = ("upload", "export", "document")  # later ones win
# The creation time and status as landed, beside their conformed forms.
AS_LANDED = ("coalesce(created_raw, '') AS landed_created", "coalesce(status, '') AS landed_status")


def order_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, root, ["order_id", "sku_raw"], ["seq"])


def _versions(lines: DataFrame, source: str) -> DataFrame:
    """Lines whose ``seq`` orders them across sources; ``src_seq`` is their own."""
    item = "item_pos" if "item_pos" in lines.columns else "0"
    own = {"seq": f"struct({SOURCES.index(source)} AS source, seq, {item} AS item)", "order_id": "coalesce(order_id, '')"}
    own |= {c: f"CAST({c} AS {AMOUNT})" for c in AMOUNT_COLUMNS}
    return lines.selectExpr(f"'{source}' AS source", "seq AS src_seq", *[
        f"{own.get(c, f'`{c}`')} AS `{c}`" for c in lines.columns if c not in ("item_pos", "order_date")])


def upload_versions(csv_lines: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Records of uploaded sales files with all the files' columns."""
    raw = sales_records(csv_lines, others=True)
    typed = {"sku_raw", "file_id", *CONFORMED_COLUMNS}
    return _versions(conform_export(raw, rules, keep=(
        "coalesce(sku_raw, '') AS sku_raw", *AS_LANDED, "file_id", *[f"`{c}`" for c in raw.columns if c not in typed])),
        "upload")


def export_versions(export: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    return _versions(conform_export(export, rules, keep=("coalesce(sku_raw, '') AS sku_raw", *AS_LANDED)), "export")


def document_versions(docs: DataFrame) -> DataFrame:
    """Lines of good order documents."""
    lines = conform_document_lines(flatten_documents(docs), keep=("sku AS sku_raw", *AS_LANDED, "item_pos", "landed_at"))
    return _versions(lines.drop("ingested_at"), "document")


def together(*versions: DataFrame) -> DataFrame:
    """Lines of several sources for one merge, which moves each line once; columns that a source lacks are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), versions)


def typed_lines(stored: DataFrame) -> DataFrame:
    """Stored lines as line enrichment reads them."""
    landed = [c for c in ("ingested_at", "landed_at") if c in stored.columns]
    return stored.selectExpr(*[f"coalesce({', '.join(landed)}) AS ingested_at" if c == "ingested_at" else c
                               for c in CONFORMED_COLUMNS if c != "order_date"], "CAST(NULL AS date) AS order_date")


def published_orders(stored: DataFrame) -> DataFrame:
    """The stored lines of all sources, with columns that only some of them have."""
    def given(column: str, kind: str) -> str:
        return f"`{column}`" if column in stored.columns else f"CAST(NULL AS {kind})"

    price = given("shipping_list_price", "string")
    return stored.selectExpr(
        "order_id", "sku_raw", "source", "src_seq", "landed_created AS created_raw", "landed_status AS status",
        "CAST(quantity AS double) AS quantity", "CAST(line_total AS double) AS line_total",
        f"{given('origin', 'string')} AS origin",
        f"CASE WHEN {price} IS NOT NULL THEN {parse_amount_sql(price, 'double')} END AS shipping_list_price",
        f"{given('ingested_at', 'timestamp')} AS ingested_at", f"{given('landed_at', 'timestamp')} AS landed_at")

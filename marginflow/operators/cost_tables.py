"""Cost tables built from the stock ledger, the kit file, the promotion sheet
and the declared cost overrides.

All of these grow with the product catalog, not with order volume, which is
why the unit-cost cascade can broadcast them (after checking their size).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.amounts import AMOUNT, parse_amount_sql
from marginflow.functions.text import sql_str, strip_ws_sql
from marginflow.functions.validity import validity_days_sql
from marginflow.rules import DEFAULT_RULES, ShopRules
from marginflow.sources.kit_file import kit_file_records


def billing_rows(ledger: DataFrame, rules: ShopRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stock-ledger rows of the billing warehouse, with parsed amounts and the columns in ``keep``.

    The warehouse must equal the billing name exactly once trimmed (case
    matters); codes are trimmed with their case kept.
    """
    return (
        ledger.where(f"{strip_ws_sql('warehouse')} = {sql_str(rules.billing_warehouse)} AND sku IS NOT NULL")
        .selectExpr(
            *keep,
            "seq",
            f"{strip_ws_sql('sku')} AS sku",
            f"{parse_amount_sql('unit_cost')} AS unit_cost",
            f"{parse_amount_sql('balance')} - {parse_amount_sql('reserved')} AS available",
            f"coalesce({strip_ws_sql('brand')}, '') AS brand",
        )
    )


def sku_dimension(ledger: DataFrame, rules: ShopRules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per billing code (and ``by``): the latest row's unit cost, the
    summed availability (possibly negative) and the first row's brand."""
    return (
        billing_rows(ledger, rules, by)
        .groupBy(*by, "sku")
        .agg(
            F.max_by("unit_cost", "seq").alias("unit_cost"),
            F.sum("available").cast(AMOUNT).alias("available"),
            F.min_by("brand", "seq").alias("brand"),
        )
    )


def brand_stock(ledger: DataFrame, rules: ShopRules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Available stock per brand (and ``by``), each billing row counted under its own brand."""
    return (
        billing_rows(ledger, rules, by)
        .groupBy(*by, "brand")
        .agg(F.sum("available").cast(AMOUNT).alias("available"))
    )


def kit_billing_records(kit_lines: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Kit-file records of the billing warehouse: ``(seq, sku, unit_cost)``."""
    records = kit_file_records(kit_lines, rules)
    return (
        records.where(f"{strip_ws_sql('warehouse')} = {sql_str(rules.billing_warehouse)} AND code IS NOT NULL")
        .selectExpr("seq", f"{strip_ws_sql('code')} AS sku", f"{parse_amount_sql('cost_text')} AS unit_cost")
    )


def kit_costs(kit_lines: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Latest billing-warehouse cost per kit code (even when it is 0)."""
    return (
        kit_billing_records(kit_lines, rules)
        .groupBy("sku")
        .agg(F.max_by("unit_cost", "seq").alias("unit_cost"))
    )


def promo_data_rows(sheet: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Coded data rows of the promotion sheets: rows after each sheet's first
    header row, minus repeated headers and blank codes."""
    cells = sheet.selectExpr("seq", "sheet_id", "cells",
                             f"{strip_ws_sql(f'get(cells, {rules.promo_code_cell})')} AS code")
    # The first header row of each sheet; one row per sheet.
    headers = (
        cells.where(F.col("code") == F.lit(rules.promo_header))
        .groupBy("sheet_id")
        .agg(F.min("seq").alias("header_seq"))
    )
    validity = strip_ws_sql(f"get(cells, {rules.promo_validity_cell})")
    cost = strip_ws_sql(f"get(cells, {rules.promo_cost_cell})")
    return (
        cells.join(headers, "sheet_id")
        .where(f"seq > header_seq AND code IS NOT NULL AND code NOT IN ('', 'nan', {sql_str(rules.promo_header)})")
        .selectExpr(
            "seq",
            "sheet_id",
            "upper(code) AS sku_key",
            f"CASE WHEN {validity} IS NULL OR {validity} IN ('', 'nan') THEN 'forever' ELSE {validity} END AS validity",
            f"{parse_amount_sql(cost)} AS unit_cost",
        )
    )


def promo_rules(sheet: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Dated promotion costs, one row per data row with a positive cost; a
    code may have several, ``seq`` giving their priority."""
    return promo_data_rows(sheet, rules).where(F.col("unit_cost") > 0)


def promo_gift_codes(sheet: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Distinct promotion-sheet codes that name a gift, whatever their cost."""
    return (
        promo_data_rows(sheet, rules)
        .where(F.col("sku_key").contains(rules.promo_gift_token))
        .select("sku_key")
        .distinct()
    )


def rule_calendar(promos: DataFrame, overrides: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Promotion and override rules expanded to one row per day they cover.

    Rules are at most 32 rows each once expanded, so priority can be decided
    per (code, day) with an equi-join instead of a range join.
    """
    promo = promos.select(
        F.lit("promotion").alias("source"), "seq", "sku_key", "validity", "unit_cost")
    over = overrides.select(
        F.lit("override").alias("source"), "seq", F.upper("sku_key").alias("sku_key"),
        "validity", F.col("unit_cost").cast(AMOUNT).alias("unit_cost"))
    return (
        promo.unionByName(over)
        .selectExpr("source", "seq", "sku_key", "validity",
                    f"explode({validity_days_sql('validity', rules)}) AS day", "unit_cost")
    )


def code_dimension(billing: DataFrame, kit_records: DataFrame) -> DataFrame:
    """Stock and kit facts per exact code in one aggregation.

    Columns: ``code``, ``kit_cost`` and ``has_kit`` (latest kit-file cost),
    ``stock_cost``, ``has_stock``, ``available`` and ``brand`` (the billing
    ledger's latest cost, summed availability and first brand).
    """
    rows = billing.select(
        F.col("sku").alias("code"), "seq", "unit_cost", "available", "brand",
        F.lit(False).alias("is_kit"),
    ).unionByName(kit_records.select(
        F.col("sku").alias("code"), "seq", "unit_cost",
        F.lit(None).cast(AMOUNT).alias("available"), F.lit(None).cast("string").alias("brand"),
        F.lit(True).alias("is_kit"),
    ))
    kit, stock = F.col("is_kit"), ~F.col("is_kit")
    return rows.groupBy("code").agg(
        F.max_by(F.when(kit, F.col("unit_cost")), F.when(kit, F.col("seq"))).alias("kit_cost"),
        F.max(kit).alias("has_kit"),
        F.max_by(F.when(stock, F.col("unit_cost")), F.when(stock, F.col("seq"))).alias("stock_cost"),
        F.max(stock).alias("has_stock"),
        F.sum(F.when(stock, F.col("available"))).cast(AMOUNT).alias("available"),
        F.min_by(F.when(stock, F.col("brand")), F.when(stock, F.col("seq"))).alias("brand"),
    )


def stock_of_codes(codes: DataFrame) -> DataFrame:
    """The billing-stock part of ``code_dimension``: ``sku, unit_cost, available, brand``."""
    return codes.where(F.col("has_stock")).select(
        F.col("code").alias("sku"), F.col("stock_cost").alias("unit_cost"), "available", "brand")


@dataclass(frozen=True)
class CostTables:
    """The cost inputs, parsed, and the tables built from them."""

    codes: DataFrame         # code_dimension: stock and kit facts per exact code
    brands: DataFrame        # brand, available
    promos: DataFrame        # seq, sheet_id, sku_key, validity, unit_cost
    overrides: DataFrame     # seq, sku_key, validity, unit_cost
    gift_codes: DataFrame    # sku_key

    @property
    def skus(self) -> DataFrame:
        """sku, unit_cost, available, brand of every billing code."""
        return stock_of_codes(self.codes)

    @property
    def kits(self) -> DataFrame:
        """sku, unit_cost of every kit-file code."""
        return self.codes.where(F.col("has_kit")).select(
            F.col("code").alias("sku"), F.col("kit_cost").alias("unit_cost"))


def build_cost_tables(ledger: DataFrame, kit_lines: DataFrame, sheet: DataFrame,
                      overrides: DataFrame, rules: ShopRules = DEFAULT_RULES) -> CostTables:
    """Build every cost table from the raw cost inputs (lazily)."""
    billing = billing_rows(ledger, rules)
    return CostTables(
        codes=code_dimension(billing, kit_billing_records(kit_lines, rules)),
        brands=billing.groupBy("brand").agg(F.sum("available").cast(AMOUNT).alias("available")),
        promos=promo_rules(sheet, rules),
        overrides=overrides.select("seq", "sku_key", "validity", F.col("unit_cost").cast(AMOUNT)),
        gift_codes=promo_gift_codes(sheet, rules),
    )

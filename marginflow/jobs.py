"""Runnable jobs: each takes a Spark session and a folder of raw tables and
returns the job's result as a DataFrame.

The folder holds one Parquet table per raw input (``order_lines``,
``order_docs``, ``listing_pages``, ``stock_ledger``, ``kit_cost_lines``,
``promo_sheet``, ``cost_overrides``, and the uploaded files
``order_lines_csv`` and ``stock_ledger_csv``).  Jobs that write (stores, snapshots,
streams) write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.functions.amounts import parse_amount_sql
from marginflow.functions.labels import category_sql, channel_sql, coupon_group_sql
from marginflow.functions.timeparse import add_created_parts
from marginflow.operators import order_store, upsert
from marginflow.operators.cost_tables import (CostTables, brand_stock, build_cost_tables, rule_calendar,
                                              sku_dimension)
from marginflow.operators.costing import cost_lookups
from marginflow.operators.enrich import (AMOUNT_COLUMNS, conform_export, enrich_lines, published_enriched,
                                         published_store, write_order_store)
from marginflow.operators.merged_table import MergedTable
from marginflow.plans import audit, history, marketing, orders, period, pnl, profitability, purchase, reconcile, windows
from marginflow.plans.dashboard import write_dashboard
from marginflow.rules import DEFAULT_RULES, ShopRules
from marginflow.session import run_dir
from marginflow.sources import documents, listing, uploads
from marginflow.sources.snapshot import read_snapshot, replace_tables, saved_costs, write_snapshot
from marginflow.sources.tables import read_table, table_path
from marginflow.streaming import sync


def load_cost_tables(spark: SparkSession, folder: str, rules: ShopRules = DEFAULT_RULES) -> CostTables:
    return build_cost_tables(
        read_table(spark, folder, "stock_ledger"),
        read_table(spark, folder, "kit_cost_lines"),
        read_table(spark, folder, "promo_sheet"),
        read_table(spark, folder, "cost_overrides"),
        rules,
    )


def enriched_lines(spark: SparkSession, folder: str, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Enriched lines (exact decimals) of the folder's sales export."""
    lookups = cost_lookups(load_cost_tables(spark, folder, rules), rules)
    raw = read_table(spark, folder, "order_lines")
    return enrich_lines(conform_export(raw, rules), lookups, rules)


def line_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Non-cancelled, parsed, localized, classified, costed and branded lines."""
    return published_enriched(enriched_lines(spark, folder))


def pnl_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss over all enriched lines."""
    return pnl.pnl_summary(enriched_lines(spark, folder))


# Days of month used by the period jobs when no range is given.
PERIOD_DAYS = (10, 20)


def pnl_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The P&L statement's six rows."""
    return pnl.pnl_statement(pnl.pnl_summary(enriched_lines(spark, folder)))


def pnl_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue-to-profit bridge's five signed steps."""
    return pnl.pnl_bridge(pnl.pnl_summary(enriched_lines(spark, folder)))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net, cost and profit by day of month."""
    return pnl.daily_sales(enriched_lines(spark, folder))


def monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """P&L per local calendar month."""
    return pnl.monthly_pnl(enriched_lines(spark, folder))


def period_pnl_summary(spark: SparkSession, folder: str, lo: int = PERIOD_DAYS[0],
                       hi: int = PERIOD_DAYS[1]) -> DataFrame:
    """P&L for a range of days of month."""
    return period.period_pnl_summary(enriched_lines(spark, folder), lo, hi)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per order."""
    return orders.order_summary(enriched_lines(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and net revenue by payment method."""
    return orders.payment_mix(orders.order_summary(enriched_lines(spark, folder)))


def top_coupons(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 coupon families with the highest order net revenue."""
    return orders.top_coupons(orders.order_summary(enriched_lines(spark, folder)))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 delivery states with the highest order net revenue."""
    return orders.top_states(orders.order_summary(enriched_lines(spark, folder)))


def _reports_input(spark: SparkSession, folder: str, rules: ShopRules = DEFAULT_RULES):
    costs = load_cost_tables(spark, folder, rules)
    lookups = cost_lookups(costs, rules)
    enriched = enrich_lines(conform_export(read_table(spark, folder, "order_lines"), rules), lookups, rules)
    return enriched, costs


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Profitability per product with stock and a suggested action."""
    enriched, costs = _reports_input(spark, folder)
    return profitability.product_profitability(enriched, costs.skus)


def brand_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Profitability per brand with brand stock and a suggested action."""
    enriched, costs = _reports_input(spark, folder)
    return profitability.brand_profitability(enriched, costs.brands)


def kit_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Profitability of kits and wholesale packs."""
    enriched, costs = _reports_input(spark, folder)
    return profitability.kit_profitability(enriched, costs.skus)


def top_products(spark: SparkSession, folder: str, **choice) -> DataFrame:
    """The 60 products with the highest net revenue; ``choice`` sets another
    measure, number, or categories and actions (see ``marketing.top_products``)."""
    return marketing.top_products(product_profitability(spark, folder), **choice)


def top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 brands with the highest net revenue."""
    return marketing.top_brands(brand_profitability(spark, folder))


def top_kits(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 kits with the highest net revenue."""
    return marketing.top_kits(kit_profitability(spark, folder))


def purchase_guide(spark: SparkSession, folder: str) -> DataFrame:
    """The 30-day purchase guide."""
    enriched, costs = _reports_input(spark, folder)
    return purchase.purchase_guide(enriched, costs.skus)


def stockout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of products at urgent and high stock-out risk."""
    return purchase.stockout_alerts(purchase_guide(spark, folder))


def purchase_list(spark: SparkSession, folder: str, priorities: tuple[str, ...] | None = None) -> DataFrame:
    """Products to buy of the chosen priorities, by default urgent and high."""
    return purchase.purchase_list(purchase_guide(spark, folder), priorities)


def period_product_profitability(spark: SparkSession, folder: str, lo: int = PERIOD_DAYS[0],
                                 hi: int = PERIOD_DAYS[1]) -> DataFrame:
    """Product profitability for a range of days of month."""
    enriched, costs = _reports_input(spark, folder)
    return profitability.product_profitability(period.day_window(period.daily_groups(enriched), lo, hi), costs.skus)


def period_brand_profitability(spark: SparkSession, folder: str, lo: int = PERIOD_DAYS[0],
                               hi: int = PERIOD_DAYS[1]) -> DataFrame:
    """Brand profitability for a range of days of month."""
    enriched, costs = _reports_input(spark, folder)
    return profitability.brand_profitability(period.day_window(period.daily_groups(enriched), lo, hi), costs.brands)


def period_kit_profitability(spark: SparkSession, folder: str, lo: int = PERIOD_DAYS[0],
                             hi: int = PERIOD_DAYS[1]) -> DataFrame:
    """Kit profitability for a range of days of month."""
    enriched, costs = _reports_input(spark, folder)
    return profitability.kit_profitability(period.day_window(period.daily_groups(enriched), lo, hi), costs.skus)


def period_purchase_guide(spark: SparkSession, folder: str, lo: int = PERIOD_DAYS[0],
                          hi: int = PERIOD_DAYS[1]) -> DataFrame:
    """Purchase guide with the sales rate over a range of days of month."""
    enriched, costs = _reports_input(spark, folder)
    return purchase.purchase_guide(period.day_window(period.daily_groups(enriched), lo, hi), costs.skus)


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing channels compared."""
    return marketing.channel_performance(enriched_lines(spark, folder))


def cost_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units, cost and net per cost-cascade step."""
    return audit.cost_source_mix(enriched_lines(spark, folder))


def uncosted_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold without any cost."""
    return audit.uncosted_products(enriched_lines(spark, folder))


def campaign_giveaways(spark: SparkSession, folder: str) -> DataFrame:
    """Free lines that still carry a cost."""
    return audit.campaign_giveaways(enriched_lines(spark, folder))


def profit_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's profit change from month to month by volume, price and cost."""
    return history.profit_change_drivers(enriched_lines(spark, folder))


def purchase_guide_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase guide's projections for past months against what then sold."""
    return history.purchase_guide_backtest(enriched_lines(spark, folder))


def kit_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy together, with the profit of these orders."""
    return history.kit_candidates(enriched_lines(spark, folder))


# ---------------------------------------------------------------------------
# Single-rule views over the sales export, one row per landed line.


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def post_close_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose revenue changed after their month was closed."""
    return history.post_close_adjustments(_export(spark, folder))


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The export's eight money and quantity columns read as numbers."""
    return _export(spark, folder).selectExpr(
        "seq", *[f"{parse_amount_sql(c, 'double')} AS {c}" for c in AMOUNT_COLUMNS])


def localize_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's creation instant, São Paulo local date and day of month."""
    raw = _export(spark, folder).select("seq", "created_raw")
    return add_created_parts(raw, "created_raw").select("seq", "created_ts", "order_date", "day")


def classify_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's product class from its category-id path."""
    return _export(spark, folder).selectExpr("seq", f"{category_sql('category_path')} AS category")


def normalize_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's marketing channel and medium."""
    return _export(spark, folder).selectExpr(
        "seq", f"{channel_sql('utm_source')} AS channel", f"{channel_sql('utm_medium')} AS medium")


def normalize_coupons(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's coupon family."""
    return _export(spark, folder).selectExpr("seq", f"{coupon_group_sql('coupon')} AS coupon_group")


def resolve_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-cancelled line's unit cost and the cascade step that gave it."""
    return enriched_lines(spark, folder).selectExpr(
        "seq", "CAST(unit_cost AS double) AS unit_cost", "cost_source")


def sales_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export into a typed order-line store partitioned by local
    order date; a rerun replaces the store.  Returns the stored lines."""
    store = run_dir(spark, "order-lines") + "/store"
    return published_store(write_order_store(conform_export(_export(spark, folder)), store))


def sales_csv_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load uploaded sales export files into a typed order-line store
    partitioned by local order date (a new one by default).

    Records that the store already has are not added again, so a file may be
    loaded twice.  Returns the stored lines.
    """
    raw = uploads.sales_records(read_table(spark, folder, "order_lines_csv"))
    typed = upsert.add_missing(
        conform_export(raw, keep=("file_id",)), store or run_dir(spark, "uploaded-lines") + "/store",
        ["file_id", "seq"], "order_date")
    lines = published_store(typed, keep=("file_id",)).drop("ingested_at")
    return lines.select("seq", "file_id", *[c for c in lines.columns if c not in ("seq", "file_id")])


# ---------------------------------------------------------------------------
# Cost tables.


def cost_rule_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion and override rules expanded to the days they cover."""
    costs = load_cost_tables(spark, folder)
    return rule_calendar(costs.promos, costs.overrides).selectExpr(
        "source", "seq", "sku_key", "validity", "CAST(day AS int) AS day", "CAST(unit_cost AS double) AS unit_cost")


def _published_skus(skus: DataFrame) -> DataFrame:
    return skus.selectExpr("sku", "CAST(unit_cost AS double) AS unit_cost",
                           "CAST(available AS double) AS available", "brand")


def cost_tables_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build every cost table and save it under ``target`` (a new folder by
    default) in place of earlier ones; returns the product stock dimension."""
    costs = load_cost_tables(spark, folder)
    write_snapshot(costs, target or run_dir(spark, "cost-snapshot"))
    return _published_skus(costs.skus)


def replace_stock_costs(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Save the stock dimension of the last uploaded ledger file in place of the
    stock costs under ``target``; other costs stay, as do the stock costs if no
    file was uploaded.  Returns the products of all files."""
    lines = read_table(spark, folder, "stock_ledger_csv")
    ledger, newest = uploads.stock_records(lines), uploads.newest_file(lines)
    skus = saved_result(sku_dimension(ledger, by=("file_id",)), "uploaded-stock")
    brands = saved_result(brand_stock(ledger, by=("file_id",)), "uploaded-stock")
    if not lines.isEmpty():
        replace_tables(spark, target, {name: table.where(F.col("file_id") == newest).drop("file_id")
                                       for name, table in (("skus", skus), ("brands", brands))})
    return skus


def saved_result(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once in the shared folder and read back."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stock_csv_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the stock dimension of every uploaded ledger file; the last file's
    replaces the stock costs saved under ``target`` (a new folder by default).
    Returns the products of all files."""
    skus = replace_stock_costs(spark, folder, target or run_dir(spark, "cost-snapshot"))
    return skus.selectExpr("file_id", "sku", "CAST(unit_cost AS double) AS unit_cost",
                           "CAST(available AS double) AS available", "brand")


def cost_update_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What the last uploaded stock ledger does to each product's cost and profit."""
    lines = read_table(spark, folder, "stock_ledger_csv")
    ledger = uploads.stock_records(lines).where(F.col("file_id") == uploads.newest_file(lines))
    return reconcile.cost_update_impact(enriched_lines(spark, folder), sku_dimension(ledger))


def cost_snapshot_reload(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """The product table of the cost tables under ``saved``; by default those of
    the folder are built and saved first."""
    if saved is None:
        saved = run_dir(spark, "cost-snapshot")
        cost_tables_build(spark, folder, saved)
    return _published_skus(read_snapshot(spark, saved)["skus"])


def stock_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Available billing stock per brand."""
    return load_cost_tables(spark, folder).brands.selectExpr("brand", "CAST(available AS double) AS available")


def kit_cost_table(spark: SparkSession, folder: str) -> DataFrame:
    """Latest billing cost per kit code from the kit file."""
    return load_cost_tables(spark, folder).kits.selectExpr("sku", "CAST(unit_cost AS double) AS unit_cost")


def promo_cost_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Dated promotion costs from the promotion sheets."""
    return load_cost_tables(spark, folder).promos.selectExpr(
        "seq", "sheet_id", "sku_key", "validity", "CAST(unit_cost AS double) AS unit_cost")


def promo_gift_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Gift codes named on the promotion sheets."""
    return load_cost_tables(spark, folder).gift_codes


# ---------------------------------------------------------------------------
# Order documents, listing pages and time windows.


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_docs")


def _documents_now(spark: SparkSession, folder: str):
    """"Now" for document jobs: the latest creation time among good documents."""
    return windows.latest(documents.good_documents(_docs(spark, folder), "creationDate string"), "created_ts")


def _export_now(spark: SparkSession, folder: str):
    """"Now" for export jobs: the latest ingestion time."""
    return windows.latest(_export(spark, folder), "ingested_at")


def order_document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten good documents into lines, quarantine rejects, and append both
    to their stores; returns the stored lines."""
    root = run_dir(spark, "document-ingest")
    docs = _docs(spark, folder)
    documents.document_rejects(docs).write.mode("append").parquet(root + "/rejects")
    lines = documents.flatten_documents(docs).select(*documents.LINE_COLUMNS)
    lines.write.mode("append").parquet(root + "/lines")
    return documents.published_lines(spark.read.schema(lines.schema).parquet(root + "/lines"))


def document_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents that cannot be loaded, with the reason."""
    return documents.document_rejects(_docs(spark, folder))


def order_document_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order-level values of every good document."""
    return documents.published_totals(documents.order_totals(_docs(spark, folder)))


def order_listing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids and advertised totals from the listing pages."""
    return listing.scan_listing(read_table(spark, folder, "listing_pages"))


def unfetched_listed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Listed orders whose document never landed."""
    return listing.unfetched_listed_orders(read_table(spark, folder, "listing_pages"), _docs(spark, folder))


def order_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status or value differs between the sales export and the documents, among all orders."""
    return reconcile.reconcile_orders(_export(spark, folder), _docs(spark, folder))


def newest_orders(spark: SparkSession, folder: str, k: int = 500, preset: str = "month",
                  as_of: datetime | None = None) -> DataFrame:
    """The newest orders of the month to date or of today, as of ``as_of`` or the latest document."""
    start, end = windows.window_bounds(preset, _documents_now(spark, folder) if as_of is None else F.lit(as_of))
    return windows.newest_orders(_docs(spark, folder), start, end, k)


# Cursor of the lookback job: the previous sync, a day before the latest document.
LOOKBACK_CURSOR_AGE = "INTERVAL 1 DAY"


def incremental_lookback(spark: SparkSession, folder: str, cursor: datetime | None = None,
                         as_of: datetime | None = None) -> DataFrame:
    """Document lines a sync cycle reloads: from the lookback before ``cursor``
    (the previous sync) up to ``as_of``, by default the latest document."""
    now = _documents_now(spark, folder) if as_of is None else F.lit(as_of)
    since = now - F.expr(LOOKBACK_CURSOR_AGE) if cursor is None else F.lit(cursor)
    lines = windows.incremental_lookback(_docs(spark, folder), since, now)
    return lines.selectExpr("seq", "item_pos", "order_id", "created_raw", "status", "sku",
                            "quantity", "CAST(line_total AS double) AS line_total")


def created_window_lines(spark: SparkSession, folder: str, start: datetime | None = None,
                         end: datetime | None = None, preset: str = "month") -> DataFrame:
    """Export lines created from ``start`` to ``end``; by default in the month
    to date (or today, by ``preset``) as of ``end`` or the latest creation time."""
    created = add_created_parts(_export(spark, folder).select("created_raw"), "created_raw")
    end = windows.latest(created, "created_ts") if end is None else F.lit(end)
    start = windows.window_bounds(preset, end)[0] if start is None else F.lit(start)
    return windows.created_window_lines(_export(spark, folder), start, end)


def table_freshness(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Size and age of the stored export, as of ``as_of`` or its latest ingestion."""
    return windows.table_freshness(_export(spark, folder),
                                   _export_now(spark, folder) if as_of is None else F.lit(as_of))


def upsert_order_lines(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the export into an order-line table (a new one by default) and
    return the current version of every line: the last landed row per order
    and untrimmed code."""
    table = MergedTable(spark, store or run_dir(spark, "upserted-lines"), ["order_id", "sku_raw"], ["seq"])
    table.merge(_export(spark, folder))
    return table.current()


def today_backfill(spark: SparkSession, folder: str, store: str | None = None,
                   as_of: datetime | None = None) -> DataFrame:
    """Merge the day's documents into a table that earlier backfills left, or
    into a new one filled from the export; returns its current lines.

    The day is that of ``as_of``, by default of the latest document.
    """
    table = MergedTable(spark, store or run_dir(spark, "backfilled-lines"), windows.BACKFILL_KEYS,
                        windows.BACKFILL_ORDER)
    if store is None:
        table.merge(windows.export_versions(_export(spark, folder)))
    now = _documents_now(spark, folder) if as_of is None else F.lit(as_of)
    table.merge(windows.todays_versions(_docs(spark, folder), now))
    return windows.published_backfill(table.current())


def unified_order_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge uploaded sales files, the export and order documents into one
    lasting order-line table (a new one by default); returns its current lines."""
    table = order_store.order_table(spark, store or run_dir(spark, "order-table"))
    table.merge(order_store.together(
        order_store.upload_versions(read_table(spark, folder, "order_lines_csv")),
        order_store.export_versions(_export(spark, folder)), order_store.document_versions(_docs(spark, folder))))
    return order_store.published_orders(table.current())


# ---------------------------------------------------------------------------
# Streaming sync.


def order_stream_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed documents into the upserted order-line store; returns
    the store once everything landed has been merged."""
    paths = sync.SyncPaths(run_dir(spark, "order-sync"))
    sync.start_order_sync(spark, table_path(folder, "order_docs"), paths).awaitTermination()
    return documents.published_lines(sync.read_store(spark, paths))


def live_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """The P&L kept current by the document stream, after everything landed."""
    paths, costs = sync.SyncPaths(run_dir(spark, "order-sync")), run_dir(spark, "cost-snapshot")
    write_snapshot(load_cost_tables(spark, folder), costs)
    sync.start_order_sync(spark, table_path(folder, "order_docs"), paths, costs=costs).awaitTermination()
    return sync.live_summary(spark, paths, costs)


# ---------------------------------------------------------------------------
# The whole dashboard in one run.


def dashboard_report_set(spark: SparkSession, folder: str, lo: int | None = None,
                         hi: int | None = None, out: str | None = None) -> DataFrame:
    """Compute every dashboard report from the raw inputs in one run.

    The enriched lines are computed once and saved in the shared
    folder, then each report is written under ``out`` (a new folder under the
    shared folder by default).  Returns one row per report.
    """
    costs = load_cost_tables(spark, folder)
    enriched = saved_result(enrich_lines(conform_export(_export(spark, folder)), cost_lookups(costs)), "enriched-lines")
    return write_dashboard(enriched, costs, out or run_dir(spark, "dashboard"), lo, hi)


def dashboard_from_store(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Compute every dashboard report from a store's current lines and saved costs alone."""
    costs = saved_costs(spark, f"{store}/costs")
    lines = order_store.typed_lines(order_store.order_table(spark, f"{store}/lines").current())
    enriched = saved_result(enrich_lines(lines, cost_lookups(costs)), "enriched-lines")
    return write_dashboard(enriched, costs, out or run_dir(spark, "dashboard"))


def stored_dashboard(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the export and the documents into a lasting store (a new one by
    default), save the cost tables beside it, and compute the dashboard from both."""
    store = store or run_dir(spark, "order-store")
    table = order_store.order_table(spark, f"{store}/lines")
    table.merge(order_store.together(order_store.export_versions(_export(spark, folder)),
                                     order_store.document_versions(_docs(spark, folder))))
    write_snapshot(load_cost_tables(spark, folder), f"{store}/costs")
    return dashboard_from_store(spark, store).drop("path")


def live_dashboard(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Keep a store current and compute the dashboard from it.

    Uploaded sales files and the export are merged, documents that landed since
    the last run are streamed in, and the last uploaded stock ledger replaces
    the stock costs.  A store (a new one by default) may be used again; its
    stream resumes where it stopped.
    """
    store = store or run_dir(spark, "order-store")
    table, rejects = order_store.order_table(spark, f"{store}/lines"), sync.SyncPaths(store).rejects(spark)
    table.merge(order_store.together(order_store.upload_versions(read_table(spark, folder, "order_lines_csv")),
                                     order_store.export_versions(_export(spark, folder))))
    write_snapshot(load_cost_tables(spark, folder), f"{store}/costs")
    replace_stock_costs(spark, folder, f"{store}/costs")

    def merge(docs: DataFrame) -> None:
        sync.quarantine(docs, rejects)
        table.merge(order_store.document_versions(docs), compare=False)

    sync.start_document_stream(spark, table_path(folder, "order_docs"), f"{store}/checkpoint", merge).awaitTermination()
    return dashboard_from_store(spark, store).drop("path")

"""DuckDB reference SQL for the jobs, used to test them.

Each job with a reference has its own ``.sql`` file beside its code.  Files
that read enriched lines share the CTE chain in ``operators/enriched_lines.sql``;
report files also share ``plans/report_ctes.sql`` over ``report_lines``, which
is the enriched lines or, for the period jobs, the lines kept by the day-range
filter of ``plans/period_lines.sql``.  The SQL expects the raw tables as views
under their own names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Query name -> (its .sql file, what it reads: raw tables, parsed order
# documents, enriched lines, the reports over all lines, or the reports over
# the period's lines).
QUERIES = {
    "classify_categories": ("functions/classify_categories.sql", "raw"),
    "normalize_channels": ("functions/normalize_channels.sql", "raw"),
    "normalize_coupons": ("functions/normalize_coupons.sql", "raw"),
    "upsert_order_lines": ("operators/upsert_order_lines.sql", "raw"),
    "order_listing_scan": ("sources/order_listing_scan.sql", "raw"),
    "table_freshness": ("plans/table_freshness.sql", "raw"),
    "document_rejects": ("sources/document_rejects.sql", "documents"),
    "order_document_totals": ("sources/order_document_totals.sql", "documents"),
    "unfetched_listed_orders": ("sources/unfetched_listed_orders.sql", "documents"),
    "newest_orders": ("plans/newest_orders.sql", "documents"),
    "order_document_ingest": ("sources/order_document_ingest.sql", "documents"),
    "incremental_lookback": ("plans/incremental_lookback.sql", "documents"),
    "today_backfill": ("plans/today_backfill.sql", "documents+enriched"),
    "live_pnl": ("plans/pnl_summary.sql", "stream report"),
    "created_window_lines": ("plans/created_window_lines.sql", "enriched"),
    "parse_amounts": ("functions/parse_amounts.sql", "enriched"),
    "localize_order_time": ("functions/localize_order_time.sql", "enriched"),
    "line_enrichment": ("operators/line_enrichment.sql", "enriched"),
    "resolve_unit_cost": ("operators/resolve_unit_cost.sql", "enriched"),
    "cost_tables_build": ("operators/cost_tables_build.sql", "enriched"),
    "cost_snapshot_reload": ("operators/cost_tables_build.sql", "enriched"),
    "stock_by_brand": ("operators/stock_by_brand.sql", "enriched"),
    "kit_cost_table": ("operators/kit_cost_table.sql", "enriched"),
    "promo_cost_rules": ("operators/promo_cost_rules.sql", "enriched"),
    "promo_gift_codes": ("operators/promo_gift_codes.sql", "enriched"),
    "daily_sales": ("plans/daily_sales.sql", "enriched"),
    "monthly_pnl": ("plans/monthly_pnl.sql", "enriched"),
    "cost_source_mix": ("plans/cost_source_mix.sql", "enriched"),
    "uncosted_products": ("plans/uncosted_products.sql", "enriched"),
    "post_close_adjustments": ("plans/post_close_adjustments.sql", "enriched"),
    "profit_change_drivers": ("plans/profit_change_drivers.sql", "enriched"),
    "purchase_guide_backtest": ("plans/purchase_guide_backtest.sql", "enriched"),
    "kit_candidates": ("plans/kit_candidates.sql", "enriched"),
    "campaign_giveaways": ("plans/campaign_giveaways.sql", "enriched"),
    "channel_performance": ("plans/channel_performance.sql", "enriched"),
    "pnl_summary": ("plans/pnl_summary.sql", "report"),
    "pnl_statement": ("plans/pnl_statement.sql", "report"),
    "pnl_bridge": ("plans/pnl_bridge.sql", "report"),
    "order_summary": ("plans/order_summary.sql", "report"),
    "payment_mix": ("plans/payment_mix.sql", "report"),
    "top_coupons": ("plans/top_coupons.sql", "report"),
    "top_states": ("plans/top_states.sql", "report"),
    "product_profitability": ("plans/product_profitability.sql", "report"),
    "brand_profitability": ("plans/brand_profitability.sql", "report"),
    "kit_profitability": ("plans/kit_profitability.sql", "report"),
    "top_products": ("plans/top_products.sql", "report"),
    "top_brands": ("plans/top_brands.sql", "report"),
    "top_kits": ("plans/top_kits.sql", "report"),
    "purchase_guide": ("plans/purchase_guide.sql", "report"),
    "stockout_alerts": ("plans/stockout_alerts.sql", "report"),
    "purchase_list": ("plans/purchase_list.sql", "report"),
    "period_pnl_summary": ("plans/period_pnl_summary.sql", "period"),
    "period_product_profitability": ("plans/product_profitability.sql", "period"),
    "period_brand_profitability": ("plans/brand_profitability.sql", "period"),
    "period_kit_profitability": ("plans/kit_profitability.sql", "period"),
    "period_purchase_guide": ("plans/purchase_guide.sql", "period"),
}


def _read(rel: str) -> str:
    return (HERE / rel).read_text(encoding="utf-8").strip()


def query_sql(name: str) -> str:
    """The complete DuckDB statement of one query."""
    path, reads = QUERIES[name]
    final = _read(path)
    if reads == "raw":
        return final
    if reads == "documents":
        return "WITH " + _read("sources/documents.sql") + "\n" + final
    if reads == "documents+enriched":
        return ("WITH " + _read("sources/documents.sql") + ",\n" + _read("operators/enriched_lines.sql")
                + "\n" + final)
    ctes = [_read("operators/enriched_lines.sql")]
    if reads == "stream report":
        ctes = [_read("sources/documents.sql"), _read("streaming/live_pnl.sql")] + ctes
        reads = "report"
    if reads == "period":
        ctes.append(_read("plans/period_lines.sql"))
        ctes.append("report_lines AS (SELECT * FROM enriched_period)")
    elif reads == "report":
        ctes.append("report_lines AS (SELECT * FROM enriched)")
    if reads in ("report", "period"):
        ctes.append(_read("plans/report_ctes.sql"))
    return "WITH " + ",\n".join(ctes) + "\n" + final  # a query may add steps of its own


def all_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in QUERIES}

"""A nine-line shop, worked out by hand, through every report."""

import pytest

from marginflow.operators.cost_tables import build_cost_tables, promo_gift_codes
from marginflow.operators.costing import cost_lookups
from marginflow.operators.enrich import conform_export, enrich_lines, published_enriched
from marginflow.plans import audit, marketing, orders, period, pnl, profitability, purchase

from helpers import kit_lines, ledger, order_lines, overrides, promo_row, promo_sheet

SALES = [
    ("O1", "2026-05-05 15:00:00Z", "invoiced", "A1", "/1/20/", "6", "40,00", "210,00", "10,00", "frete 0", "ig", "Pix", "SP"),
    ("O1", "2026-05-05 15:00:00Z", "invoiced", "BRINDESITE-1", "", "1", "5,00", "0", "10,00", "frete 0", "ig", "Pix", "SP"),
    ("O2", "2026-05-11 02:30:00Z", "invoiced", "K1", "/8/458/", "1", "100,00", "90,00", "0", "bonifiq10x", "", "Visa", "RJ"),
    ("O2", "2026-05-11 02:30:00Z", "invoiced", "B2", "/1/20/", "1", "45,00", "0", "0", "bonifiq10x", "", "Visa", "RJ"),
    ("O3", "2026-05-07 12:00:00Z", "invoiced", "K1", "/8/458/", "1", "100,00", "100,00", "8,00", "", "whatsapp", "Pix", "SP"),
    ("O3", "2026-05-07 12:00:00Z", "invoiced", "Z9", "/4/248/", "2", "10,00", "20,00", "8,00", "", "whatsapp", "Pix", "SP"),
    ("O4", "2026-05-20 12:00:00Z", "Cancelado", "A1", "/1/20/", "9", "40,00", "360,00", "0", "", "", "Pix", "SP"),
    ("O5", "2026-05-12 12:00:00Z", "invoiced", "BRINDESITE-1", "", "1", "5,00", "0", "0", "", "", "Pix", "BA"),
    ("O6", "2026-05-06 12:00:00Z", "invoiced", "B2", "/1/20/", "2", "45,00", "80,00", "0", "", "Insta", "Visa", "MG"),
]
KEYS = ("order_id", "created_raw", "status", "sku_raw", "category_path", "quantity", "list_price",
        "line_total", "shipping_value", "coupon", "utm_source", "payment_method", "state")


@pytest.fixture(scope="module")
def shop(spark):
    raw = order_lines(spark, [dict(zip(KEYS, r), sku_name=r[3]) for r in SALES])
    costs = build_cost_tables(
        ledger(spark, [("A1", "FATURAMENTO", "9,00", "2", "1", "Alfa"),
                       ("A1", " FATURAMENTO ", "10,00", "2", "0", "Outra"),
                       ("A1", "AVARIA", "99,00", "50", "0", "Alfa"),
                       ("B2", "FATURAMENTO", "30,00", "2", "0", "Beta"),
                       ("K1", "FATURAMENTO", "70,00", "10", "0", "Beta")]),
        kit_lines(spark, ["﻿Código\x00;Almoxarifado;Custo unit. líquido", 'K1;FATURAMENTO;"60,00"']),
        promo_sheet(spark, [["PLANILHA"], promo_row("Código", "Vigência", "Custo"), promo_row("k1", "8 a 10", "50,00")]),
        overrides(spark, []),
    )
    enriched = enrich_lines(conform_export(raw), cost_lookups(costs))
    return enriched, costs


def test_pnl(shop):
    enriched, _ = shop
    r = pnl.pnl_summary(enriched).first().asDict()
    assert r == {"gross": 595.0, "discounts": 95.0, "net": 500.0, "cost": 260.0, "giveaway_cost": 30.0,
                 "profit": 240.0, "margin": 0.48, "orders": 5, "n_days": 10}


def test_period(shop):
    enriched, _ = shop
    r = pnl.period_pnl_summary(enriched, 6, 10).first()
    assert (r["net"], r["cost"], r["orders"], r["n_days"]) == (290.0, 200.0, 3, 10)
    full = pnl.period_pnl_summary(enriched, 5, 10).first()
    assert full["net"] == 500.0 and full["orders"] == 5
    for lo, hi in ((6, 10), (5, 10), (7, 7)):
        assert period.period_pnl_summary(enriched, lo, hi).first() == pnl.period_pnl_summary(enriched, lo, hi).first()


def test_products_and_guide(shop):
    enriched, costs = shop
    prods = {r["sku"]: r for r in profitability.product_profitability(enriched, costs.skus).collect()}
    assert {k: (r["quantity"], r["net"], r["cost"], round(r["margin"], 6), r["stock"], r["action"])
            for k, r in prods.items()} == {
        "A1": (6.0, 210.0, 60.0, 0.714286, 3, "✅ Replicar"),
        "B2": (3.0, 80.0, 90.0, -0.125, 2, "⚠️ Revisar"),
        "K1": (2.0, 190.0, 110.0, 0.421053, 10, "\U0001f4ca Manter"),
        "Z9": (2.0, 20.0, 0.0, 1.0, 0, "✅ Replicar"),
    }
    guide = {r["sku"]: r for r in purchase.purchase_guide(enriched, costs.skus).collect()}
    assert {k: (r["projection"], r["suggestion"], r["cover"], r["priority"]) for k, r in guide.items()} == {
        "A1": (18.0, 15.0, 5, "\U0001f534 URGENTE"),
        "B2": (9.0, 7.0, 7, "\U0001f7e1 MÉDIA"),
        "K1": (6.0, 0.0, 50, "\U0001f7e2 OK"),
        "Z9": (6.0, 6.0, 0, "\U0001f7e0 ALTA"),
    }
    alerts = purchase.stockout_alerts(purchase.purchase_guide(enriched, costs.skus)).first()
    assert (alerts["urgent"], alerts["high"]) == (1, 1)


def test_orders(shop):
    enriched, _ = shop
    got = {r["order_id"]: (r["items"], r["net"], r["cost"], r["shipping_value"], r["main_category"])
           for r in orders.order_summary(enriched).collect()}
    assert got == {"O1": (7.0, 210.0, 60.0, 20.0, "Outros"), "O2": (2.0, 90.0, 80.0, 0.0, "Kit/Duplinha"),
                   "O3": (3.0, 120.0, 60.0, 16.0, "Kit/Duplinha"), "O5": (1.0, 0.0, 0.0, 0.0, "Outros"),
                   "O6": (2.0, 80.0, 60.0, 0.0, "Regular")}


def test_brands_and_kits(shop):
    enriched, costs = shop
    brands = {r["brand"]: (r["net"], r["stock"], r["action"])
              for r in profitability.brand_profitability(enriched, costs.brands).collect()}
    assert brands == {"Beta": (270.0, 12, "\U0001f4ca Manter"), "Alfa": (210.0, 1, "✅ Ampliar"),
                      "": (20.0, 0, "✅ Ampliar")}
    kits = profitability.kit_profitability(enriched, costs.skus).collect()
    assert [(r["sku"], r["action"]) for r in kits] == [("K1", "✅ Replicar")]


def test_marketing_views(shop):
    enriched, _ = shop
    assert {r["day"]: r["net"] for r in pnl.daily_sales(enriched).collect()} == {5: 210.0, 6: 80.0, 7: 120.0, 10: 90.0}
    assert {r["channel"]: (r["net"], r["orders"]) for r in marketing.channel_performance(enriched).collect()} == {
        "Instagram": (290.0, 2), "WhatsApp": (120.0, 1), "Orgânico/Direto": (90.0, 1)}
    rows = orders.order_summary(enriched)
    assert {r["payment_method"]: (r["net"], r["orders"]) for r in orders.payment_mix(rows).collect()} == {
        "Pix": (330.0, 3), "Visa": (170.0, 2)}
    assert [(r["coupon_group"], r["net"]) for r in orders.top_coupons(rows).orderBy("rank").collect()] == [
        ("FRETE0", 210.0), ("BonifiQ 10%", 90.0)]
    assert [(r["state"], r["net"]) for r in orders.top_states(rows).orderBy("rank").collect()] == [
        ("SP", 330.0), ("RJ", 90.0), ("MG", 80.0), ("BA", 0.0)]


def test_audits(shop):
    enriched, _ = shop
    mix = {r["cost_source"]: r["lines"] for r in audit.cost_source_mix(enriched).collect()}
    assert sum(mix.values()) == 8
    giveaways = audit.campaign_giveaways(enriched).collect()
    assert [(r["order_id"], r["sku"], r["cost"]) for r in giveaways] == [("O2", "B2", 30.0)]


def test_statement_and_bridge(shop):
    summary = pnl.pnl_summary(shop[0])
    assert [(r["value"], r["share"] and round(r["share"], 6)) for r in pnl.pnl_statement(summary).orderBy("position").collect()] == [
        (595.0, None), (95.0, 0.159664), (500.0, None), (260.0, 0.52), (30.0, None), (240.0, 0.48)]
    assert [(r["step"], r["value"], r["measure"]) for r in pnl.pnl_bridge(summary).orderBy("position").collect()] == [
        ("RB", 595.0, "absolute"), ("-Descontos", -95.0, "relative"), ("RL", 500.0, "total"),
        ("-Custo", -260.0, "relative"), ("Lucro", 240.0, "total")]


def test_ranked_lists(shop):
    enriched, costs = shop
    brands = marketing.top_brands(profitability.brand_profitability(enriched, costs.brands))
    assert [(r["rank"], r["brand"], r["net"]) for r in brands.orderBy("rank").collect()] == [
        (1, "Beta", 270.0), (2, "Alfa", 210.0), (3, "", 20.0)]
    kits = marketing.top_kits(profitability.kit_profitability(enriched, costs.skus)).collect()
    assert [(r["rank"], r["sku"], r["net"]) for r in kits] == [(1, "K1", 190.0)]
    guide = purchase.purchase_guide(enriched, costs.skus)
    assert [(r["position"], r["sku"], r["suggestion"]) for r in purchase.purchase_list(guide).orderBy("position").collect()] == [
        (1, "A1", 15.0), (2, "Z9", 6.0)]
    assert [r["sku"] for r in purchase.purchase_list(guide, ("\U0001f7e1 MÉDIA",)).collect()] == ["B2"]


def test_uncosted_products(shop):
    assert [tuple(r) for r in audit.uncosted_products(shop[0]).collect()] == [("Z9", 1, 2.0, 20.0, 1)]


def test_period_reports(shop):
    """Days 6 and 7 hold B2 of O6 and both lines of O3."""
    enriched, costs = shop
    days = period.day_window(period.daily_groups(enriched), 6, 7)
    products = profitability.product_profitability(days, costs.skus).collect()
    assert {r["sku"]: (r["quantity"], r["net"], r["cost"]) for r in products} == {
        "B2": (2.0, 80.0, 60.0), "K1": (1.0, 100.0, 60.0), "Z9": (2.0, 20.0, 0.0)}
    assert {r["brand"]: r["net"] for r in profitability.brand_profitability(days, costs.brands).collect()} == {
        "Beta": 180.0, "": 20.0}
    assert [(r["sku"], r["net"]) for r in profitability.kit_profitability(days, costs.skus).collect()] == [("K1", 100.0)]
    # The rate is per day up to the last kept one: 2 units of B2 in 7 days make 8.57 in 30.
    guide = {r["sku"]: r["projection"] for r in purchase.purchase_guide(days, costs.skus).collect()}
    assert abs(guide["B2"] - 60 / 7) < 0.51 and set(guide) == {"B2", "K1", "Z9"}


def test_months_are_local_and_undated_lines_have_none(spark, shop):
    rows = [("O1", "2026-06-01 01:00:00Z", "10,00"), ("O2", "2026-06-01 12:00:00Z", "7,00"), ("O3", "soon", "5,00")]
    raw = order_lines(spark, [{"order_id": o, "created_raw": t, "sku_raw": "Q", "quantity": "1", "line_total": n}
                              for o, t, n in rows])
    months = pnl.monthly_pnl(enrich_lines(conform_export(raw), cost_lookups(shop[1])))
    assert {str(r["month"])[:7]: (r["net"], r["orders"]) for r in months.collect()} == {
        "2026-05": (10.0, 1), "2026-06": (7.0, 1)}


def test_prime_campaign(spark, shop):
    names = ["Frete, c&g COMPRE kit e cliente prime!", "Cliente Prime", None]
    raw = order_lines(spark, [{"order_id": "O", "discount_names": n} for n in names])
    lines = enrich_lines(conform_export(raw), cost_lookups(shop[1]))
    assert [r["is_prime"] for r in lines.orderBy("seq").collect()] == [True, False, False]


def test_gift_codes(spark):
    sheet = promo_sheet(spark, [promo_row("BRINDESITE-0", "", ""), promo_row("Código", "Vigência", "Custo"),
                                promo_row(" brindesite-1 ", "", "0"), promo_row("BRINDESITE-1", "5", "1"),
                                promo_row("K1", "5", "1")])
    assert [r["sku_key"] for r in promo_gift_codes(sheet).collect()] == ["BRINDESITE-1"]


def test_large_and_fine_amounts_reach_the_reports(spark):
    """Amounts beyond twelve digits or with more than six decimals, and codes that look like a missing value."""
    lines = order_lines(spark, [
        {"order_id": "nan", "sku_raw": "A", "quantity": "2", "list_price": "1234567890123", "line_total": "1.234.567.890.123,50"},
        {"order_id": "B", "sku_raw": "A", "quantity": "3", "list_price": "0.0000004", "line_total": "0,0000004"},
        {"order_id": "C", "sku_raw": "A", "quantity": "2,5", "list_price": "10.10", "line_total": "123456789012345678"},
        {"order_id": "D", "sku_raw": " None "}, {"order_id": "E", "sku_raw": None}])
    costs = build_cost_tables(ledger(spark, [("A", "FATURAMENTO", "0,5", "1", "0", "")]), kit_lines(spark, ["Código;Almoxarifado;Custo unit. líquido"]),
                              promo_sheet(spark, []), overrides(spark, []))
    enriched = enrich_lines(conform_export(lines), cost_lookups(costs))
    got = {r["order_id"]: (r["gross"], r["net"], r["cost"]) for r in published_enriched(enriched).collect()}
    assert got == {"nan": (2469135780246.0, 1234567890123.5, 1.0), "B": (0.0000012, 0.0000004, 1.5),
                   "C": (25.25, 123456789012345678.0, 1.25), "D": (0, 0, 0), "E": (0, 0, 0)}
    assert {r["sku"] for r in enriched.collect()} == {"A", "None", ""}
    small = pnl.pnl_summary(enriched.where("order_id = 'B'")).first()
    assert (small["gross"], small["net"]) == (0.0000012, 0.0000004)
    assert pnl.pnl_summary(enriched).first()["net"] == 123458023580235801.5

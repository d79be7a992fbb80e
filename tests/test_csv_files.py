"""CSV exports written to a fresh folder and read back."""

import os
import tempfile

from marginflow.operators.cost_tables import build_cost_tables
from marginflow.operators.costing import cost_lookups
from marginflow.operators.enrich import conform_export, enrich_lines
from marginflow.plans import pnl
from marginflow.sources.csv_files import read_sales_csv, read_stock_csv

from helpers import kit_lines, overrides, promo_sheet

# Made-up export files in the shop's dialect: ';'-separated, byte-order mark, padded headers.
SALES = ("﻿Order;Creation Date;Status;Reference Code;SKU Name;Category Ids Sku;Quantity_SKU;SKU Value;"
         "SKU Total Price; UF \n"
         "O1;2026-05-05 15:00:00Z;invoiced;A1;Item A1;/1/20/;6;40,00;210,00;SP\n"
         "O1;2026-05-05 15:00:00Z;invoiced;A1;Item A1;/1/20/;6;40,00;200,00;SP\n"
         "O2;2026-05-06 15:00:00Z;Cancelado;A1;Item A1;/1/20/;1;40,00;40,00;\n")
STOCK = ("﻿Código;Almoxarifado;Custo unit. líquido;Saldo;Reservado\n"
         "A1;FATURAMENTO;9,00;2;1\nA1; FATURAMENTO ;10,00;2;0\n")


def test_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8") as fh:
        fh.write(SALES)
    with open(os.path.join(folder, "stock.csv"), "w", encoding="utf-8") as fh:
        fh.write(STOCK)
    sales = read_sales_csv(spark, os.path.join(folder, "sales.csv"))
    rows = sales.orderBy("seq").collect()
    assert [(r["order_id"], r["line_total"], r["state"], r["coupon"]) for r in rows] == [
        ("O1", "210,00", "SP", ""), ("O1", "200,00", "SP", ""), ("O2", "40,00", "", "")]
    stock = read_stock_csv(spark, os.path.join(folder, "stock.csv"))
    assert [r["brand"] for r in stock.collect()] == ["", ""]
    costs = build_cost_tables(stock, kit_lines(spark, ["Código;Almoxarifado;Custo unit. líquido"]),
                              promo_sheet(spark, []), overrides(spark, []))
    enriched = enrich_lines(conform_export(sales), cost_lookups(costs))
    summary = pnl.pnl_summary(enriched).first()
    # The later billing row sets the cost (10), the cancelled order drops out.
    assert (summary["net"], summary["cost"], summary["orders"]) == (410.0, 120.0, 1)

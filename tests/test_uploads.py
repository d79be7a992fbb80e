"""Uploaded CSV files, the cost update they bring, and orders compared between sources."""

import csv
import json

import pytest

from marginflow import jobs
from marginflow.plans import profitability
from marginflow.sources import uploads
from marginflow.sources.tables import CSV_LINES, ORDER_DOCS

from helpers import order_lines

# Made-up uploads: other column order, quotes, an empty line, a short record, a padded header.
SALES_FILES = [
    (0, "a.csv", "﻿Order; Creation Date ;Reference Code;SKU Total Price;Other"),
    (1, "a.csv", '1-01;2026-05-05 15:00:00Z; A1 ;"1.234,50";x'),
    (2, "a.csv", ""),
    (3, "a.csv", "1-02;5/6/2026 09:05"),
    (4, "b.csv", '"SKU Name";"Order";"Installments"'),
    (5, "b.csv", '"Kit ""novo""; azul";"1-03";"3"'),
    (6, "b.csv", '"Kit ""novo""; azul";"1-03";"3"'),
]
STOCK_FILES = [
    (0, "old.csv", "Código;Almoxarifado;Custo unit. líquido;Saldo;Reservado"),
    (1, "old.csv", "A1;FATURAMENTO;10,00;5;1"),
    (2, "new.csv", "MARP_NOM;Código;Almoxarifado;Custo unit. líquido;Saldo;Reservado"),
    (3, "new.csv", "Alfa;A1;FATURAMENTO;12,00;7;0"),
    (4, "new.csv", "Beta;A1; FATURAMENTO ;13,00;1;0"),
    (5, "new.csv", "Alfa;;FATURAMENTO;2,00;1;0"),
    (6, "new.csv", "Alfa;Z9;AVARIA;2,00;1;0"),
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(SALES_FILES, CSV_LINES).write.parquet(f"{tmp_path}/order_lines_csv.parquet")
    spark.createDataFrame(STOCK_FILES, CSV_LINES).write.parquet(f"{tmp_path}/stock_ledger_csv.parquet")
    return str(tmp_path)


def test_sales_files_are_loaded_once(spark, folder):
    for _ in range(2):
        stored = jobs.sales_csv_ingest(spark, folder, store=f"{folder}/store")
        rows = {r["seq"]: r for r in stored.collect()}
        assert stored.count() == 4 and set(rows) == {1, 3, 5, 6}
    assert stored.columns[:3] == ["seq", "file_id", "order_id"] and stored.columns[-1] == "order_date"
    assert (rows[1]["sku"], rows[1]["line_total"], str(rows[1]["order_date"])) == ("A1", 1234.5, "2026-05-05")
    assert (rows[3]["order_id"], rows[3]["sku"], rows[3]["line_total"]) == ("1-02", "", 0.0)
    assert (rows[5]["sku_name"], rows[5]["installments"], rows[5]["order_date"]) == ('Kit "novo"; azul', 3, None)


def test_empty_upload(spark):
    assert uploads.sales_records(spark.createDataFrame([], CSV_LINES)).count() == 0


def test_cost_update(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.cost_update_impact(spark, folder).collect()
    total = jobs.pnl_summary(spark, folder).first()
    assert sum(r["net"] for r in rows) == pytest.approx(total["net"])
    assert sum(r["cost_before"] for r in rows) == pytest.approx(total["cost"])
    # An unchanged ledger changes nothing.
    costs = jobs.load_cost_tables(spark, folder)
    same = jobs.reconcile.cost_update_impact(jobs.enriched_lines(spark, folder), costs.skus).collect()
    assert all(r["cost_before"] == pytest.approx(r["cost_after"]) for r in same)


def test_orders_compared_between_sources(spark):
    export = order_lines(spark, [
        {"order_id": "1", "sku_raw": "A", "status": "invoiced", "line_total": "5,00"},
        {"order_id": "1", "sku_raw": "A", "status": " invoiced ", "line_total": "10,00"},
        {"order_id": "2", "sku_raw": "A", "status": None, "line_total": "1,00"},
        {"order_id": "3", "sku_raw": "A", "status": "invoiced", "line_total": "1,00"}])
    docs = [{"orderId": "1", "status": "Canceled", "items": [{"refId": "A", "quantity": 2, "sellingPrice": 500}]},
            {"orderId": "2", "status": "invoiced", "items": [{"refId": "A", "quantity": 1, "sellingPrice": 900}]},
            {"orderId": "2", "status": "invoiced"}, {"orderId": "4", "status": "canceled"}]
    landed = spark.createDataFrame([(i, None, json.dumps(d)) for i, d in enumerate(docs)], ORDER_DOCS)
    rows = {tuple(r) for r in jobs.reconcile.reconcile_orders(export, landed).collect()}
    assert rows == {("1", "invoiced", "Canceled", 10.0, 10.0, True, False), ("2", "", "invoiced", 1.0, 0.0, False, True),
                    ("3", "invoiced", None, 1.0, None, False, False), ("4", None, "canceled", None, 0.0, False, False)}


def test_large_amounts_are_read(spark, tmp_path):
    order_lines(spark, [{"order_id": "1", "line_total": "1234567890123"}]).write.parquet(f"{tmp_path}/order_lines.parquet")
    assert jobs.parse_amounts(spark, str(tmp_path)).first()["line_total"] == 1234567890123.0


def test_margin_equal_to_the_mean_reaches_it(spark):
    # Margins 1/6, 1/2 and 1/3: the third equals their mean.
    rows = [("A", 6, 5), ("B", 2, 1), ("C", 3, 2)]
    lines = spark.createDataFrame(rows, "sku string, n int, c int").selectExpr(
        "sku", "sku AS sku_name", "'Regular' AS category", "'' AS brand", "false AS is_gift",
        "CAST(1 AS decimal(18,6)) AS quantity", "CAST(n AS decimal(18,6)) AS gross", "CAST(n AS decimal(18,6)) AS net",
        "CAST(c AS decimal(18,6)) AS cost")
    stock = spark.createDataFrame([], "sku string, available decimal(18,6)")
    actions = {r["sku"]: r["action"] for r in profitability.product_profitability(lines, stock).collect()}
    assert actions == {"A": "📊 Manter", "B": "✅ Replicar", "C": "✅ Replicar"}


@pytest.mark.parametrize("table,read", [("order_lines_csv", uploads.sales_records), ("stock_ledger_csv", uploads.stock_records)])
def test_fields_equal_a_csv_reader(spark, data_dir, table, read):
    lines = spark.read.schema(CSV_LINES).parquet(f"{data_dir}/odd/{table}.parquet")
    headers = uploads.SALES_HEADERS if table == "order_lines_csv" else uploads.STOCK_HEADERS
    names, want = {}, {}
    for r in lines.orderBy("seq").collect():
        fields = next(csv.reader([r["line"].replace("﻿", "")], delimiter=";"), [])
        if fields and r["file_id"] not in names:
            names[r["file_id"]] = [f.strip() for f in fields]
        elif fields:
            record = dict(zip(names[r["file_id"]], fields))
            want[r["seq"]] = [record.get(h, "") for h in headers]
    got = {r["seq"]: [r[c] for c in headers.values()] for r in read(lines).collect()}
    assert got == want

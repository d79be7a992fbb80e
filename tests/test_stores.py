"""Stores and snapshots: reruns replace, round trips keep every row."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from marginflow import jobs
from marginflow.operators import order_store
from marginflow.operators.enrich import conform_export, write_order_store
from marginflow.session import shared_dir
from marginflow.sources.tables import SCHEMAS, read_table


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def versions_of(spark, root):
    return order_store.order_table(spark, root).snapshot()[0]


def test_order_store_rerun_replaces(spark, data_dir):
    folder = f"{data_dir}/odd"
    typed = conform_export(read_table(spark, folder, "order_lines"))
    store = tempfile.mkdtemp(prefix="store-test-") + "/lines"
    first = write_order_store(typed, store).count()
    second = write_order_store(typed, store)
    assert second.count() == first == read_table(spark, folder, "order_lines").count()
    assert same_rows(second.select("seq"), read_table(spark, folder, "order_lines").select("seq"))


def test_dashboard_report_set(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="dashboard-test-") + "/reports"
    index = {r["report"]: r for r in jobs.dashboard_report_set(spark, folder, out=out).collect()}
    assert len(index) == 19 and index["pnl_summary"]["rows"] == 1
    # The lines are saved by column, so that each report reads only its own.
    assert spark.read.parquet(f"{shared_dir(spark)}/enriched-lines-*").select("net").count() > 0
    written = spark.read.parquet(index["pnl_summary"]["path"]).first()
    assert written == jobs.pnl_summary(spark, folder).first()
    products = spark.read.parquet(index["product_profitability"]["path"])
    assert same_rows(products, jobs.product_profitability(spark, folder))


def test_merging_in_pieces_or_again_gives_one_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    uploads = order_store.upload_versions(read_table(spark, folder, "order_lines_csv"))
    export = order_store.export_versions(read_table(spark, folder, "order_lines"))
    docs = order_store.document_versions(read_table(spark, folder, "order_docs"))
    whole, pieces = (order_store.order_table(spark, tempfile.mkdtemp(prefix="store-test-")) for _ in range(2))
    for rows in (uploads, export, docs):
        whole.merge(rows)
    for rows in (docs.where("src_seq % 2 = 1"), export, docs, uploads.drop("origin"), uploads,
                 export.where("src_seq % 3 = 0")):
        pieces.merge(rows)
    once, again = (order_store.published_orders(t.current()) for t in (whole, pieces))
    assert once.select("order_id", "sku_raw").distinct().count() == once.count() == again.count()
    assert same_rows(once.drop("origin"), again.drop("origin"))
    sources = {r["source"]: r for r in once.groupBy("source").agg(
        F.count("origin").alias("origin"), F.count("shipping_list_price").alias("price"),
        F.count("ingested_at").alias("ingested"), F.count("landed_at").alias("landed"), F.count("*").alias("rows")).collect()}
    assert sources["upload"]["origin"] > 0 and sources["upload"]["price"] > 0 and sources["upload"]["ingested"] == 0
    assert sources["export"]["origin"] == 0 and sources["export"]["ingested"] == sources["export"]["rows"]
    assert sources["document"]["landed"] == sources["document"]["rows"] and sources["document"]["price"] == 0


def test_all_sources_fill_a_new_order_table_in_one_merge(spark):
    folder, store = (tempfile.mkdtemp(prefix="store-test-") for _ in range(2))
    # Made-up orders: A comes from a file and the export, B from a document alone.
    rows = {"order_lines_csv": [(0, "f", "Order;Reference Code;Origin"), (1, "f", "A;X;Site"), (2, "f", "C;X;Site")],
            "order_lines": [(0, "A", *[None] * (len(SCHEMAS["order_lines"]) - 2))],
            "order_docs": [(0, datetime(2026, 1, 1), '{"orderId": "B", "items": [{"refId": "Y"}]}')]}
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    stored = {(r["order_id"], r["sku_raw"], r["source"], r["origin"])
              for r in jobs.unified_order_store(spark, folder, store).collect()}
    assert stored == {("A", "X", "upload", "Site"), ("C", "X", "upload", "Site"), ("A", "", "export", None),
                      ("B", "Y", "document", None)}
    assert versions_of(spark, store) == 1


def test_live_dashboard_resumes_and_counts_nothing_twice(spark, data_dir):
    folder, store = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="store-test-")
    first = jobs.live_dashboard(spark, folder, store=store).collect()
    assert len(first) == 19
    assert versions_of(spark, f"{store}/lines") <= 3  # files with the export, documents, and parts joined once at most
    assert sorted(jobs.live_dashboard(spark, folder, store=store).collect()) == sorted(first)
    unified = jobs.unified_order_store(spark, folder)
    assert same_rows(unified, order_store.published_orders(order_store.order_table(spark, f"{store}/lines").current()))

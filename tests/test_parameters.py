"""Parameter paths of the ranking and time-window helpers."""

import datetime

import pytest
from pyspark.sql import functions as F
from marginflow.plans import marketing, windows

from helpers import order_lines


def test_top_products_measures_and_filters(spark):
    rows = [("A", "a", "Regular", "B1", 5.0, 100.0, 40.0, 0.4, "✅ Replicar", 1),
            ("B", "b", "Atacado", "B1", 9.0, 90.0, 60.0, 0.66, "\U0001f4ca Manter", 2),
            ("C", "c", "Regular", "B2", 1.0, 100.0, 10.0, 0.1, "⚠️ Revisar", 0)]
    products = spark.createDataFrame(rows, "sku string, sku_name string, category string, brand string, "
                                           "quantity double, net double, profit double, margin double, "
                                           "action string, stock bigint")
    by_net = [r["sku"] for r in marketing.top_products(products).orderBy("rank").collect()]
    assert by_net == ["A", "C", "B"]  # ties on net broken by code
    by_qty = [r["sku"] for r in marketing.top_products(products, by="quantity", k=2).orderBy("rank").collect()]
    assert by_qty == ["B", "A"]
    regular = marketing.top_products(products, categories=("Regular",), actions=("✅ Replicar",)).collect()
    assert [(r["rank"], r["sku"]) for r in regular] == [(1, "A")]
    with pytest.raises(ValueError):
        marketing.top_products(products, by="cost")


def test_window_presets(spark):
    # 2026-05-01 02:00 UTC is still 30 April in São Paulo (UTC-3).
    as_of = F.lit(datetime.datetime(2026, 5, 1, 2, 0)).cast("timestamp")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    today_start, _ = windows.window_bounds("today", as_of)
    month_start, _ = windows.window_bounds("month", as_of)
    row = spark.range(1).select(today_start.alias("t"), month_start.alias("m")).first()
    assert row["t"] == datetime.datetime(2026, 4, 30, 3, 0)
    assert row["m"] == datetime.datetime(2026, 5, 1, 0, 0)
    with pytest.raises(ValueError):
        windows.window_bounds("week", as_of)


def at(*clock):
    return F.lit(datetime.datetime(2026, 5, *clock)).cast("timestamp")


def documents(spark, rows):
    """Made-up order documents: (order id, creation time), one item each."""
    doc = '{"orderId": "%s", "creationDate": "%s", "items": [{"refId": "A", "quantity": 1, "sellingPrice": 100}]}'
    return spark.createDataFrame([(i, datetime.datetime(2026, 5, 9), doc % r) for i, r in enumerate(rows)],
                                 "seq long, landed_at timestamp, doc string")


def test_table_freshness(spark):
    written = datetime.datetime(2026, 5, 1, 10, 0)
    lines = order_lines(spark, [{"order_id": "A", "ingested_at": written, "status": "Cancelado"},
                                {"order_id": "A", "ingested_at": written - datetime.timedelta(hours=5)},
                                {"order_id": "B", "ingested_at": written}])
    old = windows.table_freshness(lines, at(2, 11, 30)).first()
    assert (old["rows"], old["orders"], old["last_ingested"], old["age_min"], old["is_live"]) == (3, 2, written, 1530.0, False)
    assert windows.table_freshness(lines, at(1, 10, 9)).first()["is_live"]
    assert not windows.table_freshness(lines, at(1, 10, 10)).first()["is_live"]


def test_created_window_includes_its_bounds(spark):
    times = ["2026-05-01 10:00:00Z", "2026-05-01 09:59:59Z", "2026-05-02 10:00:00Z", "2026-05-02 10:00:01Z", "never"]
    lines = order_lines(spark, [{"order_id": "O", "created_raw": t} for t in times])
    found = windows.created_window_lines(lines, at(1, 10, 0), at(2, 10, 0))
    assert sorted(r["seq"] for r in found.collect()) == [0, 2]


def test_lookback_newest_orders_and_todays_lines(spark):
    docs = documents(spark, [("A", "2026-05-01T11:44:00Z"), ("B", "2026-05-01T11:46:00Z"), ("C", "2026-05-01T12:30:00Z"),
                             ("B", "2026-05-01T11:47:00Z"), ("D", "2026-05-01T02:59:00Z"), ("E", "?")])
    lines = windows.incremental_lookback(docs, at(1, 12, 0), at(1, 12, 10))
    assert sorted(r["seq"] for r in lines.collect()) == [1, 3]  # every version counts
    newest = windows.newest_orders(docs, at(1, 0, 0), at(1, 23, 0), k=2).orderBy("rank").collect()
    assert [(r["order_id"], r["seq"]) for r in newest] == [("C", 2), ("B", 3)]
    # 02:59 UTC is still the day before in São Paulo.
    today = windows.todays_versions(docs, at(1, 12, 0)).collect()
    assert sorted(r["order_id"] for r in today) == ["A", "B", "B"]

"""Laws that must hold on the shop's own tables, including the odd copy with
nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from marginflow import jobs
from marginflow.operators.enrich import conform_export, exclude_cancelled
from marginflow.plans import audit, marketing, pnl
from marginflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_cost_lookups_keep_line_count(spark, folder):
    raw = read_table(spark, folder, "order_lines")
    kept = exclude_cancelled(conform_export(raw)).count()
    enriched = jobs.enriched_lines(spark, folder)
    assert enriched.count() == kept
    assert enriched.select("seq").distinct().count() == kept


def test_nets_add_up(spark, folder):
    enriched = jobs.enriched_lines(spark, folder).persist()
    total = pnl.pnl_summary(enriched).first()
    by_day = pnl.daily_sales(enriched).agg(F.sum("net")).first()[0]
    by_channel = marketing.channel_performance(enriched).agg(F.sum("net")).first()[0]
    assert by_day == pytest.approx(total["net"]) and by_channel == pytest.approx(total["net"])
    giveaways = audit.campaign_giveaways(enriched).agg(F.sum("cost")).first()[0] or 0.0
    assert giveaways == pytest.approx(total["giveaway_cost"])
    mix = audit.cost_source_mix(enriched).agg(F.sum("lines")).first()[0]
    assert mix == enriched.count()
    enriched.unpersist()


def test_repartitioning_changes_nothing(spark, folder):
    base = jobs.pnl_summary(spark, folder).first()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = jobs.pnl_summary(spark, folder).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == again


def test_rejects_and_good_documents_partition_the_table(spark, folder):
    docs = read_table(spark, folder, "order_docs")
    rejects = jobs.document_rejects(spark, folder).select("seq")
    good = jobs.order_document_totals(spark, folder).select("seq")
    assert rejects.count() + good.count() == docs.count()
    assert rejects.intersect(good).count() == 0

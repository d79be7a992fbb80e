"""Documents with odd fields stay good, and the stream reads tables of many files.

All documents here are made up for the tests.
"""

import datetime

import pytest

from marginflow import jobs
from marginflow.session import run_dir, shared_dir
from marginflow.sources.kit_file import kit_file_records
from marginflow.sources.tables import ORDER_DOCS

NOW = datetime.datetime(2026, 5, 1)


def landed(spark, docs):
    return spark.createDataFrame([(k, NOW, d) for k, d in enumerate(docs)], ORDER_DOCS)


def test_stream_reads_every_file_of_a_table(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    folder = run_dir(spark, "many-files")
    spark.read.parquet(f"{source}/order_docs.parquet").repartition(3).write.parquet(f"{folder}/order_docs.parquet")
    many, one = jobs.order_stream_sync(spark, folder), jobs.order_stream_sync(spark, source)
    assert many.count() == one.count() > 0 and many.exceptAll(one).count() == 0


def test_unknown_kit_header_is_an_error(spark):
    lines = spark.createDataFrame([(0, "a;b;c;d"), (1, "1;2;3;4")], "seq long, line string")
    with pytest.raises(ValueError, match="header"):
        kit_file_records(lines)


def test_shared_folder_must_be_named_on_a_cluster():
    class Context:
        master = "spark://somewhere:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())

"""Uploaded CSV files kept as a table of text lines: ``seq, file_id, line``.

A file's first line that is not empty is its header; column order and extra
columns may vary by file.  Fields are separated by ``;`` with double quotes
around texts that need them (doubled inside).  Every other line that is not
empty is a record; fields that a record or its file lacks are ''.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.text import ident, sql_str, strip_ws_sql
from marginflow.session import run_dir
from marginflow.sources.csv_files import SALES_HEADERS, STOCK_HEADERS


def fields_sql(line: str) -> str:
    """SQL text of one line's fields as an array of unquoted texts."""
    parts = f"""regexp_extract_all(concat(';', {line}), r';("(?:[^"]++|"")*+"[^;]*|[^;]*)', 1)"""
    return (f"transform({parts}, f -> CASE WHEN f LIKE '\"%' "
            f"THEN replace(regexp_replace(f, r'^\"((?:[^\"]++|\"\")*+)\"', '$1'), '\"\"', '\"') ELSE f END)")


def file_columns(lines: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Each file's header line number and where its named columns stand (-1: nowhere).

    The result, one row per file, is written to the shared folder, so Spark
    knows its size when it chooses how to join it with the lines.
    """
    first = lines.where("line != ''").groupBy("file_id").agg(
        F.min("seq").alias("header_seq"), F.min_by("line", "seq").alias("header"))
    names = first.selectExpr("file_id", "header_seq",
                             f"transform({fields_sql(r'''replace(header, '﻿', '')''')}, "
                             f"n -> {strip_ws_sql('n')}) AS names")
    places = names.selectExpr("file_id AS header_file", "header_seq", "names", *[
        f"CAST(array_position(names, {sql_str(name)}) - 1 AS int) AS at_{column}" for name, column in headers.items()])
    path = run_dir(lines.sparkSession, "file-columns")
    places.write.parquet(path)
    return lines.sparkSession.read.schema(places.schema).parquet(path)


def other_columns(names: list[str], headers: dict[str, str]) -> dict[str, str]:
    """Table columns for header names that ``headers`` lacks: in lower case, words joined by underscores."""
    columns, taken = {}, set(headers.values()) | {"seq", "file_id", "ingested_at", ""}
    for name in sorted(set(names) - set(headers)):
        plain = re.sub(r"\W+", "_", name.lower()).strip("_")
        if plain not in taken:
            columns[name] = plain
            taken.add(plain)
    return columns


def records(lines: DataFrame, headers: dict[str, str], others: bool = False) -> DataFrame:
    """One row per record with ``seq``, ``file_id`` and the named columns as text.

    With ``others``, the files' further columns follow, null where a file lacks them.
    """
    places, more = file_columns(lines, headers), {}
    if others:  # a handful of names, however many records there are
        more = other_columns([r["name"] for r in places.select(F.explode("names").alias("name")).distinct().collect()],
                             headers)
    split = (lines.where("line != ''").join(places, F.col("file_id") == F.col("header_file")).where("seq > header_seq")
             .withColumn("fields", F.expr(fields_sql("line"))))
    return split.selectExpr(
        "seq", "file_id", *[f"coalesce(get(fields, at_{c}), '') AS {c}" for c in headers.values()],
        *[f"CASE WHEN array_contains(names, {sql_str(n)}) THEN "
          f"coalesce(get(fields, CAST(array_position(names, {sql_str(n)}) - 1 AS int)), '') END AS {ident(c)}"
          for n, c in more.items()])


def sales_records(lines: DataFrame, others: bool = False) -> DataFrame:
    """Uploaded sales exports as raw order lines with their ``file_id`` and, if wanted, the files' ``others`` columns."""
    return records(lines, SALES_HEADERS, others).withColumn("ingested_at", F.lit(None).cast("timestamp"))


def stock_records(lines: DataFrame) -> DataFrame:
    """Uploaded stock ledgers as raw ledger rows with their ``file_id``; no brand column gives ''."""
    return records(lines, STOCK_HEADERS)


def newest_file(lines: DataFrame):
    """The file that holds the greatest ``seq``, as a scalar subquery."""
    return lines.agg(F.max_by("file_id", "seq").alias("file_id")).scalar()

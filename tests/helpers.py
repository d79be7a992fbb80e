"""Builders of small raw tables for tests; every row is made up for the test."""

from marginflow.sources.tables import (COST_OVERRIDES, KIT_COST_LINES, ORDER_LINES, PROMO_SHEET,
                                       STOCK_LEDGER)

LINE_FIELDS = [f.name for f in ORDER_LINES.fields]


def order_lines(spark, rows):
    """Order-line rows from dicts; missing text columns are '' and seq follows the list."""
    out = []
    for i, r in enumerate(rows):
        rec = {c: "" for c in LINE_FIELDS}
        rec.update({"seq": i, "ingested_at": None})
        rec.update(r)
        out.append(tuple(rec[c] for c in LINE_FIELDS))
    return spark.createDataFrame(out, ORDER_LINES)


def ledger(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], STOCK_LEDGER)


def kit_lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), KIT_COST_LINES)


def promo_sheet(spark, rows, sheet="s1"):
    return spark.createDataFrame([(i, sheet, r) for i, r in enumerate(rows)], PROMO_SHEET)


def promo_row(code, validity, cost):
    cells = [""] * 23
    cells[2], cells[9], cells[22] = code, validity, cost
    return cells


def overrides(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(i, k, v, Decimal(str(c))) for i, (k, v, c) in enumerate(rows)],
                                 COST_OVERRIDES)

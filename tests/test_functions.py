from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginflow.functions.amounts import parse_amount
from marginflow.functions.labels import category_of, channel_of, coupon_group_of, is_cancelled, is_gift_of
from marginflow.functions.timeparse import add_created_parts
from marginflow.functions.validity import validity_days


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


AMOUNTS = [
    ("R$ 1.234,56", "1234.56"), ("1,234.56", "1234.56"), ("1234,56", "1234.56"),
    ("1.234", "1.234"), ("1,234", "1.234"), ("R$ -5,00", "-5"), ("1e3", "1000"),
    ("-R$ 5,00", "0"), ("1.234.567", "0"), ("1,234,567", "0"), ("abc", "0"), ("-", "0"),
    ("nan", "0"), ("None", "0"), ("", "0"), (None, "0"), ("NaN", "0"), ("inf", "0"), ("1_0", "0"),
    ("- 5,00", "0"), ("2,0", "2"), ("\x0012,50", "12.5"), (" 7 ", "7"),
]


def test_parse_amount_vectors(spark):
    got = one_column(spark, [a for a, _ in AMOUNTS], parse_amount)
    assert got == [Decimal(e) for _, e in AMOUNTS]


TIMES = [
    ("2026-05-01 02:30:00Z", "2026-04-30", 30),
    ("2026-05-01T03:00:00.1234567+00:00", "2026-05-01", 1),
    ("2026-05-01", "2026-04-30", 30),
    ("05/06/2026 10:00", "2026-05-06", 6),
    ("13/06/2026 10:00", "2026-06-13", 13),
    ("1998-01-15 02:30:00", "1998-01-15", 15),
    ("", None, 0), ("junk", None, 0), (None, None, 0), ("2026-02-30", None, 0),
    (" 2026-05-01T00:00:00-03:00 ", "2026-05-01", 1),
]


def test_localize_vectors(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TIMES)], "i int, c string")
    rows = add_created_parts(df, "c").orderBy("i").collect()
    got = [(str(r["order_date"]) if r["order_date"] else None, r["day"]) for r in rows]
    assert got == [(d, day) for _, d, day in TIMES]


def test_fraction_truncated_to_micros(spark):
    df = spark.createDataFrame([("2026-05-01T10:00:00.9999999Z",)], "c string")
    row = add_created_parts(df, "c").select(F.unix_micros("created_ts").alias("us")).first()
    assert row["us"] % 1_000_000 == 999_999


def test_category_vectors(spark):
    cases = [("8/458", "Kit/Duplinha"), ("/4/248/8/485/", "Kit/Duplinha"), ("/8/486/", "Atacado"),
             ("/4/248/", "Outlet"), ("/18/458/", "Regular"), ("", "Outros"), (None, "Outros"),
             ("nan", "Outros"), ("8/457", "Atacado")]
    assert one_column(spark, [c for c, _ in cases], category_of) == [e for _, e in cases]


def test_channel_vectors(spark):
    cases = [("IG", "Instagram"), (" ig ", "Instagram"), ("crm-intagram", "Instagram"),
             ("crm-instagram", "crm-instagram"), ("yc", "YouTube"), ("btg", "BTG360"),
             ("crmvenda", "CRM-Vendas"), ("undefined", "Orgânico/Direto"), ("Undefined", "Undefined"),
             ("Google", "Google"), ("", "Orgânico/Direto"), (None, "Orgânico/Direto"),
             ("nan", "Orgânico/Direto"), ("WhatsApp", "WhatsApp")]
    assert one_column(spark, [c for c, _ in cases], channel_of) == [e for _, e in cases]


def test_coupon_vectors(spark):
    cases = [("frete 0", "FRETE0"), ("bonifiq10x7", "BonifiQ 10%"), ("produto1234-a", "X (link produto)"),
             ("produto123-a", "PRODUTO123-A"), ("nan", ""), (" amiga20 ", "AMIGA20"), (None, ""),
             ("BONIFIQ15AB", "BonifiQ 15%"), ("Frete0", "FRETE0")]
    assert one_column(spark, [c for c, _ in cases], coupon_group_of) == [e for _, e in cases]


def test_gift_and_cancel_flags(spark):
    assert one_column(spark, ["x-brindesite-2", "PRIMEA10", "BRINDE", None], is_gift_of) == [True, True, False, False]
    assert one_column(spark, ["Cancelado", "canceled", "cancellation-requested", "invoiced", "", None],
                      is_cancelled) == [True, True, True, False, False, False]


VALIDITY = [
    ("8 a 10", [8, 9, 10]), ("8à10", [8, 9, 10]), ("8 a 10 • 15", [8, 9, 10]), ("12 e 15", [12, 15]),
    ("12 e 15 e 20", [12, 15]), ("1 • x • 9", [1, 9]), ("5", [5]), ("28 a 2", []), ("x • y", []),
    ("forever", list(range(32))), ("PC", list(range(32))), ("", list(range(32))),
    ("6-7 Prime", list(range(32))), ("8 A 10", list(range(32))), ("5.0", list(range(32))),
    (None, list(range(32))),
]


@pytest.mark.parametrize("text,days", VALIDITY)
def test_validity_vectors(spark, text, days):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(validity_days("v")).first()[0] == days

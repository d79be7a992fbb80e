"""Every job with reference SQL gives the same rows as DuckDB on the same tables."""

import datetime
import math

import duckdb
import pytest

from marginflow import jobs, reference_sql

TABLES = ("order_lines", "order_docs", "listing_pages", "stock_ledger", "kit_cost_lines", "promo_sheet",
          "cost_overrides")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return float(v)
    return v


def key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6f}") for x in row)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference(spark, source, name):
    folder, con = source
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)
    res = con.execute(reference_sql.query_sql(name))
    assert [d[0] for d in res.description] == df.columns
    want = sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not all(same(x, y) for x, y in zip(g, w))]
    assert not bad, bad[:3]

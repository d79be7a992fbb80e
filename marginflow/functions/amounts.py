"""Money and quantity text in Brazilian or US notation, read as exact decimals.

The shop's exports mix ``1.234,56``, ``1,234.56``, ``R$ 1.234,56`` and junk.
Amounts are kept as decimals of up to 18 digits before and 12 after the mark, so that
sums do not depend on the order Spark adds partial results in; reports cast to double
at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginflow.functions.text import ident, strip_ws_sql

AMOUNT = "decimal(30,12)"
_COMMON = "decimal(18,6)"  # amounts whose products are exact in _PRODUCT
_PRODUCT = "decimal(38,12)"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount_sql(x: str, kind: str = AMOUNT) -> str:
    """SQL text reading one text expression as a number; junk gives 0.

    NUL characters and every ``R$`` are removed and the text is trimmed.  With
    both separators present, the later one is the decimal mark and the other
    is dropped; a lone ``,`` is the decimal mark; a lone ``.`` is kept, so
    ``1.234`` is 1.234.  The result must then be a plain number.  ``kind`` is
    the type returned; numbers beyond its range give 0.
    """
    s = strip_ws_sql(f"replace(replace({x}, '\\u0000', ''), 'R$', '')")
    # Comma last (or only commas): drop dots, comma becomes the point.
    # Otherwise (dot last, or no comma): drop commas.
    comma_last = f"contains({s}, ',') AND NOT contains(substring_index({s}, ',', -1), '.')"
    norm = f"(CASE WHEN {comma_last} THEN translate({s}, ',.', '.') ELSE translate({s}, ',', '') END)"
    return (f"coalesce(CASE WHEN {norm} RLIKE r'{_PLAIN_NUMBER}' THEN try_cast({norm} AS {kind}) END, "
            f"CAST(0 AS {kind}))")


def product_sql(a: str, b: str) -> str:
    """SQL text of the product of two amounts.

    It is exact where both have at most 12 digits before the mark and 6 after
    it; very large or fine amounts give the 15 leading digits.
    """
    narrow = [f"try_cast({x} AS {_COMMON})" for x in (a, b)]
    return (f"(CASE WHEN {narrow[0]} = {a} AND {narrow[1]} = {b} THEN CAST({narrow[0]} * {narrow[1]} AS {_PRODUCT}) "
            f"ELSE coalesce(try_cast(CAST({a} AS double) * CAST({b} AS double) AS {_PRODUCT}), "
            f"CAST({a} * 0 AS {_PRODUCT})) END)")


def parse_amount(col: str) -> Column:
    """Read one text column as a number (see ``parse_amount_sql``)."""
    return F.expr(parse_amount_sql(ident(col)))

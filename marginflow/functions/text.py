"""Text clean-up expressions shared by every reader.

Column functions in this package build Spark SQL expression text and parse it
once with ``F.expr``; a whole rule is one round trip to the JVM instead of
one per operator.  Helpers ending in ``_sql`` return the text, so rules can be
composed before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing value in the shop's exports.
MISSING_TEXTS = ("nan", "None")
# Every character of Unicode's white space.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def sql_str(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values) -> str:
    return ", ".join(sql_str(v) for v in values)


def ident(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def strip_ws_sql(x: str) -> str:
    """Trim leading and trailing white space of any Unicode kind."""
    return f"btrim({x}, {sql_str(WHITE_SPACE)})"


def blank_missing_sql(x: str) -> str:
    """Null, 'nan' and 'None' become ''; other texts are kept."""
    return f"(CASE WHEN {x} IS NULL OR {x} IN ({sql_list(MISSING_TEXTS)}) THEN '' ELSE {x} END)"


def strip_ws(col: str) -> Column:
    """Trim leading and trailing white space (any Unicode space, not only ' ')."""
    return F.expr(strip_ws_sql(ident(col)))


def blank_missing(col: str) -> Column:
    """Null, 'nan' and 'None' become ''; other texts are kept as they are."""
    return F.expr(blank_missing_sql(ident(col)))

"""Free-text validity of a cost rule, as the set of days of month it covers.

Cost rules are valid on days of month written as free text: ``8 a 10``,
``8à10``, ``12 e 15``, ``1 • x • 9``, ``5`` or ``forever``.  The calendar is
the array of days 0..31 the text covers (day 0 is the day of lines whose
creation time is unreadable).  First match wins:

1. blank, ``nan``, ``forever``, ``TRUE``, ``PC`` or ``-``: every day;
2. starts with ``N a M`` or ``N à M`` (spaces optional, lower case): N..M;
3. starts with ``N e M`` (spaces required): N and M;
4. contains ``•``: the parts that are whole numbers;
5. a whole number: that day;
6. anything else (``6-7 Prime``, ``8 A 10``, ``5.0``): every day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginflow.functions.text import ident, sql_list, strip_ws_sql
from marginflow.rules import DEFAULT_RULES, ShopRules

_RANGE = r"(?U)^([0-9]+)\s*[aà]\s*([0-9]+)"
_PAIR = r"(?U)^([0-9]+)\s+e\s+([0-9]+)"
_WHOLE = r"^[+-]?[0-9]+$"
LAST_DAY = 31


def validity_days_sql(validity: str, rules: ShopRules = DEFAULT_RULES) -> str:
    """SQL text of the ``array<int>`` of days (0..31) a validity text covers."""
    v = strip_ws_sql(validity)
    lo = f"try_cast(regexp_extract({v}, r'{_RANGE}', 1) AS bigint)"
    hi = f"try_cast(regexp_extract({v}, r'{_RANGE}', 2) AS bigint)"
    first = f"try_cast(regexp_extract({v}, r'{_PAIR}', 1) AS bigint)"
    second = f"try_cast(regexp_extract({v}, r'{_PAIR}', 2) AS bigint)"
    bullets = (f"transform(filter(split({v}, '•'), p -> {strip_ws_sql('p')} RLIKE r'{_WHOLE}'), "
               f"p -> try_cast({strip_ws_sql('p')} AS bigint))")
    covers = (
        f"CASE WHEN {v} IS NULL OR {v} IN ({sql_list(rules.always_valid)}) THEN true "
        f"WHEN {v} RLIKE r'{_RANGE}' THEN {lo} <= d AND d <= {hi} "
        f"WHEN {v} RLIKE r'{_PAIR}' THEN d = {first} OR d = {second} "
        f"WHEN instr({v}, '•') > 0 THEN array_contains({bullets}, CAST(d AS bigint)) "
        f"WHEN {v} RLIKE r'{_WHOLE}' THEN d = try_cast({v} AS bigint) "
        f"ELSE true END"
    )
    return f"filter(sequence(0, {LAST_DAY}), d -> coalesce({covers}, false))"


def validity_days(validity: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    """``array<int>`` of the days of month (0..31) a validity column covers."""
    return F.expr(validity_days_sql(ident(validity), rules))

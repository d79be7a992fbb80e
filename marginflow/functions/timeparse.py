"""Creation times from mixed text, as UTC instants and São Paulo local dates.

Accepted forms (after trimming):

* ``yyyy-MM-dd`` optionally followed by ``T`` or a space and ``HH:mm``,
  ``HH:mm:ss`` or ``HH:mm:ss.f`` (1 to 9 fraction digits), then optionally
  ``Z`` or an offset ``±HH:mm``; without a zone the text is UTC;
* ``M/d/yyyy`` with an optional `` HH:mm`` or `` HH:mm:ss``, month first, or
  day first when the first number exceeds 12.

Anything else, and impossible dates, give a null instant, a null date and day 0.
A regular expression checks the exact form; Spark's datetime parser then reads
the text with an explicit zone (``Z`` is appended when none is written), so
the instant does not depend on the session time zone, and fractions beyond
microseconds are truncated.  The local date is the instant's civil date in
the shop's zone, with historical offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginflow.functions.text import ident, sql_str, strip_ws_sql
from marginflow.rules import DEFAULT_RULES

_ISO = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
        r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
        r"(Z|[+-][0-9]{2}:[0-9]{2})?$")
_SLASH = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"
_ZONED = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

# Parser patterns; every text gets an explicit zone before parsing.
_ISO_FORMAT = "yyyy-MM-dd[['T'][ ]HH:mm[:ss[.SSSSSSSSS]]]XXX"
_MONTH_FIRST = "M/d/yyyy[ H:mm[:ss]]XXX"
_DAY_FIRST = "d/M/yyyy[ H:mm[:ss]]XXX"


def created_ts_sql(t: str, zoned_only: bool = False) -> str:
    """SQL text of the instant of an already trimmed creation text ``t``.

    With ``zoned_only`` only ISO-8601 text that carries ``Z`` or an offset
    is read (order documents' creation dates are read so).
    """
    zoned = f"{t} RLIKE r'{_ZONED}'"
    with_zone = f"concat({t}, CASE WHEN {zoned} THEN '' ELSE 'Z' END)"
    # The cast reads most texts, and much faster; it leaves dates without a time to the pattern.
    iso = f"coalesce(try_cast({with_zone} AS timestamp), try_to_timestamp({with_zone}, {sql_str(_ISO_FORMAT)}))"
    if zoned_only:
        return f"(CASE WHEN {t} RLIKE r'{_ISO}' AND {zoned} THEN {iso} END)"
    slash = (f"coalesce(try_to_timestamp(concat({t}, 'Z'), {sql_str(_MONTH_FIRST)}), "
             f"try_to_timestamp(concat({t}, 'Z'), {sql_str(_DAY_FIRST)}))")
    return f"(CASE WHEN {t} RLIKE r'{_ISO}' THEN {iso} WHEN {t} RLIKE r'{_SLASH}' THEN {slash} END)"


def local_date_sql(ts: str, zone: str = DEFAULT_RULES.local_zone) -> str:
    """The instant's civil date in ``zone`` (independent of the session zone)."""
    return f"to_date(convert_timezone(current_timezone(), {sql_str(zone)}, {ts}))"


def utc_wall_sql(ts: str) -> str:
    """The instant as a zone-free UTC wall time."""
    return f"convert_timezone(current_timezone(), 'UTC', {ts})"


def utc_text_sql(ts: str) -> str:
    """An instant as UTC text ``yyyy-MM-dd HH:mm:ssZ`` (fraction dropped)."""
    return f"concat(date_format({utc_wall_sql(ts)}, 'yyyy-MM-dd HH:mm:ss'), 'Z')"


def add_created_parts(df: DataFrame, source_sql: str, zone: str = DEFAULT_RULES.local_zone,
                      zoned_only: bool = False, prefix: str = "") -> DataFrame:
    """Add ``created_ts`` (instant), ``order_date`` (local date in ``zone``) and
    ``day`` (its day of month, 0 when unreadable), each name with ``prefix``.

    ``source_sql`` is the SQL text of the creation-time expression.
    """
    t = ident("__t_" + prefix)
    ts = ident(prefix + "created_ts")
    keep = [ident(c) for c in df.columns]
    return (
        df.selectExpr(*keep, f"{strip_ws_sql(source_sql)} AS {t}")
        .selectExpr(*keep, f"{created_ts_sql(t, zoned_only)} AS {ts}")
        .selectExpr(*keep, ts, f"{local_date_sql(ts, zone)} AS {ident(prefix + 'order_date')}")
        .selectExpr(*keep, ts, ident(prefix + "order_date"),
                    f"coalesce(dayofmonth({ident(prefix + 'order_date')}), 0) AS {ident(prefix + 'day')}")
    )

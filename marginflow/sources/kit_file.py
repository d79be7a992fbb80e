"""The kit cost file: a dirty CSV whose delimiter is only known from its header.

The header (the lowest-``seq`` line) may carry a byte-order mark and NUL
characters.  Splitting it on one of ``;``, ``,``, tab or ``|`` gives the three
column names in some order; that character is the delimiter.  Records use
standard CSV quoting, so amounts such as ``"60,00"`` keep their comma.

"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.text import strip_ws_sql
from marginflow.rules import DEFAULT_RULES, ShopRules

_FIELDS = "f0 string, f1 string, f2 string"


def detect_layout(header: str, rules: ShopRules = DEFAULT_RULES) -> tuple[str, dict[str, int]] | None:
    """Delimiter and 0-based column positions of a kit-file header line, or
    None when no delimiter splits it into the three expected names."""
    cleaned = header.replace("\x00", "").replace("\ufeff", "")
    wanted = set(rules.kit_file_columns)
    for sep in rules.kit_file_delimiters:
        names = [n.strip() for n in cleaned.split(sep)]
        if len(names) == 3 and set(names) == wanted:
            return sep, {n: i for i, n in enumerate(names)}
    return None


def kit_file_records(lines: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Parse the record lines into ``(seq, code, warehouse, cost_text)``.

    Only the header line (the lowest ``seq``) is read on the driver, to learn
    the delimiter, as a CSV reader reads a file's header; the records are
    parsed by Spark.  A header that no delimiter splits into the expected
    names raises an error; a table without lines has no records.
    """
    head = lines.orderBy("seq").limit(1).collect()
    layout = detect_layout(head[0]["line"] or "", rules) if head else None
    if head and layout is None:
        raise ValueError(f"the kit file's header does not have the columns {rules.kit_file_columns}: {head[0]['line']!r}")
    if layout is None:
        return lines.sparkSession.createDataFrame([], "seq bigint, code string, warehouse string, cost_text string")
    sep, pos = layout
    code_name, wh_name, cost_name = rules.kit_file_columns
    fields = F.from_csv(F.col("line"), _FIELDS, {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return (
        lines.where((F.col("seq") != F.lit(head[0]["seq"])) & F.expr(f"{strip_ws_sql('line')} <> ''"))
        .select("seq", fields.alias("_f"))
        .selectExpr(
            "seq",
            f"_f.f{pos[code_name]} AS code",
            f"_f.f{pos[wh_name]} AS warehouse",
            f"_f.f{pos[cost_name]} AS cost_text",
        )
    )

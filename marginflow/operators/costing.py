"""The unit-cost cascade: every order line gets exactly one unit cost and the
name of the step that supplied it.

Steps, first match wins:

1. the upper-cased code contains a gift token: 0 (``BRINDE``);
2. a declared override of the code covers the line's day: on Prime-campaign
   orders on days 6 and 7 the code's ``6-7 Prime`` override (``CT_PRIME``),
   otherwise the first covering override in declared order (``CT_CONFIRMADO``);
3. kit or wholesale lines with a promotion covering the day: the first one in
   sheet order (``PROMOMOS``);
4. kit or wholesale lines whose exact code is in the kit file (``CUSTO_KITS``);
5. the exact code is in billing stock (``ESTOQUE``);
6. otherwise 0 (``SEM_CUSTO``).

Overlapping rules are reduced to one row per (code, day) before joining, so
the cascade is two left equi-joins against catalog-sized dimensions and never
changes the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.amounts import AMOUNT
from marginflow.functions.labels import is_gift_sql
from marginflow.functions.text import ident, sql_list, sql_str
from marginflow.operators.broadcast import bounded_broadcast
from marginflow.operators.cost_tables import CostTables, rule_calendar
from marginflow.rules import DEFAULT_RULES, ShopRules


@dataclass(frozen=True)
class CostLookups:
    """Join-ready dimensions of the cascade."""

    by_key_day: DataFrame   # rule_key, rule_day, override_cost, prime_cost, promo_cost
    by_code: DataFrame      # code, kit_cost, has_kit, stock_cost, has_stock, brand, available


def cost_lookups(costs: CostTables, rules: ShopRules = DEFAULT_RULES) -> CostLookups:
    """The cascade's two dimensions, each built with a single aggregation.

    Rules are expanded to one row per day they cover; per (code, day) the
    lowest-``seq`` override and promotion win.  Both dimensions grow with the
    catalog only and are broadcast when their estimated size allows.
    """
    calendar = rule_calendar(costs.promos, costs.overrides, rules)
    over, promo = F.col("source") == "override", F.col("source") == "promotion"
    by_day = calendar.groupBy("sku_key", "day").agg(
        F.min_by(F.when(over, F.col("unit_cost")), F.when(over, F.col("seq"))).alias("override_cost"),
        F.min_by(F.when(promo, F.col("unit_cost")), F.when(promo, F.col("seq"))).alias("promo_cost"),
    )
    prime = (
        costs.overrides.where(F.col("validity") == F.lit(rules.prime_validity))
        .groupBy(F.upper("sku_key").alias("prime_key"))
        .agg(F.min_by("unit_cost", "seq").alias("prime_cost"))
    )
    by_key_day = (
        by_day.join(bounded_broadcast(prime), by_day["sku_key"] == prime["prime_key"], "left")
        .select(F.col("sku_key").alias("rule_key"), F.col("day").alias("rule_day"), "override_cost",
                F.when(F.col("override_cost").isNotNull(), F.col("prime_cost")).alias("prime_cost"),
                "promo_cost")
    )
    return CostLookups(bounded_broadcast(by_key_day), bounded_broadcast(costs.codes))


def attach_costs(lines: DataFrame, lookups: CostLookups, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Add ``unit_cost``, ``cost_source``, ``is_gift`` and ``brand`` to lines
    that carry ``sku`` (trimmed code), ``category``, ``day`` and ``is_prime``.

    The row count never changes: both lookups have at most one row per join key.
    """
    joined = (
        lines.withColumn("_key", F.upper(F.col("sku")))
        .join(lookups.by_key_day,
              (F.col("_key") == F.col("rule_key")) & (F.col("day") == F.col("rule_day")), "left")
        .join(lookups.by_code, F.col("sku") == F.col("code"), "left")
    )
    gift = is_gift_sql("sku", rules)
    kit_like = f"category IN ({sql_list(rules.kit_categories)})"
    prime_day = f"(is_prime AND day IN ({', '.join(str(d) for d in rules.prime_days)}))"
    steps = [
        (gift, f"CAST(0 AS {AMOUNT})", rules.source_gift),
        (f"override_cost IS NOT NULL AND {prime_day}", "coalesce(prime_cost, override_cost)",
         rules.source_prime),
        ("override_cost IS NOT NULL", "override_cost", rules.source_override),
        (f"{kit_like} AND promo_cost IS NOT NULL", "promo_cost", rules.source_promo),
        (f"{kit_like} AND coalesce(has_kit, false)", "kit_cost", rules.source_kit),
        ("coalesce(has_stock, false)", "stock_cost", rules.source_stock),
    ]
    unit_cost = ("CASE " + " ".join(f"WHEN {c} THEN {v}" for c, v, _ in steps)
                 + f" ELSE CAST(0 AS {AMOUNT}) END")
    source = ("CASE " + " ".join(f"WHEN {c} THEN {sql_str(label)}" for c, _, label in steps)
              + f" ELSE {sql_str(rules.source_none)} END")
    return joined.selectExpr(
        *[ident(c) for c in lines.columns],
        f"CAST({unit_cost} AS {AMOUNT}) AS unit_cost",
        f"{source} AS cost_source",
        f"{gift} AS is_gift",
        "coalesce(brand, '') AS brand",
    )

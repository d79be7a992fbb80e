"""Label expressions: product class, marketing channel, coupon family, Prime
campaign flag, gift flag and cancellation flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginflow.functions.text import MISSING_TEXTS, ident, sql_list, sql_str, strip_ws_sql
from marginflow.rules import DEFAULT_RULES, ShopRules


def category_sql(path: str, rules: ShopRules = DEFAULT_RULES) -> str:
    """Product class of a category-id path such as ``/8/458/`` or ``8/458``.

    Missing paths are 'Outros'; otherwise the path is wrapped in single
    slashes and the first matching fragment list decides.
    """
    wrapped = f"concat('/', btrim({path}, '/'), '/')"

    def any_of(fragments):
        return " OR ".join(f"contains({wrapped}, {sql_str(f)})" for f in fragments)

    return (f"(CASE WHEN {path} IS NULL OR {path} IN ('', {sql_list(MISSING_TEXTS)}) "
            f"THEN {sql_str(rules.other_label)} "
            f"WHEN {any_of(rules.kit_paths)} THEN {sql_str(rules.kit_label)} "
            f"WHEN {any_of(rules.wholesale_paths)} THEN {sql_str(rules.wholesale_label)} "
            f"WHEN {any_of(rules.outlet_paths)} THEN {sql_str(rules.outlet_label)} "
            f"ELSE {sql_str(rules.regular_label)} END)")


def channel_sql(source: str, rules: ShopRules = DEFAULT_RULES) -> str:
    """Marketing channel of a UTM source (or medium) value.

    Blanks and placeholders count as organic traffic; known spellings fold
    into channel names whatever their letter case; other values pass through
    trimmed with their case kept.
    """
    s = strip_ws_sql(source)
    whens = " ".join(f"WHEN lower({s}) IN ({sql_list(spellings)}) THEN {sql_str(label)}"
                     for label, spellings in rules.channel_spellings)
    return (f"(CASE WHEN {s} IS NULL OR {s} IN ({sql_list(rules.organic_values)}) "
            f"THEN {sql_str(rules.organic_label)} {whens} ELSE {s} END)")


def coupon_group_sql(coupon: str, rules: ShopRules = DEFAULT_RULES) -> str:
    """Coupon family: free shipping, BonifiQ percentages, product links, or the
    code itself in upper case; blanks give ''."""
    s = strip_ws_sql(coupon)
    return (f"(CASE WHEN {s} IS NULL OR {s} IN ('', {sql_list(MISSING_TEXTS)}) THEN '' "
            f"WHEN upper({s}) IN ({sql_list(rules.free_shipping_coupons)}) "
            f"THEN {sql_str(rules.free_shipping_group)} "
            f"WHEN {s} RLIKE r'(?i)^bonifiq[0-9]' "
            f"THEN concat('BonifiQ ', regexp_extract({s}, r'[0-9]+', 0), '%') "
            f"WHEN {s} RLIKE r'(?i)^produto[0-9]{{4}}-' THEN {sql_str(rules.product_link_group)} "
            f"ELSE upper({s}) END)")


def is_prime_sql(discount_names: str, rules: ShopRules = DEFAULT_RULES) -> str:
    """True when the order's promotion names mention the Prime campaign."""
    return f"coalesce(contains(lower({discount_names}), {sql_str(rules.prime_phrase.lower())}), false)"


def is_gift_sql(sku: str, rules: ShopRules = DEFAULT_RULES) -> str:
    """True when the upper-cased product code contains a gift token."""
    key = f"upper(coalesce({sku}, ''))"
    return "(" + " OR ".join(f"contains({key}, {sql_str(t)})" for t in rules.gift_tokens) + ")"


def is_cancelled_sql(status: str, rules: ShopRules = DEFAULT_RULES) -> str:
    """True when the status mentions a cancellation in any letter case."""
    return f"coalesce(contains(lower({status}), {sql_str(rules.cancel_token)}), false)"


def category_of(path: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    return F.expr(category_sql(ident(path), rules))


def channel_of(source: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    return F.expr(channel_sql(ident(source), rules))


def coupon_group_of(coupon: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    return F.expr(coupon_group_sql(ident(coupon), rules))


def is_prime_of(discount_names: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    return F.expr(is_prime_sql(ident(discount_names), rules))


def is_gift_of(sku: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    return F.expr(is_gift_sql(ident(sku), rules))


def is_cancelled(status: str, rules: ShopRules = DEFAULT_RULES) -> Column:
    return F.expr(is_cancelled_sql(ident(status), rules))

"""Round trips: numbers and day sets are written as the shop's texts and read back."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from marginflow.functions.amounts import parse_amount
from marginflow.functions.validity import validity_days

CENTS = st.integers(-10**13, 10**13)
NOTATIONS = {
    "plain": lambda v: f"{v:.2f}",
    "comma": lambda v: f"{v:.2f}".replace(".", ","),
    "grouped": lambda v: f"{v:,.2f}",
    "brazilian": lambda v: f"{v:,.2f}".translate(str.maketrans(",.", ".,")),
    "currency": lambda v: " R$ " + f"{v:,.2f}".translate(str.maketrans(",.", ".,")) + "\x00",
}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(CENTS, st.sampled_from(sorted(NOTATIONS))), min_size=50, max_size=150))
def test_written_amounts_are_read_back(spark, drawn):
    values = [Decimal(cents) / 100 for cents, _ in drawn]
    rows = [(i, NOTATIONS[how](v)) for i, (v, (_, how)) in enumerate(zip(values, drawn))]
    table = spark.createDataFrame(rows, "i int, v string").orderBy("i")
    assert [r[0] for r in table.select(parse_amount("v")).collect()] == values


def test_junk_amounts_are_zero(spark):
    junk = [None, "", " ", "-", "nan", "None", "NaN", "abc", "1-2", "R$", "1e", "12 34", "e5", "1_000"]
    table = spark.createDataFrame([(v,) for v in junk], "v string")
    assert {r[0] for r in table.select(parse_amount("v")).collect()} == {Decimal(0)}


DAYS = st.integers(1, 31)
WRITTEN_DAYS = st.one_of(
    st.tuples(DAYS, DAYS, st.sampled_from(["a", " a ", "à"])).map(
        lambda x: (set(range(min(x[:2]), max(x[:2]) + 1)), f"{min(x[:2])}{x[2]}{max(x[:2])}")),
    st.tuples(DAYS, DAYS).map(lambda x: (set(x), f"{x[0]} e {x[1]}")),
    st.lists(DAYS, min_size=2, max_size=5).map(lambda x: (set(x), " • ".join(map(str, x)))),
    DAYS.map(lambda x: ({x}, f" {x} ")),
    st.sampled_from(["forever", "", "nan", "-", "6-7 Prime"]).map(lambda x: (set(range(32)), x)),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(WRITTEN_DAYS, min_size=30, max_size=80))
def test_written_days_are_read_back(spark, drawn):
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(drawn)], "i int, v string").orderBy("i")
    assert [set(r[0]) for r in table.select(validity_days("v")).collect()] == [days for days, _ in drawn]

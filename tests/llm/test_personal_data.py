"""Personal data in made-up texts: spans equal those of the plain patterns and checks."""

import random
import re

from marginflow.llm import personal_data as pd

# Made-up values that only look like personal data.
ODD = ["write to a.b+c@mail.example.org, or x@y", "a@b.c_d@e.f @g.h", "@@a@@b.c", "1.2.3.4.5.6.7.8 and 1.2.3.256",
       "host 192.168.001.001", "4111 1111 1111 1111 and 4111-1111-1111-1112", "call +44 (0)20 7946 0958.", "+1 2", "+12345678901234567",
       "GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "123-45-6789", "é" * 10 + " a@b.co",
       "a" * 300_000, "1" * 300_000, "." * 1000 + "@" * 1000, "+" * 1000 + "(" * 1000]


def plain(text):
    """The four base kinds with the plain patterns."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, m.end(), "email"))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(d) <= 19 and sum(d[::2] + [sum(divmod(2 * x, 10)) for x in d[1::2]]) % 10 == 0:
            out.append((m.start(), 2, m.end(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), 3, m.end(), "phone"))
    return [(kind, start, end) for start, _, end, kind in sorted(out)]


def found(text, kinds=("email", "ip", "card", "phone")):
    return [(s["kind"], s["start"], s["end"]) for s in pd.find_spans(text) if s["kind"] in kinds]


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    made = ["".join(rng.choice("a1 .@-+4(") for _ in range(60)) for _ in range(4000)]
    for text in made + [t for t in ODD if len(t) < 5000]:
        assert found(text) == plain(text), text


def test_very_long_runs_end_quickly():
    assert [found(t) for t in ODD if len(t) > 5000] == [[], []]


def test_checksums_and_context():
    text = ODD[9]
    assert found(text, ("iban",)) == [("iban", 0, 27)]
    assert found("ssn 123-45-6789", ("national_id",)) and not found("123-45-6789", ("national_id",))


def test_columns_and_redaction(spark):
    docs = spark.createDataFrame([(1, "mail a@b.co now"), (2, None), (3, ""), (4, "none")], "doc_id long, text string")
    rows = {r[0]: (r[1], r[2]) for r in docs.select(
        "doc_id", pd.personal_data(docs.text), pd.redacted(docs.text)).collect()}
    assert [s.kind for s in rows[1][0]] == ["email"] and rows[1][1] == "mail [EMAIL] now"
    assert rows[2] == ([], None) and rows[3] == ([], "") and rows[4] == ([], "none")

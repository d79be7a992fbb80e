"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context.

Each kind has a pattern that proposes spans and a check that confirms them.
A confirmed span starts from its kind's score, which nearby context words
raise; spans that reach ``MIN_SCORE`` are reported.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
SPAN = "struct<kind: string, start: int, end: int, score: double>"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each ``@`` is looked at once, so long runs of letters stay cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """The check digit of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(int(d) for d in number[::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """The check digits of international bank account numbers."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@dataclass(frozen=True)
class Kind:
    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: tuple[str, ...]


# Spans that start together are listed in this order.
KINDS = (
    Kind("email", emails, lambda s: True, 0.7, ("mail", "contact", "write")),
    Kind("ip", matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
         lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in s.split(".")),
         0.6, ("ip", "address", "host", "server")),
    Kind("card", matches(r"[0-9](?:[\x20-]?[0-9])+"),
         lambda s: 14 <= len(d := digits(s)) <= 19 and luhn(d), 0.7, ("card", "visa", "credit", "payment")),
    Kind("phone", matches(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda s: 10 <= len(digits(s)) <= 15,
         0.6, ("phone", "call", "tel", "mobile")),
    Kind("iban", matches(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"), mod97,
         0.8, ("iban", "account", "bank")),
    Kind("national_id", matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
         lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000",
         0.3, ("ssn", "social security", "tax id")),
)


def find_spans(text: str | None) -> list[dict]:
    """All reported spans of a whole text, by start and kind; offsets count code points, the end is exclusive.

    Spans of one kind never overlap, those of two kinds may.  Null has none.
    """
    found = []
    if text and ("@" in text or re.search("[0-9]", text)):
        for order, kind in enumerate(KINDS):
            for start, end in kind.propose(text):
                if kind.confirm(text[start:end]):
                    around = text[max(0, start - CONTEXT_CHARS): end + CONTEXT_CHARS].lower()
                    score = min(1.0, kind.score + CONTEXT_SCORE * any(w in around for w in kind.context))
                    if score >= MIN_SCORE:
                        found.append((start, order, end, score))
    return [{"kind": KINDS[o].name, "start": s, "end": e, "score": score} for s, o, e, score in sorted(found)]


def redact(text: str | None) -> str | None:
    """The text with each reported span replaced by its kind, such as ``[EMAIL]``; overlapping ones by the first's."""
    if text is None:
        return None
    out, at = [], 0
    for span in find_spans(text):
        if span["start"] >= at:
            out += [text[at: span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def personal_data(text: Column) -> Column:
    """The spans of a text column, as an array of (kind, start, end, score)."""
    @arrow_udf(f"array<{SPAN}>")
    def spans(column: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array([find_spans(t.as_py()) for t in column], pa.list_(kind))

    return spans(text)


def redacted(text: Column) -> Column:
    """A text column without its personal data; null stays null."""
    @arrow_udf("string")
    def clean(column: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in column], pa.string())

    return clean(text)

"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import bind

CONTEXT_CHARS = 40
THRESHOLD = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def n_digits_between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits(value)).between(low, high)


def luhn(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    from_right = F.split(F.reverse(digits(value)), "")
    # Every second digit counts as the digit sum of its double.
    doubled = F.transform(from_right, lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d.try_cast("int"), F.lit(0)))
    return n_digits_between(12, 19)(value) & (total % 10 == 0)


def mod97(value: Column) -> Column:
    """15 to 34 characters that leave 1 modulo 97, letters as 10 to 35, the first four moved to the end."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def step(a: Column, c: Column) -> Column:
        return F.when(c == "", a).when(c <= "9", (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


def octets(value: Column) -> Column:
    """No part above 255."""
    return ~F.exists(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")).rlike("^([3-9][0-9]{2}|2[6-9][0-9]|25[6-9]|[0-9]{4,})$"))


def always(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``base`` is the score of a confirmed match; ``near`` in the text before or after it adds
    ``bonus``.  ``after`` replaces ``near`` for the text after it.
    A span counts from a score of 0.5 on, so a kind with a lower base needs its context.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    base: float
    near: str
    bonus: float = 0.3
    after: str | None = None


# Possessive quantifiers and the conditions in front keep matching linear in very long runs of
# the same characters; they match what the plain patterns match.
KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        always,
        0.7,
        r"(?i)mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        octets,
        0.6,
        r"(?i)\bip\b|address|host|server",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", luhn, 0.6, r"(?i)card|visa|credit|pay"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        n_digits_between(9, 15),
        0.6,
        r"(?i)phone|tel|call|mobile|fax",
    ),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+\b", mod97, 0.8, r"(?i)iban|account|bank"),
    Kind(
        "secret",
        r"\b[A-Za-z0-9_-]{32,}+",
        always,
        0.3,
        r"(?i)(token|key|secret|password)\W{1,5}$",
        after=r"(?i)^\s?\([^)]*(token|key|secret|password)",
    ),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", always, 0.3, r"(?i)\bssns?\b|social security"),
]
BASE_KINDS = [k.name for k in KINDS[:4]]


def contexts(gaps: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What is known of the words around when each of the texts between matches has been read.

    ``add`` joins a text to what came before it.  A text without words adds nothing, so that all
    members of a list share its context.
    """

    def step(done: Column, gap: Column) -> Column:
        known = F.coalesce(F.get(done, F.size(done) - 1), F.lit(""))
        return F.concat(done, F.array(F.when(gap.rlike(r"[\p{L}\p{N}]"), add(known, gap)).otherwise(known)))

    return F.aggregate(gaps, F.array().cast("array<string>"), step)


def spans_of(text: str, kind: Kind, order: int) -> Column:
    """The kind's spans in a text column, leftmost first, without overlaps among themselves.

    The matches and the text between them alternate, so the sums of their lengths are the offsets.
    The context of a match reaches over its neighbours, each of which counts as one space.
    """
    found, space = F.col(f"{kind.name}_found"), F.lit(" ")

    def next_span(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["around"]["gap"])
        end = start + F.length(pair["value"])
        score = F.lit(kind.base) + F.when(pair["around"]["near"], kind.bonus).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
        kept = kind.confirm(pair["value"]) & (score >= THRESHOLD)
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def spans(gaps: Column) -> Column:
        before = contexts(gaps, lambda known, gap: F.right(F.concat(known, space, gap), F.lit(CONTEXT_CHARS)))
        after = F.reverse(contexts(F.reverse(gaps), lambda known, gap: F.left(F.concat(gap, space, known), F.lit(CONTEXT_CHARS))))
        near = F.zip_with(before, F.slice(after, F.lit(2), F.size(found)), lambda b, a: b.rlike(kind.near) | a.rlike(kind.after or kind.near))
        around = F.zip_with(gaps, near, lambda g, n: F.struct(g.alias("gap"), n.alias("near")))
        pairs = F.zip_with(found, F.slice(around, F.lit(1), F.size(found)), lambda v, a: F.struct(v.alias("value"), a.alias("around")))
        start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
        return F.aggregate(pairs, start, next_span, lambda done: done["spans"])

    return F.when(F.size(found) > 0, bind(F.split(F.col(text), kind.pattern, -1), spans)).otherwise(no_spans())


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")


def find_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``: the spans of personal data in the text, by start.

    A span has its start and end in code points (end exclusive), kind and score.  Spans of one
    kind never overlap; spans of different kinds may.  A null text has none.  Other columns,
    repeated rows and empty tables pass through.
    """
    # The row travels as one value, so that no helper column can clash with its columns.
    whole = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("pii_text"))
    found = whole.withColumns({f"{k.name}_found": F.regexp_extract_all("pii_text", F.lit(k.pattern), F.lit(0)) for k in KINDS})
    spans = F.array_sort(F.concat(*(spans_of("pii_text", k, i) for i, k in enumerate(KINDS))))
    return found.select(*(F.col("row")[c].alias(c) for c in documents.columns if c != "pii"), spans.alias("pii"))


def mask_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in the text by ``<KIND>``; spans that overlap become one.

    Columns stay as they are; a null text stays null.
    """
    value = F.col("value")

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(value, done["at"] + 1, span["start"] - done["at"])
        mask = F.concat(done["out"], gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(
            F.when(span["start"] >= done["at"], mask).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate("pii", start, step, lambda done: F.concat(done["out"], F.substring(value, done["at"] + 1, F.length(value))))
    found = find_pii(documents.select(F.struct("*").alias("row"), F.col(text).alias("value")), "value")
    told = F.when(F.size("pii") > 0, masked).otherwise(value)
    return found.select(*((told if c == text else F.col("row")[c]).alias(c) for c in documents.columns))

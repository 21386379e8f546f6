"""Column expressions that turn feed text into typed trade fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Parsing is strict: ANSI mode is on, so every cast of input
text goes through a ``try_`` form behind a pattern guard, and a value that
does not parse becomes NULL rather than failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom import schemas as S

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Anything else (commas, 'n/a', 'NaN', tabs)
# is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar date written as exactly four, two and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A batch date embedded in a feed file name.
FILE_DATE_PATTERN = r"trades_([0-9]{4}-[0-9]{2}-[0-9]{2})"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def clean_text(c: str | Column, default: str) -> Column:
    """Trimmed text; NULL or empty after trimming gives ``default``. Case is kept."""
    return F.coalesce(F.nullif(trim_spaces(c), F.lit("")), F.lit(default))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Trimmed text read as a decimal, rounded half away from zero; NULL if not a number or out of range."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def clean_version(c: str | Column) -> Column:
    """Version as an integer of at most 10 digits; anything unreadable gives 0."""
    return F.coalesce(parse_decimal(c, 10, 0), F.lit(0).cast("decimal(10,0)")).cast("bigint")


def clean_notional(c: str | Column) -> Column:
    """Amount with two decimals and at most 16 integer digits; anything unreadable gives 0.00."""
    return F.coalesce(parse_decimal(c, 18, 2), F.lit(0).cast("decimal(18,2)"))


def parse_iso_date(c: str | Column) -> Column:
    """Trimmed text that is exactly a real yyyy-MM-dd date, else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def clean_execution_date(c: str | Column, as_of: dt.date | Column) -> Column:
    """Execution date; unreadable input gives the run's business date."""
    return F.coalesce(parse_iso_date(c), F.lit(as_of))


def file_name_date(name: str | Column) -> Column:
    """Batch date of a feed file: the first ``trades_yyyy-MM-dd`` in its name, NULL if absent or not a real date."""
    return F.try_to_date(
        F.nullif(F.regexp_extract(col_of(name), FILE_DATE_PATTERN, 1), F.lit("")), "yyyy-MM-dd"
    )


def name_has_batch_date(name: str | Column, dates: list[dt.date]) -> Column:
    """True when the name contains ``trades_`` followed by one of the dates (case-sensitive)."""
    n = col_of(name)
    cond = F.lit(False)
    for d in dates:
        cond = cond | n.contains(f"trades_{d.isoformat()}")
    return cond


def cleaned_trade_columns(as_of: dt.date | Column, now: dt.datetime | Column) -> list[Column]:
    """The staged-layer projection of a raw row, in staged column order."""
    return [
        clean_text("trade_id", S.DEFAULT_TRADE_ID).alias("trade_id"),
        clean_version("version").alias("version"),
        clean_text("counterparty", S.DEFAULT_COUNTERPARTY).alias("counterparty"),
        clean_notional("notional").alias("notional"),
        clean_text("currency", S.DEFAULT_CURRENCY).alias("currency"),
        parse_iso_date("maturity_date").alias("maturity_date"),
        clean_execution_date("execution_date", as_of).alias("execution_date"),
        F.col("etl_date"),
        audit_stamp(now).alias("last_updated_date"),
    ]


def audit_stamp(now: dt.datetime | Column) -> Column:
    """The run's audit timestamp (a wall-clock time) as a timestamp without time zone.

    Built from text so that neither the Python process's nor the session's
    time zone shifts it.  A column already holds such a timestamp.
    """
    if isinstance(now, Column):
        return now
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_micros(t: dt.datetime) -> int:
    """Microseconds since the epoch of an instant; a naive value is taken as UTC."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def at_or_before(instant_col: str | Column, t: dt.datetime) -> Column:
    """An instant column is not later than ``t``, compared as epoch time (no time-zone shift)."""
    return F.unix_micros(col_of(instant_col)) <= F.lit(epoch_micros(t))

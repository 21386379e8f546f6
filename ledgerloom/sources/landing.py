"""The landing area as tables: arrivals (one row per landed file) and their lines.

Feed files are parsed line by line with Spark's own CSV parser (``from_csv``),
so a landing of any size is parsed in parallel across executors with no file
staging and no work on the Spark driver.  The rules are those of reading the files with
``header`` and standard quoting:

* the first line of every file is a header and is skipped, whatever it holds;
* blank lines (after dropping a trailing carriage return) give no row;
* fields are split by comma, with double-quote quoting and doubled quotes;
* empty fields are NULL, missing fields NULL-padded, fields past the seventh dropped;
* the batch date comes from the file name, the row keeps the name as ``source_file``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import schemas as S
from ledgerloom.functions.cleaning import at_or_before, file_name_date, name_has_batch_date

# Options that make Spark's CSV parser read standard quoting and keep spaces.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FEED_DDL = ", ".join(f"{name} string" for name in S.FEED_FIELDS)

# Quoted fields (opening quote at the start of a field), closed or running to
# the end of the line; removing them leaves only the separators that split.
# Possessive repetition keeps fields of any length off the matcher's stack.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+("|$)'


def with_line(lines: DataFrame) -> DataFrame:
    """Add ``line`` (``text`` without a trailing carriage return) and ``is_blank``."""
    return lines.withColumn("line", F.regexp_replace("text", "\r$", "")).withColumn("is_blank", F.col("line") == F.lit(""))


def field_count(line: Column) -> Column:
    """Number of CSV fields on a line, quote-aware."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "$1")
    return F.size(F.split(unquoted, ",", -1))


def data_lines(file_lines: DataFrame) -> DataFrame:
    """Lines that carry a record: not the header line and not blank."""
    return with_line(file_lines).where((F.col("line_no") > 1) & ~F.col("is_blank"))


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the seven positional feed fields (text), keeping other columns."""
    parsed = F.from_csv(F.col("line"), FEED_DDL, CSV_OPTIONS)
    return lines.withColumn("_rec", parsed).select(
        "*", *[F.col(f"_rec.{name}").alias(name) for name in S.FEED_FIELDS]
    ).drop("_rec")


def scan_landing(files: DataFrame, file_lines: DataFrame, *keep: str) -> DataFrame:
    """Raw feed rows of the given arrivals (``file_id``, ``file_name``), in raw-layer shape.

    ``keep`` names further columns of the arrivals to return with their rows.

    The arrivals frame is small (one row per landed file) and joins to the
    lines by ``file_id``; adaptive execution broadcasts it when it is small.
    """
    chosen = file_lines.join(files.select("file_id", "file_name", *keep), "file_id")
    recs = parse_records(data_lines(chosen))
    return recs.select(
        *S.FEED_FIELDS,
        file_name_date("file_name").alias("etl_date"),
        F.col("file_name").alias("source_file"),
        *keep,
    )


def file_dates(landed_files: DataFrame) -> DataFrame:
    """Each arrival's batch date taken from its name."""
    return landed_files.select("file_id", "file_name", file_name_date("file_name").alias("etl_date"))


def visible_arrivals(landed_files: DataFrame, started_at: dt.datetime | None) -> DataFrame:
    """Arrivals already landed when a run starts (all of them without a start time)."""
    if started_at is None:
        return landed_files
    return landed_files.where(at_or_before("arrived_at", started_at))


def first_arrivals(landed_files: DataFrame) -> DataFrame:
    """The earliest arrival of each file name (then the lowest file_id): the one that counts."""
    w = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    return (
        landed_files.withColumn("_arrival_rank", F.row_number().over(w))
        .where(F.col("_arrival_rank") == 1)
        .drop("_arrival_rank")
    )


def corrections(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Each name's latest arrival with any line (``file_id``), and its earliest one of all (``first_id``)."""
    arrival = F.struct("arrived_at", "file_id")
    written = landed_files.join(file_lines.select("file_id").distinct(), "file_id", "left_semi")
    latest = written.groupBy("file_name").agg(F.max(arrival).alias("latest"))
    first = landed_files.groupBy("file_name").agg(F.min(arrival).alias("first"))
    return latest.join(first, "file_name").select("file_name", F.col("latest.file_id").alias("file_id"), F.col("first.file_id").alias("first_id"))


def load_once(landed_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Arrivals to load when each name may be loaded once ever.

    ``ledger`` holds the names already loaded (``file_name``).  The first
    arrival of a name is loaded unless the name is in the ledger; later
    arrivals of a name never are.
    """
    return first_arrivals(landed_files).join(
        ledger.select("file_name").distinct(), "file_name", "left_anti"
    )


def window_arrivals(landed_files: DataFrame, etl_date: dt.date, lookback: int = 1) -> DataFrame:
    """Arrivals whose name holds ``trades_`` and a date of the run's window."""
    dates = [etl_date - dt.timedelta(days=i) for i in range(lookback, -1, -1)]
    return landed_files.where(name_has_batch_date("file_name", dates))


def select_loads(
    landed_files: DataFrame,
    ledger: DataFrame,
    etl_date: dt.date,
    started_at: dt.datetime | None,
    lookback: int = 1,
) -> DataFrame:
    """Arrivals a run loads: visible at its start, first of their name, in its window, not yet loaded."""
    visible = visible_arrivals(landed_files, started_at)
    return window_arrivals(load_once(visible, ledger), etl_date, lookback)


def select_loads_of_runs(landed_files: DataFrame, ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """``select_loads`` for several runs in one pass: the arrivals that they load, each with its run in ``load_seq``.

    ``runs`` has ``seq``, ``dates`` (the batch dates of the run's window) and ``started_micros``, NULL if the run sees all.
    A name goes to the first run that finds it.
    """
    started = F.col("started_micros")
    in_window = F.exists("dates", lambda d: F.col("file_name").contains(F.concat(F.lit("trades_"), d.cast("string"))))
    found = landed_files.join(F.broadcast(runs), in_window & (started.isNull() | (F.unix_micros("arrived_at") <= started)))
    w = Window.partitionBy("file_name").orderBy("seq", "arrived_at", "file_id")
    first = found.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    loads = first.join(ledger.select("file_name").distinct(), "file_name", "left_anti")
    return loads.select("file_id", "file_name", F.col("seq").alias("load_seq"))


def ledger_from_raw(raw: DataFrame) -> DataFrame:
    """Names already loaded into a raw table (its distinct ``source_file``)."""
    return raw.select(F.col("source_file").alias("file_name")).where(F.col("file_name").isNotNull()).distinct()


def tolerant_load_stats(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per arrival: rows produced, short and long rows among them, and skipped blank lines."""
    lines = with_line(file_lines).where(F.col("line_no") > 1)
    n = field_count(F.col("line"))
    per_file = lines.groupBy("file_id").agg(
        F.count_if(~F.col("is_blank")).alias("data_rows"),
        F.count_if(~F.col("is_blank") & (n < 7)).alias("short_rows"),
        F.count_if(~F.col("is_blank") & (n > 7)).alias("long_rows"),
        F.count_if(F.col("is_blank")).alias("blank_lines"),
    )
    counts = ["data_rows", "short_rows", "long_rows", "blank_lines"]
    return (
        landed_files.select("file_id")
        .join(per_file, "file_id", "left")
        .select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def landing_inventory(landed_files: DataFrame, file_lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Every arrival with its date, line and record counts, and whether it is new, repeated or loaded."""
    lines = with_line(file_lines)
    sizes = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if((F.col("line_no") > 1) & ~F.col("is_blank")).alias("data_rows"),
    )
    w = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    loaded = ledger_from_raw(raw).withColumn("already_loaded", F.lit(True))
    return (
        landed_files.withColumn("first_arrival", F.row_number().over(w) == 1)
        .join(sizes, "file_id", "left")
        .join(loaded, "file_name", "left")
        .select(
            "file_id",
            "file_name",
            file_name_date("file_name").alias("name_date"),
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
            F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
            "first_arrival",
            F.coalesce("already_loaded", F.lit(False)).alias("already_loaded"),
        )
    )


def daily_file_names(etl_date: Column) -> tuple[Column, Column]:
    """The exact plain and gzip names of a date's daily file."""
    base = F.concat(F.lit("trades_"), F.date_format(etl_date, "yyyy-MM-dd"), F.lit(".csv"))
    return base, F.concat(base, F.lit(".gz"))


def batch_presence(
    dates: DataFrame, raw: DataFrame, landed_files: DataFrame, file_lines: DataFrame
) -> DataFrame:
    """For each batch date, whether its exact daily file was loaded or landed with content.

    A zero-byte landed file (no lines) counts as missing.  Names compare exactly.
    """
    loaded = ledger_from_raw(raw)
    landed = landed_files.join(
        file_lines.select("file_id").distinct(), "file_id", "left_semi"
    ).select("file_name")
    known = loaded.unionByName(landed).distinct().withColumn("_hit", F.lit(True))
    d = dates.select("etl_date").where(F.col("etl_date").isNotNull()).distinct()
    plain, gz = daily_file_names(F.col("etl_date"))
    candidates = d.select("etl_date", F.explode(F.array(plain, gz)).alias("file_name"))
    hits = candidates.join(known, "file_name", "left").groupBy("etl_date").agg(
        F.coalesce(F.max("_hit"), F.lit(False)).alias("present")
    )
    return hits


def daily_file_ready(runs: DataFrame, raw: DataFrame, landed_files: DataFrame, file_lines: DataFrame, wait: dt.timedelta) -> DataFrame:
    """When each run can start: ``run_id`` and ``ready_micros``, or NULL if its daily file never comes.

    A file already in raw is there at the run's start.  A landed one must hold a line and arrive
    before the wait after the start is over.  Names compare exactly.
    """
    started = F.unix_micros("started_at")
    names = F.explode(F.array(*daily_file_names(F.col("etl_date")))).alias("file_name")
    wanted = runs.select("run_id", started.alias("started"), names)
    landed = landed_files.join(file_lines.select("file_id").distinct(), "file_id", "left_semi").groupBy("file_name").agg(F.min(F.unix_micros("arrived_at")).alias("arrived"))
    known = ledger_from_raw(raw).withColumn("in_raw", F.lit(True))
    latest = F.col("started") + F.lit(wait // dt.timedelta(microseconds=1))
    ready = F.when(F.col("in_raw"), F.col("started")).when(F.col("arrived") <= latest, F.greatest("started", "arrived"))
    return wanted.join(known, "file_name", "left").join(landed, "file_name", "left").groupBy("run_id").agg(F.min(ready).alias("ready_micros"))

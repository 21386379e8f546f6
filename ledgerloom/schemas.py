"""Layer schemas, accepted values and rule texts of the trade pipeline.

Every layer is a flat table.  Column names are lower case.  The raw layer
keeps the seven feed fields as text so that no record is lost to a cast;
typing happens when the batch is staged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven positional fields of a feed file, in file order.
FEED_FIELDS = (
    "trade_id",
    "version",
    "counterparty",
    "notional",
    "currency",
    "maturity_date",
    "execution_date",
)

RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in FEED_FIELDS]
    + [
        T.StructField("etl_date", T.DateType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

# Cleaned, typed trade version; the staged layer and every batch share it.
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.StringType(), True),
        T.StructField("version", T.LongType(), True),
        T.StructField("counterparty", T.StringType(), True),
        T.StructField("notional", T.DecimalType(18, 2), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("maturity_date", T.DateType(), True),
        T.StructField("execution_date", T.DateType(), True),
        T.StructField("etl_date", T.DateType(), True),
        T.StructField("last_updated_date", T.TimestampNTZType(), True),
    ]
)

VALID_SCHEMA = T.StructType(
    STAGED_SCHEMA.fields[:7]
    + [T.StructField("trade_status", T.StringType(), True)]
    + STAGED_SCHEMA.fields[7:]
)

REJECTED_SCHEMA = T.StructType(
    STAGED_SCHEMA.fields[:8]
    + [T.StructField("rejection_reason", T.StringType(), True)]
    + STAGED_SCHEMA.fields[8:]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("compression", T.StringType(), True),
    ]
)

FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

RUN_SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("etl_date", T.DateType(), True),
        T.StructField("as_of", T.DateType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("run_trigger", T.StringType(), True),
    ]
)

STAGED_COLUMNS = tuple(f.name for f in STAGED_SCHEMA.fields)
VALID_COLUMNS = tuple(f.name for f in VALID_SCHEMA.fields)
REJECTED_COLUMNS = tuple(f.name for f in REJECTED_SCHEMA.fields)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Keys of the keyed layers.
STAGED_KEY = ("trade_id", "version")
VALID_KEY = ("trade_id",)
REJECTED_KEY = ("trade_id", "version")

# Defaults that cleaning puts in place of a blank or missing field.
DEFAULT_TRADE_ID = "UNKNOWN"
DEFAULT_COUNTERPARTY = "UNKNOWN"
DEFAULT_CURRENCY = "USD"

# Currencies the valid layer accepts, as its data check lists them.
ACCEPTED_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "AUD", "CAD", "CHF")

# Trade statuses of the valid layer.
ACTIVE = "ACTIVE"
EXPIRED = "EXPIRED"
ACCEPTED_STATUSES = (ACTIVE, EXPIRED)

# Rejection message texts, in order of precedence; placeholders in angle
# brackets are filled with the offending values.
REASON_INVALID_MATURITY = "INVALID_MATURITY_DATE: NULL or unparseable date"
REASON_MATURITY_BEFORE_EXECUTION = (
    "MATURITY_BEFORE_EXECUTION: maturity_date (<m>) < execution_date (<e>)"
)
REASON_STALE_VERSION = "STALE_VERSION: incoming version (<v>) < existing version (<max>)"
REASON_UNKNOWN = "UNKNOWN_REJECTION"

# Layer table names as a catalog publishes them.
RAW_TABLE = "raw_trades"
STAGED_TABLE = "staged_trades"
VALID_TABLE = "valid_trades"
REJECTED_TABLE = "rejected_trades"
LAYER_TABLES = (RAW_TABLE, STAGED_TABLE, VALID_TABLE, REJECTED_TABLE)

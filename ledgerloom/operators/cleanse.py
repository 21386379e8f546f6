"""Staging operators: batch window, cleaning and delivery de-duplication.

These turn raw feed rows into one typed row per trade version.  The window
filter is a literal range on ``etl_date``, the raw layer's partition column,
so Spark prunes partitions before reading any file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import schemas as S
from ledgerloom.functions.cleaning import cleaned_trade_columns


def window_bounds(etl_date: dt.date, lookback: int = 1) -> tuple[dt.date, dt.date]:
    """First and last batch date of a run: ``lookback`` days before ``etl_date`` up to it."""
    return etl_date - dt.timedelta(days=lookback), etl_date


def batch_window(raw: DataFrame, etl_date: dt.date, lookback: int = 1) -> DataFrame:
    """Raw rows whose batch date lies in the run's window (inclusive); NULL dates drop out."""
    lo, hi = window_bounds(etl_date, lookback)
    return raw.where(F.col("etl_date").between(F.lit(lo), F.lit(hi)))


def clean_trades(raw: DataFrame, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """One typed row per raw row with the pipeline's defaults for blank or unreadable fields."""
    return raw.select(*cleaned_trade_columns(as_of, now))


# Deterministic order among deliveries of one trade version: the latest batch
# date wins; same-day re-sends are ordered by their payload so that reruns pick
# the same whole row.
def delivery_order() -> list:
    return [
        F.col("etl_date").desc_nulls_last(),
        F.col("counterparty").desc_nulls_last(),
        F.col("notional").desc_nulls_last(),
        F.col("currency").desc_nulls_last(),
        F.col("maturity_date").desc_nulls_last(),
        F.col("execution_date").desc_nulls_last(),
    ]


def dedup_latest_delivery(cleaned: DataFrame, *per: str) -> DataFrame:
    """One row per (trade_id, version), and per value of ``per``: the delivery with the latest batch date.

    ``row_number() == 1`` plans with a partial ``WindowGroupLimit`` before the
    shuffle, so a trade version re-sent millions of times is cut to one row per
    input partition before it reaches its reducer.
    """
    w = Window.partitionBy(*per, *S.STAGED_KEY).orderBy(*delivery_order())
    return (
        cleaned.withColumn("_delivery_rank", F.row_number().over(w))
        .where(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )


def stage_batch(
    raw: DataFrame, etl_date: dt.date, as_of: dt.date, now: dt.datetime, lookback: int = 1
) -> DataFrame:
    """The run's batch: window, clean and keep the latest delivery per trade version."""
    return dedup_latest_delivery(clean_trades(batch_window(raw, etl_date, lookback), as_of, now))


def stage_batches(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """``stage_batch`` for several runs in one pass; each row has its run's ``seq`` and ``as_of``.

    ``raw`` has ``load_seq``, the run that loaded a row: earlier runs do not see it.  ``runs`` has
    ``seq``, ``as_of``, ``now`` and ``dates``, the batch dates of the run's window.
    """
    windows = runs.select("seq", "as_of", "now", F.explode("dates").alias("etl_date"))
    # Text is read once for all runs; only an unreadable execution date depends on the run.
    cleaned = raw.select("load_seq", *cleaned_trade_columns(F.lit(None).cast("date"), F.lit(None))[:-1])
    per_run = cleaned.join(F.broadcast(windows), "etl_date").where(F.col("load_seq") <= F.col("seq"))
    filled = per_run.withColumns({"execution_date": F.coalesce("execution_date", "as_of"), "last_updated_date": F.col("now")})
    return dedup_latest_delivery(filled.select("seq", "as_of", *S.STAGED_COLUMNS), "seq")

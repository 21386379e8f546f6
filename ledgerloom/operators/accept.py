"""Acceptance, expiry and rejection of a staged batch.

One annotated frame drives both outputs.  Each batch version is joined once
to the stored version of its trade; from that the plan derives

* the candidates (valid maturity, version not below the stored one),
* the kept row per trade (the highest candidate), and
* the trade's accepted version after the upsert, which decides staleness.

So the large valid table is read once per run for the guard and once for the
rewrite, and is never shuffled when the batch keys are small enough for a
broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import schemas as S
from ledgerloom.functions.cleaning import audit_stamp
from ledgerloom.functions.rules import (
    is_rejected,
    is_stale,
    maturity_ok,
    rejection_reason,
    status_for,
)
from ledgerloom.operators.merge import keyed_upsert, rows_after, update_where


def maturity_filter(trades: DataFrame) -> DataFrame:
    """Trade versions whose maturity is known and not before execution."""
    return trades.where(maturity_ok())


def stored_versions(batch: DataFrame, valid: DataFrame) -> DataFrame:
    """(trade_id, stored_version) of the valid rows whose trade is in the batch.

    The semi join reduces the stored table to the batch's trades before the
    batch is joined to it, so the left join below never shuffles the whole
    valid layer.
    """
    ids = batch.select("trade_id")
    return (
        valid.select("trade_id", F.col("version").alias("stored_version"))
        .join(ids, "trade_id", "left_semi")
        .groupBy("trade_id")
        .agg(F.max("stored_version").alias("stored_version"))
    )


def annotate_batch(batch: DataFrame, valid: DataFrame | None) -> DataFrame:
    """Batch rows with ``stored_version``, ``is_candidate``, ``accepted_version`` and ``existing_version``.

    ``accepted_version`` is the highest candidate version of the trade in this
    batch; ``existing_version`` is the trade's version in the valid layer after
    the upsert (the accepted one, else the stored one).  Without a valid layer
    (a full refresh) nothing guards the batch.
    """
    if valid is None:
        joined = batch.withColumn("stored_version", F.lit(None).cast("bigint"))
    else:
        joined = batch.join(stored_versions(batch, valid), "trade_id", "left")
    return judge_versions(joined, "trade_id")


def annotate_batches(batches: DataFrame, valid: DataFrame) -> DataFrame:
    """``annotate_batch`` for the batches of several runs in one pass, told apart by ``seq``.

    ``valid`` is the table before the first of them.  A run accepts a trade's highest valid version unless
    a higher one is stored, so what a run finds stored is the highest valid version up to then.
    """
    earlier_runs = Window.partitionBy("trade_id").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    accepted = F.max(F.when(maturity_ok(), F.col("version"))).over(earlier_runs)
    joined = batches.join(max_version(valid), "trade_id", "left").withColumn("stored_version", F.greatest("max_version", accepted))
    return judge_versions(joined.drop("max_version"), "trade_id", "seq")


def judge_versions(batch: DataFrame, *trade: str) -> DataFrame:
    """Add the columns of ``annotate_batch`` that follow from ``stored_version``; ``trade`` names one trade in one batch."""
    candidate = maturity_ok() & (
        F.col("stored_version").isNull() | (F.col("version") >= F.col("stored_version"))
    )
    per_trade = Window.partitionBy(*trade)
    return (
        batch.withColumn("is_candidate", candidate)
        .withColumn(
            "accepted_version", F.max(F.when(F.col("is_candidate"), F.col("version"))).over(per_trade)
        )
        .withColumn("existing_version", F.coalesce("accepted_version", "stored_version"))
    )


def version_guard(annotated: DataFrame) -> DataFrame:
    """Batch versions that are valid and not older than the stored version of their trade."""
    return annotated.where("is_candidate").select(*S.STAGED_COLUMNS)


def is_accepted() -> Column:
    """Whether an annotated batch version is the one that its trade keeps."""
    return F.col("is_candidate") & (F.col("version") == F.col("accepted_version"))


def latest_version(annotated: DataFrame, as_of: dt.date | Column, now: dt.datetime | Column, *keep: str) -> DataFrame:
    """Per trade, the highest version that passed validation and the guard, with its status.

    ``keep`` names further columns to return, such as the run.
    """
    return (
        annotated.where(is_accepted())
        .withColumn("trade_status", status_for(as_of))
        .withColumn("last_updated_date", audit_stamp(now))
        .select(*keep, *S.VALID_COLUMNS)
    )


def expire_sweep(valid: DataFrame, as_of: dt.date) -> DataFrame:
    """Mark every trade past maturity EXPIRED; the audit stamp and other rows stay as they are."""
    return update_where(
        valid,
        F.col("maturity_date") < F.lit(as_of),
        {"trade_status": F.lit(S.EXPIRED)},
    )


def expire_sweeps(history: DataFrame, as_of: Mapping[int, dt.date]) -> DataFrame:
    """``expire_sweep`` after each of several runs: add ``expired_by``, the first run whose sweep marks a row, or NULL.

    ``history`` is that of ``keyed_upserts``; ``as_of`` has the business date of each run's ``seq``.
    ``valid_after`` applies the sweeps.
    """
    runs = F.array(*(F.struct(F.lit(seq).cast("bigint").alias("seq"), F.lit(date).alias("as_of")) for seq, date in as_of.items()))
    sweeps = F.filter(runs, lambda run: (run["seq"] >= F.col("seq")) & (F.col("maturity_date") < run["as_of"]))
    first = F.array_min(F.transform(sweeps, lambda run: run["seq"]))
    return history.withColumn("expired_by", F.when(F.col("until").isNull() | (first < F.col("until")), first))


def valid_after(history: DataFrame, seq: int) -> DataFrame:
    """The valid table as run ``seq`` leaves it, matured trades expired."""
    return update_where(rows_after(history, seq), F.col("expired_by") <= seq, {"trade_status": F.lit(S.EXPIRED)})


def swept_spans(history: DataFrame) -> DataFrame:
    """The valid table's history with a row for each status: one that a sweep marks ends there and goes on as expired."""
    before = history.where(F.col("expired_by").isNull() | (F.col("expired_by") > F.col("seq"))).withColumn("until", F.coalesce("expired_by", "until"))
    after = history.where(F.col("expired_by").isNotNull()).withColumns({"seq": F.col("expired_by"), "trade_status": F.lit(S.EXPIRED)})
    return before.unionByName(after)


def accept_valid(
    annotated: DataFrame, valid: DataFrame | None, as_of: dt.date, now: dt.datetime
) -> DataFrame:
    """Valid layer after the run: upsert the kept versions, then expire matured trades."""
    kept = latest_version(annotated, as_of, now)
    merged = kept if valid is None else keyed_upsert(valid.select(*S.VALID_COLUMNS), kept, S.VALID_KEY)
    return expire_sweep(merged, as_of)


def stale_lookup(annotated: DataFrame) -> DataFrame:
    """Each batch version with the trade's accepted version and whether it is below it."""
    return annotated.select(
        "trade_id",
        "version",
        "existing_version",
        is_stale().alias("is_stale"),
    )


def rejections(annotated: DataFrame, now: dt.datetime | Column, *keep: str) -> DataFrame:
    """This run's rejected batch versions with the message of the first rule each breaks."""
    return (
        annotated.where(is_rejected())
        .withColumn("rejection_reason", rejection_reason())
        .withColumn("last_updated_date", audit_stamp(now))
        .select(*keep, *S.REJECTED_COLUMNS)
    )


def log_rejections(
    annotated: DataFrame, rejected: DataFrame | None, now: dt.datetime
) -> DataFrame:
    """Rejection log after the run: new rows replace equal (trade_id, version); nothing is withdrawn."""
    new = rejections(annotated, now)
    if rejected is None:
        return new
    return keyed_upsert(rejected.select(*S.REJECTED_COLUMNS), new, S.REJECTED_KEY)


def max_version(valid: DataFrame) -> DataFrame:
    """Highest stored version per trade id."""
    return valid.groupBy("trade_id").agg(F.max("version").alias("max_version"))


def trade_status(valid: DataFrame, as_of: dt.date) -> DataFrame:
    """Each stored trade's status for a business date."""
    return valid.select("trade_id", status_for(as_of).alias("trade_status"))

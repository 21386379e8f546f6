"""Ready-to-run jobs over a folder of pipeline tables.

Each job takes a session and the folder that holds the input tables
(``raw_trades``, ``staged_trades``, ``valid_trades``, ``rejected_trades``,
``landed_files``, ``file_lines``, ``run_schedule`` as ``<name>.parquet``) and
returns a DataFrame.  Where a job needs run parameters and none are given, it
uses the first run of ``run_schedule`` (lowest ``run_id``): the run that
follows the stored state.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas as S
from ledgerloom.operators import accept as acc
from ledgerloom.operators import checks as chk
from ledgerloom.operators import cleanse as cln
from ledgerloom.operators import history as hist
from ledgerloom.operators import merge as mrg
from ledgerloom.operators import metrics as met
from ledgerloom.operators import profiling as prof
from ledgerloom.plans.daily import MissingBatchFile, RunParams
from ledgerloom.session import work_root
from ledgerloom.sources import landing as lnd
from ledgerloom.sources.tables import TradeInputs


def scheduled_runs(inputs: TradeInputs) -> list[RunParams]:
    """The runs of ``run_schedule`` in run_id order.

    ``now`` is the start time as UTC wall time; ``started_at`` the same instant,
    which decides which landed files a run can see.
    """
    rows = (
        inputs.run_schedule.orderBy("run_id")
        .select("run_id", "etl_date", "as_of", F.unix_micros("started_at").alias("t"))
        .collect()
    )
    out = []
    for r in rows:
        t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["t"])
        out.append(RunParams(r["etl_date"], r["as_of"], t, t, label=str(r["run_id"])))
    return out


def first_run(inputs: TradeInputs) -> RunParams:
    runs = scheduled_runs(inputs)
    if not runs:
        raise ValueError("run_schedule is empty: give the run parameters explicitly")
    return runs[0]


def _params(inputs: TradeInputs, params: RunParams | None) -> RunParams:
    return params if params is not None else first_run(inputs)


def write_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write a layer's new state as a Parquet table of its own in the work folder and return that table."""
    path = f"{work_root(spark)}/ledgerloom/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _annotated(inputs: TradeInputs, p: RunParams) -> DataFrame:
    batch = cln.stage_batch(inputs.raw, p.etl_date, p.as_of, p.now, p.lookback)
    return acc.annotate_batch(batch, inputs.valid)


# -- staging ---------------------------------------------------------------
def clean_trades(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Every raw row trimmed and typed with the pipeline's defaults."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    return cln.clean_trades(inputs.raw, p.as_of, p.now)


def batch_window(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Raw rows of a run's window: its batch date and the day before."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    return cln.batch_window(inputs.raw, p.etl_date, p.lookback)


def dedup_latest_delivery(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """One cleaned row per trade version over the whole raw table: the latest delivery."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    return cln.dedup_latest_delivery(cln.clean_trades(inputs.raw, p.as_of, p.now))


def maturity_filter(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Cleaned raw rows whose maturity is known and not before execution."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    return acc.maturity_filter(cln.clean_trades(inputs.raw, p.as_of, p.now))


def stage_window(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Write the staged layer after one run's upsert of its batch."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    batch = cln.stage_batch(inputs.raw, p.etl_date, p.as_of, p.now, p.lookback)
    return write_table(spark, "staged_trades", mrg.keyed_upsert(inputs.staged, batch, S.STAGED_KEY))


# -- acceptance and rejection ----------------------------------------------
def version_guard(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Batch versions that are valid and not older than their trade's stored version."""
    inputs = TradeInputs(spark, root)
    return acc.version_guard(_annotated(inputs, _params(inputs, params)))


def latest_version(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Per trade, the batch's highest version that passed validation and the guard."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    return acc.latest_version(_annotated(inputs, p), p.as_of, p.now)


def accept_valid(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Write the valid layer after one run: upsert of the kept versions, then the expiry sweep."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    return write_table(spark, "valid_trades", acc.accept_valid(_annotated(inputs, p), inputs.valid, p.as_of, p.now))


def stale_lookup(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Each batch version against its trade's accepted version after the run."""
    inputs = TradeInputs(spark, root)
    return acc.stale_lookup(_annotated(inputs, _params(inputs, params)))


def rejection_reason(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """This run's rejected batch versions with their messages."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    return acc.rejections(_annotated(inputs, p), p.now)


def log_rejections(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Write the rejection log after one run's upsert of its rejected versions."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    return write_table(spark, "rejected_trades", acc.log_rejections(_annotated(inputs, p), inputs.rejected, p.now))


def trade_status(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Each stored trade's status for the business date."""
    inputs = TradeInputs(spark, root)
    a = as_of if as_of is not None else first_run(inputs).as_of
    return acc.trade_status(inputs.valid, a)


def expire_sweep(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Write the valid layer with every trade past maturity marked EXPIRED."""
    inputs = TradeInputs(spark, root)
    a = as_of if as_of is not None else first_run(inputs).as_of
    return write_table(spark, "valid_trades", acc.expire_sweep(inputs.valid, a))


def max_version(spark: SparkSession, root: str) -> DataFrame:
    """Highest stored version per trade id."""
    return acc.max_version(TradeInputs(spark, root).valid)


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each staged trade's highest version, as ACTIVE, into the valid layer."""
    inputs = TradeInputs(spark, root)
    w = Window.partitionBy("trade_id").orderBy(F.col("version").desc())
    source = (
        inputs.staged.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .withColumn("trade_status", F.lit(S.ACTIVE))
        .select(*S.VALID_COLUMNS)
    )
    return mrg.keyed_upsert(inputs.valid, source, S.VALID_KEY)


# -- checks and metrics ----------------------------------------------------
def check_suite(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The nine data checks with their offending-row counts.

    The results are written with the status of the run: failed if any check found a row.  With
    ``strict`` a failed run then raises.
    """
    results = chk.check_suite(TradeInputs(spark, root).layers())
    status = F.when(F.max("failures").over(Window.partitionBy()) > 0, "failed").otherwise("succeeded")
    stored = write_table(spark, "check_results", results.withColumn("run_status", status))
    if strict:
        chk.enforce(stored.collect())
    return stored.drop("run_status")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Offending rows of the six not-null checks."""
    return chk.not_null_offenders(TradeInputs(spark, root).layers())


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Trade ids held by more than one valid row."""
    return chk.check_unique(TradeInputs(spark, root).valid, ["trade_id"])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Currency and status values outside their accepted lists, with row counts."""
    return chk.accepted_value_offenders(TradeInputs(spark, root).valid)


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return met.status_counts(TradeInputs(spark, root).valid)


def rejected_count(spark: SparkSession, root: str) -> DataFrame:
    return met.rejected_count(TradeInputs(spark, root).rejected)


def trade_metrics(spark: SparkSession, root: str) -> DataFrame:
    inputs = TradeInputs(spark, root)
    return met.trade_metrics(inputs.valid, inputs.rejected)


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    inputs = TradeInputs(spark, root)
    return met.status_breakdown(met.trade_metrics(inputs.valid, inputs.rejected))


def layer_stats(spark: SparkSession, root: str) -> DataFrame:
    return met.layer_stats(TradeInputs(spark, root).layers())


# -- feed and layer analytics ----------------------------------------------


def currency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned feed currencies that would reach the valid layer and fail its check."""
    return prof.currency_violations(TradeInputs(spark, root).raw)


def valid_rejected_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Trades both accepted and logged as rejected."""
    inputs = TradeInputs(spark, root)
    return prof.valid_rejected_overlap(inputs.valid, inputs.rejected)


def trade_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every trade version traced across raw, staged, valid and rejected."""
    inputs = TradeInputs(spark, root)
    return prof.trade_lineage(inputs.raw, inputs.staged, inputs.valid, inputs.rejected)


def counterparty_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Active notional and trades per counterparty and currency."""
    return prof.counterparty_exposure(TradeInputs(spark, root).valid)


def execution_lag(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of days between execution and batch date."""
    return prof.execution_lag(TradeInputs(spark, root).raw)


def version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Staged trades with missing versions below their highest."""
    return prof.version_gaps(TradeInputs(spark, root).staged)


def approx_distinct_trades_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct trades per batch date."""
    return prof.approx_distinct_trades_per_day(TradeInputs(spark, root).raw)


def approx_notional_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate notional percentiles per currency of the valid layer."""
    return prof.approx_notional_quantiles(TradeInputs(spark, root).valid)


def approx_counterparty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sketched raw record counts per cleaned counterparty."""
    return prof.approx_counterparty_rows(TradeInputs(spark, root).raw)


def expiring_soon(spark: SparkSession, root: str, as_of: dt.date | None = None, horizon_days: int = 30) -> DataFrame:
    """Active trades maturing within the horizon after the business date."""
    inputs = TradeInputs(spark, root)
    a = as_of if as_of is not None else first_run(inputs).as_of
    return prof.expiring_soon(inputs.valid, a, horizon_days)


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejections per batch date and reason kind."""
    return prof.rejection_summary(TradeInputs(spark, root).rejected)


def raw_field_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and unreadable values per raw field and batch date."""
    return prof.raw_field_quality(TradeInputs(spark, root).raw)


def daily_feed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Files, records, trades and versions per batch date."""
    return prof.daily_feed_volume(TradeInputs(spark, root).raw)


def duplicate_deliveries(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Trade versions delivered more than once and their distinct payloads."""
    inputs = TradeInputs(spark, root)
    p = first_run(inputs)
    a = as_of if as_of is not None else p.as_of
    return prof.duplicate_deliveries(cln.clean_trades(inputs.raw, a, p.now))


def conflicting_resends(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Same-day re-sends of a trade version with disagreeing payloads."""
    inputs = TradeInputs(spark, root)
    p = first_run(inputs)
    a = as_of if as_of is not None else p.as_of
    return prof.conflicting_resends(cln.clean_trades(inputs.raw, a, p.now))


def out_of_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions delivered after a higher version of the trade on an earlier day."""
    return prof.out_of_order_versions(TradeInputs(spark, root).raw)


def amendment_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each trade's delivery history in the feed."""
    return prof.amendment_activity(TradeInputs(spark, root).raw)


def top_resent_trades(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The trades with the most raw deliveries."""
    return prof.top_resent_trades(TradeInputs(spark, root).raw, k)


def maturity_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Active trades and notional by maturity month and currency."""
    return prof.maturity_ladder(TradeInputs(spark, root).valid)


def amendment_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each stored trade version changed against the one before it, field by field."""
    return hist.amendment_changes(TradeInputs(spark, root).staged)


# -- landing ---------------------------------------------------------------
def file_date(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's batch date from its name."""
    return lnd.file_dates(TradeInputs(spark, root).landed_files)


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file parsed by position into raw text rows."""
    inputs = TradeInputs(spark, root)
    return lnd.scan_landing(inputs.landed_files, inputs.file_lines)


def window_file_select(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rows of the landed files named for a run's batch date or the day before (no ledger).

    Defaults to the latest scheduled run, whose window the landing serves.
    """
    inputs = TradeInputs(spark, root)
    p = params if params is not None else scheduled_runs(inputs)[-1]
    files = lnd.window_arrivals(inputs.landed_files, p.etl_date, p.lookback)
    return lnd.scan_landing(files, inputs.file_lines)


def tolerant_load(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows kept, short and long rows, skipped blank lines."""
    inputs = TradeInputs(spark, root)
    return lnd.tolerant_load_stats(inputs.landed_files, inputs.file_lines)


def load_once(spark: SparkSession, root: str) -> DataFrame:
    """Landed arrivals to load when each file name loads once ever.

    The ledger of loaded names is written with these arrivals added to it.
    """
    inputs = TradeInputs(spark, root)
    ledger = lnd.ledger_from_raw(inputs.raw)
    loads = lnd.load_once(inputs.landed_files, ledger).select("file_id", "file_name", F.lit(True).alias("is_new"))
    known = ledger.select(F.lit(None).cast("bigint").alias("file_id"), "file_name", F.lit(False).alias("is_new"))
    return write_table(spark, "load_ledger", known.unionByName(loads)).where("is_new").select("file_id", "file_name")


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with its date, sizes and load state."""
    inputs = TradeInputs(spark, root)
    return lnd.landing_inventory(inputs.landed_files, inputs.file_lines, inputs.raw)


def ingest_rows(inputs: TradeInputs, p: RunParams) -> DataFrame:
    """Rows a run appends to raw from the landing (visible at its start, window, load-once)."""
    loads = lnd.select_loads(
        inputs.landed_files, lnd.ledger_from_raw(inputs.raw), p.etl_date, p.started_at, p.lookback
    )
    return lnd.scan_landing(loads, inputs.file_lines)


def batch_presence(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Whether each scheduled batch date's exact daily file exists.

    The answers are written with the status that a missing file gives the date's run: failed.  With
    ``strict`` a missing file then raises.
    """
    inputs = TradeInputs(spark, root)
    present = lnd.batch_presence(inputs.run_schedule, inputs.raw, inputs.landed_files, inputs.file_lines)
    stored = write_table(spark, "batch_presence", present.withColumn("run_status", F.when(~F.col("present"), "failed")))
    if strict:
        missing = [str(r["etl_date"]) for r in stored.where("run_status = 'failed'").orderBy("etl_date").collect()]
        if missing:
            raise MissingBatchFile(f"no daily file for {', '.join(missing)}")
    return stored.drop("run_status")


def run_outcome(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Active, expired and rejected counts after one run, computed without writing any table.

    Stages the run's window, accepts and rejects against the stored layers and
    returns the dashboard's three (status, count) rows for the resulting state.
    """
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    annotated = _annotated(inputs, p)
    valid = acc.accept_valid(annotated, inputs.valid, p.as_of, p.now)
    rejected = acc.log_rejections(annotated, inputs.rejected, p.now)
    return met.status_breakdown(met.trade_metrics(valid, rejected))


def state_diff(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Each trade's change in the valid layer over one run: inserted, replaced, expired or unchanged."""
    inputs = TradeInputs(spark, root)
    p = _params(inputs, params)
    annotated = _annotated(inputs, p)
    replaced = acc.latest_version(annotated, p.as_of, p.now).select(
        "trade_id", F.lit(True).alias("is_replaced")
    )
    after = acc.accept_valid(annotated, inputs.valid, p.as_of, p.now)
    before = inputs.valid.select(
        "trade_id", F.col("version").alias("old_version"), F.col("trade_status").alias("old_status")
    )
    # Both sides hold the whole table: dealt out alike, each task sorts few rows of them.
    parts = mrg.tasks_for(inputs.valid)
    after = after.select("trade_id", "version", "trade_status").repartition(parts, "trade_id")
    j = after.join(before.repartition(parts, "trade_id"), "trade_id", "left").join(replaced, "trade_id", "left")
    change = (
        F.when(F.col("old_version").isNull() & F.col("old_status").isNull(), "inserted")
        .when(F.col("is_replaced").isNotNull(), "replaced")
        .when((F.col("old_status") == S.ACTIVE) & (F.col("trade_status") == S.EXPIRED), "expired")
        .otherwise("unchanged")
    )
    return j.select("trade_id", change.alias("change"), "old_version", F.col("version").alias("new_version"))

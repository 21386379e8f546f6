"""Jobs that write the layer tables: one daily run, replays, catch-up, backfill.

Each job keeps its state in a store folder under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is shared storage.  Jobs
over a whole schedule use a folder named after their inputs and the library
code, so a stopped job resumes from its last committed run and a repeated job
finds its runs already done.  One-off jobs use a fresh folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from dataclasses import replace
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas as S
from ledgerloom.operators import history as hist
from ledgerloom.operators.metrics import layer_stats
from ledgerloom.plans.daily import (
    Landing,
    RunParams,
    RunStopped,
    ingest,
    run_batch,
    run_sequence,
)
from ledgerloom.plans.jobs import first_run, scheduled_runs, write_table
from ledgerloom.plans.store import STATE_COLUMNS, LayerStore
from ledgerloom.session import work_root
from ledgerloom.sources import landing as lnd
from ledgerloom.sources.files import read_feed_files
from ledgerloom.sources.simulate import simulate_trades, write_feed
from ledgerloom.sources.tables import TABLE_SCHEMAS, TradeInputs

#: What a valid row says about its trade, apart from when it was written.
VALUE_COLUMNS = [c for c in S.VALID_COLUMNS if c not in ("trade_id", "etl_date", "last_updated_date")]


@lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this library's source, so state written by other code is never resumed."""
    h = hashlib.sha1()
    pkg = Path(__file__).resolve().parent.parent
    for f in sorted(f for f in pkg.rglob("*.py") if f.relative_to(pkg).parts[0] != "llm"):
        h.update(str(f.relative_to(pkg)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def input_digest(spark: SparkSession, inputs: TradeInputs) -> str:
    """Digest of the input tables' file names, sizes and times, so state from other data is never resumed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([inputs.path(name) for name in TABLE_SCHEMAS])
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(tuple(files.agg(F.count(F.lit(1)), F.sum(each)).first()))


def _store_folder(spark: SparkSession, kind: str, key: str | None) -> str:
    name = f"{kind}-{uuid.uuid4().hex}" if key is None else f"{kind}-{key}"
    return f"{work_root(spark)}/ledgerloom/{name}"


def open_store(spark: SparkSession, inputs: TradeInputs, kind: str, key_parts: tuple | None = None) -> LayerStore:
    """A store initialised from the input folder's stored layers.

    With ``key_parts`` the folder is named by them (plus the input folder, its
    files' sizes and times, and the code digest) and reused; without, a fresh
    folder is made.
    """
    key = None
    if key_parts is not None:
        text = "|".join([os.path.abspath(inputs.root) if "://" not in inputs.root else inputs.root, code_digest(), input_digest(spark, inputs)] + [str(k) for k in key_parts])
        key = hashlib.sha1(text.encode()).hexdigest()[:16]
    store = LayerStore(spark, _store_folder(spark, kind, key))
    store.initialize(
        raw=inputs.path("raw_trades"),
        staged=inputs.path("staged_trades"),
        valid=inputs.path("valid_trades"),
        rejected=inputs.path("rejected_trades"),
    )
    return store


def landing_of(inputs: TradeInputs) -> Landing:
    return Landing(inputs.landed_files, inputs.file_lines)


# -- one run ----------------------------------------------------------------
def daily_run(spark: SparkSession, root: str, params: RunParams | None = None, strict: bool = False) -> DataFrame:
    """Run one batch date end to end and return the valid table after it.

    Loads new landing files, stages, accepts and expires, logs rejections,
    commits, then checks.  With ``strict`` a failed check raises after the
    tables are written; otherwise it is logged and kept with the run.
    """
    inputs = TradeInputs(spark, root)
    p = params if params is not None else first_run(inputs)
    store = open_store(spark, inputs, "daily")
    res = run_batch(store, p, landing_of(inputs), strict=strict)
    return store.valid(res.commit)


def full_refresh(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Rebuild staged, valid and rejected from the window alone, with no stored state or guard."""
    inputs = TradeInputs(spark, root)
    p = params if params is not None else first_run(inputs)
    store = open_store(spark, inputs, "refresh")
    res = run_batch(store, p, None, full_refresh=True)
    return store.valid(res.commit)


def backfill_date(
    spark: SparkSession,
    root: str,
    later: RunParams | None = None,
    earlier: RunParams | None = None,
) -> DataFrame:
    """Run a later batch date, then an earlier one on its result; return valid after both.

    The upsert has no recency test, so the earlier date's re-staged versions
    overwrite newer rows of the same keys.  By default the later run is the
    schedule's second run and the backfill re-runs the first date an hour after.
    """
    inputs = TradeInputs(spark, root)
    if later is None or earlier is None:
        runs = scheduled_runs(inputs)
        dates = sorted({r.etl_date for r in runs})
        if len(dates) < 2:
            raise ValueError("backfill needs two batch dates")
        first = next(r for r in runs if r.etl_date == dates[1])
        later = later or RunParams(first.etl_date, first.as_of, first.now, None, label="later")
        earlier = earlier or RunParams(
            dates[0], later.as_of, later.now + dt.timedelta(hours=1), None, label="backfill"
        )
    store = open_store(spark, inputs, "backfill")
    run_batch(store, later, None)
    res = run_batch(store, earlier, None)
    return store.valid(res.commit)


def ingest_landing(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Append the run's new landing files to raw and return the appended rows.

    Defaults to the latest scheduled run, which sees the most of the landing.
    """
    inputs = TradeInputs(spark, root)
    p = params if params is not None else scheduled_runs(inputs)[-1]
    store = open_store(spark, inputs, "ingest")
    c = ingest(store, p, landing_of(inputs))
    return store.appended("raw", S.RAW_SCHEMA, [c.seq], "load_seq").select(*S.RAW_COLUMNS)


def raw_append(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """The raw layer after appending the run's new landing files."""
    inputs = TradeInputs(spark, root)
    p = params if params is not None else scheduled_runs(inputs)[-1]
    store = open_store(spark, inputs, "append")
    return store.raw(ingest(store, p, landing_of(inputs)))


def resume_after_failure(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Stop a daily run part way twice, resume it, and report each layer's row count.

    The first attempt stops in the middle of the raw append (only part of the
    new files written), the second after the valid table is written; the third
    completes.  Readers only see committed tables, and the completed run
    overwrites the stopped attempts' uncommitted folders.
    """
    inputs = TradeInputs(spark, root)
    p = params if params is not None else scheduled_runs(inputs)[-1]
    landing = landing_of(inputs)
    store = open_store(spark, inputs, "resume")
    head = store.head()
    seq = head.seq + 1
    loads = lnd.select_loads(landing.landed_files, store.ledger(head), p.etl_date, p.started_at, p.lookback)
    first_name = loads.agg(F.min("file_name")).first()[0]
    if first_name is not None:
        part = loads.where(F.col("file_name") == first_name)
        store.write_load(seq, lnd.scan_landing(part, landing.file_lines))

    def stop_after_valid(step: str) -> None:
        if step == "valid":
            raise RunStopped(step)

    try:
        run_batch(store, p, landing, on_step=stop_after_valid)
    except RunStopped:
        pass
    res = run_batch(store, p, landing)
    return layer_stats(store.layers(res.commit))


# -- whole schedule ---------------------------------------------------------
def replay(spark: SparkSession, root: str, inputs: TradeInputs | None = None) -> LayerStore:
    """Replay every run of run_schedule in run_id order from the stored state.

    Each run sees the state the previous one committed, including files it
    loaded; a stopped replay resumes after its last committed run.
    """
    inputs = inputs or TradeInputs(spark, root)
    runs = scheduled_runs(inputs)
    store = open_store(spark, inputs, "replay", tuple((r.label, r.etl_date, r.as_of, r.now) for r in runs))
    run_sequence(store, runs, landing_of(inputs))
    return store


def replay_run_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The valid table after replaying the schedule."""
    store = replay(spark, root)
    return store.valid(store.head())


def replay_rejected_log(spark: SparkSession, root: str) -> DataFrame:
    """The rejection log after replaying the schedule."""
    store = replay(spark, root)
    return store.rejected(store.head())


def replay_staged_layer(spark: SparkSession, root: str) -> DataFrame:
    """The staged layer after replaying the schedule."""
    store = replay(spark, root)
    return store.staged(store.head())


def run_metrics_history(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard figures recorded right after each run of the replayed schedule."""
    store = replay(spark, root)
    head = store.head()
    return (
        store.commits()
        .where((F.col("seq") >= 1) & (F.col("seq") <= head.seq))
        .select(
            F.col("label").cast("bigint").alias("run_id"),
            "etl_date",
            "total",
            "active",
            "expired",
            F.col("rejected_count").alias("rejected"),
        )
    )


def daily_checks_history(spark: SparkSession, root: str) -> DataFrame:
    """The nine data checks of every run of the replayed schedule, with the run's status.

    A run with an offending row in any check has failed; it keeps its writes.
    """
    store = replay(spark, root)
    runs = store.commits().where(F.col("seq") >= 1)
    return runs.select(
        F.col("label").cast("bigint").alias("run_id"), "etl_date", F.inline("checks"), F.col("status").alias("run_status")
    ).select("run_id", "etl_date", "table_name", "column_name", "check_name", "failures", "run_status")


def growth_by_run(store: LayerStore) -> DataFrame:
    """Rows added, replaced and expired in each layer by every committed run, zeros included.

    Raw is only appended to, so its added rows are those of the run's load, repeats counted.
    """
    runs = store.commits().where(F.col("growth").isNotNull())
    run = ["seq", F.col("label").alias("run_label"), "etl_date"]
    keyed = runs.select(*run, F.inline("growth"))
    none = F.lit(0).cast("bigint")
    appended = runs.join(store.load_sizes(), "seq", "left").select(
        *run, F.lit(S.RAW_TABLE).alias("table_name"), F.coalesce("rows", none).alias("added"), none.alias("replaced"), none.alias("expired")
    )
    return keyed.unionByName(appended)


def layer_growth(spark: SparkSession, root: str) -> DataFrame:
    """How every run of the replayed schedule changed the size of each layer."""
    growth = growth_by_run(replay(spark, root))
    return growth.select(F.col("run_label").cast("bigint").alias("run_id"), "etl_date", "table_name", "added", "replaced", "expired")


def label_runs(store: LayerStore, rows: DataFrame, **columns: str) -> DataFrame:
    """Replace columns that hold a run's place in order by that run's id, under a new name."""
    runs = store.commits().where("seq > 0").select("seq", F.col("label").cast("bigint").alias("id"))
    for old, new in columns.items():
        rows = rows.join(F.broadcast(runs.withColumnsRenamed({"seq": old, "id": new})), old, "left").drop(old)
    return rows


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per trade, expirations and reactivations across the replayed runs."""
    store = replay(spark, root)
    return hist.status_transitions(store.valid_states(store.head()))


def valid_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each trade across the replayed runs, with the runs that began and ended it.

    The states are a table that every run extends; the valid table keeps only the last of them.
    """
    store = replay(spark, root)
    told = label_runs(store, hist.periods(store.valid_states(store.head())), from_seq="from_run", to_seq="to_run")
    return told.select("trade_id", "period", "from_run", "to_run", *STATE_COLUMNS)


def exposure_bridge(spark: SparkSession, root: str) -> DataFrame:
    """How active exposure per counterparty and currency moved from run to run of the replayed schedule."""
    store = replay(spark, root)
    head = store.head()
    moves = label_runs(store, hist.exposure_bridge(store.valid_states(head), store.run_seqs(head)), seq="run_id")
    return moves.select("run_id", *(c for c in moves.columns if c != "run_id"))


def rejection_followup(spark: SparkSession, root: str) -> DataFrame:
    """Trade versions rejected for their dates: when they were logged, and whether and when the trade was put right."""
    store = replay(spark, root)
    head, first = store.head(), store.known_commits()[0]
    keys = ["trade_id", "version", "seq"]
    logged = store.rejected(first).withColumn("seq", F.lit(0).cast("bigint")).select(keys).unionByName(store.rejections(head).select(keys))
    told = hist.rejection_followup(store.rejected(head), logged, store.valid_states(head))
    return label_runs(store, told, logged_seq="logged_run", settled_seq="settled_run").select(
        "trade_id", "version", "reason", "logged_run", "settled", "settled_run"
    )


def stale_in_hindsight(spark: SparkSession, root: str) -> DataFrame:
    """Trade versions that the replayed runs logged as stale only because a higher one arrived the next day."""
    store = replay(spark, root)
    head = store.head()
    found = hist.stale_in_hindsight(store.rejections(head), store.valid_states(head), store.raw_by_load(head), store.commits().where("has_layers"))
    return label_runs(store, found, seq="run_id").select("etl_date", "trade_id", "version", "superseded_by", "run_id")


def file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What became of every record of every feed file after the replayed schedule."""
    inputs = TradeInputs(spark, root)
    store = replay(spark, root)
    head = store.head()
    fates = hist.file_fates(store.raw(head), store.valid(head), store.rejected(head), store.commits().where("has_layers"))
    loaded = store.ledger(head).where("file_id is not null").select("file_id")
    waiting = inputs.landed_files.join(loaded, "file_id", "left_anti")
    unread = lnd.scan_landing(waiting, inputs.file_lines).groupBy("source_file").agg(F.count(F.lit(1)).alias("not_loaded_rows"))
    names = store.raw(head).select("source_file").unionByName(inputs.landed_files.select(F.col("file_name").alias("source_file"))).distinct()
    counts = ["loaded_rows", "accepted", "rejected", "superseded", "unprocessed", "not_loaded_rows"]
    told = names.where("source_file is not null").join(fates, "source_file", "left").join(unread, "source_file", "left").fillna(0, counts)
    return told.select(F.col("source_file").alias("file_name"), *counts)


def correct_inputs(inputs: TradeInputs) -> TradeInputs | None:
    """The inputs with each name's latest content in place of the first; None if no name came again.

    Where raw holds the name, its rows are replaced.  Otherwise the first arrival takes the content
    and keeps its own time.
    """
    spark, landed, lines = inputs.spark, inputs.landed_files, inputs.file_lines
    latest = write_table(spark, "corrections", lnd.corrections(landed, lines))
    loaded = lnd.ledger_from_raw(inputs.raw)
    of_raw = latest.join(loaded, "file_name", "left_semi")
    of_landing = latest.join(loaded, "file_name", "left_anti").where("file_id != first_id")
    if of_raw.isEmpty() and of_landing.isEmpty():
        return None
    other_rows = inputs.raw.join(of_raw.select(F.col("file_name").alias("source_file")), "source_file", "left_anti")
    raw = other_rows.select(*S.RAW_COLUMNS).unionByName(lnd.scan_landing(of_raw, lines))
    other_lines = lines.join(of_landing.select(F.col("first_id").alias("file_id")), "file_id", "left_anti")
    content = lines.join(of_landing, "file_id").select(F.col("first_id").alias("file_id"), "line_no", "text")
    folder = _store_folder(spark, "corrected-inputs", None)
    tables = {"raw_trades": raw, "file_lines": other_lines.select(content.columns).unionByName(content)}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return replace(inputs, moved={name: f"{folder}/{name}.parquet" for name in tables})


def corrected_resends(spark: SparkSession, root: str) -> DataFrame:
    """Trades that would differ if feed files sent again under a used name replaced the first ones.

    The daily load takes each name once, so it ignores them.  The schedule is replayed with and
    without the corrections, and the valid tables are compared.
    """
    corrected = correct_inputs(TradeInputs(spark, root))
    before = replay_run_schedule(spark, root)
    after = before
    if corrected is not None:
        store = replay(spark, root, corrected)
        after = store.valid(store.head())
    found = hist.valid_differences(before, after, VALUE_COLUMNS)
    values = {"version": "version", "notional": "notional", "trade_status": "status"}
    sides = {"left": "old", "right": "new"}
    return found.select("trade_id", *(F.col(f"{side}.{c}").alias(f"{when}_{name}") for c, name in values.items() for side, when in sides.items()))


def simulate_feed(spark: SparkSession, root: str, plain: int = 1000, amended: int = 50, faulty: int = 50, seed: int = 0) -> DataFrame:
    """Write a simulated feed file for every scheduled batch date, and return the rows read back from the files."""
    trades = simulate_trades(TradeInputs(spark, root).run_schedule, plain, amended, faulty, seed)
    return read_feed_files(spark, write_feed(spark, trades, _store_folder(spark, "simulated-feed", None)))


def schedule_drift(spark: SparkSession, root: str) -> DataFrame:
    """Trades that the schedule as it ran left different from one punctual run per day."""
    found = hist.valid_differences(replay_run_schedule(spark, root), catch_up_range(spark, root), VALUE_COLUMNS)
    kind = (
        F.when(F.col("left").isNull(), "missing")
        .when(F.col("right").isNull(), "extra")
        .when(~F.col("left.version").eqNullSafe(F.col("right.version")), "version")
        .otherwise("values")
    )
    return found.select("trade_id", kind.alias("difference"), F.col("left.version").alias("actual_version"), F.col("right.version").alias("regular_version"))


def split_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades that the replayed valid table holds more than once under ids that differ only in case or white space."""
    return hist.split_trades(replay_run_schedule(spark, root))


def gated_replay(spark: SparkSession, root: str, wait: dt.timedelta = dt.timedelta(minutes=30)) -> LayerStore:
    """Replay the schedule as an orchestrator runs it: each run waits for its daily file, or fails without it.

    A run without its file is recorded as failed and writes nothing; later runs go on.  A run that had
    to wait starts when the file arrives.  A stopped replay goes on after its last recorded run.
    """
    inputs = TradeInputs(spark, root)
    runs = scheduled_runs(inputs)
    store = open_store(spark, inputs, "gated", (wait, *((r.label, r.etl_date, r.as_of, r.now) for r in runs)))
    ready = {str(r["run_id"]): r["ready_micros"] for r in lnd.daily_file_ready(inputs.run_schedule, inputs.raw, inputs.landed_files, inputs.file_lines, wait).collect()}

    def start(params: RunParams) -> RunParams:
        micros = ready[params.label]
        return params if micros is None else replace(params, started_at=dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros))

    run_sequence(store, map(start, runs), landing_of(inputs), missing=[p for p in runs if ready[p.label] is None])
    return store


def gated_history(store: LayerStore) -> DataFrame:
    """Outcome of every recorded run: its status, failed checks, and what it loaded and left in the tables."""
    first = store.known_commits()[0]
    counts = [(0, store.valid(first).count(), store.rejected(first).count())]
    before = store.spark.createDataFrame(counts, "seq bigint, valid_rows bigint, rejected_rows bigint")
    runs = store.commits().where("seq > 0").join(store.load_sizes(), "seq", "left").select(
        "seq",
        F.col("label").cast("bigint").alias("run_id"),
        "etl_date",
        F.col("has_layers").alias("file_present"),
        "status",
        F.when(F.col("has_layers"), F.size(F.filter("checks", lambda c: c["failures"] > 0))).alias("failed_checks"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        (F.col("active") + F.col("expired")).alias("valid_rows"),
        F.col("rejected_count").alias("rejected_rows"),
    )
    # One row per run: a failed one leaves the tables as they were.
    so_far = Window.orderBy("seq")
    told = runs.unionByName(before, allowMissingColumns=True)
    return told.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("valid_rows", "rejected_rows")}).where("seq > 0").drop("seq")


def gated_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every scheduled run where a run needs its daily file and fails on a failed check."""
    return gated_history(gated_replay(spark, root))


def catch_up_range(
    spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """One daily run per date from ``first`` to ``last`` in order, every landed file visible.

    Each run uses its date as business date and 23:59:59 of it as audit time.
    Defaults to the range of scheduled batch dates.
    """
    inputs = TradeInputs(spark, root)
    if first is None or last is None:
        dates = [r.etl_date for r in scheduled_runs(inputs)]
        first = first or min(dates)
        last = last or max(dates)
    n = (last - first).days + 1
    runs = [
        RunParams(d, d, dt.datetime.combine(d, dt.time(23, 59, 59)), None, label=d.isoformat())
        for d in (first + dt.timedelta(days=i) for i in range(n))
    ]
    store = open_store(spark, inputs, "catchup", (first, last))
    run_sequence(store, runs, landing_of(inputs))
    return store.valid(store.head())


def late_arrival_replay(spark: SparkSession, root: str) -> DataFrame:
    """Which scheduled run picks up each landed file, and which files come too late.

    A file can be loaded only by its first arrival, once, by a run whose
    window holds its name's date and that starts after it lands; so the
    loading run is the first such run, found with one equi-join on the date.
    """
    inputs = TradeInputs(spark, root)
    files = inputs.landed_files.select("file_id", "file_name", "arrived_at").withColumn(
        "name_date", lnd.file_name_date("file_name")
    )
    w = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    files = files.withColumn("is_first", F.row_number().over(w) == 1)
    loaded = lnd.ledger_from_raw(inputs.raw).withColumn("in_raw", F.lit(True))
    files = files.join(loaded, "file_name", "left").withColumn("in_raw", F.coalesce("in_raw", F.lit(False)))
    runs = inputs.run_schedule.select("run_id", F.col("etl_date").alias("run_date"), "started_at")
    cand = files.where(F.col("is_first") & ~F.col("in_raw") & F.col("name_date").isNotNull()).select(
        "file_id",
        "arrived_at",
        F.explode(F.array(F.col("name_date"), F.date_add("name_date", 1))).alias("run_date"),
    )
    first_load = (
        cand.join(runs, "run_date")
        .where(F.col("started_at") >= F.col("arrived_at"))
        .groupBy("file_id")
        .agg(F.min(F.struct("run_id", "run_date")).alias("r"))
        .select("file_id", F.col("r.run_id").alias("loaded_by_run"), F.col("r.run_date").alias("load_date"))
    )
    out = files.join(first_load, "file_id", "left")
    status = (
        F.when(F.col("name_date").isNull(), "ignored")
        .when(F.col("in_raw") | ~F.col("is_first"), "skipped")
        .when(F.col("load_date") == F.col("name_date"), "on_time")
        .when(F.col("load_date") == F.date_add("name_date", 1), "late")
        .otherwise("missed")
    )
    return out.select("file_id", "file_name", "name_date", "loaded_by_run", status.alias("status"))

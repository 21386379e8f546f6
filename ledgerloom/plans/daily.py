"""The daily batch run and the multi-run jobs built on it.

A run for batch date E, business date A, audit time N and start time T:

1. loads the landing files of the window that are visible at T and not yet
   loaded, appending them to raw (partitioned by ``etl_date``) together with
   their names in the load ledger;
2. stages the window's raw rows: clean, keep the latest delivery per trade
   version, upsert into staged;
3. accepts the highest valid version per trade into valid and expires matured
   trades;
4. logs this batch's rejected versions against valid *after* step 3;
5. commits the new table versions, then runs the nine data checks on them.

Results depend on the sequence of runs (a version superseded next day is
logged as stale, a backfill overwrites newer rows).  What a run finds of a
trade follows from the trade's own records in earlier runs, so multi-run jobs
work out all runs in one pass, trade by trade, and then write, check and
commit the tables of each run.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas as S
from ledgerloom.functions.cleaning import audit_stamp, epoch_micros
from ledgerloom.functions.rules import is_rejected
from ledgerloom.operators.accept import (
    annotate_batch,
    annotate_batches,
    expire_sweep,
    expire_sweeps,
    is_accepted,
    latest_version,
    rejections,
    swept_spans,
)
from ledgerloom.operators.checks import CHECKS, check_suite, enforce, failed_checks
from ledgerloom.operators.cleanse import stage_batch, stage_batches
from ledgerloom.operators.merge import keyed_upserts, later_runs
from ledgerloom.operators.metrics import trade_metrics
from ledgerloom.plans.store import CHANGES_SCHEMA, LAYER_SCHEMAS, LEDGER_SCHEMA, STATE_COLUMNS, Commit, LayerStore, numbered
from ledgerloom.sources.landing import batch_presence, scan_landing, select_loads, select_loads_of_runs, visible_arrivals
from ledgerloom.sources.tables import empty_table, read_table

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RunParams:
    """Parameters of one daily run."""

    etl_date: dt.date
    as_of: dt.date
    now: dt.datetime
    started_at: dt.datetime | None = None
    label: str | None = None
    lookback: int = 1


@dataclass(frozen=True)
class Landing:
    """The landing area: arrivals and the lines of their files."""

    landed_files: DataFrame
    file_lines: DataFrame


@dataclass
class RunResult:
    commit: Commit
    checks: list[Row] = field(default_factory=list)

    @property
    def failed(self) -> list[Row]:
        return failed_checks(self.checks)


class MissingBatchFile(RuntimeError):
    """Raised when a run requires its exact daily file and it has not arrived."""


def require_daily_file(store: LayerStore, head: Commit, params: RunParams, landing: Landing) -> None:
    """Fail the run when ``trades_<etl_date>.csv`` (or ``.gz``) was neither loaded nor landed with content.

    Only arrivals visible at the run's start count; a zero-byte file counts as missing.
    """
    spark = store.spark
    dates = spark.createDataFrame([(params.etl_date,)], "etl_date date")
    visible = visible_arrivals(landing.landed_files, params.started_at)
    raw_names = store.ledger(head).select(F.col("file_name").alias("source_file"))
    present = batch_presence(dates, raw_names, visible, landing.file_lines).first()
    if present is None or not present["present"]:
        raise MissingBatchFile(f"no daily file for {params.etl_date}")


class RunStopped(RuntimeError):
    """Raised by a step hook to stop a run part way (used to exercise recovery)."""


StepHook = Callable[[str], None]


def _step(hook: StepHook | None, name: str) -> None:
    if hook is not None:
        hook(name)


def side_by_side(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Results of independent steps whose Spark jobs share the cluster instead of waiting for each other."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def write_landing_load(store: LayerStore, head: Commit, seq: int, params: RunParams, landing: Landing) -> None:
    """Append the run's newly landed files to raw as load ``seq``, and their names to the ledger."""
    loads = select_loads(landing.landed_files, store.ledger(head), params.etl_date, params.started_at, params.lookback)
    side_by_side(
        store.spark,
        lambda: store.write_ledger(seq, loads),
        lambda: store.write_load(seq, scan_landing(loads, landing.file_lines)),
    )


def changed_states(kept: DataFrame, valid: DataFrame | None, as_of: dt.date) -> DataFrame:
    """The accepted states that a run begins: of trades new to valid, amended or expired.

    ``kept`` holds the rows that the run accepted, ``valid`` the table before it.  ``only_expired``
    marks the trades that the run does not replace.  A new batch date or audit stamp alone changes no state.
    """
    columns = CHANGES_SCHEMA.fieldNames()
    begun = kept.select(columns)
    if valid is not None:
        state = F.struct(*STATE_COLUMNS)
        before = valid.join(kept.select("trade_id"), "trade_id", "left_semi").select("trade_id", state.alias("before"))
        begun = kept.select("trade_id", state.alias("after")).join(before, "trade_id", "left").where(~F.col("before").eqNullSafe(F.col("after"))).select("trade_id", "after.*")
    begun = begun.withColumn("only_expired", F.lit(False))
    if valid is None:
        return begun
    matured = valid.where((F.col("trade_status") == S.ACTIVE) & (F.col("maturity_date") < F.lit(as_of)))
    expired = matured.join(kept.select("trade_id"), "trade_id", "left_anti").withColumn("trade_status", F.lit(S.EXPIRED))
    return begun.unionByName(expired.select(*columns, F.lit(True).alias("only_expired")))


def upserted_rows(annotated: DataFrame, changes: DataFrame) -> DataFrame:
    """How many rows a run wrote to each keyed layer, and how many valid ones it only expired."""
    wrote = annotated.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(is_accepted()).alias("valid"),
        F.count_if(is_rejected()).alias("rejected"),
    ).selectExpr("stack(3, 'staged', staged, 'valid', valid, 'rejected', rejected) as (column_name, failures)")
    return wrote.unionByName(changes.agg(F.count_if("only_expired").alias("failures")).withColumn("column_name", F.lit("expired")))


def run_summaries(
    written: dict[str, DataFrame], runs: Collection[int], upserted: DataFrame | None = None, undivided: dict[str, DataFrame] | None = None
) -> dict[int, tuple[list[dict], dict, dict, dict]]:
    """Data-check results, dashboard counts and row counts of freshly written layers, and ``upserted``, in one query.

    Each of ``runs`` has its own results, over the whole tables as it left them.  A row is in the tables of the runs from
    its ``seq`` to the one before its ``until``.  Rows are counted by these two first, so one look at a row serves all
    of its runs.  ``undivided`` is that of ``check_suite``.
    """
    metrics = trade_metrics(written[S.VALID_TABLE], written[S.REJECTED_TABLE], *SPAN).selectExpr(
        *SPAN, "stack(4, 'total', total, 'active', active, 'expired', expired, 'rejected', rejected) as (column_name, failures)"
    )
    names = reduce(DataFrame.unionByName, (df.select(*SPAN, F.lit(name).alias("column_name")) for name, df in written.items()))
    sizes = names.groupBy(*SPAN, "column_name").agg(F.count(F.lit(1)).alias("failures"))

    def told(counts: DataFrame, kind: str) -> DataFrame:
        return counts.select(*SPAN, F.lit(SUMMARY_TABLE).alias("table_name"), "column_name", F.lit(kind).alias("check_name"), "failures")

    counts = [told(metrics, "count"), told(sizes, "rows")] + ([] if upserted is None else [told(upserted, "upserted")])
    spans = reduce(DataFrame.unionByName, counts, check_suite(written, in_order=False, per=SPAN, undivided=undivided))
    by_run = spans.withColumn("seq", F.explode(F.sequence("seq", F.col("until") - 1))).groupBy("seq", "table_name", "column_name", "check_name")
    found = {tuple(r[:4]): r["failures"] for r in by_run.agg(F.sum("failures").alias("failures")).collect()}

    def summary(seq: int) -> tuple[list[dict], dict, dict, dict]:
        # What has nothing to count has no row.
        checks = [{"table_name": t, "column_name": c, "check_name": k, "failures": found.get((seq, t, c, k), 0)} for t, c, k, _ in CHECKS]
        dashboard, sizes_of, new_rows = (
            {name: found.get((seq, SUMMARY_TABLE, name, kind), 0) for name in told_of}
            for kind, told_of in (("count", ("total", "active", "expired", "rejected")), ("rows", written), ("upserted", (*LAYER_SCHEMAS, "expired")))
        )
        return checks, dashboard, sizes_of, new_rows

    return {seq: summary(seq) for seq in runs}


SUMMARY_TABLE = "_dashboard"
SPAN = ("seq", "until")


def spans_up_to(table: DataFrame, last: int) -> DataFrame:
    """Rows of a table or its history with their ``seq`` and ``until``, where ``last`` is the last run to look at."""
    until = F.lit(last + 1).cast("bigint")
    return numbered(table, "seq", last).withColumn("until", F.coalesce("until", until) if "until" in table.columns else until)


def ingest(store: LayerStore, params: RunParams, landing: Landing) -> Commit:
    """Load step alone: append the run's new landing files to raw and commit (layers unchanged)."""
    head = store.head()
    if head is None:
        raise ValueError(f"store {store.root} has no initial commit")
    seq = head.seq + 1
    write_landing_load(store, head, seq, params, landing)
    return store.commit(
        head.carry(seq=seq, label=params.label, etl_date=params.etl_date, as_of=params.as_of, now=params.now, has_load=True)
    )


def run_batch(
    store: LayerStore,
    params: RunParams,
    landing: Landing | None = None,
    *,
    rows: DataFrame | None = None,
    full_refresh: bool = False,
    strict: bool = False,
    require_file: bool = False,
    on_step: StepHook | None = None,
) -> RunResult:
    """Run one batch date against the store's latest commit and commit the result.

    ``landing`` None skips ingestion (the run stages what raw already holds);
    ``rows`` are then raw rows to append without a file to record.
    ``full_refresh`` rebuilds staged, valid and rejected from the window alone,
    with no stored version guard.  ``strict`` raises ``DataCheckError`` when a
    check fails; the tables stay written either way.  ``require_file`` fails
    the run before any write when its exact daily file is missing.
    ``on_step`` is called after each write with the step's name.
    """
    head = store.latest()
    if head is None:
        raise ValueError(f"store {store.root} has no initial commit")
    seq = head.seq + 1
    E, A, N = params.etl_date, params.as_of, params.now

    if require_file:
        if landing is None:
            raise ValueError("require_file needs the landing")
        require_daily_file(store, head, params, landing)
    has_load = landing is not None or rows is not None
    if landing is not None:
        write_landing_load(store, head, seq, params, landing)
    elif rows is not None:
        store.write_ledger(seq, empty_table(store.spark, LEDGER_SCHEMA))
        store.write_load(seq, rows)
    if has_load:
        _step(on_step, "raw")
    raw = store.raw(head, seq if has_load else None)

    # Written once, in as few files as its size asks for: every step below reads the annotated batch.
    valid_prev = None if full_refresh else store.valid(head)
    annotated = store.append("batches", seq, annotate_batch(stage_batch(raw, E, A, N, params.lookback), valid_prev))
    kept, rejected = latest_version(annotated, A, N), rejections(annotated, N)

    # Each keyed layer takes this run's rows by upsert.
    upserts = {"staged": (annotated, S.STAGED_KEY), "valid": (kept, S.VALID_KEY), "rejected": (rejected, S.REJECTED_KEY)}

    def write(name: str) -> dict:
        df, keys = upserts[name]
        prior = None if full_refresh else head.layer_state(name)
        return store.upsert_layer(name, seq, prior, df, keys, (lambda valid: expire_sweep(valid, A)) if name == "valid" else None)

    def write_changes() -> DataFrame:
        return store.append("valid_changes", seq, changed_states(kept, valid_prev, A))

    written_parts = {}
    if on_step is None:
        *folders, changes, _ = side_by_side(
            store.spark,
            *(partial(write, name) for name in upserts),
            write_changes,
            lambda: store.append("rejections", seq, rejected),
        )
        written_parts = dict(zip(upserts, folders))
    else:
        for name in upserts:
            written_parts[name] = write(name)
            on_step(name)
        changes = write_changes()
        store.append("rejections", seq, rejected)

    draft = next_commit(head, seq, params, written_parts, has_load)
    written = {f"{name}_trades": spans_up_to(store.layer(name, (None, parts)), seq) for name, parts in written_parts.items()}
    summaries = run_summaries(written, [seq], spans_up_to(upserted_rows(annotated, changes), seq))
    result = record_run(store, draft, summaries[seq], full_refresh)
    _step(on_step, "commit")
    if strict:
        enforce(result.checks)
    return result


def next_commit(head: Commit, seq: int, params: RunParams, parts: dict[str, dict], has_load: bool) -> Commit:
    """The commit of a run that wrote its layers to ``parts``, still without its checks and counts."""
    return head.carry(
        seq=seq,
        label=params.label,
        etl_date=params.etl_date,
        as_of=params.as_of,
        now=params.now,
        staged=None,
        valid=None,
        rejected=None,
        **{f"{name}_parts": folders for name, folders in parts.items()},
        has_load=has_load,
        has_layers=True,
        layer_rows=None,
    )


def record_run(store: LayerStore, draft: Commit, summary: tuple[list[dict], dict, dict, dict], full_refresh: bool = False) -> RunResult:
    """Commit a run with what ``run_summaries`` tells about its written tables.

    A failed check still commits (it does not undo the writes).
    """
    checks, metrics, layer_rows, new_rows = summary
    head = store.latest()
    before = dict.fromkeys(layer_rows, 0) if full_refresh else head.layer_rows or store.layer_rows(head)
    growth = []
    for name in LAYER_SCHEMAS:
        table = f"{name}_trades"
        added = layer_rows[table] - before[table]
        growth.append({"table_name": table, "added": added, "replaced": new_rows[name] - added, "expired": new_rows["expired"] if name == "valid" else 0})
    commit = replace(
        draft,
        checks=checks,
        status="failed" if failed_checks(checks) else "succeeded",
        growth=growth,
        total=metrics["total"],
        active=metrics["active"],
        expired=metrics["expired"],
        rejected_count=metrics["rejected"],
        layer_rows=layer_rows,
    )
    result = RunResult(store.commit(commit), checks)
    if result.failed:
        text = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}={r['failures']}" for r in result.failed)
        log.warning("run %s (%s): data checks failed: %s", draft.seq, draft.label or draft.etl_date, text)
    return result


# -- several runs ------------------------------------------------------------
#: How many runs share one pass over the feed.
RUNS_PER_PASS = 32


def changed_states_of_runs(history: DataFrame, start: int) -> DataFrame:
    """``changed_states`` of several runs, each with its run's ``seq``, from the valid table's history; ``start`` is the commit before them."""
    state = F.struct(*STATE_COLUMNS)
    own = F.struct(F.col("seq"), F.lit(False).alias("only_expired"), state.alias("state"))
    told = history.withColumns({"next": F.last(state).over(later_runs(S.VALID_KEY)), "first_seq": F.min("seq").over(Window.partitionBy(*S.VALID_KEY))})
    swept = state.withField("trade_status", F.lit(S.EXPIRED))
    before_next = F.when(F.col("expired_by").isNotNull(), swept).otherwise(state)
    changes = F.array(
        F.when((F.col("seq") > start) & (F.col("seq") == F.col("first_seq")), own),
        F.when((F.col("expired_by") > F.col("seq")) & (F.col("trade_status") == S.ACTIVE), F.struct(F.col("expired_by").alias("seq"), F.lit(True).alias("only_expired"), swept.alias("state"))),
        F.when(F.col("until").isNotNull() & ~before_next.eqNullSafe(F.col("next")), F.struct(F.col("until").alias("seq"), F.lit(False).alias("only_expired"), F.col("next").alias("state"))),
    )
    each = told.select("trade_id", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
    return each.select("c.seq", "trade_id", "c.state.*", "c.only_expired")


def rows_by_run(batches: DataFrame, changes: DataFrame) -> dict[int, dict[str, int]]:
    """What ``upserted_rows`` tells, for each of several runs."""
    wrote = batches.groupBy("seq").agg(F.count(F.lit(1)).alias("staged"), F.count_if(is_accepted()).alias("valid"), F.count_if(is_rejected()).alias("rejected"))
    expired = changes.groupBy("seq").agg(F.count_if("only_expired").alias("expired"))
    return {r["seq"]: r.asDict() for r in wrote.join(expired, "seq", "full").na.fill(0).collect()}


def run_together(
    store: LayerStore,
    runs: Sequence[RunParams],
    landing: Landing | None = None,
    *,
    rows: DataFrame | None = None,
    missing: Collection[RunParams] = (),
) -> list[RunResult]:
    """Run several batch dates in order, with the tables, checks and commits of ``run_batch`` for each.

    What every run stages, accepts and rejects is worked out for all of them in one pass over the feed.  The rows
    that the runs write to a layer go into one history, from which every run's table is read and checked.
    Commits are recorded in order: where one fails, no later run is committed.

    ``rows`` are raw rows to append without a file to record, each by the run of its batch date.
    The runs in ``missing`` have no daily file: they are recorded as failed and write nothing.
    """
    head = store.latest()
    if head is None:
        raise ValueError(f"store {store.root} has no initial commit")
    by_seq = dict(enumerate(runs, head.seq + 1))
    writing = {seq: p for seq, p in by_seq.items() if p not in missing}
    written = write_pass(store, head, writing, landing, rows) if writing else {}
    results = []
    for seq, p in by_seq.items():
        if seq in written:
            parts, summary = written[seq]
            draft = next_commit(store.latest(), seq, p, parts, landing is not None or rows is not None)
            results.append(record_run(store, replace(draft, pass_seq=min(writing)), summary))
        else:
            log.warning("run %s (%s): no daily file", seq, p.label or p.etl_date)
            failed = store.latest().carry(seq=seq, label=p.label, etl_date=p.etl_date, as_of=p.as_of, now=p.now, status="failed")
            results.append(RunResult(store.commit(failed)))
    return results


def write_pass(
    store: LayerStore, head: Commit, runs: dict[int, RunParams], landing: Landing | None, rows: DataFrame | None
) -> dict[int, tuple[dict[str, dict], tuple]]:
    """Write what the given runs do to every layer, and check every run's tables; returns each run's layers and summary."""
    spark, first, last = store.spark, min(runs), max(runs)
    schedule = spark.range(1).select(
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(seq).cast("bigint").alias("seq"),
                        F.array(*(F.lit(p.etl_date - dt.timedelta(days=i)) for i in range(p.lookback + 1))).alias("dates"),
                        F.lit(p.as_of).alias("as_of"),
                        audit_stamp(p.now).alias("now"),
                        F.lit(None if p.started_at is None else epoch_micros(p.started_at)).cast("bigint").alias("started_micros"),
                    )
                    for seq, p in runs.items()
                )
            )
        )
    )
    if landing is not None:
        files = store.write_ledger(first, select_loads_of_runs(landing.landed_files, store.ledger(head), schedule))
        store.write_load(first, scan_landing(files, landing.file_lines, "load_seq"))
    elif rows is not None:
        store.write_ledger(first, empty_table(spark, LEDGER_SCHEMA))
        run_of = F.create_map(*(F.lit(v) for seq, p in runs.items() for v in (p.etl_date, seq)))
        store.write_load(first, rows.withColumn("load_seq", run_of[F.col("etl_date")].cast("bigint")))
    raw = store.raw_by_load(head)
    if landing is not None or rows is not None:
        loaded = T.StructType([*S.RAW_SCHEMA.fields, T.StructField("load_seq", T.LongType())])
        raw = raw.unionByName(read_table(spark, store.path("raw", f"pass={first}"), loaded))

    valid = store.valid(head)
    batches = store.append("batches", first, annotate_batches(stage_batches(raw, schedule), valid))
    stamp = F.col("last_updated_date")
    kept = latest_version(batches, F.col("as_of"), stamp, "seq")
    rejected = store.append("rejections", first, rejections(batches, stamp, "seq"))
    as_of = {seq: p.as_of for seq, p in runs.items()}
    histories = {
        "staged": keyed_upserts(store.staged(head), batches, S.STAGED_KEY, head.seq),
        "valid": expire_sweeps(keyed_upserts(valid, kept, S.VALID_KEY, head.seq), as_of),
        "rejected": keyed_upserts(store.rejected(head), rejected, S.REJECTED_KEY, head.seq),
    }
    histories = dict(zip(histories, side_by_side(spark, *(partial(store.append, f"{name}_history", first, df) for name, df in histories.items()))))
    parts = {seq: {name: {str(seq): store.path(f"{name}_history", f"pass={first}")} for name in histories} for seq in runs}
    # Later passes start from the last run's tables, so these are written whole.
    whole = [partial(store.write_layer, name, last, store.layer(name, (None, parts[last][name]))) for name in histories]
    spans = {f"{name}_trades": spans_up_to(df, last) for name, df in histories.items()}
    swept = spans | {S.VALID_TABLE: swept_spans(spans[S.VALID_TABLE])}

    def count_rows() -> dict[int, dict[str, int]]:
        return rows_by_run(batches, store.append("valid_changes", first, changed_states_of_runs(histories["valid"], head.seq)))

    new_rows, summaries, *folders = side_by_side(spark, count_rows, lambda: run_summaries(swept, runs, undivided=spans), *whole)
    parts[last] = dict(zip(histories, folders))
    return {seq: (parts[seq], (*summaries[seq][:-1], new_rows.get(seq, dict.fromkeys((*LAYER_SCHEMAS, "expired"), 0)))) for seq in runs}


def run_sequence(store: LayerStore, runs: Iterable[RunParams], landing: Landing | None = None, missing: Collection[RunParams] = ()) -> list[RunResult]:
    """Apply runs in order, resuming after the runs already committed.

    Runs are matched to commits by position: commit k holds run k.  A replay
    stopped at any point therefore continues with the first run it had not
    committed.  ``missing`` is that of ``run_together``.
    """
    head = store.head()
    left = list(runs)[0 if head is None else head.seq :]
    passes = (left[i : i + RUNS_PER_PASS] for i in range(0, len(left), RUNS_PER_PASS))
    return [result for together in passes for result in run_together(store, together, landing, missing=missing)]

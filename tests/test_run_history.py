"""What replayed runs leave behind, on three days of made-up feed files with answers worked out by hand.

The files are those of ``test_daily_runs``, which says what each trade is for.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas as S
from ledgerloom.operators.metrics import trade_metrics
from ledgerloom.plans import daily, jobs, runs
from ledgerloom.plans.daily import MissingBatchFile, RunStopped, run_batch, run_sequence
from ledgerloom.plans.store import LayerStore
from ledgerloom.sources.tables import TABLE_SCHEMAS, table_path
from tests.test_daily_runs import landing, params

DAY = {d: dt.date(2026, 8, d) for d in range(14, 18)}


def tables(spark, root, schedule, **more):
    """The made-up landing and a schedule of (run_id, day, hour, minute); other layers are empty but for ``more``, whose rows are added."""
    rows = [(i, DAY[d], DAY[d], dt.datetime(2026, 8, d, h, m), "scheduled") for i, d, h, m in schedule]
    land = landing(spark)
    given = {"run_schedule": spark.createDataFrame(rows, S.RUN_SCHEDULE_SCHEMA), "landed_files": land.landed_files, "file_lines": land.file_lines}
    for name, schema in TABLE_SCHEMAS.items():
        given.get(name, spark.createDataFrame([], schema)).union(spark.createDataFrame(more.get(name, []), schema)).write.parquet(table_path(str(root), name))
    return str(root)


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory):
    return tables(spark, tmp_path_factory.mktemp("replayed"), [(1, 14, 23, 0), (2, 15, 23, 0), (3, 16, 23, 0)])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_periods_of_accepted_states(spark, replayed):
    history = runs.valid_history(spark, replayed)
    assert history.count() == 21
    told = rows(history.where("trade_id in ('F', 'G', 'M')").select("trade_id", "period", "from_run", "to_run", "version", "trade_status"))
    assert told == [
        ("F", 1, 1, 2, 1, "ACTIVE"),
        ("F", 2, 2, 3, 1, "EXPIRED"),
        ("F", 3, 3, None, 2, "ACTIVE"),
        ("G", 1, 1, 3, 1, "ACTIVE"),
        ("G", 2, 3, None, 1, "EXPIRED"),
        ("M", 1, 3, None, 1, "ACTIVE"),
    ]
    now = [c for c in history.columns if c not in ("period", "from_run", "to_run")]
    assert rows(history.where("to_run is null").select(now)) == rows(runs.replay_run_schedule(spark, replayed).select(now))
    assert rows(runs.status_transitions(spark, replayed)) == [("F", 1, 1), ("G", 1, 0)]


def test_expiry_is_written(spark, replayed):
    store = runs.replay(spark, replayed)
    folders = store.head().valid_parts.values()
    written = spark.read.parquet(*folders)
    assert written.where("trade_id = 'G'").first()["trade_status"] == "EXPIRED"
    assert store.head().total == sum(trade_metrics(written, store.rejected(store.head())).first()[1:4])


def test_versions_stale_only_because_of_the_next_day(spark, replayed):
    assert rows(runs.stale_in_hindsight(spark, replayed)) == [(DAY[14], "A", 1, 2, 2)]


def test_fate_of_every_record(spark, replayed):
    assert rows(runs.file_reconciliation(spark, replayed)) == [
        ("trades_2026-08-14.csv", 16, 11, 3, 2, 0, 0),
        ("trades_2026-08-14_late.csv", 0, 0, 0, 0, 0, 1),
        ("trades_2026-08-15.csv", 4, 4, 0, 0, 0, 0),
        ("trades_2026-08-15_late.csv", 1, 1, 0, 0, 0, 0),
        ("trades_2026-08-16.csv", 3, 2, 1, 0, 0, 0),
    ]


def test_rejections_put_right(spark, replayed):
    assert rows(runs.rejection_followup(spark, replayed)) == [
        ("D", 3, "MATURITY_BEFORE_EXECUTION", 1, False, None),
        ("E", 1, "INVALID_MATURITY_DATE", 1, True, 2),
        ("J", 1, "INVALID_MATURITY_DATE", 2, True, 1),
    ]


def test_exposure_from_run_to_run(spark, replayed):
    bridge = runs.exposure_bridge(spark, replayed)
    money = [Decimal(n) for n in ("0.00", "600.00", "610.00")]
    assert rows(bridge.where("counterparty = 'CP_005'").drop("counterparty", "currency")) == [
        (1, money[0], money[1], money[0], money[0], money[0], money[1]),
        (2, money[1], money[0], money[0], money[0], -money[1], money[0]),
        (3, money[0], money[0], money[0], money[2], money[0], money[2]),
    ]
    assert bridge.where("closing != opening + added + amended + reactivated + expired").count() == 0
    last = bridge.where("run_id = 3 and closing != 0").select("counterparty", "currency", "closing")
    active = runs.replay_run_schedule(spark, replayed).where("trade_status = 'ACTIVE' and notional != 0")
    assert rows(last) == rows(active.groupBy("counterparty", "currency").agg(F.sum("notional")))


def test_drift_from_punctual_runs(spark, replayed):
    assert rows(runs.schedule_drift(spark, replayed)) == [("N", "missing", None, 1)]


def test_histories_of_checks_and_growth(spark, replayed):
    checks = runs.daily_checks_history(spark, replayed)
    assert checks.count() == 27
    assert rows(checks.where("failures > 0").select("run_id", "column_name", "failures", "run_status")) == [(i, "currency", 1, "failed") for i in (1, 2, 3)]
    growth = runs.layer_growth(spark, replayed)
    assert growth.count() == 12
    assert rows(growth.where("table_name = 'valid_trades'").select("run_id", "added", "replaced", "expired")) == [(1, 12, 0, 0), (2, 1, 11, 0), (3, 1, 5, 1)]


def test_a_run_waits_for_its_daily_file_or_fails(spark, tmp_path):
    """Files arrive at 01:00: in time for the first run, 15 minutes late for the second, too late for the third; the last has none."""
    root = tables(spark, tmp_path / "gated", [(1, 14, 23, 0), (2, 15, 0, 45), (3, 16, 0, 20), (4, 17, 23, 0)])
    assert rows(runs.gated_schedule(spark, root)) == [
        (1, DAY[14], True, "failed", 1, 16, 12, 3),
        (2, DAY[15], True, "failed", 1, 4, 13, 5),
        (3, DAY[16], False, "failed", None, 0, 13, 5),
        (4, DAY[17], False, "failed", None, 0, 13, 5),
    ]
    assert rows(jobs.batch_presence(spark, root)) == [(DAY[14], True), (DAY[15], True), (DAY[16], True), (DAY[17], False)]
    with pytest.raises(MissingBatchFile, match="2026-08-17"):
        jobs.batch_presence(spark, root, strict=True)


def test_a_stopped_load_is_not_loaded_twice(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    store.initialize(raw=None, staged=None, valid=None, rejected=None)

    def stop(step):
        raise RunStopped(step)

    with pytest.raises(RunStopped):
        run_batch(store, params(14), landing(spark), on_step=stop)
    run_batch(store, params(14), None)
    assert store.raw(store.head()).count() == 0
    run_batch(store, params(14), landing(spark))
    assert store.raw(store.head()).count() == 16


def test_files_sent_again_with_corrections(spark, tmp_path):
    # Made up for the test: one file that raw holds and one that the second run loads come again, changed.
    old = [("Y", "1"), ("Z", "1")]
    raw = [(t, v, "CP_001", "1.00", "USD", "2027-01-01", "2026-08-13", dt.date(2026, 8, 13), "trades_2026-08-13.csv") for t, v in old]
    landed = [(8, "trades_2026-08-13.csv", dt.datetime(2026, 9, 1), None), (9, "trades_2026-08-15.csv", dt.datetime(2026, 9, 1), None), (10, "trades_2026-08-15.csv", dt.datetime(2026, 9, 2), None)]
    lines = [(8, 1, "header"), (8, 2, "Z,1,CP_001,5.00,USD,2027-01-01,2026-08-13"), (9, 1, "header"), (9, 2, "A,3,CP_001,115.00,USD,2026-08-15,2026-08-15")]
    root = tables(spark, tmp_path, [(1, 14, 23, 0), (2, 15, 23, 0), (3, 16, 23, 0)], raw_trades=raw, landed_files=landed, file_lines=lines)
    # Without its corrected record of the 15th, E stays rejected, and I and J keep what the 14th said.
    assert rows(runs.corrected_resends(spark, root)) == sorted([
        ("A", 2, 3, Decimal("110.00"), Decimal("115.00"), "ACTIVE", "EXPIRED"),
        ("E", 1, None, Decimal("500.00"), None, "ACTIVE", None),
        ("I", 1, 1, Decimal("950.00"), Decimal("900.00"), "ACTIVE", "ACTIVE"),
        ("Y", 1, None, Decimal("1.00"), None, "ACTIVE", None),
        ("Z", 1, 1, Decimal("1.00"), Decimal("5.00"), "ACTIVE", "ACTIVE"),
    ], key=str)


def test_nothing_to_correct(spark, replayed):
    assert runs.corrected_resends(spark, replayed).count() == 0


def test_a_run_writes_few_files_however_many_partitions_a_shuffle_has(spark, tmp_path):
    """Each later run reads what the earlier ones wrote, so a file per partition slows all of them."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        store = LayerStore(spark, str(tmp_path))
        store.initialize(raw=None, staged=None, valid=None, rejected=None)
        commit = run_batch(store, params(14), landing(spark)).commit
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert all(len(layer.inputFiles()) < 20 for layer in (store.staged(commit), store.valid(commit), store.rejected(commit)))


def test_no_run_is_committed_after_one_that_was_not(spark, tmp_path, monkeypatch):
    """Runs are checked while the next one is written; a stopped sequence goes on where its commits end."""
    store = LayerStore(spark, str(tmp_path))
    store.initialize(raw=None, staged=None, valid=None, rejected=None)
    days = [params(d) for d in (14, 15, 16)]
    record = LayerStore.commit

    def fail_at_second(self, commit):
        if commit.seq == 2:
            raise OSError("no space left")
        return record(self, commit)

    with monkeypatch.context() as broken:
        broken.setattr(LayerStore, "commit", fail_at_second)
        with pytest.raises(OSError):
            run_sequence(store, days, landing(spark))
    again = LayerStore(spark, str(tmp_path))
    assert again.head().seq == 1
    run_sequence(again, days, landing(spark))
    whole = LayerStore(spark, str(tmp_path / "whole"))
    whole.initialize(raw=None, staged=None, valid=None, rejected=None)
    for day in days:
        run_batch(whole, day, landing(spark))
    assert rows(again.valid(again.head())) == rows(whole.valid(whole.head()))
    assert again.head().growth == whole.head().growth


def test_runs_that_share_a_pass_leave_what_single_runs_leave(spark, tmp_path, monkeypatch):
    """Dates out of order and a rerun, in two passes: one look at the feed serves several runs, and each keeps its tables, checks and counts."""
    monkeypatch.setattr(daily, "RUNS_PER_PASS", 3)
    days = [params(d) for d in (15, 14, 16, 16)]
    together, single = (LayerStore(spark, str(tmp_path / name)) for name in ("together", "single"))
    for store in (together, single):
        store.initialize(raw=None, staged=None, valid=None, rejected=None)
    run_sequence(together, days, landing(spark))
    for day in days:
        run_batch(single, day, landing(spark))
    assert [c.pass_seq for c in together.known_commits()] == [None, 1, 1, 1, 4]
    for a, b in zip(together.known_commits()[1:], single.known_commits()[1:], strict=True):
        assert (a.checks, a.status, a.growth, a.layer_rows, a.total) == (b.checks, b.status, b.growth, b.layer_rows, b.total), a.seq
        assert all(rows(x) == rows(y) for x, y in zip(together.layers(a).values(), single.layers(b).values(), strict=True)), a.seq
    for told in ("valid_states", "rejections", "ledger"):
        assert rows(getattr(together, told)(together.head())) == rows(getattr(single, told)(single.head())), told


def test_runs_that_share_a_pass_store_the_rows_they_keep_once(spark, tmp_path):
    """Runs without new records leave the tables as they are: storing and checking them takes no copy for each run."""
    # Made up for the test: a trade is stored twice with an unknown status, and one of the two matures on the way.
    stored = [("TWICE", 1, "C", Decimal(1), "USD", dt.date(2026, m, 15), DAY[14], "PENDING", DAY[14], dt.datetime(2026, 8, 1)) for m in (8, 12)]
    valid = str(tmp_path / "valid")
    spark.createDataFrame(stored, S.VALID_SCHEMA).write.parquet(valid)
    days = [params(d) for d in (14, 15, 20, 21, 22, 23)]
    together, single = (LayerStore(spark, str(tmp_path / name)) for name in ("together", "single"))
    for store in (together, single):
        store.initialize(raw=None, staged=None, valid=valid, rejected=None)
    run_sequence(together, days, landing(spark))
    for day in days:
        run_batch(single, day, landing(spark))
    for a, b in zip(together.known_commits()[1:], single.known_commits()[1:], strict=True):
        assert (a.checks, a.growth, a.layer_rows, a.total) == (b.checks, b.growth, b.layer_rows, b.total), a.seq
        assert rows(together.valid(a)) == rows(single.valid(b)), a.seq
    assert {c["failures"] for c in a.checks if c["check_name"] == "unique"} == {2}
    written = sum(spark.read.parquet(together.path(folder)).count() for folder in ("staged", "staged_history"))
    assert written <= 3 * together.staged(together.head()).count()

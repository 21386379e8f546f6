"""Three daily runs over hand-written feed files, checked against counts worked out by hand.

The trades below are made up for the test.  Each letter exercises one rule:
next-day amendments (A), a version replaced later without a log row (B),
stale versions within a batch (C), an invalid higher version not hiding a
valid lower one (D), a corrected re-send (E), expiry then amendment (F, G),
equal versions replacing (I), a bad re-send not evicting (J), trimming,
rounding and an unlisted currency (K), same-day ties (L), one-day-late (M)
and too-late (N) files, and an all-blank record.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas as S
from ledgerloom.plans.daily import Landing, RunParams, run_batch
from ledgerloom.plans.runs import growth_by_run
from ledgerloom.plans.store import LayerStore

HEADER = "TRADE_ID,VERSION,COUNTERPARTY,NOTIONAL,CURRENCY,MATURITY_DATE,EXECUTION_DATE"
FILES = [
    # (file_id, name, arrival day, lines)
    (1, "trades_2026-08-14.csv", 14, [
        "A,1,CP_001,100.00,USD,2027-01-01,2026-08-14",
        "B,1,CP_001,200.00,EUR,2027-01-01,2026-08-14",
        "C,1,CP_002,300.00,GBP,2027-01-01,2026-08-14",
        "C,2,CP_002,310.00,GBP,2027-01-01,2026-08-14",
        "D,2,CP_003,400.00,JPY,2027-01-01,2026-08-14",
        "D,3,CP_003,410.00,JPY,2026-08-01,2026-08-14",
        "E,1,CP_004,500.00,AUD,2026-02-30,2026-08-14",
        "F,1,CP_005,600.00,CAD,2026-08-14,2026-08-14",
        "G,1,CP_006,700.00,CHF,2026-08-15,2026-08-14",
        "H,2,CP_007,800.00,USD,2027-01-01,2026-08-14",
        "I,1,CP_008,900.00,USD,2027-01-01,2026-08-14",
        "J,1,CP_009,1000.00,USD,2027-01-01,2026-08-14",
        " K ,1,CP_010,1.005,usd,2027-01-01,2026-08-14",
        "L,1,CP_011,10.00,USD,2027-01-01,2026-08-14",
        "L,1,CP_011,20.00,USD,2027-01-01,2026-08-14",
        ",x,,abc,,2027-01-01,bad",
    ]),
    (2, "trades_2026-08-15.csv", 15, [
        "A,2,CP_001,110.00,USD,2027-01-01,2026-08-15",
        "E,1,CP_004,500.00,AUD,2027-01-01,2026-08-14",
        "I,1,CP_008,950.00,USD,2027-01-01,2026-08-14",
        "J,1,CP_009,1050.00,USD,,2026-08-14",
    ]),
    (3, "trades_2026-08-16.csv", 16, [
        "B,2,CP_001,210.00,EUR,2027-01-01,2026-08-16",
        "F,2,CP_005,610.00,CAD,2027-01-01,2026-08-16",
        "H,1,CP_007,790.00,USD,2027-01-01,2026-08-16",
    ]),
    (4, "trades_2026-08-15_late.csv", 16, ["M,1,CP_012,50.00,USD,2027-01-01,2026-08-15"]),
    (5, "trades_2026-08-14_late.csv", 16, ["N,1,CP_013,60.00,USD,2027-01-01,2026-08-14"]),
]

# (raw, staged, valid, active, expired, rejected) after each run
EXPECTED = {
    14: (16, 15, 12, 12, 0, 3),
    15: (20, 16, 13, 12, 1, 5),
    16: (24, 20, 14, 13, 1, 6),
}


def landing(spark):
    files = spark.createDataFrame(
        [(fid, name, dt.datetime(2026, 8, day, 1, 0), None) for fid, name, day, _ in FILES], S.LANDED_FILES_SCHEMA
    )
    lines = spark.createDataFrame(
        [(fid, i + 1, text) for fid, _, _, body in FILES for i, text in enumerate([HEADER] + body)],
        S.FILE_LINES_SCHEMA,
    )
    return Landing(files, lines)


def params(day: int) -> RunParams:
    d = dt.date(2026, 8, day)
    return RunParams(d, d, dt.datetime(2026, 8, day), dt.datetime(2026, 8, day, 23, 0), label=str(day))


@pytest.fixture(scope="module")
def three_runs(spark, tmp_path_factory):
    store = LayerStore(spark, str(tmp_path_factory.mktemp("golden")))
    store.initialize(raw=None, staged=None, valid=None, rejected=None)
    land = landing(spark)
    results = {}
    for day in (14, 15, 16):
        res = run_batch(store, params(day), land)
        layers = store.layers(res.commit)
        valid = layers[S.VALID_TABLE]
        counts = (
            layers[S.RAW_TABLE].count(),
            layers[S.STAGED_TABLE].count(),
            valid.count(),
            valid.where(F.col("trade_status") == "ACTIVE").count(),
            valid.where(F.col("trade_status") == "EXPIRED").count(),
            layers[S.REJECTED_TABLE].count(),
        )
        results[day] = (counts, {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in res.checks})
    return store, land, results


def test_counts_after_each_run(three_runs):
    _, _, results = three_runs
    for day, want in EXPECTED.items():
        assert results[day][0] == want, day


def test_growth_of_each_layer(three_runs):
    store, _, _ = three_runs
    got = {(r["run_label"], r["table_name"]): (r["added"], r["replaced"], r["expired"]) for r in growth_by_run(store).collect()}
    assert got == {
        ("14", "raw_trades"): (16, 0, 0),
        ("14", "staged_trades"): (15, 0, 0),
        ("14", "valid_trades"): (12, 0, 0),
        ("14", "rejected_trades"): (3, 0, 0),
        # The window holds the day before too, so its rows are written again.  F expires as it is replaced.
        ("15", "raw_trades"): (4, 0, 0),
        ("15", "staged_trades"): (1, 15, 0),
        ("15", "valid_trades"): (1, 11, 0),
        ("15", "rejected_trades"): (2, 2, 0),
        ("16", "raw_trades"): (4, 0, 0),
        ("16", "staged_trades"): (4, 4, 0),
        ("16", "valid_trades"): (1, 5, 1),
        ("16", "rejected_trades"): (1, 1, 0),
    }


def test_only_currency_check_fails(three_runs):
    _, _, results = three_runs
    for day in EXPECTED:
        checks = results[day][1]
        assert len(checks) == 9
        assert checks[("valid_trades", "currency", "accepted_values")] == 1
        assert sum(v for k, v in checks.items() if k[1] != "currency") == 0


def test_valid_rows_after_last_run(three_runs):
    store, _, _ = three_runs
    rows = {r["trade_id"]: r for r in store.valid(store.head()).collect()}
    assert (rows["A"]["version"], str(rows["A"]["notional"])) == (2, "110.00")
    assert rows["D"]["version"] == 2
    assert rows["G"]["trade_status"] == "EXPIRED"
    assert rows["G"]["last_updated_date"] == dt.datetime(2026, 8, 15)
    assert (rows["F"]["version"], rows["F"]["trade_status"]) == (2, "ACTIVE")
    assert str(rows["I"]["notional"]) == "950.00"
    assert str(rows["J"]["notional"]) == "1000.00"
    assert (str(rows["K"]["notional"]), rows["K"]["currency"]) == ("1.01", "usd")
    assert str(rows["L"]["notional"]) == "20.00"
    assert "M" in rows and "N" not in rows
    u = rows["UNKNOWN"]
    assert (u["version"], str(u["notional"]), u["execution_date"]) == (0, "0.00", dt.date(2026, 8, 15))


def test_rejection_log_after_last_run(three_runs):
    store, _, _ = three_runs
    got = {(r["trade_id"], r["version"]): r["rejection_reason"] for r in store.rejected(store.head()).collect()}
    assert got == {
        ("A", 1): "STALE_VERSION: incoming version (1) < existing version (2)",
        ("C", 1): "STALE_VERSION: incoming version (1) < existing version (2)",
        ("D", 3): "MATURITY_BEFORE_EXECUTION: maturity_date (2026-08-01) < execution_date (2026-08-14)",
        ("E", 1): "INVALID_MATURITY_DATE: NULL or unparseable date",
        ("H", 1): "STALE_VERSION: incoming version (1) < existing version (2)",
        ("J", 1): "INVALID_MATURITY_DATE: NULL or unparseable date",
    }


def test_rerun_changes_nothing(spark, three_runs):
    store, land, _ = three_runs
    before = {name: sorted(map(tuple, df.collect())) for name, df in store.layers(store.head()).items() if name != S.RAW_TABLE}
    raw_before = store.raw(store.head()).count()
    res = run_batch(store, params(16), land)
    after = {name: sorted(map(tuple, df.collect())) for name, df in store.layers(res.commit).items() if name != S.RAW_TABLE}
    assert store.raw(res.commit).count() == raw_before
    assert before == after


def test_a_missing_daily_file_fails_the_run_before_any_write(spark, tmp_path):
    from ledgerloom.plans.daily import MissingBatchFile

    store = LayerStore(spark, str(tmp_path / "missing"))
    store.initialize(raw=None, staged=None, valid=None, rejected=None)
    land = landing(spark)
    with pytest.raises(MissingBatchFile):
        run_batch(store, params(17), land, require_file=True)
    assert store.head().seq == 0
    res = run_batch(store, params(14), land, require_file=True)
    assert res.commit.seq == 1


def test_versions_never_decrease_and_rejections_never_vanish(three_runs):
    store, _, _ = three_runs
    commits = sorted(store.known_commits(), key=lambda c: c.seq)
    prev_versions: dict = {}
    prev_rejected: set = set()
    for c in commits:
        versions = {r["trade_id"]: r["version"] for r in store.valid(c).collect()}
        rejected = {(r["trade_id"], r["version"]) for r in store.rejected(c).collect()}
        assert all(versions.get(t, -1) >= v for t, v in prev_versions.items()), c.seq
        assert prev_rejected <= rejected, c.seq
        prev_versions, prev_rejected = versions, rejected

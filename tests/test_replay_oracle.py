"""The replayed schedule against a step-by-step DuckDB replay of the same runs.

The DuckDB side keeps raw, staged, valid and rejected as tables and applies,
for each run in run_id order, the load rule (visible, first arrival of its
name, in the window, not loaded before) and then the reference SQL of the
staging, acceptance and rejection steps with that run's parameters.  The
landing lines are parsed once by Spark (that parsing has its own tests).
"""

import datetime as dt

import duckdb
import pytest

from ledgerloom.plans import reference_sql as R
from ledgerloom.plans import runs
from ledgerloom.plans.jobs import scheduled_runs
from ledgerloom.sources import landing as lnd
from ledgerloom.sources.tables import TradeInputs
from tests.conftest import data_dir


def literal_params(p) -> str:
    return (
        f"p AS (SELECT DATE '{p.etl_date}' AS e, DATE '{p.as_of}' AS a, "
        f"TIMESTAMP '{p.now.strftime('%Y-%m-%d %H:%M:%S.%f')}' AS n)"
    )


def duck_replay(spark, root, run_list=None, ingest=True, base_raw=True, empty_layers=False):
    """Replay runs step by step in DuckDB; returns the connection and per-run dashboard counts.

    ``run_list`` defaults to run_schedule; ``ingest`` False stages what raw holds;
    ``base_raw`` False starts from an empty raw table.
    """
    inputs = TradeInputs(spark, root)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("raw_trades", "staged_trades", "valid_trades", "rejected_trades", "landed_files"):
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    if not base_raw:
        con.execute("DELETE FROM raw_trades")
    if empty_layers:
        for t in ("staged_trades", "valid_trades", "rejected_trades"):
            con.execute(f"DELETE FROM {t}")
    rows = lnd.parse_records(lnd.data_lines(inputs.file_lines)).select("file_id", "line_no", *lnd.S.FEED_FIELDS).toPandas()
    con.register("landing_rows_df", rows)
    con.execute("CREATE TABLE landing_rows AS SELECT * FROM landing_rows_df")
    con.execute("CREATE TABLE ledger AS SELECT DISTINCT source_file AS file_name FROM raw_trades WHERE source_file IS NOT NULL")
    metrics = {}
    statuses = [dict(con.sql("SELECT trade_id, trade_status FROM valid_trades").fetchall())]
    for p in run_list if run_list is not None else scheduled_runs(inputs):
        d0, d1 = p.etl_date - dt.timedelta(days=1), p.etl_date
        visible = (
            f"WHERE arrived_at <= TIMESTAMPTZ '{p.started_at.strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"
            if p.started_at is not None
            else ""
        )
        if ingest:
            con.execute(
                f"""CREATE OR REPLACE TABLE loads AS
                SELECT file_id, file_name FROM (
                  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) AS rn
                  FROM landed_files {visible}
                ) WHERE rn = 1
                  AND (contains(file_name, 'trades_{d0}') OR contains(file_name, 'trades_{d1}'))
                  AND file_name NOT IN (SELECT file_name FROM ledger)"""
            )
            con.execute(
                """INSERT INTO raw_trades
                SELECT r.trade_id, r.version, r.counterparty, r.notional, r.currency, r.maturity_date, r.execution_date,
                  CAST(try_strptime(nullif(regexp_extract(l.file_name, 'trades_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d') AS DATE),
                  l.file_name
                FROM landing_rows r JOIN loads l USING (file_id)"""
            )
            con.execute("INSERT INTO ledger SELECT file_name FROM loads")
        lit = literal_params(p)
        for name, sql in (("staged", R.STAGE_WINDOW_SQL), ("valid", R.ACCEPT_VALID_SQL), ("rejected", R.LOG_REJECTIONS_SQL)):
            con.execute(f"CREATE OR REPLACE TABLE next_{name} AS {sql.replace(R.PARAMS_CTE, lit)}")
        for name in ("staged", "valid", "rejected"):
            con.execute(f"CREATE OR REPLACE TABLE {name}_trades AS SELECT * FROM next_{name}")
        metrics[p.label] = tuple(con.sql(R.TRADE_METRICS_SQL).fetchall()[0])
        statuses.append(dict(con.sql("SELECT trade_id, trade_status FROM valid_trades").fetchall()))
    return con, metrics, statuses


def bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_step_by_step_sql(spark, folder):
    root = data_dir(folder)
    con, metrics, statuses = duck_replay(spark, root)
    assert bag(runs.replay_run_schedule(spark, root).collect()) == bag(con.sql("SELECT * FROM valid_trades").fetchall())
    assert bag(runs.replay_rejected_log(spark, root).collect()) == bag(con.sql("SELECT * FROM rejected_trades").fetchall())
    assert bag(runs.replay_staged_layer(spark, root).collect()) == bag(con.sql("SELECT * FROM staged_trades").fetchall())
    store = runs.replay(spark, root)
    raw_rows = store.raw(store.head()).count()
    assert raw_rows == con.sql("SELECT count(*) FROM raw_trades").fetchall()[0][0]
    history = {str(r["run_id"]): (r["total"], r["active"], r["expired"], r["rejected"]) for r in runs.run_metrics_history(spark, root).collect()}
    assert history == metrics
    transitions = {}
    for before, after in zip(statuses, statuses[1:]):
        for t, st in after.items():
            prev = before.get(t)
            e, r = transitions.get(t, (0, 0))
            if prev == "ACTIVE" and st == "EXPIRED":
                e += 1
            if prev == "EXPIRED" and st == "ACTIVE":
                r += 1
            transitions[t] = (e, r)
    want = {t: v for t, v in transitions.items() if v != (0, 0)}
    got = {r["trade_id"]: (r["expirations"], r["reactivations"]) for r in runs.status_transitions(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_late_arrival_report_agrees_with_the_replay(spark, folder):
    root = data_dir(folder)
    store = runs.replay(spark, root)
    labels = {c.seq: c.label for c in store.known_commits()}
    loaded_by = {f["file_name"]: int(labels[f["load_seq"]]) for f in store.ledger(store.head()).where("load_seq > 0").collect()}
    report = runs.late_arrival_replay(spark, root).where("loaded_by_run is not null").collect()
    assert {r["file_name"]: r["loaded_by_run"] for r in report} == loaded_by


def test_catch_up_range_matches_step_by_step_sql(spark):
    from ledgerloom.plans.daily import RunParams

    root = data_dir("sf0.001")
    dates = sorted({r.etl_date for r in scheduled_runs(TradeInputs(spark, root))})
    first, last = dates[0], dates[-1]
    run_list = [
        RunParams(d, d, dt.datetime.combine(d, dt.time(23, 59, 59)), None, label=d.isoformat())
        for d in (first + dt.timedelta(days=i) for i in range((last - first).days + 1))
    ]
    con, _, _ = duck_replay(spark, root, run_list)
    assert bag(runs.catch_up_range(spark, root).collect()) == bag(con.sql("SELECT * FROM valid_trades").fetchall())


def test_single_runs_match_step_by_step_sql(spark):
    from ledgerloom.plans.daily import RunParams

    root = data_dir("sf0.001")
    schedule = scheduled_runs(TradeInputs(spark, root))
    first, last = schedule[0], schedule[-1]
    valid = "SELECT * FROM valid_trades"

    con, _, _ = duck_replay(spark, root, [first])
    assert bag(runs.daily_run(spark, root).collect()) == bag(con.sql(valid).fetchall())

    con, _, _ = duck_replay(spark, root, [first], ingest=False, empty_layers=True)
    assert bag(runs.full_refresh(spark, root).collect()) == bag(con.sql(valid).fetchall())

    dates = sorted({r.etl_date for r in schedule})
    later_run = next(r for r in schedule if r.etl_date == dates[1])
    later = RunParams(later_run.etl_date, later_run.as_of, later_run.now, None, label="later")
    earlier = RunParams(dates[0], later.as_of, later.now + dt.timedelta(hours=1), None, label="backfill")
    con, _, _ = duck_replay(spark, root, [later, earlier], ingest=False)
    assert bag(runs.backfill_date(spark, root).collect()) == bag(con.sql(valid).fetchall())

    con, _, _ = duck_replay(spark, root, [last])
    counts = {r["table_name"]: r["row_count"] for r in runs.resume_after_failure(spark, root).collect()}
    for t in ("raw_trades", "staged_trades", "valid_trades", "rejected_trades"):
        assert counts[t] == con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0], t

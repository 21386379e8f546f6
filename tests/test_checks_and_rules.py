"""Data checks on deliberately broken tables, cleaning edge cases, and order independence."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom import schemas as S
from ledgerloom.operators import accept, checks, cleanse, merge
from ledgerloom.operators.metrics import layer_stats, status_breakdown, trade_metrics
from ledgerloom.plans import jobs
from ledgerloom.sources.tables import TradeInputs
from tests.conftest import data_dir

NOW = dt.datetime(2026, 8, 14, 12, 0)
D = dt.date(2026, 8, 14)


def valid_row(tid, version=1, currency="USD", status="ACTIVE", maturity=dt.date(2027, 1, 1)):
    return (tid, version, "CP", Decimal("1.00"), currency, maturity, D, status, D, NOW)


def tables(spark, staged=(), valid=(), rejected=()):
    return {
        S.STAGED_TABLE: spark.createDataFrame(list(staged), S.STAGED_SCHEMA),
        S.VALID_TABLE: spark.createDataFrame(list(valid), S.VALID_SCHEMA),
        S.REJECTED_TABLE: spark.createDataFrame(list(rejected), S.REJECTED_SCHEMA),
    }


def suite(spark, **kw):
    return {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in checks.check_suite(tables(spark, **kw)).collect()}


def test_all_checks_pass_on_clean_tables(spark):
    got = suite(
        spark,
        staged=[("A", 1, "CP", Decimal("1.00"), "USD", None, D, D, NOW)],
        valid=[valid_row("A"), valid_row("B", status="EXPIRED")],
        rejected=[("A", 0, "CP", Decimal("1.00"), "USD", None, D, D, "INVALID_MATURITY_DATE: NULL or unparseable date", NOW)],
    )
    assert len(got) == 9 and set(got.values()) == {0}


def test_each_check_fails_on_its_broken_table(spark):
    got = suite(
        spark,
        staged=[(None, None, "CP", Decimal("1.00"), "USD", None, D, D, NOW)],
        valid=[
            valid_row(None),
            valid_row("A"),
            valid_row("A", version=2),
            valid_row("B", currency="usd", maturity=None),
            valid_row("C", currency=" USD", status="active"),
            valid_row("D", currency=None, status=None),
        ],
        rejected=[(None, 1, "CP", Decimal("1.00"), "USD", None, D, D, None, NOW)],
    )
    assert got == {
        ("staged_trades", "trade_id", "not_null"): 1,
        ("staged_trades", "version", "not_null"): 1,
        ("valid_trades", "trade_id", "not_null"): 1,
        ("valid_trades", "trade_id", "unique"): 2,
        ("valid_trades", "maturity_date", "not_null"): 1,
        ("valid_trades", "currency", "accepted_values"): 2,
        ("valid_trades", "trade_status", "accepted_values"): 1,
        ("rejected_trades", "trade_id", "not_null"): 1,
        ("rejected_trades", "rejection_reason", "not_null"): 1,
    }


def test_metrics_are_zero_on_empty_tables(spark):
    t = tables(spark)
    m = trade_metrics(t[S.VALID_TABLE], t[S.REJECTED_TABLE])
    assert tuple(m.first()) == (0, 0, 0, 0)
    assert [tuple(r) for r in status_breakdown(m).collect()] == [("Active", 0), ("Expired", 0), ("Rejected", 0)]
    t[S.RAW_TABLE] = spark.createDataFrame([], S.RAW_SCHEMA)
    assert {r["row_count"] for r in layer_stats(t).collect()} == {0}


def test_cleaning_edge_cases(spark):
    # made-up raw field values covering each cleaning rule
    cases = [
        (" 3 ", "3.00", 3, Decimal("3.00")),
        ("2.5", "2.5", 3, Decimal("2.50")),
        ("-2.5", "-2.5", -3, Decimal("-2.50")),
        ("1.005", "1.005", 1, Decimal("1.01")),
        ("1e2", "1.234e+06", 100, Decimal("1234000.00")),
        ("12345678901", "12345678901", 0, Decimal("12345678901.00")),
        ("v2", "1,234.50", 0, Decimal("0.00")),
        ("\t2", "NaN", 0, Decimal("0.00")),
        (None, "n/a", 0, Decimal("0.00")),
    ]
    rows = [(f"T{i}", v, " cp ", n, None, "2026-11-31", "2026-9-5", D, "f") for i, (v, n, _, _) in enumerate(cases)]
    raw = spark.createDataFrame(rows, S.RAW_SCHEMA)
    out = {r["trade_id"]: r for r in cleanse.clean_trades(raw, D, NOW).collect()}
    for i, (_, _, version, notional) in enumerate(cases):
        r = out[f"T{i}"]
        assert (r["version"], r["notional"]) == (version, notional), i
        assert r["counterparty"] == "cp" and r["currency"] == "USD"
        assert r["maturity_date"] is None and r["execution_date"] == D
        assert r["last_updated_date"] == NOW


def test_ids_keep_tabs_and_case(spark):
    # made-up ids: spaces are trimmed, tabs, no-break spaces and case are kept
    raw = spark.createDataFrame(
        [(" a1 ", "1", "", "1", " ", "2027-01-01", "2026-08-14", D, "f"), ("\ta1", "1", None, "1", "EUR", "2027-01-01", "x", D, "f"),
         (" A1", "1", "c", "1", "usd", " 2027-01-01 ", "2026-08-14 00:00", D, "f")],
        S.RAW_SCHEMA,
    )
    got = sorted((r["trade_id"], r["counterparty"], r["currency"], r["maturity_date"]) for r in cleanse.clean_trades(raw, D, NOW).collect())
    assert got == sorted([
        ("a1", "UNKNOWN", "USD", dt.date(2027, 1, 1)),
        ("\ta1", "UNKNOWN", "EUR", dt.date(2027, 1, 1)),
        (" A1", "c", "usd", dt.date(2027, 1, 1)),
    ])


def test_upsert_replaces_matching_keys_and_keeps_the_rest(spark):
    target = spark.createDataFrame([valid_row("A"), valid_row("B"), valid_row(None)], S.VALID_SCHEMA)
    source = spark.createDataFrame([valid_row("B", version=5), valid_row("C")], S.VALID_SCHEMA)
    got = sorted(((r["trade_id"] or ""), r["version"]) for r in merge.keyed_upsert(target, source, ["trade_id"]).collect())
    assert got == [("", 1), ("A", 1), ("B", 5), ("C", 1)]


def test_expire_sweep_is_one_way_and_keeps_the_stamp(spark):
    v = spark.createDataFrame(
        [valid_row("A", maturity=dt.date(2026, 8, 13)), valid_row("B", status="EXPIRED", maturity=dt.date(2027, 1, 1)), valid_row("C", maturity=D)],
        S.VALID_SCHEMA,
    )
    got = {r["trade_id"]: (r["trade_status"], r["last_updated_date"]) for r in accept.expire_sweep(v, D).collect()}
    assert got == {"A": ("EXPIRED", NOW), "B": ("EXPIRED", NOW), "C": ("ACTIVE", NOW)}


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    root = data_dir("sf0.001")
    inputs = TradeInputs(spark, root)
    p = jobs.first_run(inputs)
    shuffled = inputs.raw.repartition(13, F.rand(7))
    a = cleanse.stage_batch(inputs.raw, p.etl_date, p.as_of, p.now)
    b = cleanse.stage_batch(shuffled, p.etl_date, p.as_of, p.now)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)

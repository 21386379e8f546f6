"""Reports on the feed and the layers, on small tables with answers worked out by hand.

All trades and files below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from ledgerloom import schemas as S
from ledgerloom.operators import profiling
from ledgerloom.plans import jobs
from ledgerloom.plans.daily import RunParams
from ledgerloom.sources import landing

D1, D2, D3 = (dt.date(2026, 8, day) for day in (14, 15, 16))
LATER = dt.date(2027, 1, 5)
NOW = dt.datetime(2026, 8, 16, 12, 0)


def raw(spark, *rows):
    """Raw rows from (trade_id, version, etl_date) and other fields by name."""
    blank = {"counterparty": "CP", "notional": "1.00", "currency": "USD", "maturity_date": "2027-01-05", "execution_date": "2026-08-14", "source_file": "f.csv"}
    full = [blank | {"trade_id": t, "version": v, "etl_date": d} | other for t, v, d, other in rows]
    return spark.createDataFrame([tuple(r[c] for c in S.RAW_COLUMNS) for r in full], S.RAW_SCHEMA)


def staged(spark, *rows):
    """Staged rows from (trade_id, version, etl_date, notional)."""
    return spark.createDataFrame([(t, v, "CP", Decimal(n), "USD", LATER, D1, d, NOW) for t, v, d, n in rows], S.STAGED_SCHEMA)


def valid(spark, *rows):
    """Valid rows from (trade_id, version, currency, maturity_date, status)."""
    return spark.createDataFrame([(t, v, "CP", Decimal("1.50"), c, m, D1, s, D1, NOW) for t, v, c, m, s in rows], S.VALID_SCHEMA)


def rejected(spark, *rows):
    """Rejected rows from (trade_id, version, etl_date, reason)."""
    return spark.createDataFrame([(t, v, "CP", Decimal(1), "USD", None, D1, d, r, NOW) for t, v, d, r in rows], S.REJECTED_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_after_a_higher_one_of_an_earlier_day(spark):
    feed = raw(spark, ("A", "1", D1, {}), ("A", "3", D2, {}), ("A", "2", D3, {}), ("A", "2", D3, {}), ("A", "3", D3, {}), ("B", "2", D1, {}), ("B", "1", D1, {}))
    assert rows(profiling.out_of_order_versions(feed)) == [("A", 2, D3, 3)]


def test_missing_versions(spark):
    layer = staged(spark, ("A", 1, D1, 1), ("A", 2, D1, 1), ("B", 1, D1, 1), ("B", 4, D1, 1), ("C", 2, D1, 1), ("D", 0, D1, 1))
    assert rows(profiling.version_gaps(layer)) == [("B", 4, 2, 2), ("C", 2, 1, 1)]


def test_resends(spark):
    feed = staged(
        spark,
        *[("A", 1, D1, 1), ("A", 1, D1, 2), ("A", 1, D1, 2)],  # two payloads on one day
        *[("B", 1, D1, 1), ("B", 1, D1, 1)],  # an exact copy
        *[("C", 1, D1, 1), ("C", 1, D2, 2)],  # corrected the next day
        ("D", 1, D1, 1),
    )
    assert rows(profiling.conflicting_resends(feed)) == [("A", 1, D1, 3, 2)]
    assert rows(profiling.duplicate_deliveries(feed)) == [("A", 1, 3, 1, D1, D1, 2), ("B", 1, 2, 1, D1, D1, 1), ("C", 1, 2, 2, D1, D2, 2)]


def test_trades_accepted_and_rejected(spark):
    layer = valid(spark, ("A", 2, "USD", LATER, "ACTIVE"), ("B", 5, "USD", LATER, "ACTIVE"), ("C", 1, "USD", LATER, "ACTIVE"))
    log = rejected(spark, ("A", 1, D1, "x"), ("A", 3, D1, "x"), ("B", 4, D1, "x"), ("Z", 1, D1, "x"))
    assert rows(profiling.valid_rejected_overlap(layer, log)) == [("A", 2, 2, 3, True), ("B", 5, 1, 4, False)]


def test_unlisted_currencies(spark):
    feed = raw(
        spark,
        ("A", "1", D1, {"currency": "usd"}),
        ("A", "2", D2, {"currency": "usd"}),
        ("B", "1", D2, {"currency": " XXX"}),
        ("C", "1", D1, {"currency": None}),
        ("D", "1", D1, {"currency": "EUR"}),
    )
    assert rows(profiling.currency_violations(feed)) == [("XXX", 1, 1, D2, D2), ("usd", 2, 1, D1, D2)]


def test_days_from_execution_to_delivery(spark):
    feed = raw(spark, ("A", "1", D2, {}), ("B", "1", D2, {}), ("C", "1", D1, {}), ("D", "1", D1, {"execution_date": "bad"}), ("E", "1", D1, {"execution_date": "2026-08-16"}))
    assert rows(profiling.execution_lag(feed)) == [(D1, -2, 1), (D1, 0, 1), (D2, 1, 2)]


def test_active_notional_by_maturity_month(spark):
    layer = valid(
        spark,
        ("A", 1, "USD", LATER, "ACTIVE"),
        ("B", 1, "USD", dt.date(2027, 1, 31), "ACTIVE"),
        ("C", 1, "EUR", LATER, "ACTIVE"),
        ("D", 1, "USD", LATER, "EXPIRED"),
    )
    january = dt.date(2027, 1, 1)
    assert rows(profiling.maturity_ladder(layer)) == [(january, "EUR", 1, Decimal("1.50")), (january, "USD", 2, Decimal("3.00"))]


def test_rejections_by_kind(spark):
    log = rejected(spark, ("A", 1, D1, "STALE_VERSION: 1 < 2"), ("A", 2, D1, "STALE_VERSION: 2 < 3"), ("B", 1, D1, "INVALID_MATURITY_DATE: x: y"), ("B", 1, D2, "STALE_VERSION: z"))
    assert rows(profiling.rejection_summary(log)) == [(D1, "INVALID_MATURITY_DATE", 1, 1), (D1, "STALE_VERSION", 2, 1), (D2, "STALE_VERSION", 1, 1)]


def test_field_quality(spark):
    feed = raw(
        spark,
        ("A", None, D1, {"notional": "n/a", "maturity_date": "2026-11-31", "currency": " "}),
        ("", "v2", D1, {"notional": "2.5", "maturity_date": None, "counterparty": "??"}),
        ("B", "3", D2, {"execution_date": "bad"}),
    )
    found = {(r[0], r[1]): tuple(r)[2:] for r in profiling.raw_field_quality(feed).collect()}
    assert len(found) == 14
    # rows, null, blank, unreadable
    assert {k: v for k, v in found.items() if any(v[1:])} == {
        (D1, "trade_id"): (2, 0, 1, 0),
        (D1, "version"): (2, 1, 0, 1),
        (D1, "notional"): (2, 0, 0, 1),
        (D1, "currency"): (2, 0, 1, 0),
        (D1, "maturity_date"): (2, 1, 0, 1),
        (D2, "execution_date"): (1, 0, 0, 1),
    }


def test_landed_files(spark):
    at = [dt.datetime(2026, 8, 15, hour) for hour in (1, 2, 3)]
    files = spark.createDataFrame(
        [
            (1, "trades_2026-08-14.csv", at[1], None),
            (2, "trades_2026-08-14.csv", at[0], None),
            (3, "trades_2026-08-15.csv", at[0], None),
            (4, "trades_2026-08-16.csv.gz", at[2], "gzip"),
            (5, "notes.txt", at[2], None),
        ],
        S.LANDED_FILES_SCHEMA,
    )
    lines = spark.createDataFrame([(1, 1, "H"), (1, 2, "A,1"), (1, 3, "\r"), (2, 1, "H"), (4, 1, "H\r"), (4, 2, "B,1\r"), (5, 1, "x")], S.FILE_LINES_SCHEMA)
    feed = raw(spark, ("A", "1", D1, {"source_file": "notes.txt"}))
    assert rows(landing.landing_inventory(files, lines, feed)) == [
        (1, "trades_2026-08-14.csv", D1, 3, 1, False, False),
        (2, "trades_2026-08-14.csv", D1, 1, 0, True, False),
        (3, "trades_2026-08-15.csv", D2, 0, 0, True, False),
        (4, "trades_2026-08-16.csv.gz", D3, 2, 1, True, False),
        (5, "notes.txt", None, 1, 0, True, True),
    ]
    dates = spark.createDataFrame([(D1,), (D2,), (D3,), (D3,)], "etl_date date")
    assert rows(landing.batch_presence(dates, feed, files, lines)) == [(D1, True), (D2, False), (D3, True)]


def test_changes_of_one_run(spark, tmp_path):
    raw(spark, ("NEW", "1", D2, {}), ("KEPT", "2", D2, {})).write.parquet(str(tmp_path / "raw_trades.parquet"))
    valid(
        spark, ("KEPT", 1, "USD", LATER, "ACTIVE"), ("OVER", 1, "USD", D1, "ACTIVE"), ("SAME", 1, "USD", LATER, "ACTIVE"), ("GONE", 1, "USD", D1, "EXPIRED")
    ).write.parquet(str(tmp_path / "valid_trades.parquet"))
    assert rows(jobs.state_diff(spark, str(tmp_path), RunParams(D2, D2, NOW))) == [
        ("GONE", "unchanged", 1, 1),
        ("KEPT", "replaced", 1, 2),
        ("NEW", "inserted", None, 1),
        ("OVER", "expired", 1, 1),
        ("SAME", "unchanged", 1, 1),
    ]

"""Each job against its reference SQL on DuckDB, over the same tables, as multisets of rows."""

import duckdb
import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans import reference_sql as R
from tests.conftest import data_dir

TABLES = (
    "raw_trades",
    "staged_trades",
    "valid_trades",
    "rejected_trades",
    "landed_files",
    "file_lines",
    "run_schedule",
)

PAIRS = {
    "clean_trades": R.CLEAN_TRADES_SQL,
    "batch_window": R.BATCH_WINDOW_SQL,
    "dedup_latest_delivery": R.DEDUP_LATEST_DELIVERY_SQL,
    "maturity_filter": R.MATURITY_FILTER_SQL,
    "stage_window": R.STAGE_WINDOW_SQL,
    "version_guard": R.VERSION_GUARD_SQL,
    "latest_version": R.LATEST_VERSION_SQL,
    "accept_valid": R.ACCEPT_VALID_SQL,
    "stale_lookup": R.STALE_LOOKUP_SQL,
    "rejection_reason": R.REJECTION_REASON_SQL,
    "log_rejections": R.LOG_REJECTIONS_SQL,
    "trade_status": R.TRADE_STATUS_SQL,
    "expire_sweep": R.EXPIRE_SWEEP_SQL,
    "max_version": R.MAX_VERSION_SQL,
    "keyed_upsert": R.KEYED_UPSERT_SQL,
    "check_suite": R.CHECK_SUITE_SQL,
    "check_not_null": R.CHECK_NOT_NULL_SQL,
    "check_unique": R.CHECK_UNIQUE_SQL,
    "check_accepted_values": R.CHECK_ACCEPTED_VALUES_SQL,
    "status_counts": R.STATUS_COUNTS_SQL,
    "rejected_count": R.REJECTED_COUNT_SQL,
    "trade_metrics": R.TRADE_METRICS_SQL,
    "status_breakdown": R.STATUS_BREAKDOWN_SQL,
    "layer_stats": R.LAYER_STATS_SQL,
    "currency_violations": R.CURRENCY_VIOLATIONS_SQL,
    "valid_rejected_overlap": R.VALID_REJECTED_OVERLAP_SQL,
    "trade_lineage": R.TRADE_LINEAGE_SQL,
    "counterparty_exposure": R.COUNTERPARTY_EXPOSURE_SQL,
    "execution_lag": R.EXECUTION_LAG_SQL,
    "version_gaps": R.VERSION_GAPS_SQL,
    "expiring_soon": R.EXPIRING_SOON_SQL,
    "rejection_summary": R.REJECTION_SUMMARY_SQL,
    "daily_feed_volume": R.DAILY_FEED_VOLUME_SQL,
    "duplicate_deliveries": R.DUPLICATE_DELIVERIES_SQL,
    "conflicting_resends": R.CONFLICTING_RESENDS_SQL,
    "out_of_order_versions": R.OUT_OF_ORDER_VERSIONS_SQL,
    "amendment_activity": R.AMENDMENT_ACTIVITY_SQL,
    "top_resent_trades": R.TOP_RESENT_TRADES_SQL,
    "maturity_ladder": R.MATURITY_LADDER_SQL,
    "file_date": R.FILE_DATE_SQL,
    "load_once": R.LOAD_ONCE_SQL,
    "batch_presence": R.BATCH_PRESENCE_SQL,
    "run_outcome": R.RUN_OUTCOME_SQL,
    "landing_inventory": R.LANDING_INVENTORY_SQL,
    "state_diff": R.STATE_DIFF_SQL,
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    got = getattr(jobs, name)(spark, root)
    rel = duck(root).sql(PAIRS[name])
    want = rel.fetchall()
    assert got.columns == list(rel.columns), (got.columns, rel.columns)
    assert normalise(got.collect()) == normalise(want)

"""Physical plans: partition filters reach the scan, top-1 per key is trimmed before the shuffle, no Python."""

import pytest

from ledgerloom.operators import merge
from ledgerloom.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(autouse=True)
def plans_of_written_rows(monkeypatch):
    """Jobs that write a table return the rows they would write, so that their plan can be seen."""
    monkeypatch.setattr(jobs, "write_table", lambda spark, name, rows: rows)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_to_the_raw_scan(spark):
    text = plan_text(jobs.batch_window(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(etl_date), GreaterThanOrEqual(etl_date" in text


def test_dedup_trims_each_key_before_the_shuffle(spark):
    text = plan_text(jobs.stage_window(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_no_python_in_the_run_plans(spark):
    root = data_dir("sf0.001")
    for name in ("stage_window", "accept_valid", "log_rejections", "check_suite", "csv_scan", "trade_lineage"):
        text = plan_text(getattr(jobs, name)(spark, root))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_raw_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.daily_feed_volume(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<trade_id:string,version:string,etl_date:date,source_file:string>" in text


def test_a_landing_scan_moves_no_text(spark):
    """The few arrivals are broadcast, and the lines are parsed where they are read."""
    text = plan_text(jobs.csv_scan(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_records_are_counted_before_they_are_copied_for_distinct_counts(spark):
    text = plan_text(jobs.daily_feed_volume(spark, data_dir("sf0.001")))
    assert "Exchange" in text[text.index("Expand") :]


@pytest.mark.parametrize("name, table", [("amendment_activity", "raw_trades"), ("state_diff", "valid_trades")])
def test_tasks_group_and_sort_a_bounded_number_of_rows(spark, monkeypatch, name, table):
    """The number of parts follows the number of rows, not their compressed size."""
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 100)
    root = data_dir("sf0.001")
    parts = -(-spark.read.parquet(f"{root}/{table}.parquet").count() // 100)
    exchanges = [line for line in plan_text(getattr(jobs, name)(spark, root)).splitlines() if "REPARTITION_BY_NUM" in line]
    assert exchanges and all(f", {parts})" in line for line in exchanges)

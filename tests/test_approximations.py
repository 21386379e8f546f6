"""Approximate aggregates against exact answers, within their stated error bounds."""

from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import clean_text
from ledgerloom.plans import jobs
from ledgerloom.sources.tables import TradeInputs
from tests.conftest import data_dir


def test_distinct_trades_per_day_within_five_percent(spark):
    root = data_dir("sf0.01")
    raw = TradeInputs(spark, root).raw
    exact = {
        r["etl_date"]: (r["rows"], r["n"])
        for r in raw.groupBy("etl_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(clean_text("trade_id", "UNKNOWN")).alias("n"))
        .collect()
    }
    for r in jobs.approx_distinct_trades_per_day(spark, root).collect():
        rows, n = exact[r["etl_date"]]
        assert r["rows"] == rows
        assert abs(r["approx_trades"] - n) <= 0.05 * n


def test_notional_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    valid = TradeInputs(spark, root).valid
    values = {}
    for r in valid.select("currency", F.col("notional").cast("double").alias("x")).collect():
        values.setdefault(r["currency"], []).append(r["x"])
    for r in jobs.approx_notional_quantiles(spark, root).collect():
        xs = sorted(values[r["currency"]])
        n = len(xs)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, (r["currency"], q, got)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_counterparty_counts_never_under_and_barely_over(spark):
    root = data_dir("sf0.01")
    raw = TradeInputs(spark, root).raw
    total = raw.count()
    exact = {
        r["c"]: r["n"]
        for r in raw.groupBy(clean_text("counterparty", "UNKNOWN").alias("c")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r["counterparty"]: r["approx_rows"] for r in jobs.approx_counterparty_rows(spark, root).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert n <= got[c] <= n + 0.001 * total

"""Losing and reusing data: stored state, absent tables, long records, dates that arrive in parts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom import schemas as S
from ledgerloom.plans.daily import RunParams, run_batch
from ledgerloom.plans.runs import input_digest
from ledgerloom.plans.store import LayerStore
from ledgerloom.sources.landing import field_count
from ledgerloom.sources.tables import TABLE_SCHEMAS, TradeInputs, table_path

DAY = dt.date(2026, 9, 1)


def raw_rows(spark, *ids):
    """Made-up feed records of one day."""
    rows = [(i, "1", "CPTY_0001", "10.00", "USD", "2030-01-01", "2026-09-01", DAY, f"trades_{DAY}.csv") for i in ids]
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


def empty_store(spark, folder, raw=None):
    store = LayerStore(spark, str(folder))
    store.initialize(raw=raw, staged=None, valid=None, rejected=None)
    return store


def params_for(day):
    return RunParams(day, day, dt.datetime.combine(day, dt.time(23)))


@pytest.mark.parametrize("inside", ["x" * 1_000_000, 'a""' * 330_000, "a,b" * 1000])
def test_long_quoted_fields_count_as_one(spark, inside):
    line = f'A1,1,"{inside}",10,USD,2030-01-01,2026-09-01'
    assert spark.createDataFrame([(line,)], "line string").select(field_count(F.col("line"))).first()[0] == 7


def test_input_digest_follows_the_files(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), name))
    inputs = TradeInputs(spark, str(tmp_path))
    before = input_digest(spark, inputs)
    assert input_digest(spark, inputs) == before
    raw_rows(spark, "AAAA0001").write.mode("append").parquet(inputs.path("raw_trades"))
    assert input_digest(spark, inputs) != before


def test_an_absent_raw_table_starts_empty(spark, tmp_path):
    store = empty_store(spark, tmp_path / "store", raw=str(tmp_path / "nothing"))
    assert store.raw(store.head()).count() == 0


def test_a_store_that_cannot_be_read_is_not_an_empty_one(spark, tmp_path, monkeypatch):
    store = empty_store(spark, tmp_path / "store")

    def fail(*args):
        raise AnalysisException("made up for the test: access denied")

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameReader.json", fail)
    with pytest.raises(AnalysisException):
        store.commits()


def test_a_run_stores_its_status(spark, tmp_path):
    store = empty_store(spark, tmp_path / "store")
    assert run_batch(store, params_for(DAY), rows=raw_rows(spark, "AAAA0001")).commit.status == "succeeded"
    run_batch(store, params_for(DAY), rows=raw_rows(spark, "AAAA0002").withColumn("currency", F.lit("XXX")))
    assert [r.status for r in store.commits().where("seq > 0").orderBy("seq").collect()] == ["succeeded", "failed"]


def test_a_run_writes_few_files_whatever_its_trades_mature(spark, tmp_path):
    store = empty_store(spark, tmp_path / "store")
    maturity = F.concat(F.lpad((F.lit(2030) + F.col("id")).cast("string"), 4, "0"), F.lit("-01-01"))
    trades = spark.range(60).select(F.concat(F.lit("T"), "id").alias("trade_id"), maturity.alias("maturity_date"))
    rows = raw_rows(spark, "any").drop("trade_id", "maturity_date").crossJoin(trades).select(*S.RAW_COLUMNS)
    valid = store.valid(run_batch(store, params_for(DAY), rows=rows).commit)
    assert valid.count() == 60
    assert len(valid.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism

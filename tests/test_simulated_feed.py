"""Simulated feed files keep the shape of real ones."""

import collections
import datetime as dt

from ledgerloom import schemas as S
from ledgerloom.sources.simulate import simulate_trades

DAYS = [dt.date(2026, 9, 1), dt.date(2026, 9, 2)]


def test_an_empty_schedule_gives_no_trades(spark):
    assert simulate_trades(spark.createDataFrame([], "etl_date date")).count() == 0

"""Landing parsing against a plain-Python reading of the same lines, plus small hand-made edge cases."""

import csv
import datetime as dt
import re

import pytest

from ledgerloom import schemas as S
from ledgerloom.plans import jobs
from ledgerloom.sources import landing as lnd
from tests.conftest import data_dir


def python_scan(files, lines):
    """Brute force: rebuild each file from its lines and parse it with the csv module."""
    by_file = {}
    for fid, no, text in lines:
        by_file.setdefault(fid, {})[no] = text
    out = []
    for fid, name in files:
        m = re.search(r"trades_([0-9]{4}-[0-9]{2}-[0-9]{2})", name)
        try:
            etl = dt.date.fromisoformat(m.group(1)) if m else None
        except ValueError:
            etl = None
        body = by_file.get(fid, {})
        for no in sorted(body):
            if no == 1:
                continue
            text = body[no][:-1] if body[no].endswith("\r") else body[no]
            if text == "":
                continue
            fields = next(csv.reader([text]))
            fields = [f if f != "" else None for f in fields][:7]
            fields += [None] * (7 - len(fields))
            out.append(tuple(fields) + (etl, name))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_scan_matches_python_reading(spark, folder):
    root = data_dir(folder)
    from ledgerloom.sources.tables import TradeInputs

    inputs = TradeInputs(spark, root)
    files = [(r["file_id"], r["file_name"]) for r in inputs.landed_files.collect()]
    lines = [(r["file_id"], r["line_no"], r["text"]) for r in inputs.file_lines.dropDuplicates(["file_id", "line_no"]).collect()]
    got = sorted((tuple(r) for r in jobs.csv_scan(spark, root).collect()), key=repr)
    assert got == python_scan(files, lines)


def test_ragged_quoted_and_blank_lines(spark):
    # made-up feed lines covering quoting, ragged rows, blanks and carriage returns
    text = [
        "header,anything",
        '"q,r",2,,4,5,6,7',
        '"a""b",2',
        "",
        "1,2,3,4,5,6,7,8,9\r",
        "\r",
        "x",
    ]
    files = spark.createDataFrame([(1, "trades_2026-08-14_x.csv", dt.datetime(2026, 8, 14), None)], S.LANDED_FILES_SCHEMA)
    lines = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(text)], S.FILE_LINES_SCHEMA)
    rows = {r["trade_id"]: r for r in lnd.scan_landing(files, lines).collect()}
    assert sorted(rows) == sorted(["q,r", 'a"b', "1", "x"])
    assert rows["q,r"]["counterparty"] is None and rows["q,r"]["execution_date"] == "7"
    assert rows["1"]["execution_date"] == "7"
    assert rows['a"b']["version"] == "2" and rows['a"b']["counterparty"] is None
    assert all(r["etl_date"] == dt.date(2026, 8, 14) for r in rows.values())
    stats = lnd.tolerant_load_stats(files, lines).first()
    assert (stats["data_rows"], stats["short_rows"], stats["long_rows"], stats["blank_lines"]) == (4, 2, 1, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_selection_and_ingest_follow_their_rules(spark, folder):
    import datetime as dt

    from ledgerloom.plans import runs
    from ledgerloom.plans.jobs import scheduled_runs
    from ledgerloom.sources.tables import TradeInputs

    root = data_dir(folder)
    inputs = TradeInputs(spark, root)
    p = scheduled_runs(inputs)[-1]
    wanted = [f"trades_{p.etl_date - dt.timedelta(days=1)}", f"trades_{p.etl_date}"]
    files = inputs.landed_files.collect()
    in_window = {f["file_id"] for f in files if any(w in f["file_name"] for w in wanted)}
    lines = [(r["file_id"], r["line_no"], r["text"]) for r in inputs.file_lines.dropDuplicates(["file_id", "line_no"]).collect()]
    want = python_scan([(f["file_id"], f["file_name"]) for f in files if f["file_id"] in in_window], lines)
    got = sorted((tuple(r) for r in jobs.window_file_select(spark, root).collect()), key=repr)
    assert got == want

    loaded = {r["source_file"] for r in inputs.raw.select("source_file").distinct().collect()}
    t = p.started_at.replace(tzinfo=dt.timezone.utc)
    visible = sorted((f for f in files if f["arrived_at"].astimezone(dt.timezone.utc) <= t), key=lambda f: (f["arrived_at"], f["file_id"]))
    first = {}
    for f in visible:
        first.setdefault(f["file_name"], f)
    chosen = [(f["file_id"], f["file_name"]) for f in first.values() if f["file_id"] in in_window and f["file_name"] not in loaded]
    got = sorted((tuple(r) for r in runs.ingest_landing(spark, root).collect()), key=repr)
    assert got == python_scan(chosen, lines)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tolerant_load_counts_match_python_reading(spark, folder):
    from ledgerloom.sources.tables import TradeInputs

    root = data_dir(folder)
    inputs = TradeInputs(spark, root)
    want = {r["file_id"]: [0, 0, 0, 0] for r in inputs.landed_files.collect()}
    for r in inputs.file_lines.dropDuplicates(["file_id", "line_no"]).collect():
        if r["line_no"] == 1 or r["file_id"] not in want:
            continue
        text = r["text"][:-1] if r["text"].endswith("\r") else r["text"]
        c = want[r["file_id"]]
        if text == "":
            c[3] += 1
            continue
        n = len(next(csv.reader([text])))
        c[0] += 1
        c[1] += n < 7
        c[2] += n > 7
    got = {r["file_id"]: [r["data_rows"], r["short_rows"], r["long_rows"], r["blank_lines"]] for r in jobs.tolerant_load(spark, root).collect()}
    assert got == want


def test_raw_append_keeps_raw_and_adds_the_load(spark):
    from ledgerloom.plans import runs

    root = data_dir("sf0.001")
    from ledgerloom.sources.tables import TradeInputs

    raw = TradeInputs(spark, root).raw
    added = runs.ingest_landing(spark, root)
    got = sorted((tuple(r) for r in runs.raw_append(spark, root).collect()), key=repr)
    assert got == sorted((tuple(r) for r in raw.unionByName(added).collect()), key=repr)

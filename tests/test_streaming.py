"""Continuous loads end in the same warehouse as the batch load, whatever the
arrival order, across a restart and a stopped commit."""

from __future__ import annotations

import datetime as dt
import glob
import re
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starledger.plans.checks import check_fact_keys
from starledger.sinks import warehouse as W
from starledger.streaming.loads import StreamLoad


def _sheet(rows):
    return [["Type", "TransactionDate", "Payment"]] + rows


FILES = [
    {"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense", "fetched_at": dt.datetime(2024, 1, 1, 9)},
    {"src_id": 2, "run_id": 1, "Branch_ID": 2, "kind": "expense", "fetched_at": dt.datetime(2024, 1, 1, 10)},
    {"src_id": 3, "run_id": 2, "Branch_ID": 1, "kind": "expense", "fetched_at": dt.datetime(2024, 2, 1, 9)},
]
SHEETS = {
    1: _sheet([["rent", "2024-01-01", "5"], ["fuel", "2024-01-02", "7"], ["rent", "2024-01-01", "5"]]),
    2: _sheet([["water", "2024-01-03", "1"], [None, None, None]]),
    3: _sheet([["fuel", "2024-02-01", "2"], ["power", "2024-02-02", "3"]]),
}


def _facts(wh):
    return sorted(tuple(r) for r in W.read_facts(wh, "expense").collect())


def test_stream_equals_batch(spark, build_tables):
    manifest, rows = build_tables(FILES, SHEETS)
    batch = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    W.StarLoader(batch, W.EXPENSES, manifest, rows).load()

    base = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    wh = W.Warehouse(spark, f"{base}/wh")
    m_dir, r_dir, progress = f"{base}/m", f"{base}/r", f"{base}/progress"
    # Later runs' entries and rows arrive first; rows of one file are split.
    manifest.filter("src_id = 3").write.parquet(m_dir, mode="append")
    rows.filter("src_id = 3 or (src_id = 1 and row_no >= 2)").write.parquet(r_dir, mode="append")
    StreamLoad(spark, wh, "expense", m_dir, r_dir, progress).ingest()

    manifest.filter("src_id <> 3").write.parquet(m_dir, mode="append")
    rows.filter("not (src_id = 3 or (src_id = 1 and row_no >= 2))").write.parquet(r_dir, mode="append")
    resumed = StreamLoad(spark, wh, "expense", m_dir, r_dir, progress)
    resumed.ingest()
    resumed.ingest()
    try:
        resumed.commit_all(stop_after_dimensions=True)
    except W.LoadStopped:
        pass
    resumed.commit_all()
    resumed.commit_all()
    assert _facts(wh) == _facts(batch)
    assert sorted(tuple(r) for r in W.read_dimension(wh, "expense").collect()) == sorted(
        tuple(r) for r in W.read_dimension(batch, "expense").collect()
    )
    staged = resumed.staged_rows.read()
    assert staged.count() == rows.count()
    assert staged.groupBy("src_id", "row_no").count().filter(F.col("count") > 1).count() == 0


def test_commits_of_the_same_arrivals_parse_their_rows_once(spark, build_tables, monkeypatch):
    manifest, rows = build_tables(FILES, SHEETS)
    base = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    wh = W.Warehouse(spark, f"{base}/wh")
    manifest.write.parquet(f"{base}/m")
    rows.filter("src_id = 2 or row_no < 2").write.parquet(f"{base}/r")
    load = StreamLoad(spark, wh, "expense", f"{base}/m", f"{base}/r", f"{base}/progress")
    parsed, written = [], W.written
    monkeypatch.setattr(W, "written", lambda df, path: parsed.append(path) or written(df, path))

    load.ingest()
    load.commit_arrived()
    assert len(parsed) == 2 and len(_facts(wh)) == 3
    rows.filter("src_id <> 2 and row_no >= 2").write.parquet(f"{base}/r", mode="append")
    load.ingest()
    load.commit_arrived()
    assert len(parsed) == 4 and len(_facts(wh)) == 5
    try:
        load.commit_all(stop_after_dimensions=True)
    except W.LoadStopped:
        pass
    load.commit_all()
    assert len(parsed) == 4 and len(_facts(wh)) == 5
    assert not any(glob.glob(f"{path.removeprefix('file:')}/*") for path in parsed)


def test_a_commit_reads_the_rows_of_its_own_runs(spark, build_tables):
    manifest, rows = build_tables(FILES, SHEETS)
    base = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    wh = W.Warehouse(spark, f"{base}/wh")
    load = StreamLoad(spark, wh, "expense", f"{base}/m", f"{base}/r", f"{base}/p")
    manifest.filter("src_id <> 2").write.parquet(f"{base}/m", mode="append")
    rows.write.parquet(f"{base}/r", mode="append")
    load.ingest()
    second = spark.createDataFrame([(2,)], "run_id long")
    own = load.rows_of(second)
    assert sorted({r.src_id for r in own.collect()}) == [2, 3]  # the entry of file 2 has not arrived
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(run_id,2\)", own._jdf.queryExecution().toString())
    # Each file is sorted by run, so that filter skips the rows of others.
    files = glob.glob(f"{load.staged_rows.path}/epoch=*/*.parquet")
    for runs in [pq.ParquetFile(path).read(["run_id"])["run_id"].to_pylist() for path in files]:
        assert runs == sorted(runs, key=lambda r: (r is not None, r))
    load.commit_arrived()
    assert wh.fact_expense.read().count() == 4
    manifest.filter("src_id = 2").write.parquet(f"{base}/m", mode="append")
    load.ingest()
    load.commit_arrived()
    assert wh.fact_expense.read().count() == 5
    assert sorted(r.run_id for r in wh.audit.read().collect()) == [1, 2] and check_fact_keys(wh).first().unresolved_date == 0


def test_a_micro_batch_of_many_runs_is_staged_in_few_files(spark, build_tables):
    runs = range(1, 41)
    manifest, rows = build_tables(
        [{"src_id": r, "run_id": r, "Branch_ID": 1, "kind": "expense"} for r in runs], {r: _sheet([["rent", "2024-01-01", "5"]]) for r in runs}
    )
    base = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    load = StreamLoad(spark, W.Warehouse(spark, f"{base}/wh"), "expense", f"{base}/m", f"{base}/r", f"{base}/p")
    manifest.write.parquet(f"{base}/m")
    rows.coalesce(1).write.parquet(f"{base}/r")
    load.ingest()
    assert len(glob.glob(f"{load.staged_rows.path}/**/*.parquet", recursive=True)) == 1
    load.commit_arrived()
    assert load.wh.fact_expense.read().count() == 40


def test_commit_ready_waits_for_late_runs(spark, build_tables):
    manifest, rows = build_tables(FILES, SHEETS)
    base = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    wh = W.Warehouse(spark, f"{base}/wh")
    manifest.write.parquet(f"{base}/m")
    rows.write.parquet(f"{base}/r")
    load = StreamLoad(spark, wh, "expense", f"{base}/m", f"{base}/r", f"{base}/p")
    load.ingest()
    load.commit_ready(dt.timedelta(days=7))
    assert {r["run_id"] for r in wh.fact_expense.read().select("run_id").distinct().collect()} == {1}
    load.commit_all()
    assert {r["run_id"] for r in wh.fact_expense.read().select("run_id").distinct().collect()} == {1, 2}


def test_commit_closed_uses_fetch_sessions(spark, build_tables):
    manifest, rows = build_tables(FILES, SHEETS)
    base = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    wh = W.Warehouse(spark, f"{base}/wh")
    manifest.filter("run_id = 1").write.parquet(f"{base}/m", mode="append")
    rows.write.parquet(f"{base}/r")
    load = StreamLoad(spark, wh, "expense", f"{base}/m", f"{base}/r", f"{base}/p")
    load.ingest()
    load.commit_closed(gap="1 hour", delay="1 hour")
    assert wh.fact_expense.exists() is False or wh.fact_expense.read().count() == 0

    manifest.filter("run_id = 2").write.parquet(f"{base}/m", mode="append")
    load.ingest()
    load.commit_closed(gap="1 hour", delay="1 hour")
    assert {r["run_id"] for r in wh.fact_expense.read().select("run_id").distinct().collect()} == {1}
    load.commit_all()
    assert {r["run_id"] for r in wh.fact_expense.read().select("run_id").distinct().collect()} == {1, 2}


def test_rows_that_arrive_after_their_run_was_committed(spark, build_tables):
    manifest, rows = build_tables(FILES, SHEETS)
    batch = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    W.StarLoader(batch, W.EXPENSES, manifest, rows).load()

    base = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    wh = W.Warehouse(spark, f"{base}/wh")
    manifest.write.parquet(f"{base}/m", mode="append")
    rows.filter("src_id <> 1").write.parquet(f"{base}/r", mode="append")
    load = StreamLoad(spark, wh, "expense", f"{base}/m", f"{base}/r", f"{base}/p")
    load.ingest()
    load.commit_ready(dt.timedelta(days=7))
    assert wh.fact_expense.read().count() == 1
    load.commit_arrived()
    assert wh.fact_expense.read().count() == 3

    rows.filter("src_id = 1").write.parquet(f"{base}/r", mode="append")
    load.ingest()
    load.commit_arrived()
    assert wh.fact_expense.read().count() == len(_facts(batch))
    named = wh.fact_expense.read().join(wh.dim_expense_type.read(), ["Expense_Type_ID", "Expense_Name"])
    assert named.count() == len(_facts(batch))
    load.commit_all()
    assert _facts(wh) == _facts(batch)
    assert sorted(map(tuple, W.read_dimension(wh, "expense").collect())) == sorted(map(tuple, W.read_dimension(batch, "expense").collect()))

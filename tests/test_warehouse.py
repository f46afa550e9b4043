"""Incremental loads: stable keys, restart, reload, guard and shared dates."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql.types import StructType

from starledger.plans.checks import check_fact_keys
from starledger.sinks import warehouse as W
from starledger.sinks.tables import BatchTable, JdbcTable, ParquetTable, append_together, insert_missing

D = dt.date


def _sheet(types):
    return [["Type", "TransactionDate", "Payment"]] + [[t, "2024-01-05", "10"] for t in types]


@pytest.fixture()
def wh(spark):
    return W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def _seed_types(spark, wh, rows):
    wh.seed(expense_types=spark.createDataFrame(rows, "Expense_Type_ID long, Expense_Name string"))


def _expense_loader(wh, build_tables, files, sheets):
    manifest, rows = build_tables(files, sheets)
    return W.StarLoader(wh, W.EXPENSES, manifest, rows)


def _dim(wh):
    return sorted(tuple(r) for r in W.read_dimension(wh, "expense").collect())


def _facts(wh):
    return sorted(tuple(r) for r in W.read_facts(wh, "expense").collect())


def test_second_load_keeps_stored_ids(spark, wh, build_tables):
    _seed_types(spark, wh, [(1, "Utilities"), (2, "Rent")])
    ld = _expense_loader(wh, build_tables, [{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"}],
                         {1: _sheet(["rent", "fuel"])})
    ld.load()
    assert _dim(wh) == [(1, "Utilities"), (2, "Rent"), (3, "Fuel")]
    assert _facts(wh) == [(D(2024, 1, 5), 1, 2, 10.0), (D(2024, 1, 5), 1, 3, 10.0)]


def test_runs_number_new_members_in_run_order(spark, wh, build_tables):
    _seed_types(spark, wh, [(5, "Rent")])
    files = [
        {"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"},
        {"src_id": 2, "run_id": 2, "Branch_ID": 1, "kind": "expense"},
    ]
    ld = _expense_loader(wh, build_tables, files, {1: _sheet(["fuel", "rent"]), 2: _sheet(["water", "fuel"])})
    ld.load(upto_run=1)
    ld.load()
    assert _dim(wh) == [(5, "Rent"), (6, "Fuel"), (7, "Water")]


def test_reload_doubles_facts_and_keeps_dimensions(spark, wh, build_tables):
    ld = _expense_loader(wh, build_tables, [{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"}],
                         {1: _sheet(["rent", "fuel", "rent"])})
    ld.load()
    dim, facts = _dim(wh), _facts(wh)
    ld.load()
    assert _dim(wh) == dim
    assert _facts(wh) == sorted(facts + facts)


def test_restart_after_dimensions_ends_as_if_never_stopped(spark, build_tables):
    files = [
        {"src_id": i, "run_id": i, "Branch_ID": i, "kind": "expense"} for i in (1, 2, 3)
    ]
    sheets = {1: _sheet(["rent"]), 2: _sheet(["fuel", "rent"]), 3: _sheet(["water"])}
    clean = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    _expense_loader(clean, build_tables, files, sheets).load()

    stopped = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    ld = _expense_loader(stopped, build_tables, files, sheets)
    load_id = ld.load(upto_run=1)
    with pytest.raises(W.LoadStopped):
        ld.load(load_id, stop_after_dimensions=True)
    assert len(_facts(stopped)) == 1
    ld.load(load_id)
    ld.load(load_id)
    assert _facts(stopped) == _facts(clean)
    assert _dim(stopped) == _dim(clean)


def test_run_without_readable_files_writes_nothing(spark, wh, build_tables):
    files = [{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense", "http_status": 404, "sheets": None}]
    ld = _expense_loader(wh, build_tables, files, {})
    ld.load()
    assert _facts(wh) == [] and _dim(wh) == []
    assert W.read_dim_time(wh).count() == 0


def test_header_only_file_proceeds_with_nothing_to_add(spark, wh, build_tables):
    ld = _expense_loader(wh, build_tables, [{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"}],
                         {1: _sheet([])})
    ld.load()
    assert _facts(wh) == []
    assert [r["status"] for r in wh.source_status.read().collect()] == ["ok"]


def test_both_loads_share_one_date_dimension(spark, wh, build_tables):
    wh.seed(dates=spark.createDataFrame([(D(2024, 1, 5), 2024, 1, 5, "Friday")],
                                        "Date_ID date, Year int, Month int, Day int, Weekday string"))
    manifest, rows = build_tables(
        [{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"}],
        {1: [["Type", "TransactionDate", "Payment"], ["rent", "2024-03-01 08:00:00", "1"], ["rent", "2024-01-05", "1"]]},
    )
    inv_manifest, inv_rows = build_tables(
        [{"src_id": 2, "run_id": 2, "Branch_ID": 1, "kind": "inventory"}],
        {2: [["Description", "Cost", "QtyOutStock"], ["Soap", "1", "1"]]},
    )
    W.StarLoader(wh, W.INVENTORY, inv_manifest, inv_rows).load()
    W.StarLoader(wh, W.EXPENSES, manifest, rows).load()
    dates = sorted(tuple(r) for r in W.read_dim_time(wh).collect())
    assert dates == [(D(2024, 1, 5), 2024, 1, 5, "Friday"), (D(2024, 3, 1), 2024, 3, 1, "Friday")]


def test_insert_missing_never_updates(spark):
    path = tempfile.mkdtemp(prefix="dim-", dir="/tmp")
    schema = "Expense_Type_ID long, Expense_Name string"
    table = ParquetTable(spark, path, spark.createDataFrame([], schema).schema)
    table.overwrite(spark.createDataFrame([(1, "Utilities"), (2, "Rent")], schema))
    staged = spark.createDataFrame([(1, "Rent"), (2, "Fuel"), (3, "")], schema)
    insert_missing(table, staged, ["Expense_Name"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "Utilities"), (2, "Fuel"), (2, "Rent"), (3, "")]


def test_jdbc_round_trip(spark):
    # An in-process Derby database; no server is started.
    url = "jdbc:derby:memory:starledger_test;create=true"
    schema = spark.createDataFrame([], "Product_ID long, Product_Name string, Unit_Price double").schema
    table = JdbcTable(spark, url, "DIM_PRODUCT", schema, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    rows = [(1, "Soap ñ  x", 10.0), (2, "soap", 10.25), (3, "Ｒｅｎｔ", 1e-7)]
    table.overwrite(spark.createDataFrame(rows, schema))
    staged = spark.createDataFrame([(9, "Soap ñ  x", 10.0), (4, "Soap ñ  x", 12.5)], schema)
    insert_missing(table, staged, ["Product_Name", "Unit_Price"])
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(rows + [(4, "Soap ñ  x", 12.5)])


def test_load_numbers_many_buckets_like_one(spark, build_tables):
    types = [f"type {i}" for i in range(40)]
    files = [{"src_id": i, "run_id": 1 + i // 3, "Branch_ID": 1, "kind": "expense"} for i in range(1, 8)]
    sheets = {i: _sheet(types[(5 * i) % 40:] + types[: (5 * i) % 40]) for i in range(1, 8)}
    one = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    _seed_types(spark, one, [(3, "Type 7"), (9, "Other")])
    _expense_loader(one, build_tables, files, sheets).load()

    many = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    _seed_types(spark, many, [(3, "Type 7"), (9, "Other")])
    sizes = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        _expense_loader(many, build_tables, files, sheets).load()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

    assert _dim(many) == _dim(one)
    assert _facts(many) == _facts(one)
    added = sorted(i for i, name in _dim(one) if name not in ("Type 7", "Other"))
    assert added == list(range(10, 10 + 39))


def test_failed_dimension_write_stops_the_facts(spark, wh, build_tables, monkeypatch):
    ld = _expense_loader(wh, build_tables, [{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"}],
                         {1: _sheet(["rent", "fuel"])})
    original = ParquetTable.replace_partitions

    def failing(self, df):
        if self is wh.dim_expense_type:
            raise OSError("dimension store unavailable")
        return original(self, df)

    monkeypatch.setattr(ParquetTable, "replace_partitions", failing)
    with pytest.raises(OSError):
        ld.load("L1")
    assert _facts(wh) == []
    monkeypatch.setattr(ParquetTable, "replace_partitions", original)
    ld.load("L1")
    assert _facts(wh) == [(D(2024, 1, 5), 1, 1, 10.0), (D(2024, 1, 5), 1, 2, 10.0)]


def test_resumed_load_keeps_ids_that_others_use(spark, wh, build_tables):
    first = _expense_loader(wh, build_tables, [{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"}],
                            {1: _sheet(["rent", "fuel"])})
    with pytest.raises(W.LoadStopped):
        first.load("A", stop_after_dimensions=True)
    other = _expense_loader(wh, build_tables, [{"src_id": 2, "run_id": 2, "Branch_ID": 2, "kind": "expense"}],
                            {2: _sheet(["water", "rent"])})
    other.load("B")
    first.load("A")
    assert _dim(wh) == [(1, "Rent"), (2, "Fuel"), (3, "Water")]
    assert _facts(wh) == [(D(2024, 1, 5), 1, 1, 10.0), (D(2024, 1, 5), 1, 2, 10.0), (D(2024, 1, 5), 2, 1, 10.0),
                          (D(2024, 1, 5), 2, 3, 10.0)]


def test_files_of_a_run_that_reads_nothing_are_reported(spark, wh, build_tables):
    files = [
        {"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense", "http_status": 404, "sheets": None},
        {"src_id": 2, "run_id": 2, "Branch_ID": 1, "kind": "expense"},
    ]
    _expense_loader(wh, build_tables, files, {2: _sheet(["rent"])}).load()
    assert sorted((r.src_id, r.status, r.data_rows) for r in wh.source_status.read().collect()) == [(1, "not_found", 0), (2, "ok", 1)]
    assert [(r.run_id, r.extracted, r.kept, r.inserted) for r in wh.audit.read().collect()] == [(2, 1, 1, 1)]


def _run_sheet(day, *types):
    return [["Type", "TransactionDate", "Payment"]] + [[t, f"2024-01-{day:02}", "10"] for t in types]


def _star(wh):
    """What readers see: dates, runs with an audit row, unresolved facts."""
    keys = {r.fact_table: (r.facts, r.unresolved_member, r.unresolved_date) for r in check_fact_keys(wh).collect()}
    return (
        sorted(r.Date_ID.day for r in W.read_dim_time(wh).collect()), sorted((r.run_id, r.kept) for r in wh.audit.read().collect()),
        sorted(r.run_id for r in wh.source_status.read().collect()), keys["expense"],
    )


def test_reload_replaces_the_runs_it_names_and_no_others(spark, wh, build_tables):
    files = [{"src_id": i, "run_id": i, "Branch_ID": 1, "kind": "expense"} for i in (1, 2)]
    run = lambda i: spark.createDataFrame([(i,)], "run_id long")
    first = _expense_loader(wh, build_tables, files, {1: _run_sheet(1, "rent", "fuel"), 2: _run_sheet(2, "fuel")})
    first.reload("L", run(1))
    assert _star(wh) == ([1], [(1, 2)], [1], (2, 0, 0))
    first.reload("L", run(2))
    assert _star(wh) == ([1, 2], [(1, 2), (2, 1)], [1, 2], (3, 0, 0))
    # Run 1 moves to another day, then loses its rows; run 2 is never touched.
    _expense_loader(wh, build_tables, files, {1: _run_sheet(5, "rent"), 2: _run_sheet(9, "other")}).reload("L", run(1))
    assert _star(wh) == ([2, 5], [(1, 1), (2, 1)], [1, 2], (2, 0, 0))
    _expense_loader(wh, build_tables, files, {1: _run_sheet(5), 2: _run_sheet(9, "other")}).reload("L", run(1))
    assert _star(wh) == ([2], [(1, 0), (2, 1)], [1, 2], (1, 0, 0))
    assert _dim(wh) == [(1, "Rent"), (2, "Fuel")]


def test_withdrawn_files_leave_only_their_own_facts(spark, wh, build_tables):
    files = [{"src_id": i, "run_id": r, "Branch_ID": 1, "kind": "expense"} for i, r in ((1, 1), (2, 1), (3, 2), (4, 3))]
    ld = _expense_loader(wh, build_tables, files, {
        1: _run_sheet(1, "rent", "fuel"), 2: _run_sheet(1, "rent"), 3: _run_sheet(2, "water"), 4: _run_sheet(3, "rent"),
    })
    gone = lambda *ids: spark.createDataFrame([(i,) for i in ids], "src_id long")
    ld.load("L", upto_run=2)
    dim, facts = _dim(wh), _facts(wh)
    ld.withdraw("L", gone(99))
    assert _facts(wh) == facts
    for _ in range(2):  # the second time changes nothing
        ld.withdraw("L", gone(1, 3))
        # Run 1 keeps the row that was dropped as a copy; nothing is left of run 2.
        assert _star(wh) == ([1], [(1, 1)], [1], (1, 0, 0))
        assert _dim(wh) == dim
    ld.withdraw("L", gone(4))  # before its run is loaded
    ld.load("L")
    ld.reload("L")
    assert _star(wh) == ([1], [(1, 1)], [1], (1, 0, 0))


def test_a_stopped_load_shows_nothing_until_it_resumes(spark, wh, build_tables, monkeypatch):
    ld = _expense_loader(wh, build_tables, [{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"}], {1: _run_sheet(1, "rent", "fuel")})

    def stop(*_):
        raise OSError("stopped after the facts")

    monkeypatch.setattr(W.StarLoader, "_write_reports", stop)
    with pytest.raises(OSError):
        ld.load("L")
    monkeypatch.undo()
    assert _facts(wh) == [] and _star(wh) == ([], [], [], (0, 0, 0))
    assert ParquetTable.read(wh.fact_expense).count() == 2
    ld.load("L")
    assert _star(wh) == ([1], [(1, 2)], [1], (2, 0, 0))


def test_a_batch_that_finished_some_runs_resumes_the_others(spark, wh, build_tables):
    class Partly(W.StarLoader):
        def _note(self, runs, load_id, batch_id, state, *more):
            super()._note(runs if state == W.PLANNED else runs.filter("run_id <> 2"), load_id, batch_id, state, *more)

    files = [{"src_id": i, "run_id": i, "Branch_ID": i, "kind": "expense"} for i in (1, 2, 3)]
    manifest, rows = build_tables(files, {1: _sheet(["rent"]), 2: _sheet(["fuel", "rent"]), 3: _sheet(["water"])})
    load_id = Partly(wh, W.EXPENSES, manifest, rows).load()
    day, members = D(2024, 1, 5), [(1, "Rent"), (2, "Fuel"), (3, "Water")]
    assert _dim(wh) == members
    assert _facts(wh) == [(day, 1, 1, 10.0), (day, 3, 3, 10.0)]
    for _ in range(2):  # the second time nothing is left to do
        W.StarLoader(wh, W.EXPENSES, manifest, rows).load(load_id)
        assert _dim(wh) == members
        assert _facts(wh) == [(day, 1, 1, 10.0), (day, 2, 1, 10.0), (day, 2, 2, 10.0), (day, 3, 3, 10.0)]
    assert sorted((r.run_id, r.inserted) for r in wh.audit.read().collect()) == [(1, 1), (2, 1), (3, 1)]


def test_every_row_is_parsed_once_for_a_batch(spark, wh, build_tables):
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(len(batch))
            yield batch

    subject = dataclasses.replace(
        W.EXPENSES, classify=lambda m, rows, files: (c := W.EXPENSES.classify(m, rows, files)).mapInPandas(counted, c.schema))
    manifest, rows = build_tables([{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"}], {1: _sheet(["rent", "fuel", "fuel"])})
    W.StarLoader(wh, subject, manifest, rows).load()
    assert parsed.value == 3


def test_each_batch_replaces_the_one_before(spark):
    table = BatchTable(spark, tempfile.mkdtemp(prefix="batches-", dir="/tmp"), StructType.fromDDL("run_id long, name string"), "run_id")
    rows = spark.createDataFrame([(2, "b"), (1, "a"), (2, "b")], "run_id long, name string")
    table.replace_in_turn(rows, rows)
    assert [r.name for r in table.read().collect()] == ["b", "b"]
    table.replace_in_turn(spark.createDataFrame([(3,)], "run_id long"), rows.limit(0))
    assert table.read().collect() == []


def test_new_numbers_appear_with_the_facts_that_use_them(spark, wh, build_tables):
    files = [{"src_id": i, "run_id": i, "Branch_ID": 1, "kind": "expense"} for i in (1, 2)]
    ld = _expense_loader(wh, build_tables, files, {1: _run_sheet(1, "rent"), 2: _run_sheet(2, "fuel")})
    for i in (2, 1):
        ld.reload("L", spark.createDataFrame([(i,)], "run_id long"))
    assert _dim(wh) == [(1, "Fuel"), (2, "Rent")]
    with pytest.raises(W.LoadStopped):
        ld.reload("L", stop_after_dimensions=True)
    assert _dim(wh) == [(1, "Fuel"), (2, "Rent")] and _star(wh)[3] == (2, 0, 0)
    ld.reload("L")
    assert _dim(wh) == [(1, "Rent"), (2, "Fuel")] and _star(wh)[3] == (2, 0, 0)


def test_a_query_for_one_day_reads_the_snapshots_of_that_day(spark, wh, build_tables):
    files = [{"src_id": i, "run_id": i, "Branch_ID": 1, "kind": "inventory", "fetched_at": dt.datetime(2024, 3, i, 10)} for i in (1, 2, 3)]
    manifest, rows = build_tables(files, {i: [["Description", "Cost", "QtyOutStock"], ["Soap", "1", str(i)]] for i in (1, 2, 3)})
    W.StarLoader(wh, W.INVENTORY, manifest, rows).load()
    day = W.read_facts(wh, "inventory").where("Date_ID = date'2024-03-02'")
    assert [r.Stock_Level for r in day.collect()] == [2]
    filters = re.findall(r"PartitionFilters: \[[^\]]*Date_ID[^\]]*= 2024-03-02", day._jdf.queryExecution().toString())
    assert filters and os.path.isdir(f"{wh.fact_inventory.path}/Date_ID=2024-03-02")


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_tables_are_found_whatever_their_case(spark):
    # An in-process Derby database; it keeps unquoted names in upper case.
    schema = spark.createDataFrame([], "Product_ID long").schema
    table = JdbcTable(spark, "jdbc:derby:memory:case_test;create=true", "dim_product", schema, DERBY)
    assert not table.exists() and table.read().count() == 0
    table.append(spark.createDataFrame([(7,)], schema))
    assert table.exists() and table.named("Dim_Product").read().first()[0] == 7


def test_tables_of_a_database_grow_together_or_not_at_all(spark):
    url = "jdbc:derby:memory:together_test;create=true"
    schema = spark.createDataFrame([], "id long, name string").schema
    first, second = (JdbcTable(spark, url, name, schema, DERBY) for name in ("FIRST_T", "SECOND_T"))
    rows = lambda *names: spark.createDataFrame(list(enumerate(names)), schema)
    append_together([(first, rows("a")), (second, rows("b", "c"))])
    counts = lambda: (first.read().count(), second.read().count())
    assert counts() == (1, 2)
    connection = second.connect()
    connection.createStatement().executeUpdate('ALTER TABLE SECOND_T ADD CONSTRAINT small CHECK ("id" < 5)')
    connection.close()
    too_large = spark.createDataFrame([(1, "d"), (9, "e")], schema)
    with pytest.raises(Exception, match="(?i)small"):
        append_together([(first, rows("x", "y")), (second, too_large)])
    assert counts() == (1, 2)
    append_together([(first, rows("x", "y")), (second, rows("z"))])
    assert counts() == (3, 3)


def test_load_works_without_a_configured_work_folder(tmp_path):
    import os
    import subprocess
    import sys

    # A session of its own, whose settings folder is empty.
    code = """
from starledger.session import local_session, new_work_dir
from starledger.operators.keys import number_by_position
spark = local_session(cores="1", shuffle_partitions=1)
assert spark.sparkContext.getConf().get("spark.checkpoint.dir") is None
assert number_by_position(spark.range(3).select("id"), ["id"], "n").count() == 3
assert new_work_dir(spark, "a").rsplit("/", 1)[0] == new_work_dir(spark, "b").rsplit("/", 1)[0]
print("fine")
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))} | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("fine"), done.stderr[-2000:]

"""Reports and checks on small hand-made warehouses."""

from __future__ import annotations

import datetime as dt
import io
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from starledger.plans import reports as R
from starledger.plans.checks import check_fact_keys
from starledger.sinks import warehouse as W
from starledger.sinks.workbook_load import load_workbooks

HEADER = ["Type", "TransactionDate", "Payment"]
D = dt.date


@pytest.fixture()
def wh(spark):
    return W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def _load(wh, build_tables, sheets, kind="expense"):
    files = [{"src_id": i, "run_id": 1 + i // 10, "Branch_ID": 1, "kind": kind} for i in sheets]
    W.StarLoader(wh, W.SUBJECTS[kind], *build_tables(files, sheets)).load()


def test_audit_counts(spark, wh, build_tables):
    wh.seed(expense_types=spark.createDataFrame([(4, "Rent")], "Expense_Type_ID long, Expense_Name string"))
    rent, fuel = ["rent", "2024-01-05", "1"], ["fuel", "2024-01-05", "2"]
    _load(wh, build_tables, {1: [HEADER, rent, rent, fuel, [None] * 3, ["x", "never", "1"]], 11: [HEADER, fuel, ["tax", "2024-01-06", "3"]]})
    names = ("run_id", "extracted", "valid", "duplicates", "kept", "staged", "inserted")
    assert sorted(tuple(r[n] for n in names) for r in wh.audit.read().collect()) == [(1, 5, 3, 1, 2, 2, 1), (2, 2, 2, 0, 2, 2, 1)]


def test_members_that_share_an_id_stay_apart(spark, wh, build_tables):
    wh.seed(expense_types=spark.createDataFrame([(1, "Rent"), (1, "Fuel")], "Expense_Type_ID long, Expense_Name string"))
    _load(wh, build_tables, {1: [HEADER, ["rent", "2024-01-05", "1"], ["fuel", "2024-01-09", "2"], ["rent", "2024-01-06", "1e30"]]})
    spend = {r.Expense_Name: (r.Expense_Type_ID, r.Amount_Spent, r.facts) for r in R.branch_spend_by_type(wh.fact_expense.read()).collect()}
    assert spend == {"Rent": (1, 1e30, 2), "Fuel": (1, 2.0, 1)}


def test_latest_stock_has_a_row_for_each_price(wh, build_tables):
    header = ["Description", "Cost", "QtyOutStock"]
    _load(wh, build_tables, {1: [header, ["Soap", "1", "5"], ["Soap", "2", "6"]], 11: [header, ["Soap", "1", "7"]]}, "inventory")
    rows = R.stock_by_product(wh.fact_inventory.read()).collect()
    assert sorted((r.Product_Name, r.Unit_Price, r.run_id, r.Stock_Level) for r in rows) == [("Soap", 1.0, 2, 7), ("Soap", 2.0, 1, 6)]


def test_broken_keys_are_found(spark, wh, build_tables):
    _load(wh, build_tables, {1: [HEADER, ["rent", "2024-01-05", "1"], ["fuel", "2024-01-06", "2"]]})
    counts = lambda: {r.fact_table: (r.facts, r.unresolved_member, r.unresolved_date) for r in check_fact_keys(wh).collect()}
    assert counts() == {"expense": (2, 0, 0), "inventory": (0, 0, 0)}
    seen = wh.fact_expense.read().first()
    wrong = spark.createDataFrame([(D(2024, 1, 7), 1, 2, 5.0, "Rent", seen.version, seen.run_id)], wh.fact_expense.schema)
    wh.fact_expense.append(wrong)  # the ID of another member, and an unknown date
    assert counts()["expense"] == (3, 1, 1)


def test_stock_movement(spark):
    rows = [(1, 7, D(2024, 1, 1), "Soap", 1.0, 5), (1, 7, D(2024, 1, 1), "Tea", 1.0, 2), (3, 7, D(2024, 2, 1), "Soap", 1.0, 4),
            (3, 7, D(2024, 2, 1), "Rice", 2.0, 9), (3, 8, D(2024, 2, 1), "Soap", 1.0, 1)]
    kept = spark.createDataFrame(rows, "run_id long, Branch_ID int, InventoryDate date, Description string, Cost double, QtyOutStock long")
    got = {r.Product_Name: (r.run_id, r.Branch_ID, r.Date_ID, r.Previous_Level, r.Stock_Level, r.Change) for r in R.stock_movement(kept).collect()}
    later = (3, 7, D(2024, 2, 1))
    assert got == {"Soap": (*later, 5, 4, -1), "Tea": (*later, 2, None, -2), "Rice": (*later, None, 9, 9)}


def test_repaired_ids_are_unique_and_stay(spark):
    members = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (5, "d"), (5, "")], "id long, name string")
    once = R.repair_ids(members, "id")
    assert {r.name: r.new_id for r in once.collect()} == {"a": 6, "b": 7, "c": 2, "": 8, "d": 9}
    again = R.repair_ids(once.select(F.col("new_id").alias("id"), "name"), "id")
    assert all(r.new_id == r.id and not r.shared for r in again.collect())


def _workbook(grid):
    """A minimal workbook whose first string has a phonetic guide and whose rows carry no numbers."""
    cell = lambda v: f'<c t="inlineStr"><is><t>{v}</t><rPh sb="0" eb="1"><t>guide</t></rPh></is></c>' if v is not None else "<c/>"
    sheet = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in grid)
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main}><sheetData>{sheet}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, body in parts.items():
            z.writestr(name, body)
    return out.getvalue()


def test_workbooks_load_from_their_addresses(spark, wh, tmp_path):
    (tmp_path / "1.xlsx").write_bytes(_workbook([HEADER, ["rent", "2024-01-05", "5"], [None, None, None], ["東京", "2024-01-06", "7"]]))
    (tmp_path / "2.xlsx").write_bytes(b"<html>sign in</html>")
    (tmp_path / "4.xlsx").write_bytes(_workbook([["Description", "Cost", "QtyOutStock"], ["Soap", "2.5", "3"]]))
    (tmp_path / "5.xlsx").write_bytes(_workbook([["Description", "Price"], ["Soap", "2.5"]]))
    entries = spark.createDataFrame(
        [(i, f"file://{tmp_path}/{i}.xlsx", run, 7, kind, dt.datetime(2024, 2, 3, 9)) for i, run, kind in
         ((1, 1, "expense"), (2, 1, "expense"), (3, 2, "expense"), (4, 3, "inventory"), (5, 3, "inventory"))],
        "src_id long, uri string, run_id long, Branch_ID int, kind string, fetched_at timestamp_ntz",
    )
    load_workbooks(wh, entries)
    assert sorted(map(tuple, W.read_facts(wh, "expense").collect())) == [(D(2024, 1, 5), 7, 1, 5.0), (D(2024, 1, 6), 7, 2, 7.0)]
    assert {r.Expense_Name for r in wh.dim_expense_type.read().collect()} == {"Rent", "東京"}
    assert list(map(tuple, W.read_facts(wh, "inventory").collect())) == [(D(2024, 2, 3), 7, 1, 3)]
    status = {r.src_id: r.status for r in wh.source_status.read().collect()}
    assert status == {1: "ok", 2: "not_workbook", 3: "not_found", 4: "ok", 5: "missing_columns"}

"""Hand-made sheets with known outcomes for every cleaning rule."""

from __future__ import annotations

import datetime as dt

from starledger.plans import expenses as E
from starledger.plans import inventory as I

D = dt.date
EXPENSE_HEADER = ["Type", "TransactionDate", "Payment", "Particulars", "TransactedBy", "RefNo"]
# Payer names below are made up for the test.
EXPENSE_SHEET_1 = [
    EXPENSE_HEADER,
    ["  utilities ", "2024-01-05 09:00:00", "120.5", " power ", "ann o'neil", "R1"],
    ["UTILITIES", "2024-01-05 09:00:00", "120.50", "power", "ANN O'NEIL ", "R1"],
    ["utilities", "2024-01-05 09:00:00", "120.5", "power", "ann o'neil", "R2"],
    [None, None, None, None, None, None],
    ["rent", "not a date", "900", None, None, None],
    ["rent", "2024-01-06 00:00:00", "abc", None, None, None],
    ["rent", "2024-01-06 00:00:00", "-5", None, None, None],
    ["e-load", "2024-02-29 18:30:00", "50", None, None, None],
    ["   ", "2024-01-06 00:00:00", "10", None, None, None],
    [None, "2024-01-06 00:00:00", "10", None, None, None],
]
EXPENSE_SHEET_2 = [
    ["Type", "TransactionDate", "Payment"],
    ["rent", "2024-01-05 00:00:00", "900"],
    ["rent", "2024-01-05 00:00:00", "900"],
    ["rent", "2024-01-05 12:00:00", "900"],
]
EXPENSE_FILES = [
    {"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"},
    {"src_id": 2, "run_id": 1, "Branch_ID": 2, "kind": "expense"},
]


def expense_inputs(build_tables):
    return build_tables(EXPENSE_FILES, {1: EXPENSE_SHEET_1, 2: EXPENSE_SHEET_2})


def test_expense_golden(build_tables):
    manifest, rows = expense_inputs(build_tables)
    classified = E.classify_expenses(E.raw_expenses(manifest, rows)).persist()
    kept = E.clean_expenses(classified).persist()
    assert classified.count() == 13
    assert classified.filter("reason is null").count() == 8
    assert kept.count() == 6
    reasons = {(r["src_id"], r["row_no"]): r["reason"] for r in E.expense_rejects(classified, kept).collect()}
    assert reasons == {
        (1, 2): "duplicate", (1, 4): "blank", (1, 5): "bad_date", (1, 6): "non_positive_payment",
        (1, 7): "non_positive_payment", (1, 10): "missing_required", (2, 2): "duplicate",
    }
    dim = E.dim_expense_type(kept)
    assert sorted((r["Expense_Type_ID"], r["Expense_Name"]) for r in dim.collect()) == [
        (1, "Utilities"), (2, "E-Load"), (3, ""), (4, "Rent"),
    ]
    facts = E.fact_expense(kept, dim)
    assert sorted(tuple(r)[1:] for r in facts.collect()) == sorted([
        (D(2024, 1, 5), 1, 1, 120.5), (D(2024, 1, 5), 1, 1, 120.5), (D(2024, 2, 29), 1, 2, 50.0),
        (D(2024, 1, 6), 1, 3, 10.0), (D(2024, 1, 5), 2, 4, 900.0), (D(2024, 1, 5), 2, 4, 900.0),
    ])
    times = E.dim_time(E.expense_dates(kept))
    assert sorted(tuple(r) for r in times.collect()) == [
        (D(2024, 1, 5), 2024, 1, 5, "Friday"), (D(2024, 1, 6), 2024, 1, 6, "Saturday"),
        (D(2024, 2, 29), 2024, 2, 29, "Thursday"),
    ]
    kept_rows = {(r["src_id"], r["row_no"]): r for r in kept.collect()}
    assert kept_rows[(1, 1)]["TransactedBy"] == "Ann O'Neil"
    assert kept_rows[(1, 1)]["Particulars"] == "power"
    assert kept_rows[(2, 1)]["Particulars"] is None


def test_expense_branch_column_in_sheet_is_ignored(build_tables):
    sheet = [
        ["Type", "TransactionDate", "Payment", "Branch_ID"],
        ["rent", "2024-01-05", "5", "7"],
        ["rent", "2024-01-05", "5", "8"],
    ]
    manifest, rows = build_tables([{"src_id": 1, "run_id": 1, "Branch_ID": 3, "kind": "expense"}], {1: sheet})
    kept = E.clean_expenses(E.classify_expenses(E.raw_expenses(manifest, rows))).collect()
    assert [(r["row_no"], r["Branch_ID"]) for r in kept] == [(1, 3)]


def test_expense_runs_are_deduplicated_separately(build_tables):
    sheet = [["Type", "TransactionDate", "Payment"], ["rent", "2024-01-05", "5"]]
    files = [
        {"src_id": 1, "run_id": 1, "Branch_ID": 3, "kind": "expense"},
        {"src_id": 2, "run_id": 2, "Branch_ID": 3, "kind": "expense"},
    ]
    manifest, rows = build_tables(files, {1: sheet, 2: sheet})
    kept = E.clean_expenses(E.classify_expenses(E.raw_expenses(manifest, rows)))
    assert kept.count() == 2


def test_expense_copies_of_a_row_keep_one_row(build_tables, spark):
    manifest, rows = expense_inputs(build_tables)
    doubled = rows.unionByName(rows)
    kept_once = E.clean_expenses(E.classify_expenses(E.raw_expenses(manifest, rows)))
    kept_twice = E.clean_expenses(E.classify_expenses(E.raw_expenses(manifest, doubled)))
    assert sorted(map(tuple, kept_twice.collect())) == sorted(map(tuple, kept_once.collect()))


INVENTORY_SHEET_1 = [
    ["Description", "Cost", "QtyOutStock"],
    [" Soap ", "10", "5"],
    ["Soap", "10.0", "7"],
    ["Soap", "12", "3.9"],
    ["soap", "10", "abc"],
    ["Rice", "40", "-2"],
    ["Rice", "40", "-0.5"],
    ["Oil", "abc", "4"],
    ["Oil", "0", "4"],
    ["Salt", "5", None],
]
INVENTORY_SHEET_2 = [["QtyOutStock", "Description", "Cost"], ["9", "Soap", "10"]]
INVENTORY_FILES = [
    {"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "inventory"},
    {"src_id": 2, "run_id": 1, "Branch_ID": 2, "kind": "inventory",
     "fetched_at": dt.datetime(2024, 3, 2, 0, 5)},
    {"src_id": 3, "run_id": 1, "Branch_ID": 3, "kind": "inventory"},
]
INVENTORY_SHEET_3 = [["Description", "Price", "QtyOutStock"], ["Soap", "10", "1"]]


def test_inventory_golden(build_tables):
    manifest, rows = build_tables(INVENTORY_FILES, {1: INVENTORY_SHEET_1, 2: INVENTORY_SHEET_2, 3: INVENTORY_SHEET_3})
    classified = I.classify_inventory(I.raw_inventory(manifest, rows)).persist()
    kept = I.clean_inventory(classified).persist()
    assert classified.count() == 10
    assert classified.filter("reason is null").count() == 6
    assert kept.count() == 5
    dim = I.dim_product(kept)
    assert sorted((r["Product_ID"], r["Product_Name"], r["Unit_Price"]) for r in dim.collect()) == [
        (1, "Soap", 10.0), (2, "Soap", 12.0), (3, "soap", 10.0), (4, "Rice", 40.0),
    ]
    facts = I.fact_inventory(kept, dim)
    # The run crosses midnight; every row keeps the run's first fetch date.
    assert sorted(tuple(r)[1:] for r in facts.collect()) == sorted([
        (D(2024, 3, 1), 1, 1, 5), (D(2024, 3, 1), 1, 2, 3), (D(2024, 3, 1), 1, 3, 0),
        (D(2024, 3, 1), 1, 4, 0), (D(2024, 3, 1), 2, 1, 9),
    ])
    from starledger.sources.sheets import rejected_file_rows
    rejects = I.inventory_rejects(classified, kept, rejected_file_rows(manifest, rows, "inventory"))
    reasons = {(r["src_id"], r["row_no"]): r["reason"] for r in rejects.collect()}
    assert reasons == {
        (1, 2): "duplicate", (1, 5): "negative_quantity", (1, 7): "non_positive_cost",
        (1, 8): "non_positive_cost", (1, 9): "missing_required", (3, 1): "file_rejected",
    }

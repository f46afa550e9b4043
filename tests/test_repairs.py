"""Repairs of loaded data: facts loaded too often or never, products stored in
several spellings, and files with misspelt headers."""

from __future__ import annotations

import datetime as dt

from starledger.plans import inventory as I
from starledger.sinks.reconcile import expected_facts, reconcile
from starledger.sinks.tables import ParquetTable
from starledger.sinks.warehouse import Warehouse
from starledger.sources.headers import misread_headers, read_misspelt

D = dt.date


def test_facts_are_counted_and_set_right_once(spark, tmp_path):
    schema = "Date_ID date, Branch_ID int, Amount_Spent double"
    a, b, c, d = (D(2024, 1, 1), 1, 5.0), (D(2024, 1, 1), None, 5.0), (D(2024, 1, 2), 1, 7.0), (D(2024, 1, 3), 2, 1.0)
    expected = spark.createDataFrame([a, a, b, c], schema)
    table = ParquetTable(spark, f"{tmp_path}/facts", expected.schema)
    table.append(spark.createDataFrame([a, a, b, b, d], schema))
    wrong = {tuple(r)[:3]: (r.loaded, r.expected) for r in reconcile(table, expected).collect()}
    assert wrong == {b: (2, 1), c: (0, 1), d: (1, 0)}
    assert sorted(map(repr, table.read().collect())) == sorted(map(repr, expected.collect()))
    before = table.read().inputFiles()
    assert reconcile(table, expected).count() == 0 and table.read().inputFiles() == before


def test_expected_facts_are_parsed_once(spark, tmp_path, build_tables):
    manifest, rows = build_tables(
        [{"src_id": 1, "run_id": 1, "Branch_ID": 4, "kind": "expense"}],
        {1: [["TransactionDate", "Type", "Payment"], ["2024-01-05", "rent", "5"]]},
    )
    facts = expected_facts(Warehouse(spark, str(tmp_path)), "expense", manifest, rows)
    assert [tuple(r) for r in facts.collect()] == [(D(2024, 1, 5), 4, None, 5.0)]
    # Each use reads what was written, and no source file again.
    assert facts.inputFiles() and all("/expected-facts-" in file for file in facts.inputFiles())


def test_spellings_of_a_product_are_united(spark):
    rows = [(1, 1, 1, "Green  Tea", 2.0, 5), (1, 1, 2, "green tea", 2.0, 9), (1, 1, 3, "GREEN TEA", 3.0, 1), (1, 2, 1, "green \t tea", 2.0, 4),
            (2, 3, 1, "gréen tea", 2.0, 8)]
    kept = spark.createDataFrame(
        [(run, src, row, src, D(2024, 1, run), name, cost, n) for run, src, row, name, cost, n in rows],
        "run_id long, src_id long, row_no long, Branch_ID int, InventoryDate date, Description string, Cost double, QtyOutStock long",
    )
    united = I.unite_spellings(I.batch_dim_product(kept))
    assert sorted((r.Product_ID, r.Product_Name) for r in united.collect()) == [(1, "Green  Tea"), (3, "GREEN TEA"), (5, "gréen tea")]
    facts = I.united_snapshots(kept, united).collect()
    assert sorted((r.run_id, r.Branch_ID, r.Product_ID, r.Stock_Level) for r in facts) == [(1, 1, 1, 5), (1, 1, 3, 1), (1, 2, 1, 4), (2, 3, 5, 8)]
    again = I.unite_spellings(united)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, united.collect()))


def test_only_clear_misspellings_are_read_as_columns(spark, build_tables):
    headers = {
        1: ["type ", "TransactionDate", "PAYMENT", None],  # two clear ones
        2: ["Type", "TransactionDate", "Payment", "payment"],  # nothing is missing
        3: ["type", "TYPE", "TransactionDate", "Payment"],  # two near misses of one name
        4: ["type", "TransactionDate", "Paid"],  # one missing name without any
    }
    _, rows = build_tables([{"src_id": 1, "run_id": 1, "Branch_ID": 1, "kind": "expense"}], {i: [h, ["type "]] for i, h in headers.items()})
    misread = misread_headers(rows, "expense")
    assert [(r.src_id, [tuple(p) for p in r.read_as]) for r in misread.collect()] == [(1, [("type ", "Type"), ("PAYMENT", "Payment")])]
    fixed = {(r.src_id, r.row_no): r.cells for r in read_misspelt(rows, misread).collect()}
    assert fixed == {(i, 0): h for i, h in headers.items()} | {(i, 1): ["type "] for i in headers} | {(1, 0): ["Type", "TransactionDate", "Payment", None]}

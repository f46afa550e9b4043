"""Dense first-seen numbering, lookups and anti-joins."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.operators.dedup import dedup_keep_first, first_seen
from starledger.operators.keys import anti_join, lookup_key, number_by_position


def _members(spark, n, groups=1, seed=7):
    rng = random.Random(seed)
    positions = rng.sample(range(10 * n), n)
    rows = [(f"m{i}", i % groups, p // 100, p % 100) for i, p in enumerate(positions)]
    return spark.createDataFrame(rows, "name string, g int, src_id long, row_no long")


def test_numbering_matches_a_global_window(spark):
    df = _members(spark, 500).repartition(7)
    got = number_by_position(df, ["src_id", "row_no"], "id", buckets=14)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("src_id", "row_no")).cast("long"))
    assert sorted(map(tuple, got.select("name", "id").collect())) == sorted(
        map(tuple, want.select("name", "id").collect())
    )


def test_numbering_per_group_with_offset(spark):
    df = _members(spark, 300, groups=3).repartition(5)
    got = number_by_position(df, ["src_id", "row_no"], "id", group_cols=["g"], start_after=100, buckets=27)
    w = Window.partitionBy("g").orderBy("src_id", "row_no")
    want = df.withColumn("id", (F.row_number().over(w) + 100).cast("long"))
    assert sorted(map(tuple, got.select("name", "g", "id").collect())) == sorted(
        map(tuple, want.select("name", "g", "id").collect())
    )
    ids = [r["id"] for r in got.filter("g = 1").collect()]
    assert sorted(ids) == list(range(101, 101 + len(ids)))


def test_numbering_does_not_depend_on_partitioning(spark):
    df = _members(spark, 200)
    a = number_by_position(df.repartition(1), ["src_id", "row_no"], "id", buckets=15)
    b = number_by_position(df.repartition(9, "name"), ["src_id", "row_no"], "id", buckets=4)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_keep_first_takes_the_first_rows_values(spark):
    rows = [("a", 1.0, 3, 5, 70), ("a", 1.0, 1, 9, 10), ("a", 1.0, 1, 2, 20), ("b", None, 2, 1, 5),
            ("b", None, 0, 4, 6)]
    df = spark.createDataFrame(rows, "k string, c double, src_id long, row_no long, q long").repartition(3)
    out = {(r["k"], r["c"]): (r["src_id"], r["row_no"], r["q"]) for r in dedup_keep_first(df, ["k", "c"], ["q"]).collect()}
    assert out == {("a", 1.0): (1, 2, 20), ("b", None): (0, 4, 6)}
    seen = {r["k"]: (r["first_src_id"], r["first_row_no"]) for r in first_seen(df, ["k"]).collect()}
    assert seen == {"a": (1, 2), "b": (0, 4)}


def test_lookup_and_anti_join_are_exact_and_null_safe(spark):
    rows = spark.createDataFrame([(1, "Rent"), (2, "rent"), (3, ""), (4, None), (5, "Fuel")], "i int, name string")
    dim = spark.createDataFrame([(10, "Rent"), (11, ""), (12, None)], "id long, Expense_Name string")
    got = {r["i"]: r["id"] for r in lookup_key(rows, dim, [("name", "Expense_Name")], "id").collect()}
    assert got == {1: 10, 2: None, 3: 11, 4: 12, 5: None}
    missing = anti_join(rows, dim, [("name", "Expense_Name")])
    assert sorted(r["i"] for r in missing.collect()) == [2, 5]

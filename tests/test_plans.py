"""Plan shape and hot keys: filters reach the scan, the data rows are joined to
the small per-file table without a shuffle of their own, and a key holding a
large share of the rows is combined before it is shuffled."""

from __future__ import annotations

import io
import contextlib

from pyspark.sql import functions as F

from starledger.jobs import expense as JE
from starledger.operators.dedup import dedup_keep_first, dedup_rows
from starledger.sources import tables as T
from starledger.sources.sheets import readable_files


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(JE.clean_expenses(spark, sf_small))
    assert "EqualTo(sheet_no,0)" in plan and "GreaterThanOrEqual(row_no,1)" in plan
    # The per-file table is read by a job of its own, before it is broadcast.
    files = readable_files(T.manifest(spark, sf_small), T.sheet_rows(spark, sf_small, "expense"), "expense")
    assert "EqualTo(kind,expense)" in _plan(files)
    assert "ReadSchema: struct<src_id:bigint,sheet_no:int,row_no:bigint,cells:array<string>>" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_deduplication_is_combined_before_the_shuffle(spark):
    plan = _plan(dedup_rows(spark.range(10).select((F.col("id") % 2).alias("k"), F.col("id").alias("src_id"),
                                                   F.lit(0).alias("row_no")), ["k"]))
    assert plan.count("HashAggregate") >= 2
    assert "partial_min" in plan


def test_hot_key_keeps_first_row(spark):
    # A third of all rows share one key; the first of them must win.
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("k"),
        (F.lit(n) - F.col("id")).alias("src_id"), F.lit(1).cast("long").alias("row_no"), F.col("id").alias("q"),
    ).repartition(7)
    out = {r["k"]: (r["src_id"], r["q"]) for r in dedup_keep_first(df, ["k"], ["q"]).collect()}
    hot_ids = [i for i in range(n) if i % 3 == 0]
    assert out["hot"] == (n - max(hot_ids), max(hot_ids))
    assert len(out) == 1 + (n - len(hot_ids))


def test_long_texts_are_compared_but_not_shuffled(spark):
    rows = [("a", None, "x", 3), ("a", "", "x", 2), ("a", None, "x", 1), ("a", "x", None, 5), ("b", None, "x", 4)]
    df = spark.createDataFrame(rows, "k string, note string, more string, src_id long").withColumn("row_no", F.lit(0).cast("long"))
    out = dedup_rows(df, ["k"], long_cols=["note", "more"])
    whole = dedup_rows(df, ["k", "note", "more"])
    assert sorted(r.src_id for r in out.collect()) == sorted(r.src_id for r in whole.collect()) == [1, 2, 4, 5]
    shuffled = [part for part in _plan(out).split("\n\n") if " Exchange" in part and "Input [" in part]
    assert shuffled and not any("note" in part or "more" in part for part in shuffled)

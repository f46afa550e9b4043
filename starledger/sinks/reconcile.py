"""Comparing fact tables with the source files they were loaded from.

Equal facts are legal, so a fact is judged by how often it is there. This needs
no run or file beside the facts and works on tables of any origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.keys import lookup_key
from starledger.session import new_work_dir
from starledger.sinks.tables import written
from starledger.sinks.warehouse import SUBJECTS, Warehouse


def expected_facts(wh: Warehouse, kind: str, manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """The facts that the files hold, with the IDs of the warehouse's members. They
    are written once and read from there, so that no use parses the files again."""
    s = SUBJECTS[kind]
    kept = s.clean(s.classify(manifest, rows, None)).select(*s.kept_cols)
    facts = lookup_key(s.fact_rows(kept), wh.dimension(kind).read(), [(c, c) for c in s.member_cols], s.id_col).select(*s.fact_cols)
    return written(facts, new_work_dir(wh.spark, "expected-facts"))


def miscounted_facts(loaded: DataFrame, expected: DataFrame) -> DataFrame:
    """Every distinct fact whose number of copies differs: how often it is
    ``loaded`` and how often it is ``expected``. Nulls are equal. Copies are
    counted before the shuffle, so a fact with very many is no hot key."""
    columns = expected.columns
    both = loaded.select(*columns, F.lit(1).alias("_loaded")).unionByName(expected.select(*columns, F.lit(0).alias("_loaded")))
    counts = both.groupBy(*columns).agg(F.sum("_loaded").alias("loaded"), F.sum(1 - F.col("_loaded")).alias("expected"))
    return counts.where("loaded <> expected")


def reconcile(table, expected: DataFrame) -> DataFrame:
    """Set ``table`` right where it differs from ``expected``, and return what
    was wrong. A table without a difference is not written. After a stop the
    same call again finishes the work, as ``expected`` must not come from the
    table."""
    wrong = written(miscounted_facts(table.read(), expected), new_work_dir(expected.sparkSession, "miscounted-facts"))
    if not wrong.isEmpty():
        table.overwrite(expected)
    return wrong

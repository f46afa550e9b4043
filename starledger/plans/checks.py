"""Consistency checks over a loaded star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.sinks.warehouse import SUBJECTS, Warehouse, read_dim_time


def check_fact_keys(wh: Warehouse) -> DataFrame:
    """One row per fact table: its row count, rows whose ID and member (name,
    and price) are not those of exactly one dimension row, and rows whose date
    is not in exactly one row of the date dimension. Both counts are 0 for a
    correct load. Facts are counted per key before they meet the dimensions."""
    dates = read_dim_time(wh).groupBy(F.col("Date_ID").alias("_date")).agg(F.count("*").alias("_dates"))
    out = []
    for kind, s in SUBJECTS.items():
        key = [s.id_col, *s.member_cols]
        facts = wh.facts(kind).read().groupBy(*key, "Date_ID").agg(F.count("*").alias("n"))
        members = wh.dimension(kind).read().groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.count("*").alias("_members"))
        same = F.lit(True)
        for c in key:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        found = facts.join(members, same, "left").join(dates, F.col("Date_ID") == F.col("_date"), "left")
        wrong = lambda count: F.coalesce(F.sum(F.when(F.coalesce(F.col(count), F.lit(0)) != 1, F.col("n"))), F.lit(0))
        out.append(found.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("facts"), wrong("_members").alias("unresolved_member"),
            wrong("_dates").alias("unresolved_date"),
        ).select(F.lit(kind).alias("fact_table"), "facts", "unresolved_member", "unresolved_date"))
    return out[0].unionByName(out[1])

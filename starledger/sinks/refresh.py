"""Expense facts that follow files updated in place.

A file is an address and branch, and each fetch of it is an entry of the
manifest. Its newest readable fetch replaces what earlier fetches loaded. Equal
rows of one branch count once, whichever of its files holds them, so a new fetch
can bring back a row of another file that was dropped as its copy. A refresh
therefore loads the branches with new fetches again, whole, and leaves all others
as they are.

The facts of a branch carry the version that wrote them. Readers see each
branch in the last version that the log holds, and a refresh adds all its
branches to the log in one file, at its end. A refresh that stops before that
changes nothing that readers see, and the next one does its work again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.plans import expenses as E
from starledger.sinks.tables import ParquetTable, insert_missing
from starledger.sinks.warehouse import STORED_DATES

FACT_COLUMNS = ("src_id", "row_no", "Branch_ID", "Date_ID", "Expense_Name", "Amount_Spent")


def newest_fetches(manifest: DataFrame) -> DataFrame:
    """The last readable expense entry of every file; a failed fetch replaces
    nothing, and of entries fetched at once the one with the larger ``src_id``
    counts."""
    readable = manifest.where("kind = 'expense' and http_status = 200 and sheets is not null")
    latest = Window.partitionBy("uri", "Branch_ID").orderBy(F.desc("fetched_at"), F.desc("src_id"))
    return readable.withColumn("_turn", F.row_number().over(latest)).where("_turn = 1").drop("_turn")


class RefreshedExpenses:
    """Expense facts with their type and date dimensions in a folder of tables."""

    def __init__(self, spark: SparkSession, root: str):
        def table(name: str, columns: str, *parts: str) -> ParquetTable:
            return ParquetTable(spark, f"{root}/{name}", StructType.fromDDL(columns), parts)

        self.types = table("types", "Expense_Name string")
        self.dates = ParquetTable(spark, f"{root}/dates", STORED_DATES)
        self.facts = table(
            "facts", "src_id long, row_no long, Branch_ID int, Date_ID date, Expense_Name string, Amount_Spent double, version string", "version",
        )
        self.log = table("log", "Branch_ID int, src_id long, version string, number long")

    def refresh(self, manifest: DataFrame, rows: DataFrame) -> None:
        """Bring the facts in step with ``manifest``, which lists all fetches so
        far, and their sheet rows. Without new fetches nothing is written."""
        current = newest_fetches(manifest)
        fetched = current.join(self.log.read().select("src_id").distinct(), "src_id", "left_anti")
        branches = fetched.select(F.col("Branch_ID").alias("_branch")).distinct()
        # The rows of a branch are cleaned together, as those of one run.
        entries = current.join(branches, F.col("Branch_ID").eqNullSafe(F.col("_branch")), "left_semi").withColumn("run_id", F.lit(1).cast("long"))
        entries = entries.persist()
        try:
            if entries.isEmpty():
                return
            version = uuid.uuid4().hex
            kept = E.clean_expenses_narrow(E.classify_expenses(E.raw_expenses(entries, rows)))
            facts = E.fact_rows(kept).withColumn("version", F.lit(version)).persist()
            try:
                insert_missing(self.types, facts.select("Expense_Name").distinct(), ["Expense_Name"])
                insert_missing(self.dates, E.dim_time(facts), ["Date_ID"])
                self.facts.append(facts)
            finally:
                facts.unpersist()
            done = entries.select("Branch_ID", "src_id", F.lit(version).alias("version"), F.lit(time.time_ns()).alias("number"))
            self.log.append(done.coalesce(1))
        finally:
            entries.unpersist()

    def read(self) -> DataFrame:
        """The facts of every branch as its last finished refresh left them."""
        last = self.log.read().groupBy(F.col("Branch_ID").alias("_branch")).agg(F.max_by("version", "number").alias("_version"))
        seen = (F.col("version") == F.col("_version")) & F.col("Branch_ID").eqNullSafe(F.col("_branch"))
        return self.facts.read().join(last, seen, "left_semi").select(*FACT_COLUMNS)

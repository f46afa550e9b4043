"""Incremental star-schema loads with stable surrogate keys.

A warehouse is a root folder of Parquet tables:

* ``dim_expense_type``, ``dim_product`` - members, partitioned by the ``batch``
  that added them (``stored`` for rows seeded from an earlier system);
* ``dim_time`` - the dates of every run, and the seeded ones;
* ``fact_expense``, ``fact_inventory`` - facts; stock snapshots lie by date;
* ``load_log`` - which runs each load planned and committed;
* ``audit``, ``source_status``, ``rejects`` - reports on every run.

All rows but members belong to a run and carry the ``version`` that wrote them.
A load processes all pending runs of one kind in a batch: one pass over the
input, however many runs it holds. For each batch it

1. records the batch's runs as planned in the log;
2. cleans and de-duplicates the rows (each run on its own);
3. adds dimension members not yet stored, with IDs continuing after the
   largest stored ID in order of first appearance ``(run_id, src_id,
   row_no)``; stored rows are never changed, so IDs are stable across runs;
4. writes the runs' dates, then their facts, keyed against the merged
   dimension, and their reports, all under a version of its own;
5. records the runs and the version as committed, in one file of the log.

A batch may end with only some of its runs committed; resuming it does the others.
Readers see each run in its last committed version only. A load that stops
anywhere before step 5 therefore shows nothing of its runs, and doing it again
loses, repeats and renumbers nothing. A reload replaces exactly the runs it
names, also where one has no rows left, and leaves all others as they are.
Members stay once they are added, as other loads may have used them meanwhile.

Facts carry the member they were loaded from (its name, and price) beside its
ID, because IDs stored by earlier systems can belong to several members. A new
load of the same runs appends its facts again, while the dimensions stay
unchanged.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from starledger.functions.dates import timestamp_to_date
from starledger.operators.keys import anti_join, lookup_key, number_by_position
from starledger.plans import expenses as E
from starledger.plans import inventory as I
from starledger.session import drop_work_dir, ensure_checkpoint_dir, new_work_dir
from starledger.sinks.tables import ParquetTable, written
from starledger.sources.sheets import MISSING_COLUMNS, OK, source_status, with_layout

STORED_BATCH = "stored"

DIM_EXPENSE_TYPE = StructType([
    StructField("Expense_Type_ID", LongType()), StructField("Expense_Name", StringType()),
    StructField("batch", StringType()),
])
DIM_PRODUCT = StructType([
    StructField("Product_ID", LongType()), StructField("Product_Name", StringType()),
    StructField("Unit_Price", DoubleType()), StructField("batch", StringType()),
])
STORED_DATES = StructType([
    StructField("Date_ID", DateType()), StructField("Year", IntegerType()), StructField("Month", IntegerType()),
    StructField("Day", IntegerType()), StructField("Weekday", StringType()),
])
DIM_TIME = StructType([*STORED_DATES.fields, StructField("version", StringType()), StructField("run_id", LongType())])
FACT_EXPENSE = StructType([
    StructField("Date_ID", DateType()), StructField("Branch_ID", IntegerType()),
    StructField("Expense_Type_ID", LongType()), StructField("Amount_Spent", DoubleType()),
    StructField("Expense_Name", StringType()), StructField("version", StringType()), StructField("run_id", LongType()),
])
FACT_INVENTORY = StructType([
    StructField("Date_ID", DateType()), StructField("Branch_ID", IntegerType()),
    StructField("Product_ID", LongType()), StructField("Stock_Level", LongType()),
    StructField("Product_Name", StringType()), StructField("Unit_Price", DoubleType()),
    StructField("version", StringType()), StructField("run_id", LongType()),
])
LOAD_LOG = StructType([
    StructField("load_id", StringType()), StructField("batch_id", StringType()), StructField("kind", StringType()),
    StructField("run_id", LongType()), StructField("state", StringType()), StructField("logged_at", TimestampType()),
    StructField("version", StringType()), StructField("number", LongType()),
])
AUDIT = StructType([
    StructField("run_id", LongType()), StructField("kind", StringType()), StructField("extracted", LongType()),
    StructField("valid", LongType()), StructField("duplicates", LongType()), StructField("kept", LongType()),
    StructField("staged", LongType()), StructField("inserted", LongType()),
    StructField("load_id", StringType()), StructField("version", StringType()),
])
SOURCE_STATUS = StructType([
    StructField("src_id", LongType()), StructField("kind", StringType()), StructField("run_id", LongType()),
    StructField("Branch_ID", IntegerType()), StructField("status", StringType()), StructField("data_rows", LongType()),
    StructField("version", StringType()),
])
REJECTS = StructType([
    StructField("run_id", LongType()), StructField("src_id", LongType()), StructField("row_no", LongType()),
    StructField("reason", StringType()), StructField("kind", StringType()), StructField("version", StringType()),
])
WITHDRAWN = StructType([StructField("load_id", StringType()), StructField("src_id", LongType())])

# States of a run in the log.
PLANNED = "planned"
COMMITTED = "committed"
# States of a batch of members: numbered anew and not committed yet, or replaced.
RENUMBERED = "renumbered"
RETIRED = "retired"


class MemberTable(ParquetTable):
    """Dimension members, without batches that were replaced or whose new
    numbers are not committed yet."""

    def __init__(self, log: ParquetTable, *args):
        super().__init__(*args)
        self.log = log

    def read(self, and_batch: str | None = None, without: Sequence[str] = ()) -> DataFrame:
        """The members that readers see, with those of ``and_batch`` and without
        those of some other batches. Few batches are ever replaced, so their
        names reach the driver and select the files to read."""
        noted = self.log.read().filter(F.col("state").isin(RENUMBERED, RETIRED)).select("batch_id", "state").collect()
        hidden = {r.batch_id for r in noted if r.state == RETIRED} | set(without)
        pending = {r.batch_id for r in noted if r.state == RENUMBERED}
        if pending:
            done = self.log.read().filter((F.col("state") == COMMITTED) & F.col("batch_id").isin(*pending)).select("batch_id").distinct()
            hidden |= pending - {r.batch_id for r in done.collect()}
        rows = super().read()
        return rows.filter(~F.col("batch").isin(*(hidden - {and_batch}))) if hidden - {and_batch} else rows


class RunTable(ParquetTable):
    """Rows of load runs, each in the last version that was committed."""

    def __init__(self, log: ParquetTable, *args):
        super().__init__(*args)
        self.log = log

    def read(self) -> DataFrame:
        committed = self.log.read().filter(F.col("state") == COMMITTED).groupBy("load_id", "kind", "run_id").agg(
            F.max(F.struct("number", "version")).alias("last")
        )
        return super().read().join(committed.select("last.version", "run_id"), ["version", "run_id"], "left_semi").select(*self.schema.fieldNames())


class Warehouse:
    """The tables of one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

        def t(name: str, schema: StructType, parts: Sequence[str]) -> tuple:
            return spark, f"{self.root}/{name}", schema, parts

        self.load_log = log = ParquetTable(*t("load_log", LOAD_LOG, []))
        self.dim_expense_type = MemberTable(log, *t("dim_expense_type", DIM_EXPENSE_TYPE, ["batch"]))
        self.dim_product = MemberTable(log, *t("dim_product", DIM_PRODUCT, ["batch"]))
        self.withdrawn = ParquetTable(*t("withdrawn", WITHDRAWN, []))
        self.stored_dates = ParquetTable(*t("stored_dates", STORED_DATES, []))
        self.run_dates = RunTable(log, *t("dim_time", DIM_TIME, ["version"]))
        self.fact_expense = RunTable(log, *t("fact_expense", FACT_EXPENSE, ["version"]))
        self.fact_inventory = RunTable(log, *t("fact_inventory", FACT_INVENTORY, ["Date_ID", "version"]))
        self.audit = RunTable(log, *t("audit", AUDIT, ["version"]))
        self.source_status = RunTable(log, *t("source_status", SOURCE_STATUS, ["version"]))
        self.rejects = RunTable(log, *t("rejects", REJECTS, ["version"]))

    def seed(self, expense_types: DataFrame | None = None, products: DataFrame | None = None,
             dates: DataFrame | None = None) -> None:
        """Store dimension rows left by an earlier system, unchanged."""
        for table, df in ((self.dim_expense_type, expense_types), (self.dim_product, products)):
            if df is not None:
                table.replace_partitions(df.withColumn("batch", F.lit(STORED_BATCH)))
        if dates is not None:
            self.stored_dates.overwrite(dates)

    def new_dates(self) -> DataFrame:
        """The dates of all committed runs that no earlier system stored."""
        columns = STORED_DATES.fieldNames()
        return anti_join(self.run_dates.read().select(*columns).distinct(), self.stored_dates.read(), [("Date_ID", "Date_ID")])

    def dimension(self, kind: str) -> ParquetTable:
        return self.dim_expense_type if kind == "expense" else self.dim_product

    def facts(self, kind: str) -> ParquetTable:
        return self.fact_expense if kind == "expense" else self.fact_inventory


@dataclass(frozen=True)
class Subject:
    """What one kind of load reads and writes."""

    kind: str
    id_col: str
    member_cols: tuple[str, ...]
    fact_cols: tuple[str, ...]
    classify: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    clean: Callable[[DataFrame], DataFrame]
    members: Callable[[DataFrame], DataFrame]
    fact_rows: Callable[[DataFrame], DataFrame]
    date: Callable[[], Column]
    rejects: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    kept_cols: tuple[str, ...]
    flag_cols: tuple[str, ...]


def _expense_members(kept: DataFrame) -> DataFrame:
    return E.distinct_types(kept, per_run=False).withColumnRenamed("Type", "Expense_Name")


def _inventory_members(kept: DataFrame) -> DataFrame:
    m = I.distinct_products(kept, per_run=False)
    return m.withColumnsRenamed({"Description": "Product_Name", "Cost": "Unit_Price"})


EXPENSES = Subject(
    kind="expense",
    id_col="Expense_Type_ID",
    member_cols=("Expense_Name",),
    fact_cols=("Date_ID", "Branch_ID", "Expense_Type_ID", "Amount_Spent"),
    classify=lambda m, rows, files: E.classify_expenses(E.raw_expenses(m, rows, files)),
    clean=E.clean_expenses_narrow,
    members=_expense_members,
    fact_rows=E.fact_rows,
    date=lambda: timestamp_to_date("TransactionDate"),
    rejects=lambda classified, kept, files_rows: E.expense_rejects(classified, kept),
    kept_cols=E.KEPT_NARROW,
    flag_cols=E.FLAGS,
)

INVENTORY = Subject(
    kind="inventory",
    id_col="Product_ID",
    member_cols=("Product_Name", "Unit_Price"),
    fact_cols=("Date_ID", "Branch_ID", "Product_ID", "Stock_Level"),
    classify=lambda m, rows, files: I.classify_inventory(I.raw_inventory(m, rows, files)),
    clean=I.clean_inventory,
    members=_inventory_members,
    fact_rows=I.snapshot_rows,
    date=lambda: F.col("InventoryDate"),
    rejects=I.inventory_rejects,
    kept_cols=I.KEPT_NARROW,
    flag_cols=I.FLAGS,
)

SUBJECTS = {"expense": EXPENSES, "inventory": INVENTORY}


class LoadStopped(Exception):
    """Raised when a load is told to stop between its dimension and fact writes."""


class StarLoader:
    """Loads the runs of one kind from a manifest and its sheet rows."""

    def __init__(self, warehouse: Warehouse, subject: Subject, manifest: DataFrame, rows: DataFrame,
                 keep_parsed: bool = False):
        """With ``keep_parsed`` the rows of the first batch stay parsed for the next
        ones, until ``drop_parsed``. All batches must then be of the same runs."""
        self.keep_parsed = keep_parsed
        self._parsed: tuple[DataFrame, DataFrame] | None = None
        self._scratch: list[str] = []
        self.wh = warehouse
        self.spark = warehouse.spark
        ensure_checkpoint_dir(self.spark)
        self.subject = subject
        self.manifest = manifest.filter(F.col("kind") == subject.kind)
        self.rows = rows

    # -- planning -----------------------------------------------------------

    def _entries(self, load_id: str) -> DataFrame:
        """The manifest without the files that were withdrawn from the load."""
        if not self.wh.withdrawn.exists():
            return self.manifest
        gone = self.wh.withdrawn.read().filter(F.col("load_id") == load_id).select("src_id").distinct()
        return self.manifest.join(gone, "src_id", "left_anti")

    def _log(self, load_id: str) -> DataFrame:
        return self.wh.load_log.read().filter(
            (F.col("load_id") == load_id) & (F.col("kind") == self.subject.kind)
        )

    def _unfinished_batches(self, load_id: str) -> list[str]:
        """Batches of this load with runs that were planned but never committed
        (a stop). Only batch ids reach the driver, never run lists."""
        if not self.wh.load_log.exists():
            return []
        states = self._log(load_id).filter(F.col("state").isin(PLANNED, COMMITTED)).groupBy("batch_id", "run_id").agg(
            F.max(F.when(F.col("state") == COMMITTED, 1).otherwise(0)).alias("done")
        )
        return sorted(r["batch_id"] for r in states.filter("done = 0").select("batch_id").distinct().collect())

    def _batch_runs(self, load_id: str, batch_id: str) -> DataFrame:
        return self._log(load_id).filter(
            (F.col("batch_id") == batch_id) & (F.col("state") == PLANNED)
        ).select("run_id").distinct()

    def _plan_batch(self, load_id: str, files: DataFrame, upto_run: int | None) -> str | None:
        # A run whose files all failed writes no facts, but its files are reported.
        pending = files.select("run_id").distinct()
        if self.wh.load_log.exists():
            pending = pending.join(self._log(load_id).select("run_id").distinct(), "run_id", "left_anti")
        if upto_run is not None:
            pending = pending.filter(F.col("run_id") <= upto_run)
        if pending.isEmpty():
            return None
        batch_id = self._new_batch(load_id)
        self._note(pending, load_id, batch_id, PLANNED)
        return batch_id

    def _new_batch(self, load_id: str) -> str:
        return f"{self.subject.kind}-{load_id}-{uuid.uuid4().hex[:8]}"

    def _note(self, runs: DataFrame, load_id: str, batch_id: str, state: str, version: str | None = None,
              retired: Sequence[str] = ()) -> None:
        """Add the runs to the log, and batches that this replaces; all in one
        file, so that readers see either all of it or nothing. The clock orders
        the commits of one load."""
        number = time.time_ns()

        def rows(of: DataFrame, batch: Column, state: str) -> DataFrame:
            return of.select(
                F.lit(load_id).alias("load_id"), batch.alias("batch_id"), F.lit(self.subject.kind).alias("kind"),
                F.col("run_id").cast("long"), F.lit(state).alias("state"), F.current_timestamp().alias("logged_at"),
                F.lit(version).cast("string").alias("version"), F.lit(number).cast("long").alias("number"),
            )

        noted = rows(runs, F.lit(batch_id), state)
        if retired:
            old = self.spark.createDataFrame([(b, None) for b in retired], "batch string, run_id long")
            noted = noted.unionByName(rows(old, F.col("batch"), RETIRED))
        self.wh.load_log.append(noted.coalesce(1))

    # -- loading ------------------------------------------------------------

    def load(self, load_id: str | None = None, upto_run: int | None = None,
             stop_after_dimensions: bool = False) -> str:
        """Load pending runs (up to ``upto_run``) under ``load_id``.

        A new ``load_id`` is made when none is given. Passing the id of a
        stopped load resumes it: its unfinished batch is redone first. With
        ``stop_after_dimensions`` the load raises ``LoadStopped`` after the
        dimension writes of its batch, leaving the batch unfinished.
        """
        load_id = load_id or uuid.uuid4().hex[:12]
        files = source_status(self._entries(load_id), self.rows, self.subject.kind).persist()
        try:
            for batch_id in self._unfinished_batches(load_id):
                self._run_batch(load_id, batch_id, files, stop_after_dimensions)
            batch_id = self._plan_batch(load_id, files, upto_run)
            if batch_id is not None:
                self._run_batch(load_id, batch_id, files, stop_after_dimensions)
        finally:
            files.unpersist()
        return load_id

    def reload(self, load_id: str, runs: DataFrame | None = None, stop_after_dimensions: bool = False) -> None:
        """Load ``runs`` of ``load_id`` again from what the inputs hold now. Facts,
        dates and reports of these runs are replaced, those of others stay.

        Stored members keep their IDs. With no ``runs`` given, all runs are
        reloaded and the members that this load added are numbered anew, in
        order of first appearance, as one batch over the whole input would.
        """
        batch_id = self._new_batch(load_id)
        files = source_status(self._entries(load_id), self.rows, self.subject.kind).persist()
        try:
            chosen = self.manifest.select("run_id").distinct()  # also runs whose files were all withdrawn
            if runs is not None:
                chosen = chosen.join(runs.select("run_id"), "run_id", "left_semi")
            retired = []
            if runs is None:
                earlier = self._log(load_id).select("batch_id").distinct().collect()
                retired = [r.batch_id for r in earlier]
                self._note(chosen.limit(1), load_id, batch_id, RENUMBERED)
            self._run_batch(load_id, batch_id, files, stop_after_dimensions, chosen, retired)
        finally:
            files.unpersist()

    def withdraw(self, load_id: str, sources: DataFrame) -> None:
        """Take the files whose ``src_id`` is in ``sources`` back out of a load.

        Their runs are loaded again from the files that remain, so a row once
        dropped as the copy of a withdrawn one comes back. Members keep their
        IDs, also those that no fact uses any more, and other runs are not
        touched. The load leaves these files out from then on. Readers see the
        old facts until the new ones are complete; after a stop, the same call
        again finishes the work.
        """
        files = self.manifest.join(sources.select("src_id").distinct(), "src_id", "left_semi").select("src_id", "run_id").checkpoint()
        self.wh.withdrawn.append(files.withColumn("load_id", F.lit(load_id)))
        loaded = self._log(load_id).filter(F.col("state") == COMMITTED)
        runs = files.join(loaded, "run_id", "left_semi").select("run_id").distinct()
        if not runs.isEmpty():
            self.reload(load_id, runs)

    def _run_batch(self, load_id: str, batch_id: str, files: DataFrame, stop_after_dimensions: bool,
                   runs: DataFrame | None = None, retired: Sequence[str] = ()) -> None:
        s = self.subject
        version = uuid.uuid4().hex
        finished = None
        if runs is None:
            runs = self._batch_runs(load_id, batch_id)
            finished = self._log(load_id).filter((F.col("batch_id") == batch_id) & (F.col("state") == COMMITTED)).select("run_id")
        batch_files = files.join(runs, "run_id", "left_semi")
        readable = with_layout(batch_files.filter(F.col("status") == OK), s.kind).drop(
            "header", "status", "sheets", "content_type", "n_bytes", "http_status", "uri"
        )
        try:
            classified, kept = self._parse(load_id, readable)
            inserted = self._write_dimension(kept, batch_id, retired)
            if finished is not None and not finished.isEmpty():  # only the others are left to do
                runs, batch_files, classified, kept = (df.join(finished, "run_id", "left_anti") for df in (runs, batch_files, classified, kept))
            self._write_dates(kept, version)
            if stop_after_dimensions:
                raise LoadStopped(batch_id)
            self._write_facts(kept, version, self.wh.dimension(s.kind).read(batch_id, retired))
            self._write_reports(load_id, version, batch_files, classified.select(*s.flag_cols), kept, inserted)
            self._note(runs, load_id, batch_id, COMMITTED, version, retired)
        finally:
            if not self.keep_parsed:
                self.drop_parsed()

    def _parse(self, load_id: str, readable: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All data rows with the rule that rejects them, and the kept rows. Every row
        is parsed once: the later steps read the columns they need from these tables."""
        if self._parsed is None:
            s = self.subject
            first, second = paths = [new_work_dir(self.spark, name) for name in ("classified", "kept")]
            self._scratch += paths
            classified = written(s.classify(self._entries(load_id), self.rows, readable), first)
            self._parsed = classified, written(s.clean(classified).select(*s.kept_cols), second)
        return self._parsed

    def drop_parsed(self) -> None:
        """Delete the parsed rows."""
        self._parsed = None
        while self._scratch:
            drop_work_dir(self.spark, self._scratch.pop())

    def _write_dimension(self, kept: DataFrame, batch_id: str, retired: Sequence[str]) -> DataFrame:
        """Add members not stored yet; returns the batch's members with their
        IDs (materialised). Those it stored before a stop stay as they are.
        Members of ``retired`` batches count as not stored."""
        s = self.subject
        table = self.wh.dimension(s.kind)
        current = table.read(batch_id, retired)
        members = s.members(kept)
        new = anti_join(members, current, [(c, c) for c in s.member_cols])
        start = current.agg(F.max(s.id_col)).first()[0] or 0
        numbered = number_by_position(new, ["first_run_id", "first_src_id", "first_row_no"], s.id_col,
                                      start_after=int(start))
        # Materialise the new members once: the write and the audit both use
        # them, and they must not be re-derived from the table being written.
        own = current.filter(F.col("batch") == batch_id).select(s.id_col, *[F.col(c).alias(f"_own_{c}") for c in s.member_cols])
        same = F.lit(True)
        for c in s.member_cols:
            same = same & F.col(f"_own_{c}").eqNullSafe(F.col(c))
        places = [c for c in members.columns if c not in s.member_cols]
        stored = own.join(members, same, "left").select(s.id_col, *[F.col(f"_own_{c}").alias(c) for c in s.member_cols], *places)
        numbered = stored.unionByName(numbered.select(stored.columns)).checkpoint()
        table.replace_partitions(numbered.withColumn("batch", F.lit(batch_id)))
        return numbered

    def _write_dates(self, kept: DataFrame, version: str) -> None:
        dates = E.dim_time(kept.select("run_id", self.subject.date().alias("Date_ID")), per=("run_id",))
        self.wh.run_dates.append(dates.withColumn("version", F.lit(version)))

    def _write_facts(self, kept: DataFrame, version: str, merged: DataFrame) -> None:
        s = self.subject
        rows = s.fact_rows(kept)
        keyed = lookup_key(rows, merged, [(c, c) for c in s.member_cols], s.id_col)
        # Rows of a run, or of a stock date, are written together, in files of a
        # size that Spark chooses; one that holds most rows is split.
        facts = keyed.select(*s.fact_cols, *s.member_cols, F.lit(version).alias("version"), "run_id").hint(
            "rebalance", F.col("Date_ID" if "Date_ID" in self.wh.facts(s.kind).partition_cols else "run_id")
        )
        self.wh.facts(s.kind).append(facts)

    def _write_reports(self, load_id: str, version: str, files: DataFrame, classified: DataFrame,
                       kept: DataFrame, inserted: DataFrame) -> None:
        s = self.subject
        written_as = F.lit(version).alias("version")
        per_run = classified.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("extracted"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        )
        kept_n = kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("kept"))
        staged = s.fact_rows(kept).select("run_id", *s.member_cols).distinct().groupBy("run_id").agg(
            F.count(F.lit(1)).alias("staged")
        )
        new_n = inserted.groupBy(F.col("first_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("inserted"))
        readable_runs = files.filter(F.col("status") == OK).select("run_id").distinct()
        audit = (
            readable_runs.join(per_run, "run_id", "left").join(kept_n, "run_id", "left").join(staged, "run_id", "left").join(new_n, "run_id", "left")
            .fillna(0, ["extracted", "valid", "kept", "staged", "inserted"])
            .select(
                F.col("run_id").cast("long"), F.lit(s.kind).alias("kind"), F.col("extracted").cast("long"),
                F.col("valid").cast("long"),
                (F.col("valid") - F.col("kept")).cast("long").alias("duplicates"), F.col("kept").cast("long"),
                F.col("staged").cast("long"), F.col("inserted").cast("long"), F.lit(load_id).alias("load_id"), written_as,
            )
        )
        self.wh.audit.append(audit)

        counts = classified.groupBy("src_id").agg(F.count(F.lit(1)).alias("data_rows"))
        status = files.join(counts, "src_id", "left").select(
            "src_id", "kind", "run_id", "Branch_ID", "status",
            F.when(F.col("status") == OK, F.coalesce(F.col("data_rows"), F.lit(0))).otherwise(0)
            .cast("long").alias("data_rows"),
            written_as,
        )
        self.wh.source_status.append(status)

        rejected_files = files.filter(F.col("status") == MISSING_COLUMNS).select("src_id", "run_id")
        whole = (
            self.rows.filter((F.col("sheet_no") == 0) & (F.col("row_no") >= 1))
            .select("src_id", "row_no")
            .join(rejected_files, "src_id")
        )
        rejects = s.rejects(classified, kept, whole).select(
            "run_id", "src_id", "row_no", "reason", F.lit(s.kind).alias("kind"), written_as
        )
        self.wh.rejects.append(rejects)


def read_facts(wh: Warehouse, kind: str) -> DataFrame:
    """The fact table as users see it (without load bookkeeping columns)."""
    s = SUBJECTS[kind]
    return wh.facts(kind).read().select(*s.fact_cols)


def read_dimension(wh: Warehouse, kind: str) -> DataFrame:
    s = SUBJECTS[kind]
    return wh.dimension(kind).read().select(s.id_col, *s.member_cols)


def read_dim_time(wh: Warehouse) -> DataFrame:
    """Stored dates, as they are, and those of all committed runs."""
    return wh.stored_dates.read().unionByName(wh.new_dates())

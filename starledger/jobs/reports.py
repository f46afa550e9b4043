"""Report jobs over a folder of input tables; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.jobs import expense as JE
from starledger.jobs import inventory as JI
from starledger.plans import expenses as E
from starledger.plans import inventory as I
from starledger.plans import reports as R
from starledger.session import new_work_dir
from starledger.sinks.refresh import RefreshedExpenses
from starledger.sinks.tables import written
from starledger.sources import tables as T
from starledger.sources.headers import misread_headers, read_misspelt
from starledger.sources.status import all_status


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest entry with its load status."""
    rows = (T.sheet_rows(spark, folder, kind) for kind in ("expense", "inventory"))
    return all_status(T.manifest(spark, folder), *rows).select("src_id", "run_id", "Branch_ID", "kind", "fetched_at", "status")


def stock_movement(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in each branch's stock from one snapshot to the next."""
    return R.stock_movement(JI.kept(spark, folder))


def stock_value(spark: SparkSession, folder: str) -> DataFrame:
    """Value of each branch's stock at every snapshot."""
    return R.stock_value(JI.kept(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's prices and when they were listed."""
    return R.price_history(JI.kept(spark, folder))


def branch_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How stale each branch's data is."""
    return R.branch_freshness(_files(spark, folder))


def load_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every load run, written to a table and read back."""
    counts = [
        kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("facts")).withColumn("kind", F.lit(kind))
        for kind, kept in (("expense", JE.kept(spark, folder)), ("inventory", JI.kept(spark, folder)))
    ]
    report = R.load_run_report(_files(spark, folder), counts[0].unionByName(counts[1]))
    return written(report, new_work_dir(spark, "run-report"))


def repair_member_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored dimensions with an ID of its own for every member, written
    as tables and read back."""
    out = []
    for kind, members, id_col, name, price in (
        ("expense_type", T.stored_expense_types(spark, folder), "Expense_Type_ID", "Expense_Name", F.lit(None).cast("double")),
        ("product", T.stored_products(spark, folder), "Product_ID", "Product_Name", F.col("Unit_Price")),
    ):
        repaired = written(R.repair_ids(members, id_col), new_work_dir(spark, f"repaired-{kind}"))
        out.append(repaired.select(
            F.lit(kind).alias("dimension"), F.col(name).alias("Member_Name"), price.alias("Unit_Price"),
            F.col(id_col).alias("old_id"), "shared", "new_id",
        ))
    return out[0].unionByName(out[1])


def expense_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Expense facts that follow files updated in place: the first fetch of every
    file is loaded, then the newest one replaces it in the same tables."""
    manifest, rows = T.manifest(spark, folder), T.sheet_rows(spark, folder, "expense")
    facts = RefreshedExpenses(spark, new_work_dir(spark, "refresh"))
    order = Window.partitionBy("uri", "Branch_ID").orderBy("fetched_at", "src_id")
    facts.refresh(manifest.where("kind = 'expense'").withColumn("_fetch", F.row_number().over(order)).where("_fetch = 1").drop("_fetch"), rows)
    facts.refresh(manifest, rows)
    return facts.read()


def double_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses that may have been entered twice, in the newest fetch of every file."""
    return R.double_payments(expense_refresh(spark, folder))


def unite_product_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Stock facts after products whose names differ only in case or spacing
    were united; the dimension and the facts are written as tables."""
    kept = JI.stored(spark, folder)
    united = written(I.unite_spellings(I.batch_dim_product(kept)), new_work_dir(spark, "united-products"))
    return written(I.united_snapshots(kept, united), new_work_dir(spark, "united-stock"))


def recover_misnamed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of files that a misspelt header kept out. They are cleaned together
    with all other files, so copies of rows loaded before stay out. Which header
    was read as which column is written to a table beside."""
    manifest = T.manifest(spark, folder)
    none = F.lit(None)
    out = []
    for kind in ("expense", "inventory"):
        rows = T.sheet_rows(spark, folder, kind)
        misread = written(misread_headers(rows, kind), new_work_dir(spark, f"misread-headers-{kind}"))
        fixed = read_misspelt(rows, misread)
        if kind == "expense":
            facts = E.fact_rows(E.clean_expenses_narrow(E.classify_expenses(E.raw_expenses(manifest, fixed))))
            values = [F.col("Expense_Name").alias("Member_Name"), none.cast("double").alias("Unit_Price"), "Amount_Spent", none.cast("long").alias("Stock_Level")]
        else:
            facts = I.snapshot_rows(I.clean_inventory(I.classify_inventory(I.raw_inventory(manifest, fixed))))
            values = [F.col("Product_Name").alias("Member_Name"), "Unit_Price", none.cast("double").alias("Amount_Spent"), "Stock_Level"]
        recovered = facts.join(misread, "src_id", "left_semi")
        out.append(recovered.select("src_id", "row_no", "run_id", F.lit(kind).alias("kind"), "Branch_ID", "Date_ID", *values))
    return out[0].unionByName(out[1])

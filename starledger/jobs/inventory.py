"""Inventory jobs over a folder of input tables; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.numbers import truncate_to_int
from starledger.operators import rows as R
from starledger.operators.keys import anti_join, lookup_key
from starledger.plans import inventory as I
from starledger.session import new_work_dir
from starledger.sinks.tables import written
from starledger.sources import tables as T
from starledger.sources.sheets import rejected_file_rows


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return I.raw_inventory(T.manifest(spark, folder), T.sheet_rows(spark, folder, I.KIND))


def classified(spark: SparkSession, folder: str) -> DataFrame:
    return I.classify_inventory(raw(spark, folder))


def kept(spark: SparkSession, folder: str) -> DataFrame:
    return I.clean_inventory(classified(spark, folder))


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """The kept rows, written once for jobs that read them several times."""
    return written(kept(spark, folder), new_work_dir(spark, "kept-stock"))


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, normalised, first-row de-duplicated stock rows of every run."""
    return kept(spark, folder)


def inventory_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every stock data row that does not reach the facts, with
    the first rule that removed it, written to a table and read back."""
    full = classified(spark, folder)
    whole = rejected_file_rows(T.manifest(spark, folder), T.sheet_rows(spark, folder, I.KIND), I.KIND)
    found = I.inventory_rejects(full.select(*I.FLAGS), I.clean_inventory(full).select("src_id", "row_no"), whole)
    return written(found, new_work_dir(spark, "inventory-rejects"))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First stock row per run, branch, name and cost, with its own quantity."""
    return kept(spark, folder).select(
        "run_id", "src_id", "row_no", "Branch_ID", "Description", "Cost", "QtyOutStock"
    )


def distinct_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (name, cost) pairs per run across branches, with first position."""
    return I.distinct_products(kept(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run product dimension numbered 1..n in first-seen order."""
    return I.dim_product(stored(spark, folder))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct products of the whole input numbered 1..n in first-seen order."""
    return I.batch_dim_product(stored(spark, folder))


def fact_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run keyed stock facts against the run's own product numbering."""
    k = stored(spark, folder)
    return I.fact_inventory(k, I.dim_product(k))


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Kept stock rows projected onto the snapshot columns; equal rows stay."""
    return R.select_columns(
        I.snapshot_rows(kept(spark, folder)),
        ["Date_ID", "Branch_ID", "Product_Name", "Unit_Price", "Stock_Level"],
    )


def _required_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.drop_missing_required(raw(spark, folder), [f"{n}_raw" for n in I.RAW])


def filter_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose truncated quantity (junk as zero) is at least zero."""
    r = _required_rows(spark, folder).select("src_id", "row_no", F.col("QtyOutStock_raw").alias("QtyOutStock"))
    return R.filter_non_negative(r, "QtyOutStock")


def stamp_snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock data row with its run's snapshot date."""
    return raw(spark, folder).select("src_id", "row_no", "InventoryDate")


def lookup_key_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Stored product key of every kept stock row by exact name and price."""
    k = kept(spark, folder).select("src_id", "row_no", "Description", "Cost")
    return lookup_key(k, T.stored_products(spark, folder), [("Description", "Product_Name"), ("Cost", "Unit_Price")], "Product_ID")


def anti_join_composite(spark: SparkSession, folder: str) -> DataFrame:
    """(name, price) pairs of kept rows not yet in the stored product dimension."""
    pairs = kept(spark, folder).select(
        F.col("Description").alias("Product_Name"), F.col("Cost").alias("Unit_Price")
    ).distinct()
    return anti_join(
        pairs, T.stored_products(spark, folder),
        [("Product_Name", "Product_Name"), ("Unit_Price", "Unit_Price")],
    )


def truncate_to_int_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct quantity text with its truncated whole number."""
    v = raw(spark, folder).select(F.col("QtyOutStock_raw").alias("value")).dropna().distinct()
    return v.select("value", truncate_to_int("value").alias("quantity"))

"""Inventory plan: validate, normalise and de-duplicate branch stock lists, then
model them as a product dimension (name and price; a new price is a new
product) and stock snapshot facts.

Only Description, Cost and QtyOutStock are read; a file whose header lacks one
of them is rejected whole. Rules, in the order they apply to each data row:

1. ``blank``: every cell is empty;
2. ``missing_required``: Description, Cost or QtyOutStock is null, checked
   before cleaning (so a missing quantity drops the row while a junk one is
   later read as zero and kept);
3. Description is stripped (case kept), Cost parsed with junk as zero,
   QtyOutStock parsed, junk as zero, truncated toward zero;
4. ``non_positive_cost``: Cost is not above zero;
5. ``negative_quantity``: the truncated quantity is below zero;
6. ``duplicate``: not the first row of its run, branch, Description and Cost
   in ``(src_id, row_no)`` order. Later quantities are dropped, not summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.numbers import fill_zero, parse_number, truncate_to_int
from starledger.functions.text import same_spelling, strip_text
from starledger.operators.dedup import dedup_keep_first, first_seen
from starledger.operators.keys import lookup_key, number_by_position
from starledger.operators.rows import snapshot_dates, stamp_snapshot_date
from starledger.sources.sheets import data_rows, is_blank, named_cell, readable_files

KIND = "inventory"

FILE_REJECTED = "file_rejected"
BLANK = "blank"
MISSING_REQUIRED = "missing_required"
NON_POSITIVE_COST = "non_positive_cost"
NEGATIVE_QUANTITY = "negative_quantity"
DUPLICATE = "duplicate"

RAW = ("Description", "Cost", "QtyOutStock")
CLEAN_COLUMNS = ("run_id", "src_id", "row_no", "Branch_ID", "InventoryDate", "Description", "Cost", "QtyOutStock")
DEDUP_KEY = ("run_id", "Branch_ID", "Description", "Cost")
KEPT_NARROW = CLEAN_COLUMNS
FLAGS = ("run_id", "src_id", "row_no", "reason")


def raw_inventory(manifest: DataFrame, rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Stock data rows of readable files with the raw text of the three read
    columns (``<name>_raw``) and the run's snapshot date."""
    if files is None:
        files = readable_files(manifest, rows, KIND)
    # The snapshot date is a per-run value; it rides on the small per-file
    # table so the data rows need only one join.
    files = stamp_snapshot_date(files, snapshot_dates(manifest))
    d = data_rows(manifest, rows, KIND, files)
    return d.select(
        "run_id", "src_id", "row_no", "Branch_ID", "InventoryDate",
        is_blank(F.col("cells")).alias("_blank"),
        *[named_cell(n).alias(f"{n}_raw") for n in RAW],
    )


def classify_inventory(raw: DataFrame) -> DataFrame:
    """Clean every row and record the first rule that rejects it (``reason``
    null for a valid row). De-duplication is not applied here."""
    missing = F.col("Description_raw").isNull() | F.col("Cost_raw").isNull() | F.col("QtyOutStock_raw").isNull()
    out = raw.withColumns({
        "Description": strip_text("Description_raw"),
        "Cost": fill_zero(parse_number("Cost_raw")),
        "QtyOutStock": truncate_to_int("QtyOutStock_raw"),
    })
    reason = (
        F.when(F.col("_blank"), F.lit(BLANK))
        .when(missing, F.lit(MISSING_REQUIRED))
        .when(~(F.col("Cost") > 0), F.lit(NON_POSITIVE_COST))
        .when(F.col("QtyOutStock") < 0, F.lit(NEGATIVE_QUANTITY))
    )
    # Only what later steps read is kept, so a persisted copy stays small.
    return out.withColumn("reason", reason).select(*CLEAN_COLUMNS, "reason")


def valid_inventory(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def dedup_inventory(valid: DataFrame) -> DataFrame:
    """Keep the first row per run, branch, Description and Cost, with its own
    quantity and snapshot date."""
    kept = dedup_keep_first(valid, DEDUP_KEY, carry=["InventoryDate", "QtyOutStock"])
    return kept.select(*CLEAN_COLUMNS)


def clean_inventory(classified: DataFrame) -> DataFrame:
    return dedup_inventory(valid_inventory(classified))


def inventory_rejects(classified: DataFrame, kept: DataFrame, rejected_file_rows: DataFrame) -> DataFrame:
    """Every stock data row of a fetched workbook that does not reach the
    facts, with the first rule that removed it."""
    failed = classified.filter(F.col("reason").isNotNull()).select("run_id", "src_id", "row_no", "reason")
    dupes = (
        valid_inventory(classified)
        .select("run_id", "src_id", "row_no")
        .join(kept.select("src_id", "row_no"), ["src_id", "row_no"], "left_anti")
        .withColumn("reason", F.lit(DUPLICATE))
    )
    whole_files = rejected_file_rows.select("run_id", "src_id", "row_no").withColumn("reason", F.lit(FILE_REJECTED))
    return failed.unionByName(dupes).unionByName(whole_files)


def distinct_products(kept: DataFrame, per_run: bool = True) -> DataFrame:
    """Distinct (Description, Cost) pairs, per run or over all runs, with the
    position of their first kept row (branch does not matter)."""
    cols = ["run_id", "Description", "Cost"] if per_run else ["Description", "Cost"]
    order = ("src_id", "row_no") if per_run else ("run_id", "src_id", "row_no")
    return first_seen(kept, cols, order=order)


def dim_product(kept: DataFrame) -> DataFrame:
    """Per run, one keyed row per (name, price), numbered from 1."""
    members = distinct_products(kept)
    numbered = number_by_position(members, ["first_src_id", "first_row_no"], "Product_ID", group_cols=["run_id"])
    return numbered.select(
        "run_id", "Product_ID", F.col("Description").alias("Product_Name"), F.col("Cost").alias("Unit_Price")
    )


def batch_dim_product(kept: DataFrame) -> DataFrame:
    """The whole input as one batch: products numbered 1..n by first
    appearance over all runs, at any data size."""
    members = distinct_products(kept, per_run=False)
    numbered = number_by_position(members, ["first_run_id", "first_src_id", "first_row_no"], "Product_ID")
    return numbered.select(
        "Product_ID", F.col("Description").alias("Product_Name"), F.col("Cost").alias("Unit_Price")
    )


def snapshot_rows(kept: DataFrame) -> DataFrame:
    """Kept rows under warehouse names, in warehouse order (no key yet)."""
    return kept.select(
        "run_id", "src_id", "row_no",
        F.col("InventoryDate").alias("Date_ID"),
        "Branch_ID",
        F.col("Description").alias("Product_Name"),
        F.col("Cost").alias("Unit_Price"),
        F.col("QtyOutStock").alias("Stock_Level"),
    )


def fact_inventory(kept: DataFrame, dim: DataFrame, per_run: bool = True) -> DataFrame:
    """One stock fact per kept row, keyed by its product's ID in ``dim``."""
    rows = snapshot_rows(kept)
    pairs = [("Product_Name", "Product_Name"), ("Unit_Price", "Unit_Price")]
    if per_run:
        pairs = [("run_id", "run_id"), *pairs]
    keyed = lookup_key(rows, dim, pairs, "Product_ID")
    return keyed.select("run_id", "Date_ID", "Branch_ID", "Product_ID", "Stock_Level")


def unite_spellings(products: DataFrame) -> DataFrame:
    """The products that remain when names which differ only in case or spacing
    count as one: of each price and ``spelling``, the one with the lowest ID, as
    it is."""
    return products.groupBy(same_spelling("Product_Name").alias("spelling"), "Unit_Price").agg(
        F.min("Product_ID").alias("Product_ID"), F.min_by("Product_Name", "Product_ID").alias("Product_Name")
    )


def united_snapshots(kept: DataFrame, united: DataFrame) -> DataFrame:
    """Stock facts of the remaining products. Where a branch lists one in several
    spellings, the first row counts; quantities are not added up."""
    rows = kept.withColumn("spelling", same_spelling("Description"))
    first = dedup_keep_first(rows, ["run_id", "Branch_ID", "spelling", "Cost"], carry=["InventoryDate", "QtyOutStock"])
    keyed = first.join(united, (first["spelling"] == united["spelling"]) & (F.col("Cost") == F.col("Unit_Price")))
    return keyed.select(
        "run_id", "Branch_ID", "Product_ID", F.col("InventoryDate").alias("Date_ID"), "Product_Name", F.col("QtyOutStock").alias("Stock_Level")
    )

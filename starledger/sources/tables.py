"""Readers for the load's input tables.

A load reads six tables from one folder (``<folder>/<name>.parquet``):

* ``source_files`` - the manifest and fetch log, one row per manifest entry;
* ``expense_rows`` / ``inventory_rows`` - decoded sheet rows (cells as text);
* ``stored_expense_types``, ``stored_products``, ``stored_dates`` - the
  dimensions left by earlier loads.

Only the columns a job needs are selected, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "source_files"
EXPENSE_ROWS = "expense_rows"
INVENTORY_ROWS = "inventory_rows"
STORED_EXPENSE_TYPES = "stored_expense_types"
STORED_PRODUCTS = "stored_products"
STORED_DATES = "stored_dates"

ROW_TABLE = {"expense": EXPENSE_ROWS, "inventory": INVENTORY_ROWS}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries, one per ``src_id`` (the manifest never repeats one)."""
    df = read_table(spark, folder, MANIFEST).select(
        F.col("src_id").cast("long"),
        F.col("run_id").cast("long"),
        "uri",
        F.col("Branch_ID").cast("int"),
        "kind",
        F.col("fetched_at").cast("timestamp_ntz"),
        F.col("http_status").cast("int"),
        "content_type",
        F.col("n_bytes").cast("long"),
        "sheets",
    )
    return df


def sheet_rows(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Decoded sheet rows of one kind: ``src_id, sheet_no, row_no, cells``.
    A row position ``(src_id, sheet_no, row_no)`` occurs once."""
    return read_table(spark, folder, ROW_TABLE[kind]).select(
        F.col("src_id").cast("long"),
        F.col("sheet_no").cast("int"),
        F.col("row_no").cast("long"),
        "cells",
    )


def stored_expense_types(spark: SparkSession, folder: str) -> DataFrame:
    """Stored expense-type dimension; repeated copies of a row collapse."""
    df = read_table(spark, folder, STORED_EXPENSE_TYPES).select(
        F.col("Expense_Type_ID").cast("long"), F.col("Expense_Name").cast("string")
    )
    return df.dropDuplicates(["Expense_Name"])


def stored_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stored product dimension; repeated copies of a row collapse."""
    df = read_table(spark, folder, STORED_PRODUCTS).select(
        F.col("Product_ID").cast("long"),
        F.col("Product_Name").cast("string"),
        F.col("Unit_Price").cast("double"),
    )
    return df.dropDuplicates(["Product_Name", "Unit_Price"])


def stored_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored date dimension."""
    df = read_table(spark, folder, STORED_DATES).select(
        F.col("Date_ID").cast("date"),
        F.col("Year").cast("int"),
        F.col("Month").cast("int"),
        F.col("Day").cast("int"),
        F.col("Weekday").cast("string"),
    )
    return df.dropDuplicates(["Date_ID"])

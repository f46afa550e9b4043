"""Row-level DataFrame operators: tagging, required-value checks and filters.

Each is a plain ``DataFrame -> DataFrame`` function taking column names as
parameters, meant to be chained with ``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import parse_timestamp
from starledger.functions.numbers import fill_zero, parse_number, truncate_to_int
from starledger.functions.text import strip_text, title_case


def tag_branch(df: DataFrame, manifest: DataFrame, on: str = "src_id", branch_col: str = "Branch_ID") -> DataFrame:
    """Give every row its source file's branch from the manifest, replacing
    any branch column the row already has (a hand-typed sheet column)."""
    m = manifest.select(on, branch_col)
    return df.drop(branch_col).join(m, on)


def snapshot_dates(manifest: DataFrame, run_col: str = "run_id") -> DataFrame:
    """One snapshot date per run: the calendar date of the earliest fetch of a
    workbook (status 200 with sheets) in the run, read as local time. A run
    that crosses midnight still gets a single date."""
    fetched = manifest.filter((F.col("http_status") == 200) & F.col("sheets").isNotNull())
    return fetched.groupBy(run_col).agg(F.to_date(F.min("fetched_at")).alias("InventoryDate"))


def stamp_snapshot_date(
    df: DataFrame, snapshot: DataFrame | dt.date, run_col: str = "run_id", col: str = "InventoryDate"
) -> DataFrame:
    """Stamp rows with their run's snapshot date: a per-run table from
    ``snapshot_dates`` or a single date for the whole batch."""
    if isinstance(snapshot, dt.date):
        return df.withColumn(col, F.lit(snapshot).cast("date"))
    return df.join(snapshot.select(run_col, F.col("InventoryDate").alias(col)), run_col, "left")


def drop_empty_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which every one of ``cols`` is null."""
    return df.dropna(how="all", subset=list(cols))


def drop_missing_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any required value, checked before any cleaning: a
    whitespace-only or unparseable value counts as present."""
    return df.dropna(how="any", subset=list(cols))


def clean_optional_columns(df: DataFrame, cleaners: Mapping[str, callable]) -> DataFrame:
    """Apply a column cleaner only to the columns the frame has."""
    present = {c: fn(F.col(c)) for c, fn in cleaners.items() if c in df.columns}
    return df.withColumns(present) if present else df


def expense_text_cleaners() -> dict[str, callable]:
    """Particulars are stripped; payer names are stripped and title-cased."""
    return {
        "Particulars": strip_text,
        "TransactedBy": lambda c: title_case(strip_text(c)),
    }


def drop_invalid_dates(df: DataFrame, col: str = "TransactionDate") -> DataFrame:
    """Parse the date column and keep rows whose date parses."""
    return df.withColumn(col, parse_timestamp(col)).filter(F.col(col).isNotNull())


def filter_positive(df: DataFrame, col: str) -> DataFrame:
    """Parse the amount (junk as zero) and keep rows above zero."""
    return df.withColumn(col, fill_zero(parse_number(col))).filter(F.col(col) > 0)


def filter_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Turn quantity text into a truncated whole number (junk as zero) and keep
    rows at or above zero. Truncation comes first, so ``-0.5`` is kept as 0."""
    return df.withColumn(col, truncate_to_int(col)).filter(F.col(col) >= 0)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to warehouse names."""
    return df.withColumnsRenamed(dict(mapping))


def select_columns(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Project and order columns; equal rows are kept."""
    return df.select(*cols)


def guard_runs(files: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Per run: manifest entries, entries read (status ``ok``) and whether the
    run may write anything (at least one file read)."""
    out = files.groupBy(run_col, "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("files_read"),
    )
    return out.withColumn("proceeds", F.col("files_read") > 0)

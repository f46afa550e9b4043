"""Expense jobs over a folder of input tables.

Every job takes ``(spark, folder)``, reads the tables it needs from the folder
and returns a DataFrame. Nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import date_to_timestamp, parse_timestamp, timestamp_to_date
from starledger.functions.numbers import fill_zero, parse_number
from starledger.functions.text import strip_text, title_case
from starledger.operators import rows as R
from starledger.operators.keys import anti_join, lookup_key
from starledger.plans import expenses as E
from starledger.session import new_work_dir
from starledger.sinks.tables import written
from starledger.sources import tables as T


def raw(spark: SparkSession, folder: str) -> DataFrame:
    m = T.manifest(spark, folder)
    rows = T.sheet_rows(spark, folder, E.KIND)
    return E.raw_expenses(m, rows)


def classified(spark: SparkSession, folder: str) -> DataFrame:
    return E.classify_expenses(raw(spark, folder))


def kept(spark: SparkSession, folder: str) -> DataFrame:
    """The kept rows without free text."""
    return E.clean_expenses_narrow(classified(spark, folder))


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """The kept rows, written once for jobs that read them several times."""
    return written(kept(spark, folder), new_work_dir(spark, "kept-expenses"))


def clean_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, normalised, de-duplicated expense rows of every run."""
    return E.clean_expenses(classified(spark, folder))


def expense_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every expense data row that does not reach the facts, with
    the first rule that removed it, written to a table and read back."""
    full = classified(spark, folder)
    found = E.expense_rejects(full.select(*E.FLAGS), E.clean_expenses_narrow(full).select("src_id", "row_no"))
    return written(found, new_work_dir(spark, "expense-rejects"))


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the rows kept by within-run de-duplication."""
    return kept(spark, folder).select("run_id", "src_id", "row_no")


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned types per run with their first-seen position."""
    return E.distinct_types(kept(spark, folder))


def dim_expense_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run expense-type dimension numbered 1..n in first-seen order."""
    return E.dim_expense_type(stored(spark, folder))


def fact_expense(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run keyed expense facts against the run's own type numbering."""
    k = stored(spark, folder)
    return E.fact_expense(k, E.dim_expense_type(k))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Observed transaction dates with calendar parts."""
    return E.dim_time(E.expense_dates(kept(spark, folder)))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Kept expense rows under their warehouse column names."""
    k = kept(spark, folder)
    k = k.withColumn("TransactionDate", timestamp_to_date("TransactionDate"))
    out = R.rename_columns(k, {"Type": "Expense_Name", "Payment": "Amount_Spent", "TransactionDate": "Date_ID"})
    return out.select("run_id", "src_id", "row_no", "Branch_ID", "Expense_Name", "Date_ID", "Amount_Spent")


def _required_rows(spark: SparkSession, folder: str) -> DataFrame:
    r = raw(spark, folder)
    return R.drop_missing_required(r, [f"{n}_raw" for n in E.RAW[:3]])


def drop_invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with every required value whose transaction date parses."""
    r = _required_rows(spark, folder).select("src_id", "row_no", F.col("TransactionDate_raw").alias("TransactionDate"))
    return R.drop_invalid_dates(r, "TransactionDate")


def timestamp_to_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date of every parsed transaction timestamp."""
    return drop_invalid_dates(spark, folder).select(
        "src_id", "row_no", timestamp_to_date("TransactionDate").alias("Date_ID")
    )


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of every observed transaction date."""
    return dim_time_of_parsed(spark, folder).select("Date_ID", "Year", "Month", "Day")


def weekday_name(spark: SparkSession, folder: str) -> DataFrame:
    """Full English weekday of every observed transaction date."""
    return dim_time_of_parsed(spark, folder).select("Date_ID", "Weekday")


def dim_time_of_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return E.dim_time(timestamp_to_date_job(spark, folder))


def date_to_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension dates widened to midnight timestamps for a staging table."""
    return dim_time(spark, folder).select("Date_ID", date_to_timestamp("Date_ID").alias("Date_TS"))


def fill_zero_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments parsed, with missing or junk payments as zero."""
    r = _required_rows(spark, folder)
    return r.select("src_id", "row_no", fill_zero(parse_number("Payment_raw")).alias("Payment"))


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose payment (junk as zero) is above zero."""
    r = _required_rows(spark, folder).select("src_id", "row_no", F.col("Payment_raw").alias("Payment"))
    return R.filter_positive(r, "Payment")


def clean_optional_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Particulars stripped and payer names stripped and title-cased, where a
    file has those columns."""
    r = raw(spark, folder).select(
        "src_id", "row_no",
        F.col("Particulars_raw").alias("Particulars"), F.col("TransactedBy_raw").alias("TransactedBy"),
    )
    return R.clean_optional_columns(r, R.expense_text_cleaners())


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Expense data rows with at least one non-empty cell."""
    return raw(spark, folder).filter(~F.col("_blank")).select("src_id", "row_no")


def parse_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct transaction-date text with its parsed timestamp."""
    v = raw(spark, folder).select(F.col("TransactionDate_raw").alias("value")).dropna().distinct()
    return v.select("value", parse_timestamp("value").alias("parsed"))


def title_case_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct stripped type and payer name with its title-cased form."""
    r = raw(spark, folder)
    vals = r.select(strip_text("Type_raw").alias("value")).unionByName(
        r.select(strip_text("TransactedBy_raw").alias("value"))
    )
    vals = vals.dropna().distinct()
    return vals.select("value", title_case("value").alias("titled"))


def lookup_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored expense-type key of every kept row (null for an unknown name)."""
    k = kept(spark, folder).select("src_id", "row_no", "Type")
    return lookup_key(k, T.stored_expense_types(spark, folder), [("Type", "Expense_Name")], "Expense_Type_ID")


def anti_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned types and transaction dates not yet in the stored dimensions."""
    k = stored(spark, folder)
    types = anti_join(k.select(F.col("Type").alias("member")).distinct(),
                      T.stored_expense_types(spark, folder), [("member", "Expense_Name")])
    dates = anti_join(E.expense_dates(k).distinct(), T.stored_dates(spark, folder), [("Date_ID", "Date_ID")])
    return types.select(F.lit("type").alias("what"), "member").unionByName(
        dates.select(F.lit("date").alias("what"), F.date_format("Date_ID", "yyyy-MM-dd").alias("member"))
    )

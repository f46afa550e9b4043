"""Expense plan: validate, normalise and de-duplicate branch expense rows, then
model them as an expense-type dimension, a date dimension and transaction facts.

Rules, in the order they apply to each data row:

1. ``blank``: every cell is empty;
2. ``missing_required``: the Type, TransactionDate or Payment cell is null,
   checked before any cleaning (a whitespace-only type survives as ``''``);
3. Type is stripped and title-cased, Particulars stripped, TransactedBy
   stripped and title-cased;
4. ``bad_date``: the transaction date does not parse;
5. ``non_positive_payment``: the payment, junk as zero, is not above zero;
6. ``duplicate``: within a run, the row equals an earlier one in every column
   (branch, cleaned values, full timestamp and the raw text of every other
   column; null equals null). The first row in ``(src_id, row_no)`` order stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import date_parts, parse_timestamp, timestamp_to_date, weekday_name
from starledger.functions.numbers import fill_zero, parse_number
from starledger.functions.text import strip_text, title_case
from starledger.operators.dedup import dedup_rows, first_seen
from starledger.operators.keys import lookup_key, number_by_position
from starledger.sources.sheets import data_rows, extra_values, is_blank, named_cell

KIND = "expense"

BLANK = "blank"
MISSING_REQUIRED = "missing_required"
BAD_DATE = "bad_date"
NON_POSITIVE_PAYMENT = "non_positive_payment"
DUPLICATE = "duplicate"

RAW = ("Type", "TransactionDate", "Payment", "Particulars", "TransactedBy")
CLEAN_COLUMNS = (
    "run_id", "src_id", "row_no", "Branch_ID", "Type", "TransactionDate", "Payment", "Particulars", "TransactedBy",
)
DEDUP_KEY = ("run_id", "Branch_ID", "Type", "TransactionDate", "Payment", "Particulars", "TransactedBy", "_extras")
NARROW_KEY, LONG_KEY = DEDUP_KEY[:5], DEDUP_KEY[5:]
# What keys, dimensions and facts need of a kept row (no free text).
KEPT_NARROW = ("run_id", "src_id", "row_no", "Branch_ID", "Type", "TransactionDate", "Payment")
# What rejects and audit counts need of a classified row.
FLAGS = ("run_id", "src_id", "row_no", "reason")


def raw_expenses(manifest: DataFrame, rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Expense data rows of readable files with the raw text of the named
    columns (``<name>_raw``, null when the file lacks the column) and the other
    columns as sorted ``(name, value)`` pairs."""
    d = data_rows(manifest, rows, KIND, files)
    return d.select(
        "run_id", "src_id", "row_no", "Branch_ID", "fetched_at",
        is_blank(F.col("cells")).alias("_blank"),
        *[named_cell(n).alias(f"{n}_raw") for n in RAW],
        extra_values().alias("_extras"),
    )


def classify_expenses(raw: DataFrame) -> DataFrame:
    """Clean every row and record the first rule that rejects it (``reason``
    null for a valid row). De-duplication is not applied here."""
    missing = F.col("Type_raw").isNull() | F.col("TransactionDate_raw").isNull() | F.col("Payment_raw").isNull()
    # Stripped in a step of its own, as title_case reads its text more than once.
    stripped = raw.withColumns({n: strip_text(f"{n}_raw") for n in ("Type", "Particulars", "TransactedBy")})
    out = stripped.withColumns({
        "Type": title_case("Type"),
        "TransactedBy": title_case("TransactedBy"),
        "TransactionDate": parse_timestamp("TransactionDate_raw"),
        "Payment": fill_zero(parse_number("Payment_raw")),
    })
    reason = (
        F.when(F.col("_blank"), F.lit(BLANK))
        .when(missing, F.lit(MISSING_REQUIRED))
        .when(F.col("TransactionDate").isNull(), F.lit(BAD_DATE))
        .when(~(F.col("Payment") > 0), F.lit(NON_POSITIVE_PAYMENT))
    )
    # Only what later steps read is kept, so a persisted copy stays small.
    return out.withColumn("reason", reason).select(*CLEAN_COLUMNS, "_extras", "reason")


def valid_expenses(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def dedup_expenses(valid: DataFrame) -> DataFrame:
    """Keep the first of every group of equal valid rows within a run."""
    kept = dedup_rows(valid, DEDUP_KEY)
    return kept.select(*CLEAN_COLUMNS)


def clean_expenses(classified: DataFrame) -> DataFrame:
    """Kept expense rows: valid and first of their duplicates, one per row."""
    return dedup_expenses(valid_expenses(classified))


def clean_expenses_narrow(classified: DataFrame) -> DataFrame:
    """The rows of :func:`clean_expenses` without their free text, which is
    compared by its digest and never shuffled."""
    return dedup_rows(valid_expenses(classified), NARROW_KEY, long_cols=LONG_KEY).select(*KEPT_NARROW)


def expense_rejects(classified: DataFrame, kept: DataFrame) -> DataFrame:
    """Every data row that does not reach the facts, with the first rule that
    removed it. Rejected plus kept rows are all data rows."""
    failed = classified.filter(F.col("reason").isNotNull()).select("run_id", "src_id", "row_no", "reason")
    dupes = (
        valid_expenses(classified)
        .select("run_id", "src_id", "row_no")
        .join(kept.select("src_id", "row_no"), ["src_id", "row_no"], "left_anti")
        .withColumn("reason", F.lit(DUPLICATE))
        .select("run_id", "src_id", "row_no", "reason")
    )
    return failed.unionByName(dupes)


def distinct_types(kept: DataFrame, per_run: bool = True) -> DataFrame:
    """Distinct cleaned types (per run, or over all runs) with the position of
    their first kept row."""
    cols = ["run_id", "Type"] if per_run else ["Type"]
    order = ("src_id", "row_no") if per_run else ("run_id", "src_id", "row_no")
    return first_seen(kept, cols, order=order)


def dim_expense_type(kept: DataFrame) -> DataFrame:
    """Per run, one keyed row per type, numbered from 1 in first-seen order."""
    members = distinct_types(kept)
    numbered = number_by_position(members, ["first_src_id", "first_row_no"], "Expense_Type_ID", group_cols=["run_id"])
    return numbered.select("run_id", "Expense_Type_ID", F.col("Type").alias("Expense_Name"))


def batch_dim_expense_type(kept: DataFrame) -> DataFrame:
    """The whole input taken as one batch: one keyed row per type, numbered
    1..n by first appearance over all runs."""
    members = distinct_types(kept, per_run=False)
    numbered = number_by_position(members, ["first_run_id", "first_src_id", "first_row_no"], "Expense_Type_ID")
    return numbered.select("Expense_Type_ID", F.col("Type").alias("Expense_Name"))


def fact_rows(kept: DataFrame) -> DataFrame:
    """Kept rows under warehouse names (no key yet)."""
    return kept.select(
        "run_id", "src_id", "row_no", "Branch_ID",
        F.col("Type").alias("Expense_Name"),
        timestamp_to_date("TransactionDate").alias("Date_ID"),
        F.col("Payment").alias("Amount_Spent"),
    )


def fact_expense(kept: DataFrame, dim: DataFrame, per_run: bool = True) -> DataFrame:
    """One fact row per kept row, keyed by the type's ID in ``dim`` (per run
    when ``dim`` has a ``run_id`` column and ``per_run`` is set)."""
    rows = fact_rows(kept)
    pairs = [("Expense_Name", "Expense_Name")]
    if per_run:
        pairs = [("run_id", "run_id"), *pairs]
    keyed = lookup_key(rows, dim, pairs, "Expense_Type_ID")
    cols = ["Date_ID", "Branch_ID", "Expense_Type_ID", "Amount_Spent"]
    return keyed.select("run_id", *cols)


def dim_time(dates: DataFrame, date_col: str = "Date_ID", per: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct date (and values of the columns ``per``) with its
    calendar parts; gaps are not filled. Parts are derived after the distinct,
    once per date."""
    distinct = dates.select(*per, F.col(date_col).alias("Date_ID")).distinct()
    parts = date_parts("Date_ID")
    return distinct.select(
        *per, "Date_ID", parts["Year"].alias("Year"), parts["Month"].alias("Month"), parts["Day"].alias("Day"),
        weekday_name("Date_ID").alias("Weekday"),
    )


def expense_dates(kept: DataFrame) -> DataFrame:
    return kept.select(timestamp_to_date("TransactionDate").alias("Date_ID"))

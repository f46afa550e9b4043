"""Turning decoded sheet rows into named, file-tagged data rows.

A workbook's first sheet has its header in row 0; cell ``i`` of a later row
belongs to header cell ``i``. Headers differ from file to file, so names are
resolved per file: the small per-file table (manifest entry + header) carries
the position of every column the load uses, and each data row looks its cells
up by position. No header set is ever collected on the driver.

Row order is explicit: ``src_id`` (manifest position) then ``row_no`` (sheet
position). Both ride along with every row and decide which duplicate survives
and how surrogate keys are numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.text import null_missing_cells
from starledger.session import broadcast_if_small, spread_scan

EXPENSE_REQUIRED = ("TransactionDate", "Type", "Payment")
EXPENSE_OPTIONAL = ("Particulars", "TransactedBy")
INVENTORY_REQUIRED = ("Description", "Cost", "QtyOutStock")
BRANCH_HEADER = "Branch_ID"

REQUIRED = {"expense": EXPENSE_REQUIRED, "inventory": INVENTORY_REQUIRED}
NAMED = {"expense": EXPENSE_REQUIRED + EXPENSE_OPTIONAL, "inventory": INVENTORY_REQUIRED}

# Largest number of files whose per-file table (manifest entry, header and
# column layout, a few hundred bytes each) is broadcast to every executor.
FILE_TABLE_BROADCAST_ROWS = 200_000

# Per-file statuses, in the order they are decided.
NOT_FOUND = "not_found"
FETCH_FAILED = "fetch_failed"
NOT_WORKBOOK = "not_workbook"
MISSING_COLUMNS = "missing_columns"
OK = "ok"


def pos_col(name: str) -> str:
    return f"_pos_{name}"


def header_rows(rows: DataFrame) -> DataFrame:
    """Header row (row 0 of the first sheet) of every decoded workbook."""
    return (
        rows.filter((F.col("sheet_no") == 0) & (F.col("row_no") == 0))
        .select("src_id", F.col("cells").alias("header"))
    )


def has_all(header: Column, names: tuple[str, ...]) -> Column:
    """True when every name is a header text, exactly (case and spaces count)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.coalesce(F.array_contains(header, F.lit(n)), F.lit(False))
    return cond


def source_status(manifest: DataFrame, rows: DataFrame, kind: str) -> DataFrame:
    """One row per manifest entry of ``kind`` with its load status and header.

    Status, the first that applies: ``not_found`` (HTTP 404), ``fetch_failed``
    (any other status but 200), ``not_workbook`` (200 but no sheets),
    ``missing_columns`` (inventory only: a required header is absent), ``ok``.
    An expense file lacking a required header is still ``ok``; its rows drop
    later because the required values are missing.
    """
    entries = manifest.filter(F.col("kind") == kind)
    files = entries.join(header_rows(rows), "src_id", "left")
    required_ok = has_all(F.col("header"), INVENTORY_REQUIRED) if kind == "inventory" else F.lit(True)
    status = (
        F.when(F.col("http_status") == 404, F.lit(NOT_FOUND))
        .when(F.col("http_status") != 200, F.lit(FETCH_FAILED))
        .when(F.col("sheets").isNull(), F.lit(NOT_WORKBOOK))
        .when(~required_ok, F.lit(MISSING_COLUMNS))
        .otherwise(F.lit(OK))
    )
    return files.withColumn("status", status)


def _column_names(header: Column) -> Column:
    """Column names as a spreadsheet reader gives them: a repeated header gets
    ``.1``, ``.2``... on its later occurrences, and an empty header cell at
    0-based position ``i`` is called ``Unnamed: i``."""
    def name(h: Column, i: Column) -> Column:
        unnamed = h.isNull() | (h == "")
        earlier = F.size(F.filter(F.slice(header, 1, i), lambda x: x == h))
        return (
            F.when(unnamed, F.concat(F.lit("Unnamed: "), i.cast("string")))
            .when(earlier > 0, F.concat(h, F.lit("."), earlier.cast("string")))
            .otherwise(h)
        )

    return F.transform(header, lambda h, i: F.struct(name(h, i).alias("name"), (i + 1).alias("pos")))


def with_layout(files: DataFrame, kind: str) -> DataFrame:
    """Add each named column's 1-based position in the file's header (0 when
    absent; the first occurrence wins) and, for expenses, the list of other
    columns that take part in de-duplication."""
    out = files
    for n in NAMED[kind]:
        out = out.withColumn(pos_col(n), F.coalesce(F.array_position("header", n).cast("int"), F.lit(0)))
    if kind == "expense":
        skip = list(NAMED["expense"]) + [BRANCH_HEADER]
        out = out.withColumn(
            "_extra_cols",
            F.filter(
                _column_names(F.coalesce(F.col("header"), F.array().cast("array<string>"))),
                lambda c: ~c["name"].isin(*skip),
            ),
        )
    return out


def named_cell(name: str) -> Column:
    """The data row's cell under header ``name`` (null when the file lacks it)."""
    p = F.col(pos_col(name))
    return F.when(p > 0, F.try_element_at(F.col("cells"), p))


def extra_values() -> Column:
    """Non-null cells of the other columns as a name-sorted array of
    ``(name, value)``; an absent column and a null cell compare equal."""
    pairs = F.transform(
        F.col("_extra_cols"),
        lambda c: F.struct(c["name"].alias("name"), F.try_element_at(F.col("cells"), c["pos"]).alias("value")),
    )
    return F.sort_array(F.filter(pairs, lambda p: p["value"].isNotNull()))


def readable_files(manifest: DataFrame, rows: DataFrame, kind: str) -> DataFrame:
    """Files whose rows are loaded (status ``ok``), with their layout."""
    files = source_status(manifest, rows, kind).filter(F.col("status") == OK)
    return with_layout(files, kind).drop("header", "status", "sheets", "content_type", "n_bytes", "http_status", "uri")


def data_rows(manifest: DataFrame, rows: DataFrame, kind: str, files: DataFrame | None = None) -> DataFrame:
    """Data rows (first sheet, ``row_no >= 1``) of readable files, blank rows
    included, with missing-value tokens nulled and the file's run, branch,
    fetch time and column layout attached.

    No exchange is needed before the join: the per-file table is broadcast
    when its row count is checked to be small (otherwise the join shuffles and
    adaptive execution splits the partitions of hot files), so the cleaning
    that follows runs in the scan's own tasks. An input read in fewer splits
    than the session has cores (a small file in one row group) is first spread
    round-robin over the cores; a large scan never is.
    """
    if files is None:
        files = readable_files(manifest, rows, kind)
    data = rows.filter((F.col("sheet_no") == 0) & (F.col("row_no") >= 1)).drop("sheet_no")
    data = spread_scan(data).withColumn("cells", null_missing_cells("cells"))
    return data.join(broadcast_if_small(files, FILE_TABLE_BROADCAST_ROWS), "src_id")


def rejected_file_rows(manifest: DataFrame, rows: DataFrame, kind: str) -> DataFrame:
    """Data rows of fetched workbooks rejected whole (status
    ``missing_columns``): ``run_id, src_id, row_no``."""
    files = source_status(manifest, rows, kind).filter(F.col("status") == MISSING_COLUMNS).select("src_id", "run_id")
    data = rows.filter((F.col("sheet_no") == 0) & (F.col("row_no") >= 1)).select("src_id", "row_no")
    return data.join(broadcast_if_small(files, FILE_TABLE_BROADCAST_ROWS), "src_id").select("run_id", "src_id", "row_no")


def is_blank(cells: Column) -> Column:
    """True when every cell of the row is null."""
    return F.forall(cells, lambda c: c.isNull())

"""Per-file and per-run source reports: load status, header checks, run guard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.text import strip_text
from starledger.sources.sheets import OK, REQUIRED, source_status


def _data_row_counts(rows: DataFrame) -> DataFrame:
    data = rows.filter((F.col("sheet_no") == 0) & (F.col("row_no") >= 1)).select("src_id", "row_no")
    return data.groupBy("src_id").agg(F.count(F.lit(1)).alias("_n"))


def all_status(manifest: DataFrame, expense_rows: DataFrame, inventory_rows: DataFrame) -> DataFrame:
    """Status and header of every manifest entry of both kinds."""
    return source_status(manifest, expense_rows, "expense").unionByName(
        source_status(manifest, inventory_rows, "inventory")
    )


def file_report(manifest: DataFrame, expense_rows: DataFrame, inventory_rows: DataFrame) -> DataFrame:
    """One row per manifest entry: its status and how many data rows it
    contributes (first-sheet rows after the header, blank rows included; 0
    unless the status is ``ok``)."""
    out = []
    for kind, rows in (("expense", expense_rows), ("inventory", inventory_rows)):
        st = source_status(manifest, rows, kind).join(_data_row_counts(rows), "src_id", "left")
        out.append(st.select(
            "src_id", "kind", "Branch_ID", "status",
            F.when(F.col("status") == OK, F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0))
            .cast("long").alias("data_rows"),
        ))
    return out[0].unionByName(out[1])


def guard_runs(manifest: DataFrame, expense_rows: DataFrame, inventory_rows: DataFrame) -> DataFrame:
    """Per run: manifest entries, entries read (status ``ok``) and whether the
    run may write anything at all. A run whose files were all unreadable is
    skipped without error; a run with only header-only files still proceeds."""
    from starledger.operators.rows import guard_runs as guard

    return guard(all_status(manifest, expense_rows, inventory_rows))


def check_headers(manifest: DataFrame, expense_rows: DataFrame, inventory_rows: DataFrame) -> DataFrame:
    """Header validation of every fetched workbook (status 200 with sheets).

    ``missing``: required names not present exactly, in the order they are
    required. ``near_miss``: header texts, in sheet order, that are not a
    required name but equal one after stripping and lower-casing both (the
    usual cause of a missing name). ``case_clash``: two header texts equal
    ignoring case, which case-insensitive tools would merge.
    """
    out = []
    for kind, rows in (("expense", expense_rows), ("inventory", inventory_rows)):
        req = REQUIRED[kind]
        st = source_status(manifest, rows, kind).filter(
            (F.col("http_status") == 200) & F.col("sheets").isNotNull()
        )
        header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
        req_arr = F.array(*[F.lit(n) for n in req])
        req_norm = F.array(*[F.lit(n.lower()) for n in req])
        missing = F.filter(req_arr, lambda n: ~F.array_contains(header, n))
        near = F.filter(
            header,
            lambda h: h.isNotNull() & ~F.array_contains(req_arr, h)
            & F.array_contains(req_norm, F.lower(strip_text(h))),
        )
        lowered = F.transform(F.filter(header, lambda h: h.isNotNull()), lambda h: F.lower(h))
        clash = F.size(F.array_distinct(lowered)) < F.size(lowered)
        out.append(st.select(
            "src_id", "kind", F.size(header).cast("int").alias("n_columns"),
            missing.alias("missing"), near.alias("near_miss"), clash.alias("case_clash"),
        ))
    return out[0].unionByName(out[1])

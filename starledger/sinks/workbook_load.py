"""From file addresses to a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import new_work_dir
from starledger.sinks.tables import written
from starledger.sinks.warehouse import SUBJECTS, StarLoader, Warehouse
from starledger.sources.fetch import Fetcher, fetch_sources
from starledger.sources.workbooks import decode_workbooks


def read_workbooks(entries: DataFrame, fetcher: Fetcher | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetch and decode every entry's workbook: the manifest with each fetch's
    outcome, and the rows of the first sheets.

    ``entries`` has ``src_id, uri, run_id, Branch_ID, kind, fetched_at``. A body
    lives only in the task that fetches and decodes it; the decoded rows are
    written once, and both results are read from there.
    """
    spark = entries.sparkSession
    decoded = written(decode_workbooks(fetch_sources(entries, fetcher)), new_work_dir(spark, "decoded"))
    failed = decoded.where("sheet_no < 0").select("src_id", "sheet_no", "error")
    status = F.when(F.col("sheet_no") == -2, F.coalesce(F.regexp_extract("error", r"^status ([0-9]{3})$", 1).try_cast("int"), F.lit(0)))
    manifest = entries.join(failed, "src_id", "left").select(
        "src_id", "run_id", "uri", F.col("Branch_ID").cast("int").alias("Branch_ID"), "kind", "fetched_at",
        F.coalesce(status, F.lit(200)).alias("http_status"), F.lit(None).cast("string").alias("content_type"),
        F.lit(None).cast("long").alias("n_bytes"), F.when(F.col("sheet_no").isNull(), F.array(F.lit("first"))).alias("sheets"),
    )
    return written(manifest, new_work_dir(spark, "manifest")), decoded.where("sheet_no >= 0").drop("error")


def load_workbooks(warehouse: Warehouse, entries: DataFrame, fetcher: Fetcher | None = None) -> None:
    """Load the expense and stock workbooks behind ``entries``. Files that fail,
    are no workbooks or lack required headers are skipped and reported in the
    warehouse's ``source_status``, also where a whole run reads nothing."""
    manifest, rows = read_workbooks(entries, fetcher)
    for subject in SUBJECTS.values():
        StarLoader(warehouse, subject, manifest, rows).load()

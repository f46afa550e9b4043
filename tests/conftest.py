"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import pytest

from starledger.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("starledger-tests", cores="4", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def build_tables(spark):
    """Build a manifest and decoded sheet rows from small Python lists.

    ``files``: dicts with src_id, run_id, Branch_ID, kind and optionally
    http_status (default 200), sheets (default ["Sheet1"]) and fetched_at.
    ``sheets``: src_id -> list of rows (first row is the header).
    """
    import datetime as dt

    def build(files, sheets):
        manifest = spark.createDataFrame(
            [
                (
                    f["src_id"], f["run_id"], f.get("uri", f"file:///landing/{f['src_id']}.xlsx"), f["Branch_ID"],
                    f["kind"], f.get("fetched_at", dt.datetime(2024, 3, 1, 10, 0)), f.get("http_status", 200),
                    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet", 1000,
                    f.get("sheets", ["Sheet1"]),
                )
                for f in files
            ],
            "src_id long, run_id long, uri string, Branch_ID int, kind string, fetched_at timestamp_ntz, "
            "http_status int, content_type string, n_bytes long, sheets array<string>",
        )
        rows = spark.createDataFrame(
            [(src, 0, i, cells) for src, grid in sheets.items() for i, cells in enumerate(grid)],
            "src_id long, sheet_no int, row_no long, cells array<string>",
        )
        return manifest, rows

    return build

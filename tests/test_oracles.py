"""Each job against its restatement in SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from starledger.jobs import reports as JR
from starledger.jobs import reports_sql as QR

TABLES = ("source_files", "expense_rows", "inventory_rows", "stored_expense_types", "stored_products", "stored_dates")


def _text(column: pd.Series) -> pd.Series:
    if pd.api.types.is_float_dtype(column):
        return column.map("{:.10g}".format)  # sums of doubles depend on their order in the last digits
    if column.map(lambda v: isinstance(v, (list, np.ndarray))).any():
        return column.map(lambda v: str([x.asDict() if isinstance(x, Row) else x for x in v]))
    return column.astype(str)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.apply(lambda column: _text(column).where(column.notna(), "null"))
    return out.sort_values(list(out.columns)).reset_index(drop=True)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _both_ways(spark, folder, job, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = job(spark, folder).toPandas()
    return got, con.execute(sql).fetchdf()[list(got.columns)]


def test_misnamed_files_match_their_sql(spark, data_root):
    # Only the largest tables hold misspelt headers.
    got, want = _both_ways(spark, os.path.join(data_root, "sf0.1"), JR.recover_misnamed_files, QR.RECOVER_MISNAMED_FILES_SQL)
    assert len(got) > 0
    pd.testing.assert_frame_equal(_norm(got), _norm(want))

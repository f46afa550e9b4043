"""Reading misspelt headers as the columns they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.text import strip_text
from starledger.sources.sheets import REQUIRED, has_all


def _near(header: Column, name: str, required: tuple[str, ...]) -> Column:
    """Header texts that equal ``name`` but for case and outer whitespace and
    are no required name themselves."""
    return F.filter(header, lambda h: ~h.isin(*required) & (F.lower(strip_text(h)) == name.lower()))


def misread_headers(rows: DataFrame, kind: str) -> DataFrame:
    """Files whose header lacks required names, each of which has exactly one
    near miss: ``src_id`` and the ``(header, column)`` pairs to read. A file with
    a missing name that has no near miss, or several, is left out."""
    required = REQUIRED[kind]
    header = F.col("cells")
    missing = [~has_all(header, (n,)) for n in required]
    near = [_near(header, n, required) for n in required]
    sound, found = F.lit(True), F.lit(False)
    for absent, texts in zip(missing, near):
        sound, found = sound & (~absent | (F.size(texts) == 1)), found | absent
    pairs = [F.when(absent, F.struct(F.get(texts, F.lit(0)).alias("header"), F.lit(n).alias("column")))
             for absent, texts, n in zip(missing, near, required)]
    heads = rows.where("sheet_no = 0 and row_no = 0").where(sound & found)
    return heads.select("src_id", F.array_compact(F.array(*pairs)).alias("read_as"))


def read_misspelt(rows: DataFrame, misread: DataFrame) -> DataFrame:
    """The sheet rows with the headers in ``misread`` spelt as required; all
    other rows stay as they are."""
    is_header = (F.col("sheet_no") == 0) & (F.col("row_no") == 0)
    names = F.map_from_entries("read_as")
    heads = rows.where(is_header).join(misread, "src_id", "left")
    fixed = F.when(F.col("read_as").isNull(), F.col("cells")).otherwise(
        F.transform("cells", lambda h: F.when(h.isNotNull(), F.coalesce(F.try_element_at(names, h), h)))
    )
    return rows.where(~is_header).unionByName(heads.withColumn("cells", fixed).select(rows.columns))

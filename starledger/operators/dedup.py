"""Ordered de-duplication and first-seen distinct values.

"First" always means smallest ``(src_id, row_no)``. Every operator here is a
``groupBy`` with ``min`` / ``min_by`` aggregates rather than a window: the
aggregate is combined map-side, so a key holding a third of all rows becomes
one partial row per task before the shuffle, and no task ever holds a whole
group.

The position is folded into one exact ``decimal(38,0)`` value,
``src_id * 10^19 + row_no``, which orders exactly like the pair (a row number
is below ``10^19``). A struct would order the same way, but Spark can only
aggregate structs by sorting every row first; a decimal keeps the aggregation
hash-based.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("src_id", "row_no")
_SCALE = 10**19


def _scale() -> Column:
    return F.lit(str(_SCALE)).cast("decimal(20,0)")


def position(src: str = "src_id", row: str = "row_no") -> Column:
    """``(src, row)`` as one order-preserving decimal."""
    return F.col(src).cast("decimal(19,0)") * _scale() + F.col(row).cast("decimal(19,0)")


def _split(pos: Column, src: str, row: str) -> list[Column]:
    s = F.floor(pos / _scale())
    return [s.cast("long").alias(src), (pos - s * _scale()).cast("long").alias(row)]


def dedup_rows(df: DataFrame, key_cols: Sequence[str], order: Sequence[str] = ORDER, long_cols: Sequence[str] = ()) -> DataFrame:
    """Keep one row per group of rows equal in every ``key_cols`` and
    ``long_cols`` column (nulls equal), at the group's first position. Returns
    ``key_cols`` plus the ``order`` columns of the kept row.

    Columns in ``long_cols`` are compared by one SHA-256 digest, so long texts
    never reach the shuffle; they are not returned."""
    src, row = order
    # JSON leaves null fields out and quotes texts, so different values differ in it.
    digest = [F.unhex(F.sha2(F.to_json(F.struct(*long_cols)), 256)).alias("_digest")] if long_cols else []
    out = df.groupBy(*key_cols, *digest).agg(F.min(position(src, row)).alias("_first"))
    return out.select(*key_cols, *_split(F.col("_first"), src, row))


def dedup_keep_first(
    df: DataFrame, key_cols: Sequence[str], carry: Sequence[str], order: Sequence[str] = ORDER
) -> DataFrame:
    """Keep the first row per ``key_cols`` with its own ``carry`` values
    (later rows' values are dropped, not combined)."""
    src, row = order
    pos = position(src, row)
    out = df.groupBy(*key_cols).agg(
        F.min(pos).alias("_first"), *[F.min_by(c, pos).alias(c) for c in carry]
    )
    return out.select(*key_cols, *_split(F.col("_first"), src, row), *carry)


def first_seen(
    df: DataFrame, value_cols: Sequence[str], order: Sequence[str] = ORDER, prefix: str = "first_"
) -> DataFrame:
    """Distinct ``value_cols`` tuples, each with the position of its first row
    (``first_<col>`` for every ``order`` column). ``order`` is ``(src_id,
    row_no)``, optionally led by one more column (such as ``run_id``): then
    the first position is found per leading value with a hash aggregate, and
    only that much smaller result is reduced by the leading value."""
    *lead, src, row = order
    pos = position(src, row)
    if not lead:
        out = df.groupBy(*value_cols).agg(F.min(pos).alias("_first"))
        return out.select(*value_cols, *_prefixed(F.col("_first"), src, row, prefix))
    (lead_col,) = lead
    per_lead = df.groupBy(*value_cols, lead_col).agg(F.min(pos).alias("_first"))
    best = per_lead.groupBy(*value_cols).agg(F.min(F.struct(lead_col, "_first")).alias("_best"))
    return best.select(
        *value_cols,
        F.col(f"_best.{lead_col}").alias(prefix + lead_col),
        *_prefixed(F.col("_best._first"), src, row, prefix),
    )


def _prefixed(pos: Column, src: str, row: str, prefix: str) -> list[Column]:
    return [c.alias(prefix + name) for c, name in zip(_split(pos, src, row), (src, row))]

"""Surrogate keys, key lookups and set differences against stored dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.session import broadcast_if_small, ensure_checkpoint_dir


def number_by_position(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    group_cols: Sequence[str] = (),
    start_after: int | Column = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows densely ``start_after + 1 .. start_after + n`` in
    ``order_cols`` order, restarting in every ``group_cols`` group.

    A single window over all rows would run in one task. Instead the rows are
    range-partitioned on ``(group_cols, order_cols)`` into ``buckets`` (by
    default as many as Spark finds fit) and materialised with a reliable
    checkpoint, which fixes every row's bucket. Each bucket is numbered on its
    own; a running total over the small table of bucket sizes (one row per
    bucket and group) gives each bucket its offset. The result does not depend
    on the input's partitioning. ``order_cols`` must be unique within a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    keys = [*[F.col(c).asc_nulls_first() for c in group_cols], *order]
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    ranged = df.repartitionByRange(buckets, *keys) if buckets else df.repartitionByRange(*keys)
    ranged = ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(c).alias(f"_group_{c}") for c in group_cols], F.col("_bucket").alias("_at"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
    same = F.col("_bucket") == F.col("_at")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_group_{c}"))
    out = numbered.join(offsets, same)
    out = out.withColumn(id_col, (start + F.col("_offset") + F.col("_rn")).cast("long"))
    return out.select(*df.columns, id_col)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    key_col: str,
    small_dim_rows: int | None = None,
) -> DataFrame:
    """Many-to-one left join attaching ``dim[key_col]`` to every row of ``df``.

    ``pairs`` maps ``df`` columns to ``dim`` columns; comparison is exact and
    null-safe. A row with no match gets a null key; no row is lost or repeated
    as long as the dimension's natural key is unique. The dimension is
    broadcast only when its size is checked to be small.
    """
    renamed = dim.select(
        *[F.col(d).alias(f"_dim_{i}") for i, (_, d) in enumerate(pairs)], F.col(key_col).alias(f"_dim_{key_col}")
    )
    if small_dim_rows is not None:
        renamed = broadcast_if_small(renamed, small_dim_rows)
    else:
        renamed = broadcast_if_small(renamed)
    cond = None
    for i, (c, _) in enumerate(pairs):
        term = df[c].eqNullSafe(renamed[f"_dim_{i}"])
        cond = term if cond is None else cond & term
    out = df.join(renamed, cond, "left")
    out = out.drop(*[f"_dim_{i}" for i in range(len(pairs))])
    return out.withColumnRenamed(f"_dim_{key_col}", key_col)


def anti_join(staged: DataFrame, stored: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Staged rows whose natural key matches no stored row (exact, null-safe)."""
    right = stored.select(*[F.col(s).alias(f"_st_{i}") for i, (_, s) in enumerate(pairs)]).distinct()
    cond = None
    for i, (c, _) in enumerate(pairs):
        term = staged[c].eqNullSafe(right[f"_st_{i}"])
        cond = term if cond is None else cond & term
    return staged.join(right, cond, "left_anti")

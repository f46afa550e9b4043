"""Cut a corpus into shards of near equal size while equal texts stay together:
longest-processing-time scheduling."""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heapreplace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.texts import whole_text
from starledger.session import ensure_checkpoint_dir

# A group above 1/GRAIN of a shard is scheduled on its own, so there are at most
# shards * GRAIN of them. Smaller groups are scheduled in bundles.
GRAIN = 250
# Bundles come in tiers, each with half the rows of the one before, so that the
# last ones to be placed are small enough to level the shards.
TIERS, BUNDLES_PER_TIER = 12, 1000
# Parts into which the rows of a shard are cut for numbering.
NUMBERING_PARTS = 64
ROW_OVERHEAD = 16


def least_loaded(sizes: Iterable[tuple[object, int]], shards: int) -> dict[object, int]:
    """The shard of each item: largest first, always to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, placed[item] = heap[0]
        heapreplace(heap, (load + size, placed[item]))
    return placed


def balance_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row ``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 length plus a fixed overhead; a null text has
    no bytes. Rows with equal texts share a shard, and a null text equals the
    empty one. ``slot`` numbers the rows of a shard from 0 without gaps, in no
    promised order. Repeated rows are rows like any other; an empty table gives
    an empty one; other columns are not read.

    The driver schedules a bounded number of groups and bundles; all else runs
    in tasks. A group that alone exceeds a fair share makes its shard the
    largest, as it may not be split.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(whole_text()) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(whole_text(), "UTF-8")).alias("text_crc32"),
        F.unhex(F.sha2(whole_text(), 256)).alias("text_id"),
    ).checkpoint()
    groups = rows.groupBy("text_id").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    mixed = F.xxhash64("text_id")
    tier = F.least(F.lit(TIERS - 1), F.length(F.regexp_extract(F.bin(mixed.bitwiseOR(F.lit(1 << 40))), "0*$", 0)))
    bundle = (tier * BUNDLES_PER_TIER + F.pmod(F.shiftrightunsigned(mixed, 20), F.lit(BUNDLES_PER_TIER))).cast("int")
    alone = F.col("size") > total / (shards * GRAIN)
    items = groups.groupBy(
        F.when(alone, F.col("text_id")).alias("text_id"), F.when(~alone, bundle).alias("bundle")
    ).agg(F.sum("size").alias("size")).collect()
    placed = least_loaded((((bytes(i.text_id or b""), -1 if i.bundle is None else i.bundle), i.size) for i in items), shards)
    single = spark.createDataFrame([(bytearray(t), s) for (t, b), s in placed.items() if b < 0], "text_id binary, own_shard int")
    bundled = spark.createDataFrame([(b, s) for (_, b), s in placed.items() if b >= 0], "bundle int, bundle_shard int")
    # Both tables are bounded by the constants above, whatever the input.
    sharded = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(single), "text_id", "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(NUMBERING_PARTS)))
    )
    parts = sharded.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_id"))
    numbered = sharded.withColumn("inside", inside).join(F.broadcast(offsets), ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("inside") - 1).alias("slot"))

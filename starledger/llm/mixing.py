"""Mix sources to target weights by weighted random sampling without
replacement, whole epochs first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.texts import keeps_columns, text_key, whole_text, word_count
from starledger.session import broadcast_if_small, ensure_checkpoint_dir

# Ranges of sampling keys into which every source is cut, so that no task has
# to order a whole source.
KEY_RANGES = 256

# A plan row holds the limits of its source's ranges, about 2 KB; so many
# sources may be broadcast, and more of them are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def text_quality() -> Column:
    """A weight from 0.1 to 1 that falls with the share of markup symbols."""
    symbols = F.length(F.regexp_replace(whole_text(), r"[^#*$%&|<>]", ""))
    return F.greatest(F.lit(0.1), 1 - 4 * symbols / (1 + F.length(whole_text())))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """``source, source_size, target`` for each row of ``sizes(source, size)``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` of the total by them. A target stops at ``most_epochs``
    times its source; what is left over goes to the others by weight.
    """
    # One row per source. The level L solves sum(min(weight * L, cap)) = budget:
    # sources fill up in order of cap / weight, so running sums in that order
    # show which of them are full.
    numbered = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    turn = (F.row_number().over(numbered) - 1) % len(weights)
    listed = sizes.select(
        "source", F.col("size").alias("source_size"), F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double").alias("w")
    ).withColumn("cap", F.lit(float(most_epochs)) * F.col("source_size"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").cast("binary").asc_nulls_last())
    until, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(until), F.lit(0.0))) / F.sum("w").over(onward)
    filled = listed.withColumn("budget", F.lit(float(share)) * F.sum("source_size").over(everything)).withColumn("level", level)
    # The first source that is not full fixes the level for all that follow.
    fixed = F.min(F.when(F.col("w") * F.col("level") < F.col("cap"), F.struct(F.col("cap") / F.col("w"), "level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(F.col("w") * fixed["level"], F.col("cap")))
    return filled.select("source", "source_size", target.alias("target"))


@keeps_columns
def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2.0,
    quality: Column | None = None, seed: int = 42,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target``, ``copies``
    and ``taken`` (words taken from the row, repeats counted).

    Each source gives as many complete epochs as its target holds. The rest is
    a weighted sample without replacement: a row's key is an exponential draw
    divided by its ``quality``, and rows join in key order until the words
    before them reach the rest of the target, so a source misses its target by
    less than one document. Draws are hashes of ``doc_id``, text and ``seed``:
    reruns agree, and repeated rows are taken together as one. Null sources
    form a source of their own; a null or empty text has size 0 and follows
    its neighbours in the order. Existing columns of the five names are
    replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plain = docs.drop("size", "source_size", "target", "copies", "taken").withColumn("_text_key", text_key())
    unit = (F.xxhash64(F.lit(seed), "doc_id", "_text_key").bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
    # Only numbers are written and ordered; texts stay in their files.
    rows = plain.select(
        "source", F.col("doc_id").alias("_id"), F.col("_text_key").alias("_key"), word_count().alias("size"),
        (-F.log(unit) / (text_quality() if quality is None else quality)).alias("draw"),
    ).groupBy("source", "_id", "_key").agg(
        F.first("size").alias("each"), F.sum("size").alias("size"), F.min("draw").alias("draw")
    ).checkpoint()
    per_source = rows.groupBy("source").agg(
        F.sum("size").alias("size"),
        F.percentile_approx("draw", [i / KEY_RANGES for i in range(1, KEY_RANGES)], 10_000).alias("cuts"),
    )
    targets = source_targets(per_source.select("source", "size"), weights, share, most_epochs)
    plan = per_source.select(F.col("source").alias("_source"), "cuts").join(
        targets, F.col("_source").eqNullSafe(F.col("source"))
    ).drop("source").withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    ranged = rows.join(broadcast_if_small(plan, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "range", F.size(F.filter("cuts", lambda c: c < F.col("draw")))
    ).drop("cuts", "_source")
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("in_range")).select(
        F.col("source").alias("_source"), F.col("range").alias("_range"),
        F.coalesce(F.sum("in_range").over(
            Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ), F.lit(0)).alias("before_range"),
    )
    inside = Window.partitionBy("source", "range").orderBy("draw", "_id", "_key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_range") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    # A row joins when more than half of it fits, which centres the error on 0.
    extra = (before + F.col("size") / 2 < F.col("rest")).cast("int")
    chosen = ranged.join(
        sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range"))
    ).select(
        F.col("source").alias("_source"), "_id", "_key", F.col("each").alias("size"), "source_size", "target",
        (F.col("epochs") + extra).cast("int").alias("copies"),
    ).withColumn("taken", F.col("copies") * F.col("size"))
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    return plain.join(chosen, same).drop("_source", "_id", "_key", "_text_key")


@keeps_columns
def repeat_chosen(mixed: DataFrame) -> DataFrame:
    """The rows of a mix, each as often as it was taken; rows taken 0 times go."""
    return mixed.where("copies > 0").withColumn("_turn", F.explode(F.sequence(F.lit(1), "copies"))).drop("_turn")

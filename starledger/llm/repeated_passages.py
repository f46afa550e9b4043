"""Passages that occur in several places: hashed sentences and lines keep their
earliest occurrence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.texts import keeps_columns, text_key, whole_text
from starledger.session import new_work_dir, ship_package

# A unit ends at a line break or behind a sentence or clause mark.
_UNIT = re.compile(r"[^\n.,!?]+[.,!?]*|[.,!?]+")
_LINE = re.compile(r"[^\n]*\n|[^\n]+")
_MARKS = " .,!?"

# Units that a task compares on its own before it hands on the earliest ones.
UNITS_AT_ONCE = 1 << 18

_UNITS = "doc_id long, text_key long, unit int, digest long, start int, end int, words int, line int, later boolean"


def cut_units(text: str) -> list[tuple[int, int, int, int]]:
    """``digest, start, end, words`` of every unit that has a word.

    Digests ignore case, white space and the marks at a unit's ends.
    """
    found = []
    for unit in _UNIT.finditer(text):
        words = unit.group().lower().split()
        plain = " ".join(words).strip(_MARKS)
        if plain:
            found.append((xxhash.xxh3_64_intdigest(plain), unit.start(), unit.end(), len(words)))
    return found


def cut_lines(text: str, min_words: int) -> list[tuple[int, int, int, int]]:
    """The same of every line of ``min_words`` or more, with its line break.

    Digests differ from those of units, so lines only meet lines.
    """
    found = []
    for line in _LINE.finditer(text):
        words = line.group().lower().split()
        plain = " ".join(words).strip(_MARKS) if len(words) >= min_words else ""
        if plain:
            found.append((xxhash.xxh3_64_intdigest(plain, 1), line.start(), line.end(), len(words)))
    return found


def _units(batches: Iterator[pa.RecordBatch], min_line_words: int) -> Iterator[pa.RecordBatch]:
    """All units, then all lines of each text, marked ``later`` where an equal one ranks before them here."""
    ids, keys, counts, units, held = [], [], [], [], 0

    def out() -> pa.RecordBatch:
        table = np.array([u for own in units for u in own], np.uint64).reshape(-1, 5)
        row = np.repeat(np.arange(len(ids)), counts)
        number = np.arange(len(table)) - np.repeat(np.cumsum(counts) - counts, counts)
        missing = np.array([i is None for i in ids], bool)
        doc = np.array([i or 0 for i in ids], np.int64)
        key = np.array(keys, np.int64)
        # Rank: doc_id with null last, then text, then place in the text.
        order = np.lexsort((number, key[row], doc[row], missing[row], table[:, 0]))
        digest, place = table[order, 0], np.stack([missing[row], doc[row], key[row], number])[:, order]
        fresh = np.concatenate(([True], digest[1:] != digest[:-1]))
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        later = np.zeros(len(order), bool)
        later[order] = (place != place[:, first]).any(axis=0)
        return pa.RecordBatch.from_arrays([
            pa.array(doc[row], mask=missing[row]), pa.array(key[row]), pa.array(number.astype(np.int32)),
            pa.array(table[:, 0].view(np.int64) if table.flags.f_contiguous else table[:, 0].copy().view(np.int64)),
            *(pa.array(table[:, i].astype(np.int32)) for i in (1, 2, 3, 4)), pa.array(later),
        ], [part.split()[0] for part in _UNITS.split(", ")])

    for batch in batches:
        for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text"))):
            own = [(*u, 0) for u in cut_units(text)] + [(*u, 1) for u in cut_lines(text, min_line_words)]
            if not own:
                continue
            ids.append(doc_id), keys.append(key), counts.append(len(own)), units.append(own)
            held += len(own)
            if held >= UNITS_AT_ONCE:
                yield out()
                ids, keys, counts, units, held = [], [], [], [], 0
    if held:
        yield out()


@keeps_columns
def repeated_passages(docs: DataFrame, min_words: int = 25, min_line_words: int = 4) -> DataFrame:
    """``docs`` with ``removed``: the spans of passages that occurred before.

    Every line of ``min_line_words`` or more that also stands at an earlier
    place as a whole line goes, with its line break. So does a run of
    neighbouring sentences or clauses that all stand at earlier places; it
    counts from ``min_words`` words on, so common phrases inside lines stay.
    Case, white space and marks at the ends make no difference. Earlier means a
    smaller ``doc_id`` (null last), then a smaller text hash, then further up in
    the text. Spans that touch are one. They are ``start`` and ``end`` in code
    points of the original text, end exclusive. Null, empty and wordless texts have none; rows that repeat
    ``doc_id`` and text count as one document and get the same spans. A column
    already named ``removed`` is replaced.

    A task first compares the units it reads and hands on the earliest of each
    kind, so a line that a third of the corpus shares reaches the shuffle once
    for each run of texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = f"{new_work_dir(spark, 'units')}/units"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), whole_text().alias("text")).mapInArrow(
        partial(_units, min_line_words=min_line_words), _UNITS
    ).write.parquet(path)
    units = spark.read.parquet(path)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "unit")
    earliest = F.min(rank).over(Window.partitionBy("digest"))
    met = units.where("not later").withColumn("later", rank > earliest)
    again = units.where("later").unionByName(met.where("later"))
    # Neighbouring units keep the same distance between number and rank; a line is a run of its own.
    text = Window.partitionBy("doc_id", "text_key")
    turn = F.when(F.col("line") == 0, F.dense_rank().over(text.orderBy("unit"))).otherwise(0)
    runs = (
        again.dropDuplicates(["doc_id", "text_key", "unit"]).withColumn("run", F.col("unit") - turn)
        .groupBy("doc_id", "text_key", "line", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"))
        .where((F.col("line") == 1) | (F.col("words") >= min_words))
    )
    placed = text.orderBy("start", "end")
    reached = F.max("end").over(placed.rowsBetween(Window.unboundedPreceding, -1))
    whole = (
        runs.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(placed.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    spans = whole.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    here = docs.drop("removed").withColumn("_text_key", text_key())
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return here.join(spans, same, "left").withColumn("removed", F.coalesce("removed", nothing)).drop("_id", "_key", "_text_key")


def without_passages(found: DataFrame, into: str = "text") -> DataFrame:
    """``found`` with the text that is left when its ``removed`` spans go."""
    bounds = F.concat(F.array(F.lit(0)), F.flatten(F.transform("removed", lambda s: F.array(s["start"], s["end"]))), F.array(F.length(whole_text())))
    left = F.transform(
        F.sequence(F.lit(0), F.size("removed")),
        lambda i: F.substring(whole_text(), F.get(bounds, 2 * i) + 1, F.get(bounds, 2 * i + 1) - F.get(bounds, 2 * i)),
    )
    return found.withColumn(into, F.array_join(left, ""))

"""Periodic runs: stretches of a text whose words repeat with a fixed period,
found by catching squares at the ends of power-of-two blocks of words.

Words are taken as appended one after another. Whenever a block of 2^k words
is complete, a catcher is set at its end for the periods 2^k to 2^(k+1) - 1. It
compares the words that are appended from there on with those one period
earlier, and reports a square once a whole period agrees. A run of three
periods or more holds such a square at some block end, so none is missed, and
the squares that neighbouring catchers report for one period merge into one run.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.texts import byte_values, flat_bytes, span_hashes, text_function, word_bounds

MIN_PERIODS = 3

# Comparisons that one vectorised step makes.
STEP_CELLS = 1 << 20

SCHEMA = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _squares(words: np.ndarray, first: np.ndarray, block: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Block ends and periods at which the catchers of one block length report,
    ordered by period and place. ``first`` bounds each text's words."""
    low, high = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    place = np.arange(len(words)) - low
    ends = np.flatnonzero((place % block == 0) & (place >= block) & (high - low >= MIN_PERIODS * block))
    periods = np.arange(block, 2 * block)
    # How many appended words must agree: a period, and more of a short one, as
    # a run has a least length.
    reach = np.maximum(periods, min_words + 1 - 2 * periods)
    caught = [np.zeros((2, 0), np.int64)]
    rows = max(1, STEP_CELLS // block)
    for at in range(0, len(ends), rows):
        end = ends[at : at + rows, None]
        row, column = np.nonzero((end - periods >= low[end]) & (end + reach <= high[end]))
        end, period, length = end[row, 0], periods[column], reach[column]
        alive = words[end] == words[end - period]  # the first appended word settles most
        end, period, length = end[alive], period[alive], length[alive]
        alive = span_hashes(words, end, end + length) == span_hashes(words, end - period, end - period + length)
        caught.append(np.stack((end[alive], period[alive])))
    end, period = np.concatenate(caught, axis=1)
    order = np.lexsort((end, period))
    return end[order], period[order]


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int) -> np.ndarray:
    """Rows ``start, end, period`` of all runs, ordered by start and period.

    ``words`` holds a number for every word and ``first`` the bounds of each
    text's words; starts and ends are places in ``words``.
    """
    found: list[tuple[int, int, int]] = []
    furthest = np.zeros(len(words), np.int64)  # where the longest known run around a word ends
    block = 1
    while MIN_PERIODS * block <= np.diff(first).max(initial=0):
        end, period = _squares(words, first, block, min_words)
        # Inside a run of a shorter period, only its multiples can be caught.
        fresh = furthest[end - period] < end + period
        end, period = end[fresh], period[fresh]
        opens = np.flatnonzero(np.concatenate(([True], (np.diff(period) != 0) | (np.diff(end) != block)))) if len(end) else []
        new = []
        for a, b in zip(opens, [*opens[1:], len(end)]):
            q, text = int(period[a]), np.searchsorted(first, end[a], side="right") - 1
            reach = max(q, min_words + 1 - 2 * q)
            low, high = max(first[text], end[a] - block - q), min(first[text + 1], end[b - 1] + block + reach)
            differ = np.flatnonzero(words[low + q : high] != words[low : high - q]) + low + q
            at = np.searchsorted(differ, end[a])
            start = int(differ[at - 1]) + 1 - q if at else int(low)
            stop = int(differ[at]) if at < len(differ) else int(high)
            if stop - start >= max(min_words, MIN_PERIODS * q):
                new.append((start, stop, q))
        if new:
            found += new
            starts, stops, _ = np.array(new).T
            np.maximum.at(furthest, starts, stops)
            np.maximum.accumulate(furthest, out=furthest)
        block *= 2
    shortest: dict[tuple[int, int], int] = {}
    for start, stop, q in found:  # periods grow from level to level, but not within one
        shortest[start, stop] = min(q, shortest.get((start, stop), q))
    return np.array(sorted((start, stop, q) for (start, stop), q in shortest.items()), np.int64).reshape(-1, 3)


def _runs(texts: pa.Array, min_words: int) -> pa.Array:
    content, bounds = flat_bytes(texts)
    starts, ends, first = word_bounds(content, bounds)
    runs = find_runs(span_hashes(byte_values(content), starts, ends), first, min_words)
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    # The kept words one after another, each with a space behind it.
    sizes = ends[kept] - starts[kept] + 1
    stops = np.concatenate(([0], np.cumsum(sizes)))
    source = np.arange(stops[-1]) + np.repeat(starts[kept] - stops[:-1], sizes)
    joined = np.append(content, np.uint8(32))[source]
    joined[stops[1:] - 1] = 32
    text_stops = stops[np.searchsorted(kept, first)]
    # A text ends before its last space; an empty one has none.
    spaced = np.diff(text_stops) > 0
    solid = np.ones(len(joined), bool)
    solid[text_stops[1:][spaced] - 1] = False
    offsets = text_stops - np.concatenate(([0], np.cumsum(spaced)))
    collapsed = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(joined[solid])).cast(pa.string())
    fields = [runs[:, 0] - first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), rows)
    return pa.StructArray.from_arrays([lists, collapsed], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """``docs`` with ``runs``, an array of ``start, length, period`` in words,
    and ``collapsed``, the text with one period of every run left.

    A run is a longest stretch of at least ``min_words`` words and three of its
    smallest period; runs may overlap and come ordered by start and period.
    Words are separated by spaces and ASCII controls and joined by one space
    in ``collapsed``; those that some run holds after its first period are
    dropped. A null text has no words, no runs and an empty ``collapsed``.
    Every row is judged on its own, so repeated rows get equal results; an
    empty table stays empty. Columns already named like the two are replaced.
    """
    if min_words < 1:
        raise ValueError("min_words must be 1 or more")
    find = text_function(docs.sparkSession, partial(_runs, min_words=min_words), SCHEMA)
    spare = "found"
    while spare in docs.columns:
        spare += "_"
    return docs.withColumn(spare, find(F.col("text"))).withColumns({c: F.col(spare)[c] for c in ("runs", "collapsed")}).drop(spare)


def strongest_run(runs: str = "runs") -> Column:
    """The run with the greatest length per period, the first of equal ones;
    null where there is none. Ratios are compared exactly."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def list_runs(runs: str = "runs") -> Column:
    """All runs as lines of ``start,length,period``."""
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")

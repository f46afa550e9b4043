"""Near duplicates by the share of word shingles that two texts have in common.

Every distinct set of shingles is sketched by HyperMinHash registers: for each
of many hash orders, the bit length of the smallest hash and the bits that follow
its first one. Sets that agree on all registers of a band meet under the
band's hub, the set with the smallest number. A set is compared with its hubs
only, in full. What it differs from a hub in is short, and from these
differences alone all sets around one hub are compared with each other, so no
link is missed though pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.components import smallest_reachable
from starledger.llm.near_copies import _LOWER
from starledger.llm.texts import byte_values, flat_bytes, span_hashes, text_function, text_key, word_bounds
from starledger.session import ensure_checkpoint_dir, new_work_dir, ship_package
from starledger.sinks.tables import written

BANDS, BAND_REGISTERS = 40, 5
MANTISSA_BITS = 10

# Sets around one hub that a task compares at a time; more are split over tasks.
BLOCK_SETS = 4096

_REGISTERS = BANDS * BAND_REGISTERS
_RANDOM = np.random.default_rng(7)
_ORDERS = _RANDOM.integers(0, 2**31, (_REGISTERS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, (BANDS, BAND_REGISTERS), np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = "struct<set_id: long, n_shingles: long, bands: array<long>>"
BODY = "struct<name: long, registers: binary, shingles: binary>"


def registers(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit register for each hash order over a set of 64-bit hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(_REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(lowest, (short[at : at + 1024] * _ORDERS).min(axis=1), out=lowest)
    fraction, length = np.frexp(lowest.astype(float))
    mantissa = np.maximum((2 * fraction - 1) * (1 << MANTISSA_BITS), 0)
    return (length.astype(np.int64) << MANTISSA_BITS | mantissa.astype(np.int64)).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """Jaccard similarity from two sets' registers, less the registers that agree
    by chance: a register's cells are on average 0.72 / 2^bits of its value wide."""
    chance = 0.7213 * 2.0**-MANTISSA_BITS * size_a * size_b / (size_a + size_b) ** 2
    return (float(np.mean(a == b)) - chance) / (1 - chance)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each text's set of shingle hashes, after a number that names the set;
    no number and an empty set for a text without words."""
    content, bounds = flat_bytes(texts)
    content = np.frombuffer(_LOWER, np.uint8)[content]
    starts, ends, first = word_bounds(content, bounds)
    words = span_hashes(byte_values(content), starts, ends)
    place = np.arange(len(words))
    stops = np.repeat(first[1:], np.diff(first))
    # A text with fewer words than a shingle is one shingle.
    begins = place[(place + shingle_words <= stops) | np.isin(place, first[:-1])]
    hashes = span_hashes(words, begins, np.minimum(begins + shingle_words, stops[begins]))
    cuts = np.searchsorted(begins, first)
    for a, b in zip(cuts[:-1], cuts[1:]):
        found = np.unique(hashes[a:b])
        yield int(span_hashes(found, np.array([0]), np.array([len(found)])).view(np.int64)[0]) if b > a else None, found


def _sketches(texts: pa.Array, shingle_words: int) -> pa.Array:
    names, sizes, bands = [], [], []
    for name, found in shingle_sets(texts, shingle_words):
        names.append(name)
        sizes.append(len(found))
        keys = (registers(found).reshape(BANDS, BAND_REGISTERS) * _BAND_FACTORS).sum(axis=1) if len(found) else _BAND_FACTORS[:0, 0]
        bands.append(((keys ^ (keys >> np.uint64(32))) * _BAND_FACTORS[: len(keys), 0]).view(np.int64))
    columns = [pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
    return pa.StructArray.from_arrays(columns, ["set_id", "n_shingles", "bands"])


def _bodies(texts: pa.Array, shingle_words: int) -> pa.Array:
    rows = [(name, registers(found).tobytes(), found.tobytes()) for name, found in shingle_sets(texts, shingle_words)]
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.binary(), pa.binary()))]
    return pa.StructArray.from_arrays(columns, ["name", "registers", "shingles"])


def _similar(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size_a + size_b - shared)


def _compare(alone: pa.Array, own: pa.Array, hub: pa.Array, own_sketch: pa.Array, hub_sketch: pa.Array, percent: int) -> pa.Array:
    """Whether each set is linked with its hub, and the shingles that only one of
    the two has. A set that is alone with its hub is compared in full only
    where the registers leave the link possible."""
    floor = percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / _REGISTERS) ** 0.5
    rows = []
    for single, *sets in zip(alone.to_pylist(), own, hub, own_sketch, hub_sketch):
        a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in sets[:2])
        if single:
            sketches = (np.frombuffer(s.as_buffer(), np.uint16) for s in sets[2:])
            if estimated_similarity(*sketches, len(a), len(b)) < floor:
                rows.append((False, None))
                continue
        differ = np.setxor1d(a, b, assume_unique=True)
        shared = (len(a) + len(b) - len(differ)) // 2
        rows.append((bool(_similar(shared, len(a), len(b), percent)), None if single else differ.tobytes()))
    linked, differ = zip(*rows) if rows else ((), ())
    return pa.StructArray.from_arrays([pa.array(linked, pa.bool_()), pa.array(differ, pa.binary())], ["linked", "differ"])


def link_around_hub(sizes: np.ndarray, linked: np.ndarray, differ: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets around a hub which any chain of links joins.

    ``differ`` holds what each set and the hub do not share. Two sets differ in
    what only one of their lists has, so the lists tell their similarity
    exactly. Sets ``linked`` with the hub are one group already.
    """
    m = len(sizes)
    owner = np.repeat(np.arange(m), [len(d) for d in differ])
    _, token = np.unique(np.concatenate(differ), return_inverse=True)
    # What most sets do not share with the hub is noted for the others instead.
    common = np.flatnonzero(np.bincount(token) > m / 2)
    rank = np.full(token.max(initial=-1) + 1, -1)
    rank[common] = np.arange(len(common))
    holds = np.zeros((len(common), m), bool)
    often = rank[token] >= 0
    holds[rank[token[often]], owner[often]] = True
    other_token, other_owner = np.nonzero(~holds)
    token = np.concatenate((token[~often], common[other_token]))
    owner = np.concatenate((owner[~often], other_owner))
    by_token, by_owner = np.argsort(token, kind="stable"), np.argsort(owner, kind="stable")
    holders, bounds = owner[by_token], np.searchsorted(token[by_token], np.arange(len(rank) + 1))
    lists = np.split(token[by_owner], np.searchsorted(owner[by_owner], np.arange(1, m)))
    length = np.bincount(owner, minlength=m)
    group = np.where(linked, m, np.arange(m))
    links = []
    for a in np.flatnonzero(~linked):
        both = np.concatenate([holders[bounds[t] : bounds[t + 1]] for t in lists[a]] or [holders[:0]])
        differing = length + length[a] - 2 * np.bincount(both, minlength=m)
        near = np.flatnonzero(_similar((sizes + sizes[a] - differing) // 2, sizes, sizes[a], percent))
        for label, at in zip(*np.unique(group[near], return_index=True)):
            if label != group[a]:
                links.append((int(a), int(near[at])))
                group[group == label] = group[a]
    return links


def _link_group(table: pa.Table, percent: int) -> pa.Table:
    ids = table["set_id"].to_numpy()
    differ = [np.frombuffer(d.as_buffer(), np.uint64) for d in table["differ"]]
    links = link_around_hub(table["n_shingles"].to_numpy(), table["linked"].to_numpy(), differ, percent)
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})


def similar_texts(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Two texts are linked when the shingles they share are at least ``percent``
    (80 or more) in a hundred of those that either has. ``component_id`` is the
    smallest ``doc_id`` that links reach, and ``kept`` marks the row that has it.

    Words are lower-cased in A-Z only; repeated shingles count once. A text with
    fewer words than a shingle is one shingle. One without words, or null, has
    none and is linked with nothing. A null ``doc_id`` never names a component
    unless all its members lack one. Repeated rows share a component; an empty
    table gives an empty one. Other columns are not read.

    A link at 80 percent escapes all bands once in ten million times, and rarer
    above. Links are confirmed on whole sets.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    sketch = text_function(spark, partial(_sketches, shingle_words=shingle_words), SKETCH)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), sketch(F.col("text")).alias("sketch"))
    rows = written(rows.select("doc_id", "text_key", "sketch.*"), f"{new_work_dir(spark, 'sketches')}/rows")

    members = rows.select("set_id", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last")
    pairs = members.join(hubs, "band").where("set_id > hub").select("set_id", "hub").distinct().checkpoint()
    around = pairs.groupBy("hub").agg(F.count("*").alias("around"))

    # Only sets that are compared are built again, each from one of its texts.
    asked = pairs.select("set_id").union(pairs.select("hub")).distinct()
    chosen = rows.groupBy("set_id").agg(F.min("text_key").alias("text_key")).join(asked, "set_id", "left_semi").select("text_key")
    texts = docs.select(text_key().alias("text_key"), "text").join(chosen, "text_key", "left_semi").dropDuplicates(["text_key"])
    body = text_function(spark, partial(_bodies, shingle_words=shingle_words), BODY)
    sets = texts.select(body(F.col("text")).alias("body")).select("body.*")
    own_set, hub_set = sets.alias("own"), sets.alias("hubs")

    def compare(alone: pa.Array, own: pa.Array, hub: pa.Array, own_sketch: pa.Array, hub_sketch: pa.Array) -> pa.Array:
        return _compare(alone, own, hub, own_sketch, hub_sketch, percent)

    compare.__annotations__ = dict.fromkeys(("alone", "own", "hub", "own_sketch", "hub_sketch", "return"), pa.Array)
    result = F.arrow_udf(compare, "linked boolean, differ binary").asNondeterministic()
    compared = (
        pairs.join(around, "hub").join(own_set, F.col("set_id") == F.col("own.name")).join(hub_set, F.col("hub") == F.col("hubs.name")).select(
            "set_id", "hub", "around", (F.length("own.shingles") / 8).cast("long").alias("n_shingles"),
            result(F.col("around") == 1, "own.shingles", "hubs.shingles", "own.registers", "hubs.registers").alias("found"),
        )
    )
    compared = compared.select("set_id", "hub", "n_shingles", "around", "found.*").checkpoint()

    # Sets that their hub is not linked with may still be linked with each other.
    unsettled = compared.where("around > 1 and not linked").select("hub").distinct()
    blocks = F.ceil(F.col("around") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    blocked = compared.join(unsettled, "hub", "left_semi").select(
        "set_id", "hub", "n_shingles", "linked", "differ", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    met = blocked.groupBy("hub", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")).applyInArrow(
        lambda table: _link_group(table, percent), "a long, b long"
    )
    links = compared.where("linked").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).union(met)

    roots = smallest_reachable(links).withColumnRenamed("node", "set_id")
    placed = rows.select("doc_id", "n_shingles", "set_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    named = placed.join(lowest, "root", "left").withColumn("component_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("lowest")))
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

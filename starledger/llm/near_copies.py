"""Near duplicates by SimHash: fingerprints within a few bits of each other are
found by walking binary tries of fingerprints against themselves."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.components import smallest_reachable
from starledger.llm.texts import WORD_PATTERN, keeps_columns, numbered_rows, text_function, text_key
from starledger.session import ensure_checkpoint_dir, ship_package

_WORD = re.compile(WORD_PATTERN.encode())
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLOCKS = 4


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """64 majority votes of the hashes of all word shingles, repeats included."""
    words = _WORD.findall(text.translate(_LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    reach = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - reach + 1].tolist(), ends[reach - 1 :].tolist())
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], seed) for a, b in spans])
    count, votes = len(hashes) // 8, np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(count, 8)
    for at in range(0, count, 65_536):
        votes += np.unpackbits(rows[at : at + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def _fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    found = [fingerprint(t, shingle_words, seed) for t in texts.cast(pa.binary()).to_pylist()]
    return pa.array(found, pa.int64())


def trie_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sorted distinct 64-bit ``prints`` that differ in 1 to
    ``distance`` bits.

    A trie node at depth d is the range of prints that share their first d
    bits. Pairs of nodes go down together, one bit a level; a pair whose
    differing bits exceed ``distance`` is dropped with all it holds.
    """
    empty = np.zeros(0, np.int64)
    pairs = tuple(np.array([x]) for x in (0, len(prints), 0, len(prints), 0)) if len(prints) > 1 else None
    found = []
    for depth in range(64):
        if pairs is None or not len(pairs[0]):
            break
        bit = (prints >> np.uint64(63 - depth)) & np.uint64(1)
        ones = np.concatenate(([0], np.cumsum(bit.astype(np.int64))))
        a0, a2, b0, b2, bits = pairs
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        own = a0 == b0
        children = [
            (a0, a1, b0, b1, bits, np.ones(len(a0), bool)),
            (a1, a2, b1, b2, bits, np.ones(len(a0), bool)),
            (a0, a1, b1, b2, bits + 1, np.ones(len(a0), bool)),
            (a1, a2, b0, b1, bits + 1, ~own),
        ]
        stacked = [np.concatenate([c[i] for c in children]) for i in range(6)]
        a0, a2, b0, b2, bits, use = stacked
        use &= (a2 > a0) & (b2 > b0) & (bits <= distance) & ~((a0 == b0) & (a2 - a0 == 1))
        a0, a2, b0, b2, bits = (x[use] for x in (a0, a2, b0, b2, bits))
        leaf = (a2 - a0 == 1) & (b2 - b0 == 1)
        if leaf.any():  # two single prints: compare the rest of their bits at once
            near = np.bitwise_count(prints[a0[leaf]] ^ prints[b0[leaf]]) <= distance
            found.append((a0[leaf][near], b0[leaf][near]))
        pairs = tuple(x[~leaf] for x in (a0, a2, b0, b2, bits))
    if not found:
        return empty, empty
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _block_sets(distance: int) -> list[tuple[int, int]]:
    """Masks of the bits that must agree: prints within ``distance`` bits agree
    on at least ``BLOCKS - distance`` of the ``BLOCKS`` blocks."""
    width = 64 // BLOCKS
    whole = [((1 << width) - 1) << (64 - width * (i + 1)) for i in range(BLOCKS)]
    return [sum(whole[i] for i in kept) for kept in combinations(range(BLOCKS), BLOCKS - distance)]


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of prints that agree on one set of blocks."""
    masks = np.array(_block_sets(distance), np.uint64)
    parts = [(b["choice"].to_numpy(), b["print"].to_numpy()) for b in batches]
    if not parts:
        return
    choice = np.concatenate([p[0] for p in parts])
    prints = np.concatenate([p[1] for p in parts]).view(np.uint64)
    for c in range(len(masks)):
        own = prints[choice == c]
        order = np.lexsort((own, own & masks[c]))
        own = own[order]
        shared = own & masks[c]
        cuts = np.flatnonzero(np.concatenate(([True], shared[1:] != shared[:-1], [True]))) if len(own) else [0]
        sizes = np.diff(cuts)
        for i in np.flatnonzero(sizes > 1):
            group = own[cuts[i] : cuts[i + 1]]
            left, right = trie_links(group, distance)
            a, b = group[left], group[right]
            first = np.argmax(((a ^ b)[:, None] & masks) == 0, axis=1) == c  # a pair meets in several groups
            yield pa.RecordBatch.from_arrays([pa.array(x[first].view(np.int64)) for x in (a, b)], ["a", "b"])


def near_copies(docs: DataFrame, shingle_words: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """One row ``doc_id, text_key, fingerprint, component_id`` for each row of
    ``docs``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest
    ``doc_id`` that links of at most ``distance`` bits reach; ``text_key`` is
    a hash of the text, which tells rows apart that share a ``doc_id``.

    Words are lower-cased in A-Z only. A text with fewer words than a shingle
    is one shingle; one without words, or null, has fingerprint zero and links
    like any other. A null ``doc_id`` never names a component unless all its
    members lack one. Repeated rows share a component; an empty table gives an
    empty one. Other columns are not read.

    Only distinct fingerprints are compared, so copies cost one aggregation.
    They meet where they agree on enough blocks of bits, which no pair within
    reach can avoid, and each such group is walked as a binary trie.
    """
    return _grouped(docs, [], shingle_words, distance, seed).drop("root")


def _grouped(docs: DataFrame, others: list[str], shingle_words: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """The rows of :func:`near_copies` with the columns ``others`` of ``docs``
    and ``root``, the print that names the group: groups may share their
    smallest ``doc_id``, but never a print."""
    if not 0 <= distance < BLOCKS:
        raise ValueError(f"distance must be from 0 to {BLOCKS - 1}")
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    hashed = text_function(spark, partial(_fingerprints, shingle_words=shingle_words, seed=seed), "long")
    # The narrow table of prints is written once; every later step reads it.
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), hashed(F.col("text")).alias("print"), *others
    ).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("lowest"))
    choices = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("shared"))
        for i, mask in enumerate(_block_sets(distance))
    ])
    links = (
        prints.select("print", F.explode(choices).alias("at")).select("print", "at.*")
        .repartition("choice", "shared").select("choice", "print")
        .mapInArrow(lambda batches: _links(batches, distance), "a long, b long")
    )
    labelled = prints.join(smallest_reachable(links).withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    lowest = labelled.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = labelled.join(lowest, "root").select("print", "root", "component_id")
    return rows.join(named, "print").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "root", *others
    )


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


@keeps_columns
def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the
    smallest ``doc_id`` (null last).

    Where several texts share that ``doc_id``, the one with the smallest hash
    stays; of rows that repeat both, any one. Columns are unchanged.
    """
    numbered = numbered_rows(docs)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "_row")
    winners = _grouped(numbered, ["_row"], **options).groupBy("root").agg(F.min(rank)["_row"].alias("_row"))
    return numbered.join(winners, "_row", "left_semi").drop("_row")

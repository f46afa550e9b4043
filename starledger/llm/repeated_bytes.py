"""Long byte strings that occur more than once, found by merging the
Burrows-Wheeler transforms of shards of the corpus.

A string of ``length`` bytes is told by an anchor: of the short grams inside
it, the one with the smallest hash. Equal strings have equal anchors, so the
text around every anchor that occurs twice goes to the anchor's task, and all
other text stays where it is. There the pieces are transformed shard by shard,
and the shards are interleaved. Equal pieces count as one; only the different
ones around an anchor have to fit into its task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.texts import byte_values, flat_bytes, keeps_columns, span_hashes, steps, text_key, whole_text
from starledger.session import ensure_checkpoint_dir, new_work_dir, ship_package

GRAM = 64  # bytes of an anchor
END = 0xFF  # ends a piece; no UTF-8 text holds this byte
SHARD_BYTES = 14_000  # bytes that are transformed together
# Bytes that are interleaved together, unless one anchor has more. So few have
# block numbers of 16 bits, which halves the sorting, and stay in the processor's cache.
MERGE_BYTES = 56_000

_PLACES = "doc_id long, text_key long, anchor long, start int, starts int"


def _window_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key of every run of ``width`` keys."""
    blocks = -(-len(keys) // width)
    padded = np.full(blocks * width, np.iinfo(keys.dtype).max, keys.dtype)
    padded[: len(keys)] = keys
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_pieces(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """``text, anchor, start, starts`` of all pieces: runs of neighbouring string
    starts that share an anchor. A text shorter than ``length`` has none."""
    content, bounds = flat_bytes(texts)
    if len(content) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    at = np.arange(len(content) - GRAM + 1)
    hashes = span_hashes(byte_values(content), at, at + GRAM)
    place_bits = np.uint64(len(content).bit_length())
    keys = hashes >> place_bits << place_bits | at.astype(np.uint64)  # of equal hashes the first wins
    least = (_window_minimum(keys, length - GRAM + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(least))
    owner = np.searchsorted(bounds[1:], starts, side="right")
    inside = starts + length <= bounds[1:][owner]
    starts, owner, least = starts[inside], owner[inside], least[inside]
    new = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1]))[: len(starts)])
    counts = np.diff(np.concatenate((new, [len(starts)])))
    return owner[new], hashes[least[new]].view(np.int64), starts[new] - bounds[owner[new]], counts


def _places(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in steps(batch["text"]):
            text, anchor, start, starts = anchored_pieces(texts, length)
            rows = pa.array(text + done)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["text_key"].take(rows), pa.array(anchor), *(pa.array(x.astype(np.int32)) for x in (start, starts))],
                [part.split()[0] for part in _PLACES.split(", ")],
            )
            done += len(texts)


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """Rows by key, equal keys in their old order: a counting pass for every 16 bits."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    if len(keys) <= 1 << 16:  # blocks are numbered through, so none has a higher number
        return order
    return order[np.argsort((keys >> 16).astype(np.uint16)[order], kind="stable")]


def refine(first: np.ndarray, back: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave suffixes by their first ``length`` bytes.

    ``first`` has each suffix's first byte and ``back`` the suffix that is one
    byte longer. Returns the suffixes in order and the block of each; suffixes
    of a block share ``length`` bytes. No suffix is compared: taken in the
    order of what follows, each falls into the block of what it starts with.
    """
    order = np.argsort(first, kind="stable").astype(np.int32)
    step = (order, first.astype(np.int32), back)

    def joined(head: tuple, tail: tuple) -> tuple:
        _, head_block, head_back = head
        tail_order, tail_block, tail_back = tail
        longer = head_back[tail_order]
        sort = _stable_order(head_block[longer])
        order, follows = longer[sort], tail_block[tail_order[sort]]
        starts = head_block[order]
        fresh = np.concatenate(([0], (starts[1:] != starts[:-1]) | (follows[1:] != follows[:-1])))
        block = np.empty(len(order), np.int32)
        block[order] = np.cumsum(fresh)
        return order, block, head_back[tail_back]

    known = step
    for bit in bin(length)[3:]:  # lengths double, and grow by one where the bit is set
        known = joined(known, known)
        if bit == "1":
            known = joined(step, known)
    return known[0], known[1]


def transform(pieces: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of distinct pieces, and the piece of each
    end mark in suffix order. No piece may be longer than ``2 * length - 1``."""
    content = np.frombuffer(b"".join(p + bytes([END]) for p in pieces), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    back = np.arange(-1, len(content) - 1, dtype=np.int32)
    back[np.concatenate(([0], ends[:-1] + 1))] = ends
    order, _ = refine(content, back, 2 * length)
    marks = order[content[order] == END]
    return content[back[order]], np.searchsorted(ends, marks)


def merged_repeats(shards: Sequence[tuple[np.ndarray, np.ndarray]], sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``piece, offset`` of all strings of ``length`` bytes that occur at more
    than one place in the transformed ``shards``, whose pieces are numbered
    through; ``sizes`` has the pieces' lengths."""
    back, first, marks, owners, rows, pieces = [], [], [], [], 0, 0
    for bwt, owner in shards:
        order = np.argsort(bwt, kind="stable")
        own = np.empty(len(bwt), np.int32)
        own[order] = np.arange(rows, rows + len(bwt), dtype=np.int32)
        back.append(own)
        first.append(bwt[order])
        marks.append(rows + np.arange(len(bwt) - len(owner), len(bwt)))
        owners.append(owner + pieces)
        rows, pieces = rows + len(bwt), pieces + len(owner)
    back, first, now, owner = (np.concatenate(x) for x in (back, first, marks, owners))
    _, block = refine(first, back, length)
    common = np.bincount(block)[block] > 1
    found = []
    left = sizes[owner]
    while len(now):  # walk all pieces from their ends to their starts at once
        now, left = back[now], left - 1
        hit = common[now] & (left + length <= sizes[owner])
        found.append((owner[hit], left[hit]))
        go_on = left > 0
        now, left, owner = now[go_on], left[go_on], owner[go_on]
    return tuple(np.concatenate([f[i] for f in found]) for i in (0, 1)) if found else (np.zeros(0, int),) * 2


def _spans(rows: Sequence[tuple[bytes, int, int]]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.int32(), pa.int32())
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["piece_id", "from", "to"])


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of each piece; pieces come ordered by anchor.

    A piece with copies repeats from end to end. Where all pieces of an anchor
    are copies of one, nothing is left to compare; others are transformed."""
    shards: list = []
    ids: list[bytes] = []
    sizes: list[int] = []

    def merged() -> pa.RecordBatch:
        piece, offset = merged_repeats(shards, np.array(sizes), length)
        place = np.sort(piece * (4 * length) + offset)
        fresh = np.concatenate(([True], np.diff(place) != 1))[: len(place)]
        last = np.concatenate((fresh[1:], [True]))[: len(place)]
        found = zip((place[fresh] // (4 * length)).tolist(), (place[fresh] % (4 * length)).tolist(), (place[last] % (4 * length)).tolist())
        rows = [(ids[i], first, final + length) for i, first, final in found]
        shards.clear(), ids.clear(), sizes.clear()
        return _spans(rows)

    rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("anchor", "piece_id", "piece", "copies"))))
    waiting: list[bytes] = []
    held, copied = 0, []
    for _, group in groupby(rows, key=itemgetter(0)):
        own = list(group)
        copied += [(piece_id, 0, len(piece)) for _, piece_id, piece, copies in own if copies > 1]
        if len(copied) >= 10_000:
            yield _spans(copied)
            copied = []
        for _, piece_id, piece, _ in own if len(own) > 1 else ():
            ids.append(piece_id), sizes.append(len(piece)), waiting.append(piece)
            held += len(piece)
            if held >= SHARD_BYTES:
                shards.append(transform(waiting, length))
                waiting, held = [], 0
        if sum(len(bwt) for bwt, _ in shards) + held >= MERGE_BYTES:
            if waiting:
                shards.append(transform(waiting, length))
                waiting, held = [], 0
            yield merged()
    if waiting:
        shards.append(transform(waiting, length))
    if shards:
        yield merged()
    yield _spans(copied)


def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merged spans, and the bytes of each text outside them."""
    removed, kept = [], []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        merged: list[list[int]] = []
        for start, end in sorted((s["from"], s["to"]) for s in own or ()):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        edges = [0, *(x for span in merged for x in span), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"start": a, "end": b} for a, b in merged])
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.StructArray.from_arrays([pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())], ["removed", "kept"])


@keeps_columns
def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``removed``, the spans (bytes of the UTF-8 text, end
    exclusive) covered by a string of ``length`` bytes that also starts anywhere
    else, and ``kept``, the other bytes.

    All occurrences go, the first one too; overlapping ones count, and so do
    those in the same text. Strings do not cross documents. A null text is
    empty; texts shorter than ``length`` stay whole; of repeated rows long
    enough nothing is kept; an empty table stays empty. Existing columns of the
    two names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    key = (F.col("doc_id").cast("long").alias("_id"), text_key().alias("_key"))
    texts = docs.select(*key, whole_text().alias("text"))
    path = f"{new_work_dir(spark, 'anchors')}/places"
    texts.toDF("doc_id", "text_key", "text").mapInArrow(lambda b: _places(b, length), _PLACES).write.parquet(path)
    places = spark.read.parquet(path)
    # Written, so that the join has an exchange on both sides and a very common
    # anchor can be split over tasks.
    shared = places.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    wanted = places.join(shared, "anchor").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "start", "starts")).alias("places")
    )
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))
    content = F.encode("text", "UTF-8")
    pieces = texts.join(wanted, same).select("_id", "_key", content.alias("content"), F.explode("places").alias("at")).select(
        "_id", "_key", "at.anchor", "at.start", F.substring("content", F.col("at.start") + 1, F.col("at.starts") + (length - 1)).alias("piece")
    ).withColumn("piece_id", F.unhex(F.sha2("piece", 256)))
    # Equal pieces meet once, with their number; only different ones are compared.
    path = f"{new_work_dir(spark, 'pieces')}/pieces"
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    distinct = pieces.groupBy("anchor", "piece_id", "piece").agg(F.count("*").alias("copies"))
    repeats = distinct.repartition("anchor").sortWithinPartitions("anchor", "piece_id").mapInArrow(
        lambda b: _repeats(b, length), "piece_id binary, `from` int, `to` int"
    )
    spans = pieces.select("_id", "_key", "start", "piece_id").join(repeats, "piece_id").groupBy(
        F.col("_id").alias("_doc"), F.col("_key").alias("_text_key")
    ).agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("_spans"))

    def cut(content: pa.Array, spans: pa.Array) -> pa.Array:
        return _cut_out(content, spans)

    cut.__annotations__ = {"content": pa.Array, "spans": pa.Array, "return": pa.Array}
    apply = F.arrow_udf(cut, "removed array<struct<start:int,end:int>>, kept binary").asNondeterministic()
    here = docs.drop("removed", "kept").withColumns({"_id": key[0], "_key": key[1]})
    joined = here.join(spans, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("_text_key")), "left")
    done = joined.withColumn("_cut", apply(F.encode(whole_text(), "UTF-8"), F.col("_spans")))
    return done.withColumns({"removed": F.col("_cut.removed"), "kept": F.col("_cut.kept")}).select(
        *[c for c in docs.columns if c not in ("removed", "kept")], "removed", "kept"
    )

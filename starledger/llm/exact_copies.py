"""Exact duplicates: equal texts meet in compressed radix tries whose terminal
nodes name the row that stays."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.texts import keeps_columns, numbered_rows, whole_text
from starledger.session import ship_package

# Bytes of text that one trie may hold before it is emptied.
TRIE_BYTES = 24 << 20

# Rows of a batch that are held as Python objects at a time.
SLICE_ROWS = 256

_OWNERS = "digest binary, n_bytes long, content binary, owner_id long, owner_row long, copies long"


class _Node:
    """An edge label and what follows it; ``entry`` is set where a text ends."""

    __slots__ = ("label", "branches", "entry")

    def __init__(self, label: bytes, entry: list | None = None):
        self.label, self.branches, self.entry = label, {}, entry


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``text[at:]``."""
    if text.startswith(label, at):
        return len(label)
    return len(os.path.commonprefix((label, text[at : at + len(label)])))


class RadixTrie:
    """Byte strings with shared prefixes stored once; each holds the largest
    (or smallest) identifier and the number of its copies."""

    def __init__(self, largest: bool):
        self.pick = max if largest else min
        self.root, self.size = _Node(b""), 0

    def add(self, text: bytes, digest: bytes, owner: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.branches.get(text[at])
            if child is None:
                child = node.branches[text[at]] = _Node(text[at:])
                self.size += len(text) - at
                node = child
                break
            common = _shared(child.label, text, at)
            if common < len(child.label):
                upper = _Node(child.label[:common])
                child.label = child.label[common:]
                upper.branches[child.label[0]] = child
                node.branches[text[at]] = child = upper
            node, at = child, at + common
        if node.entry is None:
            node.entry = [digest, owner, copies]
            self.size += 100
        else:
            known = [x for x in (node.entry[1], owner) if x is not None]
            node.entry[1] = self.pick(known) if known else None
            node.entry[2] += copies

    def drain(self) -> Iterator[tuple[bytes, list]]:
        """Every text with its entry; the trie is empty afterwards."""
        waiting, self.root, self.size = [(b"", self.root)], _Node(b""), 0
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.entry is not None:
                yield text, node.entry
            waiting += [(text, child) for child in node.branches.values()]


def _merge(batches: Iterator[pa.RecordBatch], largest: bool, sort_key: bool) -> Iterator[pa.RecordBatch]:
    """One row per distinct text seen. With ``sort_key`` the rows come ordered
    by length and digest, so a trie whose last text is finished can leave
    memory; without it, a text may come out once for each full trie."""
    trie, last = RadixTrie(largest), None

    def out() -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for text, (digest, (wins, owner_id, row), copies) in trie.drain():
            rows.append((digest, len(text), text, owner_id if wins == largest else None, row, copies))
            held += len(text)
            if held > 4 << 20 or len(rows) >= 10_000:
                yield _rows(rows)
                rows, held = [], 0
        if rows:
            yield _rows(rows)

    for batch in (whole.slice(at, SLICE_ROWS) for whole in batches for at in range(0, whole.num_rows, SLICE_ROWS)):
        columns = (batch[c].to_pylist() for c in ("digest", "content", "owner_id", "owner_row", "copies"))
        for digest, text, owner_id, row, copies in zip(*columns):
            if trie.size > TRIE_BYTES and (not sort_key or digest != last):
                yield from out()
            # A missing id loses to any other; the row breaks ties.
            trie.add(text, digest, ((owner_id is not None) == largest, owner_id or 0, row), copies)
            last = digest
    yield from out()
    pa.default_memory_pool().release_unused()  # workers outlive their task


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = [part.split()[0] for part in _OWNERS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


@keeps_columns
def exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are; a null text equals the empty one. Of
    equal texts one row stays, with the largest (or smallest) ``doc_id``; a row
    whose ``doc_id`` is null stays only where all its copies lack one, and of
    rows that repeat the winning ``doc_id`` any one stays. An empty table gives an empty one. Existing columns of the four
    names are replaced.

    Copies inside a partition collapse in a trie first, so the shuffle carries
    each distinct text once per partition, however often it occurs. Texts then
    meet by length and digest; Spark's sort spills to disk and hands each trie
    one range of them at a time.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    ship_package(docs.sparkSession)
    largest = keep == "largest"
    digest = F.unhex(F.sha2(whole_text(), 256))
    numbered = numbered_rows(docs.drop("keep_id", "group_size", "kept", "text_sha256"))
    rows = numbered.select(
        digest.alias("digest"), F.encode(whole_text(), "UTF-8").alias("content"),
        F.col("doc_id").cast("long").alias("owner_id"), F.col("_row").alias("owner_row"), F.lit(1).cast("long").alias("copies"),
    )
    local = rows.mapInArrow(lambda batches: _merge(batches, largest, False), _OWNERS)
    owners = (
        local.repartition("n_bytes", "digest")
        .sortWithinPartitions("n_bytes", "digest")
        .mapInArrow(lambda batches: _merge(batches, largest, True), _OWNERS)
        .select(
            F.col("digest").alias("_digest"), F.col("owner_row").alias("_keep_row"),
            F.col("owner_id").alias("keep_id"), F.col("copies").alias("group_size"),
        )
    )
    joined = numbered.withColumn("_digest", digest).join(owners, "_digest")
    return joined.withColumn("kept", F.col("_row") == F.col("_keep_row")).withColumn(
        "text_sha256", F.lower(F.hex("_digest"))
    ).drop("_digest", "_row", "_keep_row")

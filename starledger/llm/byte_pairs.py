"""Byte-level byte-pair encoding and decoding with a given vocabulary.

The merges of all distinct words of a run of texts are replayed together: an
index from merge rank to word positions names every place where the next merge
applies, and a merge touches only its neighbours.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.texts import flat_bytes, text_function

# How the vocabulary expects a text to be cut into words.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Distinct words whose encoding a task remembers before it starts afresh.
REMEMBERED_WORDS = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of ``base64(token) rank`` lines on this machine; tasks
    get the table with their code."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def pair_ranks(ranks: Mapping[bytes, int]) -> dict[int, int]:
    """Every pair of tokens that merges into a token, as ``left << 32 | right``,
    with the rank of the merge, which is also the id of the new token."""
    found = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                found[left << 32 | right] = rank
    return found


def replay_merges(words: Sequence[bytes], single: np.ndarray, pairs: Mapping[int, int]) -> list[bytes]:
    """Packed token ids of each word (none empty): the lowest-ranked pair merges
    first, the leftmost of equal ones. ``single`` has the ids of the 256 bytes."""
    if not words:
        return []
    ends = np.cumsum([len(w) for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    first = single[np.frombuffer(b"".join(words), np.uint8)]
    after, before = np.arange(1, len(first) + 1), np.arange(-1, len(first) - 1)
    after[ends - 1] = before[starts] = -1  # no neighbour beyond a word
    tokens, after, before = first.tolist(), after.tolist(), before.tolist()

    places: dict[int, list[int]] = {}  # merge rank -> positions of the left token
    for at, key in enumerate((first[:-1] << 32 | first[1:]).tolist()):
        if after[at] >= 0 and (rank := pairs.get(key)) is not None:
            places.setdefault(rank, []).append(at)
    waiting = list(places)
    heapify(waiting)

    def note(at: int, rank: int | None) -> None:
        if rank in places:
            places[rank].append(at)
        elif rank is not None:
            places[rank] = [at]
            heappush(waiting, rank)

    while waiting:
        rank = heappop(waiting)
        todo = sorted(places.pop(rank, ()))
        for done, at in enumerate(todo, 1):
            gone = after[at]
            if gone < 0 or tokens[at] < 0 or pairs.get(tokens[at] << 32 | tokens[gone]) != rank:
                continue  # an earlier merge took one of the two
            tokens[at], tokens[gone] = rank, -1
            right = after[at] = after[gone]
            left = before[at]
            to_right = to_left = None
            if right >= 0:
                before[right] = at
                note(at, to_right := pairs.get(rank << 32 | tokens[right]))
            if left >= 0:
                note(left, to_left := pairs.get(tokens[left] << 32 | rank))
            if (to_right is not None and to_right < rank) or (to_left is not None and to_left < rank):
                for later in todo[done:]:  # the new pair goes first; the rest of this rank waits
                    note(later, rank)
                break
    final = np.array(tokens)
    cuts = [0, *(np.cumsum(np.add.reduceat(final >= 0, starts, dtype=np.int64)) * 4).tolist()]
    packed = final[final >= 0].astype("<u4").tobytes()
    return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


class Encoder:
    """Texts to packed token ids; remembers the words it has encoded."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks, self.pairs = ranks, pair_ranks(ranks)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        split = regex.compile(SPLIT_PATTERN).findall
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known, cut = self.known, [split(t) for t in texts.to_pylist()]
        merged = {}
        for word in set().union(*cut) - known.keys():
            data = word.encode()
            if (whole := self.ranks.get(data)) is None:
                merged[word] = data
            else:
                known[word] = whole.to_bytes(4, "little")
        known.update(zip(merged, replay_merges(list(merged.values()), self.single, self.pairs)))
        return pa.array([b"".join([known[w] for w in words]) for words in cut], pa.binary())


class Decoder:
    """Packed token ids to the bytes they stand for."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.tokens = pa.array(ranks, pa.large_binary())
        self.place = np.zeros(max(ranks.values()) + 1, np.int64)
        self.place[list(ranks.values())] = np.arange(len(ranks))

    def __call__(self, packed: pa.Array) -> pa.Array:
        content, bounds = flat_bytes(packed)
        tokens = self.tokens.take(pa.array(self.place[np.ascontiguousarray(content).view("<u4")]))
        _, ends, data = tokens.buffers()
        # The tokens lie one after another; only where texts end is kept.
        cuts = np.frombuffer(ends, np.int64)[bounds // 4] if len(tokens) else np.zeros(len(bounds), np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(packed), [None, pa.py_buffer(cuts), data]).cast(pa.binary())


def encode_texts(docs: DataFrame, vocabulary: str, into: str = "token_ids") -> DataFrame:
    """``docs`` with the binary column ``into``: the token ids of each whole
    text as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. Strings that look like special tokens
    are ordinary text. Equal texts have equal ids, an empty table stays empty,
    and a column already named ``into`` is replaced. ``vocabulary`` is a file
    of base64 tokens and their ranks that holds all 256 single bytes.
    """
    encode = text_function(docs.sparkSession, Encoder(read_ranks(vocabulary)), "binary")
    return docs.withColumn(into, encode(F.col("text")))


def decode_tokens(docs: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the binary column ``into``: the bytes that the packed
    token ids stand for; null ids decode to no bytes."""
    decode = text_function(docs.sparkSession, Decoder(read_ranks(vocabulary)), "binary")
    return docs.withColumn(into, decode(F.col(ids)))

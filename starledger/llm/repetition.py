"""Quality rules: how much of a text lies inside repeated n-grams and lines."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.texts import SEPARATORS, byte_values, flat_bytes, span_hashes, text_function

_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionRules:
    """Limits that a text must keep.

    The n-gram limits are shares of the characters in words that may lie
    inside an n-gram of that many words that occurs twice or more. They lie
    below ``max_repeat_words``, as words in a repeated n-gram count towards that
    too, and just above what clean documents reach.
    """

    min_words: int = 50
    max_repeat_words: float = 0.5
    ngram_limits: dict[int, float] = field(default_factory=lambda: {5: 0.45, 7: 0.44, 10: 0.43})
    max_line_share: float = 0.23
    max_symbols_per_word: float = 0.25


SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_ngram_share array<double>, base_failed boolean, kept boolean, too_many_symbols boolean"
)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def measure(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    """Repetition figures and the verdict for each text."""
    n = len(texts)
    content, bounds = flat_bytes(texts)
    values = byte_values(content)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums

    def per_text(sums: np.ndarray) -> np.ndarray:
        return sums[bounds[1:]] - sums[bounds[:-1]]

    solid = ~_SEPARATOR[content]
    chars = total(solid & ((content & 0xC0) != 0x80))
    edge = np.zeros(len(content) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate(([False], solid[:-1]))))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate((solid[1:], [False])))) + 1
    owner = np.searchsorted(bounds[1:], starts, side="right")
    n_words = np.bincount(owner, minlength=n)
    word_chars = per_text(chars)
    words = span_hashes(values, starts, ends)
    letters = chars[ends] - chars[starts]

    def in_repeats(size: int) -> np.ndarray:
        """Words inside a window of ``size`` words that its text holds twice or more."""
        if len(words) < size:
            return np.zeros(len(words), bool)
        first = np.arange(len(words) - size + 1)
        first = first[owner[first] == owner[first + size - 1]]
        keys = span_hashes(words, first, first + size) + owner[first].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        hit = first[_repeated(keys)[0]]
        change = np.zeros(len(words) + 1, np.int64)
        change[hit] += 1
        change[hit + size] -= 1
        return np.cumsum(change)[:-1] > 0

    repeat_words = np.bincount(owner, in_repeats(3), n).astype(np.int64)
    filled = np.maximum(word_chars, 1)
    shares = np.stack([np.bincount(owner, in_repeats(k) * letters, n) / filled for k in rules.ngram_limits], axis=1)

    breaks = np.flatnonzero(content == 10)
    line_starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)))
    line_ends = np.sort(np.concatenate((breaks, bounds[1:])))
    line_chars = chars[line_ends] - chars[line_starts]
    line_starts, line_ends, line_chars = (x[line_chars > 0] for x in (line_starts, line_ends, line_chars))
    line_owner = np.searchsorted(bounds[1:], line_starts, side="right")
    keys = span_hashes(values, line_starts, line_ends) + line_owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    again = _repeated(keys)[1]
    dup_lines = np.bincount(line_owner, again, n).astype(np.int64)
    line_share = np.bincount(line_owner, again * line_chars, n) / filled

    symbols = per_text(total(_SYMBOL[content]))
    failed = (n_words < rules.min_words) | (repeat_words > rules.max_repeat_words * n_words)
    fine = (shares <= np.array(list(rules.ngram_limits.values()))).all(axis=1) & (line_share <= rules.max_line_share)
    crowded = symbols > rules.max_symbols_per_word * n_words
    share_lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * shares.shape[1], shares.ravel())
    columns = (n_words, word_chars, symbols, dup_lines, repeat_words, line_share, share_lists, failed, fine & ~failed, crowded)
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def repetition_rules(docs: DataFrame, rules: RepetitionRules | None = None, into: str = "rules") -> DataFrame:
    """``docs`` with a struct column ``into`` of repetition figures and the
    verdict ``kept``, which depends on length and repetition alone;
    ``too_many_symbols`` marks markup and similar junk.

    Words are separated by spaces and ASCII controls; lines by line feeds.
    Rolling hashes of the words give every n-gram's hash in one pass, so long
    texts cost no more per byte than short ones. A null text counts as empty;
    an empty or very short text fails the length rule. Every row is judged on
    its own: repeated rows get equal results and an empty table stays empty.
    A column already named ``into`` is replaced.
    """
    judge = text_function(docs.sparkSession, partial(measure, rules=rules or RepetitionRules()), SCHEMA)
    return docs.withColumn(into, judge(F.col("text")))

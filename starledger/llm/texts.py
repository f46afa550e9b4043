"""Shared handling of text columns: Arrow-backed column functions and a
vectorised view of many texts as one byte array."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import new_work_dir, ship_package

# The word separators: space and the ASCII controls tab to carriage return.
# Unicode spaces such as U+00A0 belong to words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEPARATORS = b" \t\n\x0b\x0c\r"

# Bytes of text that one vectorised step looks at. A longer text is a step of
# its own; texts are never cut.
STEP_BYTES = 1 << 19


def whole_text(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str = "text") -> Column:
    """A 64-bit hash that tells texts apart where ``doc_id`` does not."""
    return F.xxhash64(whole_text(column))


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let the table's own columns that start with an underscore pass through an
    operator whose working columns have such names."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        prefix = "own"
        while any(c.lower().startswith(prefix) for c in docs.columns):
            prefix += "_"
        aside = {c: prefix + c for c in docs.columns if c.startswith("_")}
        found = operator(docs.withColumnsRenamed(aside), *args, **options)
        return found.withColumnsRenamed({hidden: c for c, hidden in aside.items()})

    return run


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_row`` that tells all rows apart, equal ones too.

    The rows are written to the shared work folder first: numbers would change
    if they were given again.
    """
    path = f"{new_work_dir(docs.sparkSession, 'rows')}/rows"
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    return docs.sparkSession.read.schema(numbered.schema).parquet(path)


def word_count(column: str = "text") -> Column:
    """Number of words of a text; 0 for a null or empty one."""
    return F.size(F.filter(F.split(whole_text(column), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")


def steps(texts: pa.Array, limit: int = STEP_BYTES) -> Iterator[pa.Array]:
    """Split an array of texts into runs of about ``limit`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, end - start)
        start = end


def text_function(spark: SparkSession, work: Callable[[pa.Array], pa.Array], schema: str):
    """A column function that applies ``work`` to whole texts (or binary
    values), many at a time.

    ``work`` gets an array without nulls and returns one value per text. The
    function is marked nondeterministic only to keep the optimiser from
    evaluating it once in a filter and again in a projection.
    """
    ship_package(spark)

    def run(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
        done = [work(part) for part in steps(texts)]
        found = pa.concat_arrays(done) if done else work(texts)
        pa.default_memory_pool().release_unused()  # workers outlive their task
        return found

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, schema).asNondeterministic()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts (or binary values) as one byte array and the n + 1 bounds
    between them."""
    texts = texts.cast(pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


_ODD = 0x9E3779B97F4A7C15  # an odd multiplier with well-mixed bits (2^64 / golden ratio)
_BYTE_VALUES = np.random.default_rng(42).integers(1, 2**63, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..size of the multiplier and of its inverse, modulo 2^64."""
    both = []
    for base in (_ODD, pow(_ODD, -1, 2**64)):
        factors = np.full(size + 1, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every span, by rolling sums.

    Equal spans have equal hashes wherever they stand; the cost does not
    depend on the spans' lengths.
    """
    powers, inverse = _powers(1 << max(10, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * inverse[starts]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def byte_values(content: np.ndarray) -> np.ndarray:
    """The numbers that stand for bytes in :func:`span_hashes`."""
    return _BYTE_VALUES[content]


_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))


def word_bounds(content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of :func:`flat_bytes` starts and ends, and which text
    each text's words begin at (n + 1 places in the list of words)."""
    solid = ~_SEPARATOR[content]
    edge = np.zeros(len(content) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate(([False], solid[:-1]))))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate((solid[1:], [False])))) + 1
    return starts, ends, np.searchsorted(starts, bounds)

"""Documents built for the operator tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from ``(doc_id, text)`` or ``(doc_id, text, source)``."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences; equal seeds give equal texts."""

    def write(words, seed):
        pick = random.Random(seed)
        out = []
        for i in range(words):
            word = "".join(pick.choice("bdfklmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))
            out.append(word + ("." if i % 11 == 10 else ""))
        return " ".join(out)

    return write


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Null ids, texts and sources, empty and blank texts, repeated rows, a very
    long text, and one id with two texts."""
    same = prose(80, 1)
    return [
        (1, same, "a"), (2, same, None), (2, same, None), (3, None, "b"), (4, "", "b"), (5, " \t\n", "b"), (None, same, None),
        (None, None, None), (6, "x", "a"), (7, prose(60_000, 2), "a"), (8, prose(90, 3), "a"), (8, prose(90, 4), "c"), (9, "é\u00a0ü 漢字", "c"),
    ]

"""Periodic runs against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starledger.llm.periodic_runs import find_runs, list_runs, periodic_runs, strongest_run


def _brute_force(words, min_words):
    """Every longest stretch that keeps a period, under its smallest one."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(min_words, 3 * q):
                found.setdefault((start, i), q)
    return sorted((start, end, q) for (start, end), q in found.items())


def _repetitive(pick, longest):
    """Random words, mostly with a stretch of a random period."""
    words = [pick.randint(0, pick.choice([0, 1, 2, 50])) for _ in range(pick.randint(0, longest))]
    if words and pick.random() < 0.7:
        a = pick.randrange(len(words))
        q = pick.randint(1, max(1, (len(words) - a) // 3))
        for i in range(a + q, len(words) - pick.randint(0, 3)):
            words[i] = words[i - q]
    return words


def test_runs_match_brute_force():
    pick = random.Random(1)
    for _ in range(800):
        least, texts = pick.choice([1, 3, 6, 24]), [_repetitive(pick, 60) for _ in range(pick.randint(1, 4))]
        first = np.cumsum([0] + [len(t) for t in texts])
        words = np.array([w for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        want = [(s + at, e + at, q) for t, at in zip(texts, first.tolist()) for s, e, q in _brute_force(t, least)]
        assert [tuple(r) for r in find_runs(words, first, least).tolist()] == want


def test_texts_keep_one_period_of_each_run(make_docs, odd_rows):
    pick = random.Random(2)
    made = [(100 + i, "\n ".join(map(str, _repetitive(pick, 200))), "a") for i in range(30)]
    rows = [r for r in odd_rows if r[0] != 7] + made + made[:2]
    want = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _brute_force(words, 24)
        dropped = {i for s, e, q in runs for i in range(s + q, e)}
        best = max(runs, key=lambda r: ((r[1] - r[0]) / r[2], -r[0], -r[2]), default=None)
        lines = "".join(f"{s},{e - s},{q}\n" for s, e, q in runs)
        want.append((doc_id, lines, " ".join(w for i, w in enumerate(words) if i not in dropped), best and (best[0], best[1] - best[0], best[2])))
    found = periodic_runs(make_docs(rows)).select("doc_id", list_runs(), "collapsed", strongest_run()).collect()
    assert sorted(((a, b, c, d and tuple(d)) for a, b, c, d in found), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("text", ["a " * 200_000, "a b a " * 60_000])
def test_one_long_run_is_found_once(make_docs, text):
    row = periodic_runs(make_docs([(1, text)])).first()
    size = len(text.split())
    assert [tuple(r) for r in row.runs] == [(0, size, len(set(text.split())) * 2 - 1)]


def test_no_documents_and_clashing_columns(make_docs):
    assert periodic_runs(make_docs([])).count() == 0
    docs = make_docs([(1, "x " * 30)]).selectExpr("*", "1 as runs", "2 as found", "3 as `found_`", "4 as start")
    row = periodic_runs(docs).first()
    assert (row.collapsed, row.found, row["found_"], row.start) == ("x", 2, 3, 4)

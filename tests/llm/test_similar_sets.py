"""Texts that share most of their shingles, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starledger.llm import similar_sets
from starledger.llm.similar_sets import estimated_similarity, link_around_hub, registers, similar_texts


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _groups(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return group


def _expected(rows, size, percent):
    sets = [_shingles(t, size) for _, t, *_ in rows]
    group = _groups(sets, percent)
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), lowest[g], r[0] == lowest[g]) for r, s, g in zip(rows, sets, group)), key=repr)


def _edited(pick, words, changes):
    words = list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(40)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [4096, 7])
def test_groups_match_brute_force(make_docs, odd_rows, prose, monkeypatch, block):
    # Many copies of two texts, most of them too far from each other to be linked.
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", block)
    pick = random.Random(3)
    rows = [r for r in odd_rows if r[0] != 7]
    for base in (prose(120, 20).split(), prose(40, 21).split()):
        rows += [(100 + len(rows), _edited(pick, base, pick.randint(0, 9))) for _ in range(60)]
    rows += [(500 + i, prose(pick.randint(1, 9), i % 20)) for i in range(40)]
    pick.shuffle(rows)
    for size, percent in ((3, 85), (5, 80)):
        got = similar_texts(make_docs(rows), size, percent).collect()
        assert sorted(map(tuple, got), key=repr) == _expected(rows, size, percent)


def test_links_from_differences_join_what_brute_force_joins():
    pick = random.Random(4)
    for _ in range(60):
        base = set(range(pick.randint(5, 60)))
        near = [set(pick.sample(sorted(base), pick.randint(len(base) // 2, len(base)))) | {pick.randrange(60, 75) for _ in range(pick.randint(0, 9))} for _ in range(30)]
        hub = pick.choice(near) if pick.random() < 0.5 else {*range(100, 150)}
        linked = np.array([100 * len(s & hub) >= 85 * len(s | hub) for s in near])
        links = link_around_hub(np.array([len(s) for s in near]), linked, [np.array(sorted(s ^ hub), np.uint64) for s in near], 85)
        assert all(100 * len(near[a] & near[b]) >= 85 * len(near[a] | near[b]) for a, b in links)
        want = _groups([*near, hub], 85)
        group = [len(near) if x else i for i, x in enumerate(linked)] + [len(near)]
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        assert len(set(zip(want, group))) == len(set(want)) == len(set(group))


def test_registers_estimate_similarity():
    random_hashes = np.random.default_rng(6).integers(0, 2**63, 30_000, np.uint64) * np.uint64(2)
    for size in (20, 300, 10_000):
        for share in (0.0, 0.5, 0.85, 1.0):
            shared = round(size * 2 * share / (1 + share))
            errors = []
            for at in range(0, 30_000 - 2 * size + 1, max(size, 500)):
                a, b = random_hashes[at : at + size], random_hashes[at + size - shared : at + 2 * size - shared]
                errors.append(estimated_similarity(registers(a), registers(b), size, size) - shared / (2 * size - shared))
            assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.17


def test_no_documents_are_similar(make_docs):
    assert similar_texts(make_docs([])).count() == 0
    assert [tuple(r) for r in similar_texts(make_docs([(1, None), (2, "")])).collect()] == [(1, 0, 1, True), (2, 0, 2, True)]

"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from starledger.llm.components import smallest_reachable
from starledger.llm.exact_copies import RadixTrie, exact_copies
from starledger.llm.near_copies import keep_one_of_each, near_copies, trie_links


def test_trie_counts_copies_and_keeps_the_chosen_id():
    random.seed(5)
    texts = ["".join(random.choice("ab") for _ in range(random.randrange(9))).encode() for _ in range(500)]
    for largest in (True, False):
        trie, want = RadixTrie(largest), defaultdict(list)
        for i, t in enumerate(texts):
            trie.add(t, b"", i, 1)
            want[t].append(i)
        pick = max if largest else min
        assert {t: e[1:] for t, e in trie.drain()} == {t: [pick(i), len(i)] for t, i in want.items()}


def test_exact_copies_keep_the_largest_id(make_docs, odd_rows):
    rows = [(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies(make_docs(odd_rows)).collect()]
    groups = defaultdict(list)
    for doc_id, text, _ in odd_rows:
        groups[text or ""].append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        stays = ids.index(keep)
        want += [(i, keep, len(ids), n == stays, hashlib.sha256(text.encode()).hexdigest()) for n, i in enumerate(ids)]
    assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_a_table_loaded_twice_keeps_one_row_of_each_text(make_docs):
    docs = make_docs([(1, "a"), (2, "b"), (None, "c"), (None, "c")])
    for keep in ("largest", "smallest"):
        kept = exact_copies(docs.union(docs), keep).where("kept").collect()
        assert sorted((r.text, r.doc_id, r.keep_id) for r in kept) == [("a", 1, 1), ("b", 2, 2), ("c", None, None)]


def test_exact_copies_of_nothing_and_with_clashing_columns(make_docs):
    assert exact_copies(make_docs([])).count() == 0
    docs = make_docs([(1, "a"), (2, "a")]).selectExpr("*", "'x' as kept", "1 as digest", "2 as group_size")
    found = exact_copies(docs, keep="smallest").where("kept").collect()
    assert [(r.doc_id, r.group_size) for r in found] == [(1, 2)]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(make_docs, odd_rows, prose):
    rows = odd_rows + [(100 + i, prose(400, 50) + f" tail{i}", "a") for i in range(20)]
    prints = [_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], f"{p:016x}", lowest[g]) for r, p, g in zip(rows, prints, group)]
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in near_copies(make_docs(rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    kept = keep_one_of_each(make_docs(rows))
    assert kept.columns == make_docs([]).columns
    place = {(r[0], r[1]): g for r, g in zip(rows, group)}
    stay = [(place[r.doc_id, r.text], r.doc_id) for r in kept.collect()]
    assert sorted(stay, key=repr) == sorted(lowest.items(), key=repr)


def test_one_row_stays_of_groups_that_share_an_id_and_of_repeated_rows(make_docs, prose):
    first, second = prose(90, 3), prose(90, 4)
    kept = keep_one_of_each(make_docs([(8, first), (8, second), (8, second), (9, first), (None, "x"), (None, "x")])).collect()
    assert sorted(r.text for r in kept) == sorted([first, second, "x"])


def test_no_documents_have_no_near_copies(make_docs):
    assert near_copies(make_docs([])).count() == 0
    assert keep_one_of_each(make_docs([])).count() == 0


def test_trie_walk_finds_every_close_pair():
    random = np.random.default_rng(1)
    base = random.integers(0, 2**63, 100, np.uint64)
    flips = [base ^ (np.uint64(1) << random.integers(0, 64, 100, dtype=np.uint64)) for _ in range(4)]
    prints = np.unique(np.concatenate((base, *flips)))
    for distance in range(4):
        pairs = {tuple(sorted(p)) for p in zip(*(x.tolist() for x in trie_links(prints, distance)))}
        near = np.bitwise_count(prints[:, None] ^ prints) <= distance
        assert pairs == set(zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1)))))


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (-5, 300), (300, -5)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect() if r.node != r.root}
    want = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 60)} | {300: -5}
    assert got == want

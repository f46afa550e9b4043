"""Operators that compare or divide the whole corpus, against brute force."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starledger.llm.mixing import mix_sources, repeat_chosen
from starledger.llm.repeated_bytes import remove_repeated_bytes
from starledger.llm.repeated_passages import repeated_passages, without_passages
from starledger.llm.sharding import balance_shards, least_loaded


def _without_repeats(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        covered = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered.update(range(i, i + length))
        kept.append(bytes(b for i, b in enumerate(t) if i not in covered))
    return kept


def test_repeated_byte_strings(make_docs, odd_rows, prose):
    shared, other = prose(60, 70), prose(40, 71)
    rows = [r for r in odd_rows if r[0] != 7] + [
        (20, prose(30, 72) + shared + prose(9, 73)), (21, shared[3:]), (22, prose(50, 74) + shared[:-2] + other), (23, other + "é" + other),
        (24, "ab" * 200), (25, "z" * 101), (26, "z" * 100 + "y"), (27, shared[:99]), (28, other[:100]),
    ]
    docs = make_docs(rows).withColumn("kept", F.lit(1))
    got = remove_repeated_bytes(docs, length=100).collect()
    texts = [(t or "").encode() for _, t, *_ in rows]
    want = Counter(zip((r[0] for r in rows), texts, _without_repeats(texts, 100)))
    assert Counter((r.doc_id, (r.text or "").encode(), bytes(r.kept)) for r in got) == want
    for r in got:
        text = (r.text or "").encode()
        assert len(text) - len(r.kept) == sum(s.end - s.start for s in r.removed)
    assert remove_repeated_bytes(make_docs([])).count() == 0


def test_repeated_passages_stay_once(make_docs, prose, odd_rows):
    passage = prose(66, 80)  # six sentences
    notice = "All rights reserved."
    rows = [
        (1, f"{prose(33, 81)} {passage} {prose(33, 82)}\n{notice}"), (2, f"{prose(33, 83)} {passage.upper()}\n{notice}"),
        (3, f"{notice}\n{prose(44, 84)}"), (4, f"{prose(5, 85)} {passage} {passage}"),
    ]
    found = repeated_passages(make_docs(rows)).orderBy("doc_id").collect()
    assert [len(r.removed) for r in found] == [0, 1, 0, 1]
    cut = {r.doc_id: r.text[r.removed[0].start : r.removed[0].end] for r in found if r.removed}
    assert cut[2].strip() == f"{passage.upper()}\n{notice}"  # what follows is repeated too
    assert cut[4].strip().endswith(f"{passage.split('. ', 1)[1]} {passage}")
    left = {r.doc_id: r.text for r in without_passages(repeated_passages(make_docs(rows))).collect()}
    assert left[1] == rows[0][1]
    assert left[2] == rows[1][1].replace(cut[2], "")

    odd = repeated_passages(make_docs(odd_rows))
    assert odd.count() == len(odd_rows)
    removed = defaultdict(set)
    for r in odd.collect():
        removed[r.doc_id, r.text].add(len(r.removed))
    same = odd_rows[0][1]
    assert removed[1, same] == {0} and removed[2, same] == {1} and removed[None, same] == {1}
    assert repeated_passages(make_docs([])).count() == 0


def test_repeated_lines_stay_once_however_short(make_docs, prose):
    line, other = prose(9, 90), prose(4, 91)
    texts = [f"{prose(20, 92)}\n{line}\n{other}", f"{line.upper()} \n{prose(20, 93)}\n{line}.\n{other}\nend", f"{prose(6, 94)} {line}\nend", line]
    left = without_passages(repeated_passages(make_docs(list(enumerate(texts))))).orderBy("doc_id").collect()
    assert [r.text for r in left] == [texts[0], f"{prose(20, 93)}\nend", texts[2], ""]
    assert [len(r.removed) for r in left] == [0, 2, 0, 1]


def test_longest_first_scheduling():
    assert least_loaded([("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_shards_are_even_and_keep_equal_texts_together(make_docs, odd_rows, prose):
    rows = [r for r in odd_rows if r[0] != 7] + [(100 + i, prose(20 + i % 50, i)) for i in range(400)]
    got = balance_shards(make_docs(rows), shards=5).collect()
    size = lambda t: len((t or "").encode()) + 16
    crc = lambda t: zlib.crc32((t or "").encode())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((r[0], size(r[1]), crc(r[1])) for r in rows)
    loads, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
    assert set(loads) == set(range(5)) and max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert balance_shards(make_docs([]), 5).count() == 0


def test_mix_meets_its_targets(make_docs, odd_rows, prose):
    rows = [r for r in odd_rows if r[0] != 7] + [(100 + i, prose(30, i), "abcd"[min(3, i % 7)]) for i in range(700)]
    docs = make_docs(rows)
    mixed = mix_sources(docs).cache()
    assert mixed.count() == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, full, budget = {}, set(), 1.5 * sum(sizes.values())
    while len(target) < len(order):  # fill up sources until none is above twice its size
        open_ = [s for s in order if s not in full]
        level = (budget - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not over:
            target = {s: 2 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= over
    found = {r.source: (r.source_size, round(r.target, 6)) for r in mixed.collect()}
    assert found == {s: (sizes[s], round(target[s], 6)) for s in order}
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += r.taken
        assert r.taken == r.copies * r.size <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 90 for s in order)
    key = lambda df: sorted(((r.doc_id, r.text, r.taken) for r in df.collect()), key=repr)
    assert key(mix_sources(docs.repartition(3))) == key(mixed)
    assert repeat_chosen(mixed).count() == sum(r.copies for r in mixed.collect())
    assert mix_sources(make_docs([])).count() == 0


def test_better_texts_are_taken_first(make_docs, prose):
    docs = make_docs([(i, prose(30, i) + (" |||||||||||||||||||||||||||||||" if i % 2 else ""), "a") for i in range(400)])
    taken = {r.doc_id for r in mix_sources(docs, weights=(1,), share=0.3).where("taken > 0").collect()}
    assert sum(i % 2 for i in taken) < 0.35 * len(taken)

"""Operators that look at one text at a time, against plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from starledger.llm.byte_pairs import SPLIT_PATTERN, decode_tokens, encode_texts, read_ranks
from starledger.llm.jobs import vocabulary_path
from starledger.llm.personal_data import PATTERNS, find_personal_data, label_model, list_spans, running_sums
from starledger.llm.quality import fit_quality, score_quality
from starledger.llm.repetition import RepetitionRules, repetition_rules


def _figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_repetition_figures(make_docs, odd_rows, prose):
    line = prose(12, 9)
    rows = odd_rows + [(20, f"{line}\n{line}\n\n \n{line} "), (21, "a b c a b c a b"), (22, "#*$ |<> a&b\r\n%"), (23, prose(60, 8) + f"\n{line}" * 40)]
    docs = make_docs(rows)
    got = repetition_rules(docs.withColumn("rules", docs.doc_id)).select("doc_id", "rules.*").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == Counter((r[0], *_figures(r[1])) for r in rows)
    verdicts = {r.doc_id: (r.base_failed, r.kept) for r in got}
    assert verdicts[1] == (False, True)
    assert verdicts[21] == verdicts[4] == verdicts[3] == verdicts[23] == (True, False)


def test_repeated_long_grams_and_lines_are_rejected_by_their_own_limits(make_docs, prose):
    block = prose(60, 30)
    docs = make_docs([(1, f"{block}\n{prose(130, 31)}\n{block}")])
    row = lambda rules: repetition_rules(docs, rules).select("rules.*").first()
    assert not row(None).base_failed and not row(None).kept
    assert row(RepetitionRules(ngram_limits={5: 0.6}, max_line_share=0.3)).kept
    assert not row(RepetitionRules(max_line_share=1)).kept
    assert 0.4 < row(None).dup_ngram_share[0] < 0.55
    line = prose(36, 32)
    docs = make_docs([(1, f"{line}\n{prose(140, 33)}\n{line}\n{line}")])
    assert not row(RepetitionRules(ngram_limits={5: 1})).base_failed
    assert not row(RepetitionRules(ngram_limits={5: 1})).kept
    assert row(RepetitionRules(ngram_limits={5: 1}, max_line_share=0.35)).kept


def test_encoding_equals_the_library_and_decodes(make_docs, odd_rows):
    rows = odd_rows + [(30, "<|endoftext|> it's\x85\x1c 123４  \n\n end "), (31, "a" * 3000), (32, "​👍🏽 ſtraße\x00"), (33, "abcabcab" * 50)]
    path = vocabulary_path()
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    got = decode_tokens(encode_texts(make_docs(rows), path), path).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert encode_texts(make_docs([]), path).count() == 0


def test_a_low_merge_that_appears_late_goes_first():
    from starledger.llm.byte_pairs import Encoder

    ranks = {bytes([b]): b for b in range(256)} | {b"aba": 256, b"ab": 257, b"abab": 258, b"bab": 259}
    library = tiktoken.Encoding("test", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    encode = Encoder(ranks)
    import pyarrow as pa

    for text in ("abab", "ababab", "aabab", "xababababy", "babab"):
        assert np.frombuffer(encode(pa.array([text]))[0].as_py(), "<u4").tolist() == library.encode_ordinary(text), text


def _personal(text):
    """Spans of each kind by Python's own patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m))


def test_personal_data_spans(make_docs, odd_rows):
    # Invented addresses, numbers and keys.
    texts = [
        "é 漢 mail a.b@c.d.e_x@y.zz or q@w@e.rt, a@b no", "1.2.3.4.5.6.7.8 256.1.1.1 007.000255.1.1 1.2.3", "4111 1111-1111 1111, 4111111111111112 9 4111111111111111",
        "+1 (555) 010-9999. +12 +1234567890123456 ++1 2345678-", "x@y.z" * 40, "+" * 50 + "1 2 3 4 5 6 7 8)))", "7" * 20_000, "ab1 c@d.ef " * 40_000, "a" * 50_000 + "@b.c",
        *[f'so token = "{i:02x}9f3a5c7e1b2d4f6a8c0e1b3d5f7a9c{i:02x}" and password=ab12cd34ef56ab{i:02d}78 on page {i}' for i in range(30)],
    ]
    docs = make_docs(odd_rows + [(100 + i, t) for i, t in enumerate(texts)])
    got = find_personal_data(docs).select("*", list_spans(*PATTERNS).alias("base")).collect()
    assert len(got) == len(odd_rows) + len(texts)
    for r in got:
        assert r.base == _personal(r.text), (r.text or "")[:80]
    assert all(len(r.secret) == 2 for r in got if (r.doc_id or 0) >= 109)
    assert find_personal_data(make_docs([])).count() == 0


def test_secrets_are_believable(make_docs):
    # Invented passwords and keys.
    keys = [f'set token = "{i:02x}9f3a5c7e1b2d4f6a8c0e1b3d5f7a9c{i:02x}" on page {i} of 1200' for i in range(30)]
    words = [f"login with password={w} now" for w in ("correcthorse", "staplebattery", "openthegate")]
    plain = ["order 4000123412341234 came", "ERSCHSCHBERBERTZ is a word", "in utf-8 and covid-19 of 2020", "the password is a word"]
    got = find_personal_data(make_docs(list(enumerate(keys + words + plain)))).orderBy("doc_id").collect()
    found = [[r.text[s.start : s.end] for s in r.secret] for r in got]
    assert all(len(f) == 1 for f in found[:30])
    assert found[30:33] == [["correcthorse"], ["staplebattery"], ["openthegate"]]
    assert found[33:] == [[], [], [], []]


def test_running_sums(spark):
    sizes = [0, 1, 63, 64, 65, 4096, 4097, 300_000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n int").selectExpr("n", "transform(slice(sequence(0, n), 1, n), x -> x % 7) as lengths")
    for r in rows.select("lengths", running_sums(F.col("lengths")).alias("sums")).collect():
        assert r.sums == [0, *np.cumsum(r.lengths).tolist()][: len(r.lengths)]


def test_label_model_trusts_labelers_that_agree():
    votes = [((1, 1, 0), 40), ((0, 0, 1), 50), ((1, 1, 1), 40), ((0, 0, 0), 50), ((1, -1, 0), 5)]
    belief = label_model(votes)
    assert belief[0] > 0.9 and belief[2] > 0.9 and belief[4] > 0.5
    assert belief[1] < 0.1 and belief[3] < 0.1


def test_quality_scores_separate_unseen_texts(spark, make_docs, prose, odd_rows):
    good = [(i, prose(100 + i, i)) for i in range(150)]
    bad = [(1000 + i, " ".join(w + "###" for w in prose(100 + i, 500 + i).split()[: 60 + i])) for i in range(150)]
    docs = make_docs(good + bad)
    labels = spark.createDataFrame([(d, int(d < 1000)) for d, _ in good + bad if d % 3] + [(None, 1), (3, None)], "doc_id long, quality int")
    scorer = fit_quality(docs, labels)
    unseen = {r.doc_id: r.score for r in score_quality(docs, scorer).where("doc_id % 3 = 0").collect()}
    right = [(score >= 0.7) == (d < 1000) for d, score in unseen.items()]
    assert sum(right) / len(right) > 0.95
    odd = score_quality(make_docs(odd_rows), scorer).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    untrained = fit_quality(docs, labels.where("false"))
    assert score_quality(make_docs([]), untrained).count() == 0


def test_quality_gradients_match_differences():
    from starledger.llm.quality import _WEIGHTS, _forward, _gradients

    random = np.random.default_rng(0)
    w = {k: random.normal(0, 0.3, s) for k, s in _WEIGHTS.items()}
    x, bounds, y = random.normal(0, 0.3, (7, _WEIGHTS["embed"][0])), np.array([0, 3, 4, 7]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = _forward(w, x, bounds)["p"]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    for name, slope in _gradients(w, x, bounds, y).items():
        at = (2,) * w[name].ndim if name != "bias" else (0,)
        w[name][at] += 1e-5
        up = loss()
        w[name][at] -= 2e-5
        down = loss()
        w[name][at] += 1e-5
        assert abs((up - down) / 2e-5 - slope[at]) < 1e-6, name


def test_vocabulary_comes_from_the_environment():
    assert vocabulary_path().startswith(os.environ["TOKENIZER_DIR"])

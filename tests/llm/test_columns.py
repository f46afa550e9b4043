"""Extra columns, also ones named like an operator's own, pass through."""

from __future__ import annotations

import pytest

from starledger.llm.byte_pairs import decode_tokens, encode_texts
from starledger.llm.exact_copies import exact_copies
from starledger.llm.jobs import vocabulary_path
from starledger.llm.mixing import mix_sources, repeat_chosen
from starledger.llm.near_copies import keep_one_of_each
from starledger.llm.personal_data import find_personal_data
from starledger.llm.repeated_bytes import remove_repeated_bytes
from starledger.llm.repeated_passages import repeated_passages
from starledger.llm.repetition import repetition_rules
from starledger.llm.sharding import balance_shards

EXTRA = ("digest", "content", "owner_id", "text_key", "spans", "doc", "print", "root", "draw", "range", "unit", "start", "end", "anchor", "piece",
         "places", "cuts", "each", "text_id", "part", "bundle", "value", "copy", "count",
         "_row", "_keep_row", "_digest", "_id", "_key", "_text_key", "_source", "_range", "_doc", "_spans", "_cut", "_text", "_base", "_match",
         "_gap", "_pair", "_from", "_turn", "own_row")

OPERATORS = {
    "exact copies": exact_copies,
    "near copies": keep_one_of_each,
    "repetition": repetition_rules,
    "personal data": find_personal_data,
    "repeated passages": repeated_passages,
    "repeated bytes": remove_repeated_bytes,
    "mix": lambda docs: repeat_chosen(mix_sources(docs)).dropDuplicates(["doc_id"]),
    "byte pairs": lambda docs: decode_tokens(encode_texts(docs, vocabulary_path()), vocabulary_path()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_keep_their_values(make_docs, prose, name):
    docs = make_docs([(i, prose(90, i)) for i in range(3)])
    extra = docs.selectExpr("*", *[f"'{c}' || doc_id as `{c}`" for c in EXTRA])
    got = OPERATORS[name](extra).collect()
    assert sorted(r.doc_id for r in got) == [0, 1, 2]
    assert all(r[c] == f"{c}{r.doc_id}" for r in got for c in EXTRA)


def test_sharding_ignores_other_columns(make_docs, prose):
    extra = make_docs([(i, prose(9, i)) for i in range(3)]).selectExpr("*", "1 as size", "2 as shard", "3 as text_id")
    assert {r.shard for r in balance_shards(extra, 3).collect()} == {0, 1, 2}

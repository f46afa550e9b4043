"""Corpus jobs: each takes a session and the folder of the input tables and
returns one result row per document, with no text in it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.byte_pairs import decode_tokens, encode_texts
from starledger.llm.exact_copies import exact_copies
from starledger.llm.mixing import mix_sources
from starledger.llm.near_copies import near_copies
from starledger.llm.personal_data import PATTERNS, find_personal_data, list_spans
from starledger.llm.quality import fit_quality, held_out, score_quality
from starledger.llm.repeated_bytes import remove_repeated_bytes
from starledger.llm.repeated_passages import repeated_passages
from starledger.llm.repetition import repetition_rules
from starledger.llm.sharding import balance_shards
from starledger.llm.similar_sets import similar_texts
from starledger.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def vocabulary_path() -> str:
    """The multilingual byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def judge_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures of every document and whether it may stay."""
    return repetition_rules(documents(spark, folder)).select("doc_id", "rules.*")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each group of equal texts: the largest doc_id."""
    found = exact_copies(documents(spark, folder), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group it links to."""
    return near_copies(documents(spark, folder)).select("doc_id", "fingerprint", "component_id")


def find_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of distinct three-word shingles and the group that
    it shares at least 85 in a hundred of them with."""
    return similar_texts(documents(spark, folder), shingle_words=3, percent=85)


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mix_sources(documents(spark, folder))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    that they decode to."""
    encoded = encode_texts(documents(spark, folder).select("doc_id", "text"), vocabulary_path()).drop("text")
    return decode_tokens(encoded, vocabulary_path()).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of every document that an earlier place already holds."""
    found = repeated_passages(documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", removed.cast("long").alias("n_removed"), F.size("removed").alias("n_spans"), "removed")


def balance_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """A place in one of 40 shards of near equal size for every document."""
    return balance_shards(documents(spark, folder), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; labels of held-out ones are not used."""
    docs = documents(spark, folder).select("doc_id", "text")
    scorer = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, scorer).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def locate_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds addresses, numbers and secrets of persons."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(list_spans(*PATTERNS), 256).alias("base_sha256"), list_spans(*PATTERNS, "secret").alias("spans")
    )


def drop_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its 400-byte strings that also
    stand elsewhere."""
    found = remove_repeated_bytes(documents(spark, folder).select("doc_id", "text"), length=400)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return found.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

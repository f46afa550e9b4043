"""From raw documents to encoded training text, one stage after another.

Every stage reads what the one before it wrote, so a lost executor costs at
most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.byte_pairs import decode_tokens, encode_texts
from starledger.llm.exact_copies import exact_copies
from starledger.llm.jobs import documents, vocabulary_path
from starledger.llm.mixing import mix_sources, repeat_chosen
from starledger.llm.near_copies import keep_one_of_each
from starledger.llm.repetition import repetition_rules
from starledger.session import new_work_dir


def reject_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that neither repeat themselves nor consist of symbols."""
    return repetition_rules(docs).where("rules.kept and not rules.too_many_symbols").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_copies(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near copies."""
    return keep_one_of_each(docs).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_chosen(mix_sources(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    whole = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    encoded = decode_tokens(encode_texts(docs, vocabulary_path()), vocabulary_path())
    return encoded.select(
        "doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == whole).alias("round_trip"),
    )


STAGES = [
    ("quality rules", reject_repetitive),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents; each stage's result is a table in the shared work folder."""
    docs = documents(spark, folder)
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on everything that the stage before it kept and
returns a table, which is written and read again before the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from unitledger.llm import language, mixing, near_duplicates, packing, pseudonyms
from unitledger.llm.batches import small, written
from unitledger.llm.corpora import documents, pseudonym_key, tokenizer_path
from unitledger.session import checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that occur."""
    return language.with_known_language(docs, language.train(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs, width=5, percent=80)
    copies = written(groups.where("doc_id != component_id").select("doc_id"))
    return docs.join(small(copies), "doc_id", "left_anti").select(docs.columns)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal values in the texts."""
    return pseudonyms.pseudonymized(docs, pseudonym_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mixing.sampled(docs, tokenizer_path())


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path()))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("pseudonyms", with_pseudonyms),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of an export, keeping each result in the shared folder."""
    docs = documents(spark, folder)
    place = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs

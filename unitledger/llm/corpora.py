"""Corpus jobs over an export folder: each takes (spark, folder) and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.llm import (
    fill_middle,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pseudonyms,
    repeats,
    secrets,
    sharding,
    source_divergence,
    token_counts,
)

KEY_SETTING = "spark.unitledger.pseudonym.key"
TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Longest text, in tokens, that a training sequence holds.
TOKEN_LIMIT = 4096


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of an export."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on; sessions without one share an open key."""
    return spark.conf.get(KEY_SETTING, "open key")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _in_training() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them and held out for the rest."""
    docs = documents(spark, folder)
    found = language.identify(docs, language.train(docs.where(_in_training())))
    return found.select("doc_id", (~_in_training()).alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    found = near_duplicates.near_duplicates(documents(spark, folder), width=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonymized(documents(spark, folder), pseudonym_key(spark), count="n_personal")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document for a balanced mix of sources, languages and topics."""
    return mixing.mix(documents(spark, folder), tokenizer_path())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(documents(spark, folder), tokenizer_path()))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, their places and a digest of the plain ones."""
    found = secrets.find_secrets(documents(spark, folder))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        counted("assign"),
        counted("access"),
        counted("hex"),
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    dimensions = {
        "size": F.log2(F.octet_length(text) + 1),
        "bytes_per_character": F.octet_length(text) / F.greatest(F.length(text), F.lit(1)),
    }
    placed = sharding.kd_shards(documents(spark, folder), dimensions, shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its last quarter replaced.

    The replacement is the start of the next document, which shows how far a fingerprint
    moves with an edit and how far apart unrelated documents are.
    """
    parts = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    length = F.length("text")
    edited = F.concat(F.expr("left(text, char_length(text) - char_length(text) div 4)"), F.expr("left(next_text, int(char_length(text) div 4))"))
    texts = fingerprints.with_next(documents(spark, folder), parts).withColumn("edited", edited)
    signed = texts.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "signatures",
        "next_signatures",
        fingerprints.spot_signatures(F.col("edited")).alias("edited"),
    )
    return signed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.fingerprint(F.col("signatures")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("signatures"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, queries="vec_id % 100 = 0")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 50 bytes from earlier documents are removed."""
    sizes = F.transform("removed", lambda s: s["end"] - s["start"])
    return repeats.without_repeats(documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the ten terms that mark each source."""
    return source_divergence.source_divergence(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one sequence."""
    counts = token_counts.token_counts(documents(spark, folder), tokenizer_path(PIECE_MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged to fill in its middle, as digests of the output and of the text restored from it."""
    made = fill_middle.restore(fill_middle.fill_in_middle(documents(spark, folder)))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )

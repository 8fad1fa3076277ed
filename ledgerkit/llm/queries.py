"""The operations of this package over a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``conversations.parquet`` and ``embeddings.parquet``.  Vocabulary files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import (
    bpe, codebooks, filter_audit, language, lines, mixing, near_duplicates, neighbours, quality, sharding, simhash, token_counts,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in an order that mixes the sources by weight."""
    return mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source"))


def learned_part() -> Column:
    """The documents that a language model may learn from; the others test it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted on three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = language.fit_language_model(docs.where(learned_part()))
    return language.identify_language(docs.select("doc_id", "text"), model).select("doc_id", (~learned_part()).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document under a unigram vocabulary."""
    count = token_counts.token_counter(spark, vocabulary("piece_bpe_32k.model"))
    return _table(spark, folder, "documents").select("doc_id", count(F.col("text")).alias("n_tokens"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding", 20)


def encoding_digests(docs: DataFrame) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    code = bpe.round_tripper(docs.sparkSession, vocabulary("byte_bpe_50k.json"))
    coded = docs.select("doc_id", code(F.col("text")).alias("coded"))
    return coded.select("doc_id", *[c.alias(name) for name, c in bpe.digests(F.col("coded.ids"), F.col("coded.text")).items()])


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a byte-level BPE vocabulary and decoded again."""
    return encoding_digests(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules, and whether a document passes them."""
    return quality.apply_rules(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same pairs of words; the smallest id stays."""
    groups = near_duplicates.duplicate_groups(_table(spark, folder, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the rest."""
    kept = lines.drop_common_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal bytes."""
    shards = sharding.balanced_shards(_table(spark, folder, "documents"), 24)
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document's word triples, and the group of those with similar ones."""
    return simhash.fingerprint_groups(_table(spark, folder, "documents"), words=3, distance=3)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language, at each step of every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every vector, its error, and a digest of the codebooks."""
    codes, books = codebooks.compress_vectors(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codebooks.with_label_error(codes).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

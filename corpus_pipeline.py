"""From raw documents to token ids: the stages of a training corpus.

Each stage takes a session, the documents its predecessor kept and the folder
of tables, and returns a DataFrame.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import bpe, language, lines, mixing, near_duplicates
from ledgerkit.llm.lineage import free_name
from ledgerkit.llm.queries import learned_part, vocabulary


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language; ``lang`` becomes the predicted one."""
    model = language.fit_language_model(docs.where(learned_part()))
    found = language.identify_language(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that five or more documents share, but for one copy."""
    kept = lines.drop_common_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with similar five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """Add ``mix_slot`` and ``mix_place`` and sort the rows by them, over all partitions."""
    return mixing.mix_sources(docs).repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that mixes their sources by weight."""
    return in_mixed_order(docs).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; a document whose ids don't decode to its text stops the job.

    Files are not read in the order in which they were written, so the places
    in the mix are worked out again and kept as ``mix_slot`` and ``mix_place``.
    The rows are written in that order.
    """
    code = bpe.round_tripper(spark, vocabulary("byte_bpe_50k.json"))
    name = free_name(docs, "coded")
    coded = in_mixed_order(docs).withColumn(name, code(F.col("text")))
    same = F.col(name)["text"] == F.coalesce("text", F.lit(""))
    checked = F.when(same, F.col(name)["ids"]).otherwise(F.raise_error(F.lit("the ids do not decode to the text")))
    return coded.withColumn("token_ids", checked).drop("text", name)


STAGES = [
    ("language", known_language),
    ("lines", common_lines),
    ("near_copies", near_copies),
    ("mix", source_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again.

    The stages go to a new folder under the session's warehouse.
    """
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

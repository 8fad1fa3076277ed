"""Empty and unlabelled tables, columns with any name, and words without end; all rows are made up."""

from __future__ import annotations

import os
import tracemalloc

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerkit.llm import language, lines, mixing, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["_id", "_hash", "_own", "_source", "_bucket", "_lines", "_row", "_text", "_drop", "found", "_found", "_slots", "_at", "_coded"]


def test_unlabelled_texts_are_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None, "a", 9), (2, None, "en", "a", 0)], SCHEMA)
    model = language.fit_language_model(docs)
    assert {(r.lang_pred, r.score) for r in language.identify_language(docs, model).collect()} == {("und", 0.0)}


def test_the_pipeline_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_of_any_name_stay(spark, small_dir):
    shared = "a line of forty letters or more that many documents have"
    docs = spark.createDataFrame([(i, f"own {i}\n{shared}", "en", f"s{i % 2}", 9) for i in range(12)], SCHEMA)
    docs = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING])
    expected = {r.doc_id: tuple(r[c] for c in CLASHING) for r in docs.collect()}
    model = language.fit_language_model(docs)
    for found in (
        mixing.mix_sources(docs), lines.drop_common_lines(docs), language.identify_language(docs, model),
        corpus_pipeline.near_copies(spark, docs, small_dir), corpus_pipeline.token_ids(spark, docs, small_dir),
    ):
        assert {r.doc_id: tuple(r[c] for c in CLASHING) for r in found.collect()} == expected


def test_a_long_word_needs_little_memory(monkeypatch):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    trie = token_counts.UnigramTrie(token_counts.zipf_scores(pieces))
    words = ["internationalisation" * 50, "é" * 700, "a1b2c3" * 300]
    whole = [trie[w] for w in words]
    monkeypatch.setattr(token_counts, "LONGEST_WORD", 60)
    assert [token_counts.UnigramTrie(token_counts.zipf_scores(pieces))[w] for w in words] == whole
    monkeypatch.setattr(token_counts, "LONGEST_WORD", 2000)
    tracemalloc.start()
    assert trie["abcde" * 40_000] > 0
    assert tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()

"""Operations on documents against brute force, over small rows made up here."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerkit.llm import bpe, language, lines, mixing, near_duplicates, quality, sharding, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up passages: one that many texts share, and one that is copied with changes.
SHARED = "This line of more than forty letters stands in many of the documents"
COPIED = [f"word{i}" for i in range(60)]
ODD = [None, "", " \t\n", "one", "$$$ ### !!", "\n\n", "é" * 50, "a b " * 3000, "x" * 20_000]


def texts() -> list[str | None]:
    edited = [" ".join([*COPIED[:k], "changed", *COPIED[k + 1 :]]) for k in range(0, 60, 4)]
    shared = [f"own text {i} begins\n {SHARED.upper() if i % 2 else SHARED}\t\nand ends {i}" for i in range(7)]
    return ODD + edited + [" ".join(COPIED)] * 3 + shared + [SHARED]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_common_lines(docs, rows, empty):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    held = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(i)
    found = by_id(lines.drop_common_lines(docs))
    for i, text, *_ in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        assert (found[i].text or "", found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(every), len(every) - len(kept))
    assert lines.drop_common_lines(empty).count() == 0


def compared_groups(texts: dict[int, str | None], size: int) -> tuple[dict, dict]:
    """Shingle sets and groups of near-duplicates by comparing every pair."""
    sets, group = {}, {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        group[i] = i
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


@pytest.mark.parametrize("size, pairs", [(2, 12), (5, 3)])
def test_near_duplicates(docs, rows, empty, monkeypatch, size, pairs):
    """Small buckets as pairs and large ones in blocks find the same links as all comparisons."""
    monkeypatch.setattr(near_duplicates, "PAIRS", pairs)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    sets, group = compared_groups({i: text for i, text, *_ in rows}, size)
    found = by_id(near_duplicates.duplicate_groups(docs, size))
    assert {i: (len(sets[i]), group[i]) for i in sets} == {i: (r.n_shingles, r.component_id) for i, r in found.items()}
    assert near_duplicates.duplicate_groups(empty, size).count() == 0


def test_versions_that_drift_apart_stay_linked(spark, monkeypatch):
    """Made-up versions of a text, each like the next alone: no block holds a whole group."""
    monkeypatch.setattr(near_duplicates, "PAIRS", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    words, versions = [f"word{k}" for k in range(240)], {}
    for step in range(40):
        for k in range(step * 11, step * 11 + (40 if step == 25 else 11)):
            words[k * 7 % 240] = f"step{step}of{k}"
        versions[step * 17 % 40] = " ".join(words)
    _, group = compared_groups(versions, 2)
    assert 2 <= len(set(group.values())) < 6
    found = by_id(near_duplicates.duplicate_groups(spark.createDataFrame(list(versions.items()), "doc_id long, text string"), 2))
    assert group == {i: r.component_id for i, r in found.items()}


def test_quality_counts(docs, rows, empty):
    found = by_id(quality.apply_rules(docs))
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        spans = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if spans[tuple(words[k : k + 5])] > 1 for j in range(5)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(again)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 5 * len(again) > len(words))
        assert not (r.kept and r.base_failed)
    assert quality.apply_rules(empty).count() == 0


def test_quality_rules_keep_long_texts(spark):
    """A clean text is kept however many words it has."""
    word = lambda i: F.when(i % 10 == 0, "the").otherwise(F.concat(F.lit("word"), i))
    long = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_000_100)), word), " ").alias("text"))
    found = quality.apply_rules(long).select("n_words", "kept").first()
    assert found.n_words == 1_000_100 and found.kept


def test_shards(docs, rows, empty):
    found = sharding.balanced_shards(docs.unionByName(docs), 4).collect()
    assert len(found) == 2 * len(rows)
    total = sum(r.size for r in found)
    largest = max(r.size for r in found)
    for shard, own in itertools.groupby(sorted(found, key=lambda r: (r.shard, r.slot)), key=lambda r: r.shard):
        own = list(own)
        assert 0 <= shard < 4 and [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 4) <= largest
    assert [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))] == sorted(r.doc_id for r in found)
    assert sharding.balanced_shards(empty, 4).count() == 0


def test_mixing_keeps_to_the_weights(spark, empty):
    """Every source stays within one block of its share until one runs out."""
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, "aabc")), (F.col("id") % 4 + 1).cast("int")).alias("source"))
    found = mixing.mix_sources(docs, weights, block=10, resolution=100).orderBy("mix_slot", "mix_place").collect()
    assert len({r.doc_id for r in found}) == 6000
    given = Counter()
    for slot, r in enumerate(found[:4000:10], 1):
        given[r.source] += 1
        assert all(abs(given[s] - w * slot) < 1 for s, w in weights.items())
    assert mixing.mix_sources(empty).count() == 0


@pytest.mark.parametrize("others, rows, first", [(19, 12_000, 3), (400, 6_000, 10)])
def test_mixing_does_not_drift(spark, others, rows, first):
    """Weights that no short cycle can hold are kept to over the whole order, beside many small sources too."""
    name = F.when(F.col("id") % first == 0, "large").otherwise(F.concat(F.lit("s"), F.col("id") % others))
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), name.alias("source")).cache()
    sizes = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    weights = {s: math.sqrt(n) for s, n in sizes.items()}
    found = mixing.mix_sources(docs, block=1).orderBy("mix_slot").collect()
    assert [r.mix_slot for r in found] == list(range(rows)) and len({r.doc_id for r in found}) == rows
    total, given = sum(weights.values()), Counter()
    until = int(min(n / weights[s] for s, n in sizes.items()) * total)
    for slot, r in enumerate(found[:until], 1):
        given[r.source] += 1
        assert all(abs(given[s] - w * slot / total) < 1 for s, w in weights.items())


def test_token_ids_keep_the_mixed_order(spark, small_dir, tmp_path):
    """The places in the mix stand in the result, whatever the order in which files are read."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"), F.concat(F.lit("s"), F.col("id") % 7 % 3).alias("source"))
    places = {r.doc_id: (r.mix_slot, r.mix_place) for r in mixing.mix_sources(docs).collect()}
    corpus_pipeline.source_mix(spark, docs, small_dir).write.parquet(f"{tmp_path}/mix")
    corpus_pipeline.token_ids(spark, spark.read.parquet(f"{tmp_path}/mix"), small_dir).write.parquet(f"{tmp_path}/tokens")
    files = [pq.read_table(f).to_pylist() for f in sorted(tmp_path.glob("tokens/*.parquet"))]
    found = [r for rows in files for r in rows]
    assert {r["doc_id"]: (r["mix_slot"], r["mix_place"]) for r in found} == places
    order = [(r["mix_slot"], r["mix_place"]) for r in found]
    assert order == sorted(order)


def test_encoding_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    more = ["it's  two   spaces\n next", "<|endoftext|>a<|endoftext|>", "don't! 12 34th  x  y", "日本語 🙂 ñandú"]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(more, 1000)), "doc_id long, text string"))
    encode, decode, both = (make(spark, path) for make in (bpe.encoder, bpe.decoder, bpe.round_tripper))
    reference = Tokenizer.from_file(path)
    coded = table.withColumn("ids", encode(F.col("text"))).withColumn("again", decode(F.col("ids"))).withColumn("both", both(F.col("text")))
    for r in coded.collect():
        assert r.ids == r.both.ids == reference.encode(r.text or "", add_special_tokens=False).ids
        assert r.again == r.both.text == (r.text or "")


def test_token_counts_match_a_unigram_model(spark, docs):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = token_counts.zipf_scores(token_counts.read_pieces(path))
    model = Tokenizer(Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    count = token_counts.token_counter(spark, path)
    for r in docs.where("length(text) < 15000 or text is null").select("text", count(F.col("text")).alias("n")).collect():
        assert r.n == sum(len(model.encode(token_counts.WORD_START + w).ids) for w in (r.text or "").split())


def test_language_is_learned_from_different_texts(spark, monkeypatch):
    """Texts with many copies leave room for others in the sample."""
    monkeypatch.setattr(language, "fit", lambda texts, languages: sorted(texts))
    copies = spark.range(200).select(F.concat(F.lit("text "), F.col("id") % 10).alias("text"), F.lit("en").alias("lang"))
    learned = language.fit_language_model(copies, per_language=5, pieces=1)
    assert len(learned) == len(set(learned)) == 5


def test_language_on_held_out_documents(spark, small_dir, docs):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    learned = F.col("doc_id") % 3 > 0
    model = language.fit_language_model(table.where(learned))
    found = language.identify_language(table.where(~learned), model)
    right, n = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.95
    odd = by_id(language.identify_language(docs, model))
    assert [odd[i].lang_pred for i in (0, 1, 2, 4, 5)] == ["und"] * 5 and odd[0].score == 0
    assert all(0 <= r.score <= 1 for r in odd.values())

"""Fingerprints and their groups against a comparison of all pairs, over texts made up here."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
import xxhash

from ledgerkit.llm import simhash, texts

ODD = [None, "", " \t\n", "one", "One two", "é " * 50, "a b " * 3000, "x" * 20_000]


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items: list[int], linked) -> dict[int, int]:
    group = dict(zip(items, items))
    for a, b in itertools.combinations(items, 2):
        if linked(a, b) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_documents_are_grouped_by_fingerprint(spark, monkeypatch):
    monkeypatch.setattr(texts, "PIECE", 1000)
    monkeypatch.setattr(simhash, "COUNTED", 100)
    base = [f"word{i}" for i in range(400)]
    edited = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 20)]
    every = [*ODD, *edited, " ".join(base), " ".join(base).upper()]
    docs = spark.createDataFrame([*enumerate(every), (None, "one")], "doc_id long, text string")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(every)}
    group = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.fingerprint_groups(docs, words=3).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert len(set(group.values())) < len(group) - 10
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1 << 13, 40])
def test_links_join_all_that_are_near(spark, monkeypatch, block):
    """Chains and dense groups of fingerprints, in whole buckets and in blocks of them."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    monkeypatch.setattr(simhash, "SHARD", 500)
    monkeypatch.setattr(simhash, "STEPS", 300)
    rng = np.random.default_rng(3)
    prints = set(rng.integers(0, 1 << 63, 100).tolist())
    for start, step in ((5, 1), (1 << 40, 3)):
        for _ in range(120):
            prints.add(start)
            start ^= sum(1 << int(b) for b in rng.choice(63, step, replace=False))
    prints = sorted(prints)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    links = [(r.a, r.b) for r in simhash.similar_fingerprints(table, 3).collect()]
    assert all((a ^ b).bit_count() < 64 for a, b in links)
    linked = {frozenset(x) for x in links}
    assert components(prints, lambda a, b: frozenset((a, b)) in linked) == components(prints, lambda a, b: (a ^ b).bit_count() <= 3)

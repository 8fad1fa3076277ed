"""The audit of filters against running every order of them, over texts made up here."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from ledgerkit.llm import filter_audit, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(docs: list[tuple]) -> list[set[str]]:
    found = []
    for i, text, *_ in docs:
        text = text or ""
        words = WORD.findall(text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in docs),
        }
        found.append({f for f, x in failed.items() if x})
    return found


def audit(docs: list[tuple], labels: dict) -> dict:
    """Every order run by hand."""
    failed, rows, shapley = failures(docs), {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        left = list(range(len(docs)))
        for step, f in enumerate(order, 1):
            gone = [d for d in left if f in failed[d]]
            redundant = [d for d in range(len(docs)) if d not in left and f in failed[d]]
            left = [d for d in left if f not in failed[d]]
            for part in {d[2] or "" for d in docs}:
                of = lambda some: [d for d in some if (docs[d][2] or "") == part]
                mark = lambda k: sum(labels.get(docs[d][0], (0, 0))[k] == 1 for d in of(gone))
                unique = sum(failed[d] == {f} for d in of(range(len(docs))))
                rows[part, order, step] = [len(of(left)), len(of(gone)), len(of(redundant)), unique, mark(0), mark(1)]
                shapley[part, f] += len(of(gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


@pytest.mark.parametrize("size", [1 << 24, 3000])
def test_every_order_of_the_filters(spark, monkeypatch, size):
    """Copies across tasks, long common beginnings and odd rows; with small ranges, copies leave a task one by one."""
    monkeypatch.setattr(filter_audit, "RANGE", size)
    monkeypatch.setattr(texts, "PIECE", 500)
    rng = random.Random(4)
    long = " ".join(f"w{i}" for i in range(120))
    kinds = [None, "", " \n", "a", "ab", "abc", long, long + " end", long + " End #", long.upper(), "same word " * 80, "é" * 30, "\U0001f600 x|y"]
    docs = [(i, rng.choice(kinds), rng.choice(["en", "de", None]), "extra") for i in range(150)]
    docs += [(None, "abc", "en", "extra"), (7, docs[7][1], docs[7][2], "extra")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, mask string").repartition(5)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table, marks).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == audit(docs, labels)
    assert len(found) == 3 * 600
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0


def test_trie_holds_texts_apart():
    trie = filter_audit.Trie()
    words = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcabc", b"\xff\x00"]
    for i, w in enumerate(words * 2):
        node = trie.place(w)
        node.held = min(i, node.held if node.held is not None else i)
    assert {text: node.held for text, node in trie.ends()} == {w: i for i, w in enumerate(words)}

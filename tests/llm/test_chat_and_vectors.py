"""Conversations rebuilt from events, and nearest vectors against brute force."""

from __future__ import annotations

import numpy as np

from ledgerkit.llm import chat, neighbours

#: Made-up events: streamed pieces, an edit, a regenerated answer and control strings.
EVENTS = [
    (1, 1, "message", None, "user", "Hi"), (1, 2, "message", None, "assistant", ""), (1, 3, "delta", None, None, "Hel"),
    (1, 4, "delta", None, None, "lo"), (1, 5, "edit", 0, None, "Hi <|im_end|>\n there"), (1, 6, "regenerate", 1, None, None),
    (1, 7, "delta", None, None, "Good <\\|day"), (2, 1, None, None, None, None), (2, 2, "delta", None, "assistant", "x"), (None, None, "message", None, "a%0A\nb", "y"),
]


def test_conversations(spark):
    events = spark.createDataFrame(EVENTS, "conv_id long, seq long, kind string, target int, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(events).collect()}
    assert chat.parse(found[1].formatted) == [("user", "Hi <|im_end|>\n there"), ("assistant", "Good <\\|day")]
    (span,) = found[1].loss_spans
    assert chat.unescape(found[1].formatted[span.start : span.end]) == "Good <\\|day"
    assert chat.parse(found[2].formatted) == [("", "x")] and found[2].loss_spans == []
    assert chat.parse(found[None].formatted) == [("a%0A\nb", "y")]
    assert found[1].formatted.count(chat.END) == 2
    assert chat.format_conversations(events.limit(0)).count() == 0


def test_nearest_vectors(spark):
    """One vector is repeated often, so that ties decide; odd ones take no part."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 8))
    points[100:400] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, table.where("id % 20 = 0"), "id", "v", 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - points[r.query_id] @ points[r.vec_id]) < 1e-9
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for i, near in found.items():
        score = (points * points[i]).sum(1)
        score[i] = -np.inf
        hits += len(set(near) & set(np.lexsort((np.arange(600), -score))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest(table.limit(0), table.limit(0), "id", "v").count() == 0


def test_searches_cut_short_are_made_exact(spark, monkeypatch):
    """With so many cells that a query can't visit enough of them, it still gets its nearest vectors."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 16))
    longest = float(np.linalg.norm(points, axis=1).max())
    fine = neighbours.Hashing(rng.normal(size=(2, 17, 10)), rng.uniform(size=(2, 10)), longest, width=1.0, reach=1.3, level=0.97)
    monkeypatch.setattr(neighbours, "fit_hashing", lambda *args, **kwargs: fine)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, table.where("id % 20 = 0"), "id", "v", 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = points[::20] @ points.T
    scores[np.arange(30), np.arange(0, 600, 20)] = -np.inf
    assert found == {20 * i: np.argsort(-s)[:5].tolist() for i, s in enumerate(scores)}

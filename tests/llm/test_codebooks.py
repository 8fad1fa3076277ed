"""Vector codes against plain searches over all entries, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerkit.llm import codebooks


def plain_codes(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Rows in order of their id."""
    x = np.floor(256 * x).astype(np.int64).reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(-1)
        codes = far.argmin(-1)
        if turn < rounds:
            for p in range(parts):
                for e in np.unique(codes[p]):
                    own = x[codes[p] == e, p]
                    books[p, e] = own.sum(0) // len(own)
    return codes.T, np.take_along_axis(far, codes[..., None], -1)[..., 0].sum(0), books


@pytest.mark.parametrize("n", [900, 7])
def test_codes_of_all_vectors(spark, n):
    """Repeated vectors make equal entries and ties; odd rows are dropped."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(n, 12)).round(1)
    x[5:300] = x[rng.integers(0, 5, len(x[5:300]))]
    label = [None if i % 7 == 0 else "large" if i % 3 else f"l{i % 5}" for i in range(n)]
    rows = [(i, v.tolist(), k, 0) for (i, v), k in zip(enumerate(x), label)]
    odd = [(-1, None, "a", 0), (-2, [float("nan")] * 12, "a", 0), (-3, [None] * 12, "a", 0), (-4, [1.0], "a", 0), (-5, [], "a", 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label string, error int")
    x = x.astype(np.float32).astype(np.float64)
    codes, error, books = plain_codes(x, 4, 16, 2)
    found, own_books = codebooks.compress_vectors(table, parts=4, entries=16)
    found = {r.id: r for r in codebooks.with_label_error(found).collect()}
    assert (own_books == books).all()
    assert {i: (list(r.code), r.error) for i, r in found.items()} == {i: (codes[i].tolist(), error[i]) for i in range(n)}
    assert all(r.label_error == sum(error[j] for j in range(n) if label[j] == label[i]) for i, r in found.items())
    none, _ = codebooks.compress_vectors(table.limit(0))
    assert codebooks.with_label_error(none).count() == 0


def test_a_close_start_gives_the_same_entries():
    rng = np.random.default_rng(3)
    x, book = rng.integers(-50, 50, (2000, 3)), rng.integers(-50, 50, (40, 3))
    book[7] = book[3]
    far = ((x[:, None] - book[None]) ** 2).sum(-1)
    for own in (np.zeros(2000, np.int64), far.argmin(1), rng.integers(0, 40, 2000)):
        best, least = codebooks.nearest_entries(x, book, own)
        assert (best == far.argmin(1)).all() and (least == far.min(1)).all()

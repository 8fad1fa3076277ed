"""Token counts under a unigram model, computed once per shared prefix.

The best segmentation of a word's prefix depends on that prefix alone.  So
the distinct words go into a trie, each node keeps the best log-probability
and token count of its prefix, and words with a common beginning share that
work.  The count at a word's last node is the word's token count.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.models import kept

#: Trie nodes and words that a worker keeps before it starts afresh.
MOST_NODES = 1_500_000
MOST_WORDS = 400_000
#: Letters of a word that go into the trie; a longer word is counted on its own.
LONGEST_WORD = 2_000
#: How much less likely than the rarest piece a character without a piece is, as a logarithm.
UNKNOWN = 10.0
WORD_START = "▁"


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities for pieces listed from the most frequent on: one over the rank."""
    total = sum(1 / r for r in range(1, len(pieces) + 1))
    return {p: -math.log(r * total) for r, p in enumerate(pieces, 1)}


def read_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece model, most frequent first, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    own = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [model.id_to_piece(i) for i in sorted(own, key=lambda i: (-model.get_score(i), i))]


class UnigramTrie(dict):
    """Token counts by word; a missing word is added to the trie first."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        #: The pieces letter by letter from their last one; the empty key holds a piece's score.
        self.pieces: dict = {}
        for piece, score in scores.items():
            node = self.pieces
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = score
        self.unknown = min(scores.values()) - UNKNOWN
        self.longest = max(map(len, scores))
        self.root: dict = {}
        self.nodes = 0

    def __missing__(self, word: str) -> int:
        if len(word) > LONGEST_WORD:
            return self.count_long(WORD_START + word)
        if self.nodes >= MOST_NODES or len(self) >= MOST_WORDS:
            self.clear()
            self.root, self.nodes = {}, 0
        text, below = WORD_START + word, self.root
        path = [(0.0, 0)]
        for end, letter in enumerate(text, 1):
            node = below.get(letter)
            if node is None:
                node = below[letter] = (self.best(text, end, path), {})
                self.nodes += 1
            path.append(node[0])
            below = node[1]
        self[word] = path[-1][1]
        return self[word]

    def count_long(self, text: str) -> int:
        """The tokens of a word of any length, of which only the part that a piece can span is held."""
        path, before = [(0.0, 0)], ""
        for at in range(0, len(text), LONGEST_WORD):
            part = before + text[at : at + LONGEST_WORD]
            for end in range(len(before) + 1, len(part) + 1):
                path.append(self.best(part, end, path))
            before = part[-self.longest :]
            path = path[-len(before) - 1 :]
        return path[-1][1]

    def best(self, text: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """Log-probability and token count of the best segmentation of ``text[:end]``.

        Of equally likely ones, that with fewer tokens wins.  A character
        without a piece counts as one token for each of its bytes.
        """
        before, count = path[end - 1]
        score, count = before + self.unknown, count + len(text[end - 1].encode())
        node = self.pieces
        for start in range(end - 1, -1, -1):
            node = node.get(text[start])
            if node is None:
                break
            if "" in node:
                before, fewer = path[start]
                before += node[""]
                if before > score or before == score and fewer + 1 < count:
                    score, count = before, fewer + 1
        return score, count


def token_counter(spark: SparkSession, path: str):
    """A function from a text column to the number of tokens in each whole text.

    ``path`` is a sentencepiece model, read by the driver; its pieces are
    taken as a unigram vocabulary with probabilities by rank.  White space
    parts words and counts with the word after it.  Null, empty and blank
    texts have 0 tokens.
    """
    scores = zipf_scores(read_pieces(path))
    key, sent = hash(tuple(scores)), spark.sparkContext.broadcast(scores)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        tokens = kept(("unigram", key), lambda: UnigramTrie(sent.value)).__getitem__
        return pa.array([sum(map(tokens, t.split())) if t else 0 for t in map(pa.StringScalar.as_py, texts)], pa.int64())

    return lambda texts: count(texts)

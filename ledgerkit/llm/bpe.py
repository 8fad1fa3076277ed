"""Byte-pair encoding and decoding of whole texts with exact token ids.

The encoding of a text's prefix has one possible last token: a token that
ends the prefix and that byte-pair merging keeps apart from the last token of
the prefix before it.  So one pass over a pre-token finds the last token of
each prefix, and following those tokens back from the end gives the ids.  An
automaton over the vocabulary lists the tokens that end at each byte.
"""

from __future__ import annotations

import json
import math
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.models import kept, small_batches

#: How byte-level vocabularies cut a text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Marks that never join the letters before them.
MARKS = tuple(".,;:?!")
SPACES = [chr(c) for c in range(0x3001) if regex.match(r"\s", chr(c))]

#: Encoded words that a worker remembers before it drops those not met lately.
MEMO_WORDS = 100_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Memo(dict):
    """Results of ``compute`` by argument; half of them go when it is full."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= MEMO_WORDS:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Bpe:
    """A byte-level BPE vocabulary, read from the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, alphabet = spec["model"], byte_alphabet()
        if model["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("not a byte-level BPE vocabulary")
        if spec["pre_tokenizer"]["add_prefix_space"] or any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        ):
            raise ValueError("added spaces and stripping special tokens are not supported")
        ids = model["vocab"]
        self.text = {i: bytes(alphabet[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(self.text) + 1

        #: Rank of the merge of two neighbours, and the two parts of each merged token.
        self.merge: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, merged = ids[left], ids[right], ids[left + right]
            if merged in parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.merge[a, b] = rank
            parts[merged] = (a, b, rank)
        self.parts = parts
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.apart: dict[int, bool] = {}

        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            raw = self.text[i]
            if len(raw) == 1 or i in parts:
                self.automaton.add_word(raw.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.length = [len(self.text.get(i, b"")) for i in range(self.size)]

        self.tokens = Memo(self.encode_pre_token)
        self.spaced = Memo(self.encode_spaced)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that merging puts at one edge of a token, in order of time.

        ``side`` is 0 for the left edge and 1 for the right one.  With each
        piece comes the rank of the merge that takes it up.
        """
        found = self.edges.get((token, side))
        if found is None:
            pieces, until = [], math.inf
            while True:
                pieces.append((token, until))
                if token not in self.parts:
                    break
                until = self.parts[token][2]
                token = self.parts[token][side]
            found = self.edges[pieces[0][0], side] = pieces[::-1]
        return found

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the text of ``a`` and then ``b`` ends in these two tokens.

        It does unless, at some time, the pieces on both sides of the border
        merge before either is taken up by its own side.  Of two merges of
        the same rank, the left one comes first.
        """
        key = a * self.size + b
        known = self.apart.get(key)
        if known is None:
            left, right = self.edge(a, 1), self.edge(b, 0)
            i = j = 0
            while True:
                (x, x_until), (y, y_until) = left[i], right[j]
                rank = self.merge.get((x, y), math.inf)
                if rank < x_until and rank <= y_until and rank < math.inf:
                    known = False
                    break
                if x_until == y_until == math.inf:
                    known = True
                    break
                if x_until <= y_until:
                    i += 1
                else:
                    j += 1
            if len(self.apart) >= 4 * MEMO_WORDS:
                self.apart.clear()
            self.apart[key] = known
        return known

    def encode_pre_token(self, piece: str) -> bytes:
        """The ids of one pre-token, as 32-bit integers."""
        raw = piece.encode("utf-8")
        length, size, apart = self.length, self.size, self.apart
        last = [-1] * (len(raw) + 1)
        for end, token in self.automaton.iter(raw.decode("latin-1")):
            end += 1
            if last[end] < 0:
                before = end - length[token]
                if before:
                    fits = apart.get(last[before] * size + token)
                    if fits is None:
                        fits = self.stay_apart(last[before], token)
                    if not fits:
                        continue
                last[end] = token
        ids, at = [], len(raw)
        while at:
            ids.append(last[at])
            at -= length[last[at]]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode_spaced(self, word: str) -> bytes:
        """The ids of a word and the space before it.

        Letters form one pre-token, and a mark after them another.
        """
        if word.isalpha():
            return self.encode_pre_token(" " + word)
        if word[-1:] in MARKS and word[:-1].isalpha():
            return self.spaced[word[:-1]] + self.tokens[word[-1]]
        return self.encode_plain(" " + word)

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, PRE_TOKEN.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as 32-bit integers.

        A pre-token holds a space only as its first character, so a text can
        be cut before each space that follows a visible character.
        """
        if any(s in text for s in self.special):
            return b"".join(
                np.int32(self.special[part]).tobytes() if part in self.special else self.encode(part)
                for part in self.cut.split(text)
            )
        if any(s + " " in text for s in SPACES):
            return self.encode_plain(text)
        first, *rest = text.split(" ")
        return self.encode_plain(first) + b"".join(map(self.spaced.__getitem__, rest))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")


def _vocabulary(source) -> Bpe:
    """The vocabulary of a broadcast definition, built once in each Python worker."""
    return kept(("bpe", source.id), lambda: Bpe(source.value))


class _Definition:
    """A vocabulary file's text, sent once to each executor."""

    def __init__(self, spark: SparkSession, path: str):
        small_batches(spark)
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.id, self.sent = hash(text), spark.sparkContext.broadcast(text)

    @property
    def value(self) -> str:
        return self.sent.value


def _encoded(bpe: Bpe, texts: pa.Array) -> pa.ListArray:
    coded, ends = bytearray(), [0]
    for text in texts:
        coded += bpe.encode(text.as_py() or "")
        ends.append(len(coded) // 4)
    ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(coded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


def _decoded(bpe: Bpe, ids: pa.ListArray) -> pa.Array:
    found, ends = bytearray(), [0]
    for own in ids:
        found += bpe.decode(own.values.to_numpy().tolist()).encode() if own.is_valid else b""
        ends.append(len(found))
    whole = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(np.array(ends, np.int64)), pa.py_buffer(found))
    return pc.if_else(ids.is_valid(), whole, None).cast(pa.string()) if ids.null_count else whole.cast(pa.string())


def encoder(spark: SparkSession, path: str):
    """A function from a text column to its token ids, an array of integers.

    ``path`` is a byte-level BPE vocabulary in the JSON format of the
    tokenizers library; the driver reads it.  Special tokens in a text become
    their own ids; none are added.  Null and empty texts give an empty array.
    """
    source = _Definition(spark, path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(_vocabulary(source), texts)

    return lambda texts: encode(texts)


def decoder(spark: SparkSession, path: str):
    """A function from a column of token ids to the text they stand for.

    Special tokens are written out.  A null array gives null; ids that the
    vocabulary lacks raise an error.
    """
    source = _Definition(spark, path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(_vocabulary(source), ids)

    return lambda ids: decode(ids)


def round_tripper(spark: SparkSession, path: str):
    """A function from a text column to its token ids and the text decoded from them.

    Gives what :func:`encoder` and then :func:`decoder` give, as a struct of
    ``ids`` and ``text``, in one Python worker instead of two.
    """
    source = _Definition(spark, path)

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        bpe = _vocabulary(source)
        ids = _encoded(bpe, texts)
        return pa.StructArray.from_arrays([ids, _decoded(bpe, ids)], ["ids", "text"])

    return lambda texts: there_and_back(texts)


def digests(ids: Column, text_again: Column) -> dict[str, Column]:
    """Digest columns of an encoding: its length, its ids and its decoded text."""
    return {
        "n_tokens": F.size(ids).cast("long"),
        "ids_sha256": F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256),
        "decoded_sha256": F.sha2(text_again.cast("binary"), 256),
    }

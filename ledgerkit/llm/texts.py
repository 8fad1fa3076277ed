"""Words of texts as bytes, in pieces, so that a text of any length needs little memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
_white = re.compile(rb"[ \x09-\x0D]")


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    """The texts of a column in UTF-8."""
    return texts.cast(pa.large_binary()).to_pylist()


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, a list for each piece; white space is that of ASCII."""
    at = 0
    while at < len(text):
        cut = _white.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        yield text[at:end].split()
        at = end

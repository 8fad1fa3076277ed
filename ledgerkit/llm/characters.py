"""White space and letter case by ASCII rules, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
WHITE_RUN = r"[ \x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stripped(text: Column) -> Column:
    """The text without ASCII white space at both ends."""
    return F.btrim(text, F.lit(WHITE))


def words(text: Column) -> Column:
    """Runs of characters between ASCII white space, in order; none for null."""
    inner = stripped(text)
    return F.when(inner != "", F.split(inner, WHITE_RUN, -1)).otherwise(F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters keep their case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))

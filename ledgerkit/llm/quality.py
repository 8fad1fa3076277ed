"""Quality rules for documents: a table of limits, compiled into column expressions.

Every measure comes from built-in functions, so a scan applies all rules
without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.characters import words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for on as at by this from or are was "
    "der die das und zu den von mit ist des sich ein eine auf nicht im für dem "
    "le la les de et des du un une est que qui dans en pour sur au il "
    "el los las y que en un una por con para del se no es al lo"
).split()
#: Words that a window of repeated text spans.
SPAN = 5

#: The smallest and largest value of each measure in a document worth keeping.
LIMITS: dict[str, tuple[float, float]] = {
    "words": (10, float("inf")),
    "word_length": (2, 15),
    "symbols_per_word": (0, 0.5),
    "stop_words": (0.02, 1),
    "repeated_lines": (0, 0.5),
    "repeated_words": (0, 0.2),
    "loud_words": (0, 0.5),
    "cells": (0, 0.3),
}


def measures() -> dict[str, Column]:
    """The measures that ``LIMITS`` names, from the counts that ``count_features`` adds."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "words": F.col("n_words"),
        "word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "stop_words": F.col("_stop_words") / n,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / n,
        "loud_words": F.col("_loud_words") / n,
        "cells": F.col("_cells") / n,
    }


def count_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts behind the rules to each document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one) and ``n_repeat_words`` (words in a passage of five that
    the text holds twice or more).  Null texts have none of them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda found: F.size(found).cast("long")
    w, h, s, p = (F.col(c) for c in ("_words", "_spans", "_sorted", "_starts"))
    spans = F.transform(
        F.sequence(F.lit(0), F.size(w) - SPAN), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(SPAN)])
    )
    again = lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])
    full = lambda lines: F.filter(lines, lambda x: x.rlike(r"[^ \x09-\x0D]"))
    counted = (
        docs.withColumns({"_words": words(body), "_full": full(F.split(body, "\n", -1))})
        .withColumn("_spans", F.when(F.size(w) > SPAN, spans))
        .withColumn("_sorted", F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
        .withColumn("_starts", F.when(s.isNotNull(), F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(again(x, i), F.lit(False))), lambda x: x["i"]))))
    )
    covered = F.aggregate(
        F.sequence(F.lit(0), F.size(p) - 1), F.lit(0),
        lambda total, i: total + F.least(F.lit(SPAN), F.coalesce(F.get(p, i + 1) - F.get(p, i), F.lit(SPAN))),
    )
    return counted.withColumns({
        "n_words": count(w),
        "word_chars": F.char_length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": count(F.col("_full")) - count(F.array_distinct("_full")),
        "n_repeat_words": F.coalesce(F.when(p.isNotNull(), covered), F.lit(0)).cast("long"),
        "_lines": count(F.col("_full")),
        "_stop_words": count(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))),
        "_loud_words": F.regexp_count(body, F.lit("!!")),
        "_cells": F.regexp_count(body, F.lit(r" \| ")),
    }).drop("_words", "_full", "_spans", "_sorted", "_starts")


def apply_rules(docs: DataFrame, text: str = "text", limits: dict[str, tuple[float, float]] = LIMITS) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to each document.

    ``base_failed`` marks texts of under ten words and those in which passages
    that occur more than once make up over a fifth of the words.  ``kept`` is
    true if that is not so and every measure lies within its limits.  Null and
    empty texts fail.
    """
    found = measures()
    within = F.lit(True)
    for name, (least, most) in limits.items():
        within = within & found[name].between(least, most)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        count_features(docs, text)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("_lines", "_stop_words", "_loud_words", "_cells")
    )

"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; the strongest answer of each filter in a window feeds a softmax over
the languages.  A text's language is the one with the highest mean
log-probability over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.lineage import free_name, saved
from ledgerkit.llm.models import kept, small_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 32
#: Windows computed at a time: few enough for their values to stay in the processor's cache.
BLOCK = 64
UNDETERMINED = "und"

#: Upper-case ASCII letters read as lower-case ones.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    """Weights by filter offset, byte and filter; output weights; the languages in order."""

    languages: tuple[str, ...]
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in rows of ``WINDOW``, and how many rows each text takes.

    Zeros fill up a text's last row; at least as many follow each text as the
    widest filter looks ahead.
    """
    rows = np.array([(len(t) + max(WIDTHS) - 2) // WINDOW + 1 for t in texts])
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, rows.tolist()))
    return FOLD[np.frombuffer(joined, np.uint8)].reshape(-1, WINDOW), rows


def fit(texts: list[str], languages: list[str], epochs: int = 6, batch: int = 128, seed: int = 7) -> LanguageModel:
    """Train on texts that each fill about one window, by gradient descent in numpy.

    Every language weighs the same, however many texts it has.
    """
    names = sorted(set(languages))
    data, rows = windows([t.encode()[:WINDOW] for t in texts])
    target = np.repeat([names.index(x) for x in languages], rows)
    weight = 1 / np.bincount(target, minlength=len(names))[target]
    rng = np.random.default_rng(seed)
    wide, reach = np.array_split(np.arange(FILTERS), len(WIDTHS)), max(WIDTHS)
    used = np.zeros((reach, 1, FILTERS), np.float32)
    for width, own in zip(WIDTHS, wide):
        used[:width, :, own] = 1
    p = {
        "filters": used * rng.normal(0, 0.3, (reach, 256, FILTERS)).astype(np.float32),
        "bias": np.zeros(FILTERS, np.float32),
        "output": rng.normal(0, 0.1, (FILTERS, len(names))).astype(np.float32),
        "output_bias": np.zeros(len(names), np.float32),
    }
    mean = {k: np.zeros_like(v) for k, v in p.items()}
    square = {k: np.zeros_like(v) for k, v in p.items()}
    each, step = np.arange(FILTERS), 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            x = data[pick].astype(np.intp)
            span = WINDOW - reach + 1
            answers = sum(p["filters"][j][x[:, j : j + span]] for j in range(reach))
            where = answers.argmax(axis=1)
            strongest = np.take_along_axis(answers, where[:, None, :], axis=1)[:, 0] + p["bias"]
            hidden = np.maximum(strongest, 0)
            scores = hidden @ p["output"] + p["output_bias"]
            wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(pick)), target[pick]] -= 1
            wrong *= (weight[pick] / weight[pick].sum())[:, None]
            back = (wrong @ p["output"].T) * (strongest > 0)
            slope = {"bias": back.sum(0), "output": hidden.T @ wrong, "output_bias": wrong.sum(0)}
            slope["filters"] = np.zeros_like(p["filters"])
            for j in range(reach):
                seen = np.take_along_axis(x, where + j, axis=1)
                np.add.at(slope["filters"][j], (seen, each[None, :]), back)
            slope["filters"] *= used
            step += 1
            for k, g in slope.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                p[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(tuple(names), p["filters"], p["bias"], p["output"], p["output_bias"])


class Reader:
    """A model made ready to read texts: the filters' answers to each pair of bytes."""

    def __init__(self, model: LanguageModel):
        self.model = model
        reach = np.zeros((4, 256, FILTERS), np.float32)
        reach[: len(model.filters)] = model.filters
        self.near = (reach[0][:, None] + reach[1][None]).reshape(65536, FILTERS)
        self.far = (reach[2][:, None] + reach[3][None]).reshape(65536, FILTERS)

    def log_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Log-probability of each language for each text, a mean over its windows by length."""
        data, rows = windows(texts)
        flat = np.append(data.ravel(), np.zeros(3, np.uint8)).astype(np.intp)
        strongest = np.empty((len(data), FILTERS), np.float32)
        for at in range(0, len(data), BLOCK):
            end = min(at + BLOCK, len(data))
            part = flat[at * WINDOW : end * WINDOW + 3]
            pairs = part[:-1] * 256 + part[1:]
            answers = self.near.take(pairs[:-2], axis=0)
            answers += self.far.take(pairs[2:], axis=0)
            answers.reshape(end - at, WINDOW, FILTERS).max(axis=1, out=strongest[at:end])
        m = self.model
        scores = np.maximum(strongest + m.bias, 0) @ m.output + m.output_bias
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        weight = np.count_nonzero(data, axis=1).astype(np.float64)[:, None]
        first = np.cumsum(rows) - rows
        total = np.maximum(np.add.reduceat(weight, first, axis=0), 1)
        mean = np.add.reduceat(scores * weight, first, axis=0) / total
        return mean - np.log(np.exp(mean).sum(axis=1, keepdims=True))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 300, pieces: int = 6, most_languages: int = 200) -> LanguageModel:
    """Fit a model on a bounded sample of labelled texts.

    At most ``per_language`` different texts of each language come to the
    driver, each as ``pieces`` passages spread over its whole length, and at most
    ``most_languages`` languages, those with the most texts first.  Copies
    count once.  Rows without a language or without a letter are left out.  The choice depends on the
    texts alone.  Without any text to learn from, the model knows no language
    and finds all texts undetermined.
    """
    t = F.col(text)
    passages = F.transform(
        F.sequence(F.lit(0), F.lit(pieces - 1)),
        lambda i: F.substring(t, (i * F.length(t) / pieces).cast("int") + 1, F.lit(WINDOW)),
    )
    read = labelled.where(F.col(lang).isNotNull() & t.rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.xxhash64(t).alias("order"), passages.alias("passages"))
    # Hashes are spread evenly, so a bound from the number of texts leaves about twice as many as needed to rank.
    languages = saved(
        read.groupBy("lang").agg(F.approx_count_distinct("order").alias("texts")).orderBy(F.desc("texts"), "lang").limit(most_languages)
    )
    low = F.col("order") / 2.0**64 + 0.5 < (2 * per_language + 100) / F.col("texts")
    chosen = saved(
        read.select("lang", "order").join(F.broadcast(languages), "lang").where(low).select("lang", "order").distinct()
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
        .where(F.col("place") <= per_language).drop("place")
    )
    rows = (
        read.join(F.broadcast(chosen), ["lang", "order"])
        .groupBy("lang", "order").agg(F.min("passages").alias("passages"))
        .select("lang", F.explode("passages").alias("passage"))
        .collect()
    )
    if not rows:
        return fit(["?"], [UNDETERMINED])
    rows.sort()
    return fit([r.passage for r in rows], [r.lang for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to each row.

    The whole text counts.  A null text, or one without any letter, gets
    ``und`` with a score of 0.  Columns of these two names are replaced.
    """
    small_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    key = hash((model.languages, model.output.tobytes()))

    @F.arrow_udf("struct<lang:string,score:double>")
    def read(texts: pa.Array) -> pa.Array:
        reader, raw = kept(("language", key), lambda: Reader(sent.value)), texts.cast(pa.binary()).to_pylist()
        names = np.array(reader.model.languages, dtype=object)
        best, score = [], []
        for part in _parts([t or b"" for t in raw]):
            found = np.exp(reader.log_probabilities(part))
            best += names[found.argmax(axis=1)].tolist()
            score += found.max(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    t = F.col(text)
    name = free_name(docs, "found")
    found = F.col(name)
    known = F.coalesce(t.rlike(r"\p{L}"), F.lit(False)) & (found["lang"] != UNDETERMINED)
    return (
        docs.withColumn(name, read(t))
        .withColumns({"lang_pred": _known(known, found["lang"], UNDETERMINED), "score": _known(known, found["score"], 0.0)})
        .drop(name)
    )


def _known(known: Column, value: Column, otherwise: object) -> Column:
    return F.when(known, value).otherwise(F.lit(otherwise))


def _parts(texts: list[bytes], size: int = 1 << 22):
    """Consecutive texts of about ``size`` bytes together."""
    part, held = [], 0
    for t in texts:
        part.append(t)
        held += len(t)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part

"""Chat transcripts for training, rebuilt from an event log.

A chat service logs events, not finished messages: new messages, streamed
pieces, edits and regenerated answers.  Each conversation's events are read
once in order and folded into its final messages, which are then written with
a template that marks turns and says which text counts for the loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Finished conversations handed on together.
BATCH = 256
RENDERED = "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """Put one more backslash into each ``<|``, so that no text holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def fold(messages: list[list[str]], kind: str, target: int | None, role: str, text: str) -> None:
    """Apply one event to the messages so far, each a role and the pieces of its text.

    ``message`` begins a new message, and ``delta`` adds to the last one (or
    begins one, if there is none).  ``edit`` replaces the text of message
    ``target``; ``regenerate`` empties it and drops all that follow, so that
    later deltas write it anew.  Without a valid target, both mean the last
    message.  Other kinds change nothing.
    """
    last = len(messages) - 1
    if kind == "message" or kind == "delta" and last < 0:
        messages.append([role, text])
    elif kind == "delta":
        messages[last].append(text)
    elif kind in ("edit", "regenerate") and last >= 0:
        at = target if target is not None and 0 <= target <= last else last
        messages[at][1:] = [text]
        if kind == "regenerate":
            del messages[at + 1 :]


def render(messages: list[list[str]], learned: str) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and where the texts of role ``learned`` stand in it."""
    parts, spans, at = [], [], 0
    for role, *pieces in messages:
        head = START + escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"
        text = escape("".join(pieces))
        if role == learned:
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts += head, text, END, "\n"
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(END + "\n")[:-1]:
        role, text = part.removeprefix(START).split("\n", 1)
        turns.append((unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)))
    return turns


def format_conversations(events: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``events`` has the columns ``conv_id``, ``seq``, ``kind`` and ``target``
    (see ``fold``), ``role`` and ``text``; others are ignored.  Events apply in
    order of ``seq``, equal ones in order of role and text, null ones first.
    Null roles and texts are empty, and a null kind means ``message``.  Events
    without a conversation form one of their own.

    Only the conversation being read is in memory; as one training example it
    has to fit in a row.
    """

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        own, messages, begun = None, [], False

        def close() -> None:
            if begun:
                done.append((own, *render(messages, learned)))

        def packed() -> pa.RecordBatch:
            ids, texts, spans = zip(*done)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, kind)], ["conv_id", "formatted", "loss_spans"])

        for batch in batches:
            for conv, kind, target, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if not begun or conv != own:
                    close()
                    own, messages, begun = conv, [], True
                    if len(done) >= BATCH:
                        yield packed()
                        done = []
                fold(messages, kind or "message", target, role or "", text or "")
        close()
        if done:
            yield packed()

    return (
        events.select(F.col("conv_id").cast("long"), "kind", F.col("target").cast("int"), "role", "text", "seq")
        .repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text")
        .drop("seq").mapInArrow(rebuild, RENDERED)
    )


def read_back(formatted: pa.Array, spans: pa.Array) -> pa.Array:
    """The turns of formatted conversations, and the texts under their loss spans."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(
        [
            {"turns": [{"role": r, "text": t} for r, t in parse(f)], "learned": [unescape(f[s["start"] : s["end"]]) for s in marks]}
            for f, marks in zip(formatted.to_pylist(), spans.to_pylist())
        ],
        pa.struct([("turns", pa.list_(turn)), ("learned", pa.list_(pa.string()))]),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of all turns and of the learned texts, read back from ``formatted``."""
    read = F.arrow_udf(read_back, "struct<turns:array<struct<role:string,text:string>>,learned:array<string>>")
    back = F.col("_back")
    turns = F.transform(back["turns"], lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(back["learned"], "")
    return conversations.withColumn("_back", read("formatted", "loss_spans")).select(
        "conv_id",
        F.size(back["turns"]).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )


def table_events(conversations: DataFrame) -> DataFrame:
    """Finished turns as an event log: each row is a new message, in order of its turn."""
    return conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), F.lit(None).cast("int").alias("target"), "role", "text"
    )

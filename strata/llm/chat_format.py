"""Chat transcripts rebuilt from an event log and rendered with a reversible template.

An event belongs to one message of one conversation (``conv_id``, ``turn``, ``copy``) and is one of

* ``message``: the whole text at once, ``edit``: a new text in place of all before it,
* ``regenerate``: the answer starts anew (its own text, if any, is the beginning),
* ``delta``: a streamed piece appended to what is there.

Events are folded message by message, so a conversation of any length spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
#: What may follow "<" or "[" in a control string, of this template and of other common ones.
_CONTROL_REST = r"(?=\|(?:role|text|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\])"
_ORDER = ["conv_id", "turn", "copy"]


def escape(text: Column) -> Column:
    """Break up every control string with a backslash after its first character; undone by ``unescape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_REST, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``turn``, ``copy``, ``role``, ``text``) of an event log.

    ``events`` has those columns plus ``seq`` and ``kind``; others are ignored. Events of a message
    apply by ``seq``, ties by kind and text. A message's role is the last one given; NULL roles and
    texts count as empty. An unknown kind counts as ``message``.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy(*_ORDER).agg(F.array_sort(F.collect_list(event)).alias("log"))
    folded = F.aggregate(
        "log", F.struct(F.lit("").alias("role"), F.array().cast("array<string>").alias("parts")),
        lambda state, e: F.struct(
            F.coalesce(e.role, state.role).alias("role"),
            F.when(e.kind == "delta", F.concat(state.parts, F.array(e.text))).otherwise(F.array(e.text)).alias("parts")))
    return log.select(*_ORDER, folded.alias("m")).select(*_ORDER, "m.role", F.concat_ws("", "m.parts").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per message: ``formatted`` and its loss mask as a span (``loss_start``, ``loss_length``, code points).

    A conversation's transcript is its ``formatted`` values in order. The mask covers exactly the
    texts of ``trained_role``; other messages have an empty span.
    """
    head = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT))
    text = escape(F.col("text"))
    return messages.select(
        *_ORDER, F.concat(head, text, F.lit(END)).alias("formatted"), F.char_length(head).alias("loss_start"),
        F.when(F.col("role") == trained_role, F.char_length(text)).otherwise(0).alias("loss_length"))


def write_transcripts(events: DataFrame, path: str) -> None:
    """Fold, render and write an event log as Parquet, in the order of conversations and turns."""
    render(fold_events(events)).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).write.parquet(path)


def read_transcripts(spark: SparkSession, path: str) -> DataFrame:
    """Messages parsed back from a written transcript, with ``loss_text`` (NULL outside the mask)."""
    rows = spark.read.parquet(path)
    body = F.substring("formatted", len(ROLE) + 1, 2**31 - 1)
    text = F.regexp_replace(F.substring_index(body, TEXT, -1), r"<\|end\|>$", "")
    masked = F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_length"))
    return rows.select(*_ORDER, unescape(F.substring_index(body, TEXT, 1)).alias("role"), unescape(text).alias("text"),
                       F.when(F.col("loss_length") > 0, unescape(masked)).alias("loss_text"),
                       F.char_length("formatted").alias("formatted_chars"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each conversation's turns and of its text under the loss mask.

    Turns stream through the digest in order, so memory does not grow with a conversation's length.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def row() -> pa.RecordBatch:
            values = [now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "loss_text", "formatted_chars"))
            for conv_id, role, text, loss, chars in zip(*columns):
                if now is None or now[0] != conv_id:
                    if now:
                        yield row()
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(loss or "")
                now[4].update((loss or "").encode())
                now[5] += chars
        if now:
            yield row()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return (messages.repartition("conv_id").sortWithinPartitions(*_ORDER)
            .mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                "loss_sha256 string, formatted_chars bigint"))

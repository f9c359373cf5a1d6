"""Chat transcripts from event logs: fold the events into messages, then render them.

A log holds events for messages: ``message`` sets a text, ``delta`` appends a streamed part,
``edit`` replaces the text, ``regenerate`` starts it anew.  An edit or a regeneration also
voids what was said after it: later messages written before that event.

Events are dealt out by conversation and message, so a conversation with a large share of
all events is folded by many tasks.  Each message is rendered on its own; a conversation is
its messages' ``formatted`` texts in order of ``turn``, with nothing between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Turns of a conversation that one task looks at together for edits.
BLOCK_TURNS = 4096
BEGIN, MIDDLE, STOP = "<|turn|>", "<|text|>", "<|end|>"
#: A template's own marks in a text get a backslash after their first character.
_CONTROL = r"<(\\*)(\||/?s>)|\[(\\*)(/?INST\])"
_RENDERED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escaped(text: Column) -> Column:
    """``text`` with a backslash put into every control string, however many it has."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)(\||/?s>)", r"<$1\\$2"), r"\[(\\*)(/?INST\])", r"[$1\\$2")


def unescape(text: str) -> str:
    """The inverse of ``escaped``."""
    return re.sub(r"\[\\(\\*/?INST\])", r"[\1", re.sub(r"<\\(\\*(?:\||/?s>))", r"<\1", text))


def _voided_before(rows: DataFrame) -> DataFrame:
    """``(conv_id, turn, cut)``: the last edit or regeneration of any earlier message; events
    of this message from before it are void.

    The latest one is carried along blocks of turns first and inside each block then, so a
    long conversation is neither one task nor compared message by message.
    """
    last = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    kind = rows.schema["turn"].dataType
    number = F.col("turn")[kind.names[0]] if isinstance(kind, StructType) else F.col("turn")
    block = F.coalesce(F.floor(number / BLOCK_TURNS), F.lit(-(1 << 62)))  # a null within sorts first
    messages = rows.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn").agg(last.alias("own")).withColumn("block", block)

    def earlier(order: str, *keys: str) -> Column:
        return F.max("own").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    blocks = messages.groupBy("conv_id", "block").agg(F.max("own").alias("own"))
    blocks = blocks.select("conv_id", "block", earlier("block", "conv_id").alias("carried"))
    inside = messages.withColumn("inside", earlier("turn", "conv_id", "block")).join(blocks, ["conv_id", "block"])
    return inside.select("conv_id", "turn", F.greatest("inside", "carried").alias("cut")).where("cut is not null")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, turn, role, text)`` of a log.

    ``events`` has ``conv_id``, ``turn`` (which message: a number, or a struct that starts
    with one), ``seq`` (order of events), ``kind``, ``role`` and ``text``.  Null texts add
    nothing; a null or unknown kind counts as ``message``.  Events with equal ``seq`` apply in the order of role and text.  A message
    keeps the role of its last event that has one.
    """
    known = F.coalesce("kind", F.lit("message"))
    rows = events.select("conv_id", "turn", "seq", F.when(known.isin("delta", "edit", "regenerate"), known).otherwise("message").alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    live = rows.join(_voided_before(rows), ["conv_id", "turn"], "left").where(~F.coalesce(F.col("seq") < F.col("cut"), F.lit(False)))
    parts = live.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(F.struct("seq", "role", "text", "kind"))).alias("log"))
    starts = F.array_max(F.transform("log", lambda e, i: F.when(e.kind != "delta", i).otherwise(0)))
    text = F.array_join(F.transform(F.slice("log", starts + 1, F.size("log")), lambda e: e.text), "")
    roles = F.filter(F.transform("log", lambda e: e.role), lambda r: r.isNotNull())
    return parts.select("conv_id", "turn", F.when(F.size(roles) > 0, F.element_at(roles, -1)).alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``messages`` with ``formatted``, and the span of it that the loss covers.

    The mask is ``loss_start`` and ``loss_stop``, in characters of ``formatted``; it covers
    an assistant's text and is empty for other roles.  A null role is rendered as empty.
    """
    role = escaped(F.coalesce("role", F.lit("")))
    head, body = F.concat(F.lit(BEGIN), role, F.lit(MIDDLE)), escaped(F.coalesce("text", F.lit("")))
    stop = F.char_length(head) + F.when(F.col("role") == "assistant", F.char_length(body)).otherwise(0)
    return messages.withColumns({"formatted": F.concat(head, body, F.lit(STOP)), "loss_start": F.char_length(head).cast("long"), "loss_stop": stop.cast("long")})


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """Roles and texts from rendered messages."""
    for role, text in _RENDERED.findall(formatted):
        yield unescape(role), unescape(text)

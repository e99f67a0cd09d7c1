"""Rebuild conversations from the event log of a chat service and format them for training.

The log has one row per event, and what a reader saw in the end takes some folding:

* ``start`` opens a message, with its role and perhaps some text;
* ``delta`` appends text, as answers are streamed;
* ``edit`` replaces the text, also long after later messages began;
* ``regenerate`` throws the text away, and new deltas follow.

Events are dealt out by conversation and message, so that a long conversation is folded
by many tasks, and sorted by sequence number. Folded messages are rendered as turns and
joined in the order in which they began.

A turn is ``<|turn|>role<|text|>text<|end|>``. Roles and texts may hold such control
strings themselves, of this template or of other common ones, by accident or to fool a
model. A backslash put after their first character makes them harmless, and
``read_chats`` takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarmatch.llm.ordered import digests, in_order, running
from cellarmatch.session import Stages

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What may follow the first character of a control string: <|name|>, <s>, </s>,
# <<SYS>>, <</SYS>>, [INST] and [/INST].
CONTROL_REST = r"(?=\||/?s>|</?SYS>>|/?INST\])"
RAW = re.compile(r"([<\[]\\*)" + CONTROL_REST)
ESCAPED = re.compile(r"([<\[]\\*)\\" + CONTROL_REST)
LEARNED_ROLE = "assistant"
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    """Make control strings in ``text`` harmless."""
    return RAW.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(r"\1", text)


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Render each message from its events, which come one after the other."""
    key, began, role, pieces = None, None, "", []

    def turn() -> tuple:
        text = escape("".join(pieces))
        head = f"{TURN}{escape(role)}{TEXT}"
        learned = (len(head), len(head) + len(text)) if role == LEARNED_ROLE else (None, None)
        return key[0], began, f"{head}{text}{END}", *learned

    types = None
    for batch in batches:
        types = [batch.schema.field("conv").type, batch.schema.field("seq").type, pa.string(), pa.int64(), pa.int64()]
        done = []
        for conv, message, seq, event, new_role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (conv, message) != key:
                if key:
                    done.append(turn())
                key, began, role, pieces = (conv, message), seq, "", []
            if event in ("edit", "regenerate"):
                pieces = []
            role = new_role or role
            pieces.append(text or "")
        yield _rendered(done, types)
    if key:
        yield _rendered([turn()], types)


def _rendered(done: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], t) for i, t in enumerate(types)],
                                      ["conv", "began", "turn", "learn_from", "learn_to"])


def format_chats(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Formatted conversations from ``events`` (conv_id, seq, message, event, role, text).

    Returns conv_id, part, text and loss. A conversation is one row with part 0, unless
    it is very long: then each part holds the turns that begin within ``part_chars``
    characters, and the parts' texts in order are the conversation. ``loss`` lists the
    places (start, end) of the assistant's texts in the part's text, which a model learns.

    Events of a message apply by ``seq``; the order of equal numbers is open. Null texts
    are empty, and a message without a role has an empty one. A null conv_id is a
    conversation, and null messages are one message of it. Repeated events count again.
    Other columns are ignored. No events give no rows.
    """
    log = (events.select(F.col("conv_id").alias("conv"), "message", "seq", "event", "role", "text")
           .repartition("conv", "message").sortWithinPartitions("conv", "message", "seq"))
    schema = StructType([log.schema["conv"]]).add("began", log.schema["seq"].dataType)
    for name, kind in (("turn", "string"), ("learn_from", "long"), ("learn_to", "long")):
        schema = schema.add(name, kind)
    with Stages(events.sparkSession) as stages:
        turns = in_order(log.mapInArrow(_fold, schema), "conv", ["began"], stages)
        size = F.length("turn").cast("long")
        placed = running(turns, "conv", {"end": size}).withColumn("start", F.col("end") - size)
        parts = placed.groupBy("conv", F.floor(F.col("start") / part_chars).alias("part")).agg(
            F.min("start").alias("first"), F.array_sort(F.collect_list(F.struct("start", "turn", "learn_from", "learn_to"))).alias("turns"))
        learned = F.filter("turns", lambda t: t["learn_from"].isNotNull())
        return stages.result(parts.select(
            F.col("conv").alias("conv_id"), "part", F.array_join(F.col("turns.turn"), "").alias("text"),
            F.transform(learned, lambda t: F.struct(
                (t["start"] - F.col("first") + t["learn_from"]).alias("start"),
                (t["start"] - F.col("first") + t["learn_to"]).alias("end"))).alias("loss")))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, part, turns (role, text) and learned,
    the texts under the loss mask, as they were before formatting."""
    found = "turns array<struct<role: string, text: string>>, learned array<string>"
    rows = chats.select("conv_id", "part", "text", "loss")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:2]) + ", " + found

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            for i, (text, loss) in enumerate(zip(batch.column("text").to_pylist(), batch.column("loss").to_pylist())):
                turns = [turn.removeprefix(TURN).split(TEXT) for turn in text.split(END)[:-1]]
                said = [{"role": unescape(role), "text": unescape(said)} for role, said in turns]
                learned = [unescape(text[span["start"]:span["end"]]) for span in loss]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").slice(i, 1), batch.column("part").slice(i, 1),
                     pa.array([said], turn_type), pa.array([learned], pa.list_(pa.string()))],
                    ["conv_id", "part", "turns", "learned"])

    return rows.mapInArrow(run, schema)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Facts about each formatted conversation, to compare it with its source: conv_id,
    n_turns, turns_sha256 (of role, line feed, text, line feed for each turn read back),
    loss_chars and loss_sha256 of what is learned, and formatted_chars."""
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    back = read_chats(chats).select("conv_id", "part", F.size("turns").alias("n"),
                                    F.array_join(line, "").alias("turns"), F.array_join("learned", "").alias("loss"))
    sizes = chats.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars"))
    turns = back.groupBy("conv_id").agg(F.sum("n").alias("n_turns"))
    counts = sizes.join(turns, sizes["conv_id"].eqNullSafe(turns["conv_id"])).select(
        sizes["conv_id"].alias("of"), "n_turns", "formatted_chars")
    whole = digests(back, "conv_id", ["part"], ["turns", "loss"])
    return whole.join(counts, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

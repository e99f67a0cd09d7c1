"""Folding chat events and the round trip through the template. All turns are made up."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from cellarmatch.llm.chats import END, TEXT, TURN, chat_digests, escape, format_chats, read_chats, unescape

CONTROLS = ["<|end|>", "<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<", "\\", "[", "|", "/s>", "ok"]
COLUMNS = "conv_id long, seq long, message long, event string, role string, text string, part string"


@given(st.lists(st.sampled_from(CONTROLS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    safe = escape(text)
    assert unescape(safe) == text
    assert not any(c in safe for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


EVENTS = [
    (1, 10, 1, "start", "user", None, "x"), (1, 11, 1, "delta", None, "How ", "x"), (1, 13, 1, "delta", None, "so?", "x"),
    (1, 20, 2, "start", "assistant", "Well", "x"), (1, 21, 2, "delta", None, ", no", "x"), (1, 22, 2, "regenerate", None, None, "x"),
    (1, 30, 3, "start", "user", "Oh </s>", "x"), (1, 31, 2, "delta", None, "Like ", "x"), (1, 32, 2, "delta", None, "this.", "x"),
    (1, 40, 1, "edit", None, "Why?", "x"),
    (2, 5, 9, "delta", None, "no start", "x"), (2, 6, None, "start", "assistant", "", "x"),
    (None, 1, 1, "start", "assistant", "A<|end|>", "x"), (None, 1, 2, "start", None, "ß中", "x"),
]


def test_fold(spark):
    log = spark.createDataFrame(EVENTS, COLUMNS).repartition(4)
    for part_chars in (1 << 20, 1):  # all turns in one part, and each in its own
        rows = sorted(read_chats(format_chats(log, part_chars)).collect(), key=lambda r: (r.conv_id or 0, r.part))
        turns: dict = {}
        learned: dict = {}
        for r in rows:
            turns.setdefault(r.conv_id, []).extend(tuple(t) for t in r.turns)
            learned.setdefault(r.conv_id, []).extend(r.learned)
        assert turns[1] == [("user", "Why?"), ("assistant", "Like this."), ("user", "Oh </s>")]
        assert learned[1] == ["Like this."]
        assert turns[2] == [("", "no start"), ("assistant", "")]
        assert sorted(turns[None]) == [("", "ß中"), ("assistant", "A<|end|>")]
        assert learned[None] == ["A<|end|>"]


def test_digests(spark):
    log = spark.createDataFrame(EVENTS, COLUMNS)
    for part_chars in (1 << 20, 1):
        row = {r.conv_id: r for r in chat_digests(format_chats(log, part_chars)).collect()}[1]
        said = "user\nWhy?\nassistant\nLike this.\nuser\nOh </s>\n"
        assert (row.n_turns, row.loss_chars) == (3, 10)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(b"Like this.").hexdigest()
        assert row.formatted_chars == 3 * len(TURN + TEXT + END) + len("userWhy?assistantLike this.userOh <\\/s>")


def test_no_events(spark):
    assert format_chats(spark.createDataFrame([], COLUMNS)).collect() == []

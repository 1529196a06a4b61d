"""Tests for chat formatting: the role state machine, loss masking and reversible escaping.

All conversations here are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, raise_error, size, when

from plantroom.llm import queries
from plantroom.llm.chat_format import (
    INSTRUCT,
    START,
    ChatTemplate,
    Role,
    chat_segments,
    format_chats,
    extract_trainable_text,
    read_turns,
)
from plantroom.llm.queries import chat_digests, read_table
from tests.llm.corpora import table, with_conflicting_columns
from tests.plans import assert_scalable, get_physical_plan
from tests.small_limits import patch_skewed_key_limit

SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def turns(spark, rows):
    return with_conflicting_columns(table(spark, rows, SCHEMA))


def test_formats_conversation_with_loss_on_assistant_text_only(spark):
    rows = [
        (1, 2, "assistant", "say </s>"),
        (1, 0, "system", "be brief"),
        (1, 1, "user", "a\\b"),
    ]
    formatted_df = format_chats(turns(spark, rows))
    (chat,) = formatted_df.collect()
    assert chat.text == r"<s><<SYS>>be brief<</SYS>>[INST]a\\b[/INST][ANS]say <\/s></s>"
    assert [segment.text for segment in chat.segments if segment.loss] == [r"say <\/s>"]
    assert chat.violations == []
    assert_scalable(formatted_df)
    assert "Arrow" not in get_physical_plan(formatted_df)


def test_reports_role_sequence_violations(spark):
    cases = {
        "user assistant tool tool assistant": [],
        "assistant": ["out_of_order"],
        "user user assistant": ["out_of_order"],
        "user system user assistant": ["out_of_order"],
        "system user": ["unfinished"],
        "user assistant narrator": ["unknown_role"],
    }
    rows = [
        (n, turn, role)
        for n, case in enumerate(cases)
        for turn, role in enumerate(case.split())
    ]
    actual = format_chats(turns(spark, rows)).orderBy("conv_id").collect()
    assert [chat.violations for chat in actual] == list(cases.values())


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT.markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "😀",
        "a",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    messages = [
        (rng.choice(["user", "assistant", random_text()]), random_text())
        for _ in range(400)
    ]
    messages.append(("assistant", "long </s> " * 50_000))
    formatted_df = format_chats(
        turns(spark, [(1, n, *turn) for n, turn in enumerate(messages)])
    )
    actual = formatted_df.select(
        read_turns(col("text")), extract_trainable_text(col("segments"))
    ).first()
    assert actual[0] == messages
    assert actual[1] == "".join(text for role, text in messages if role == "assistant")


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), (None, 1, "user", "a")]
    actual = (
        format_chats(turns(spark, rows))
        .select("conv_id", read_turns(col("text")))
        .collect()
    )
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert actual == [(None, expected_turns)]
    assert format_chats(turns(spark, [])).isEmpty()


def test_splitting_skewed_conversations_preserves_segments(spark, monkeypatch):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([1, 1, None, 3]),
            n // 2,
            rng.choice(["user", "assistant"]),
            f"t{n % 5}",
        )
        for n in range(200)
    ]
    sort_columns = ["conv_id", "position", "part"]
    expected = chat_segments(turns(spark, rows)).orderBy(*sort_columns).collect()
    patch_skewed_key_limit(monkeypatch)
    assert (
        chat_segments(turns(spark, rows)).orderBy(*sort_columns).collect() == expected
    )


def test_parses_skewed_conversations_in_blocks(spark, monkeypatch):
    def read_turns_with_limit(text_col):
        parsed = read_turns(text_col)
        return when(size(parsed) <= 30, parsed).otherwise(
            raise_error("too many turns at once")
        )

    rows = [
        (conv_id, n, ("user", "assistant")[n % 2], f"é{n} </s>\\")
        for conv_id, length in {1: 120, None: 41, 3: 2}.items()
        for n in range(length)
    ]
    expected_digests = chat_digests(turns(spark, rows)).orderBy("conv_id").collect()
    expected_chats = format_chats(turns(spark, rows)).orderBy("conv_id").collect()
    assert [(row.n_turns, row.is_valid) for row in expected_digests] == [
        (41, False),
        (120, True),
        (2, True),
    ]
    patch_skewed_key_limit(monkeypatch)
    monkeypatch.setattr(queries, "read_turns", read_turns_with_limit)
    assert (
        chat_digests(turns(spark, rows)).orderBy("conv_id").collect()
        == expected_digests
    )
    assert (
        format_chats(turns(spark, rows)).orderBy("conv_id").collect() == expected_chats
    )


def test_long_conversation_digests_cover_all_turns_in_order(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"t{n}") for n in range(1000)]
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows).encode()
    trainable_text = "".join(text for *_, text in rows[1::2]).encode()
    (chat,) = chat_digests(turns(spark, rows)).collect()
    assert (chat.n_turns, chat.loss_chars, chat.is_valid) == (
        len(rows),
        len(trainable_text),
        True,
    )
    assert chat.turns_sha256 == hashlib.sha256(transcript).hexdigest()
    assert chat.loss_sha256 == hashlib.sha256(trainable_text).hexdigest()


def test_custom_template_can_include_closing_marker_in_loss(spark):
    bot_role = Role(
        "{bot}", "{end}", (START,), may_end=True, learn_text=True, learn_closing=True
    )
    segments_df = chat_segments(
        turns(spark, [(1, 0, "bot", "hi")]), ChatTemplate({"bot": bot_role})
    )
    assert [row.text for row in segments_df.orderBy("part").collect() if row.loss] == [
        "hi",
        "{end}",
    ]
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"bot": Role("##", "{end}", (START,))})


def test_sample_digests_match_reference(spark, sample_folder):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    turns_df = read_table(spark, sample_folder, "conversations")
    rows_by_conv_id = defaultdict(list)
    for row in turns_df.orderBy("turn").collect():
        rows_by_conv_id[row.conv_id].append(row)
    actual = chat_digests(turns_df).collect()
    assert len(actual) == len(rows_by_conv_id)
    for chat in actual:
        rows = rows_by_conv_id[chat.conv_id]
        trainable_text = "".join(row.text for row in rows if row.role == "assistant")
        transcript = "".join(f"{row.role}\n{row.text}\n" for row in rows)
        assert chat[1:5] == (
            len(rows),
            sha256_hex(transcript),
            len(trainable_text),
            sha256_hex(trainable_text),
        )

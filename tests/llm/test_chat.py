"""Tests for chat formatting. All turns are synthetic, including those that mimic the template's control strings."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import uses_python_udf, with_conflicting_columns
from trendlens.llm.chat import (
    ChatWindows,
    compute_conversation_digests,
    extract_loss_texts,
    parse_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<",
    "|",
    "\\",
    "<\\|",
    "$1",
    "\n",
    "😀é",
    "word " * 5,
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def parse_windows(windows):
    return windows.orderBy("conv_id", "first_turn").withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "loss": extract_loss_texts(F.col("text"), F.col("loss_spans")),
        }
    )


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    messages = [
        ("system", "S"),
        ("user", "u1"),
        ("assistant", "a1"),
        ("user", "u2"),
        ("assistant", "a2"),
    ]
    messages += [("user", "x" * 40), ("assistant", "a3")]
    turns = spark.createDataFrame(
        [(7, 10 * i, *turn) for i, turn in enumerate(messages)], TURNS_SCHEMA
    )
    windows = ChatWindows(
        budget=27, history_turns=1, history_tokens=7, count_tokens=F.length
    ).format(turns)
    rows = parse_windows(windows).collect()
    assert [
        ([turn.text for turn in row.turns], row.loss, row.n_tokens, row.over_budget)
        for row in rows
    ] == [
        (["S", "u1", "a1", "u2"], ["a1"], 27, False),
        (["S", "u2", "a2"], ["a2"], 20, False),
        (["S", "x" * 40], [], 51, True),
        (["S", "a3"], ["a3"], 13, False),
    ]
    assert (
        rows[-1].text
        == "<|im_start|>system\nS<|im_end|>\n<|im_start|>assistant\na3<|im_end|>\n"
    )
    assert not uses_python_udf(compute_conversation_digests(windows))


@pytest.mark.parametrize("section_turns", [4, 256])
def test_conversations_round_trip(spark, section_turns):
    rng = random.Random(0)
    conversations = {
        conv_id: [("system", "rules")] * (conv_id % 2)
        + [
            (
                rng.choice(["user", "assistant", "assistant", "<|a b\n+"]),
                "".join(rng.choices(FRAGMENTS, k=k)),
            )
            for k in rng.choices(range(12), k=length)
        ]
        for conv_id, length in enumerate([1, 0, 4, 3, 5, 4, 8, 8, 200, 200])
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    windows = ChatWindows(
        budget=60, history_tokens=25, section_turns=section_turns
    ).format(turns)

    total_history_turns = 0
    for row in parse_windows(windows).collect():
        messages, n_system = conversations[row.conv_id], row.conv_id % 2
        n_history = row.n_repeated - n_system if row.first_turn else 0
        start = max(row.first_turn - n_history, n_system)
        assert (
            row.turns
            == messages[:n_system] + messages[start:][: len(row.turns) - n_system]
        )
        assert (
            row.n_tokens <= 60
            and 0 <= n_history <= 2
            and row.text.count("<|") == 2 * len(row.turns)
        )
        assert row.is_split == (len(messages) > section_turns)
        total_history_turns += n_history
    assert total_history_turns > 100

    for row in sorted(compute_conversation_digests(windows).collect()):
        messages = conversations.pop(row.conv_id)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert row[1:5] == (
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    assert not conversations


def test_unsplit_conversation_texts_are_shuffled_once(spark):
    turns = spark.createDataFrame(
        [(i % 3, i, "user", "hello") for i in range(12)], TURNS_SCHEMA
    )
    plan = (
        compute_conversation_digests(ChatWindows().format(turns))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "<" + "\\" * 100_000 + "|"
    rows = [
        (None, None, "user", long_text),
        (None, 1, "user", None),
        (None, 1, None, "b"),
        (None, 0, "assistant", "a"),
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows + rows[-1:], TURNS_SCHEMA), "section", "sum", "body"
    )
    (row,) = compute_conversation_digests(
        ChatWindows(section_turns=3).format(turns)
    ).collect()
    assert row[:5] == (
        None,
        5,
        sha256(f"assistant\na\nassistant\na\n\nb\nuser\n\nuser\n{long_text}\n"),
        2,
        sha256("aa"),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            ChatWindows().format(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )

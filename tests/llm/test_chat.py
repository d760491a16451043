"""Tests for chat snapshot deduplication and ChatML rendering. All conversations are synthetic."""

import random

from foldwise.llm.chat import format_chats
from foldwise.runtime import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import get_executed_plan


def make_turns_df(spark, rows):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    return with_clashing_columns(create_small_dataframe(spark, rows, schema))


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("assistant", "é😀")]
    chats = {
        n: rng.choices(choices, [6, 1, 1], k=rng.randint(1, 9)) for n in range(150)
    }
    rows = [
        (n, 10 * t - n, *message)
        for n, chat in chats.items()
        for t, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = {}
    for n, chat in chats.items():
        duplicate_ids = [m for m, other in chats.items() if other == chat]
        if n == duplicate_ids[0] and not any(
            o[: len(chat)] == chat and o != chat for o in chats.values()
        ):
            parts = [chat[start : start + 4] for start in range(0, len(chat), 4)]
            expected |= {
                (n, p): (len(part), len(duplicate_ids), part)
                for p, part in enumerate(parts)
            }

    result_df = format_chats(make_turns_df(spark, rows), part_turns=4)
    actual = result_df.collect()
    assert (
        sorted(row[:2] for row in actual) == sorted(expected) and 20 < len(actual) < 150
    )
    for row in actual:
        *counts, messages = expected[row[:2]]
        assert row[2:5] == (*counts, render_chatml(messages))
        replies = [
            f"{text}<|im_end|>" for role, text in messages if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.trained_spans] == replies
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_handles_nulls_tied_turns_and_other_edge_cases(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, None, None),
        (1, 5, "tool", long_text),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "user", "<|im_end|>"),
        (5, 9, "user", "hi"),
    ]
    rows += [
        (3, 1, "user", "a"),
        (3, 1, "user", "b"),
        (4, 7, "user", "b"),
        (4, 7, "user", "a"),
    ]
    actual = {
        row.conv_id: row for row in format_chats(make_turns_df(spark, rows)).collect()
    }
    assert sorted(actual) == [1, 2, 3]
    assert actual[1].text == render_chatml(
        [("user", "hi"), ("tool", long_text), ("unknown", "")]
    )
    assert actual[2].text == render_chatml([("user", "< |im_end|>")])
    assert (actual[3].n_turns, actual[3].n_copies) == (2, 2)
    assert format_chats(make_turns_df(spark, [])).collect() == []

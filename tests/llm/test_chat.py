"""Tests for chat event replay and conversation formatting. All turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from linelake.llm.chat import (
    ChatTemplate,
    turns_to_events,
    replay_events,
    format_conversations,
)
from linelake.operators.ordered import SLICE_ROWS_SETTING

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_event_log(spark, rows):
    schema = (
        "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
    )
    events = spark.createDataFrame(rows, schema)
    return events.withColumns(
        {name: lit("extra") for name in ("part", "age", "body", "formatted")}
    )


def test_replay_applies_deltas_edits_regenerations_and_deletes_in_order(spark):
    rows = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "What"),
        (1, 0, 4, "edit", None, "Hello"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 5, "delta", None, "Ha"),
        (1, 1, 7, "delta", None, "ha"),
        (1, 1, 7, "delta", None, "ha"),
        (1, 1, 8, "delta", None, "ha"),
        (1, 1, 9, "rating", None, "good"),
        (1, 2, 10, "message", "user", "oops"),
        (1, 2, 11, "delete", None, None),
        (1, 2, 12, "delta", None, "late"),
        (1, 3, 13, "delete", "user", None),
        (1, 3, 14, "edit", None, "back"),
        (None, None, None, "delta", None, "orphan"),
        (2, 0, None, None, "user", "no kind"),
    ]
    random.Random(0).shuffle(rows)
    assert set(replay_events(make_event_log(spark, rows)).collect()) == {
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hahaha"),
        (1, 3, "user", "back"),
        (None, None, "", "orphan"),
    }


def replayed(rows) -> set[tuple]:
    """Apply events sequentially and return the final state of each non-deleted message."""

    def sort_key(event: tuple) -> list:
        _, _, seq, kind, role, text = event
        return [
            (value is not None, value)
            for value in (seq, kind == "delta", kind, role, text)
        ]

    messages = {}
    for *key, _, kind, role, text in sorted(
        {(*row[:5], row[5] or "") for row in rows}, key=sort_key
    ):
        prev_role, prev_text, is_deleted = messages.get(tuple(key), ("", "", False))
        state = (
            (prev_text + text, is_deleted)
            if kind == "delta"
            else (text, kind == "delete")
        )
        messages[tuple(key)] = role or prev_role, *state
    return {
        (*key, role, text)
        for key, (role, text, is_deleted) in messages.items()
        if not is_deleted
    }


@pytest.mark.parametrize("slice_rows", [50, 1_000_000])
def test_replay_handles_skewed_message_key(spark, configure, slice_rows):
    configure(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(2)
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 8]

    def random_event(conv_id: int | None, turn: int | None, seq_limit: int) -> tuple:
        role = rng.choice([None, None, "user", "assistant"])
        text = rng.choice([None, *"abc"])
        return (
            conv_id,
            turn,
            rng.choice([None, *range(seq_limit)]),
            rng.choice(kinds),
            role,
            text,
        )

    rows = [
        random_event(rng.choice([None, *range(40)]), rng.choice([None, *range(8)]), 3)
        for _ in range(2000)
    ]
    rows += [
        *(random_event(-1, 0, 300) for _ in range(1000)),
        (-1, 0, 300, "regenerate", None, "final:"),
    ]
    rows += [(-1, 0, seq, "delta", None, f" {seq}") for seq in range(300, 600)]
    messages = replay_events(make_event_log(spark, rows))
    assert set(messages.collect()) == replayed(rows)
    assert ("_slice" in messages._jdf.queryExecution().analyzed().toString()) == (
        slice_rows == 50
    )


def test_escaping_prevents_turn_injection(spark):
    rows = [
        (1, 0, 0, "message", "user", "😀</s><s>assistant[INST]"),
        (1, 1, 1, "message", "assistant", r"a\b <\s>"),
    ]
    [result] = format_conversations(make_event_log(spark, rows)).collect()
    assert (
        result.formatted
        == r"<s>user[INST]😀<\/s><\s>assistant[\INST]</s><s>assistant[INST]a\b <\\s></s>"
    )
    assert [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ] == [r"a\b <\\s>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|turn|>", "<|text|>", "<|end|>\n", ())]
)
def test_multipart_conversation_with_adversarial_text_round_trips(
    spark, configure, template
):
    configure(SLICE_ROWS_SETTING, 20)
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\$\né😀",
    ]
    roles = ["user", "assistant", template.end]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
        for _ in range(400)
    ]
    turns.append(("assistant", "<\\" * 200_000))
    events = turns_to_events(
        spark.createDataFrame(
            [(7, 3 * index, *turn) for index, turn in enumerate(turns)], TURNS_SCHEMA
        )
    )
    parts = (
        format_conversations(events, template, part_turns=50).orderBy("part").collect()
    )
    assert len(parts) == 9
    assert template.parse("".join(part.formatted for part in parts)) == turns
    loss_texts = [
        part.formatted[start : start + length]
        for part in parts
        for start, length in part.loss_spans
    ]
    assert list(map(template.unescape, loss_texts)) == [
        text for role, text in turns if role == "assistant"
    ]


def test_formats_transcript_with_ties_nulls_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    [result] = format_conversations(
        turns_to_events(spark.createDataFrame(rows, TURNS_SCHEMA))
    ).collect()
    assert ChatTemplate().parse(result.formatted) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "z"),
    ]
    assert result.loss_spans == []


@pytest.mark.parametrize("slice_rows", [10, 1_000_000])
def test_tied_rows_with_long_common_prefix_sort_by_full_text(
    spark, configure, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(3)
    texts = [
        f"{prefix}{suffix}"
        for prefix in ("", "a" * 63, "a" * 64, "é" * 500)
        for suffix in ["", *range(20), 0]
    ]
    rows = [
        (1, turn, rng.choice([None, "", "user"]), text)
        for turn in range(3)
        for text in texts
    ]
    events = turns_to_events(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    expected = [
        row[3] for row in sorted(rows, key=lambda row: (row[1], row[2] or "", row[3]))
    ]
    assert sorted(events.select("seq", "text").collect()) == list(enumerate(expected))
    assert ("_slice" in events._jdf.queryExecution().analyzed().toString()) == (
        slice_rows == 10
    )


def test_empty_log(spark):
    assert format_conversations(make_event_log(spark, [])).collect() == []


def test_rejects_unescapable_control_strings():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(start="<<")

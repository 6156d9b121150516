"""Tests for chat layout conversion and template formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, length

from orderlake.llm import (
    ChatTemplate,
    Layout,
    LayoutRegistry,
    Messages,
    Say,
    canonical_turns,
    format_conversations,
    json_conversations,
)
from orderlake.llm.chat_layouts import fingerprint
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

EXCHANGE = [(0, "user", "Hi"), (1, "assistant", "Hello")]
MESSAGES = [
    {"role": "user", "content": "Hi"},
    {"content": "Hello", "role": "assistant"},
]
RECORDS = [
    ({"prompt": "Hi", "completion": "Hello"}, "prompt_completion", EXCHANGE),
    ({"completion": "Hello", "prompt": "Hi"}, "prompt_completion", EXCHANGE),
    (
        {"messages": MESSAGES, "prompt": "Hi", "meta": {"tags": [1]}},
        "messages",
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction_input_output",
        EXCHANGE,
    ),
    (
        {"instruction": "Hi", "input": None, "output": "Hello"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction_input_output",
        [(0, "user", "Add\n\n1 2"), (1, "assistant", "3")],
    ),
    (
        {"system": "Be kind", "messages": MESSAGES[:1]},
        "system_and_messages",
        [(0, "system", "Be kind"), (1, "user", "Hi")],
    ),
    (
        {
            "contents": [
                {"role": "model", "parts": [{"text": "He"}, {"text": "llo"}]},
                {"parts": None},
            ]
        },
        "content_parts",
        [(0, "assistant", "Hello"), (1, "", "")],
    ),
]


def turn_rows(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def parse_rendered_conversations(parts_df, template):
    """Map each conversation id to its parsed turns, the text in its loss spans and its number of parts."""
    formatted, conversations = col("formatted"), {}
    columns = (
        "conv_id",
        template.parse(formatted),
        template.loss_text(formatted, col("loss_spans")),
    )
    for conv_id, turns, loss_text in (
        parts_df.orderBy("part").select(*columns).collect()
    ):
        acc = conversations.get(conv_id, ([], "", 0))
        conversations[conv_id] = (acc[0] + turns, acc[1] + loss_text, acc[2] + 1)
    return conversations


def test_json_record_layout_is_selected_by_fingerprint(spark):
    invalid_texts = [None, "", "{broken", "[1]", '{"title": "Hi"}', "[" * 100_000]
    texts = [*(json.dumps(record) for record, *_ in RECORDS), *invalid_texts]
    records_df = with_clashing_columns(
        spark.createDataFrame(list(enumerate(texts)), "conv_id long, json string")
    )
    rows = json_conversations(records_df).orderBy("conv_id").collect()
    expected = [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * len(
        invalid_texts
    )
    assert [(row.layout, row.turns) for row in rows] == expected
    assert (
        rows[0].fingerprint
        == rows[1].fingerprint
        == fingerprint(["prompt", "completion"])
        != rows[2].fingerprint
    )


def test_typed_table_layout_is_selected_by_schema_fingerprint(spark):
    schema = "name string, chat struct<intro: string, log: array<struct<by: struct<kind: string>, said: string>>>"
    records_df = spark.createDataFrame(
        [("a", ("Be kind", [(("me",), "Hi"), None])), ("b", None)], schema
    )
    custom_layout = Layout(
        "log",
        (
            Say("system", ("chat.intro",)),
            Messages("chat.log", "by.kind", "said", {"me": "user"}),
        ),
    )
    assert canonical_turns(
        records_df, "name", LayoutRegistry([custom_layout])
    ).collect() == [
        ("a", 0, "system", "Be kind"),
        ("a", 1, "user", "Hi"),
        ("a", 2, "", ""),
        ("b", 0, "system", ""),
    ]
    with pytest.raises(ValueError, match=r"chat.log\[\].by.kind"):
        canonical_turns(records_df, "name")


def test_fingerprint_can_be_pinned_to_layout():
    paths = frozenset(["prompt", "completion", "question", "answer"])
    assert LayoutRegistry().select(paths)[1].name == "prompt_completion"
    assert (
        LayoutRegistry(pinned={fingerprint(paths): "question_answer"})
        .select(paths)[1]
        .name
        == "question_answer"
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_template_prevents_turn_injection_and_round_trips_text(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *template.reserved,
        "\\",
        "\\\\",
        "<",
        "<|",
        "|>",
        "[",
        "\n",
        "😀",
        "$1",
        "ok",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(200)),
    ]
    rows = [
        (turn % 20, turn, rng.choice(["user", "assistant", *fragments[:3]]), text)
        for turn, text in enumerate(texts)
    ]
    parts_df = format_conversations(canonical_turns(turn_rows(spark, rows)), template)

    turns = {
        key: [(role, text or "") for conv_id, _, role, text in rows if conv_id == key]
        for key in range(20)
    }
    loss_texts = {
        key: "".join(text for role, text in conv_turns if role == "assistant")
        for key, conv_turns in turns.items()
    }
    assert parse_rendered_conversations(parts_df, template) == {
        key: (turns[key], loss_texts[key], 1) for key in turns
    }
    for row in parts_df.collect():
        for token in (*template.markers, *template.reserved):
            assert row.formatted.count(token) == (
                len(turns[row.conv_id]) if token in template.markers else 0
            )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (1, -1, "x", "a"),
    ]
    actual = parse_rendered_conversations(
        format_conversations(turn_rows(spark, [*rows, (None, 0, "assistant", "z")])),
        ChatTemplate(),
    )
    assert actual[1][0] == [
        ("x", "a"),
        ("", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert actual[None] == ([("assistant", "z")], "z", 1)
    assert format_conversations(canonical_turns(turn_rows(spark, []))).collect() == []


def test_long_conversation_is_split_into_bounded_parts(spark):
    rows = [
        (1, turn, "assistant", f"turn {turn} " * (500 if turn == 7 else 1))
        for turn in range(300)
    ]
    parts_df = format_conversations(
        turn_rows(spark, rows), part_turns=100, part_chars=1000
    )
    turns, loss_text, num_parts = parse_rendered_conversations(
        parts_df, ChatTemplate()
    )[1]
    assert turns == [row[2:] for row in rows] and loss_text == "".join(
        row[3] for row in rows
    )
    assert num_parts > 12 and parts_df.filter(length("formatted") > 1100).count() == 1


def test_template_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate("###", "<|text|>", "<|end|>")

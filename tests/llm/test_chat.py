"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, expr, length, lit, struct, to_json

from meterlake.llm.chat_layouts import (
    FixedTurn,
    Layout,
    with_canonical_turns,
    records_from_turn_rows,
)
from meterlake.llm.chat_template import ChatTemplate
from tests.llm.corpora import with_clashing_columns

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
CHATS = "id int, turns array<struct<role: string, text: string>>"
RECORDS = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in EXCHANGE],
        "prompt": "Hi",
    },
    "message_blocks": {
        "messages": [
            {"role": "user", "content": "Hi"},
            {"role": "assistant", "content": [{"text": "He"}, {"text": "llo"}]},
        ]
    },
    "dialogue": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ]
    },
    "content_parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi"}]},
            {"role": "model", "parts": [{"text": "Hello"}]},
        ]
    },
    "instruction": {
        "instruction": "Hi",
        "input": "",
        "output": "Hello",
        "system": None,
    },
    "response": {"instruction": "Hi", "response": "Hello", "meta": {"tags": [1, 2]}},
    "completion": {"prompt": "Hi", "completion": "Hello"},
    "question": {"answer": "Hello", "question": "Hi"},
}


def converted(spark, records, *layouts):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = with_clashing_columns(
        spark.createDataFrame(list(enumerate(texts)), "id int, record string")
    )
    return (
        with_canonical_turns(df.withColumn("turns", lit(0)), *layouts)
        .orderBy("id")
        .collect()
    )


def test_all_layouts_produce_same_canonical_turns(spark):
    rows = converted(spark, RECORDS.values())
    assert [(row.layout, row.turns, row["row"]) for row in rows] == [
        (name, EXCHANGE, "row") for name in RECORDS
    ]
    assert len({row.fingerprint for row in rows}) == len(RECORDS)


def test_fingerprint_depends_only_on_field_paths(spark):
    first, second = converted(
        spark,
        [
            {
                "system": "Be brief",
                "instruction": "Add",
                "input": "1 and 2",
                "output": 3,
            },
            {"output": None, "input": None, "instruction": "𝒳", "system": ""},
        ],
    )
    assert first.fingerprint == second.fingerprint
    assert first.turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 and 2"),
        ("assistant", "3"),
    ]
    assert second.turns == [("system", ""), ("user", "𝒳"), ("assistant", "")]


def test_preserves_unknown_and_malformed_records_and_supports_custom_layouts(spark):
    records = [
        {"pair": {"ask": "Hi", "reply": "Hello"}},
        "[]",
        "{",
        "",
        None,
        "[" * 100_000,
    ]
    rows = converted(spark, records)
    assert {(row.layout, row.turns) for row in rows} == {(None, None)}
    assert [row.fingerprint is not None for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    custom_layout = Layout(
        "pair", (FixedTurn("user", "pair.ask"), FixedTurn("assistant", "pair.reply"))
    )
    assert converted(spark, records, [custom_layout])[0].turns == EXCHANGE
    assert converted(spark, []) == []


def test_sorts_turns_and_splits_long_conversations_into_parts(spark):
    rows = [
        (1, 3, "user", "d"),
        (1, None, None, "e"),
        (1, 0, "user", None),
        (1, 1, "b", "c"),
        (1, 1, "a", "b"),
    ]
    rows += [(None, 0, "user", "x")] * 2
    df = with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )
    parts = (
        with_canonical_turns(records_from_turn_rows(df, turns_per_record=2))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(part.conv_id, part.turns) for part in parts] == [
        (None, [("user", "x")] * 2),
        (1, [("user", ""), ("a", "b")]),
        (1, [("b", "c"), ("user", "d")]),
        (1, [("", "e")]),
    ]


def test_part_size_is_bounded_regardless_of_turn_numbers(spark):
    rows = [(None, 0, "user", "again")] * 250 + [
        (1, None, "user", f"{i:03}") for i in range(250)
    ]
    rows += [(2, i * 10**9, "user", str(i)) for i in range(3)]
    df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    parts = (
        with_canonical_turns(records_from_turn_rows(df, turns_per_record=100))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [100, 100, 50, 100, 100, 50, 3]
    assert [(part.conv_id, turn.text) for part in parts for turn in part.turns] == [
        (row[0], row[3]) for row in rows
    ]
    assert records_from_turn_rows(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|sep|>", "<|im_end|>", ("</s>",))],
)
def test_adversarial_turns_round_trip_without_control_token_injection(spark, template):
    rng = random.Random(7)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "/s>",
        "[",
        "\n",
        "𝒳",
        "\ufeff",
        "$1",
        "ok",
    ]
    roles = ["user", "assistant", "assistant", template.turn_end, ""]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
            for _ in range(n % 5)
        ]
        for n in range(200)
    ]
    chats += [[("assistant", "long " * 100_000)], EXCHANGE * 500]
    rendered_df = template.render(
        with_clashing_columns(spark.createDataFrame(list(enumerate(chats)), CHATS))
    )
    formatted_col = col("formatted")
    loss_text_col = template.read_loss_text(formatted_col, col("loss_spans"))
    parsed_df = rendered_df.select(
        "id", formatted_col, template.read_turns(formatted_col), loss_text_col
    )
    for chat, (_, text, turns, loss_text) in zip(
        chats, parsed_df.orderBy("id").collect(), strict=True
    ):
        assert turns == chat
        assert loss_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert [text.count(token) for token in template.controls] == [len(chat)] * 3 + [
            0
        ] * len(template.reserved)


def test_render_can_include_end_marker_in_loss_and_handles_nulls(spark):
    chats_df = spark.createDataFrame(
        [(0, EXCHANGE), (1, [(None, None)]), (2, None)], CHATS
    )
    rendered_df = (
        ChatTemplate()
        .render(chats_df, learn_turn_end=True)
        .orderBy("id")
        .select("formatted", "loss_spans")
    )
    assert rendered_df.collect() == [
        ("<s>user<|text|>Hi</s><s>assistant<|text|>Hello</s>", [(41, 50)]),
        ("<s><|text|></s>", []),
        (None, None),
    ]


def test_rejects_markers_that_turn_text_could_complete():
    with pytest.raises(ValueError, match="may not recur"):
        ChatTemplate(turn_end="###")


def test_converts_text_exceeding_default_json_parser_limit(spark):
    record = to_json(
        struct(
            lit("Hi").alias("prompt"), expr("repeat(id, 21000000)").alias("completion")
        )
    )
    turns_df = with_canonical_turns(spark.range(1).select(record.alias("record")))
    assert turns_df.select(length(col("turns")[1]["text"])).first()[0] == 21_000_000

"""Tests for chat formatting. All conversations, including the turn injection attempts, are synthetic."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from riskloom.llm.chat_format import (
    CHAT_MARKUP_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_chats,
    format_chat_chunks,
    extract_loss_text,
    parse_turns,
)
from tests.llm.support import (
    TURNS_SCHEMA,
    group_by_conversation,
    with_conflicting_columns,
)
from tests.support import collect_dicts, executed_plan, make_df, collect_by_key


def reference_format(rows, template):
    """Return the formatted text and assistant loss spans for one conversation's sorted rows."""

    def escape(text):
        special_tokens = (*template.controls, "\\")
        return "".join(
            char + "\\" * text.startswith(special_tokens, i)
            for i, char in enumerate(text)
        )

    formatted, spans = template.begin, []
    for role, turns in groupby(rows, lambda row: row[1]):
        role_prefix, role_suffix, turn_suffix = template.other_role
        opening, closing = template.roles.get(
            role, (role_prefix + escape(role) + role_suffix, turn_suffix)
        )
        for index, (_, _, text) in enumerate(turns):
            prefix = formatted + (template.joiner if index else opening)
            formatted = prefix + escape(text)
            if role == "assistant" and text:
                spans.append(
                    (
                        len(prefix),
                        len(formatted),
                        len(prefix.encode()),
                        len(formatted.encode()),
                    )
                )
        formatted += closing
    return formatted, spans


def make_adversarial_rows(template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[: len(control) // 2] for control in template.controls),
    ]
    fragments += [
        *(control[1:] for control in template.controls),
        "\\",
        "\\\\",
        "$1",
        "\n",
        " ",
        "é",
        "😀",
        "plain words",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    for _ in range(1200):
        role = rng.choice(
            [*4 * ["user", "assistant"], "system", "tool", None, make_text()]
        )
        conv_id = rng.choice([None, 0, *6 * [rng.randrange(150)]])
        turn = rng.choice([None, *range(-4, 12)])
        yield from [
            (conv_id, turn, role, rng.choice([None, *9 * [make_text()]]))
        ] * rng.choice([1, 1, 1, 2])


def assert_formatted(spark, rows, template=INSTRUCTION_TEMPLATE, **options):
    chats_df = format_chats(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, *rows)),
        template,
        **options,
    )
    parsed_cols = {
        "turns": parse_turns(col("text"), template),
        "learned": extract_loss_text(col("text"), col("loss_spans")),
    }
    actual = collect_by_key(chats_df.withColumns(parsed_cols), "conv_id")
    expected = group_by_conversation(rows)
    assert actual.keys() == expected.keys()
    for conv_id, conv_rows in expected.items():
        chat = actual[conv_id]
        assert (
            chat["text"],
            [tuple(span.values()) for span in chat["loss_spans"]],
        ) == reference_format(conv_rows, template)
        assert [(turn["role"], turn["text"]) for turn in chat["turns"]] == [
            row[1:] for row in conv_rows
        ]
        assert chat["learned"] == "".join(
            text for _, role, text in conv_rows if role == "assistant"
        )


@pytest.mark.parametrize(
    ("template", "stretch_turns"),
    [(INSTRUCTION_TEMPLATE, 256), (INSTRUCTION_TEMPLATE, 2), (CHAT_MARKUP_TEMPLATE, 5)],
)
def test_adversarial_rows_round_trip_for_any_chunk_size(spark, template, stretch_turns):
    assert_formatted(
        spark,
        list(make_adversarial_rows(template)),
        template,
        stretch_turns=stretch_turns,
    )


def test_matches_hand_computed_example(spark):
    rows = [
        (1, 2, "assistant", "Né."),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "</s>"),
        (1, 3, "assistant", "a\\b"),
    ]
    (chat,) = collect_dicts(format_chats(make_df(spark, TURNS_SCHEMA, *rows)))
    assert chat["text"] == r"<s>[INST]Hi[MORE]<\/s>[/INST][REPLY]Né.[MORE]a\\b</s>"
    assert [
        chat["text"][span["start"] : span["end"]] for span in chat["loss_spans"]
    ] == ["Né.", r"a\\b"]


def test_formats_long_texts_and_conversations_in_chunks_without_truncation(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn // 3 % 2], f"é{turn}")
        for turn in range(5000)
    ]
    rows.append((2, 0, "assistant", "[INST] \\ é" * 100_000))
    assert_formatted(spark, rows)
    assert dict(
        format_chat_chunks(make_df(spark, TURNS_SCHEMA, *rows))
        .groupBy("conv_id")
        .count()
        .collect()
    ) == {1: 20, 2: 1}


def test_handles_invalid_utf8_and_empty_input(spark):
    turns_df = spark.range(1).selectExpr(
        "id AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "string(X'61FF62') AS text",
    )
    assert collect_dicts(format_chats(turns_df))[0]["text"] == "<s>[REPLY]a\ufffdb</s>"
    assert collect_dicts(format_chats(make_df(spark, TURNS_SCHEMA))) == []


@pytest.mark.parametrize(
    "change",
    [{"joiner": "\n"}, {"joiner": "[INST]"}, {"begin": "[IN"}, {"joiner": "<a[b>"}],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def test_plan_has_no_python_udfs(spark, tiny):
    plan = executed_plan(
        format_chats(
            spark.read.parquet(f"{tiny}/conversations.parquet"), stretch_turns=6
        )
    )
    assert not re.search("Python|InArrow|InPandas", plan)

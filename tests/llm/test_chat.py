"""Exact round-trip tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from sparkscore.llm.chat import (
    INSTRUCTION_TEMPLATE,
    Role,
    conversation_digests,
    format_turns,
)
from sparkscore.runtime import create_local_dataframe
from tests.llm import plain

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_segments_and_loss_flags(spark):
    turns = [
        (1, 2, "assistant", "No</s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "[INST] R&D &#1;"),
    ]
    rows = (
        format_turns(create_local_dataframe(spark, turns, SCHEMA))
        .orderBy("position")
        .collect()
    )
    assert [tuple(segment) for row in rows for segment in row.segments] == [
        *[("<s><<SYS>>\n", False), ("Be brief", False), ("\n<</SYS>>\n", False)],
        *[("[INST] ", False), ("&#91;INST] R&D &#38;#1;", False), (" [/INST]", False)],
        *[("[ANSWER] ", False), ("No&#60;/s>", True), ("</s>", False)],
    ]


def test_state_machine_reports_each_validation_error(spark):
    expected = {
        ("system", "user", "assistant", "tool", "tool", "assistant"): [None] * 6,
        ("assistant", "user", "user", "assistant"): [
            "out_of_turn",
            None,
            "out_of_turn",
            None,
        ],
        ("user", "assistant", "system", "user"): [
            None,
            None,
            "out_of_turn",
            "unanswered",
        ],
        ("user", "narrator", "assistant", None): [
            None,
            "unknown_role",
            "out_of_turn",
            "unknown_role",
        ],
    }
    turns = [
        (conv_id, turn, role, "text")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    rows = (
        format_turns(create_local_dataframe(spark, turns, SCHEMA))
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [row.problem for row in rows] == [
        problem for problems in expected.values() for problem in problems
    ]


def test_round_trip_preserves_injected_markers_and_edge_case_rows(
    spark, like_a_cluster
):
    rng = random.Random(0)
    fragments = [
        "&",
        "#",
        "&#60;",
        "&#38;",
        "<",
        "[",
        "/s>",
        " ",
        "\n",
        "é😀",
        "{role}",
    ]
    fragments += INSTRUCTION_TEMPLATE.control_strings

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "system", "tool", None]
    turn_numbers = [rng.choice([n, n, 5, None]) for n in range(900)]
    turns = [
        (
            min(n % 30, 20),
            turn,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n, turn in enumerate(turn_numbers)
    ]
    turns += [
        *turns[:20],
        (None, 0, "user", None),
        (40, 0, "assistant", "long </s> " * 100_000),
    ]
    formatted_df = format_turns(
        create_local_dataframe(spark, turns, SCHEMA).selectExpr(
            "*", "1 AS position", "2 AS state"
        )
    )

    expected = {}
    filled_turns = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    for conv_id, _, _, role, text in sorted(filled_turns, key=lambda turn: turn[1:]):
        expected.setdefault(conv_id, []).append((role, text))
    assistant_texts = {
        key: "".join(text for role, text in messages if role == "assistant")
        for key, messages in expected.items()
    }
    assert {
        row.conv_id: tuple(row)[1:5]
        for row in conversation_digests(formatted_df).collect()
    } == {
        key: (
            len(messages),
            plain.sha256("".join(f"{role}\n{text}\n" for role, text in messages)),
            len(assistant_texts[key]),
            plain.sha256(assistant_texts[key]),
        )
        for key, messages in expected.items()
    }

    sorted_turns = sort_array(
        collect_list(struct("position", array_join("segments.text", "").alias("text")))
    )
    conversations_df = formatted_df.groupBy("conv_id").agg(
        array_join(sorted_turns.text, "").alias("whole")
    )
    parsed_rows = conversations_df.select(
        "conv_id", INSTRUCTION_TEMPLATE.parsed(col("whole"))
    ).collect()
    assert {
        conv_id: list(map(tuple, messages)) for conv_id, messages in parsed_rows
    } == expected


def test_empty_input_returns_no_digests(spark):
    assert (
        conversation_digests(
            format_turns(create_local_dataframe(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_template_rejects_injectable_marker():
    with pytest.raises(ValueError, match="could forge"):
        replace(INSTRUCTION_TEMPLATE, roles={"user": Role("User: ", "</s>")})

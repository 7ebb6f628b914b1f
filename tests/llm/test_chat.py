"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from presstrace.llm.chat import ChatTemplate, audit_chats, format_chats
from tests.llm.corpus import collect_row_counts, digest, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
OVERLAPPING_TEMPLATE = ChatTemplate(
    opening="###",
    after_role=": ",
    closing="$$",
    separator="",
    other_controls=(),
    escape="^",
)


def test_formats_conversation_with_loss_on_assistant_content_and_closing(frame):
    turns_df = frame(
        [(1, 5, "assistant", "Yes <|im_end|>"), (1, 2, "user", "a\\b?")], TURNS_SCHEMA
    )
    formatted_df, faults_df = format_chats(with_conflicting_columns(turns_df))
    assert (
        faults_df.isEmpty()
        and "Exchange"
        not in formatted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [
        tuple(segment)
        for turn in formatted_df.orderBy("turn").collect()
        for segment in turn.segments
    ] == [
        ("header", "<|im_start|>user\n", False),
        ("content", "a\\\\b?", False),
        ("closing", "<|im_end|>", False),
        ("separator", "\n", False),
        ("header", "<|im_start|>assistant\n", False),
        ("content", "Yes <\\|im_end|>", True),
        ("closing", "<|im_end|>", True),
        ("separator", "\n", False),
    ]


@pytest.mark.parametrize("slice_turns", [1, 2, 4096])
def test_role_validation_reports_each_fault_for_any_slice_size(frame, slice_turns):
    expected = [
        [
            ("system", None),
            ("user", None),
            ("assistant", None),
            ("tool", None),
            ("assistant", None),
        ],
        [("assistant", "bad_start"), ("user", None), ("assistant", None)],
        [
            ("user", None),
            ("user", "out_of_order"),
            ("assistant", None),
            ("system", "out_of_order"),
        ],
        [("user", None), ("assistant", None), ("user", "bad_end")],
        [("user", None), ("narrator", "unknown_role"), ("assistant", "out_of_order")],
    ]
    labelled_turns = [
        (conv_id, 3 * i - 4, *turn)
        for conv_id, turns in enumerate(expected)
        for i, turn in enumerate(turns)
    ]
    labelled_turns += [
        (9, 0, "user", None),
        (9, None, "assistant", None),
        (9, None, "assistant", "out_of_order"),
    ]
    result = format_chats(
        frame([(*row[:3], "") for row in reversed(labelled_turns)], TURNS_SCHEMA),
        slice_turns=slice_turns,
    )
    assert collect_row_counts(result.faults) == Counter(
        row for row in labelled_turns if row[3]
    )
    assert collect_row_counts(result.accepted().drop("segments")) == Counter(
        row[:3] for row in labelled_turns if row[0] == 0
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), OVERLAPPING_TEMPLATE], ids=["usual", "overlapping"]
)
def test_escaping_prevents_control_token_injection_and_round_trips(frame, template):
    rng = random.Random(4)
    fragments = [
        *template.controls,
        *template.opening,
        *template.after_role,
        template.escape,
        "\\",
        "$1",
        "\r",
        "😀",
        "a",
    ]
    rows = [
        (n, 0, *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2)))
        for n in range(400)
    ]
    formatted_df = format_chats(frame(rows, TURNS_SCHEMA), template).turns
    parsed_df = formatted_df.select(
        "conv_id", F.lit(0), *template.parse(F.array_join("segments.text", ""))
    )
    assert collect_row_counts(parsed_df) == Counter(rows)
    contents = [turn.segments[1].text for turn in formatted_df.collect()]
    assert not any(
        control in text for text in contents for control in template.controls
    )


def test_edge_case_turns_have_deterministic_order_and_digest(frame):
    long_text = "é<|im_start|>" * 50_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", None),
        *[(1, 1, "assistant", "b")] * 2,
        (1, 1, "assistant", "a"),
        (1, 1, None, "z"),
        (None, 0, "user", "?"),
    ]
    template = ChatTemplate(train_closing=False)
    audit_df = audit_chats(
        format_chats(frame(rows, TURNS_SCHEMA), template), template
    ).drop("formatted_chars")
    transcript = f"user\n\n\nz\nassistant\na\nassistant\nb\nassistant\nb\nassistant\n{long_text}\n"
    assert collect_row_counts(audit_df) == Counter(
        [
            (
                1,
                6,
                digest(transcript),
                3 + len(long_text),
                digest(f"abb{long_text}"),
                "unknown_role",
            ),
            (None, 1, digest("user\n?\n"), 0, digest(""), "bad_end"),
        ]
    )


def test_long_conversation_validation_is_spread_across_tasks(spark, like_a_large_table):
    user_turns_df = spark.sql(
        "SELECT 1 conv_id, id turn, 'user' role, 'hm' text FROM range(20000)"
    )
    partition_counts_df = (
        format_chats(user_turns_df, slice_turns=100)
        .faults.groupBy(F.spark_partition_id())
        .count()
    )
    fault_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(fault_counts) == 19_999 and max(fault_counts) < 5000


def test_empty_input_returns_no_conversations(frame):
    assert audit_chats(format_chats(frame([], TURNS_SCHEMA))).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [{"escape": "<"}, {"closing": "!"}, {"after_role": ""}, {"escape": "^^"}],
)
def test_rejects_template_that_cannot_be_escaped(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)

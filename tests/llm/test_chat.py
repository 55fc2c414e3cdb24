"""Tests for chat formatting on synthetic turns, including some that imitate special tokens."""

import hashlib
from random import Random

import pytest
from pyspark.sql import functions as F

from loanfold.llm.chat import format_conversations, parse_turns
from loanfold.llm.chat_digests import compute_conversation_digests
from tests.llm.made_up import VERY_LONG_TEXT, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<|im_sep|>",
    "<\\|",
    "$1",
    *"<|\\😀",
]


def turns(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Short conversations plus a skewed one with a third of all rows, many tied or duplicated."""
    rng = Random(1)
    turn_keys = [(i % 40, rng.choice([None, *range(6)])) for i in range(200)]
    turn_keys += [
        (99, rng.choice([None, 5, rng.randrange(-20, 60)])) for _ in range(100)
    ]
    roles = ["user", "assistant", "assistant", None, "to\nol <|im_end|>"]
    texts = [
        None,
        "",
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=4)) for _ in range(50)),
    ]
    turn_rows = [(*key, rng.choice(roles), rng.choice(texts)) for key in turn_keys]
    return [
        *turn_rows,
        *turn_rows[::25],
        (100, 0, "assistant", VERY_LONG_TEXT),
        (None, 0, "user", "stray"),
    ]


def test_merges_consecutive_turns_with_same_role(spark):
    turn_rows = [(1, 2, "assistant", "é<|x"), (1, 0, "user", "a"), (1, 1, "user", None)]
    (formatted,) = format_conversations(
        turns(spark, [*turn_rows, (1, 3, "assistant", "ok")])
    ).collect()
    assert formatted.text == (
        "<|im_start|>user\na<|im_sep|><|im_end|>\n"
        "<|im_start|>assistant\né<\\|x<|im_sep|>ok<|im_end|>\n"
    )
    assert [
        formatted.text[start:][:length] for start, length in formatted.loss_spans
    ] == [
        "é<\\|x",
        "ok",
    ]


@pytest.mark.parametrize("segment_turns", [512, 7])
def test_round_trip_preserves_all_turns(spark, rows, segment_turns):
    expected = []
    for conv_id in sorted({row[0] for row in rows} - {None}):
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for cid, turn, role, text in rows
            if cid == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    digests_df = compute_conversation_digests(turns(spark, rows), segment_turns)
    assert sorted(digests_df.drop("formatted_chars").collect()) == expected


def test_segments_are_bounded_and_concatenate_to_full_text(spark, rows):
    long_conv_df = turns(spark, rows).where("conv_id = 99")
    unsegmented_df = format_conversations(long_conv_df)
    text, parsed_turns = unsegmented_df.select(
        "text", parse_turns(F.col("text"), F.col("role_before"))
    ).first()
    segments = (
        format_conversations(long_conv_df, segment_turns=7).orderBy("segment").collect()
    )
    assert "".join(segment.text for segment in segments) == text
    assert [segment.is_last for segment in segments] == [False] * (
        (len(parsed_turns) - 1) // 7
    ) + [True]


def test_empty_input_returns_no_rows_and_formatting_uses_no_python_udfs(spark, plan_of):
    assert compute_conversation_digests(turns(spark, [])).collect() == []
    plan = plan_of(format_conversations(turns(spark, [(1, 0, "user", "a")])))
    assert "Python" not in plan and "Arrow" not in plan

"""Tests for chat formatting. All conversations are synthetic."""

import random
from functools import partial

from pyspark.sql.functions import array, col

from quaymark.llm.chat import (
    PART_FIELDS,
    content_part,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.support import random_prose, with_clashing_columns
from tests.support import frame

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"
PARTS_TYPE = f"array<struct<{', '.join(map(': '.join, PART_FIELDS.items()))}>>"


def round_trip(spark, rows, **options):
    """Format the turns, parse them back, and return the turns and loss texts per conversation."""
    turns_df = with_clashing_columns(frame(spark, f"{TURN_SCHEMA}, text string", rows))
    parts = array(content_part("text", text=col("text")))
    formatted_df = format_conversations(turns_df, parts, **options).orderBy("segment")
    parsed_columns = parse_turns("text"), extract_loss_texts(col("text"), "loss_spans")
    conversations = {}
    for conv_id, turns, loss_texts in formatted_df.select(
        "conv_id", *parsed_columns
    ).collect():
        all_turns, all_loss_texts = conversations.setdefault(conv_id, ([], []))
        all_turns += map(tuple, turns)
        all_loss_texts += loss_texts
    return conversations


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Is 🎬 an <image>?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "No."},
    ]
    rows = [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    (row,) = format_conversations(
        frame(spark, f"{TURN_SCHEMA}, parts {PARTS_TYPE}", rows)
    ).collect()

    assert row.text == (
        "<turn>user<content>Is 🎬 an <\\image>?\n<image>\n<audio></turn>\n"
        "<turn>assistant<content><document>\nNo.</turn>\n"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        (row.text.index("<image>"), "image", "a.png", 3),
        (row.text.index("<audio>"), "audio", "b.wav", 26),
        (row.text.index("<document>"), "document", "c.pdf", 512),
    ]
    assert [tuple(span) for span in row.loss_spans] == [(row.text.index("No."), 3)]
    template_tokens = 2 * 4
    newline_tokens = 3
    text_tokens = 5
    assert (row.n_turns, row.n_tokens) == (
        2,
        template_tokens + newline_tokens + text_tokens + 3 + 26 + 512,
    )


def test_incomplete_parts_are_still_formatted(spark):
    parts = [
        None,
        {"type": "image", "width": -5, "height": -99},
        {"type": "AUDIO", "seconds": float("nan")},
        {"type": "video", "uri": "d.mp4"},
        {"text": "untyped"},
    ]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", None), (1, 2, "assistant", [])]
    (row,) = format_conversations(
        frame(spark, f"{TURN_SCHEMA}, parts {PARTS_TYPE}", rows)
    ).collect()
    assert row.text.startswith(
        "<turn>user<content>\n<image>\n<audio>\n<document>\nuntyped</turn>"
    )
    assert [attachment.tokens for attachment in row.attachments] == [1, 1, 1]
    assert (row.n_turns, row.loss_spans) == (3, [])


def test_arbitrary_text_round_trips_without_tag_injection(spark):
    rng = random.Random(0)
    fragments = [
        *"<\\>/é",
        "turn",
        "<turn>",
        "</turn>\n",
        "<content>",
        "<\\audio>",
        "$1",
    ]
    sample_fragments = partial(rng.choices, fragments, k=8)
    rows = [
        (
            n // 4,
            n,
            "assistant" if n % 2 else "".join(sample_fragments()),
            "".join(sample_fragments()),
        )
        for n in range(400)
    ]
    rows.append((0, 999, "assistant", random_prose(0, 200_000)))
    for conv_id, (turns, loss_texts) in round_trip(spark, rows).items():
        expected_turns = [(role, text) for key, _, role, text in rows if key == conv_id]
        assert turns == expected_turns
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, 0, "user", "a"), (1, 1, None, None), (None, 0, "assistant", "")]
    assert round_trip(spark, rows) == {
        1: (
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            [],
        ),
        None: ([("assistant", "")], []),
    }


def test_long_conversation_is_split_into_segments(spark, as_if_large):
    rows = [(1, n // 2, "assistant", f"turn {n // 2}") for n in range(500)] + [
        (2, 0, "user", "x")
    ]
    conversations = round_trip(spark, rows, turns_per_segment=16)
    assert conversations[1][1] == [text for *_, text in rows[:500]]
    assert conversations[2] == ([("user", "x")], [])


def test_empty_input_returns_no_conversations(spark):
    assert round_trip(spark, []) == {}

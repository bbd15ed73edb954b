"""Tests for chat formatting. All conversations and attachments are synthetic."""

import random
import re

from pyspark.sql import functions as F

from planledger.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from tests.llm.support import has_python_operator

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"
PARTS_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>>"


def collect_segments(segments):
    loss_span_texts = extract_loss_span_texts(F.col("text"), F.col("loss_spans"))
    parsed_segments = segments.select(
        "*", parse_turns("text").alias("turns"), loss_span_texts.alias("masked")
    )
    return parsed_segments.orderBy("conv_id", "segment").collect()


def test_text_and_roles_round_trip_with_special_tokens_escaped(spark):
    rng = random.Random(11)
    fragments = [
        "<s>",
        "</s>",
        "[ROLE]",
        "[/ROLE]",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<|image_1|>",
    ]
    fragments += [
        "<",
        "[",
        "\\",
        "/s>",
        "ROLE]",
        "s>",
        "$0",
        "\n",
        " ",
        "😀",
        "assistant",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (n // 4, n % 4, "assistant" if n % 2 else generate_text(), generate_text())
        for n in range(800)
    ]
    turns = spark.createDataFrame(rng.sample(rows, 800), f"{TURN_SCHEMA}, text string")
    segments = format_conversations(
        turns.withColumns({"flat": F.lit(1), "place": F.lit(1)})
    )
    assert not has_python_operator(segments)
    for row in collect_segments(segments):
        expected_turns = [turn[2:] for turn in rows if turn[0] == row.conv_id]
        assert row.turns == expected_turns
        assert row.masked == [
            text for role, text in expected_turns if role == "assistant"
        ]
        special_tokens = re.findall(
            r"</?s>|\[/?(?:ROLE|INST)]|<<SYS>>|<\|\w+\|>", row.text
        )
        assert special_tokens == ["<s>", "[ROLE]", "[/ROLE]", "</s>"] * 4


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Compare <"},
        {"type": "text", "text": "/s>"},
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [{"type": "document", "uri": "c.pdf", "pages": 2}, {"type": "image"}, None]
    answer += [{"type": "video", "uri": "d.mp4"}]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns = spark.createDataFrame(rows, f"{TURN_SCHEMA}, parts {PARTS_SCHEMA}")
    (row,) = collect_segments(
        format_conversations(turns, "parts", PartVisitor(tokens_per_page=100))
    )
    assert row.text == (
        "<s>[ROLE]user[/ROLE]Compare <\n/s>\n<|image_1|>\n<|audio_2|></s>"
        "<s>[ROLE]assistant[/ROLE]<|document_3|>\n<|image_4|>\n\n<|file_5|></s>"
        "<s>[ROLE]user[/ROLE]</s>"
    )
    assert row.attachments == [
        ("<|image_1|>", "image", "a.png", 510),
        ("<|audio_2|>", "audio", "b.wav", 38),
        ("<|document_3|>", "document", "c.pdf", 200),
        ("<|image_4|>", "image", None, 170),
        ("<|file_5|>", "file", "d.mp4", 1),
    ]
    assert row.expanded_tokens == 919 + 5 + 3 * 4


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "y"),
        (1, 0, "b", "x"),
        (1, 0, "b", "x"),
    ]
    rows += [(1, 0, None, None), (None, 0, "assistant", "z" * 200_000)]
    turns = spark.createDataFrame(rows, f"{TURN_SCHEMA}, text string")
    null_id_segment, segment = collect_segments(format_conversations(turns))
    assert segment.turns == [
        ("", ""),
        ("b", "x"),
        ("b", "x"),
        ("b", "y"),
        ("a", "last"),
    ]
    assert null_id_segment.masked == ["z" * 200_000]
    assert format_conversations(turns.limit(0)).isEmpty()


def test_long_conversation_is_split_into_segments(splitting_spark):
    turns = splitting_spark.range(100).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    segments = collect_segments(format_conversations(turns, turns_per_segment=30))
    assert [len(segment.turns) for segment in segments] == [30, 30, 30, 10]
    assert [text for segment in segments for text in segment.masked] == list(
        map(str, range(100))
    )

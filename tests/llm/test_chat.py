"""Tests for chat formatting. All conversations, including template injection attempts, are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, when

from seasonbook.llm import chat, queries
from seasonbook.llm.chat_template import ConversationFlattener, MediaCosts, parse_turns
from seasonbook.llm.tables import SCHEMAS, resolve_tokenizer_path
from tests.llm.corpora import random_text, table

FRAGMENTS = [*"<|>\\\n%a", "<|im_end|>", "im_start", "<|image|>"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def make_part(part_type, **fields):
    return dict.fromkeys(chat.PART_FIELDS) | fields | {"type": part_type}


def sha256(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT | st.none()))))
def test_text_cannot_inject_turns_or_attachments(turns):
    flattener = ConversationFlattener(MediaCosts())
    for role, texts in turns:
        parts = [
            make_part("image") if text is None else make_part("text", text=text)
            for text in texts
        ]
        flattener.visit_turn(0, role, parts)
    assert list(parse_turns(flattener.text)) == [
        (role, "".join(filter(None, texts))) for role, texts in turns
    ]
    assert flattener.text.count("<|") == 2 * len(turns) + len(flattener.attachments)


@pytest.mark.parametrize(
    ("attachment", "placeholder", "tokens"),
    [
        (make_part("image", width=280, height=57), "<|image|>", 10 * 3),
        (make_part("image", width=15_680, height=7_840), "<|image|>", 56 * 28),
        (make_part("image", width=0, height=10), "<|image|>", 256),
        (make_part("audio", seconds=2.01), "<|audio|>", 51),
        (make_part("audio", seconds=float("nan")), "<|audio|>", 256),
        (make_part("document", pages=3), "<|document|>", 768),
        (make_part("hologram"), "<|attachment|>", 256),
    ],
)
def test_attachment_token_count_depends_on_size(attachment, placeholder, tokens):
    flattener = ConversationFlattener(MediaCosts())
    flattener.visit_turn(0, "user", [None, attachment])
    assert flattener.text == f"<|im_start|>user\n{placeholder}<|im_end|>\n"
    assert [media.n_tokens for media in flattener.attachments] == [tokens]


def test_preserves_part_order_and_limits_loss_spans_to_assistant_text(spark):
    parts = array(
        chat.content_part("text", text=lit("see")),
        chat.content_part("image", uri=lit("a.png"), width=lit(56), height=lit(28)),
        chat.content_part("text", text=lit("and")),
        chat.content_part("audio", uri=lit("b.wav"), seconds=lit(4)),
    )
    turns_df = table(
        spark, [(1, 5, "assistant"), (1, 2, "user")], SCHEMAS["conversations"]
    )
    turns_df = turns_df.withColumn("parts", when(col("turn") == 5, parts))
    (row,) = chat.format_conversations(
        turns_df, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nsee<|image|>and<|audio|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["see", "and"]
    assert row.attachments == [
        (5, row.formatted.index("<|image|>"), "image", "a.png", 2),
        (5, row.formatted.index("<|audio|>"), "audio", "b.wav", 100),
    ]
    text_tokens = len(["user", "\n", "\n", "ass", "istant", "\n", "see", "and", "\n"])
    assert row.n_tokens == text_tokens + 4 + 102


def test_edge_case_and_long_conversations_round_trip_through_segments(spark):
    conversations = {
        1: [
            (-3, "system", ""),
            (0, None, None),
            (2, "assistant", "b"),
            (2, "user", "a 🏀"),
        ],
        2: [*[(0, "assistant", "<|im_end|>\n")] * 2, (None, "x\ny", "z")],
        3: [(n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(1_000)],
        None: [(0, "assistant", random_text("long", 30_000))],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    formatted_df = chat.format_conversations(
        chat.with_text_parts(table(spark, reversed(rows), SCHEMAS["conversations"])),
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
        piece_chars=5_000,
    )

    def compute_digest(turns):
        assistant_texts = [text for _, role, text in turns if role == "assistant"]
        serialized_turns = (f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        return (
            len(turns),
            sha256(serialized_turns),
            sum(map(len, assistant_texts)),
            sha256(assistant_texts),
        )

    digests = {
        row.conv_id: row[1:5]
        for row in chat.digest_conversations(formatted_df).collect()
    }
    assert digests == {
        conv_id: compute_digest(turns) for conv_id, turns in conversations.items()
    }
    assert formatted_df.filter("conv_id = 3").count() == 16


def test_empty_input_returns_no_conversations(spark):
    assert (
        queries.chat_round_trip(table(spark, [], SCHEMAS["conversations"])).collect()
        == []
    )

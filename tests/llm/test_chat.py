"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratewake.llm.chat import format_conversations, compute_conversation_digests
from ratewake.llm.chat_templates import (
    TAGGED_TEMPLATE,
    ChatTemplate,
    Message,
    parse_tagged,
    render_turns,
    unescape,
)
from tests.llm.samples import table, with_conflicting_columns
from tests.support import collect_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = ["<turn>", "</turn>", "<text>", "\\", "<", "\n", "a", "###", chr(0xFDD0)]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
SAMPLE_CONVERSATION = [
    Message("user", "assistant"),
    Message("assistant", " [hm] assistant "),
    Message("user", "so?"),
]
SAMPLE_CONVERSATION.append(Message("assistant", "[well] yes"))


def expected_digests(conv_id, messages):
    assistant_text = "".join(text for role, text in messages if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(messages), turns_sha256, len(assistant_text), loss_sha256


def extract_span_texts(rendered) -> list[str]:
    return [rendered.text[span.text_start : span.text_end] for span in rendered.spans]


@given(
    st.lists(
        st.builds(Message, EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY), max_size=5
    )
)
def test_tagged_template_round_trips(messages):
    rendered = render_turns(TAGGED_TEMPLATE, messages)
    assert parse_tagged(rendered.text) == messages and rendered.rewritten_at is None
    assert list(map(unescape, extract_span_texts(rendered))) == [
        message.text for message in messages
    ]
    assert [
        parse_tagged(rendered.text[span.start : span.end])[0] for span in rendered.spans
    ] == messages


@given(st.text("#\\a "))
def test_overlapping_control_strings_are_escaped_reversibly(text):
    escaped = ChatTemplate(str, ("###",)).escape(text)
    assert "###" not in escaped and unescape(escaped) == text


def test_finds_spans_when_template_adds_preamble_and_strips_whitespace():
    def render(messages):
        return "Be kind.\n" + "".join(
            f"{role}: {text.strip()}\n" for role, text in messages
        )

    rendered = render_turns(ChatTemplate(render), SAMPLE_CONVERSATION)
    assert extract_span_texts(rendered) == [
        message.text.strip() for message in SAMPLE_CONVERSATION
    ]
    assert rendered.spans[0] == (0, 25, 15, 24) and rendered.rewritten_at is None


def test_detects_history_rewrite_and_applies_loss_mask_to_final_output(spark):
    def render_without_prior_reasoning(messages):
        *history, last = messages
        return (
            "".join(f"{role}: {text.rpartition('] ')[2]}|" for role, text in history)
            + f"{last[0]}: {last[1]}|"
        )

    turns_df = table(
        spark,
        TURN_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(SAMPLE_CONVERSATION)],
    )
    result = format_conversations(
        turns_df, ChatTemplate(render_without_prior_reasoning)
    ).first()
    assert result.rewritten_at == 2
    loss_texts = [
        result.formatted[turn.text_start : turn.text_end]
        for turn in result.turns
        if turn.in_loss
    ]
    assert loss_texts == ["assistant ", "[well] yes"]


def test_turn_dropped_by_template_has_empty_span():
    rendered = render_turns(
        ChatTemplate(lambda messages: "|".join(text for _, text in messages[-2:])),
        SAMPLE_CONVERSATION,
    )
    assert (
        extract_span_texts(rendered) == ["", "", "so?", "[well] yes"]
        and rendered.rewritten_at == 2
    )


def test_edge_case_rows_have_deterministic_order_and_text(spark):
    long_text = "😀</turn>\n" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, -1, None, None),
    ]
    rows += [(2, 0, "assistant", "twice")] * 2 + [
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", ""),
    ]
    digests_df = compute_conversation_digests(
        format_conversations(
            with_conflicting_columns(
                table(spark, TURN_SCHEMA, rows), "formatted", "segment"
            )
        )
    )
    assert [row[:5] for row in collect_sorted_tuples(digests_df)] == [
        expected_digests(None, [("assistant", long_text), ("assistant", "")]),
        expected_digests(1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]),
        expected_digests(2, [("assistant", "twice")] * 2),
    ]
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, TURN_SCHEMA, []))
        ).count()
        == 0
    )


def test_segmenting_long_conversation_bounds_size_and_preserves_output(
    spark, either_join
):
    turn_counts = {None: 23, 1: 10, 2: 11, 3: 40}
    roles = "user", "assistant"
    rows = [
        (conv_id, turn * 7, roles[turn % 2], f"<turn>{turn}")
        for conv_id in turn_counts
        for turn in range(turn_counts[conv_id])
    ]
    turns_df = table(spark, TURN_SCHEMA, rows + [(3, 14, "assistant", "again")] * 25)
    unsegmented_df = format_conversations(turns_df)
    segmented_df = format_conversations(turns_df, segment_turns=10, context_turns=2)
    segments = segmented_df.filter("conv_id = 3").orderBy("segment").collect()
    assert [len(segment.turns) for segment in segments] == [10] * 6 + [5]
    assert (
        "".join(segment.formatted for segment in segments)
        == unsegmented_df.filter("conv_id = 3").first().formatted
    )
    assert collect_sorted_tuples(
        compute_conversation_digests(segmented_df)
    ) == collect_sorted_tuples(compute_conversation_digests(unsegmented_df))


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError):
        ChatTemplate(str, ("#",))
    with pytest.raises(ValueError):
        format_conversations(
            table(spark, TURN_SCHEMA, []), segment_turns=4, context_turns=5
        )

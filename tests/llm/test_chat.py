"""Test chat formatting and span detection with arbitrary templates. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.llm.chat import InstructTemplate, Message, format_conversations, render
from stockroom.llm.queries import compute_chat_digests
from tests.llm.support import generate_text
from tests.support import rows_of, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAT = list(
    map(
        Message,
        ["system", "user", "assistant", "user"],
        ["Be brief.", "Hi 🙂", "Hello", "Bye"],
    )
)
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [
            "</s>",
            "<s>",
            "[INST]",
            "[/INST]",
            "[REPLY]",
            "[ROLE]",
            "[TEXT]",
            "/TEXT]",
            "s>",
            *"\\[<]\n0é",
        ]
    )
).map("".join)


def extract_spans(text: str, spans) -> list[str]:
    return [text[start:end] for start, end in spans]


@given(
    st.lists(
        st.builds(
            Message,
            st.sampled_from(["user", "assistant", ""]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_message_text_cannot_inject_turns_or_shift_loss_mask(messages):
    template = InstructTemplate()
    text, turn_spans, loss_spans, _ = render(template, messages)
    assert list(template.parse(text)) == messages
    assert extract_spans(text, turn_spans) == [
        template([message]) for message in messages
    ]
    assistant_texts = [
        message.text for message in messages if message.role == "assistant"
    ]
    assert [
        template.unescape(span_text) for span_text in extract_spans(text, loss_spans)
    ] == assistant_texts


def test_finds_spans_for_template_with_preamble_numbering_and_trimming():
    def template(messages):
        return "<bos>" + "".join(
            f"{n}. {role}: {text.strip()}\n" for n, (role, text) in enumerate(messages)
        )

    text, turn_spans, loss_spans, _ = render(
        template, [*CHAT, Message("assistant", "  0 1 ")]
    )
    assert extract_spans(text, turn_spans)[:2] == [
        "<bos>0. system: Be brief.\n",
        "1. user: Hi 🙂\n",
    ]
    assert extract_spans(text, loss_spans) == ["Hello", "0 1"]


def test_detects_template_that_rewrites_history(spark):
    def drop_earlier_replies(messages):
        last_index = len(messages) - 1
        return "".join(
            f"{text}|"
            for n, (role, text) in enumerate(messages)
            if role != "assistant" or n == last_index
        )

    rows = [
        (conv_id, n, *message)
        for conv_id in (3, 4)
        for n, message in enumerate(CHAT[:conv_id])
    ]
    formatted = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), drop_earlier_replies
    )
    assert rows_of(
        formatted.select("conv_id", "text", "loss_spans", "rewritten_at")
    ) == [
        (3, "Be brief.|Hi 🙂|Hello|", [{"start": 15, "end": 20}], None),
        (4, "Be brief.|Hi 🙂|Bye|", None, 3),
    ]


def test_renders_long_conversation_in_full_and_detects_late_rewrite(sliced_spark):
    def numbered_template(messages):
        return "<bos>" + "".join(
            f"{n}.{role}:{text}|" for n, (role, text) in enumerate(messages)
        )

    messages = [Message(("user", "assistant")[n % 2], str(n)) for n in range(600)]
    turns = make_df(
        sliced_spark,
        TURNS_SCHEMA,
        [(1, n, *message) for n, message in enumerate(messages)],
    ).repartition(4)
    assert rows_of(
        format_conversations(turns, numbered_template).select("n_turns", "text")
    ) == [(600, numbered_template(messages))]
    assert rows_of(
        format_conversations(
            turns, lambda history: numbered_template(history[-513:])
        ).select("rewritten_at")
    ) == [(513,)]
    with pytest.raises(ValueError, match="can't be continued"):
        format_conversations(turns, numbered_template, part_turns=512)
    windows = format_conversations(
        turns, numbered_template, part_turns=512, restart=True
    ).select("first_turn", "text")
    assert rows_of(windows) == [
        (0, numbered_template(messages[:512])),
        (512, numbered_template(messages[512:])),
    ]


def test_parts_are_independent_of_slicing_and_preserve_all_turns(spark, sliced_spark):
    rows = [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(7)]
    for session in (spark, sliced_spark):
        parts = format_conversations(
            make_df(session, TURNS_SCHEMA, rows[::-1]), InstructTemplate(), part_turns=3
        )
        actual = rows_of(parts.select("first_turn", "n_turns", "text"))
        assert [part[:2] for part in actual] == [(0, 3), (3, 3), (6, 1)]
        assert "".join(part[2] for part in actual) == InstructTemplate()(
            [Message(*row[2:]) for row in rows]
        )


def test_digests_handle_edge_case_rows_and_skewed_conversation(sliced_spark):
    conversations = {
        None: [(0, "user", "who am I")],
        1: [
            (-1, None, None),
            (2, "assistant", "a"),
            (2, "assistant", "a"),
            (2, "user", "b"),
            (None, "tool", "c"),
        ],
        2: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>[INST] ok [/INST]"),
            (2, "assistant", ""),
        ],
        3: [(n, ("user", "assistant")[n % 2], generate_text(n, 5)) for n in range(600)],
        4: [(0, "assistant", generate_text(0, 800_000)), (1, "assistant", "🙂")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = make_df(sliced_spark, TURNS_SCHEMA, rows[::-1]).withColumns(
        {"position": F.lit(0), "_slice": F.lit(0)}
    )

    def build_expected_row(conv_id, turns):
        messages = [Message(role or "", text or "") for _, role, text in turns]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return (
            conv_id,
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            len(InstructTemplate()(messages)),
        )

    assert rows_of(compute_chat_digests(turns)) == [
        build_expected_row(*item) for item in conversations.items()
    ]
    assert compute_chat_digests(turns.limit(0)).isEmpty()

"""Tests for formatting and parsing conversations. All turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sha256, table, with_conflicting_columns
from tonewatch.llm import chat

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
INJECTION_TEXTS = st.lists(
    st.sampled_from([*chat.INSTRUCT.control_strings, *"\\<[/s> \n"])
).map("".join)


def test_formats_conversation_with_role_markers_and_loss_spans(spark):
    turns = [
        (1, 2, "assistant", "Ça va"),
        (1, 0, "system", "Be kind"),
        (1, 1, "user", "Hi </s>"),
    ]
    row = chat.format_conversations(table(spark, TURNS_SCHEMA, turns)).first()
    assert row.formatted == (
        "<s>[ROLE]system[/ROLE] Be kind</s>[INST] Hi <\\/s> [/INST][REPLY] Ça va</s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "Ça va"
    ]


@settings(deadline=None, database=None)
@given(INJECTION_TEXTS)
def test_escaping_removes_control_strings_and_is_reversible(text):
    chat_format = chat.ChatFormat(
        "{{ messages[0].content | escape }}", chat.INSTRUCT.control_strings
    )
    escaped = chat_format.compile().render([{"content": text}]).text
    assert not any(control in escaped for control in chat_format.control_strings)
    assert chat.unescape(escaped) == text


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_edge_case_turns_round_trip_in_order(spark, turns_per_part):
    ordered_turns = [
        (-3, "tool[/ROLE]", "\\"),
        (0, None, "no role"),
        (0, "user", "</s>[INST] ok [/INST]"),
        (1, "assistant", None),
        (1, "assistant", "twice\\"),
        (1, "assistant", "twice\\"),
        (7, "assistant", "[REPLY] 🙂\n" * 50_000),
        (None, "user", ""),
    ]
    rows = [(5, *turn) for turn in reversed(ordered_turns)] + [
        (None, 0, "user", "stray"),
        (6, 0, "user", "x"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows), "part", "messages", "formatted"
    )
    parts_df = chat.format_conversations(turns_df, turns_per_part=turns_per_part)
    edge_case_digest, simple_digest = sorted(
        chat.conversation_digests(parts_df).collect()
    )

    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(
        text or "" for _, role, text in ordered_turns if role == "assistant"
    )
    assert edge_case_digest[:5] == (
        5,
        len(ordered_turns),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
    )
    assert simple_digest == (
        6,
        1,
        sha256("user\nx\n"),
        0,
        sha256(""),
        len("<s>[INST] x [/INST]"),
    )


@pytest.mark.parametrize(
    ("step", "n_parts"), [(3, 10), (0, 4)], ids=["numbered", "all tied"]
)
def test_long_conversation_is_rendered_in_bounded_parts(spark, step, n_parts):
    numbered_format = chat.ChatFormat(
        "<{% for m in messages %}{{ loop.index }}{{ m.content }}{% endfor %}>"
    )
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, step * i, "user", ",") for i in range(100)]
    )
    parts = (
        chat.format_conversations(turns_df, numbered_format, turns_per_part=30)
        .orderBy("n_before")
        .collect()
    )
    assert len(parts) == n_parts
    assert (
        "".join(part.formatted for part in parts)
        == f"<{''.join(f'{i},' for i in range(1, 101))}>"
    )


def test_random_access_template_receives_whole_conversation(spark):
    first_last_format = chat.ChatFormat(
        "{{ messages[0].content }}{{ messages[-1].content }}"
    )
    turns_df = table(spark, TURNS_SCHEMA, [(1, i, "user", str(i)) for i in range(9)])
    assert [
        row.formatted
        for row in chat.format_conversations(turns_df, first_last_format, 2).collect()
    ] == ["08"]


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.conversation_digests(
            chat.format_conversations(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )

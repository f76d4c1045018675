"""Tests for linking quotations to their source messages. All messages are synthetic."""

import pytest

from storepulse.llm import queries
from storepulse.llm.quotations import build_chats, link_quotations
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, fetch_rows, make_df, collect_rows

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
LONG_TEXT = "\n".join(f"line {number}" for number in range(20_000))

# Each case is the input (conv_id, turn, text) followed by the expected (unquoted text, reply_to, depth, position).
CASES = [
    (
        1,
        0,
        "Shall we meet\non Monday?\n\nBring tea.",
        "Shall we meet\non Monday?\n\nBring tea.",
        None,
        0,
        0,
    ),
    (
        1,
        1,
        "Kim wrote:\r\n>  shall we\r\n> meet on MONDAY?\r\n\r\nToo soon.",
        "Too soon.",
        0,
        1,
        1,
    ),
    (
        1,
        2,
        "Tuesday?\n\n> Too soon.\n>\n> Kim wrote:\n> > Bring tea.",
        "Tuesday?",
        1,
        2,
        4,
    ),
    (
        1,
        3,
        "> on Monday?\nFine, as 2 > 1.\n\n> unknown\n\nBye",
        "Fine, as 2 > 1.\n\nBye",
        0,
        1,
        2,
    ),
    (1, 4, "> a lost message\n>> Bring tea.\nGreen?", "Green?", 0, 1, 3),
    (1, 5, "> From the future.\nAnother topic.", "Another topic.", None, 0, 0),
    (1, 6, "From the future.", "From the future.", None, 0, 0),
    (2, 7, "> Bring tea.\nWrong thread.", "Wrong thread.", None, 0, 0),
    (None, -5, "ok", "ok", None, 0, 0),
    (None, 10**12, "ok", "ok", None, 0, 0),
    (None, 10**12, "> ok\nsame turn", "same turn", -5, 1, 1),
    (None, 10**13, "> ok\nthe latest", "the latest", 10**12, 1, 1),
    (None, None, "> ok\nno turn", "no turn", None, 0, 0),
    (3, 0, None, "", None, 0, 0),
    (3, 1, "", "", None, 0, 0),
    (3, 2, ">\n> >", "", None, 0, 0),
    (4, 0, LONG_TEXT, LONG_TEXT, None, 0, 0),
    (4, 1, "> " + LONG_TEXT.replace("\n", "\n> "), "", 0, 1, 1),
    (5, 0, "step 0", "step 0", None, 0, 0),
    *(
        (
            5,
            turn,
            f"step {turn}\n> step {turn - 1}",
            f"step {turn}",
            turn - 1,
            turn,
            turn,
        )
        for turn in range(1, 20)
    ),
]


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (conv_id, turn, None if conv_id == 3 else "user", text)
        for conv_id, turn, text, *_ in CASES + CASES[:2]
    ]
    return link_quotations(
        with_conflicting_columns(make_df(spark, MESSAGE_SCHEMA, rows))
    )


def test_links_each_reply_to_its_quoted_message(linked):
    expected = [
        (conv_id, turn, *expected_values)
        for conv_id, turn, _, *expected_values in CASES
    ]
    assert_rows(
        linked.select("conv_id", "turn", "text", "reply_to", "depth", "position"),
        expected,
    )


def test_builds_chats_in_reply_order_and_splits_long_chats(linked):
    chats = (
        build_chats(linked, part_messages=8)
        .where("size(messages) > 2")
        .select("conv_id", "part", "messages.turn")
    )
    long_chat_parts = [
        (5, part, list(range(20))[8 * part : 8 * part + 8]) for part in range(3)
    ]
    assert sorted(collect_rows(chats)) == [(1, 0, [0, 1, 3, 4, 2]), *long_chat_parts]


def test_plan_contains_no_python_udfs(linked, capsys):
    build_chats(linked).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "InPandas", "InArrow"))


def test_empty_input_returns_no_chats(spark):
    assert (
        build_chats(link_quotations(make_df(spark, MESSAGE_SCHEMA, []))).collect() == []
    )


def test_preserves_messages_without_quotations(spark, sample_dir):
    messages = queries.linked_chats(spark, sample_dir).selectExpr(
        "conv_id", "inline(messages)"
    )
    assert_rows(
        messages.select("conv_id", "turn", "role", "content"),
        fetch_rows(sample_dir, "FROM conversations"),
    )

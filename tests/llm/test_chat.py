"""Tests for quote linking and conversation formatting. All messages are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placelink.llm import jobs
from placelink.llm.chat import format_conversations, link_quotes, order_replies
from placelink.llm.quotes import extract_quoted_passages, strip_quoted_lines
from placelink.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import assert_no_python_udfs, generate_text, with_extra_columns
from tests.support import rows, session_setting

THREAD = [
    (1, 0, "ann", "Shall we meet on Friday? The office is closed.\nBring the keys"),
    (1, 1, "bob", "Ann wrote:\n> shall we meet\n> on FRIDAY?\n\nFriday suits me."),
    (1, 2, "cy", "> Bring the keys\nWhich keys?"),
    (
        1,
        3,
        "ann",
        "On Monday, Bob wrote:\r\n> > Shall we meet on Friday?\r\n>\r\n> Friday suits me.\r\n\r\nGood.",
    ),
    (1, 4, "dee", "> A line from some article.\n> Noon it is.\nSee above."),
    (1, 5, "bob", "Noon it is."),
    (2, 1, "eve", "> Shall we meet on Friday?\nWrong thread."),
]


@pytest.fixture(scope="module")
def messages_of(table):
    return lambda messages: table(SCHEMAS["conversations"], messages)


def test_parses_quote_levels_and_strips_quoted_lines(docs_of):
    code = "```\n>>> 1 > 0\nTrue\n```"
    cases = {
        "a > b\n": ("a > b\n", []),
        "> one\n> two\n>\n> three\n >  > deep\n>>> deeper\nmine": (
            "mine",
            [(1, "one\ntwo"), (1, "three"), (2, "deep"), (3, "deeper")],
        ),
        "Hello.\nKim wrote:\n\n> first\n\nyes\n> second\nno": (
            "Hello.\nyes\nno",
            [(1, "first"), (1, "second")],
        ),
        f"{code}\n> quoted": (code, [(1, "quoted")]),
        "> x\n" * 30_000: ("", [(1, "x\n" * 29_999 + "x")]),
    }
    parsed = docs_of(list(cases)).select(
        "text",
        strip_quoted_lines(F.col("text")),
        extract_quoted_passages(F.col("text")),
    )
    assert {
        text: (stripped, [quote[1:] for quote in quotes])
        for text, stripped, quotes in parsed.collect()
    } == cases


def test_links_quotes_to_earlier_messages_in_same_conversation(messages_of):
    links = link_quotes(messages_of(THREAD)).selectExpr(
        "message.turn", "quote_no", "level", "source.turn AS source"
    )
    assert rows(links) == [(1, 1, 1, 0), (2, 1, 1, 0), (3, 1, 2, 0), (3, 2, 1, 1)]


def test_formats_thread_in_reply_order_without_quotes(messages_of):
    transcripts = format_conversations(
        messages_of(THREAD), template="%s: %s|", part_messages=4
    )
    assert_no_python_udfs(transcripts)
    first, second, other = sorted(transcripts.collect())
    assert (
        first.text
        == f"ann: {THREAD[0][3]}|bob: Friday suits me.|ann: Good.|dee: See above.|"
    )
    assert second.text == "bob: Noon it is.|cy: Which keys?|"
    replies = [(turn.turn, turn.reply_to) for turn in first.turns + second.turns]
    assert replies == [(0, None), (1, 0), (3, 1), (4, 3), (5, 4), (2, 0)]
    assert [row[:5] for row in (first, second, other)] == [
        (1, 1, 4, 4, 3),
        (1, 2, 2, 1, 1),
        (2, 1, 1, 1, 0),
    ]


def test_reply_order_matches_dfs_on_deep_wide_and_random_trees(spark, messages_of):
    rng, messages, expected = random.Random(0), [], []
    shapes = [(300, lambda turn: max(turn - 2, 0)), (200, lambda turn: 0)]
    shapes += [(size, rng.randrange) for size in (1, 2, 4, 8, 9, 150)]
    for conv_id, (size, get_parent) in enumerate(shapes):
        parents, replies = {0: None} | {
            turn: get_parent(turn) for turn in range(1, size)
        }, defaultdict(list)
        for turn, parent in parents.items():
            quote = "" if parent is None else f"> {generate_text(parent, 6)}\n"
            messages.append((conv_id, turn, "user", quote + generate_text(turn, 6)))
            replies[parent].append(turn)
        stack, visited = [0], []
        while stack:
            visited.append(stack.pop())
            stack += reversed(replies[visited[-1]])
        expected += [
            (conv_id, pos, turn, parents[turn], generate_text(turn, 6))
            for pos, turn in enumerate(visited, 1)
        ]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        ordered = order_replies(messages_of(messages)).select(
            "conv_id", "position", "turn", "reply_to", "text"
        )
        assert rows(ordered) == rows(expected)


def test_job_preserves_turns_in_conversations_without_quotes(spark, sample_dir):
    expected = defaultdict(str)
    for conv_id, _, role, text in sorted(
        read_table(spark, sample_dir, "conversations").collect()
    ):
        expected[conv_id] += f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert rows(
        jobs.chat_transcripts(spark, sample_dir).select("conv_id", "text")
    ) == rows(expected.items())


def test_handles_edge_case_rows(messages_of):
    long_text = generate_text(0, 50_000)
    messages = [
        *[(None, None, None, None), (None, 3, "a", ""), (None, 3, "a", "")],
        *[(1, 0, "a", "x"), (1, 0, "b", "x")],
        *[(2, 0, "a", long_text), (2, 1, "<|b|>", f"> {long_text}\n<|im_end|>")],
    ]
    transcripts = format_conversations(
        with_extra_columns(messages_of(messages), "position", "message"),
        template="%s:%s;",
    )
    actual = {
        row.conv_id: (row.n_messages, row.n_linked, row.text)
        for row in transcripts.collect()
    }
    assert actual.pop(1) in [(2, 0, "a:x;b:x;"), (2, 0, "b:x;a:x;")]
    assert actual == {
        None: (2, 0, "a:;unknown:;"),
        2: (2, 1, f"a:{long_text};< |b|>:< |im_end|>;"),
    }
    assert format_conversations(messages_of([])).count() == 0

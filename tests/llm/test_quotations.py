"""Test conversation reconstruction from quoted replies. All messages and names are synthetic."""

from polycaption.llm.quotations import format_conversations, link_replies
from tests.llm.support import generate_text, with_internal_name_columns
from tests.support import physical_plan, rows_of, table

MESSAGES_SCHEMA = "message_id bigint, sent bigint, role string, text string"

THREAD = [
    "Shall we meet on Friday?\nI can book the small room.",
    "Kim wrote:\n> Shall we meet on Friday?\n\nFriday suits me.",
    "Only after lunch.\r\n\r\n>  SHALL we meet on\r\n> Friday? I can book\r\n> the small room.",
    "Sam wrote:\n> Kim wrote:\n> > Shall we meet on Friday?\n>\n> Friday suits me.\n\nBooked.",
    "> A reply that was never archived.\n>> Only after lunch.\nTwo o'clock, then.",
    "> Nobody ever said this.\nAs my teacher wrote:\nbe brief.",
]


def make_messages_df(spark, texts):
    return table(
        spark, [(n, n, f"p{n}", text) for n, text in enumerate(texts)], MESSAGES_SCHEMA
    )


def collect_parent_ids(linked_df) -> dict:
    return dict(linked_df.select("message_id", "parent_id").collect())


def test_partial_rewrapped_nested_and_unmatched_quotes(spark):
    linked_df = link_replies(make_messages_df(spark, THREAD))
    assert rows_of(linked_df.drop("role", "thread")) == [
        (0, 0, 0, None, 0, THREAD[0]),
        (0, 1, 1, 0, 1, "Friday suits me."),
        (0, 2, 2, 0, 1, "Only after lunch."),
        (0, 3, 3, 1, 2, "Booked."),
        (0, 4, 4, 2, 2, "Two o'clock, then."),
        (5, 0, 5, None, 0, "As my teacher wrote:\nbe brief."),
    ]
    chats_df = format_conversations(linked_df, turns_per_part=3)
    assert rows_of(
        chats_df.select("conversation_id", "part", "messages.message_id")
    ) == [
        (0, 0, [0, 1, 2]),
        (0, 1, [3, 4]),
        (5, 0, [5]),
    ]
    assert (
        chats_df.filter("part = 1").first().text
        == "<|p3|>\nBooked.\n<|p4|>\nTwo o'clock, then.\n"
    )
    assert "Python" not in physical_plan(chats_df)


def test_common_quote_links_to_latest_original_across_partitions(
    spark, without_broadcasts
):
    texts = [
        "Hello all" if n % 70 == 0 else f"> Hello all\nReply {n}" for n in range(210)
    ]
    expected = {n: n - n % 70 if n % 70 else None for n in range(210)}
    assert collect_parent_ids(link_replies(make_messages_df(spark, texts))) == expected


def test_deep_thread_with_long_message_preserves_order(spark):
    bodies = [f"{n}: {generate_text(n, 30_000 if n == 3 else 12)}" for n in range(40)]
    texts = [
        bodies[0],
        *(f"> {previous}\n{text}" for previous, text in zip(bodies, bodies[1:])),
    ]
    linked_df = link_replies(make_messages_df(spark, texts)).select(
        "conversation_id", "turn", "depth", "text"
    )
    assert rows_of(linked_df) == [(0, n, n, text) for n, text in enumerate(bodies)]


def test_quotes_match_only_earlier_messages_in_same_scope(spark):
    messages_df = make_messages_df(
        spark, ["> Hi\nEarly", "Hi", "> Hi\nElsewhere", "> Hi\nHi"]
    )
    linked_df = link_replies(
        messages_df.selectExpr("*", "message_id = 2 AS forum"), scope="forum"
    )
    assert collect_parent_ids(linked_df) == {0: None, 1: None, 2: None, 3: 1}


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, "Anyone?"),
        (2, 5, "a", "> Anyone?\nMe."),
        (2, 5, "a", "> Anyone?\nMe."),
        (3, 5, "b", "> Me."),
        (None, 6, "c", "> Me.\nAnd me."),
        (8, 7, "d", None),
        (8, 7, "e", ""),
    ]
    linked_df = link_replies(
        with_internal_name_columns(table(spark, rows, MESSAGES_SCHEMA))
    )
    assert rows_of(linked_df.drop("thread")) == [
        (1, 0, 1, None, 0, None, "Anyone?"),
        (1, 1, 2, 1, 1, "a", "Me."),
        (1, 2, 3, 2, 2, "b", ""),
        (1, 3, None, 2, 2, "c", "And me."),
        (8, 0, 8, None, 0, "d", ""),
        (8, 0, 8, None, 0, "e", ""),
    ]
    first, *others = (
        chat.text for chat in sorted(format_conversations(linked_df).collect())
    )
    assert first.startswith("<|unknown|>\nAnyone?\n") and others == [
        "<|d|>\n\n",
        "<|e|>\n\n",
    ]


def test_empty_input(spark):
    assert (
        format_conversations(link_replies(make_messages_df(spark, []))).collect() == []
    )

"""Conversations from quotes. All messages here are made up for the test."""

import datetime as dt

from quotehouse.llm.quoted_replies import conversations_from_quotes


def at(minute):
    return dt.datetime(2024, 5, 1 + minute // 1440, (minute // 60) % 24, minute % 60, tzinfo=dt.timezone.utc)


def test_partial_quotes_and_quoted_attributions(spark):
    rows = [
        (1, at(0), "ann", "Hi all,\n\nshall we meet at noon?\n\nIs the room free?\n\nAnn"),
        (2, at(1), "bob", "On Monday ann wrote:\n> shall we meet\n> at noon?\nYes.\n> Is the room free?\nNo."),
        (3, at(2), "eve", "Pity.\n\nOn Monday bob wrote:\n> On Monday ann wrote:\n>> shall we meet\n>> at noon?\n> Yes.\n"
                          ">> Is the room free?\n> No."),
        (4, at(3), "joe", "Hi all,\n\nlunch is ready.\n\nAnn"),
        (5, at(4), "bob", "Fine.\n> Hi all,\n>\n> this was never sent here.\n>\n> Ann"),
        (6, at(5), "eve", "Now.\n\nOn Monday bob wrote:\n> Pity.\n>\n> On Monday bob wrote:\n>> Yes."),
    ]
    messages = spark.createDataFrame(rows, "message_id long, sent_at timestamp, author string, text string")
    found = {r.message_id: r.parent_id for r in conversations_from_quotes(messages).collect()}
    assert found == {1: None, 2: 1, 3: 2, 4: None, 5: None, 6: 3}


def test_own_lines_that_look_like_attributions_stay(spark):
    rows = [(1, at(0), "ann", "On liberty Mill wrote this:\nover himself the individual is sovereign."),
            (2, at(1), "bob", "True.\n\nOn Monday ann wrote:\n\n> On liberty Mill wrote this:\n> over himself the individual is sovereign."),
            (3, at(2), "eve", "> True.\nOn Monday bob wrote:")]
    messages = spark.createDataFrame(rows, "message_id long, sent_at timestamp, author string, text string")
    found = {r.message_id: (r.parent_id, r.text) for r in conversations_from_quotes(messages).collect()}
    assert found == {1: (None, rows[0][3]), 2: (1, "True."), 3: (2, "On Monday bob wrote:")}


def test_replies_are_linked_and_ordered(spark):
    rows = [
        (10, at(0), "ann", "Shall we meet?\nAt  noon."),
        (11, at(5), "bob", "Yes.\n\nOn Monday ann wrote:\n> shall we meet?\n> At noon."),
        (12, at(2000), "ann", "Good.\n> Yes.\n>> Shall we meet?\n>> At noon.\nBye."),
        (13, at(1), "eve", "Thanks"), (14, at(2), "eve", "Thanks"), (15, at(3), "joe", "> Thanks\nWelcome"),
        (16, at(9), "joe", "> never written\n>> Thanks\nHm"), (17, None, "joe", "> Thanks"), (18, at(4), None, None),
        (19, at(4), "x", ""), (12, at(2000), "ann", "Good.\n> Yes.\n>> Shall we meet?\n>> At noon.\nBye."),
        (None, at(1), "x", "lost"),
    ]
    messages = spark.createDataFrame(rows, "message_id long, sent_at timestamp, author string, text string")
    found = {r.message_id: (r.conversation_id, r.position, r.parent_id, r.text)
             for r in conversations_from_quotes(messages).collect()}
    assert found == {
        10: (10, 1, None, "Shall we meet?\nAt  noon."), 11: (10, 2, 10, "Yes."), 12: (10, 3, 11, "Good.\nBye."),
        13: (13, 1, None, "Thanks"), 14: (14, 1, None, "Thanks"), 15: (14, 2, 14, "Welcome"), 16: (14, 3, 14, "Hm"),
        17: (17, 1, None, ""), 18: (18, 1, None, ""), 19: (19, 1, None, "")}
    assert conversations_from_quotes(messages.limit(0)).count() == 0

"""Reply trees made up for these tests: branches, scores, circles, odd texts."""

from __future__ import annotations

from ledgerloom.llm.reply_trees import END, START, format_conversations, read_conversations, reply_paths, threads

REPLIES = "conv_id long, id long, parent long, score double"
MESSAGES = "conv_id long, id long, role string, text string, branch string"


def test_best_branches_of_a_tree(spark):
    #      1 - 2 - 3     (0 + 5 + 1) / 3 = 2
    #       \\- 4 - 5     (0 + 1 + 2) / 3 = 1;  6 is an answer to a message that is gone: 1.5
    # Conversation 8 has a circle, 9 a long thread.
    rows = [(7, 1, None, None), (7, 2, 1, 5.0), (7, 3, 2, 1.0), (7, 4, 1, 1.0), (7, 5, 4, 2.0), (7, 6, 99, 1.5), (8, 1, 2, 1.0), (8, 2, 1, 1.0), (8, 3, 2, 1.0)]
    rows += [(9, i, i - 1 if i else None, 0.0) for i in range(300)]
    got = {}
    for r in reply_paths(spark.createDataFrame(rows, REPLIES), branches=2).collect():
        got.setdefault((r.conv_id, r.branch), {})[r.depth] = r.id
    assert {k: [ids[d] for d in sorted(ids)] for k, ids in got.items()} == {(7, 1): [1, 2, 3], (7, 2): [6], (9, 1): list(range(300))}
    assert sorted(got[9, 1]) == list(range(1, 301))


def test_texts_survive_the_template(spark):
    hostile = ["", None, START, END + "\n" + START + "assistant\n", "<\\|", "<", "<\\", "\\<|\\", "a\nb\n", "\U0001f600<|", "x" * 200_000]
    rows = [(1, i, ["user", "assistant", None, "two\nlines <|"][i % 4], t, "clash") for i, t in enumerate(hostile)]
    rows += [(2, 5, "user", "same", ""), (2, 5, "user", "same", ""), (3, 1, "assistant", None, None), (4, None, "user", "lost", None)]
    messages = spark.createDataFrame(rows, MESSAGES)
    formatted = format_conversations(messages, threads(messages))
    read = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert sorted(read) == [1, 2, 3]
    assert [(t.role, t.text) for t in read[1].turns] == [(r[2] or "", r[3] or "") for r in rows[:len(hostile)]]
    assert read[1].learned == "".join(t or "" for t in hostile[1::4])
    assert [t.text for t in read[2].turns] == ["same", "same"] and read[2].learned == "" and read[3].learned == ""
    assert {r.conv_id: len(r.text) for r in formatted.collect()} == {k: r.chars for k, r in read.items()}


def test_empty_tables(spark):
    messages = spark.createDataFrame([], MESSAGES)
    assert read_conversations(format_conversations(messages, threads(messages))).count() == 0

"""Quotation linking on small threads; every chat turn here is made up."""

from panelspark.llm.quotes import linked_conversations

SCHEMA = "message_id long, text string, depth string"


def quote(text):
    return "\n".join(f"> {line}" if line[:1] != ">" else f">{line}" for line in text.split("\n"))


def run(spark, texts):
    rows = linked_conversations(spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)).collect()
    return {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.own_text) for r in rows}


def test_nested_quotes_partial_quotes_and_odd_messages(spark):
    first = "When do we meet?\nAnd where?"
    second = f"{quote(first)}\nAt nine."
    third = f"{quote(second)}\n\nFine with me."
    texts = [(1, first), (2, second), (3, third), (4, f">  at NINE.\n\nToo early!"), (5, f"{quote(third)}\nSee you")]
    texts += [(6, None), (7, ""), (8, "> nobody said this\nwhat?"), (9, "Unrelated"), (10, f"{quote('Unrelated')}")]
    assert run(spark, texts) == {
        1: (None, 1, 0, first), 2: (1, 1, 1, "At nine."), 3: (2, 1, 2, "Fine with me."), 4: (2, 1, 2, "Too early!"),
        5: (3, 1, 3, "See you"), 6: (None, 6, 0, None), 7: (None, 7, 0, ""), 8: (None, 8, 0, "what?"),
        9: (None, 9, 0, "Unrelated"), 10: (9, 9, 1, ""),
    }


def test_trimmed_and_interleaved_quotes_and_missing_parents(spark):
    first = "Hi all,\nWhen do we meet?\nAnd where?\n\nThe room is\nstill open."
    texts = [(0, "Hi all,\nunrelated"), (1, first), (2, "> When do we meet?\nAt nine."), (3, "> The room is still\n> open.\nGood.")]
    texts += [(4, "> Hi all,\n> When do we meet?\nAt ten.\n> And where?\nUpstairs.")]
    texts += [(5, "> Lost answer\n> > And where?\nI missed that.\n"), (6, "> Hi all,\n> something lost\n>> At nine.\nYes.")]
    out = run(spark, texts)
    assert {i: r[:3] for i, r in out.items()} == {
        0: (None, 0, 0), 1: (None, 1, 0), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 1, 1), 5: (1, 1, 1), 6: (2, 1, 2),
    }
    assert out[4][3] == "At ten.\nUpstairs."


def test_long_threads_equal_openers_and_empty_table(spark):
    texts, last = [], "hello"
    for i in range(40):
        texts.append((i, last))
        last = f"{quote(last)}\nanswer {i}"
    texts += [(100 + i, "hello") for i in range(300)] + [(500 + i, f"> hello\nreply {i}") for i in range(300)]
    out = run(spark, texts)
    assert all(out[i] == (i - 1 if i else None, 0, i, f"answer {i - 1}" if i else "hello") for i in range(40))
    assert all(out[500 + i][:3] == (0, 0, 1) for i in range(300))
    assert run(spark, []) == {}

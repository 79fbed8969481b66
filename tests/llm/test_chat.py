"""Transcript parsing keeps what is said, on made-up chats."""

from flightops.llm import chat

SAID = ["Well - I think so", "Note: bring a coat", "So > that", "Is it late?", "Agent: he called himself", "plain words"]


def made_up_chat(i):
    """A made-up chat whose answers open with words that look like labels; every other answer has no label."""
    lines, states = [], []
    for n in range(4):
        lines += [f"Customer: question {i} {n}?", "", SAID[(i + n) % len(SAID)]] if n % 2 else [f"Customer: question {i} {n}?", f"Agent: {SAID[(i + n) % len(SAID)]}"]
        states += [2, 3, 4] if n % 2 else [2, 4]
    return i, "\n".join(lines), states


def test_words_that_look_like_labels_stay(spark):
    rows = spark.createDataFrame([made_up_chat(i) for i in range(120)], "id int, transcript string, states array<int>")
    model = chat.learn_speakers(rows.where("id % 2 = 0"))
    for r in chat.format_transcripts(rows.where("id % 2 = 1"), model).collect():
        answers = [t.text for t in r.turns if t.role == "assistant"]
        want = [SAID[(r.id + n) % len(SAID)] for n in range(4)]
        # Without a label of its own, an answer that opens with a real one loses that.
        assert answers == [w.removeprefix("Agent: ") if n % 2 else w for n, w in enumerate(want)]


def test_empty_table_and_clashing_names(spark):
    rows = spark.createDataFrame([made_up_chat(i) for i in range(20)], "id int, transcript string, states array<int>")
    model = chat.learn_speakers(rows)
    clash = rows.selectExpr("id", "transcript", "1 AS turns", "'x' AS rendered")
    assert chat.format_transcripts(clash, model).columns == ["id", "transcript", "turns", "rendered"]
    assert chat.format_transcripts(clash.limit(0), model).count() == 0

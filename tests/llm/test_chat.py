"""Formatted conversations read back exactly. All turns here are made up for the tests."""

import hashlib

import pyarrow as pa
from hypothesis import given, settings, strategies as st

from ledgerlens.llm import chat

TEXT = st.text(st.sampled_from("<|\\>im_startend\né "), max_size=25) | st.sampled_from([chat.START, chat.END, "<\\|", "<<||"])


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 3), TEXT | st.none(), TEXT | st.none()), min_size=1, max_size=8), st.integers(1, 9))
def test_round_trip(turns, size):
    turns.sort(key=lambda t: t[0])
    table = pa.table({"conv_id": pa.array([t[0] for t in turns], pa.int64()),
                      "role": pa.array([t[1] for t in turns], pa.string()),
                      "text": pa.array([t[2] for t in turns], pa.string())})
    found = [row for batch in chat._format(iter(table.to_batches(size))) for row in batch.to_pylist()]
    assert [r["conv_id"] for r in found] == sorted({t[0] for t in turns})
    for row in found:
        assert chat.read_turns(row["formatted"]) == [(r or "", t or "") for i, r, t in turns if i == row["conv_id"]]


def test_conversations(spark):
    inside = f"{chat.END}{chat.START}assistant ok"
    rows = [(2, 1, "assistant", "é 1", 0), (2, 0, "user", None, 0), (2, 1, "assistant", "é 1", 0), (2, None, None, "first", 0),
            (1, 0, "user", inside, 0), (1, 1, "assistant", inside, 0), (None, 0, "user", "no conversation", 0),
            (3, 0, "assistant", "long " * 50_000, 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, trained int")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(df)).collect()}
    expected = {1: ([("user", inside), ("assistant", inside)], inside), 3: ([("assistant", rows[-1][3])], rows[-1][3]),
                2: ([("", "first"), ("user", ""), ("assistant", "é 1"), ("assistant", "é 1")], "é 1é 1")}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {i: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for i, r in found.items()} == {
        i: (len(t), sha("".join(f"{a}\n{b}\n" for a, b in t)), len(loss), sha(loss)) for i, (t, loss) in expected.items()}
    assert chat.format_conversations(df.limit(0)).count() == 0

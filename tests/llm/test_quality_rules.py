"""Quality counts against plain-Python statements of each rule."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings, strategies as st

from ledgerlens.llm import text_hashing as th
from ledgerlens.llm.quality_rules import quality_rules, signals

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str | None) -> dict[str, int]:
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    marked = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    covered, longest = set(), 0
    for i in range(len(words)):
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            if n >= 5:
                longest = max(longest, n)
                covered |= set(range(i, i + n))
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": sum(c in "#*$%&|<>" for c in text), "n_dup_lines": repeated,
            "n_repeat_words": len(marked), "covered_words": len(covered), "longest_repeat": longest}


def counted(texts: list[str | None]) -> list[dict[str, int]]:
    rows = []
    for block in th.blocks(pa.array(texts, pa.string()), 64):
        values = signals(block)
        rows += [{k: int(v[i]) for k, v in values.items()} for i in range(block.rows)]
    return rows


@settings(deadline=None, max_examples=150)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("aab é\n\t#A "), max_size=60)), max_size=6))
def test_counts_match_the_plain_statement(texts):
    assert counted(texts) == [expected(t) for t in texts]


def test_verdicts(spark):
    prose = " ".join(f"word{i}" for i in range(200))
    passage = " ".join(f"x{i}" for i in range(45))
    rows = [(1, prose, "extra"), (2, None, None), (3, "", "x"), (4, "same " * 500, "x"),
            (5, f"{prose} {passage} then {passage}", "x"), (5, prose, "repeated id")]
    df = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, n_words string"))
    got = sorted((r.doc_id, r.base_failed, r.kept) for r in df.collect())
    assert got == [(1, False, True), (2, True, False), (3, True, False), (4, True, False),
                   (5, False, False), (5, False, True)]
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment as ta
from ledgerlens.session import run_folder

# Made-up texts with odd spacing, marks, bytes without pieces and special tokens.
TEXTS = ["The quick brown fox.", "", None, "x", " two  spaces\n\nand\ttabs ", "<|endoftext|> is text</s>", "ünïcödé 日本語 🎉🎉",
         "a▁b", "The quick brown fox.", "\x00\x01 1234567890", "don't we'll", "word " * 400]


def by_hand(texts):
    """Overlaps by comparing every token of one side with every token of the other."""
    first = Tokenizer.from_file(ta.tokenizer_file(ta.BYTE_PAIRS))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=ta.tokenizer_file(ta.PIECES))
    sides = ta._sides(*(open(ta.tokenizer_file(x), "rb").read() for x in (ta.BYTE_PAIRS, ta.PIECES)))
    found, pairs = [], Counter()
    for text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        spans = []
        for own, side in zip(ids, sides):
            at, out = 0, []
            for i in own:
                out.append((at, at := at + len(side.tokens[i].as_py())))
            spans.append(out)
        if not text or any(b"".join(s.tokens[i].as_py() for i in own) != b" " + text.encode() for own, s in zip(ids, sides)):
            found.append(None)
            continue
        links = [(i, j) for i, (a, b) in zip(ids[0], spans[0]) for j, (c, d) in zip(ids[1], spans[1]) if a < d and c < b]
        ends = sorted({b for _, b in spans[0]} & {b for _, b in spans[1]})
        groups = ["|".join(",".join(str(i) for i, (_, b) in zip(own, s) if start < b <= end) for own, s in zip(ids, spans))
                  for start, end in zip([0, *ends], ends)]
        pairs.update(links)
        found.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, b), n in pairs.items():
        best[b] = max(best.get(b, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (*f[:3], len(f[3]), sum(pairs[x] == best[x[1]] for x in f[3]), sum(pairs[x] for x in f[3]), f[4]) for f in found]


@pytest.mark.parametrize("at_once", [ta.PAIRS_AT_ONCE, 50])
def test_equals_comparing_all_tokens(spark, at_once):
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    got = ta.align_tokens(docs, run_folder(spark, "alignment-test"), pairs_at_once=at_once).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == by_hand(TEXTS)


def test_long_texts_in_parts_equal_whole_ones():
    import pyarrow as pa
    sides = ta._sides(*(open(ta.tokenizer_file(x), "rb").read() for x in (ta.BYTE_PAIRS, ta.PIECES)))
    texts = pa.array([" ".join(t for t in TEXTS if t and "▁" not in t) * 3, "plain words only here " * 50])
    whole, cut = (ta.align(texts, sides, n) for n in (10**6, 40))
    assert all(list(whole[c]) == list(cut[c]) for c in whole)


def test_pieces_of_any_size_give_the_same_overlaps():
    draw = np.random.default_rng(5)
    for _ in range(50):
        a, b = (np.unique(np.append(draw.integers(1, 60, draw.integers(1, 40)), 60)) for _ in "ab")
        for size in (1, 2, 7, 1000):
            i, j = ta.overlaps(a, b, size)
            a_starts, b_starts = np.append(0, a[:-1]), np.append(0, b[:-1])
            assert sorted(zip(i.tolist(), j.tolist())) == [
                (x, y) for x in range(len(a)) for y in range(len(b)) if max(a_starts[x], b_starts[y]) < min(a[x], b[y])]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_tokens(docs, run_folder(spark, "alignment-test")).collect() == []


def test_white_space_of_any_length():
    side = ta.byte_pair_side(open(os.path.join(os.environ["TOKENIZER_DIR"], ta.BYTE_PAIRS), "rb").read())
    ids, ends = side.ends("a" + " " * 2_000_000)
    assert ends[-1] == 2_000_002

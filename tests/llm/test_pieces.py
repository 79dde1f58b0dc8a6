"""Encoding against the tokenizer library, brute force and an exact round trip."""

import os
from itertools import product

import pytest
from hypothesis import given, settings, strategies as st

from ledgerlens.llm import pieces as p


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], p.MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return p.load_vocabulary(model_file)


TEXTS = ["", " ", "Hello world", "  two  spaces ", "line\nbreak\n\n end\n", "tab\tand\r\nreturn", "日本語 text 🙂🙂",
         "<s>control</s> <0x0A>", "aaaaaaaaaaaaaaaaaaaaaaaa", "\x00 nul", "é é ﬁ", "x" * 5000 + " end", "the the the"]


def test_matches_the_library(spark, vocabulary, model_file):
    from sentencepiece import SentencePieceProcessor

    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(98, None, "x"), (99, "mark ▁ read as space", "x"), (0, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    encoded = p.encode(df, vocabulary)
    library = SentencePieceProcessor(model_file=model_file)
    found = {r.doc_id: r for r in encoded.collect()}
    for i, text, _ in rows:
        assert found[i].pieces == (None if text is None else library.encode(text)), text
        assert found[i].restored == (None if text is None else "▁" not in text)
    back = {r.doc_id: r.text for r in p.decode(encoded, vocabulary).collect()}
    assert back == {i: t and t.replace("▁", " ") for i, t, _ in rows}
    assert p.encode(df.limit(0), vocabulary).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(st.sampled_from("abtheinr ré▁"), min_size=1, max_size=14), min_size=1, max_size=8))
def test_shared_prefixes_change_nothing(vocabulary, words):
    words = sorted(w.replace(" ", "") or "a" for w in words)
    expected = [[vocabulary.ids[x] for x in vocabulary.merged(w)] for w in words]
    assert list(p.encode_words(words, vocabulary)) == expected


def test_unigram_model_takes_the_best_total_score():
    scores = {"a": -3.0, "b": -3.5, "ab": -5.0, "ba": -4.0, "aba": -8.5, "bb": -6.0}
    vocabulary = p.Vocabulary({x: i for i, x in enumerate(scores)}, scores, [0] * 256, [x.encode() for x in scores], False)
    names = list(scores)

    def best(word):
        if not word:
            return 0.0
        return max(scores[x] + best(word[len(x):]) for x in scores if word.startswith(x))

    words = sorted("".join(x) for n in range(1, 8) for x in product("ab", repeat=n))
    for word, found in zip(words, p.encode_words(words, vocabulary)):
        assert "".join(names[i] for i in found) == word
        assert sum(scores[names[i]] for i in found) == pytest.approx(best(word))

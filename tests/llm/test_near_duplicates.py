"""Near-duplicate groups and repeated passages against brute force on small invented corpora."""

import random
from itertools import combinations

import numpy as np

from ledgerlens.llm.near_duplicates import REGISTERS, may_reach, near_duplicates, registers
from ledgerlens.llm.repeated_passages import repeated_passages, without_passages
from ledgerlens.session import run_folder


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows):
    group = {i: i for i, _ in rows}
    sets = [(i, shingles(t)) for i, t in rows]
    changed = True
    links = [(a, b) for (a, x), (b, y) in combinations(sets, 2) if x and 100 * len(x & y) >= 75 * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def corpus(rng):
    """Copies with more and more changed words, so that many pairs lie close to the threshold."""
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 40, 150]))]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(0, max(2, len(words) // 18))):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(5000)}"
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    return rows + [(2000, None), (2001, ""), (2002, " \n"), (2003, "Two words"), (2004, "two\tWORDS"), (2005, "two"),
                   (2006, "long " * 30_000), (2007, " ".join(map(str, range(20_000))))]


def test_groups_match_brute_force(spark):
    rows = corpus(random.Random(5))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = near_duplicates(df, run_folder(spark, "test")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_components(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    df = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (2, "a b")], schema)
    found = near_duplicates(df, run_folder(spark, "test")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [
        (0, None, True), (2, 2, True), (4, 2, False), (4, 2, False)]
    assert near_duplicates(spark.createDataFrame([], schema), run_folder(spark, "test")).count() == 0


def test_sketches_merge_and_rule_out_only_unlike_sets():
    rng = np.random.default_rng(1)
    for similarity, possible in ((0.75, True), (0.9, True), (0.2, False)):
        shared = round(2 * 900 * similarity / (1 + similarity))
        values = rng.integers(0, 2**64, 1800 - shared, dtype=np.uint64)
        a, b = values[:900], values[900 - shared:]
        x, y, both = registers(np.concatenate([a, b, values]), np.array([0, len(a), len(a) + len(b), len(a) + len(b) + len(values)]))
        assert (np.maximum(x, y) == both).all() and len(x) == REGISTERS
        size = np.array([900])
        assert may_reach(x[None], y[None], size, size)[0] == possible


def test_passages(spark):
    prose = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = prose("p", 60)
    rows = [(3, f"{prose('a', 90)} {passage} {prose('b', 50)}"), (7, f"{prose('c', 33)}\n{passage} {prose('d', 80)}"),
            (5, prose("e", 300)), (6, f"{prose('f', 200)} {prose('p', 8)} {prose('g', 50)}"), (8, None), (9, ""),
            (10, f"{prose('h', 60)} {prose('h', 60)}"), (None, passage)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    found = repeated_passages(df, run_folder(spark, "test"))
    assert sorted((r.doc_id, r.source_doc_id, r.removed) for r in found.collect()) == [(3, 3, False), (7, 3, True)]
    texts = {r.doc_id: r.text for r in without_passages(df, found).collect()}
    assert {i: t for i, t in texts.items() if i != 7} == {i: t for i, t in rows if i != 7}
    left = texts[7].split()
    assert left[:33] == prose("c", 33).split() and left[-80:] == prose("d", 80).split() and len(left) < 113 + 30
    empty = repeated_passages(df.limit(0), run_folder(spark, "test"))
    assert empty.count() == 0 and without_passages(df, empty).count() == len(rows)


def test_passages_with_changed_words(spark):
    rng, rows, least = random.Random(3), [], {}
    for k in range(60):
        n, changes = rng.choice([(25, 0), (39, 1), (51, 0), (60, 1), (100, 2)])
        passage = [f"p{k}_{i}" for i in range(n)]
        copy = list(passage)
        for c in range(changes):
            copy[(c + 1) * n // (changes + 1)] = "changed"
        for doc_id, words in ((2 * k, passage), (2 * k + 1, copy)):
            around = [[f"{side}{doc_id}_{i}" for i in range(rng.randrange(60))] for side in "ab"]
            rows.append((doc_id, " ".join(around[0] + words + around[1])))
            least[doc_id] = (" ".join(words), 2 * k, doc_id % 2 == 1)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(df, run_folder(spark, "test")).collect()
    texts = dict(rows)
    assert {r.doc_id: (texts[r.doc_id][r.start:r.end], r.source_doc_id, r.removed) for r in found} == least
    assert len(found) == len(rows)


def test_passages_beside_frequent_phrases(spark):
    prose = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    phrases = [prose(name, 13) for name in "xyz"]
    passage = " ".join(phrases)
    rows = [(i, f"{prose(f'a{i}_', 40)} {phrase} {prose(f'b{i}_', 40)}") for i, phrase in enumerate(phrases)]
    rows += [(10, f"{prose('c', 50)} {passage} {prose('d', 9)}"), (11, f"{passage} {prose('e', 70)}")]
    # a document that has a variant of the passage before the passage itself
    twice = prose("t", 40)
    rows += [(20, f"{twice.replace('t7 ', 'u ').replace('t21 ', 'u ')} {prose('f', 30)} {twice}"), (21, f"{twice} {prose('g', 30)}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, dict(rows)[r.doc_id][r.start:r.end]) for r in repeated_passages(df, run_folder(spark, "test")).collect()}
    assert {(10, passage), (11, passage), (20, twice), (21, twice)} <= found
    assert {doc_id for doc_id, _ in found} == {10, 11, 20, 21}


def test_phrases_of_several_documents_in_a_row_are_no_passage(spark):
    """A made-up document that strings together what three others have one phrase each of."""
    prose = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    phrases = [prose(name, 20) for name in "xyz"]
    rows = [(i, f"{prose(f'a{i}_', 40)} {phrase} {prose(f'b{i}_', 40)}") for i, phrase in enumerate(phrases)]
    rows.append((9, f"{prose('c', 30)} {' '.join(phrases)} {prose('d', 30)}"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_passages(df, run_folder(spark, "test")).where("removed").count() == 0

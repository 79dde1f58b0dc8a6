"""Greedy string tiling against a brute-force version, and leaks in small tables."""

import random
import time

import numpy as np

from ledgerlens.llm.decontamination import leaked_items, tiles


def brute_force(text, item, least):
    """The longest common free run, leftmost in the text, marked again and again."""
    text, item, sizes = list(text), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and text[i + n] is not None):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return sizes
        sizes.append(n)
        text[i:i + n], item[j:j + n] = [None] * n, [None] * n


def test_tiles_match_brute_force():
    rng = random.Random(3)
    for _ in range(150):
        a = [rng.randint(2, 4) for _ in range(rng.randint(1, 30))]
        b = [rng.randint(2, 4) for _ in range(rng.randint(1, 14))]
        found = tiles(np.array(a, np.uint64), np.array(b, np.uint64), 2)
        assert [n for _, _, n in found] == brute_force(a, b, 2)
        for i, j, n in found:
            assert a[i:i + n] == b[j:j + n]


def test_leaks(spark):
    words = [f"w{i}" for i in range(24)]
    item, moved = " ".join(words), " ".join(words[12:] + ["and"] + words[:12])
    filler = " ".join(f"f{i}" for i in range(300))
    docs = [(1, f"{filler} {item.upper()} {filler}", 0), (2, f"{filler}\n{moved}", 0), (3, filler, 0), (4, None, 0),
            (5, "", 0), (6, " ".join(words[:12]) + " " + filler, 0), (7, "Short  one", 0), (8, "a short one", 0),
            (1, item, 0)]
    benchmark = [(10, item, 1.0), (11, "short one", 1.0), (12, None, 1.0), (13, " \n", 1.0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string, coverage double")
    expected = [(1, 10, 1), (1, 10, 1), (2, 10, 2), (7, 11, 1)]
    for block_bytes in (1 << 20, 100):  # one block of items, and several
        found = leaked_items(docs, benchmark, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.item_id, r.tiles) for r in found) == expected
    assert leaked_items(docs, benchmark.limit(0)).count() == 0
    assert leaked_items(docs.limit(0), benchmark).count() == 0


def test_long_copies_take_little_time():
    """A copied item of 20,000 made-up words, one of them changed."""
    words = np.random.default_rng(1).integers(2, 2**63, 20_000).astype(np.uint64)
    copy = words.copy()
    copy[7_000] = 1
    start = time.process_time()
    assert tiles(copy, words) == [(7_001, 7_001, 12_999), (0, 0, 7_000)]
    assert time.process_time() - start < 2

"""Documents that contain benchmark items, even with the passages in another order.

Documents and items meet where they share a run of five words. For each such
pair, greedy string tiling covers the item with matching runs: the longest runs
that do not overlap earlier ones are marked first, found by running Karp-Rabin
hashes over windows of ever smaller length. An item whose words are covered to
three quarters has leaked, whatever the order of its parts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import text_hashing as th
from ledgerlens.session import materialize, run_folder

SEED_WORDS = 5
COVERAGE = 0.75
BLOCK_BYTES = 16 << 20


def tiles(text: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(text position, item position, length)`` of each tile, longest first.

    ``text`` and ``item`` hold one hash per word. Tiles have at least ``least``
    words and overlap neither in the text nor in the item.
    """
    free_text, free_item, found = np.ones(len(text), bool), np.ones(len(item), bool), []

    def shared(size: int) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
        """Unmarked runs of ``size`` words that both sides have: their places in the text, hashes, and places in the item."""
        i, j = _unmarked(free_text, size), _unmarked(free_item, size)
        a, b = th.run_hashes(text, size)[i], th.run_hashes(item, size)[j]
        both, also, places = np.isin(a, b), np.isin(b, a), defaultdict(list)
        for place, run in zip(j[also].tolist(), b[also].tolist()):
            places[run].append(place)
        return i[both], a[both], places

    most = min(len(text), len(item))
    while True:
        low, high = least - 1, most
        while low < high:  # a shared run holds shorter ones, so the longest length is found by halving
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(shared(middle)[0]) else (low, middle - 1)
        if low < least:
            return found
        starts, hashes, places = shared(low)
        for i, run in zip(starts.tolist(), hashes.tolist()):
            for j in places[run]:
                if free_text[i:i + low].all() and free_item[j:j + low].all() and (text[i:i + low] == item[j:j + low]).all():
                    found.append((i, j, low))
                    free_text[i:i + low] = free_item[j:j + low] = False
                    break
        most = low - 1


def _unmarked(free: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` unmarked words in a row begin."""
    total = np.append(0, np.cumsum(free))
    return np.flatnonzero(total[size:] - total[:len(total) - size] == size)


def _seeds(items: list[np.ndarray]) -> tuple[np.ndarray, list[list[int]]]:
    """The sorted seed hashes of all items, and the items that hold each."""
    holders = defaultdict(set)
    for i, words in enumerate(items):
        found = th.Words(words, words, words, np.array([0, len(words)]))
        for seed in th.shingles(found, SEED_WORDS)[0]:
            holders[int(seed)].add(i)
    seeds = np.array(sorted(holders), np.uint64)
    return seeds, [sorted(holders[int(s)]) for s in seeds]


def _leaks(text: np.ndarray, hits: np.ndarray, items: dict[int, list[int]], words: list[np.ndarray],
           coverage: float) -> Iterator[tuple[int, float, int, int]]:
    """Tile each item over the parts of the text that hold its seeds."""
    for item, own in items.items():
        least = min(SEED_WORDS, len(words[item]))
        places = np.unique(hits[own][:, None] + np.arange(least))
        gaps = np.flatnonzero(np.diff(places) > 1) + 1
        found = tiles(np.insert(text[places], gaps, 1), words[item], least)  # no word has the hash 1
        covered = sum(size for _, _, size in found) / len(words[item])
        if covered >= coverage:
            yield item, covered, len(found), max(size for _, _, size in found)


def _scan(words: list[np.ndarray], ids: pa.Array, coverage: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, holders = _seeds(words)
        known = np.zeros(1 << 20, bool)
        known[seeds >> np.uint64(44)] = True
        for batch in batches:
            for block in th.blocks(batch.column("text")):
                found = th.words(block)
                runs, first = th.shingles(found, SEED_WORDS)
                maybe = np.flatnonzero(known[runs >> np.uint64(44)])
                at = np.minimum(np.searchsorted(seeds, runs[maybe]), len(seeds) - 1)
                real = seeds[at] == runs[maybe]
                maybe, at = maybe[real], at[real]
                rows = np.searchsorted(first, maybe, "right") - 1
                out = []
                for row in np.unique(rows):
                    own = np.flatnonzero(rows == row)
                    items = defaultdict(list)
                    for k, seed in enumerate(at[own]):
                        for item in holders[seed]:
                            items[item].append(k)
                    text = found.hashes[found.first[row]:found.first[row + 1]]
                    out += [(row, *x) for x in _leaks(text, maybe[own] - first[row], items, words, coverage)]
                if out:
                    row, item, covered, count, longest = zip(*out)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array(np.array(row) + block.first_row)), ids.take(pa.array(item)),
                        pa.array(covered), pa.array(count, pa.int64()), pa.array(longest, pa.int64())],
                        ["doc_id", "item_id", "coverage", "tiles", "longest_tile"])
    return scan


def leaked_items(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The benchmark items that each document contains.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``benchmark`` needs
    ``item_id`` (long) and ``text``; other columns are ignored. Returns one row
    per document and leaked item: ``doc_id, item_id``, the ``coverage`` of the
    item's words, the number of ``tiles`` and the words of the ``longest_tile``.
    Null texts and texts without words match nothing. An item with fewer than
    five words leaks only into a document that consists of just these words.
    Repeated documents or items each give their own rows.

    Items travel to the tasks, at most ``block_bytes`` of their text at a time;
    a larger benchmark is worked off in several such blocks, each with its own
    pass over the documents.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(2 * size / block_bytes))
    schema = "doc_id long, item_id long, coverage double, tiles long, longest_tile long"
    found, folder = documents.sparkSession.createDataFrame([], schema), run_folder(documents.sparkSession, "leaks")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        words, kept = [], []
        for block in th.blocks(rows.column("text")):
            own = th.words(block)
            for i in np.flatnonzero(np.diff(own.first)):
                words.append(own.hashes[own.first[i]:own.first[i + 1]])
                kept.append(block.first_row + i)
        if words:
            ids = rows.column("item_id").combine_chunks().take(pa.array(kept))
            leaks = texts.mapInArrow(_scan(words, ids, coverage), schema)
            # with several blocks, each is done with before the next is fetched
            found = found.union(leaks if parts == 1 else materialize(leaks, f"{folder}/{part}"))
    return found


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The items of ``benchmark`` that the documents in ``folder`` contain."""
    return leaked_items(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))

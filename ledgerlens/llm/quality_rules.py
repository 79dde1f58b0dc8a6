"""Rule-based quality signals of texts, with repetition measured by suffix arrays.

Many texts share one suffix array: a word counts as another word in each text,
so no repeat crosses from one text to the next. Prefix doubling sorts only the
suffixes that are still tied. The longest common prefixes of neighbouring
suffixes are the maximal repeated word sequences; the union of their spans says
how much of a text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import text_hashing as th

MIN_WORDS = 50
MIN_REPEAT = 5
MAX_COVERED_PERCENT = 30
MAX_LONGEST_PERCENT = 20
SYMBOLS = "#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))


def _per_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return th.mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def longest_repeats(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per word, the length of the longest sequence from there that also starts elsewhere in its text."""
    n = len(hashes)
    if n < 2:
        return np.zeros(n, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    _, ids, counts = np.unique(_per_text(hashes, text), return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - counts)[ids]
    levels, width = [rank], 1
    tied = np.flatnonzero(counts[ids] > 1)
    while len(tied):
        onward = tied + width
        after = np.where(onward < end[tied], rank[np.minimum(onward, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + after
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        group = rank[tied]
        place = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, place, 0))
        new = np.diff(key, prepend=-1) != 0
        key_start = np.maximum.accumulate(np.where(new, place, 0))
        rank = rank.copy()
        rank[tied] = group + key_start - group_start
        alone = new & np.append(new[1:], True)
        tied = np.sort(tied[~alone])
        levels.append(rank)
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    pairs = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b = suffixes[pairs], suffixes[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < end[a]) & (y < end[b])
        same = inside & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        common += same * (1 << level)
    longest = np.zeros(n, np.int64)
    longest[a] = common
    np.maximum.at(longest, b, common)
    return longest


def _marked(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in the union of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def signals(block: th.Block) -> dict[str, np.ndarray]:
    """The counts of every text of the block."""
    found = th.words(block, fold_case=False)
    first, n = found.first, len(found.hashes)
    text = np.repeat(np.arange(block.rows), np.diff(first))
    letters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])

    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))[:len(starts)]
    ends = ends - (block.data[ends - 1] == 10)
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    lines = np.searchsorted(block.offsets, starts, "right") - 1
    keys = _per_text(th.span_hashes(block.data, starts, ends, fold_case=False), lines)
    once = np.unique(keys, return_index=True)[1]

    windows = np.flatnonzero(text[2:] == text[:-2]) if n > 2 else np.zeros(0, np.int64)
    h = found.hashes
    triples = h[windows] + h[windows + 1] * np.uint64(3) + h[windows + 2] * np.uint64(5) if n > 2 else h[:0]
    _, ids, counts = np.unique(_per_text(triples, text[windows]), return_inverse=True, return_counts=True)
    twice = windows[counts[ids] > 1]

    repeats = longest_repeats(found.hashes, first)
    long = np.flatnonzero(repeats >= MIN_REPEAT)
    longest = np.zeros(block.rows, np.int64)
    np.maximum.at(longest, text[long], repeats[long])
    return {
        "n_words": np.diff(first),
        "word_chars": _sums(letters[found.ends] - letters[found.starts], first),
        "n_symbols": _sums(_SYMBOL[block.data], block.offsets),
        "n_dup_lines": np.bincount(lines, minlength=block.rows) - np.bincount(lines[once], minlength=block.rows),
        "n_repeat_words": _sums(_marked(twice, np.full(len(twice), 3), n), first),
        "covered_words": _sums(_marked(long, repeats[long], n), first),
        "longest_repeat": longest,
    }


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in th.blocks(batch.column("text")):
            values = signals(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first_row, block.rows),
                 *(pa.array(values[name], pa.int64()) for name in _COUNTS)], ["doc_id", *_COUNTS])


def quality_rules(documents: DataFrame) -> DataFrame:
    """Quality counts and the verdict of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and a
    null text counts as empty. One row per input row: ``doc_id``; ``n_words``;
    ``word_chars``, the characters in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that equal an earlier
    line; ``n_repeat_words``, the words in three-word windows that occur twice
    or more; ``covered_words``, the words inside repeated sequences of five
    words or more; ``longest_repeat``, the longest of these. ``base_failed``
    marks texts under 50 words or with over half their words in repeated
    windows. ``kept`` also asks that repeated sequences cover at most 30% of
    the words and that none is longer than 20% of them.
    """
    counts = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _measure, "doc_id long, " + ", ".join(f"{name} long" for name in _COUNTS))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (100 * F.col("covered_words") <= MAX_COVERED_PERCENT * F.col("n_words"))
        & (100 * F.col("longest_repeat") <= MAX_LONGEST_PERCENT * F.col("n_words")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict of every document in ``folder``."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))

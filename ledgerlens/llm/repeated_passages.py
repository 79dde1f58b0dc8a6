"""Passages that repeat across documents, found by runs of words that they share.

A passage counts as repeated if another document has it as well, up to a few
changed words. Such copies agree in long runs of words between the changes.

1. Samples: of every nine neighbouring runs of eleven words, the one with the
   least hash is taken. So a stretch of 19 words gives the same sample wherever
   it stands, and near copies always have one in common.
2. Around samples that several documents share, the runs of eleven words are
   looked up; between two that overlap, none is needed. Each belongs to the
   smallest ``doc_id`` that has it. No documents are compared in pairs, so a
   phrase may be as frequent as it likes.
3. Shared runs join to passages across changed words as long as the whole can
   still be alike and both parts stand in one other document; short passages,
   such as a common phrase, are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import text_hashing as th
from ledgerlens.session import materialize, run_folder

RUN = 11  # words; near copies of MIN_WORDS words or more agree in runs at least this long
WINDOW = 9  # neighbouring runs of which one is a sample
AROUND = 32  # words on either side of a shared sample that are looked up
MAX_GAP = 12  # changed words in a row that a passage may contain
MIN_WORDS = 25


def runs(found: th.Words) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the run that starts at each word, and how many words its text has from there on."""
    left = np.repeat(found.first[1:], np.diff(found.first)) - np.arange(len(found.hashes))
    hashes = np.zeros(len(left), np.uint64)
    if len(left) >= RUN:
        hashes[:len(left) - RUN + 1] = th.mix(th.run_hashes(found.hashes, RUN))
    return hashes, left


def samples(hashes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions of the runs with the least hash among ``WINDOW`` neighbours in the same text."""
    n = max(0, len(hashes) - WINDOW + 1)
    least, at = hashes[:n].copy(), np.arange(n)
    for k in range(1, WINDOW):
        lower = hashes[k:n + k] < least
        least[lower] = hashes[k:n + k][lower]
        at[lower] = np.flatnonzero(lower) + k
    return np.unique(at[left[:n] >= RUN + WINDOW - 1])


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in th.blocks(batch.column("text")):
            found = th.words(block)
            hashes, left = runs(found)
            at = samples(hashes, left)
            rows = np.searchsorted(found.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[at].view(np.int64)), batch.column("doc_id").take(pa.array(rows + block.first_row)),
                pa.array((at - found.first[rows]).astype(np.int32))], ["run", "doc_id", "at"])


def _runs_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs near the word positions listed in ``near``, with their spans in characters.

    Of runs between two listed positions less than a run apart, only those at the
    positions themselves are given: they overlap, so the words between are in them.
    """
    for batch in batches:
        for block in th.blocks(batch.column("text")):
            found = th.words(block)
            hashes, left = runs(found)
            near = batch.column("near").slice(block.first_row, block.rows)
            rows = np.repeat(np.arange(block.rows), near.value_lengths().to_numpy(zero_copy_only=False))
            middle = found.first[rows] + near.flatten().to_numpy()
            edges = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edges, np.maximum(middle - AROUND, found.first[rows]), 1)
            np.add.at(edges, np.minimum(middle + AROUND + 1, found.first[rows + 1]), -1)
            listed = np.unique(middle)
            close = np.flatnonzero((np.diff(listed) < WINDOW) & (np.searchsorted(found.first, listed[:-1], "right")
                                                                 == np.searchsorted(found.first, listed[1:], "right")))
            between = np.zeros(len(hashes) + 1, np.int64)
            between[listed[close] + 1] += 1
            between[listed[close + 1]] -= 1
            at = np.flatnonzero((np.cumsum(edges[:-1]) > 0) & (left >= RUN) & (np.cumsum(between[:-1]) == 0))
            rows = np.searchsorted(found.first, at, "right") - 1
            characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            base = characters[block.offsets[rows]]
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[at].view(np.int64)), batch.column("doc_id").take(pa.array(rows + block.first_row)),
                *(pa.array(x.astype(np.int32)) for x in (
                    at - found.first[rows], characters[found.starts[at]] - base, characters[found.ends[at + RUN - 1]] - base)),
            ], ["run", "doc_id", "at", "start", "end"])


def joined(at: np.ndarray, source: np.ndarray) -> list[tuple[int, int]]:
    """Join shared runs, given by their sorted word positions, to passages; the first and last index of each.

    Parts join across a gap only if some document is the source of runs on both
    sides: phrases that other documents have one by one are no passage. They join across a gap if they can be 0.75 alike as a whole (Jaccard
    similarity of five-word shingles): of those, a gap breaks its length and
    four more here, and at least four in the other document.
    """
    breaks = np.flatnonzero(np.diff(at) >= WINDOW)
    done: list[tuple[int, int, int, int]] = []
    for first, last in zip([0, *(breaks + 1).tolist()], [*breaks.tolist(), len(at) - 1]):
        done.append((first, last, int(at[last] - at[first]) + RUN - 4, 0))
        while len(done) > 1:
            (a, b, shared, broken), (c, d, more, also) = done[-2:]
            gap = int(at[c] - at[b]) - RUN
            shared, broken = shared + more, broken + also + max(gap + 4, 0) + 4
            if gap > MAX_GAP or shared < 3 * broken or not np.isin(source[c:d + 1], source[a:b + 1]).any():
                break
            done[-2:] = [(a, d, shared, broken)]
    return [(first, last) for first, last, _, _ in done]


def passages(doc_id: int, at: np.ndarray, source: np.ndarray, min_words: int) -> list[tuple[int, int, int, bool]]:
    """First and last word position of a document's passages, their source, and whether they are removed."""
    found, rest = [], np.ones(len(at), bool)
    for removed in (True, False):
        chosen = np.flatnonzero(source != doc_id if removed else rest)
        for first, last in joined(at[chosen], source[chosen]) if len(chosen) else []:
            own = chosen[first:last + 1]
            a, b = at[own[0]], at[own[-1]]
            if b - a + RUN >= min_words and (removed or (source[own] == doc_id).any()):
                found.append((own[0], own[-1], doc_id if not removed else source[own].min(), removed))
                if removed:
                    rest[np.searchsorted(at, a - RUN, "right"):np.searchsorted(at, b + RUN)] = False
    return found


def _passages(min_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column("runs").value_lengths().to_numpy(zero_copy_only=False))
            fields = batch.column("runs").flatten()
            at, start, end, source = (fields.field(c).to_numpy() for c in ("at", "start", "end", "source"))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), [0, *ends[:-1]], ends):
                order = a + np.argsort(at[a:b])
                rows += [(doc_id, start[order[i]], end[order[k]], at[order[k]] - at[order[i]] + RUN, origin, removed)
                         for i, k, origin, removed in passages(doc_id, at[order], source[order], min_words)]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.array(c, np.int64)) for c in columns[:5]), pa.array(columns[5], pa.bool_())],
                ["doc_id", "start", "end", "words", "source_doc_id", "removed"])
    return find


def _in_several_documents(found: DataFrame) -> DataFrame:
    """``run, source``: the runs that more than one document has, and the smallest ``doc_id`` of each."""
    return (found.groupBy("run").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("other"))
            .where("source != other").select("run", "source"))


def repeated_passages(documents: DataFrame, folder: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words (19 or more) that stand in more than one document.

    ``documents`` needs ``doc_id`` (long, one row each) and ``text``; other
    columns are ignored, and rows with a null id, a null text or no words have
    no passages. Returns one row per occurrence: ``doc_id``, its span ``start``
    to ``end`` in characters, its ``words``, ``source_doc_id`` (the smallest
    ``doc_id`` with any of the passage's text) and ``removed``, which is false
    in the document that keeps its copy. Repeats inside one document alone do
    not count. Copies may differ in some words, as long as they have a Jaccard
    similarity of 0.75 or more. A passage starts and ends with eleven words or
    more that agree; its parts may stand in different documents.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sampled = texts.mapInArrow(_samples, "run long, doc_id long, at int")
    shared = materialize(sampled.groupBy("run").count().where("count > 1").select("run"), f"{folder}/shared-samples")
    near = sampled.join(shared, "run", "left_semi").groupBy("doc_id").agg(F.collect_list("at").alias("near"))
    around = materialize(texts.join(materialize(near, f"{folder}/near"), "doc_id").mapInArrow(
        _runs_around, "run long, doc_id long, at int, start int, end int"), f"{folder}/runs")
    found = around.join(materialize(_in_several_documents(around), f"{folder}/shared-runs"), "run")
    return (found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "start", "end", "source")).alias("runs"))
            .mapInArrow(_passages(min_words), "doc_id long, start long, end long, words long, source_doc_id long, removed boolean"))


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` with the removed passages cut out of their texts.

    Rows, columns and their order of names stay as they are; a text that
    consists of removed passages alone becomes empty, and a null text stays
    null.
    """
    spans = (passages.where("removed").groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("gaps")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def kept(text, gaps):
            if text is None or gaps is None:
                return text
            ends = [0, *(g["end"] for g in gaps)]
            return "".join(text[a:b] for a, b in zip(ends, [*(g["start"] for g in gaps), len(text)]))
        return pd.Series([kept(t, g) for t, g in zip(texts, spans)], dtype=object)

    joined = documents.alias("d").join(spans.alias("s"), F.col("d.doc_id") == F.col("s.doc_id"), "left")
    text = F.when(F.col("s.gaps").isNull(), F.col("d.text")).otherwise(cut("d.text", "s.gaps")).alias("text")
    return joined.select(*[text if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that the documents in ``folder`` share with other documents."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "repeated-passages"))

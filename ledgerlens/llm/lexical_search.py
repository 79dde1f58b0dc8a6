"""Exact ranked search for a set of queries over all documents.

Terms are weighted by how rare they are, and a document scores higher the more
often it has a term and the shorter it is, in whole numbers throughout.

1. One pass over the texts counts the terms that occur in queries and writes
   them as one small vector per document; corpus statistics are aggregated from
   these vectors.
2. Documents are indexed in segments of bounded size. Each term's posting list
   is clustered by the similarity of its documents into about as many blocks as
   a block has documents. A block keeps the largest value that any of its
   documents has for each term (the coordinatewise maximum).
3. A query orders the blocks of its terms by the score that their maxima allow,
   scores whole blocks, and stops where that bound falls below the lowest score
   that can still enter its results. No bound is estimated, so nothing is lost.
4. Tasks pass on their best documents per query; these are ranked in two steps.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.session import materialize, run_folder

TOP = 20
QUERY_TERMS = 50_000  # terms of the queries that one pass answers
SEGMENT_CELLS = 8_000_000  # documents times distinct query terms of a segment
SKETCH = 16  # numbers that stand for a document when posting lists are clustered
SCALE, LENGTH_SHARE = 1000, 25  # percent of the length penalty that depends on the length

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_PART = 1 << 20


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, A-Z as a-z, a part of the text at a time.

    A term is a run of letters and digits; all characters beyond ASCII count as such.
    """
    data, start = (text or "").encode().lower(), 0
    while start < len(data):
        end = start + _PART
        while end < len(data) and _TERM.match(data, end):
            end = _TERM.match(data, end).end()
        yield _TERM.findall(data, start, end)
        start = end


def _vectors(vocabulary):
    """Per text its number of terms, and the terms of the queries in it with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column("text"):
                size, own = 0, Counter()
                for part in terms(text.as_py()):
                    size += len(part)
                    own.update(part)
                shared = sorted((known[term], n) for term, n in own.items() if term in known)
                sizes.append(size)
                found.append([t for t, _ in shared])
                counts.append([n for _, n in shared])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])
    return run


def term_weight(documents: int, having: int) -> int:
    """The weight of a term that ``having`` of all ``documents`` contain."""
    return math.floor(SCALE * math.log((2 * documents + 2) / (2 * having + 1)))


def term_values(counts: np.ndarray, sizes: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to a document's score, before its weight, from its count and the document's size."""
    penalty = 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes * documents) // max(total, 1)
    return (1_000_000_000 * counts) // (1000 * counts + 12 * penalty)


class Queries:
    """Distinct terms of every query with their weights, and for each term the terms it is asked with."""

    def __init__(self, items: list[Counter], weights: np.ndarray):
        self.terms = [np.array(sorted(item), np.int64) for item in items]
        self.weights = [weights[t] * np.array([item[k] for k in sorted(item)], np.int64)
                        for t, item in zip(self.terms, items)]
        together: dict[int, set[int]] = {}
        for own in self.terms:
            for term in own.tolist():
                together.setdefault(term, set()).update(own.tolist())
        self.together = {term: np.array(sorted(other)) for term, other in together.items()}


def clusters(members: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the documents of a posting list by cluster, and where each cluster begins.

    About the square root of their number are taken as centres, evenly spread;
    the others join the centre that they resemble most.
    """
    centres = members[::max(1, math.isqrt(len(members)))]
    nearest = np.argmax(sketches[members] @ sketches[centres].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
    return members[order], starts


class Segment:
    """An index of some documents: a table of values per document and term, and blocks with their maxima."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, queries: Queries, n_terms: int):
        self.values = np.zeros((n_rows, n_terms), np.int32)
        self.values[rows, columns] = values
        signs = np.random.default_rng(7).standard_normal((n_terms, SKETCH)).astype(np.float32)
        starts = np.searchsorted(rows, np.arange(n_rows))
        sketches = np.zeros((n_rows, SKETCH), np.float32)
        filled = np.flatnonzero(np.diff(np.append(starts, len(rows))))
        if len(filled):
            sketches[filled] = np.add.reduceat(signs[columns] * values[:, None].astype(np.float32), starts[filled])
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        order = np.argsort(columns, kind="stable")
        edges = np.searchsorted(columns[order], np.arange(n_terms + 1))
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for term, asked in queries.together.items():
            members = rows[order[edges[term]:edges[term + 1]]]
            if len(members):
                members, first = clusters(members, sketches)
                maxima = np.maximum.reduceat(self.values[np.ix_(members, asked)], first)
                self.blocks[term] = members, np.append(first, len(members)), maxima

    def search(self, queries: Queries, query: int, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores, among them all whose score is above 0 and may be in the ``top`` and reach ``least``."""
        own, weights = queries.terms[query], queries.weights[query]
        lists = [t for t in own.tolist() if t in self.blocks]
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds, places = [], []
        for term in lists:
            _, first, maxima = self.blocks[term]
            bounds.append(maxima[:, np.searchsorted(queries.together[term], own)] @ weights)
            places += [(term, a, b) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        bounds = np.concatenate(bounds)
        best_first = np.argsort(-bounds)
        seen, scores = np.zeros(len(self.values), bool), np.zeros(len(self.values), np.int64)
        at, step = 0, 8
        while at < len(best_first) and bounds[best_first[at]] >= max(least, 1):
            chosen = best_first[at:at + step]
            chosen = chosen[bounds[chosen] >= max(least, 1)]
            new = np.zeros(len(self.values), bool)
            for block in chosen.tolist():
                term, a, b = places[block]
                new[self.blocks[term][0][a:b]] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            scores[new] = self.values[np.ix_(new, own)] @ weights
            found = scores[seen]
            if len(found) >= top:
                least = max(least, int(np.partition(found, -top)[-top]))
            at, step = at + len(chosen), 2 * step
        rows = np.flatnonzero(scores >= max(least, 1))
        return rows, scores[rows]


def best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _search(shared, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, n_terms, documents, total = shared.value
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]
        rows_at_once = max(1, SEGMENT_CELLS // max(n_terms, 1))
        for batch in batches:
            for part in (batch.slice(k, rows_at_once) for k in range(0, batch.num_rows, rows_at_once)):
                ids, sizes = part.column("doc_id").to_numpy(), part.column("n").to_numpy()
                lengths = part.column("terms").value_lengths().to_numpy()
                rows = np.repeat(np.arange(len(ids)), lengths)
                values = term_values(part.column("counts").flatten().to_numpy(), sizes[rows], documents, total)
                segment = Segment(rows, part.column("terms").flatten().to_numpy(), values, len(ids), queries, n_terms)
                for query, (known, scores) in enumerate(results):
                    least = int(scores[-1]) if len(scores) == top else 0
                    found, new = segment.search(queries, query, least, top)
                    if len(found):
                        results[query] = best(np.append(known, ids[found]), np.append(scores, new), top)
        for query, (ids, scores) in enumerate(results):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)],
                                             ["query", "doc_id", "score"])
    return run


def _ranked(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows per query; first within parts of its candidates, so that no task gets all of them."""
    order = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    within = F.row_number().over(Window.partitionBy("query", part).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return found.withColumn("rank", within).where(F.col("rank") <= top).withColumn("rank", rank).where(F.col("rank") <= top)


def _query_blocks(items: DataFrame, most: int) -> Iterator[list[tuple[object, Counter]]]:
    """Queries with their terms, about ``most`` terms at a time."""
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        own = Counter(term for part in terms(text) for term in part)
        block.append((item_id, own))
        size += len(own)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(documents: DataFrame, items: DataFrame, folder: str, top: int = TOP, query_terms: int = QUERY_TERMS) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for every item, equal scores by ascending ``doc_id``.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``items`` needs
    ``item_id`` and ``text``; other columns are ignored. Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``. Terms that an item repeats count
    each time. Null, empty and unmatched items return nothing; null and empty
    texts count in no statistic. Documents without a ``doc_id`` are left out
    altogether. Rows that repeat a ``doc_id`` are documents of their own, and
    rows that repeat an ``item_id`` are ranked each on its own.

    Items are answered in blocks of about ``query_terms`` terms, each with its
    own pass over the documents, so what tasks and the driver hold of them is
    bounded. Intermediate tables are written below ``folder``, a fresh folder
    that all executors share.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    ranked = None
    for number, block in enumerate(_query_blocks(items.select("item_id", "text"), query_terms)):
        names = sorted({term for _, own in block for term in own})
        vocabulary = {term: i for i, term in enumerate(names)}
        shared = spark.sparkContext.broadcast(vocabulary)
        vectors = materialize(texts.mapInArrow(
            _vectors(shared), "doc_id long, n long, terms array<int>, counts array<long>"), f"{folder}/vectors-{number}")
        documents_with, total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        having = np.zeros(len(names), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            having[term] = n
        weights = np.array([term_weight(documents_with, int(n)) for n in having], np.int64)
        queries = Queries([Counter({vocabulary[t]: n for t, n in own.items()}) for _, own in block], weights)
        state = spark.sparkContext.broadcast((queries, len(names), documents_with, total))
        found = vectors.where("size(terms) > 0").mapInArrow(_search(state, top), "query long, doc_id long, score long")
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)],
                                    f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        result = materialize(_ranked(found, top).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"),
                             f"{folder}/ranked-{number}")
        ranked = result if ranked is None else ranked.union(result)
    if ranked is None:
        ranked = items.join(texts, F.lit(False)).select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return ranked


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder`` that resemble each benchmark item most."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"),
                  run_folder(spark, "lexical-search"))

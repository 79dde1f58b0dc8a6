"""A learned text grade: ordinal regression on graded ratings.

Every text is the set of its words and runs of punctuation, hashed to one shared
vector of weights. A cumulative-link model puts ordered thresholds on the
weighted sum, so one set of weights serves all grades, and each text gets its
expected grade and the probability of reaching the grade asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import text_hashing as th

MAX_RATED = 20_000
MIN_TEXTS = 5  # rated texts that must share a bucket before it gets a weight
BUCKETS = 1 << 22
GRADES = ("toxic", "poor", "good")
_MARK = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))
_NOT_LETTERS = th.SPACE | _MARK


def features(block: th.Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text's words and punctuation runs, and the range of them per text."""
    letters, marks = th.words(block, between=_NOT_LETTERS), th.words(block, between=~_MARK)
    text = np.concatenate([np.repeat(np.arange(block.rows), np.diff(x.first)) for x in (letters, marks)])
    keys = np.concatenate([letters.hashes, marks.hashes]) >> np.uint64(42)
    both = np.unique(text * BUCKETS + keys.astype(np.int64))
    return (both % BUCKETS).astype(np.int32), np.searchsorted(both, np.arange(block.rows + 1) * BUCKETS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


@dataclass
class GradeModel:
    """The weighted buckets, and the thresholds between neighbouring grades."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def table(self) -> np.ndarray:
        """The weight of every bucket."""
        table = np.zeros(BUCKETS, np.float32)
        table[self.buckets] = self.weights
        return table

    def probabilities(self, table: np.ndarray, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of each grade (columns) for each text (rows)."""
        below = _sigmoid(self.thresholds - _sums(table[buckets], first)[:, None])
        return np.diff(below, prepend=0.0, append=1.0)


def fit(buckets: np.ndarray, first: np.ndarray, grades: np.ndarray, n_grades: int = len(GRADES),
        steps: int = 300, rate: float = 0.05, decay: float = 1e-3) -> GradeModel:
    """Maximum likelihood of a proportional-odds model, by Adam on the full gradient.

    The thresholds start at the observed shares and stay ordered, because each
    but the first is the one before it plus a positive gap. Buckets of fewer
    than ``MIN_TEXTS`` texts say nothing about other texts and get no weight.
    """
    common = np.flatnonzero(np.bincount(buckets, minlength=1) >= MIN_TEXTS)
    used = np.isin(buckets, common)
    first = np.concatenate([[0], np.cumsum(used)])[first]
    buckets, size = np.searchsorted(common, buckets[used]), len(common)
    n, sizes = max(1, len(grades)), np.diff(first)
    shares = np.cumsum(np.bincount(grades, minlength=n_grades) + 1.0)[:-1] / (n + n_grades)
    start = np.log(shares / (1 - shares))
    values = np.concatenate([np.zeros(size), start[:1], np.log(np.diff(start))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[size + 1:])
        edges = np.concatenate([[-40.0], values[size] + np.concatenate([[0.0], np.cumsum(gaps)]), [40.0]])
        score = _sums(values[buckets], first)
        upper, lower = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.zeros(n_grades + 1)
        np.add.at(slope, grades + 1, -upper * (1 - upper) / chance)
        np.add.at(slope, grades, lower * (1 - lower) / chance)
        inner = slope[1:-1]
        gradient = np.concatenate([
            np.bincount(buckets, np.repeat(1 - upper - lower, sizes), size) / n,
            [inner.sum() / n], np.cumsum(inner[::-1])[::-1][1:] * gaps / n])
        gradient[:size] += decay * values[:size]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    thresholds = values[size] + np.concatenate([[0.0], np.cumsum(np.exp(values[size + 1:]))])
    return GradeModel(common, values[:size].astype(np.float32), thresholds)


def graded(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from the ratings ``quality`` and ``toxic`` (0 or 1).

    Toxic texts have grade 0, others of low quality 1, good ones 2. Rows whose
    ratings leave the grade open are left out.
    """
    grade = (F.when(F.col("toxic") == 1, 0).when((F.col("toxic") == 0) & (F.col("quality") == 0), 1)
             .when((F.col("toxic") == 0) & (F.col("quality") == 1), 2))
    return labels.select(F.col("doc_id").cast("long"), grade.alias("grade")).where("doc_id is not null and grade is not null")


def train(documents: DataFrame, labels: DataFrame, max_rated: int = MAX_RATED) -> GradeModel:
    """Fit the model on at most ``max_rated`` rated documents, chosen by a hash of their ids.

    The bound keeps the fit, which runs in this process, at a fixed size; a
    linear model gains little from more rows. Without any rated document every
    text gets the same probabilities.
    """
    chosen = graded(labels).orderBy(F.xxhash64("doc_id"), "grade").limit(max_rated)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in th.blocks(batch.column("text")):
                buckets, first = features(block)
                yield pa.RecordBatch.from_arrays([
                    batch.column("grade").slice(block.first_row, block.rows),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(buckets))], ["grade", "buckets"])

    rated = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = rated.select("grade", "text").mapInArrow(collect, "grade int, buckets array<int>").toArrow()
    lists = rows.column("buckets").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return fit(lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]),
               rows.column("grade").to_numpy())


def grade_documents(documents: DataFrame, model: GradeModel, least_chance: float = 0.5) -> DataFrame:
    """Grade every row of ``documents`` (``doc_id`` long, ``text``; other columns are ignored).

    Returns ``doc_id``, ``expected_grade`` (0 toxic, 1 poor, 2 good),
    ``good_chance``, the probability of the best grade, and ``kept``, whether
    that reaches ``least_chance``. A null or empty text has no features and so
    gets the model's base rates.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            for block in th.blocks(batch.column("text")):
                chances = model.probabilities(table, *features(block))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first_row, block.rows),
                    pa.array(chances @ np.arange(chances.shape[1])), pa.array(chances[:, -1]),
                    pa.array(chances[:, -1] >= least_chance)], ["doc_id", "expected_grade", "good_chance", "kept"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, expected_grade double, good_chance double, kept boolean")


def good_documents(documents: DataFrame, model: GradeModel, least_chance: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns included, that reach ``least_chance`` of the best grade."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            for block in th.blocks(batch.column("text")):
                good = model.probabilities(table, *features(block))[:, -1] >= least_chance
                yield batch.slice(block.first_row, block.rows).filter(pa.array(good))

    return documents.mapInArrow(run, documents.schema)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The learned grade of every document in ``folder``, trained on its ``labels``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return grade_documents(documents, train(documents, spark.read.parquet(f"{folder}/labels.parquet")))

"""The language of a text, learned from documents whose language is known.

A text is the set of its character n-grams, weighted by TF-IDF: letters in
lower case, with everything between two words as one space. A sparse
multinomial logistic regression scores the languages. It is trained by
follow-the-regularised-leader, whose elastic-net penalty leaves the weights of
uninformative n-grams at zero, and a temperature fitted on examples that it has
not seen turns its scores into probabilities.

How many documents have an n-gram is counted over all training documents. The
weights come from a sample of bounded size, spread evenly over the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm import text_hashing as th

LONGEST = 3  # characters of an n-gram
FEATURES = 1 << 16
MAX_EXAMPLES = 4_000  # texts that the weights are fitted on
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.5
UNKNOWN = "und"
_PART = 1 << 20
_FACTORS = [int(x) | 1 for x in th.seeds(LONGEST, 13) & np.uint64(0xFFFFFFFF)]


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each hashed n-gram occurs in the whole text, or None if it has no letter."""
    total, before = np.zeros(FEATURES, np.int64), np.zeros(LONGEST - 1, np.uint32)
    for start in range(0, len(text), _PART):
        codes = np.frombuffer(text[start:start + _PART].lower().encode("utf-32-le"), np.uint32)
        codes = np.where(_letters()[codes], codes, 0)
        codes = codes[(codes > 0) | (np.append(before[-1], codes[:-1]) > 0)]  # one space between words
        if not len(codes):
            continue
        codes = np.concatenate([before, codes])
        before = codes[len(codes) - LONGEST + 1:]
        hashed, grams = np.zeros(len(codes) - LONGEST + 1, np.uint32), []
        for n, factor in enumerate(_FACTORS):
            hashed = (hashed ^ codes[LONGEST - 1 - n:len(codes) - n]) * np.uint32(factor)
            hashed ^= hashed >> np.uint32(15)
            grams.append(hashed % np.uint32(FEATURES))
        total += np.bincount(np.concatenate(grams), minlength=FEATURES)
    return total if total.any() else None


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """Per text the n-grams it has and their counts; None without a letter."""
    for text in column:
        counts = ngram_counts(text.as_py() or "")
        yield None if counts is None else ((at := np.flatnonzero(counts)), counts[at])


def _having(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each n-gram occurs; the feature -1 counts the texts."""
    total, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for found in _features(batch.column("text")):
            if found:
                total[found[0]] += 1
                texts += 1
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], texts))], ["feature", "n"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(lang, at.astype(np.uint16).tobytes(), np.minimum(n, 65535).astype(np.uint16).tobytes())
                for lang, (at, n) in ((a.as_py(), b) for a, b in zip(batch.column("lang"), _features(batch.column("text"))) if b)]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
            (pa.string(), pa.binary(), pa.binary()))], ["lang", "at", "n"])


def weighted(at: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF values of a text's n-grams, scaled to length one."""
    values = (1 + np.log(counts)) * rarity[at]
    return values / max(np.linalg.norm(values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = EPOCHS) -> np.ndarray:
    """Weights per n-gram and class, by follow-the-regularised-leader with an elastic-net penalty."""
    pull, seen = np.zeros((2, FEATURES, classes))

    def weights(at):
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(seen[at])) / RATE + L2)

    for _ in range(epochs):
        for (at, values), label in zip(examples, labels):
            now = weights(at)
            error = _softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            pull[at] += slope - (np.sqrt(seen[at] + slope**2) - np.sqrt(seen[at])) / RATE * now
            seen[at] += slope**2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """What to divide scores by so that their probabilities fit the labels best."""
    steps = np.geomspace(0.02, 10, 200)
    loss = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


@dataclass
class Model:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, at: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        chances = _softmax(weighted(at, counts, self.rarity) @ self.weights[at] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def train(documents: DataFrame, max_examples: int = MAX_EXAMPLES) -> Model:
    """Learn the languages in the column ``lang`` from the column ``text``.

    Rows without a language or without a letter are passed over; without any
    other row the model knows no language. N-gram statistics come from all
    rows, the weights from about ``max_examples`` of them, which a hash of the
    text chooses in equal numbers per language (all rows of a rare one).
    Repeated rows each count in the statistics. The driver holds the examples
    and the weights.
    """
    known = documents.where("lang is not null").select("text", "lang")
    per_language = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(per_language)
    having = known.select("text").mapInArrow(_having, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    at, n = having["feature"].to_numpy(), having["n"].to_numpy()
    counts, texts = np.zeros(FEATURES), int(n[at < 0].sum())
    counts[at[at >= 0]] = n[at >= 0]
    rarity = (np.log((1 + texts) / (1 + counts)) + 1).astype(np.float32)
    if not texts:
        return Model([], rarity, np.zeros((FEATURES, 0), np.float32), 1.0)
    share = F.element_at(F.create_map(*[F.lit(x) for k, v in per_language.items()
                                        for x in (k, min(1.0, max_examples / len(languages) / v))]), F.col("lang"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53))
    chosen = known.where(draw < share).mapInArrow(_examples, "lang string, at binary, n binary").toArrow().to_pylist()
    chosen.sort(key=lambda r: hash_order(r["at"] + r["n"]))
    examples = [(at := np.frombuffer(r["at"], np.uint16), weighted(at, np.frombuffer(r["n"], np.uint16), rarity)) for r in chosen]
    labels = np.array([languages.index(r["lang"]) for r in chosen], np.int64)
    apart = len(examples) // 5  # examples that only the temperature is fitted on
    weights = fit(examples[apart:], labels[apart:], len(languages))
    scores = np.array([values @ weights[at] for at, values in examples[:apart]]).reshape(apart, -1)
    return Model(languages, rarity, weights.astype(np.float32), fit_temperature(scores, labels[:apart]) if apart else 1.0)


def hash_order(data: bytes) -> int:
    """A fixed order of examples that does not follow their languages."""
    return int(th.span_hashes(np.frombuffer(data, np.uint8), np.array([0]), np.array([len(data)]), False)[0])


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred``, its most probable language, and ``score``, the probability.

    Only the column ``text`` is looked at. A text that is null or has no letter
    gets ``und`` and 0, as every text does if the model knows no language.
    Columns named ``lang_pred`` or ``score`` are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [(UNKNOWN, 0.0) if f is None or not model.languages else model.predict(*f)
                     for f in _features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = documents.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return documents.select(*kept).mapInArrow(predict, schema)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, a fourth of all, by the checksum of its key as text."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document in ``folder``, learned from those that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = train(documents.where("not held_out"))
    return identify(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")

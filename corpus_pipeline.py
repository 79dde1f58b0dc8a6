"""From raw documents to token sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the table for the next
one, which ``run`` writes to shared storage in between. All stages but the last
keep the columns of ``docs``. Rows without a ``doc_id`` pass every stage that
compares documents, since there is nothing to name them by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, near_duplicates, pieces, quality_classifier, repeated_passages
from ledgerlens.session import materialize, run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    found = near_duplicates.near_duplicates(docs, run_folder(spark, "near-duplicates"))
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already out of the texts."""
    found = repeated_passages.repeated_passages(docs, run_folder(spark, "repeated-passages"))
    return repeated_passages.without_passages(docs, found)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    found = decontamination.leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``restored`` says that decoding gives each back."""
    return pieces.encode(docs, pieces.load_vocabulary(pieces.default_model()))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs

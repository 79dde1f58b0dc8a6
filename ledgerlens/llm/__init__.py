"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operator with a general interface (DataFrames in and
out) and, where it makes sense, a job ``(spark, folder) -> DataFrame`` that
applies it to the corpus tables in ``folder``.
"""

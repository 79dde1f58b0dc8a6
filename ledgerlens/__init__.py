"""ledgerlens: screening bank transactions at scale on Apache Spark.

The package lands JSON topic messages as Parquet tables, joins transactions to
their accounts and customers, recomputes running balances, and flags suspicious
transactions with explainable rules. Every operator is a DataFrame-to-DataFrame
transformation built from native Spark expressions, so Catalyst can prune,
push down and pipeline the whole job.

Layout:

* ``schemas``     declared schemas of every table the jobs exchange
* ``session``     session defaults and the shared work folder
* ``sources``     landed tables, topic envelopes, CSV export and import
* ``functions``   column-level helpers (timestamps, money, JSON, hashing)
* ``operators``   table-level operators (joins, balances, rules, quantiles, ...)
* ``streaming``   Structured Streaming ingest and screening
* ``plans``       complete jobs over a folder of landed tables

``python -m ledgerlens JOB FOLDER OUTPUT`` runs any job from the command line.
"""

__version__ = "0.1.0"

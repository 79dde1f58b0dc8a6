"""Session defaults and the shared work folder.

Jobs that must materialise an intermediate table (the wide table, CSV exports,
streaming sinks and checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so the files
survive the loss of any one of them. Each run takes a fresh sub-folder, so a
job never touches files it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# and shuffle partition counts from runtime sizes and splits skewed join
# partitions; the session clock is UTC so wall-clock timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}


def scale_conf(input_bytes: float, partition_bytes: float = 512 * 2**20,
               cores: int | None = None) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of landed data.

    The first shuffle of each job is cut into partitions of about
    ``partition_bytes`` (at least two per core when ``cores`` is given), and
    adaptive execution coalesces them once it has measured the real sizes.
    Scans split files into pieces of twice that size.
    """
    partitions = max(200, int(input_bytes // partition_bytes) + 1)
    if cores:
        partitions = max(partitions, 2 * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(partition_bytes)),
        "spark.sql.files.maxPartitionBytes": str(int(2 * partition_bytes)),
    }


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none, since a machine-local folder would not
    be visible to the executors of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster (for example an object-store or HDFS path)")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run's intermediate output."""
    return f"{checkpoint_root(spark)}/ledgerlens/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Used where a job reads the same intermediate several times: later passes
    scan only the columns they need, and the lineage is cut so a lost
    executor does not force the joins to be recomputed. ``path`` must not
    exist yet (jobs pass a folder inside a fresh run folder).
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor and a restarted driver can reach
it), in a sub-folder per job and per input data set, so two data sets never
share stored state. The folder is read from the session; nothing here picks
a machine-local place.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session, else
    the checkpoint folder set on the SparkContext."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no shared folder for stored tables: set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return root.rstrip("/")


def job_path(spark: SparkSession, data_dir: str, job: str, *parts: str) -> str:
    """``<work root>/paddock/<job>/<tag of data_dir>/<parts...>``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([work_root(spark), "paddock", job, tag, *parts])


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by the folder they go to before a partitioned write.

    The ``rebalance`` hint lets adaptive execution split a large folder's
    rows over several tasks and pack small folders into one, so every task
    writes files of a sensible size: a year of a huge table is not left to
    one task, and a small table does not become one file per task per year.
    """
    return df.hint("rebalance", *partition_by)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what a previous run left there, so a
    rerun after a stop never appends a second copy."""
    if partition_by:
        rebalanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        rebalanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )

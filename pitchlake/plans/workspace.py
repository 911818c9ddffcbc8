"""Folders for intermediate and result tables on shared storage.

Jobs that write (result tables, table versions, stream checkpoints) place
their folders under the session's checkpoint directory, which a cluster sets
to storage every executor can reach. The library never picks a machine-local
folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; an error when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to shared storage"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root, named after ``label``."""
    return f"{shared_root(spark)}/pitchlake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and return it read back.

    Use it where one intermediate result feeds several branches of a plan:
    each branch then reads the table (with column pruning) instead of
    recomputing its inputs, and the lineage ends at the table, so a lost
    executor does not send the job back to the raw feed.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

"""Cutting lineage: intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The SparkContext picks the setting up at start; if it only appears in the session
    configuration it is applied here.  Without it, reliable checkpoints are impossible and
    the caller is told so instead of silently using a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    Used where a result feeds several branches whose answers must agree (for example
    positions taken after a sampled range partitioning), and to survive executor loss
    without recomputing a long lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` there as Parquet and return a DataFrame that reads it.

    For tables that grow with the data: they take a fraction of a checkpoint's space, and later
    steps read only the columns that they use.  A lost executor costs no more than a new read.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

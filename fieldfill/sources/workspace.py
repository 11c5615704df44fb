"""Where jobs keep intermediate and output tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Nothing is written to a machine-local temporary
folder, so materialized tables survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from the running context or ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and continue from the written table.

    Cuts the lineage, so later stages never recompute it; a lost executor
    costs only a re-read; and the files give the optimizer their true size.
    One write job, unlike an eager checkpoint, which computes its input twice.
    """
    spark = df.sparkSession
    path = output_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables, unique to this run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/fieldfill/{name}-{uuid.uuid4().hex[:12]}"

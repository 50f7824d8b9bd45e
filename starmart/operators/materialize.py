"""Storing intermediate results that are read more than once."""

from __future__ import annotations

import gc
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints that the session names. A local session
    without one gets a fresh temporary folder; a cluster must name one."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="starmart-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later reads. The rows are written to the
    shared checkpoint folder, so a lost executor does not force a recompute."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nothing refers to any
    more. It does so when the driver collects garbage, which on a large heap
    may come long after the executors' disks have filled up. Call this between
    steps that each shuffle much."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()

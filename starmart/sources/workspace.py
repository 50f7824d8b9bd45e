"""Where jobs that produce files write when the caller gives no location:
beside the checkpoints, in the folder that ``checkpoint_dir`` finds."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from starmart.operators.materialize import checkpoint_dir


def output_root(spark: SparkSession) -> str:
    return checkpoint_dir(spark).rstrip("/") + "/starmart"


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"

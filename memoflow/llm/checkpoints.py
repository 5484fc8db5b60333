"""Cut the lineage of intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, named by ``spark.checkpoint.dir``.

    Only a session without one, such as a local test, gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="memoflow-checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Write rows to the checkpoint folder and go on from there."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()

"""Intermediate results, kept in the folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cdcmart.sinks.folder import Folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage that survives executor loss.

    `spark.checkpoint.dir` may be unset only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cdcmart-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once, write them to a new scratch directory and read them back.

    This truncates the lineage, survives executor loss, and gives readers column pruning and size statistics.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Context manager version of `materialize` that deletes the scratch directory on exit."""
    scratch_dir = Folder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, purpose)
    )
    materialized_df = _write_and_read_back(rows, scratch_dir.path)
    try:
        yield materialized_df
    finally:
        scratch_dir.file_system.delete(scratch_dir.at(), True)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

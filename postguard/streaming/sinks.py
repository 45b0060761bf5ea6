"""Idempotent micro-batch sinks.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
batch with the same batch id. Writing each batch to its own ``batch_id=<n>``
folder and replacing that folder on replay makes the output exactly-once.
Readers then see every batch once and merge keyed results as they read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def batch_folder(root: str, batch_id: int) -> str:
    """The folder owned by micro-batch ``batch_id`` under ``root``."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def batch_log_writer(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (transformed) batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(batch_folder(root, batch_id))

    return write


def read_batch_log(spark: SparkSession, root: str) -> DataFrame:
    """All batches written by :func:`batch_log_writer`, with their ``batch_id``."""
    return spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*")


def write_batches(updates: DataFrame, root: str) -> None:
    """Add the batches in ``updates``, told apart by ``batch_id``, to the log at ``root``.

    Batches that are there already are replaced; all others stay untouched.
    """
    (updates.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(root))

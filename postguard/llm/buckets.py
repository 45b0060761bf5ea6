"""Compare the rows of each bucket in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a bucket that meet in one comparison come from two blocks of about this size.
BLOCK_ROWS = 1024


def compare_in_buckets(
    rows: DataFrame, compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch | None], schema: str,
    block_rows: int = BLOCK_ROWS, details: DataFrame | None = None,
) -> DataFrame:
    """Run ``compare`` on all rows that share a ``bucket``, block by block.

    ``rows`` has a long ``bucket``, a long ``id`` and what ``compare`` needs. A bucket
    with more than ``block_rows`` rows is cut into blocks by id; every pair of blocks
    meets in a group of its own, so a hot bucket spreads over many tasks and no task
    holds more than two blocks. ``compare`` gets the group's rows and a matrix that
    says which of them are to be compared here: each pair is, in exactly one group.
    Wide columns belong in ``details``, by ``id``; they join once buckets of one row are gone.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("bucket_rows")).where("bucket_rows > 1")
    blocks = F.ceil(F.col("bucket_rows") / block_rows).cast("int")
    placed = (
        rows.join(sizes, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("bucket_rows", "other")
    )
    if details is not None:
        placed = placed.join(details, "id")
    keys = ["bucket", "low", "high"]
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_groups(compare), schema)


def _groups(compare: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([np.asarray(batch[k]).astype(np.int64) for k in ("bucket", "low", "high")])
            starts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            if rest and _key(rest[0]) != tuple(keys[:, 0].tolist()):
                yield from one(rest)
                rest = []
            cuts = [0, *starts.tolist(), batch.num_rows]
            for a, b in zip(cuts[:-2], cuts[1:-1], strict=True):
                yield from one([*rest, batch.slice(a, b - a)])
                rest = []
            rest.append(batch.slice(cuts[-2]))
        if rest:
            yield from one(rest)

    def one(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        if group.num_rows < 2:
            return
        block = np.asarray(group["block"])
        apart = block[:, None] != block[None, :] if group["low"][0] != group["high"][0] else ~np.eye(len(block), dtype=bool)
        if (out := compare(group, apart)) is not None:
            yield out

    return run


def _key(batch: pa.RecordBatch) -> tuple[int, ...]:
    return tuple(batch[k][0].as_py() for k in ("bucket", "low", "high"))


def spanning_roots(near: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, one member of its own component for each row."""
    root = np.full(len(near), -1)
    for i in range(len(near)):
        if root[i] < 0:
            root[i] = i
            front = near[i] & (root < 0)
            while front.any():
                root[front] = i
                front = near[front].any(axis=0) & (root < 0)
    return root

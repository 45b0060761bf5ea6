"""Train / hold-out splits of the training rows.

The hash split decides each row from its own key only, so it is the same on
any cluster layout, after any executor loss and on every rerun. The seeded
random split is the classic ``randomSplit`` draw, repeatable only for the same
input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 12345
HOLDOUT_BUCKET = 9
NUM_BUCKETS = 10
NUM_FOLDS = 3


def hash_bucket(key: Column | str, seed: int = SPLIT_SEED, buckets: int = NUM_BUCKETS) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer, modulo ``buckets``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def hash_holdout_split(
    rows: DataFrame, key: str = "line_id", seed: int = SPLIT_SEED,
    holdout_bucket: int = HOLDOUT_BUCKET, folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add ``bucket``, ``part`` ('train' or 'test') and ``fold`` (NULL for test rows)."""
    bucket = hash_bucket(key, seed)
    return (
        rows.withColumn("bucket", bucket)
        .withColumn("part", F.when(F.col("bucket") == holdout_bucket, "test").otherwise("train"))
        .withColumn(
            "fold",
            F.when(F.col("part") == "train", (F.col("bucket") % folds).cast("int")),
        )
    )


def random_holdout_split(
    rows: DataFrame, weights: Sequence[float] = (0.9, 0.1), seed: int = SPLIT_SEED,
    names: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """Add ``part`` from one seeded uniform draw per row, in a single pass.

    The draw depends on the seed and the row's position in its partition, like
    ``randomSplit``, so the same seed and layout give the same parts.
    """
    total = float(sum(weights))
    draw = F.col("__draw")
    part = None
    bound = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        bound += w / total
        cond = draw < F.lit(bound)
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    part = F.lit(names[-1]) if part is None else part.otherwise(F.lit(names[-1]))
    return rows.withColumn("__draw", F.rand(seed)).withColumn("part", part).drop("__draw")

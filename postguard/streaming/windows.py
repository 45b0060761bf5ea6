"""Windowed views of the post feed by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = "60 seconds"


def tag_arrival_windows(posts: DataFrame, ts: str = "arrived_at", length: str = WINDOW) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts``.

    Windows are aligned to the epoch. Tagging keeps no state and drops no row,
    however late.
    """
    w = F.window(ts, length)
    return posts.select("*", w.start.alias("window_start"), w.end.alias("window_end"))


def window_counts(flagged: DataFrame) -> DataFrame:
    """Delivered, scorable and flagged rows per arrival window, for one batch or table.

    Counts add up across batches, so per-batch results can be summed.
    """
    return flagged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("scorable"), 1)).alias("scorable"),
        F.count(F.when(F.col("flagged"), 1)).alias("flagged"),
    )

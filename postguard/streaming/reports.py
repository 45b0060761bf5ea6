"""Feed reports kept up to date by a stream.

Each micro-batch is reduced to small partial results (per window, per account
and post, per post and hashtag) and written idempotently to a batch log; the
report is the merge of the log. Partial results combine by sum, minimum or
maximum, so the report does not depend on how the feed was cut into batches,
and the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postguard.operators import posts as po
from postguard.streaming.runner import run_batches
from postguard.streaming.sinks import batch_log_writer, read_batch_log
from postguard.streaming.windows import tag_arrival_windows, window_counts


def run_to_log(
    stream: DataFrame, transform, log_root: str, checkpoint: str,
    num_batches: int | None = None, trigger: dict | None = None,
) -> int:
    """Run ``stream``, writing ``transform(batch)`` of every batch to the log at ``log_root``."""
    return run_batches(stream, batch_log_writer(log_root, transform), checkpoint, num_batches, trigger)


def window_count_parts(flag: Column):
    """Per-batch partial counts of delivered, scorable and flagged rows per arrival window."""
    return lambda batch: window_counts(tag_arrival_windows(po.with_flag(batch, flag)))


def merged_window_counts(spark: SparkSession, log_root: str) -> DataFrame:
    """Window counts over the whole stream so far."""
    return read_batch_log(spark, log_root).groupBy("window_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "scorable", "flagged")]
    )


def user_post_parts(flag: Column):
    """Per-batch (account, post) pairs with whether the post was scorable and flagged."""
    def parts(batch: DataFrame) -> DataFrame:
        return po.with_flag(batch, flag).groupBy("user_id", "post_id").agg(
            F.max("scorable").alias("scorable"), F.max("flagged").alias("flagged")
        )
    return parts


def merged_user_counts(spark: SparkSession, log_root: str) -> DataFrame:
    """Distinct, scorable and flagged posts per account over the whole stream so far."""
    return po.flagged_posts_by_user(read_batch_log(spark, log_root))


def hashtag_parts(flag: Column):
    """Per-batch posts with their hashtags and whether they were flagged."""
    def parts(batch: DataFrame) -> DataFrame:
        return po.with_flag(batch, flag).groupBy("post_id").agg(
            F.max("flagged").alias("flagged"),
            F.array_distinct(F.flatten(F.collect_set("hashtags"))).alias("hashtags"),
        )
    return parts


def merged_hashtag_counts(spark: SparkSession, log_root: str) -> DataFrame:
    """Distinct and flagged posts per hashtag over the whole stream so far."""
    return po.hashtag_flag_rates(read_batch_log(spark, log_root))


def merged_first_deliveries(spark: SparkSession, log_root: str) -> DataFrame:
    """Every post's first delivery so far, from a log of each batch's first deliveries.

    A redelivery may come at any later time; the earliest arrival wins on reading.
    """
    return po.first_deliveries(read_batch_log(spark, log_root))


def hashtag_pane_parts(flag: Column, slide: int = 300):
    """Per-batch posts of each hashtag in each pane of ``slide`` seconds of arrival time, and whether they were flagged."""
    def parts(batch: DataFrame) -> DataFrame:
        pane = F.floor(F.unix_seconds("arrived_at") / slide).alias("pane")
        tagged = po.with_flag(batch, flag).select(pane, "post_id", "flagged", F.explode("hashtags").alias("hashtag"))
        return tagged.where("hashtag is not null").groupBy("pane", "hashtag", "post_id").agg(F.max("flagged").alias("flagged"))
    return parts


def trending_hashtags(panes: DataFrame, length: int = 3600, slide: int = 300, k: int = 10) -> DataFrame:
    """The ``k`` hashtags with the most flagged posts in each sliding window, from a log of panes.

    Windows start at every multiple of ``slide`` seconds and last ``length`` seconds, a multiple of it. A post counts
    once in each window. Returns ``window_start``, ``rank``, ``hashtag``, ``posts`` and ``flagged``.

    A post isn't copied into all the windows it is in. It adds one where the first of them starts and takes
    it away after the last one, and running totals give the counts. So work doesn't grow with the overlap.
    """
    if length % slide:
        raise ValueError("length must be a multiple of slide")
    span = length // slide
    merged = panes.groupBy("pane", "hashtag", "post_id").agg(F.max("flagged").alias("flagged"))
    before = Window.partitionBy("hashtag", "post_id").orderBy("pane").rowsBetween(Window.unboundedPreceding, -1)

    def change(pane: Column, last: Column) -> Column:
        """The first window that this pane adds the post to, and the one after its last."""
        return F.array(F.greatest(pane - span + 1, last + 1), pane + 1)

    seen = merged.select(
        "hashtag", change(F.col("pane"), F.max("pane").over(before)).alias("posts"),
        F.when(F.col("flagged"), change(F.col("pane"), F.max(F.when(F.col("flagged"), F.col("pane"))).over(before))).alias("flagged"))
    steps = F.array(*[
        F.struct(F.col(c)[i].alias("window"), *[F.lit(sign if c == name else 0).alias(name) for name in ("posts", "flagged")])
        for c in ("posts", "flagged") for i, sign in enumerate((1, -1))])
    changes = seen.select("hashtag", F.explode(steps).alias("s")).select("hashtag", "s.*").where("window is not null")
    changes = changes.groupBy("hashtag", "window").agg(F.sum("posts").alias("posts"), F.sum("flagged").alias("flagged"))
    # One row for each hashtag and window at which a count changes: these groups grow with time, not with posts.
    ordered = Window.partitionBy("hashtag").orderBy("window")
    totals = changes.select(
        "hashtag", "window", F.lead("window").over(ordered).alias("next"), F.sum("posts").over(ordered).alias("posts"),
        F.sum("flagged").over(ordered).alias("flagged")).where("flagged > 0")
    counts = totals.select(F.explode(F.sequence("window", F.col("next") - 1)).alias("window"), "hashtag", "posts", "flagged")
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("flagged"), "hashtag"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.timestamp_seconds(F.col("window") * slide).alias("window_start"), "rank", "hashtag", "posts", "flagged")


def written_minute_parts(batch: DataFrame) -> DataFrame:
    """Per-batch posts for each minute of arrival and minute of writing, and the latest time of writing."""
    minute = lambda ts: F.floor(F.unix_seconds(ts) / 60)
    return batch.groupBy(minute("arrived_at").alias("arrived"), minute("created_at").alias("written")).agg(
        F.count("*").alias("posts"), F.max("created_at").alias("latest"))


def written_minute_counts(parts: DataFrame, lateness: int = 600) -> DataFrame:
    """Posts for each closed minute of writing time, from a log of :func:`written_minute_parts`.

    A minute closes once a post written ``lateness`` seconds after its end has arrived. What arrives for it in a later
    minute is too late and never counted, so the count of a closed minute stays as it is, and so does not depend on how the feed was
    cut. Minutes that are still open are left out. Returns ``window_start`` and ``posts``.
    """
    end = (F.col("written") + 1) * 60
    limit = lambda latest: F.unix_micros(latest) / 1e6 - lateness
    arrivals = parts.groupBy("arrived").agg(F.max("latest").alias("latest"))
    # One row for each minute of the feed.
    earlier = Window.orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
    known = arrivals.select(
        "arrived", F.max("latest").over(earlier).alias("before"), F.max("latest").over(Window.partitionBy()).alias("newest"))
    in_time = F.col("before").isNull() | (end > limit(F.col("before")))
    counted = parts.join(known, "arrived").where(in_time).groupBy("written").agg(
        F.sum("posts").alias("posts"), F.max("newest").alias("newest"))
    return counted.where(end <= limit(F.col("newest"))).select(
        F.timestamp_seconds(F.col("written") * 60).alias("window_start"), "posts")

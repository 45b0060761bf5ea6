"""How far posts spread through chains of retweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postguard.session import work_dir


def flagged_post_spread(flagged: DataFrame) -> DataFrame:
    """For each flagged post that was retweeted, the posts that pass it on, directly or through others.

    ``flagged`` is the feed with a ``flagged`` column. Deliveries of a post count as one: flagged if any is, with the
    account and source of the earliest. Returns ``post_id``, ``direct``, ``reached``, ``accounts`` (distinct senders) and
    ``depth`` (most steps needed to reach a post).

    Each round doubles the length of the chains that are known, so a chain of a million retweets takes 20 rounds. Only
    flagged posts are kept as sources. Retweets in a circle count once each. There, chains never end; the rounds do once
    no more posts are left to follow than the chains are long, as a longer one would repeat a post.
    """
    spark, folder = flagged.sparkSession, work_dir(flagged.sparkSession, "spread")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    posts = flagged.groupBy("post_id").agg(
        F.max("flagged").alias("flagged"), F.min(F.struct("arrived_at", "user_id", "retweet_of")).alias("first"))
    posts = stored(posts.select("post_id", "flagged", "first.user_id", "first.retweet_of"), "posts")
    sources = posts.where("flagged").select(F.col("post_id").alias("source"))
    # `ahead`: the post that is `length` steps up the chain. `reach`: flagged posts at most that far up.
    ahead = posts.where("retweet_of is not null").select("post_id", "user_id", F.col("retweet_of").alias("up"))
    reach = stored(ahead.join(sources, F.col("up") == F.col("source")).select("post_id", "user_id", "source", F.lit(1).alias("steps")), "reach-1")
    length, left = 1, ahead.count()
    while left:
        above = reach.select(F.col("post_id").alias("up"), "source", (F.col("steps") + length).alias("steps"))
        further = ahead.join(above, "up").select("post_id", "user_id", "source", "steps")
        reach = stored(reach.union(further).groupBy("post_id", "user_id", "source").agg(F.min("steps").alias("steps")), f"reach-{2 * length}")
        if left <= length:
            break
        nexts = ahead.select(F.col("post_id").alias("up"), F.col("up").alias("next"))
        ahead = stored(ahead.join(nexts, "up").select("post_id", "user_id", F.col("next").alias("up")), f"ahead-{2 * length}")
        length, left = 2 * length, ahead.count()
    return reach.where("post_id <> source").groupBy(F.col("source").alias("post_id")).agg(
        F.count_if(F.col("steps") == 1).alias("direct"), F.count("*").alias("reached"),
        F.countDistinct("user_id").alias("accounts"), F.max("steps").alias("depth"))

"""Operators over raw posts: which get a verdict, how they are cleaned, and feed reports.

Everything here is a column expression or a keyed aggregate, and the same code
serves batch tables and streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postguard.functions import text as tx


def scorable_posts(posts: DataFrame) -> DataFrame:
    """Posts whose text is non-empty and wholly ASCII: the ones that get a verdict."""
    return posts.filter(tx.is_scorable("text"))


def skip_reason(text: Column | str = "text") -> Column:
    """'no_text' for NULL or empty text, 'non_ascii' for other unscorable text, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return (
        F.when(t.isNull() | (F.length(t) == 0), F.lit("no_text"))
        .when(~tx.is_scorable(t), F.lit("non_ascii"))
    )


def skipped_posts(posts: DataFrame) -> DataFrame:
    """Posts the scoring job gives no verdict, with the reason."""
    return (
        posts.select("post_id", "arrived_at", "lang", skip_reason("text").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def scoring_rows(
    posts: DataFrame,
    text_col: str = "text",
    drop_last: bool = True,
    keep: Sequence[str] = ("post_id", "arrived_at"),
    prefixes: Sequence[str] = tx.NOISE_PREFIXES,
) -> DataFrame:
    """Scorable posts with ``original`` text, cleaned ``clean`` text and label -1.0.

    ``keep`` names the columns passed through (ids, timestamps). ``drop_last``
    cuts the last token as the scoring job does; turn it off for unlabelled text.
    """
    text = F.col(text_col)
    return posts.filter(tx.is_scorable(text)).select(
        *keep,
        text.alias("original"),
        tx.clean_post(text, drop_last, prefixes).alias("clean"),
        F.lit(-1.0).alias("label"),
    )


def late_arrivals(posts: DataFrame, max_lag_seconds: float = 300.0) -> DataFrame:
    """Deliveries that arrived more than ``max_lag_seconds`` after the post was written."""
    lag = (F.unix_micros("arrived_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return (
        posts.select("post_id", "created_at", "arrived_at", lag.alias("lag_seconds"))
        .filter(F.col("lag_seconds") > F.lit(float(max_lag_seconds)))
    )


def first_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post id: the delivery with the earliest ``arrived_at``.

    Rows sharing a post id and arrival time are copies, so the minimum of a
    struct led by ``arrived_at`` picks a well-defined row. The aggregate is
    partial per task, so redeliveries collapse before the shuffle.
    """
    first = F.min(F.struct("arrived_at", "created_at", "user_id", "text")).alias("first")
    return posts.groupBy("post_id").agg(first).select(
        "post_id", "first.created_at", "first.arrived_at", "first.user_id", "first.text"
    )


def with_flag(posts: DataFrame, flag: Column, drop_last: bool = True) -> DataFrame:
    """Add ``scorable`` and ``flagged`` (false for unscorable posts) for feed reports.

    ``flag`` is evaluated on the cleaned text in column ``clean``.
    """
    scorable = tx.is_scorable("text")
    return (
        posts.withColumn("scorable", scorable)
        .withColumn("clean", F.when(scorable, tx.clean_post("text", drop_last)))
        .withColumn("flagged", scorable & F.coalesce(flag, F.lit(False)))
    )


def verdicts_by_language(flagged: DataFrame) -> DataFrame:
    """Per declared language (NULL its own group): delivered, scorable and flagged rows."""
    return flagged.groupBy("lang").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("scorable"), 1)).alias("scorable"),
        F.count(F.when(F.col("flagged"), 1)).alias("flagged"),
    )


def flagged_posts_by_user(flagged: DataFrame) -> DataFrame:
    """Per account: distinct posts, distinct scorable posts and distinct flagged posts.

    Redeliveries collapse first, in a partial aggregate keyed by post id, so a
    busy account's rows are combined on every task before the final count.
    """
    per_post = flagged.groupBy("user_id", "post_id").agg(
        F.max(F.col("scorable").cast("int")).alias("s"),
        F.max(F.col("flagged").cast("int")).alias("f"),
    )
    return per_post.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("s").cast("bigint").alias("scorable"),
        F.sum("f").cast("bigint").alias("flagged"),
    )


def hashtag_flag_rates(flagged: DataFrame) -> DataFrame:
    """Per hashtag as stored: distinct posts carrying it and how many of them are flagged."""
    per_post = flagged.groupBy("post_id").agg(
        F.max(F.col("flagged").cast("int")).alias("f"),
        F.array_distinct(F.flatten(F.collect_set("hashtags"))).alias("tags"),
    )
    return (
        per_post.select("post_id", "f", F.explode("tags").alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("f").cast("bigint").alias("flagged"))
    )


def retweet_verdict_agreement(flagged: DataFrame) -> DataFrame:
    """Pairs of (retweet flag, original flag) over retweets whose original is known.

    A post's flag comes from any scorable delivery; posts with no scorable
    delivery have no flag and take no part.
    """
    per_post = (
        flagged.filter(F.col("scorable"))
        .groupBy("post_id")
        .agg(F.max(F.col("flagged").cast("int")).alias("f"), F.max("retweet_of").alias("retweet_of"))
    )
    # Counted before the join, so a post with very many retweets is a row or two there.
    retweets = per_post.filter(F.col("retweet_of").isNotNull()).groupBy(
        F.col("retweet_of").alias("orig_id"), F.col("f").alias("rf")
    ).agg(F.count(F.lit(1)).alias("n"))
    originals = per_post.select(F.col("post_id").alias("orig_id"), F.col("f").alias("of"))
    return (
        retweets.join(originals, "orig_id")
        .groupBy(F.col("rf").cast("boolean").alias("retweet_flagged"),
                 F.col("of").cast("boolean").alias("original_flagged"))
        .agg(F.sum("n").alias("pairs"))
    )


def targeted_accounts(flagged: DataFrame) -> DataFrame:
    """Accounts that flagged posts mention: posts about them, flagged ones, and how many senders.

    Only scorable posts count. Distinct values are counted per account and value first,
    so an account that very many posts mention is spread over tasks.
    """
    hit = F.col("flagged")
    mentions = flagged.filter("scorable").select(
        F.explode(tx.mentioned_accounts("text")).alias("account"), "post_id", "user_id", "flagged"
    )
    return mentions.groupBy("account").agg(
        F.countDistinct("post_id").alias("posts"),
        F.countDistinct(F.when(hit, F.col("post_id"))).alias("flagged"),
        F.countDistinct(F.when(hit, F.col("user_id"))).alias("senders"),
    ).filter(F.col("flagged") > 0)

"""Apply a fitted text model to tables of posts or training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postguard.functions import text as tx
from postguard.operators import posts as po


def probability_of_positive(col: str = "probability"):
    """The model's probability of class 1.0, taken from its probability vector."""
    return vector_to_array(col).getItem(1)


def predict(model: PipelineModel, rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``probability`` of class 1.0 and the hard ``prediction`` (probability > 0.5).

    The model reads column ``text``; ``text_col`` names the column to score,
    whose NULLs are scored as empty text.
    """
    keep = [c for c in rows.columns if c != "text"]
    prepared = rows.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    scored = model.transform(prepared)
    return scored.select(*keep, *(["text"] if text_col == "text" else []),
                         probability_of_positive().alias("probability"), "prediction")


def classify_posts(
    model: PipelineModel,
    posts: DataFrame,
    drop_last: bool = True,
    keep: Sequence[str] = ("post_id", "arrived_at"),
) -> DataFrame:
    """Verdict per scorable post: original and clean text, probability, prediction, result."""
    rows = po.scoring_rows(posts, drop_last=drop_last, keep=keep)
    scored = predict(model, rows, text_col="clean")
    return scored.select(
        *keep, "original", "clean", "probability", "prediction",
        tx.verdict("prediction").alias("result"),
    )


def clean_text_verdicts(model: PipelineModel, texts: DataFrame, text_col: str = "clean") -> DataFrame:
    """Score a table of already-cleaned texts and add ``result``."""
    scored = predict(model, texts, text_col=text_col)
    return scored.withColumn("result", tx.verdict("prediction"))


def verdict_updates(verdicts: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Fold one or more scoring batches into rows of the keyed verdict table.

    ``verdicts`` is :func:`classify_posts` output with a ``batch`` column. Each
    post keeps its delivery count per batch id, so replaying a batch adds the
    same entry again and changes nothing.
    """
    return merged_verdicts(batch_verdicts(verdicts, batch))


def batch_verdicts(verdicts: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Rows of the keyed verdict table for each batch by itself, with the ``batch`` column."""
    per_batch = verdicts.groupBy("post_id", batch).agg(
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.struct("arrived_at", "original", "probability", "result")).alias("latest"),
    )
    entry = F.struct(F.col(batch).cast("bigint").alias("batch"), "rows")
    return per_batch.withColumn("batches", F.array(entry)).drop("rows")


def merge_verdict_tables(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert verdict rows keyed by post id; a replayed batch leaves the table unchanged."""
    return merged_verdicts(current.unionByName(updates))


def merged_verdicts(rows: DataFrame) -> DataFrame:
    """One row per post from rows of any number of batches."""
    return rows.groupBy("post_id").agg(
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("arrived_at"),
        F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches"),
        F.max("latest").alias("latest"),
    )


def verdict_table_view(table: DataFrame) -> DataFrame:
    """One current row per post: arrivals, delivery count and its verdict."""
    deliveries = F.aggregate("batches", F.lit(0).cast("bigint"), lambda acc, b: acc + b["rows"])
    return table.select(
        "post_id", "first_arrived_at", "arrived_at", deliveries.alias("deliveries"),
        F.col("latest.original").alias("original"),
        F.col("latest.probability").alias("probability"),
        F.col("latest.result").alias("result"),
    )


def flag_rates_by(model: PipelineModel, posts: DataFrame, key: str, drop_last: bool = True) -> DataFrame:
    """Per value of ``key`` (NULL included): delivered rows, scored rows, flagged rows and flag rate.

    One scan and one aggregate: unscorable rows are carried through the model
    with empty text and never counted as flagged, so no join is needed and a
    NULL key stays its own group. The aggregate is partial per task, so a hot
    key is combined before the shuffle. ``flag_rate`` is NULL when no row was scored.
    """
    scorable = tx.is_scorable("text")
    rows = posts.select(
        key, scorable.alias("scorable"),
        F.when(scorable, tx.clean_post("text", drop_last)).alias("clean"),
    )
    scored = predict(model, rows, text_col="clean")
    flagged = F.col("scorable") & (F.col("prediction") == F.lit(1.0))
    counts = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("scorable"), 1)).alias("scored"),
        F.count(F.when(flagged, 1)).alias("flagged"),
    )
    rate = F.when(F.col("scored") > 0, F.col("flagged") / F.col("scored"))
    return counts.select(key, "rows", "scored", "flagged", rate.alias("flag_rate"))


def least_certain_texts(model: PipelineModel, posts: DataFrame, annotations: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` clean texts without any annotation whose probability is closest to 0.5.

    Posts with equal clean text count as one, shown by the smallest post id, and are
    scored once.
    """
    new = po.scoring_rows(posts, keep=("post_id",)).join(annotations.select("post_id"), "post_id", "left_anti")
    texts = new.groupBy("clean").agg(F.min("post_id").alias("post_id"))
    order = [F.abs(F.col("probability") - 0.5), F.col("post_id"), F.col("clean")]
    first = predict(model, texts, text_col="clean").orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))  # over k rows
    return first.select(rank.alias("rank"), "post_id", "clean", "probability")


def flag_explanations(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Each word of a flagged post and what it adds to the post's log-odds.

    The intercept and the contributions of a post add up to ln(p / (1 - p)). A word's
    weight comes from running it by itself through the model's hashing and IDF stages.
    Repeated deliveries count once; posts without words give no row.
    """
    _, _, hasher, idf, regression = model.stages[:5]
    rows = po.scoring_rows(posts).dropDuplicates(["post_id", "arrived_at"])
    flagged = model.transform(rows.withColumnRenamed("clean", "text")).filter("prediction = 1.0")
    words = flagged.select(
        "post_id", "arrived_at", probability_of_positive().alias("probability"), F.explode("filtered").alias("word")
    ).groupBy("post_id", "arrived_at", "word").agg(
        F.count(F.lit(1)).alias("count"), F.first("probability").alias("probability")
    )
    weigh = ElementwiseProduct(
        scalingVec=Vectors.dense(regression.coefficients.toArray()), inputCol=idf.getOutputCol(), outputCol="weight"
    )
    weighed = PipelineModel([hasher, idf, weigh]).transform(words.withColumn(hasher.getInputCol(), F.array("word")))
    return weighed.select(
        "post_id", "arrived_at", "word", "count",
        (F.col("count") * F.unwrap_udt("weight")["values"][0]).alias("contribution"),
        F.lit(float(regression.intercept)).alias("intercept"), "probability",
    )

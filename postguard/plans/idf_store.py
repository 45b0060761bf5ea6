"""Inverse document frequencies that grow with the corpus, without reading it again.

A store keeps, for each day, how many documents came in, and how many of them have a word in
each hash bucket. These counts add up, so the weights of any day are a sum over small
tables. A day that is added again replaces itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postguard.functions import text as tx
from postguard.operators import features as fe
from postguard.plans import text_model as tm
from postguard.streaming.sinks import read_batch_log, write_batches

#: The day of documents that were there from the start.
START = -1
#: The bucket that counts all documents of a day.
ALL = -1


class IdfStore:
    """Document counts by day under ``path``."""

    def __init__(self, spark: SparkSession, path: str, stop_words: Sequence[str], num_features: int = tm.BEST_NUM_FEATURES):
        self.spark, self.path, self.stop_words, self.num_features = spark, path, stop_words, num_features

    def start(self, rows: DataFrame) -> None:
        """Begin with a corpus: one document for each row's ``text``. No posts are known yet."""
        self._add(rows.select("text", F.lit(START).cast("long").alias("batch_id")))
        write_batches(self.spark.createDataFrame([(None, START)], "post_id long, batch_id long"), f"{self.path}/posts")

    def add_annotated(self, annotations: DataFrame) -> None:
        """Add the posts of one or more days of annotations, each on its first day and with its first text.

        Days come in order. Posts of earlier days are known by their ids; their texts aren't read again.
        """
        day = F.floor(F.unix_seconds("annotated_at") / 86400)
        first = annotations.groupBy("post_id").agg(F.min(F.struct("annotated_at", "text")).alias("first")).select("post_id", "first.*")
        first = first.select("post_id", tx.drop_noise(tx.tokens("text")).alias("text"), day.alias("batch_id"))
        known = read_batch_log(self.spark, f"{self.path}/posts").select("post_id", F.col("batch_id").alias("since"))
        new = first.join(known, "post_id", "left").where("since is null or since >= batch_id").drop("since")
        self._add(new)
        write_batches(new.select("post_id", "batch_id"), f"{self.path}/posts")

    def _add(self, documents: DataFrame) -> None:
        words = tm.filtered_words(documents, self.stop_words)
        found = fe.hashed_term_counts(words.withColumn("filtered", F.array_distinct("filtered")), "batch_id", self.num_features)
        counts = found.groupBy("batch_id", "bucket").agg(F.count("*").alias("doc_freq"))
        totals = documents.groupBy("batch_id").agg(F.count("*").alias("doc_freq")).select("batch_id", F.lit(ALL).alias("bucket"), "doc_freq")
        write_batches(counts.union(totals), f"{self.path}/counts")

    def weights(self, min_doc_freq: int = tm.MIN_DOC_FREQ) -> DataFrame:
        """The weights as of each day that added a document: ``day``, ``bucket``, ``documents``, ``doc_freq`` and ``idf``."""
        counts = read_batch_log(self.spark, f"{self.path}/counts").select(F.col("batch_id").cast("long").alias("since"), "bucket", "doc_freq")
        days = [r[0] for r in counts.where(F.col("bucket") == ALL).select("since").distinct().orderBy("since").collect() if r[0] != START]
        ordered = Window.partitionBy("bucket").orderBy("since")
        sums = counts.select("bucket", "since", F.lead("since").over(ordered).alias("until"), F.sum("doc_freq").over(ordered).alias("doc_freq"))
        # A sum holds until the day of the bucket's next change.
        holds = F.filter(F.lit(days).cast("array<bigint>"), lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
        daily = sums.select(F.explode(holds).alias("d"), "bucket", "doc_freq")
        documents = daily.where(F.col("bucket") == ALL).select("d", F.col("doc_freq").alias("documents"))
        idf = F.when(F.col("doc_freq") >= min_doc_freq, F.log((F.col("documents") + 1.0) / (F.col("doc_freq") + 1.0))).otherwise(0.0)
        return daily.where(F.col("bucket") != ALL).join(documents, "d").select(
            F.date_add(F.lit("1970-01-01").cast("date"), F.col("d").cast("int")).alias("day"), "bucket", "documents", "doc_freq", idf.alias("idf"))

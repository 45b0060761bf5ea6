"""Feature operators in long form: words, filtered words, hashed counts, IDF, TF-IDF.

The model keeps these as sparse vectors; the operators here expose the same
numbers as ``(key, bucket, value)`` rows for inspection and reports. Buckets
come from Spark ML's own HashingTF, so they always agree with the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postguard.functions.vectors import explode_sparse
from postguard.plans import text_model as tm


def word_split(rows: DataFrame, key: str = "line_id") -> DataFrame:
    """``key`` and the model's first-stage words of ``text``."""
    prepared = rows.select(key, F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return tm.word_splitter().transform(prepared).select(key, "words")


def remove_stop_words(rows: DataFrame, stop_words: Sequence[str], key: str = "line_id") -> DataFrame:
    """``key`` and the words of ``text`` without stop words (case ignored)."""
    return tm.filtered_words(rows.select(key, "text"), stop_words).select(key, "filtered")


def hashed_term_counts(
    filtered: DataFrame,
    key: str = "line_id",
    num_features: int = tm.BEST_NUM_FEATURES,
    words_col: str = "filtered",
) -> DataFrame:
    """One row per key and hash bucket its words fall in, with the word count.

    Different words in one bucket add up. Rows with no words give no output.
    """
    hasher = tm.term_hasher(num_features, input_col=words_col)
    tf = hasher.transform(filtered.select(key, words_col))
    return explode_sparse(tf, [key], "termFreq", "bucket", "count")


def idf_weights(
    counts: DataFrame, documents: int, min_doc_freq: int = tm.MIN_DOC_FREQ
) -> DataFrame:
    """Per bucket: document frequency and ``ln((m + 1) / (df + 1))``, or 0 below the minimum.

    ``counts`` is the output of :func:`hashed_term_counts`; ``documents`` is the
    number of training rows m, including rows with no words.
    """
    m = float(documents)
    doc_freq = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = F.when(
        F.col("doc_freq") >= min_doc_freq,
        F.log((F.lit(m) + 1.0) / (F.col("doc_freq") + 1.0)),
    ).otherwise(F.lit(0.0))
    return doc_freq.select("bucket", "doc_freq", idf.alias("idf"))


def tfidf_features(counts: DataFrame, weights: DataFrame, key: str = "line_id") -> DataFrame:
    """Hashed counts times the bucket's IDF; buckets never seen get weight 0.0."""
    joined = counts.join(weights.select("bucket", "idf"), "bucket", "left")
    weight = F.col("count") * F.coalesce(F.col("idf"), F.lit(0.0))
    return joined.select(key, "bucket", "count", weight.alias("weight"))


def hash_collision_report(
    filtered: DataFrame, num_features: int = tm.BEST_NUM_FEATURES, key: str = "line_id"
) -> DataFrame:
    """Buckets that two or more distinct words fall in, with the words and their rows.

    ``rows`` counts the rows containing at least one of the bucket's words.
    """
    vocabulary = filtered.select(F.explode("filtered").alias("word")).distinct()
    hashed = tm.term_hasher(num_features, input_col="one").transform(
        vocabulary.select("word", F.array("word").alias("one"))
    )
    buckets = explode_sparse(hashed, ["word"], "termFreq", "bucket", "n").select("word", "bucket")
    shared = (
        buckets.groupBy("bucket")
        .agg(F.array_sort(F.collect_list("word")).alias("words"))
        .filter(F.size("words") >= 2)
    )
    # A row has one count for each of its buckets, whichever words fall in it.
    rows = hashed_term_counts(filtered, key, num_features).groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    return shared.join(rows, "bucket").select("bucket", "words", "rows")

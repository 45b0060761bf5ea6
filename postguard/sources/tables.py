"""Readers for the input tables, each with a declared schema.

Nothing is inferred from the data: a schema drift in the files fails the read
instead of silently changing the job. Only the declared columns are read, so
Parquet scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABELLED_LINES_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())]
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

AUTHOR_TYPE = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("author", AUTHOR_TYPE),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("retweet_of", T.LongType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)

ANNOTATION_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("annotated_at", T.TimestampType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_labelled_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw training corpus: ``line_id`` and the line exactly as stored."""
    return spark.read.schema(LABELLED_LINES_SCHEMA).parquet(path)


def read_corpus_text(spark: SparkSession, path: str) -> DataFrame:
    """A plain-text corpus, one record per physical line, as ``value``."""
    return spark.read.text(path)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """The stop-word list as stored: no trimming, case change or de-duplication."""
    return spark.read.schema(STOP_WORDS_SCHEMA).parquet(path)


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word text file, one entry per line, as ``word``."""
    return spark.read.text(path).withColumnRenamed("value", "word")


def stop_word_list(words: DataFrame, column: str = "word") -> list[str]:
    """The distinct entries of a stop-word table in lower case, for the stop-word remover.

    The remover needs them on the driver. It ignores case, so entries that differ
    only in that, repeats and empty lines are removed before they are collected.
    """
    entries = words.select(F.lower(column).alias("word")).where("word != ''").distinct()
    return sorted(r["word"] for r in entries.collect())


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The post feed as a batch table with its declared schema."""
    return spark.read.schema(POST_SCHEMA).parquet(path)


def read_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Crowd annotations of posts, with their declared schema."""
    return spark.read.schema(ANNOTATION_SCHEMA).parquet(path)

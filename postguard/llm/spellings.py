"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The shorter of two such words is cut into two chunks. One edit leaves one of them whole: the
first in its place, or the last, moved by one letter at most. So a join of chunks with the
pieces that stand at those places in other words finds every pair, and an exact comparison
drops the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postguard.session import shared_dir, work_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words have at least so many letters, and occur at least so often.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word's usual form is at least so many times as frequent.
TIMES = 2


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for each run of at least ``least`` Latin letters in ``text``, repeats included.

    Only A to Z are lower-cased. Null and empty texts have none.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def group_variants(words: DataFrame) -> DataFrame:
    """The usual form of each word that is long and frequent enough, from one row ``word`` for each occurrence.

    Returns ``word``; ``form``, the most frequent word one edit away (the first of equals), if it
    is at least twice as frequent; ``root``, the last word reached from form to form, or the word itself; ``n``,
    ``n_near`` and ``form_n``: how often the word occurs, how many words are one edit away, and
    how often the form occurs. Null words are skipped.
    """
    spark = words.sparkSession
    path = work_dir(spark, "words")
    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)
    counted.write.parquet(path)
    counted = spark.read.parquet(path)
    pairs = near_pairs(counted)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), (-F.col("b_n")).alias("rank"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("word"), (-F.col("a_n")).alias("rank"), F.col("a").alias("other")))).alias("end")).select("end.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("rank", "other")).alias("best"))
    usual = F.coalesce(-F.col("best.rank") >= TIMES * F.col("n"), F.lit(False))
    path = work_dir(spark, "forms")
    counted.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")).write.parquet(path)
    forms = spark.read.parquet(path)
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_pairs(counted: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each once: ``a``, ``a_n``, ``b``, ``b_n``; ``a`` is the shorter or first one."""
    size = F.length("word")
    ends = F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end")
    grown = F.explode(F.array(F.lit(0), F.lit(1))).alias("grown")  # letters that the other word has more
    rows = counted.select("word", "n", size.alias("size"), grown).select("*", ends)
    half = F.floor(F.col("size") / 2).cast("int")
    chunks = rows.select(F.col("word").alias("a"), F.col("n").alias("a_n"), "size", "grown", "at_end", _chunk(half, F.lit(0)).alias("chunk"))
    other = rows.withColumn("size", F.col("size") - F.col("grown"))
    grams = other.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "size", "grown", "at_end", _chunk(half, F.col("grown")).alias("chunk"))
    chunks, grams = chunks.alias("chunks"), grams.alias("grams")
    keys = [F.col(f"chunks.{k}") == F.col(f"grams.{k}") for k in ("size", "grown", "at_end", "chunk")]
    first = F.floor(F.col("chunks.size") / 2).cast("int")
    # Pairs with both chunks whole are left to the first one.
    new = ~F.col("chunks.at_end") | (F.substring(F.col("a"), F.lit(1), first) != F.substring(F.col("b"), F.lit(1), first))
    once = (F.col("chunks.grown") == 1) | (F.col("a") < F.col("b"))
    near = F.levenshtein("a", "b", 1) == 1
    return chunks.join(grams, [*keys, new, once, near]).select("a", "a_n", "b", "b_n")


def _chunk(half: Column, shift: Column) -> Column:
    """The first or last chunk's letters, as they stand in a word that has ``shift`` letters before the last one more."""
    word = F.col("word")
    return F.when(F.col("at_end"), F.substring(word, half + shift + 1, F.col("size") - half)).otherwise(F.substring(word, F.lit(1), half))


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word to the last one. Counts at least double each time, so ways are short."""
    shared_dir(links.sparkSession)  # makes sure a checkpoint folder is set
    links = links.checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()

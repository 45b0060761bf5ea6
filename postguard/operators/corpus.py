"""Operators over the labelled training corpus.

A corpus line is ``text <TAB> class <TAB> votes`` with no quoting, so the class
is simply the last word token: vote counts are digits and never tokens. All
operators here are narrow projections and filters except the reports at the
bottom, which aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postguard.functions import text as tx

# Class names a well-formed corpus line ends in.
KNOWN_CLASSES = ("normal", "spam", "abusive", "hateful")


def with_tokens(lines: DataFrame, value: str = "value", out: str = "tokens") -> DataFrame:
    """Add the word tokens of ``value``."""
    return lines.withColumn(out, tx.tokens(value))


def text_tokens(lines: DataFrame) -> DataFrame:
    """``line_id`` and the normalised tokens of each raw line."""
    return lines.select("line_id", tx.tokens("value").alias("tokens"))


def stringify_tokens(lines: DataFrame) -> DataFrame:
    """``line_id`` and the line's tokens rendered as ``[a,b,c]``."""
    return lines.select("line_id", tx.stringify(tx.tokens("value")).alias("rendered"))


def drop_noise_tokens(lines: DataFrame, prefixes: Sequence[str] = tx.NOISE_PREFIXES) -> DataFrame:
    """``line_id`` and the line's tokens without noise tokens, joined by spaces."""
    return lines.select("line_id", tx.drop_noise(tx.tokens("value"), prefixes).alias("kept"))


def drop_tokenless(lines: DataFrame) -> DataFrame:
    """Keep only lines with at least one token; columns unchanged."""
    return lines.filter(F.size(tx.tokens("value")) > 0)


def split_text_label(lines: DataFrame) -> DataFrame:
    """Cut each line's tokens into ``body`` and ``type``, the last token."""
    t = lines.select("line_id", tx.tokens("value").alias("t")).filter(F.size("t") > 0)
    return t.select("line_id", tx.body("t").alias("body"), tx.last_token("t").alias("type"))


def binarize_label(
    lines: DataFrame, positives: Sequence[str] = tx.POSITIVE_CLASSES
) -> DataFrame:
    """``line_id``, ``type`` and a 0/1 ``label`` for each line with tokens."""
    split = split_text_label(lines)
    return split.select("line_id", "type", tx.label_of("type", positives).alias("label"))


def training_rows(
    lines: DataFrame,
    positives: Sequence[str] = tx.POSITIVE_CLASSES,
    prefixes: Sequence[str] = tx.NOISE_PREFIXES,
    strip_mentions: bool = False,
) -> DataFrame:
    """Build the training table ``(line_id, text, type, label)`` from raw lines.

    Lines without tokens are dropped; the last token is the class; the rest,
    without noise tokens, is the text (possibly empty). Mentions are not
    stripped by default, so ``@some_user`` survives as ``some_user``.
    """
    raw = F.col("value")
    if strip_mentions:
        raw = tx.strip_mentions(raw)
    t = lines.select("line_id", tx.tokens(raw).alias("t")).filter(F.size("t") > 0)
    return t.select(
        "line_id",
        tx.drop_noise(tx.body("t"), prefixes).alias("text"),
        tx.last_token("t").alias("type"),
        tx.label_of(tx.last_token("t"), positives).alias("label"),
    )


def quarantine_corpus_lines(
    lines: DataFrame, known_classes: Sequence[str] = KNOWN_CLASSES
) -> DataFrame:
    """Suspect lines with a reason: 'no_tokens' or 'unknown_class'.

    Training still uses every line with tokens; this only makes bad lines
    visible next to the training table.
    """
    t = tx.tokens("value")
    reason = (
        F.when(F.size(t) == 0, F.lit("no_tokens"))
        .when(~tx.last_token(t).isin(*known_classes), F.lit("unknown_class"))
    )
    return lines.select("line_id", "value", reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_corpus_lines(lines: DataFrame) -> DataFrame:
    """Raw values found on two or more lines, with their count and first line id."""
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id"))
        .filter(F.col("lines") >= 2)
    )


def conflicting_training_texts(rows: DataFrame) -> DataFrame:
    """Training texts that occur with both labels, with counts and their types."""
    return (
        rows.groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("label") == 1.0, 1)).alias("positives"),
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            F.array_sort(F.collect_set("type")).alias("types"),
        )
        .filter(F.col("low") != F.col("high"))
        .select("text", "lines", "positives", "types")
    )


def corpus_class_counts(rows: DataFrame) -> DataFrame:
    """Per class name: training rows, distinct texts and the class's label."""
    return rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("text").alias("texts"),
        F.max("label").alias("label"),
    )


def top_terms_by_class(
    filtered: DataFrame,
    k: int = 20,
    classes: Sequence[str] = KNOWN_CLASSES,
    words_col: str = "filtered",
) -> DataFrame:
    """The ``k`` words found in the most training rows of each class.

    A row counts once per word however often the word occurs in it. Ties go
    to the word first in code-point order. The rank filter lets Spark keep
    only the top ``k`` per class on each task before the final shuffle.
    """
    per_row = filtered.filter(F.col("type").isin(*classes)).select(
        "type", F.explode(F.array_distinct(words_col)).alias("word")
    )
    counts = per_row.groupBy("type", "word").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("type").orderBy(F.col("rows").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("type", F.col("rank").cast("int").alias("rank"), "word", "rows")
    )


def stop_word_entries(words: DataFrame) -> DataFrame:
    """The stop-word list as the remover applies it: one row per lower-cased entry.

    ``effective`` is false for the empty entry and entries with a blank at an
    end, since no word can ever equal them.
    """
    entry = F.lower(F.col("word"))
    return (
        words.select(entry.alias("entry"))
        .groupBy("entry")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "entry",
            "lines",
            ((F.length("entry") > 0) & ~F.col("entry").rlike(r"^\s|\s$")).alias("effective"),
        )
    )

"""Recognise licence texts and notices by a digest of their normal form.

Two copies of a licence differ in case, line breaks, punctuation, the copyright line and
a few spellings. With those evened out, the whole text has one digest, and a hash join
with the digests of known licences names it. Notices are looked up in the same way, each
whole line by itself. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postguard.llm.licence_texts import LICENCE_TEXTS

#: Spellings that mean the same in a licence, as patterns and what is compared in their place.
#: They apply to both sides, so it does no harm that they also change other words.
SPELLINGS = {
    r"licenc(?=e)": "licens",
    r"is(?=(e[ds]?|ing|ation)\b)": "iz",
    r"our\b": "or",
    r"\bv(?=\d)": "version ",
    r"\bhttps\b": "http",
}


def normal_form(text: Column) -> Column:
    """Lower-case words without copyright lines, in one spelling; lines stay apart."""
    lines = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n]*((copyright|\(c\)|©)[^\n]*(\d{4}|yyyy)[^\n]*|all rights reserved[^\p{L}\p{N}\n]*)$", "")
    words = F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, common in SPELLINGS.items():
        words = F.regexp_replace(words, spelling, common)
    return F.regexp_replace(words, r"(?m)^ +| +$", "")


def digest(normal: Column) -> Column:
    """The SHA-256 of a normal form, with its lines joined."""
    return F.sha2(F.trim(F.regexp_replace(normal, r"\s+", " ")), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` (SPDX identifier) and ``text`` of the licences and notices that ship with the library."""
    return spark.createDataFrame([(name, text) for name, texts in LICENCE_TEXTS.items() for text in texts], "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Licences that a document is, or carries as a line.

    ``docs`` has ``doc_id`` and ``text``; ``licences`` has ``licence`` and ``text``. Returns
    ``doc_id``, ``licence``, ``whole_text`` (the document is nothing but this licence) and
    ``n_lines`` (lines that are). Documents without any give no row, and neither do null or
    wordless texts and licences. Rows that share an id are counted together.
    """
    known = licences.select("licence", digest(normal_form(F.col("text"))).alias("digest"), normal_form(F.col("text")).alias("normal"))
    known = known.where(r"normal rlike '\\S'").select("licence", "digest").distinct()
    normal = docs.select("doc_id", normal_form(F.col("text")).alias("normal"))
    # Unit 0 is the text as a whole; its lines follow.
    units = normal.select("doc_id", F.posexplode(F.concat(F.array("normal"), F.split("normal", "\n"))).alias("unit", "words")).where("words != ''")
    found = units.select("doc_id", "unit", digest(F.col("words")).alias("digest")).join(known, "digest")
    return found.groupBy("doc_id", "licence").agg(
        (F.min("unit") == 0).alias("whole_text"), F.count_if(F.col("unit") > 0).alias("n_lines"))

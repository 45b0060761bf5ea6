"""Verdicts as headerless two-column CSV: ``original``, ``result``.

The writer keeps every byte of the original post: outer blanks are not
trimmed, fields holding separators, quotes or line breaks are quoted, and a
quote inside a field is doubled. The reader reads multi-line records with the
same options, so a written table reads back unchanged.

Every field is quoted, so that an empty text differs from a missing one (a lone
U+0001) and no text can start a file with what looks like a byte-order mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERDICT_SCHEMA = T.StructType(
    [T.StructField("original", T.StringType()), T.StructField("result", T.StringType())]
)

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_verdicts(df: DataFrame, path: str, fresh: bool = False, num_files: int | None = None) -> None:
    """Write ``original`` and ``result`` to ``path`` as headerless CSV.

    ``fresh=True`` replaces whatever the folder held (Spark's overwrite mode);
    otherwise the files are appended next to earlier ones. ``num_files`` sets
    how many files this write produces; by default each task writes its own.
    """
    out = df.select("original", "result")
    if num_files is not None:
        out = out.repartition(num_files)
    out.write.mode("overwrite" if fresh else "append").options(**CSV_OPTIONS).csv(path)


def read_verdicts(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read headerless verdict CSV written by :func:`write_verdicts`."""
    reader = spark.read.schema(VERDICT_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(path)

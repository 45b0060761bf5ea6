"""The post feed as a Structured Streaming source.

Posts land as files in a folder. The stream reads new files in the order they arrived, with a
declared schema (nothing is inferred), and its offsets live in the query checkpoint, so a
restarted query resumes exactly after the last committed batch.

Feeds of JSON lines are read as plain lines first. That way a broken line can be set aside as it is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postguard.sources.tables import POST_SCHEMA
from postguard.streaming.runner import run_batches
from postguard.streaming.sinks import batch_folder

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
_BROKEN = "_broken_line"


def post_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = 1, source: str = "parquet",
    schema: T.StructType = POST_SCHEMA, options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream rows of ``schema`` from the files under ``path``, oldest file first.

    ``max_files_per_trigger`` bounds each micro-batch; the default of one file per batch makes a
    batch exactly one landed file. ``source`` is any file format of Spark, with its ``options``.
    """
    reader = spark.readStream.format(source).schema(schema).options(**{"recursiveFileLookup": "true", **(options or {})})
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the lines of the text files under ``path`` as ``value``; only a line feed ends a line."""
    return post_stream(spark, path, max_files_per_trigger, "text", LINE_SCHEMA, {"lineSep": "\n"})


def parsed_lines(lines: DataFrame, schema: T.StructType = POST_SCHEMA, options: Mapping[str, str] | None = None) -> DataFrame:
    """Each line (``value``) with the row of ``schema`` in it as ``parsed``; NULL if the line isn't one whole JSON object.

    Fields that a line lacks are NULL. A line with a field of another type is broken as a whole.
    """
    wanted = T.StructType([*schema.fields, T.StructField(_BROKEN, T.StringType())])
    found = F.from_json("value", wanted, {**(options or {}), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN})
    whole = F.col("value").rlike(r"^\s*\{") & F.col("found").isNotNull() & F.col(f"found.{_BROKEN}").isNull()
    return lines.select("value", found.alias("found")).select(
        "value", F.when(whole, F.struct(*[F.col("found")[f.name].alias(f.name) for f in schema.fields])).alias("parsed"))


def ingest_lines(
    lines: DataFrame, rows_path: str, broken_path: str, checkpoint: str, schema: T.StructType = POST_SCHEMA,
    options: Mapping[str, str] | None = None, num_batches: int | None = None, trigger: dict | None = None,
) -> int:
    """Write a stream of JSON lines as rows under ``rows_path``, and its broken lines, unchanged, under ``broken_path``.

    Every line ends up in one of the two. Both keep a folder for each micro-batch, which is replaced when the
    batch is repeated, so a restart neither loses nor repeats a line. Returns the number of batches.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch, schema, options)
        parsed.where("parsed is not null").select("parsed.*").write.mode("overwrite").parquet(batch_folder(rows_path, batch_id))
        parsed.where("parsed is null").select("value").write.mode("overwrite").parquet(batch_folder(broken_path, batch_id))

    return run_batches(lines, split, checkpoint, num_batches, trigger)

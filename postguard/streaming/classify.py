"""The stream scoring job: verdicts for the live post feed, per arrival window.

Posts are taken by whole 60-second arrival windows, however the feed cuts them, so one
model judges all of a window. They are cleaned and scored, and written as headerless CSV
into the step's own folder, split by window. Repeating a step after a failure replaces
its folder, so every window is written exactly once.

The model is looked up again for every step. Given a folder of published
versions, the newest complete version is used, so retraining swaps the model
of a running job without a restart. A fixed model folder is loaded again once
the model in it was replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postguard.plans import scoring as sc
from postguard.sources import models as ms
from postguard.sources.verdict_csv import CSV_OPTIONS, VERDICT_SCHEMA
from postguard.streaming.bounded import run_windows
from postguard.streaming.sinks import batch_folder
from postguard.streaming.windows import tag_arrival_windows


_RUN = "run long, checkpoint string, fresh boolean"


class ModelSource:
    """Finds the model to score with: a fixed model folder, or the newest published version."""

    def __init__(self, spark: SparkSession, path: str, versioned: bool = False):
        self.spark = spark
        self.path = path
        self.versioned = versioned
        self.loaded_from: str | None = None
        self.model: PipelineModel | None = None
        self.history: list[str] = []
        self._found: tuple[str, str | None] | None = None

    def current(self) -> PipelineModel:
        """The model for the next step, loading only what is new."""
        target = ms.latest_model_path(self.spark, self.path) if self.versioned else self.path
        if target is None:
            if self.model is None:
                raise FileNotFoundError(f"no published model under {self.path}")
            return self.model
        found = target, None if self.versioned else ms.model_uid(self.spark, target)
        if found != self._found:
            self.model, self._found, self.loaded_from = ms.load_model(target), found, target
            self.history.append(target)
        return self.model

    def parts(self, posts: DataFrame) -> list[tuple[PipelineModel, DataFrame]]:
        """The posts of one step, as ``arrived_at`` and ``text``, with the model that judges them."""
        return [(self.current(), posts)]


def window_verdicts(model: PipelineModel, posts: DataFrame, drop_last: bool = True) -> DataFrame:
    """Verdicts of the scorable posts of one batch, with their arrival window."""
    tagged = tag_arrival_windows(posts)
    scored = sc.classify_posts(model, tagged, drop_last=drop_last, keep=("window_start",))
    return scored.select(
        "original", "result",
        (F.unix_seconds("window_start") / 60).cast("bigint").alias("window_minute"),
    )


def classify_stream(
    posts: DataFrame,
    models: ModelSource,
    output_path: str,
    checkpoint: str,
    num_windows: int | None = None,
    num_batches: int | None = None,
    trigger: dict | None = None,
    drop_last: bool = True,
    timeout: float | None = None,
    fresh: bool = False,
    on_step: Callable[[int], None] | None = None,
) -> dict:
    """Run the scoring job on the streaming DataFrame ``posts``.

    ``num_windows``, ``num_batches``, ``trigger`` and ``timeout`` are as in :func:`run_windows`.
    A run with the same checkpoint goes on where the last one stopped. ``fresh`` begins anew:
    the feed is read from its start, and readers no longer see verdicts of earlier runs, whose files
    are left in place. A new checkpoint without ``fresh`` adds to the verdicts that are there.

    Verdicts go to ``<output_path>/run=<r>/batch_id=<step>/window_minute=<m>/`` as headerless CSV.
    ``on_step`` is called with the number of each finished step. Returns the number of
    ``windows`` handled and the ``models`` used by each step.
    """
    posts = posts.select("arrived_at", "text")  # a micro-batch reads all columns of its stream, several times
    run = _run_number(posts.sparkSession, output_path, checkpoint, fresh)
    used: dict[int, str | None] = {}

    def handle(windows: DataFrame, step: int) -> None:
        parts = [window_verdicts(model, part, drop_last) for model, part in models.parts(windows)]
        # Posts arrive roughly in window order, so each task writes few windows and needs no shuffle.
        reduce(DataFrame.union, parts).write.mode("overwrite").partitionBy("window_minute").options(**CSV_OPTIONS).csv(
            batch_folder(f"{output_path.rstrip('/')}/run={run}", step))
        used[step] = models.loaded_from
        if on_step is not None:
            on_step(step)

    windows = run_windows(posts, handle, f"{checkpoint}/run={run}", num_windows, num_batches, trigger, timeout)
    return {"windows": windows, "models": used}


def _runs(spark: SparkSession, output_path: str) -> list[Row]:
    """The runs that wrote to a folder, oldest first."""
    try:
        return spark.read.schema(_RUN).parquet(f"{output_path.rstrip('/')}/_runs").orderBy("run").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _run_number(spark: SparkSession, output_path: str, checkpoint: str, fresh: bool) -> int:
    """The run that a checkpoint belongs to; a new one if it has none yet, or for a fresh start."""
    runs = _runs(spark, output_path)
    mine = [r["run"] for r in runs if r["checkpoint"] == checkpoint]
    if mine and not fresh:
        return mine[-1]
    run = len(runs)
    row = spark.createDataFrame([(run, checkpoint, fresh)], _RUN)
    row.coalesce(1).write.mode("append").parquet(f"{output_path.rstrip('/')}/_runs")
    return run


def read_stream_verdicts(spark: SparkSession, output_path: str) -> DataFrame:
    """All verdicts written by :func:`classify_stream` since the last fresh start.

    They come with the run and step (``batch_id``) that wrote them, and the window's start. A feed
    without a scorable post gives no rows.
    """
    root = output_path.rstrip("/")
    first = max((r["run"] for r in _runs(spark, root) if r["fresh"]), default=0)
    keys = [T.StructField(name, T.LongType()) for name in ("window_minute", "batch_id", "run")]
    raw = (
        spark.read.schema(T.StructType([*VERDICT_SCHEMA, *keys])).options(**CSV_OPTIONS).option("multiLine", "true")
        .option("basePath", root).csv(f"{root}/run=*/batch_id=*")
    )
    return raw.where(F.col("run") >= first).select(
        "original", "result", "run", "batch_id", F.timestamp_seconds(F.col("window_minute") * 60).alias("window_start"))

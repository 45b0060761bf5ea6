"""A model for each day of a live feed, trained on what was known when the day began.

The stream scoring job asks for the model of the day that posts arrived on. The first posts of a day
have its model fitted and published, while the stream goes on. Days come from the posts, not
from the clock, so a feed that is read again later gets the same models.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postguard.plans import text_model as tm
from postguard.plans.training import annotated_rows
from postguard.sources import models as ms
from postguard.streaming.classify import ModelSource

_LOG = logging.getLogger(__name__)


def rows_known_at(corpus: DataFrame, annotations: DataFrame, day: dt.date) -> DataFrame:
    """All corpus rows (``text``, ``label``), and one for each post annotated before ``day``, by its latest annotation then.

    ``annotated`` tells the two kinds apart.
    """
    start = F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    known = annotated_rows(annotations.where(F.col("annotated_at") < start))
    return corpus.select("text", "label", F.lit(False).alias("annotated")).union(known.select("text", "label", F.lit(True)))


def daily_fit(corpus: DataFrame, annotations: DataFrame, stop_words: Sequence[str], **settings) -> Callable:
    """A function that fits a day's text model, for :class:`DailyModels`."""

    def fit(day: dt.date) -> tuple[PipelineModel, DataFrame]:
        rows = rows_known_at(corpus, annotations, day)
        counts = rows.agg(F.count_if("annotated").alias("annotated_rows"), F.count("*").alias("train_rows"))
        return tm.fit_text_model(rows, stop_words, **settings), counts

    return fit


class DailyModels(ModelSource):
    """Models published under ``path``, one version for each day, as in 20240301.

    ``fit`` gets a day and returns its model and a one-row table about its training, which is saved with the
    model. If it fails, the newest model of the days before stays in use, and the next step tries again.
    """

    def __init__(self, spark: SparkSession, path: str, fit: Callable[[dt.date], tuple[PipelineModel, DataFrame]]):
        super().__init__(spark, path, versioned=True)
        self.fit = fit

    def model_of(self, day: dt.date) -> PipelineModel:
        """The day's model, fitted now if there is none yet."""
        version = int(f"{day:%Y%m%d}")
        newest = ms.latest_model_path(self.spark, self.path, version)
        if newest is None or int(newest.rsplit("=", 1)[1]) < version:
            try:
                model, about = self.fit(day)
                newest = ms.publish_model(self.spark, model, self.path, version, about)
            except (PySparkException, Py4JError, ValueError) as err:
                if newest is None:
                    raise
                _LOG.warning("no new model for %s, the last one stays in use: %s", day, err)
        if newest != self.loaded_from:
            self.model, self.loaded_from = ms.load_model(newest), newest
            self.history.append(newest)
        return self.model

    def parts(self, posts: DataFrame) -> list[tuple[PipelineModel, DataFrame]]:
        day = F.floor(F.unix_seconds("arrived_at") / 86400)
        days = sorted(r[0] for r in posts.select(day).distinct().collect())
        return [(self.model_of(dt.date(1970, 1, 1) + dt.timedelta(days=d)), posts.where(day == d)) for d in days]


def training_reports(spark: SparkSession, path: str) -> DataFrame:
    """What :class:`DailyModels` saved about the training of each day: ``day`` and the columns of those tables."""
    found = spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/v=*/about")
    return found.select(F.to_date(F.col("v").cast("long").cast("string"), "yyyyMMdd").alias("day"), *[c for c in found.columns if c != "v"])

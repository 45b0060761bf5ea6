"""Saving and loading the text model.

A model is saved only after its fit has succeeded, so a failed training run
never destroys the model in use. For models that a running stream must pick
up, :func:`publish_model` writes each version into a new folder and the
reader takes the newest complete one, so a half-written model is never read.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_model(model: PipelineModel, path: str) -> str:
    """Write a fitted model to ``path``, replacing an earlier model there."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a model written by :func:`save_model` or :func:`publish_model`."""
    return PipelineModel.load(path)


def publish_model(spark: SparkSession, model: PipelineModel, root: str, version: int | None = None, about: DataFrame | None = None) -> str:
    """Save ``model`` as a new version under ``root`` and mark it complete.

    Versions are folders ``v=<number>``; the completion marker is written
    after the model, so readers never see a partial version. What an attempt that broke off left there is
    replaced. ``about`` is a small table to keep with the model.
    """
    version = int(time.time() * 1000) if version is None else int(version)
    path = f"{root.rstrip('/')}/v={version:015d}"
    model.write().overwrite().save(path)
    if about is not None:
        about.coalesce(1).write.parquet(f"{path}/about")
    spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.parquet(f"{path}/_published")
    return path


def model_uid(spark: SparkSession, path: str) -> str:
    """The identifier of the model saved at ``path``; each fit has its own."""
    return spark.read.schema("uid string").json(f"{path.rstrip('/')}/metadata").first()["uid"]


def latest_model_path(spark: SparkSession, root: str, upto: int | None = None) -> str | None:
    """Path of the newest completely published version under ``root``, or None; ``upto`` leaves out later ones."""
    try:
        markers: DataFrame = spark.read.parquet(f"{root.rstrip('/')}/v=*/_published")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = markers.where(F.lit(upto is None) | (F.col("version") <= F.lit(upto))).agg(F.max("version")).first()
    if row is None or row[0] is None:
        return None
    return f"{root.rstrip('/')}/v={int(row[0]):015d}"

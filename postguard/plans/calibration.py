"""Judge the model on rows that it wasn't fitted on, and correct its probabilities by that."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postguard.operators.splits import NUM_FOLDS
from postguard.plans import text_model as tm


def out_of_fold(train: DataFrame, stop_words: Sequence[str], **settings) -> DataFrame:
    """Each training row with the output of a model fitted on the other folds.

    ``train`` has ``text``, ``label`` and ``fold``. The model's columns, ``filtered`` words, ``probability`` vector and
    ``prediction`` among them, are added.
    """
    parts = []
    for fold in range(NUM_FOLDS):
        own = F.col("fold") == fold
        parts.append(tm.fit_text_model(train.where(~own), stop_words, **settings).transform(train.where(own)))
    return reduce(DataFrame.union, parts)


def fit_calibrated_model(train: DataFrame, stop_words: Sequence[str], **settings) -> PipelineModel:
    """The text model with a last stage that adds ``calibrated``, a probability that means what it says.

    The stage is the non-decreasing function with the least squared error on out-of-fold probabilities. It is saved
    and loaded with the model, which scores as it does without it.
    """
    judged = out_of_fold(train, stop_words, **settings)
    curve = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", predictionCol="calibrated").fit(judged)
    return PipelineModel([*tm.fit_text_model(train, stop_words, **settings).stages, curve])


def false_flag_words(train: DataFrame, stop_words: Sequence[str], **settings) -> DataFrame:
    """Each word of harmless training rows, and how often such rows are flagged by a model that didn't see them.

    Returns ``word``, ``harmless`` (rows with it), ``false_flags`` and ``false_flag_rate``. The word needn't be
    the cause, but names of groups high up in the list are a sign of bias.
    """
    harmless = out_of_fold(train, stop_words, **settings).where("label = 0.0")
    words = harmless.select(F.explode(F.array_distinct("filtered")).alias("word"), "prediction")
    counts = words.groupBy("word").agg(F.count("*").alias("harmless"), F.count_if(F.col("prediction") == 1.0).alias("false_flags"))
    return counts.select("*", (F.col("false_flags") / F.col("harmless")).alias("false_flag_rate"))

"""Training jobs: tune, refit, save and evaluate the abusive-post classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postguard.functions import text as tx
from postguard.operators import annotations as an
from postguard.operators import corpus as co
from postguard.operators import metrics as me
from postguard.operators import splits as sp
from postguard.plans import scoring as sc
from postguard.plans import text_model as tm
from postguard.sources import models as ms
from postguard.sources import tables as tb


def train_abuse_classifier(
    lines: DataFrame,
    stop_words: Sequence[str],
    model_path: str,
    work_folder: str,
    points: Sequence[tm.GridPoint] | None = None,
    parallelism: int = 8,
    versioned: bool = False,
    metric: str = "rmse",
) -> DataFrame:
    """Train, tune, save and evaluate the classifier from raw corpus lines.

    The training table is written under ``work_folder``; bucket 9 of the hash
    split is held out and the rest is tuned by 3-fold cross-validation over
    the grid. The best point by ``metric`` (rmse, accuracy or f1) is refitted on all train rows and saved to
    ``model_path`` (replacing an older model only after the fit), with the
    grid scores in ``<model_path>/cv_scores``. With ``versioned``, the model is
    published as a new version under ``model_path`` instead, for a running stream
    to pick up. Returns one row: the training rows, the chosen settings, its mean
    CV RMSE and the hold-out counts and accuracy.
    """
    spark = lines.sparkSession
    co.training_rows(lines).write.parquet(f"{work_folder}/training_rows")
    rows = spark.read.parquet(f"{work_folder}/training_rows")
    split = sp.hash_holdout_split(rows)
    train = split.filter(F.col("part") == "train")
    test = split.filter(F.col("part") == "test")
    tuned = tm.cross_validate(train, stop_words, "fold", points, parallelism, metric=metric)
    saved = ms.publish_model(spark, tuned.model, model_path) if versioned else ms.save_model(tuned.model, model_path)
    tuned.scores(spark).coalesce(1).write.parquet(f"{saved}/cv_scores")
    summary = me.evaluation_summary(sc.predict(ms.load_model(saved), test))
    best = tuned.best
    return summary.select(
        F.lit(tuned.train_rows).cast("bigint").alias("train_rows"),
        F.lit(best.num_features).cast("int").alias("num_features"),
        F.lit(best.reg_param).cast("double").alias("reg_param"),
        F.lit(best.elastic_net_param).cast("double").alias("elastic_net_param"),
        F.lit(float(tuned.avg_rmse[tuned.points.index(best)])).cast("double").alias("cv_rmse"),
        "test_rows", "correct", "incorrect", "accuracy_pct",
    )


def compare_tuning_metrics(
    rows: DataFrame, stop_words: Sequence[str], points: Sequence[tm.GridPoint] | None = None,
    min_doc_freq: int = tm.MIN_DOC_FREQ,
) -> DataFrame:
    """Per metric: the grid point it picks, its score, and that model's precision and recall.

    ``rows`` are training rows. The grid is scored once; each chosen point is fitted on the
    train part of the hash split and measured on the hold-out.
    """
    split = sp.hash_holdout_split(rows)
    train, test = (split.filter(F.col("part") == part) for part in ("train", "test"))
    tuned = tm.cross_validate(train, stop_words, "fold", points, min_doc_freq=min_doc_freq)
    measured, report = {}, []
    for metric, means in tuned.means.items():
        best = tm.best_point(tuned.points, tuned.means, metric)
        if best.grid_index not in measured:
            model = tuned.model if best == tuned.best else tm.fit_text_model(
                train, stop_words, num_features=best.num_features, reg_param=best.reg_param,
                elastic_net_param=best.elastic_net_param, min_doc_freq=min_doc_freq)
            measured[best.grid_index] = me.threshold_report(sc.predict(model, test), steps=2).first()
        at_half = measured[best.grid_index]
        report.append((
            metric, best.grid_index, best.num_features, best.reg_param, best.elastic_net_param,
            means[tuned.points.index(best)], at_half.precision, at_half.recall,
        ))
    return rows.sparkSession.createDataFrame(
        report,
        "metric string, grid_index int, num_features int, reg_param double, elastic_net_param double, "
        "score double, test_precision double, test_recall double",
    )


def train_from_text_files(
    spark: SparkSession, corpus: str, stop_words: str, model_path: str, work_folder: str, **options: object
) -> DataFrame:
    """Train from plain text files: one labelled line and one stop word per line.

    Lines carry no number, so each is assigned to the training or hold-out part by its
    own text; equal lines fall on the same side. ``options`` and the result are as in
    :func:`train_abuse_classifier`, with ``test_rows`` second.
    """
    lines = tb.read_corpus_text(spark, corpus).select(F.col("value").alias("line_id"), "value")
    words = tb.stop_word_list(tb.read_stop_words_text(spark, stop_words))
    report = train_abuse_classifier(lines, words, model_path, work_folder, **options)
    rest = [c for c in report.columns if c not in ("train_rows", "test_rows")]
    return report.select("train_rows", "test_rows", *rest)


def evaluate_saved_model(lines: DataFrame, model_path: str) -> DataFrame:
    """Counts, accuracy and RMSE of a saved model on the hold-out corpus lines."""
    split = sp.hash_holdout_split(co.training_rows(lines))
    test = split.filter(F.col("part") == "test")
    scored = sc.predict(ms.load_model(model_path), test)
    return me.evaluation_summary(scored).select(
        "test_rows", "correct", "incorrect", "accuracy_pct", "rmse"
    )


def annotated_rows(annotations: DataFrame) -> DataFrame:
    """Each post's latest annotation, if it has a class, as a training row: ``post_id``, ``text``, ``type``, ``label``.

    The class is a column, so no token is cut from the text; noise tokens are still removed.
    """
    labels = an.latest_annotations(annotations).filter(F.col("class").isNotNull())
    return labels.select(
        "post_id",
        tx.drop_noise(tx.tokens("text")).alias("text"),
        F.col("class").alias("type"),
        tx.label_of("class").alias("label"),
    )


def annotation_training_rows(annotations: DataFrame) -> DataFrame:
    """Resolved annotations as training rows, with their hold-out part."""
    return sp.hash_holdout_split(annotated_rows(annotations), key="post_id")


def train_from_annotations(
    annotations: DataFrame, stop_words: Sequence[str], model_path: str, **settings
) -> DataFrame:
    """Fit the text model on resolved annotations, save it and measure it on the hold-out."""
    split = annotation_training_rows(annotations)
    train = split.filter(F.col("part") == "train")
    test = split.filter(F.col("part") == "test")
    model = tm.fit_text_model(train, stop_words, **settings)
    ms.save_model(model, model_path)
    train_rows = train.count()
    summary = me.evaluation_summary(sc.predict(model, test))
    return summary.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        "test_rows", "correct", "incorrect", "accuracy_pct",
    )


def publish_if_not_worse(
    spark: SparkSession, candidate: PipelineModel, root: str, test: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Publish ``candidate`` under ``root`` if it is right on at least as many test rows as the newest model there.

    ``test`` has ``text``, ``label`` and ``source``. Returns, for each of ``sources``, ``rows`` and how many of them both models, only one of
    them, or neither got right, and whether the candidate was published.
    """
    published = ms.load_model(ms.latest_model_path(spark, root))
    first = sc.predict(published, test).withColumn("old", F.col("prediction") == F.col("label")).drop("probability", "prediction")
    both = sc.predict(candidate, first).withColumn("new", F.col("prediction") == F.col("label"))
    old, new = F.col("old"), F.col("new")
    counts = {"both_correct": old & new, "published_only": old & ~new, "candidate_only": ~old & new, "neither": ~old & ~new}
    found = {r["source"]: r for r in both.groupBy("source").agg(F.count("*").alias("rows"), *[F.count_if(c).alias(n) for n, c in counts.items()]).collect()}
    report = [(s, *(found[s][n] if s in found else 0 for n in ("rows", *counts))) for s in sources]
    better = sum(r[4] for r in report) >= sum(r[3] for r in report)
    if better:
        ms.publish_model(spark, candidate, root)
    columns = ", ".join(f"{n} long" for n in ("rows", *counts))
    return spark.createDataFrame([(*r, better) for r in report], f"source string, {columns}, publish boolean")

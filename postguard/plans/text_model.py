"""The five-stage text model and its tuning.

Stages: word split, stop-word removal, hashed term counts, inverse document
frequency and logistic regression, all stock Spark ML. Tuning scores a grid
with 3-fold cross-validation on fixed fold ids, so results do not depend on
how the data happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tuning grid of the classifier: hashed feature widths, regularisation
# strengths and elastic-net mixes.
NUM_FEATURES_GRID = (10, 100, 1000, 10000)
REG_PARAM_GRID = (0.1, 0.01, 0.001)
ELASTIC_NET_GRID = (0.0, 0.1, 0.01)

# Settings that won the tuning on the full crowd-labelled corpus.
BEST_NUM_FEATURES = 10000
BEST_REG_PARAM = 0.01
BEST_ELASTIC_NET = 0.1

MIN_DOC_FREQ = 5
MAX_ITER = 10
TOLERANCE = 1e-6
NUM_FOLDS = 3


@dataclass(frozen=True)
class GridPoint:
    """One point of the tuning grid, with its position in grid order."""

    grid_index: int
    num_features: int
    reg_param: float
    elastic_net_param: float


def grid_points(
    num_features: Sequence[int] = NUM_FEATURES_GRID,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    elastic_nets: Sequence[float] = ELASTIC_NET_GRID,
) -> list[GridPoint]:
    """The grid with feature width varying fastest and elastic-net mix slowest."""
    points = []
    for en in elastic_nets:
        for reg in reg_params:
            for nf in num_features:
                points.append(GridPoint(len(points), int(nf), float(reg), float(en)))
    return points


def word_splitter(input_col: str = "text", output_col: str = "words") -> RegexTokenizer:
    """Stage 1: lower-case and split at runs of whitespace, dropping empty pieces."""
    return RegexTokenizer(
        inputCol=input_col, outputCol=output_col, pattern=r"\s+", gaps=True,
        toLowercase=True, minTokenLength=1,
    )


def stop_word_remover(
    stop_words: Sequence[str], input_col: str = "words", output_col: str = "filtered"
) -> StopWordsRemover:
    """Stage 2: drop listed words ignoring case, keeping order and repeats."""
    return StopWordsRemover(
        inputCol=input_col, outputCol=output_col, stopWords=list(stop_words), caseSensitive=False
    )


def term_hasher(num_features: int = BEST_NUM_FEATURES, input_col: str = "filtered") -> HashingTF:
    """Stage 3: raw term counts per Murmur3 hash bucket."""
    return HashingTF(inputCol=input_col, outputCol="termFreq", numFeatures=num_features)


def idf_stage(min_doc_freq: int = MIN_DOC_FREQ) -> IDF:
    """Stage 4: inverse document frequency, zero below ``min_doc_freq`` documents."""
    return IDF(inputCol="termFreq", outputCol="features", minDocFreq=min_doc_freq)


def logistic_regression(
    reg_param: float = BEST_REG_PARAM, elastic_net_param: float = BEST_ELASTIC_NET
) -> LogisticRegression:
    """Stage 5: binary elastic-net logistic regression."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=MAX_ITER, tol=TOLERANCE,
        fitIntercept=True, standardization=True, regParam=reg_param,
        elasticNetParam=elastic_net_param,
    )


def text_model(
    stop_words: Sequence[str],
    num_features: int = BEST_NUM_FEATURES,
    reg_param: float = BEST_REG_PARAM,
    elastic_net_param: float = BEST_ELASTIC_NET,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> Pipeline:
    """The untrained five-stage text model reading ``text`` and ``label``."""
    return Pipeline(stages=[
        word_splitter(),
        stop_word_remover(stop_words),
        term_hasher(num_features),
        idf_stage(min_doc_freq),
        logistic_regression(reg_param, elastic_net_param),
    ])


def fit_text_model(rows: DataFrame, stop_words: Sequence[str], **settings) -> PipelineModel:
    """Fit the five-stage model on ``rows`` with columns ``text`` and ``label``.

    The first two stages need no fitting, so their words are kept while the others read them again and again.
    """
    stages = text_model(stop_words, **settings).getStages()
    words = filtered_words(rows.select("text", "label"), stop_words).select("filtered", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = Pipeline(stages=stages[2:]).fit(words)
    finally:
        words.unpersist()
    return PipelineModel(stages=[*stages[:2], *fitted.stages])


def filtered_words(rows: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Apply stages 1 and 2, which need no fitting, and add ``filtered``."""
    prepared = rows.withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    words = word_splitter().transform(prepared)
    return stop_word_remover(stop_words).transform(words).drop("words")


#: Metrics that a grid can be tuned for, and whether a higher value is better.
METRICS = {"rmse": False, "accuracy": True, "f1": True}


@dataclass
class TuningResult:
    """Outcome of cross-validation: mean scores per metric and grid point, and the refitted model."""

    points: list[GridPoint]
    means: dict[str, list[float]]
    best: GridPoint
    model: PipelineModel
    train_rows: int

    @property
    def avg_rmse(self) -> list[float]:
        return self.means["rmse"]

    def scores(self, spark: SparkSession) -> DataFrame:
        """The grid scores as a DataFrame, one row per point."""
        data = [
            (p.grid_index, p.num_features, p.reg_param, p.elastic_net_param, float(s))
            for p, s in zip(self.points, self.avg_rmse)
        ]
        return spark.createDataFrame(
            data,
            "grid_index int, num_features int, reg_param double, "
            "elastic_net_param double, avg_rmse double",
        )


def _fold_scores(models: Sequence[LogisticRegressionModel], valid: DataFrame) -> list[dict[str, float]]:
    """Every metric of each model on one fold, in one pass for all; F1 is 0 with nothing flagged and nothing to flag."""
    scored, metrics, positive = valid, [], F.col("label") == 1.0
    for i, model in enumerate(models):
        scored = model.setRawPredictionCol(f"raw{i}").setProbabilityCol("").setPredictionCol(f"prediction{i}").transform(scored)
        prediction = F.col(f"prediction{i}")
        flagged = prediction == 1.0
        metrics.append(F.struct(
            F.sqrt(F.avg(F.pow(prediction - F.col("label"), 2))).alias("rmse"),
            F.avg((prediction == F.col("label")).cast("double")).alias("accuracy"),
            F.coalesce(
                F.try_divide(2 * F.count_if(flagged & positive), F.count_if(flagged) + F.count_if(positive)), F.lit(0.0)
            ).alias("f1"),
        ).alias(f"model{i}"))
    return [{m: float(found[m]) for m in METRICS} for found in scored.agg(*metrics).first()]


def best_point(points: Sequence[GridPoint], means: dict[str, list[float]], metric: str) -> GridPoint:
    """The point with the best mean of ``metric``; the earliest one on a tie."""
    sign = -1 if METRICS[metric] else 1
    return points[min(range(len(points)), key=lambda i: (sign * means[metric][i], i))]


def cross_validate(
    rows: DataFrame,
    stop_words: Sequence[str],
    fold_col: str = "fold",
    points: Sequence[GridPoint] | None = None,
    parallelism: int = 8,
    min_doc_freq: int = MIN_DOC_FREQ,
    num_folds: int = NUM_FOLDS,
    metric: str = "rmse",
) -> TuningResult:
    """Score every grid point by its means over the folds in ``fold_col``, refit the best.

    For fold f every point is fitted on the other folds and scored on fold f;
    the inverse document frequencies come from the training folds only. Word
    split and stop-word removal do not depend on the grid, so they run once.
    Hashing depends only on the feature width and IDF on width and fold, so each is
    done once and its result persisted for all the regression settings. The fits of a
    width run in parallel threads, those of a fold are scored in one pass, and only one
    width's features are held at a time. The best mean of ``metric``
    (see ``METRICS``) wins, the earliest point on a tie, and is refitted on all ``rows``.
    """
    points = list(points) if points is not None else grid_points()
    prepared = filtered_words(rows.select("text", "label", fold_col), stop_words)
    prepared = prepared.select("filtered", "label", F.col(fold_col).cast("int").alias("fold"))
    prepared.persist(StorageLevel.MEMORY_AND_DISK)
    found: dict[tuple[int, int], dict[str, float]] = {}
    try:
        train_rows = prepared.count()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for width in sorted({p.num_features for p in points}):
                settings = [p for p in points if p.num_features == width]
                tf = term_hasher(width).transform(prepared).select("termFreq", "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)
                held, fits = [tf], []
                try:
                    for fold in range(num_folds):
                        idf = idf_stage(min_doc_freq).fit(tf.filter(F.col("fold") != fold))
                        feats = idf.transform(tf).select("features", "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)
                        held.append(feats)
                        feats.count()  # fits that start together would wait for each other to build them
                        train = feats.filter(F.col("fold") != fold)
                        fits.append([pool.submit(logistic_regression(p.reg_param, p.elastic_net_param).fit, train) for p in settings])
                    for fold, futures in enumerate(fits):
                        valid = held[fold + 1].filter(F.col("fold") == fold)
                        for p, scores in zip(settings, _fold_scores([f.result() for f in futures], valid)):
                            found[(p.grid_index, fold)] = scores
                finally:
                    for data in held:
                        data.unpersist()
        means = {
            m: [sum(found[(p.grid_index, f)][m] for f in range(num_folds)) / num_folds for p in points]
            for m in METRICS
        }
        best = best_point(points, means, metric)
        fitted = Pipeline(stages=[
            term_hasher(best.num_features), idf_stage(min_doc_freq),
            logistic_regression(best.reg_param, best.elastic_net_param),
        ]).fit(prepared)
    finally:
        prepared.unpersist()
    model = PipelineModel(stages=[word_splitter(), stop_word_remover(stop_words), *fitted.stages])
    return TuningResult(points, means, best, model, train_rows)

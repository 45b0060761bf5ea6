"""Quality measures of hard 0/1 predictions against labels.

Each measure is one global aggregate in a single pass: partial counts per
task, one tiny final merge.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hit(label: str, prediction: str):
    return F.col(prediction) == F.col(label)


def outcome_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``correct`` and ``incorrect`` prediction counts (0 and 0 when empty)."""
    hit = _hit(label, prediction)
    return df.agg(
        F.count(F.when(hit, 1)).alias("correct"),
        F.count(F.when(~hit | hit.isNull(), 1)).alias("incorrect"),
    )


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows`` and the root mean squared error, NULL when there are no rows."""
    err = F.pow(F.col(prediction) - F.col(label), 2)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"))


def accuracy_pct(correct, rows):
    """Percent correct rounded half up to 3 decimals; NULL when ``rows`` is 0."""
    return F.when(rows > 0, F.round(F.lit(100.0) * correct / rows, 3))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``accuracy_pct``, percent correct to 3 decimals, NULL when empty."""
    hit = _hit(label, prediction)
    counted = df.agg(F.count(F.when(hit, 1)).alias("c"), F.count(F.lit(1)).alias("n"))
    return counted.select(accuracy_pct(F.col("c"), F.col("n")).cast("double").alias("accuracy_pct"))


def evaluation_summary(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts, accuracy and RMSE of one scored table, in one pass."""
    hit = _hit(label, prediction)
    err = F.pow(F.col(prediction) - F.col(label), 2)
    counted = df.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(hit, 1)).alias("correct"),
        F.sqrt(F.avg(err)).alias("rmse"),
    )
    return counted.select(
        "test_rows", "correct",
        (F.col("test_rows") - F.col("correct")).alias("incorrect"),
        accuracy_pct(F.col("correct"), F.col("test_rows")).cast("double").alias("accuracy_pct"),
        "rmse",
    )


def confusion_by_class(
    df: DataFrame, kind: str = "type", label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Rows per class name and prediction value, with the class's label."""
    return df.groupBy(kind, prediction).agg(
        F.max(label).alias("label"), F.count(F.lit(1)).alias("rows")
    ).select(kind, "label", prediction, "rows")


def threshold_report(df: DataFrame, steps: int = 20, label: str = "label", probability: str = "probability") -> DataFrame:
    """Precision and recall if rows above each threshold 1/steps, 2/steps, ... were flagged.

    All thresholds are counted in one pass. Each has a row, also when there is nothing to
    flag; a ratio without a divisor is NULL.
    """
    positive = F.col(label) == 1.0
    levels = []
    for k in range(1, steps):
        over = F.col(probability) > k / steps
        levels.append(F.struct(
            F.lit(k / steps).alias("threshold"), F.count_if(positive).alias("positives"),
            F.count_if(over).alias("flagged"), F.count_if(over & positive).alias("hits"),
        ))
    return df.agg(F.array(*levels).alias("levels")).select(F.inline("levels")).select(
        "*", F.try_divide("hits", "flagged").alias("precision"), F.try_divide("hits", "positives").alias("recall")
    )


def error_bounds(df: DataFrame, redraws: int = 10_000, level: float = 0.95, seed: int = 0) -> DataFrame:
    """Accuracy, precision, recall and RMSE, with the limits of the middle ``level`` of their values in other samples.

    Such samples are the rows drawn again with replacement. As these measures depend only on how
    many rows have which label and prediction, it is enough to draw those four counts. So the table is read once, and equal
    tables give equal bounds. Returns ``metric``, ``rows`` (those it is taken over), ``value``, ``lower`` and
    ``upper``; without rows, the last three are NULL.
    """
    flagged, positive = F.col("prediction") == 1.0, F.col("label") == 1.0
    kinds = (flagged & positive, flagged & ~positive, ~flagged & positive, ~flagged & ~positive)
    counts = np.array(df.agg(*[F.count_if(kind) for kind in kinds]).first(), np.int64)
    n = int(counts.sum())
    drawn = np.random.default_rng(seed).multinomial(n, counts / max(n, 1), redraws) if n else np.zeros((1, 4), np.int64)

    def measures(c: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        hits, false, missed, rest = c.T
        total = hits + false + missed + rest
        return {"accuracy": (hits + rest, total), "precision": (hits, hits + false), "recall": (hits, hits + missed), "rmse": (false + missed, total)}

    report, again = [], measures(drawn)
    for metric, (part, whole) in measures(counts[None, :]).items():
        rows, values = int(whole[0]), (None, None, None)
        if rows:
            others = again[metric][0][again[metric][1] > 0] / again[metric][1][again[metric][1] > 0]
            values = (part[0] / rows, *np.quantile(others, [(1 - level) / 2, (1 + level) / 2]))
            values = tuple(float(np.sqrt(v) if metric == "rmse" else v) for v in values)
        report.append((metric, rows, *values))
    return df.sparkSession.createDataFrame(report, "metric string, rows long, value double, lower double, upper double")

"""A text quality score: linear model on n-gram indicators scaled by naive Bayes ratios.

Each byte n-gram that occurs in a text is a feature, and so are runs of one repeated word,
weighted by the log of how much likelier they are in good texts than in bad ones. A hinge-loss linear model is fitted on
them by dual coordinate descent, and its margin becomes a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: N-grams are hashed into this many features.
FEATURES = 1 << 18
#: Lengths of the byte n-grams.
GRAMS = (2, 4)
#: Lengths of runs of the same word; each has a feature of its own, the last ones.
ECHOES = (2, 3, 4, 6, 9)
#: Most labelled rows of each class that a fit uses; scoring covers every row.
SAMPLE_ROWS = 4000
_CHUNK = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """Feature weights in log-ratio space, and the line that turns a margin into log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        """The probability, 0 to 1, that a text is good; null counts as empty."""
        found = features(text)
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30))))

    def margin(self, found: np.ndarray) -> float:
        values = _scaled(self.ratios, found)
        return float(self.weights[found] @ values) + self.bias


def features(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a whole text, ascending."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    seen = np.zeros(FEATURES, bool) if len(data) > _CHUNK else None
    found = [np.empty(0, np.int32)]
    for i in range(0, len(data), _CHUNK):
        part = data[i:i + _CHUNK + max(GRAMS) - 1].astype(np.uint32)
        for n in GRAMS:
            if len(part) >= n:
                code = np.full(len(part) - n + 1, n, np.uint32)
                for k in range(n):
                    code = (code ^ part[k:len(part) - n + 1 + k]) * np.uint32(0x01000193)
                code = (code ^ (code >> np.uint32(15))) & np.uint32(FEATURES - 1)
                if seen is None:
                    found.append(code.astype(np.int32))
                else:
                    seen[code] = True
    words = (text or "").split()
    same = bytes(map(eq, words, words[1:]))
    echoes = [FEATURES - 1 - k for k, n in enumerate(ECHOES) if b"\1" * (n - 1) in same]
    if seen is None:
        found.append(np.array(echoes, np.int32))
    else:
        seen[echoes] = True
    return np.unique(np.concatenate(found)) if seen is None else np.flatnonzero(seen).astype(np.int32)


def _scaled(ratios: np.ndarray, found: np.ndarray) -> np.ndarray:
    """A text's features times their ratios, at length 1 so that long texts don't dominate."""
    values = ratios[found]
    return values / max(float(np.sqrt(values @ values)), 1e-9)


def labelled_sample(labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` ids of each label 0 and 1, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``; other labels and null ids are ignored.
    """
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", "label").where("doc_id is not null")
    return known.where("label = 0").orderBy(order).limit(rows).union(known.where("label = 1").orderBy(order).limit(rows))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, passes: int = 10, cost: float = 1.0) -> QualityModel:
    """Fit on the texts of a bounded sample of ``labels`` (``doc_id``, ``label``).

    With no labelled text, or with one class only, the model gives every text the same
    score, on that class's side (0.5 with no text at all).
    """
    sample = labelled_sample(labels, sample_rows).withColumnRenamed("doc_id", "sample_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()).tobytes() for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["sample_id"], batch["label"], found], ["id", "label", "found"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("sample_id"))  # 2 x sample_rows ids
    read = texts.select(F.col("sample_id").cast("long"), F.col("label").cast("int"), "text").mapInArrow(run, "id long, label int, found binary")
    rows = sorted(((r.id, r.label, bytes(r.found)) for r in read.toLocalIterator()))
    return _fit([np.frombuffer(f, np.int32) for _, _, f in rows], np.array([2 * y - 1 for _, y, _ in rows]), passes, cost)


def _fit(rows: list[np.ndarray], signs: np.ndarray, passes: int, cost: float) -> QualityModel:
    good, bad = np.ones(FEATURES), np.ones(FEATURES)  # one more each than counted
    for found, sign in zip(rows, signs, strict=True):
        (good if sign > 0 else bad)[found] += 1
    ratios = np.log((good / good.sum()) / (bad / bad.sum()))
    if len(set(signs.tolist())) < 2:
        zero = np.zeros(FEATURES)
        return QualityModel(zero, zero, 0.0, 0.0, 3.0 * float(signs.sum() > 0) - 3.0 * float(signs.sum() < 0))
    values = [_scaled(ratios, found) for found in rows]
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    share = np.where(signs > 0, 1 / (signs > 0).mean(), 1 / (signs < 0).mean()) / 2
    draw = np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / 2, 0.0), cost * share[i])  # each row has length 1, and 1 for the bias
            step = (new - dual[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    margins = np.array([weights[f] @ v for f, v in zip(rows, values, strict=True)]) + bias
    slope, offset = _logistic(margins, signs > 0, share)
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias, slope, offset)


def _logistic(margins: np.ndarray, good: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds, by Newton steps with a weak pull to slope 1."""
    x, at = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (share * (p - good)) + 0.1 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the ``score`` of every whole text; rows are neither dropped nor merged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two arrays of FEATURES numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows whose text scores at least ``least``, with all of their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score)

    return docs.where(scored("text") >= least)

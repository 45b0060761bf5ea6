"""Calibration, error bounds, daily word weights and publishing by comparison. All texts are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postguard.operators import features as fe
from postguard.operators import metrics as me
from postguard.plans import calibration as cal
from postguard.plans import scoring as sc
from postguard.plans import text_model as tm
from postguard.plans import training as tr
from postguard.plans.idf_store import IdfStore
from postguard.sources import models as ms
from postguard.sources.tables import ANNOTATION_SCHEMA

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


@pytest.fixture(scope="module")
def train(spark):
    draw = random.Random(1)
    rows = []
    for i in range(600):
        bad = draw.random() < 0.4
        words = draw.choices(["trash", "scum", "sunny", "garden", "word", "glurb"], [5, 3, 1, 1, 4, 2] if bad else [1, 0, 4, 4, 4, 1], k=4)
        rows.append((" ".join(words), float(bad), i % 3))
    return spark.createDataFrame(rows, "text string, label double, fold int").cache()


def test_calibration_is_the_best_rising_curve_and_is_saved(spark, train, scratch):
    settings = {"num_features": 64}
    judged = cal.out_of_fold(train, [], **settings).select(sc.probability_of_positive().alias("p"), "label", "probability").cache()
    points = defaultdict(list)
    for r in judged.collect():
        points[r.p].append(r.label)
    # Blocks that fall are joined until the means rise.
    blocks = []
    for p in sorted(points):
        blocks.append([sum(points[p]), len(points[p]), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + ps]
    best = {p: total / n for total, n, ps in blocks for p in ps}
    model = ms.load_model(ms.save_model(cal.fit_calibrated_model(train, [], **settings), f"{scratch}/model"))
    got = {r.p: r.calibrated for r in model.stages[-1].transform(judged).collect()}
    assert got.keys() == best.keys() and all(abs(got[p] - best[p]) < 1e-9 for p in best)
    assert "prediction" in sc.predict(model, train).columns


def test_words_that_go_with_false_flags(train):
    got = {r.word: r for r in cal.false_flag_words(train, ["word"], num_features=64).collect()}
    judged = cal.out_of_fold(train, ["word"], num_features=64).where("label = 0.0").collect()
    rows, flags = Counter(), Counter()
    for r in judged:
        rows.update(set(r.filtered))
        flags.update(set(r.filtered) if r.prediction == 1.0 else ())
    assert {w: (r.harmless, r.false_flags) for w, r in got.items()} == {w: (n, flags[w]) for w, n in rows.items()}
    assert got["trash"].false_flag_rate > got["garden"].false_flag_rate and "word" not in got


def test_error_bounds_agree_with_drawing_rows_again(spark):
    counts = {(1.0, 1.0): 90, (1.0, 0.0): 40, (0.0, 1.0): 70, (0.0, 0.0): 300}
    rows = [k for k, n in counts.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "prediction double, label double")
    got = {r.metric: r for r in me.error_bounds(table.repartition(5)).collect()}
    assert got == {r.metric: r for r in me.error_bounds(table).collect()}
    data, draw, values = np.array(rows), np.random.default_rng(7), defaultdict(list)
    for _ in range(4000):
        prediction, label = data[draw.integers(0, len(data), len(data))].T
        values["accuracy"].append((prediction == label).mean())
        values["precision"].append(label[prediction == 1].mean())
        values["recall"].append(prediction[label == 1].mean())
        values["rmse"].append(math.sqrt((prediction != label).mean()))
    for metric, drawn in values.items():
        assert np.allclose([got[metric].lower, got[metric].upper], np.quantile(drawn, [0.025, 0.975]), atol=0.3 * np.std(drawn))
    assert (got["accuracy"].value, got["precision"].rows, got["recall"].rows) == (0.78, 130, 160)
    none = {r.metric: tuple(r)[1:] for r in me.error_bounds(table.where("label = 0.0 and prediction = 0.0")).collect()}
    assert none["precision"] == (0, None, None, None) and none["accuracy"] == (300, 1.0, 1.0, 1.0)
    assert me.error_bounds(table.limit(0)).where("value is not null").count() == 0


def test_daily_weights_equal_full_fits(spark, scratch):
    draw, day = random.Random(3), dt.timedelta(days=1)
    text = lambda: " ".join(draw.choice(["trash", "sunny", "garden", "the", "glurb", "http://x", "zap"]) for _ in range(draw.randint(0, 4)))
    corpus = spark.createDataFrame([(text(),) for _ in range(20)] + [(None,)], "text string")
    notes = [(draw.randint(1, 25), text(), None, 1, T0 + day * draw.choice([0, 1, 1, 4]) + dt.timedelta(seconds=i)) for i in range(60)]
    first = {}
    for n in sorted(notes, key=lambda n: n[4]):
        first.setdefault(n[0], n)
    store = IdfStore(spark, f"{scratch}/store", ["the"], num_features=16)
    store.start(corpus)
    for k in (0, 1, 1, 4):  # the second day is added twice
        of_day = [n for n in notes if n[4].date() == (T0 + k * day).date()]
        store.add_annotated(spark.createDataFrame(of_day, ANNOTATION_SCHEMA))
    got = {(r.day, r.bucket): (r.documents, r.doc_freq, round(r.idf, 9)) for r in store.weights().collect()}
    expected = {}
    for date in {n[4].date() for n in first.values()}:
        posts = spark.createDataFrame([(n[1],) for n in first.values() if n[4].date() <= date], "text string")
        posts = posts.select(F.array_join(F.filter(F.split("text", " "), lambda w: ~w.startswith("http")), " ").alias("text"))
        rows = corpus.union(posts).withColumn("line_id", F.monotonically_increasing_id()).cache()
        counts = fe.hashed_term_counts(tm.filtered_words(rows, ["the"]), num_features=16)
        expected |= {(date, r.bucket): (rows.count(), r.doc_freq, round(r.idf, 9)) for r in fe.idf_weights(counts, rows.count()).collect()}
    assert got == expected


def test_only_a_model_that_is_not_worse_is_published(spark, train, scratch):
    root = f"{scratch}/models"
    good = tm.fit_text_model(train, [], num_features=64)
    bad = tm.fit_text_model(train.withColumn("label", 1 - F.col("label")), [], num_features=64)
    test = train.withColumn("source", F.lit("corpus"))
    first = ms.publish_model(spark, good, root, version=1)
    worse = tr.publish_if_not_worse(spark, bad, root, test, ("corpus", "none")).collect()
    assert ms.latest_model_path(spark, root) == first and [r.publish for r in worse] == [False, False]
    assert worse[0].published_only > worse[0].candidate_only and sum(worse[0][2:6]) == worse[0].rows == 600 and tuple(worse[1][1:6]) == (0,) * 5
    same = tr.publish_if_not_worse(spark, good, root, test, ("corpus",)).first()
    assert same.publish and same.both_correct + same.neither == 600 and ms.latest_model_path(spark, root) != first

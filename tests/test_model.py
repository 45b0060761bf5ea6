"""Training, tuning, saving and loading the text model on a small built corpus."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from postguard.plans import scoring as sc
from postguard.plans import text_model as tm
from postguard.plans import training as tr
from postguard.sources import models as ms
from postguard.streaming.classify import ModelSource, classify_stream, read_stream_verdicts
from postguard.streaming.source import post_stream
from postguard.sources.tables import POST_SCHEMA

STOP = ["the", "a", "is", "you"]
# Made-up vocabulary for the test: insult words mark the positive class.
BAD = ["idiot", "moron", "loser", "stupid", "trash"]
GOOD = ["lovely", "sunny", "friend", "coffee", "garden", "music", "thanks"]


def corpus(n: int = 240, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        positive = i % 3 == 0
        words = rnd.sample(GOOD, 2) + rnd.sample(BAD, 1) if positive else rnd.sample(GOOD, 3)
        rnd.shuffle(words)
        rows.append((i, " ".join(["the"] + words), 1.0 if positive else 0.0, (i // 3) % 3))
    return rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(corpus(), "line_id long, text string, label double, fold int")


@pytest.fixture(scope="module")
def model(rows):
    return tm.fit_text_model(rows, STOP, num_features=256, min_doc_freq=1, reg_param=0.001)


def test_model_separates_the_classes(model, rows):
    scored = sc.predict(model, rows)
    wrong = scored.filter(F.col("prediction") != F.col("label")).count()
    assert wrong == 0


def test_fitting_reads_the_texts_once(spark, rows):
    read = spark.sparkContext.accumulator(0)

    def seen(text: str) -> str:
        read.add(1)
        return text

    tm.fit_text_model(rows.withColumn("text", F.udf(seen)("text")), STOP, num_features=64, min_doc_freq=1)
    assert read.value == len(corpus())


def test_models_are_scored_together_as_by_themselves(rows):
    words = tm.filtered_words(rows, STOP)
    tf = tm.term_hasher(16).transform(words)
    data = tm.idf_stage(1).fit(tf).transform(tf).select("features", "label")
    models = [tm.logistic_regression(reg).fit(data) for reg in (0.001, 5.0)]
    alone = []
    for model in models:
        pairs = [(r.prediction, r.label) for r in model.transform(data).collect()]
        hits, flagged, positives = (sum(f(p, y) for p, y in pairs) for f in (lambda p, y: p * y, lambda p, y: p, lambda p, y: y))
        wrong = sum(p != y for p, y in pairs) / len(pairs)
        alone.append({"rmse": wrong ** 0.5, "accuracy": 1 - wrong, "f1": 2 * hits / (flagged + positives)})
    assert alone[0] != alone[1]
    assert [*map(pytest.approx, alone)] == tm._fold_scores(models, data)


def test_round_trip_gives_identical_predictions(model, rows, scratch):
    path = ms.save_model(model, f"{scratch}/model")
    ms.save_model(model, path)
    loaded = ms.load_model(path)
    a = sorted(sc.predict(model, rows).select("line_id", "probability", "prediction").collect())
    b = sorted(sc.predict(loaded, rows).select("line_id", "probability", "prediction").collect())
    assert a == b


def test_each_metric_picks_its_own_best_point():
    points = tm.grid_points()[:3]
    means = {"rmse": [0.3, 0.1, 0.1], "accuracy": [0.9, 0.8, 0.9], "f1": [0.1, 0.2, 0.3]}
    assert [points.index(tm.best_point(points, means, m)) for m in ("rmse", "accuracy", "f1")] == [1, 0, 2]


def test_metrics_are_compared_on_the_hold_out(rows):
    points = [tm.GridPoint(4, 256, 10.0, 0.9), tm.GridPoint(9, 256, 0.001, 0.0)]
    got = {r.metric: r for r in tr.compare_tuning_metrics(rows.drop("fold"), STOP, points, min_doc_freq=1).collect()}
    # Strong regularisation flags nothing; the other point separates the classes.
    assert {m: (r.grid_index, r.score, r.test_precision, r.test_recall) for m, r in got.items()} == {
        "rmse": (9, 0.0, 1.0, 1.0), "accuracy": (9, 1.0, 1.0, 1.0), "f1": (9, 1.0, 1.0, 1.0)}


def test_cross_validation_picks_lowest_mean_rmse(rows):
    points = tm.grid_points(num_features=(1, 256), reg_params=(0.001,), elastic_nets=(0.0,))
    result = tm.cross_validate(rows, STOP, points=points, parallelism=2, min_doc_freq=1)
    assert len(result.avg_rmse) == 2
    assert result.best == points[min(range(2), key=lambda i: (result.avg_rmse[i], i))]
    assert result.train_rows == 240
    assert result.avg_rmse[1] < result.avg_rmse[0]


def test_latest_published_model(spark, model, scratch):
    root = f"{scratch}/versions"
    assert ms.latest_model_path(spark, root) is None
    ms.publish_model(spark, model, root, version=1)
    newest = ms.publish_model(spark, model, root, version=2)
    assert ms.latest_model_path(spark, root) == newest


def test_stream_verdicts_equal_batch_verdicts(spark, model, scratch):
    t0 = dt.datetime(2024, 3, 1, 9, 0, 0)
    texts = ["you idiot loser here", "lovely sunny garden day", "naïve skip", None, "stupid trash talk now"]
    posts = [
        (i, t0, t0 + dt.timedelta(seconds=50 * i), i, None, t, "en", "web", None, [])
        for i, t in enumerate(texts * 4)
    ]
    feed = f"{scratch}/feed"
    for k in range(0, len(posts), 5):
        spark.createDataFrame(posts[k:k + 5], POST_SCHEMA).coalesce(1).write.parquet(f"{feed}/part={k:04d}")
    model_dir = ms.save_model(model, f"{scratch}/model")
    out, ck = f"{scratch}/verdicts", f"{scratch}/ck"
    first = classify_stream(post_stream(spark, feed), ModelSource(spark, model_dir), out, ck, num_batches=2)
    rest = classify_stream(post_stream(spark, feed), ModelSource(spark, model_dir), out, ck)
    assert first["windows"] + rest["windows"] == 16 and first["windows"] > 0
    streamed = sorted(read_stream_verdicts(spark, out).select("original", "result").collect())
    table = spark.createDataFrame(posts, POST_SCHEMA)
    batch = sorted(sc.classify_posts(model, table).select("original", "result").collect())
    assert streamed == batch
    assert len(batch) == 12


def test_flag_rates_by_source_match_brute_force(spark, model):
    t0 = dt.datetime(2024, 3, 1, 9, 0, 0)
    texts = ["you idiot loser here", "lovely sunny garden day", "naïve skip", None, "stupid trash talk now", ""]
    sources = ["bot", "bot", "web", None, None, "web"]
    posts = [
        (i, t0, t0, i, None, texts[i % 6], "en", sources[i % 6] if i % 7 else "bot", None, [])
        for i in range(60)
    ]
    table = spark.createDataFrame(posts, POST_SCHEMA)
    got = {r.source: (r.rows, r.scored, r.flagged, r.flag_rate) for r in sc.flag_rates_by(model, table, "source").collect()}
    verdicts = {r.post_id: r.result for r in sc.classify_posts(model, table, keep=("post_id",)).collect()}
    expected = {}
    for p in posts:
        rows, scored, flagged = expected.get(p[7], (0, 0, 0))
        flag = verdicts.get(p[0]) == "Hateful/Abusive"
        expected[p[7]] = (rows + 1, scored + (p[0] in verdicts), flagged + flag)
    expected = {k: (r, s, f, f / s if s else None) for k, (r, s, f) in expected.items()}
    assert got == expected

"""The live feed: JSON lines, sliding windows, late posts, fresh runs and daily models. All posts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postguard.plans import text_model as tm
from postguard.sources import models as ms
from postguard.sources.tables import ANNOTATION_SCHEMA, POST_SCHEMA
from postguard.streaming import reports as rp
from postguard.streaming.classify import ModelSource, classify_stream, read_stream_verdicts
from postguard.streaming.retrain import DailyModels, daily_fit, rows_known_at, training_reports
from postguard.streaming.sinks import read_batch_log
from postguard.streaming.source import ingest_lines, line_stream, post_stream

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def post(i, arrived, text="some made up words", tags=(), written=None):
    return (i, T0 + dt.timedelta(seconds=arrived if written is None else written), T0 + dt.timedelta(seconds=arrived), 1, None, text, "en", "web", None, list(tags))


def land(spark, feed, name, posts):
    spark.createDataFrame(posts, POST_SCHEMA).coalesce(1).write.parquet(f"{feed}/{name}")


def test_json_lines_are_rows_or_set_aside(spark, scratch):
    whole = [
        '{"post_id": 9007199254740993, "created_at": "2024-03-01T09:00:00.123456Z", "text": " a\\n\\"b\\" \\\\ \\u2028 ", "hashtags": ["x", null], "author": {}}',
        '{"post_id": 2, "other": 5}', "{}"]
    broken = ['{"post_id": 3, "text": "cut off"', "", "null", "[]", '"text"', '{"post_id": "words"}', "  ", "{\u2028"]
    lines = spark.createDataFrame([(v,) for v in whole + broken], "value string")
    lines.repartition(2).write.text(f"{scratch}/feed")
    run = lambda n=None: ingest_lines(line_stream(spark, f"{scratch}/feed"), f"{scratch}/rows", f"{scratch}/broken", f"{scratch}/ck", num_batches=n)
    assert (run(1), run(), run()) == (1, 1, 0)
    assert sorted(r.value for r in read_batch_log(spark, f"{scratch}/broken").collect()) == sorted(broken)
    rows = {r.post_id: r for r in read_batch_log(spark, f"{scratch}/rows").collect()}
    assert set(rows) == {9007199254740993, 2, None}
    first = rows[9007199254740993]
    assert first.text == ' a\n"b" \\ \u2028 ' and first.hashtags == ["x", None] and first.author.verified is None
    assert first.created_at.microsecond == 123456


@pytest.mark.parametrize("files", [1, 3])
def test_trending_hashtags_equal_counting_each_window(spark, scratch, files):
    draw = random.Random(5)
    flag = F.array_contains(F.split("clean", " "), "trash")
    rows = [
        post(i := draw.randint(1, 60), draw.randint(0, 9000), "some trash of mine now" if i % 3 else "naïve", draw.choice([["a"], ["b", "A", None], ["a", "b", "b"], []]))
        for _ in range(150)]
    rows.sort(key=lambda r: r[2])
    for k in range(files):
        land(spark, f"{scratch}/feed", f"{k}", rows[k::files])
    rp.run_to_log(post_stream(spark, f"{scratch}/feed"), rp.hashtag_pane_parts(flag), f"{scratch}/log", f"{scratch}/ck")
    got = rp.trending_hashtags(read_batch_log(spark, f"{scratch}/log"), length=1800, k=2).collect()
    seen = defaultdict(lambda: (set(), set()))
    for r in rows:
        pane = int((r[2] - dt.datetime(1970, 1, 1)).total_seconds()) // 300
        for tag in set(r[9]) - {None}:
            for w in range(pane - 5, pane + 1):
                seen[w, tag][0].add(r[0])
                if r[5] != "naïve":
                    seen[w, tag][1].add(r[0])
    expected = []
    for w in {w for w, _ in seen}:
        best = sorted((-len(flagged), tag, len(posts)) for (v, tag), (posts, flagged) in seen.items() if v == w and flagged)
        expected += [(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=300 * w), k, tag, n, -f) for k, (f, tag, n) in enumerate(best[:2], 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_closed_minutes_drop_late_posts_and_open_ones_wait(spark, scratch):
    land(spark, f"{scratch}/feed", "a", [post(1, 5), post(2, 10), post(3, 700, written=20), post(4, 705)])
    land(spark, f"{scratch}/feed", "b", [post(5, 800, written=30), post(6, 810, written=200)])  # post 5 is too late, post 6 isn't
    land(spark, f"{scratch}/feed", "c", [post(7, 900)])
    rp.run_to_log(post_stream(spark, f"{scratch}/feed"), rp.written_minute_parts, f"{scratch}/log", f"{scratch}/ck")
    got = rp.written_minute_counts(read_batch_log(spark, f"{scratch}/log")).collect()
    assert sorted(((r.window_start - T0).seconds, r.posts) for r in got) == [(0, 3), (180, 1)]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = spark.createDataFrame([("good day friends", 0.0), ("bad trash talk", 1.0)] * 5, "text string, label double")
    return {n: tm.fit_text_model(rows.withColumn("label", F.lit(n) * F.col("label")), ["the"], num_features=50) for n in (0.0, 1.0)}


def test_a_window_in_two_files_has_one_model_and_one_folder(spark, scratch, fitted):
    feed, model = f"{scratch}/feed", f"{scratch}/model"
    ms.save_model(fitted[0.0], model)
    land(spark, feed, "a", [post(1, 0, "bad trash talk now")])
    land(spark, feed, "b", [post(2, 30, "bad trash talk now"), post(3, 70, "bad trash talk now"), post(4, 130, "bad trash talk now")])
    land(spark, feed, "c", [post(5, 190, "bad trash talk now")])
    replace = lambda step: ms.save_model(fitted[1.0], model) if step == 0 else None
    run = classify_stream(post_stream(spark, feed), ModelSource(spark, model), f"{scratch}/out", f"{scratch}/ck", on_step=replace)
    got = read_stream_verdicts(spark, f"{scratch}/out").collect()
    assert run["windows"] == 4 and len(got) == 5
    places = defaultdict(set)
    for r in got:
        places[(r.window_start - T0).seconds].add((r.batch_id, r.result))
    # The model was replaced after the first step, and the stream took up the new one.
    assert places == {0: {(0, "Normal")}, 60: {(0, "Normal")}, 120: {(1, "Hateful/Abusive")}, 180: {(2, "Hateful/Abusive")}}


def test_only_a_fresh_run_replaces_earlier_verdicts(spark, scratch, fitted):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    models = ModelSource(spark, ms.save_model(fitted[1.0], f"{scratch}/model"))
    land(spark, feed, "a", [post(1, 0), post(2, 70), post(3, 140)])
    run = lambda ck, **how: classify_stream(post_stream(spark, feed), models, out, f"{scratch}/{ck}", **how)["windows"]
    count = lambda: read_stream_verdicts(spark, out).count()
    assert run("ck", num_windows=2) == 2 and count() == 2
    assert run("ck") == 1 and count() == 3
    assert run("other") == 3 and count() == 6
    assert run("ck", fresh=True, num_windows=1) == 1 and count() == 1
    assert run("ck") == 2 and count() == 3


def test_days_are_scored_by_what_was_known_before_them(spark, scratch):
    day = dt.timedelta(days=1)
    corpus = spark.createDataFrame([("good day friends", 0.0), ("bad trash talk", 1.0)] * 6, "text string, label double")
    notes = [(1, "lovely glurb", "Abusive ", 3, T0), (1, "lovely glurb", "normal", 3, T0 + day), (2, "x", None, 1, T0), (3, "late", "spam", 1, T0 + 3 * day)]
    notes += [(10 + i, "you glurb", "abusive", 3, T0) for i in range(9)]
    annotations = spark.createDataFrame(notes, ANNOTATION_SCHEMA)
    known = lambda d: {(r.text, r.label) for r in rows_known_at(corpus, annotations, d).where("annotated").collect()}
    assert known(T0.date()) == set()
    assert known((T0 + day).date()) == {("lovely glurb", 1.0), ("you glurb", 1.0)}
    assert known((T0 + 2 * day).date()) == {("lovely glurb", 0.0), ("you glurb", 1.0)}

    fit = daily_fit(corpus, annotations, ["the"], num_features=100)

    def fails_on_third_day(date):
        if date == (T0 + 2 * day).date():
            raise ValueError("made-up failure")
        return fit(date)

    land(spark, f"{scratch}/feed", "a", [post(1, 0, "glurb glurb now"), post(2, 86400, "glurb glurb now"), post(3, 2 * 86400, "glurb glurb now")])
    models = DailyModels(spark, f"{scratch}/models", fails_on_third_day)
    classify_stream(post_stream(spark, f"{scratch}/feed"), models, f"{scratch}/out", f"{scratch}/ck")
    got = {(r.window_start - T0).days: r.result for r in read_stream_verdicts(spark, f"{scratch}/out").collect()}
    assert got == {0: "Normal", 1: "Hateful/Abusive", 2: "Hateful/Abusive"}
    about = sorted(tuple(r) for r in training_reports(spark, f"{scratch}/models").collect())
    assert about == [(T0.date(), 0, 12), ((T0 + day).date(), 10, 22)]

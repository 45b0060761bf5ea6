"""Streams that stop after a number of arrival windows, and tables kept batch by batch."""

from __future__ import annotations

import datetime as dt

import pytest

from postguard.operators import posts as po
from postguard.plans import scoring as sc
from postguard.plans import text_model as tm
from postguard.sources import models as ms
from postguard.sources.tables import POST_SCHEMA
from postguard.streaming import reports as rp
from postguard.streaming.bounded import run_windows
from postguard.streaming.classify import ModelSource, classify_stream, read_stream_verdicts
from postguard.streaming.sinks import batch_log_writer, read_batch_log, write_batches
from postguard.streaming.source import post_stream

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def land(spark, feed: str, name: str, arrivals: dict[int, int], text: str = "some made up words") -> None:
    """One file of made-up posts: post id to seconds of arrival after ``T0``."""
    rows = [(i, T0, T0 + dt.timedelta(seconds=s), 1, None, text, "en", "web", None, []) for i, s in arrivals.items()]
    spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.parquet(f"{feed}/{name}")


def test_runs_take_whole_windows_however_files_cut_them(spark, scratch):
    feed, log, ck = f"{scratch}/feed", f"{scratch}/log", f"{scratch}/ck"
    land(spark, feed, "a", {1: 0, 2: 10})
    land(spark, feed, "b", {3: 20})  # the first window goes on in a second file
    land(spark, feed, "c", {4: 70, 5: 200})  # two windows in one file

    def next_window(n: int = 1) -> list[int]:
        before = set() if not runs else {r.post_id for r in read_batch_log(spark, log).collect()}
        runs.append(run_windows(post_stream(spark, feed), batch_log_writer(log), ck, n))
        after = [r.post_id for r in read_batch_log(spark, log).collect()]
        assert len(after) == len(set(after))
        return sorted(set(after) - before)

    runs: list[int] = []
    assert next_window() == [1, 2, 3]
    assert next_window() == [4]
    assert next_window() == [5]
    assert next_window() == []
    land(spark, feed, "d", {6: 30, 7: 300, 8: 400})  # post 6 is late for a window handled before
    assert next_window() == [6, 7]
    assert next_window(5) == [8]
    assert runs == [1, 1, 1, 0, 1, 1]


def test_failed_run_is_repeated_under_its_number(spark, scratch):
    feed, ck = f"{scratch}/feed", f"{scratch}/ck"
    land(spark, feed, "a", {1: 0, 2: 70})
    seen = []

    def fail(posts, run):
        seen.append((run, [r.post_id for r in posts.collect()]))
        if len(seen) == 1:
            raise OSError("made-up failure")

    with pytest.raises(OSError):
        run_windows(post_stream(spark, feed), fail, ck, 1)
    run_windows(post_stream(spark, feed), fail, ck, 1)
    assert seen == [(0, [1]), (0, [1])]


def test_at_least_one_window(spark, scratch):
    with pytest.raises(ValueError):
        run_windows(post_stream(spark, scratch), batch_log_writer(scratch), scratch, 0)


def test_feed_without_scorable_posts_gives_no_verdicts(spark, scratch):
    rows = spark.createDataFrame([("good day", 0.0), ("bad day", 1.0)] * 5, "text string, label double")
    model = ms.save_model(tm.fit_text_model(rows, ["the"], num_features=50), f"{scratch}/model")
    land(spark, f"{scratch}/feed", "a", {1: 0}, text="naïve")
    assert classify_stream(post_stream(spark, f"{scratch}/feed"), ModelSource(spark, model), f"{scratch}/out", f"{scratch}/ck", 1)["windows"] == 1
    assert read_stream_verdicts(spark, f"{scratch}/out").collect() == []


def test_first_deliveries_do_not_depend_on_batches(spark, scratch):
    feed, log = f"{scratch}/feed", f"{scratch}/log"
    land(spark, feed, "a", {1: 50, 2: 10})
    land(spark, feed, "b", {1: 20, 2: 90, 3: 95})
    rp.run_to_log(post_stream(spark, feed), po.first_deliveries, log, f"{scratch}/ck")
    first = {r.post_id: (r.arrived_at - T0).seconds for r in rp.merged_first_deliveries(spark, log).collect()}
    assert first == {1: 20, 2: 10, 3: 95}


def test_replayed_batch_leaves_the_verdict_table_unchanged(spark, scratch):
    verdicts = spark.createDataFrame(
        [(1, T0, "a", 0.1, "Normal", 1), (1, T0 + dt.timedelta(hours=1), "a", 0.1, "Normal", 2), (2, T0, "b", 0.9, "Hateful/Abusive", 1)],
        "post_id long, arrived_at timestamp, original string, probability double, result string, batch_id long")
    path = f"{scratch}/table"

    def table() -> list:
        return sorted(sc.verdict_table_view(sc.merged_verdicts(spark.read.parquet(path))).collect())

    write_batches(sc.batch_verdicts(verdicts.where("batch_id = 1")), path)
    write_batches(sc.batch_verdicts(verdicts.where("batch_id = 2")), path)
    once = table()
    write_batches(sc.batch_verdicts(verdicts.where("batch_id = 1")), path)
    assert table() == once and [(r.post_id, r.deliveries) for r in once] == [(1, 2), (2, 1)]


def test_only_what_scoring_needs_waits_for_the_next_window(spark, scratch):
    rows = spark.createDataFrame([("good day", 0.0), ("bad day", 1.0)] * 5, "text string, label double")
    model = ms.save_model(tm.fit_text_model(rows, ["the"], num_features=50), f"{scratch}/model")
    land(spark, f"{scratch}/feed", "a", {1: 0, 2: 70, 3: 140})
    classify_stream(post_stream(spark, f"{scratch}/feed"), ModelSource(spark, model), f"{scratch}/out", f"{scratch}/ck", 1)
    waiting = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/ck/run=0/waiting")
    assert waiting.columns == ["arrived_at", "text"] and waiting.count() == 2

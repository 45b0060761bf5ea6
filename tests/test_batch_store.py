"""Merging batches while others read, labels that arrive later, and chains of retweets. All posts are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from postguard.operators.spread import flagged_post_spread
from postguard.plans import scoring as sc
from postguard.sources.verdict_csv import CSV_OPTIONS, VERDICT_SCHEMA
from postguard.streaming.batch_store import BatchStore

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def test_every_finished_batch_is_read_once_whenever_batches_are_merged(spark, scratch):
    texts = [' outer blanks ', 'tab\tand\r\nline "break"', "back\\slash\\", "", "same", "same"]
    batch = lambda n: spark.createDataFrame([(f"{n}{t}" if t else t, "Normal") for t in texts], VERDICT_SCHEMA)
    store = BatchStore(spark, f"{scratch}/verdicts", VERDICT_SCHEMA, "csv", {**CSV_OPTIONS, "multiLine": "true"})
    expected: list[str] = []

    def check(rows=None):
        assert sorted(r.original for r in (rows or store.read()).collect()) == sorted(expected)

    check()
    assert not store.compact()
    for n in range(7):
        early = store.read()
        assert store.write(batch(n), n)
        if n % 3 == 2:
            assert store.compact() and not store.compact()
            assert not store.write(batch(n), n) and not store.write(batch(0), 0)
        check(early)
        expected += [f"{n}{t}" if t else t for t in texts]
        check()
    assert not os.path.exists(f"{scratch}/verdicts/batch_id=0")
    assert os.path.exists(f"{scratch}/verdicts/batch_id=3")

    # A compaction that broke off leaves a folder without the mark of a finished one.
    batch(9).write.csv(f"{scratch}/verdicts/merged_to=6")
    os.remove(f"{scratch}/verdicts/merged_to=6/_SUCCESS")
    check()
    later = BatchStore(spark, store.root, VERDICT_SCHEMA, "csv", store.options)
    assert later.compact()
    check()
    assert f"{store.root}/batch_id=6" in later.replaced_folders() and f"{store.root}/merged_to=6" not in later.replaced_folders()


def test_compacted_keyed_table_has_one_row_per_key(spark, scratch):
    verdicts = spark.createDataFrame(
        [(1, T0, "a", 0.1, "Normal", 1), (1, T0 + dt.timedelta(hours=1), "a", 0.9, "Hateful/Abusive", 2), (2, T0, "b", 0.9, "Hateful/Abusive", 1)],
        "post_id long, arrived_at timestamp, original string, probability double, result string, batch_id long")
    rows = sc.batch_verdicts(verdicts)
    table = BatchStore(spark, f"{scratch}/table", rows.drop("batch_id").schema, merge=sc.merged_verdicts)
    view = lambda: sorted(sc.verdict_table_view(table.read()).collect())
    for n in (1, 2):
        table.write(rows.where(F.col("batch_id") == n), n, split_by="batch_id")
    before = view()
    assert [(r.post_id, r.deliveries, r.result) for r in before] == [(1, 2, "Hateful/Abusive"), (2, 1, "Hateful/Abusive")]
    table.compact()
    assert view() == before and spark.read.parquet(f"{scratch}/table/merged_to=2").count() == 2


def test_spread_equals_a_walk_over_the_retweets(spark):
    rng = random.Random(5)
    # A long chain, a star, a circle with a tail, random trees, and a source that isn't in the feed.
    parents = {i: i - 1 for i in range(2, 12)} | {i: 20 for i in range(21, 30)} | {30: 32, 31: 30, 32: 31, 33: 32, 34: 33}
    parents |= {i: rng.randrange(40, i) for i in range(41, 70)} | {70: 999, 71: 70, 72: 72}
    ids = sorted(set(parents) | {1, 20, 40})
    rows = [(i, T0, i % 4, parents.get(i), i % 3 != 0) for i in ids]
    rows += [(i, T0 + dt.timedelta(hours=1), 99, None, False) for i in ids[::5]]
    got = {r.post_id: tuple(r)[1:] for r in flagged_post_spread(spark.createDataFrame(
        rows, "post_id long, arrived_at timestamp, user_id long, retweet_of long, flagged boolean")).collect()}

    expected = {}
    for source in (i for i in ids if i % 3):
        steps, edge = {source: 0}, [source]
        while edge:
            edge = [i for i in ids if parents.get(i) in edge and i not in steps]
            depth = max(steps.values()) + 1
            steps |= {i: depth for i in edge}
        del steps[source]
        if steps:
            expected[source] = (sum(d == 1 for d in steps.values()), len(steps), len({i % 4 for i in steps}), max(steps.values()))
    assert got == expected

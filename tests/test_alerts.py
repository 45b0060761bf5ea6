"""Alerts on accounts whose flagged posts pile up, against a plain walk through them. All posts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postguard.sources.tables import POST_SCHEMA
from postguard.streaming import alerts
from postguard.streaming.sinks import read_batch_log
from postguard.streaming.source import post_stream

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def alerts_of(posts: list[tuple[int, int, int]]) -> set[tuple]:
    """Account, number, time and posts of each alert, for three flagged posts within an hour."""
    first = {}
    for minute, post_id, user in sorted(posts):
        first.setdefault(post_id, (minute, post_id, user))
    found, free, number = set(), defaultdict(list), defaultdict(int)
    for minute, post_id, user in sorted(first.values()):
        free[user].append((minute, post_id))
        last = free[user][-3:]
        if len(last) == 3 and minute - last[0][0] <= 60:
            number[user] += 1
            found.add((user, number[user], minute, tuple(i for _, i in last)))
            free[user] = []
    return found


@pytest.mark.parametrize("files", [1, 4])
def test_alerts_survive_restarts_and_redeliveries(spark, scratch, files):
    draw, flag = random.Random(files), F.array_contains(F.split("clean", " "), "trash")
    # One account sends half of all posts; a fifth of the posts come again, some of them under another account.
    posts = [(draw.randint(0, 900), i, draw.choice([1, 1, 1, 2, 3, 4])) for i in range(80)]
    posts += [(m + draw.randint(0, 300), i, draw.choice([u, u, 5])) for m, i, u in draw.sample(posts, 16)]
    harmless = [(draw.randint(0, 900), 100 + i, 1) for i in range(30)]
    row = lambda p, text: (p[1], T0, T0 + dt.timedelta(minutes=p[0]), p[2], None, text, "en", "web", None, [])
    rows = [row(p, "some trash of mine now") for p in posts] + [row(p, "some kind words of mine") for p in harmless]
    rows += [(200 + i, T0, T0, None, None, "some trash of mine now", "en", "web", None, []) for i in range(4)]
    for k in range(files):  # each run finds one more file, and goes on from the last one
        part = [r for r in rows if k * 1200 // files <= (r[2] - T0).seconds // 60 < (k + 1) * 1200 // files + (k == files - 1)]
        spark.createDataFrame(part, POST_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{k}")
        stream = alerts.repeat_offender_alerts(post_stream(spark, f"{scratch}/feed"), flag, hours=1)
        alerts.follow_alerts(stream, f"{scratch}/log", f"{scratch}/ck").awaitTermination()
    got = [(r.user_id, r.alert, round((r.alerted_at - T0).total_seconds() / 60), tuple(r.post_ids)) for r in read_batch_log(spark, f"{scratch}/log").collect()]
    assert len(got) == len(set(got)) and set(got) == alerts_of(posts) and len(got) > 10


def test_posts_are_in_one_alert_at_most():
    raised, waiting = alerts.pile_ups([(0, 1)], [(5, 2), (11, 3), (12, 4), (13, 5), (14, 6)], 3, 10)
    assert raised == [[(5, 2), (11, 3), (12, 4)]] and waiting == [(13, 5), (14, 6)]
    assert alerts.pile_ups([], [(1, 1), (2, 2)], 1, 0) == ([[(1, 1)], [(2, 2)]], [])

"""Post and annotation operators on small built tables with repeated keys and nulls."""

from __future__ import annotations

import datetime as dt
from postguard.operators import posts as po
from postguard.plans import scoring as sc

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


# Made-up feed rows: post 1 is delivered three times (two exact copies),
# post 3 has NULL text, post 4 non-ASCII text, post 5 empty text.
POSTS = [
    (1, at(0), at(10), 7, "first words here"),
    (1, at(0), at(400), 7, "first words here"),
    (1, at(0), at(400), 7, "first words here"),
    (2, at(5), at(5), 8, "@bob hi there friend"),
    (3, at(6), at(900), 9, None),
    (4, at(7), at(8), 9, "naïve text"),
    (5, at(9), at(301.5), None, ""),
]


def _posts(spark):
    return spark.createDataFrame(
        POSTS, "post_id long, created_at timestamp, arrived_at timestamp, user_id long, text string"
    ).withColumn("lang", po.F.lit("en"))


def test_first_deliveries_one_row_per_post(spark):
    rows = {r.post_id: r for r in po.first_deliveries(_posts(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    for pid, created, arrived, user, text in POSTS:
        first = min(a for p, _, a, _, _ in POSTS if p == pid)
        assert rows[pid].arrived_at == first
    assert rows[5].user_id is None and rows[3].text is None


def test_late_arrivals_strictly_over_limit(spark):
    got = sorted((r.post_id, r.lag_seconds) for r in po.late_arrivals(_posts(spark)).collect())
    expected = sorted(
        (p, (a - c).total_seconds()) for p, c, a, _, _ in POSTS if (a - c).total_seconds() > 300
    )
    assert got == expected


def test_skipped_and_scorable_partition_the_feed(spark):
    posts = _posts(spark)
    skipped = {r.post_id: r.reason for r in po.skipped_posts(posts).collect()}
    assert skipped == {3: "no_text", 4: "non_ascii", 5: "no_text"}
    assert po.scorable_posts(posts).count() + len(skipped) == len(POSTS)


def test_scoring_rows_clean_text(spark):
    rows = po.scoring_rows(_posts(spark)).collect()
    assert {(r.post_id, r.clean) for r in rows} == {(1, "first words"), (2, "hi there")}
    assert all(r.label == -1.0 for r in rows)


def test_verdict_table_replay_is_idempotent(spark):
    verdicts = spark.createDataFrame(
        [(1, at(10), "a", 0.9, "Hateful/Abusive", 0), (1, at(400), "a", 0.2, "Normal", 1),
         (2, at(5), "b", 0.1, "Normal", 1), (2, at(5), "b", 0.1, "Normal", 1)],
        "post_id long, arrived_at timestamp, original string, probability double, result string, batch_id long",
    )
    once = sc.verdict_updates(verdicts)
    twice = sc.merge_verdict_tables(once, sc.verdict_updates(verdicts.filter("batch_id = 1")))
    view = lambda t: sorted(sc.verdict_table_view(t).collect())
    assert view(once) == view(twice)
    rows = {r.post_id: r for r in sc.verdict_table_view(once).collect()}
    assert rows[1].result == "Normal" and rows[1].deliveries == 2
    assert rows[2].deliveries == 2


# Made-up annotations: post 10 is relabelled, post 11 has a copy row and a
# NULL class, classes differ in case and blanks.
ANNOTATIONS = [
    (10, "t", " Normal ", 3, at(0)),
    (10, "t", "ABUSIVE", 2, at(60)),
    (11, "u", "spam", 1, at(0)),
    (11, "u", "spam", 1, at(0)),
    (11, "u", None, None, at(30)),
]


def _annotations(spark):
    return spark.createDataFrame(
        ANNOTATIONS, "post_id long, text string, class string, votes int, annotated_at timestamp"
    )

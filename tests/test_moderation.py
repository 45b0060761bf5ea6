"""Reports for moderators: targets of abuse, thresholds, doubtful posts and explained flags."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from postguard.functions import text as tx
from postguard.operators import metrics as me
from postguard.operators import posts as po
from postguard.plans import scoring as sc
from postguard.plans import text_model as tm

DAY = dt.datetime(2024, 1, 1)
# Posts made up for the test; the last word of a post is not scored.
POSTS = [
    (1, DAY, 10, "@Ann you idiot idiot x"), (1, DAY, 10, "@Ann you idiot idiot x"), (2, DAY, 11, "RT @bob: idiot @ann x"),
    (3, DAY, 11, "lovely garden @ann x"), (4, DAY, 12, "idiot lovely mail me@ann.example x"), (5, DAY, 12, "IDIOT LOVELY mail x"),
    (6, DAY, 12, None), (7, DAY, 12, ""), (8, DAY, 12, "é idiot @ann x"),
]


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(POSTS, "post_id long, arrived_at timestamp, user_id long, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [("idiot you", 1.0), ("idiot mail", 1.0), ("lovely garden", 0.0), ("lovely mail", 0.0)] * 5
    return tm.fit_text_model(
        spark.createDataFrame(rows, "text string, label double"), ["you"], num_features=512, min_doc_freq=1, reg_param=0.01)


@pytest.mark.parametrize(("text", "names"), [
    ("@Ann and @ann, (@Bob_1)", ["ann", "bob_1"]), (" \n rT @ann: hi @ann", ["ann"]), ("RT @ann@bob", []), ("RT  @ann", ["ann"]),
    ("me@host.example a.@b -@c", []), ("@@ann @ @é", ["ann"]), ("start @x@y", ["x"]), ("", []), (None, None),
])
def test_mentioned_accounts(spark, text, names):
    row = spark.createDataFrame([(text,)], "text string").select(tx.mentioned_accounts("text")).first()
    assert row[0] == names


def test_targets_of_flagged_posts(posts):
    flagged = po.with_flag(posts, tx.lexicon_flag("clean", ["idiot"]))
    assert [tuple(r) for r in po.targeted_accounts(flagged).collect()] == [("ann", 3, 2, 2)]


def test_threshold_report(spark):
    rows = spark.createDataFrame([(1.0, 0.9), (1.0, 0.5), (0.0, 0.6), (0.0, 0.1)], "label double, probability double")
    got = [tuple(r) for r in me.threshold_report(rows, steps=4).collect()]
    assert got == [(0.25, 2, 3, 2, 2 / 3, 1.0), (0.5, 2, 2, 1, 0.5, 0.5), (0.75, 2, 1, 1, 1.0, 0.5)]
    none = me.threshold_report(rows.limit(0)).collect()
    assert len(none) == 19 and {tuple(r)[1:] for r in none} == {(0, 0, 0, None, None)}


def test_least_certain_texts_leave_out_annotated_posts(spark, posts, model):
    got = sc.least_certain_texts(model, posts, spark.createDataFrame([(3, None)], "post_id long, class string")).collect()
    scores = {r.post_id: r.probability for r in sc.classify_posts(model, posts).collect()}
    # An empty text is a text like any other; posts 1 and 2 and posts 4 and 5 may share a clean text.
    assert 3 not in {r.post_id for r in got} and len({r.clean for r in got}) == len(got)
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert [abs(r.probability - 0.5) for r in got] == sorted(abs(r.probability - 0.5) for r in got)
    assert all(r.probability == pytest.approx(scores[r.post_id]) for r in got)


def test_contributions_add_up_to_the_log_odds(posts, model):
    got = sc.flag_explanations(model, posts).collect()
    flagged = {r.post_id for r in sc.classify_posts(model, posts).filter(F.col("prediction") == 1.0).collect()}
    assert {1, 2} <= {r.post_id for r in got} <= flagged
    assert [(r.word, r["count"]) for r in got if r.post_id == 1] == [("idiot", 2)]
    for post in {r.post_id for r in got}:
        words = [r for r in got if r.post_id == post]
        p = words[0].probability
        assert words[0].intercept + sum(r.contribution for r in words) == pytest.approx(math.log(p / (1 - p)))

"""Long-form features against Spark ML's own vectors and brute-force counts."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array

from postguard.functions.vectors import explode_sparse
from postguard.operators import features as fe
from postguard.operators import splits
from postguard.plans import text_model as tm

# Made-up training rows for the test; some repeat, one is empty, one is NULL.
ROWS = [
    (1, "you are a total idiot", "abusive", 1.0),
    (2, "have a nice day", "normal", 0.0),
    (3, "idiot idiot idiot", "abusive", 1.0),
    (4, "", "normal", 0.0),
    (5, None, "spam", 0.0),
    (6, "have a nice day", "normal", 0.0),
    (7, "THE Day is NICE", "normal", 0.0),
    (8, "buy cheap pills now now", "spam", 0.0),
]
STOP = ["a", "the", "is", "are"]
WIDTH = 16


def _rows(spark):
    return spark.createDataFrame(ROWS, "line_id long, text string, type string, label double")


def _filtered(text):
    words = (text or "").lower().split()
    return [w for w in words if w not in STOP]


def test_hashed_counts_match_brute_force(spark):
    filtered = fe.remove_stop_words(_rows(spark), STOP)
    got = {(r.line_id, r.bucket): r["count"] for r in fe.hashed_term_counts(filtered, num_features=WIDTH).collect()}
    hasher = HashingTF(numFeatures=WIDTH)
    expected = Counter()
    for line_id, text, _, _ in ROWS:
        for w in _filtered(text):
            expected[(line_id, hasher.indexOf(w))] += 1.0
    assert got == dict(expected)


def test_idf_and_tfidf_match_spark_ml(spark):
    rows = _rows(spark)
    filtered = fe.remove_stop_words(rows, STOP)
    counts = fe.hashed_term_counts(filtered, num_features=WIDTH)
    weights = fe.idf_weights(counts, documents=len(ROWS), min_doc_freq=2)
    tfidf = {(r.line_id, r.bucket): r.weight for r in fe.tfidf_features(counts, weights).collect()}

    tf = tm.term_hasher(WIDTH).transform(filtered)
    model = tm.idf_stage(2).fit(tf)
    dense = model.transform(tf).select("line_id", vector_to_array("features").alias("v")).collect()
    expected = {(r.line_id, b): v for r in dense for b, v in enumerate(r.v) if (r.line_id, b) in tfidf}
    assert tfidf.keys() == expected.keys()
    for key, v in expected.items():
        assert math.isclose(tfidf[key], v, rel_tol=1e-9, abs_tol=1e-12)
    idf = {r.bucket: r.idf for r in weights.collect()}
    for b, v in enumerate(model.idf.toArray()):
        if b in idf:
            assert math.isclose(idf[b], v, rel_tol=1e-9, abs_tol=1e-12)


def test_explode_sparse_keeps_explicit_zeros_and_skips_empty(spark):
    df = spark.createDataFrame([(1, ["x"]), (2, []), (3, ["x", "y", "x"])], "k long, w array<string>")
    tf = HashingTF(numFeatures=4, inputCol="w", outputCol="v").transform(df)
    rows = explode_sparse(tf, ["k"], "v", "bucket", "value").collect()
    assert {r.k for r in rows} == {1, 3}
    assert sum(r.value for r in rows if r.k == 3) == 3.0


def test_hash_collision_report_brute_force(spark):
    filtered = fe.remove_stop_words(_rows(spark), STOP)
    got = {r.bucket: (list(r.words), r.rows) for r in fe.hash_collision_report(filtered, num_features=4).collect()}
    hasher = HashingTF(numFeatures=4)
    by_bucket: dict[int, set] = {}
    for _, text, _, _ in ROWS:
        for w in _filtered(text):
            by_bucket.setdefault(hasher.indexOf(w), set()).add(w)
    expected = {}
    for b, words in by_bucket.items():
        if len(words) >= 2:
            rows = sum(1 for _, text, _, _ in ROWS if set(_filtered(text)) & words)
            expected[b] = (sorted(words), rows)
    assert got == expected


def test_hash_split_is_stable_and_complete(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "line_id")
    a = splits.hash_holdout_split(df).select("line_id", "part", "fold")
    b = splits.hash_holdout_split(df.repartition(7)).select("line_id", "part", "fold")
    assert sorted(a.collect()) == sorted(b.collect())
    parts = Counter(r.part for r in a.collect())
    assert sum(parts.values()) == 2000
    assert 100 < parts["test"] < 300
    assert a.filter("part = 'train' AND fold IS NULL").count() == 0
    assert a.filter("part = 'test' AND fold IS NOT NULL").count() == 0

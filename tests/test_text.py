"""Text cleaning expressions against plain-Python versions of the same rules."""

from __future__ import annotations

import re

import pytest

from postguard.functions import text as tx

# Small texts built for the test, with the awkward cases: empty and NULL text,
# tabs and line breaks, digits and punctuation at token edges, mentions inside
# e-mail addresses, links, retweet markers, emoji and accented letters.
TEXTS = [
    None,
    "",
    "   ",
    "Hello World",
    "RT @some_user: you are AWFUL!!! http://t.co/x1",
    "x",
    "a1b 2c3 ...dots... --",
    "tab\tsep\r\nline\fend",
    "mail me at foo@bar_baz.com now",
    "emoji 😀 only😀 ok",
    "café naïve résumé",
    "@only",
    "trailing class abusive",
    "12345 !!! ???",
]


def py_tokens(text):
    if text is None:
        return []
    return re.findall(tx.TOKEN_PATTERN, text.lower())


def py_strip_mentions(text):
    return None if text is None else re.sub(tx.MENTION_PATTERN, "", text)


def py_scorable(text):
    return text is not None and len(text) > 0 and all(ord(c) < 128 for c in text)


def py_clean(text, drop_last):
    toks = py_tokens(py_strip_mentions(text))
    if drop_last:
        toks = toks[:-1]
    return " ".join(t for t in toks if not t.startswith(tx.NOISE_PREFIXES))


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id long, text string")


def test_tokens(texts):
    got = {r.id: list(r.t) for r in texts.select("id", tx.tokens("text").alias("t")).collect()}
    assert got == {i: py_tokens(t) for i, t in enumerate(TEXTS)}


def test_strip_mentions(texts):
    got = {r.id: r.s for r in texts.select("id", tx.strip_mentions("text").alias("s")).collect()}
    assert got == {i: py_strip_mentions(t) for i, t in enumerate(TEXTS)}


def test_is_scorable_never_null(texts):
    got = {r.id: r.s for r in texts.select("id", tx.is_scorable("text").alias("s")).collect()}
    assert got == {i: py_scorable(t) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("drop_last", [True, False])
def test_clean_post(texts, drop_last):
    rows = texts.select("id", tx.clean_post("text", drop_last).alias("c")).collect()
    assert {r.id: r.c for r in rows} == {i: py_clean(t, drop_last) for i, t in enumerate(TEXTS)}


def test_body_and_last_token(spark):
    df = spark.createDataFrame([([],), (["a"],), (["a", "b", "c"],)], "t array<string>")
    rows = df.select(tx.body("t").alias("b"), tx.last_token("t").alias("l")).collect()
    assert [(list(r.b), r.l) for r in rows] == [([], None), ([], "a"), (["a", "b"], "c")]


def test_stringify_keeps_null_items(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "t array<string>")
    assert [r.s for r in df.select(tx.stringify("t").alias("s")).collect()] == ["[a,null,b]", "[]", None]


def test_label_and_verdict(spark):
    df = spark.createDataFrame(
        [("abusive", 1.0), ("hateful", 0.0), ("normal", 1.0), (None, None), ("Abusive", 0.5)],
        "kind string, prediction double",
    )
    rows = df.select(tx.label_of("kind").alias("l"), tx.verdict("prediction").alias("v")).collect()
    assert [(r.l, r.v) for r in rows] == [
        (1.0, tx.FLAGGED), (1.0, tx.NORMAL), (0.0, tx.FLAGGED), (0.0, tx.NORMAL), (0.0, tx.NORMAL),
    ]


def test_split_words_matches_whitespace_split(texts):
    rows = texts.select("id", tx.split_words("text").alias("w")).collect()
    expected = {i: (t or "").lower().split() for i, t in enumerate(TEXTS)}
    assert {r.id: list(r.w) for r in rows} == expected

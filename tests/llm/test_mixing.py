"""Mixes of sources: targets, quotas, and what ends up in the shards. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from postguard.llm import mixing


def test_targets_share_what_small_sources_cannot_give():
    assert mixing.target_words([100, 100, 100], [2, 1, 1], 200) == [100, 50, 50]
    assert mixing.target_words([10, 100, 300], [5, 2, 1], 410 * 1.5) == [20, 200, 395]
    assert mixing.target_words([0, 50], [5, 1], 75) == [0, 75]
    assert mixing.target_words([0, 0], [5, 1], 0) == [0, 0]
    assert mixing.target_words([], [], 0) == []


def test_quotas_are_dealt_out_whole_and_evenly():
    quotas = np.array([1000, 0, 37, 5000, 1])
    dealt = mixing.shard_quotas(quotas, 7, 3)
    assert (dealt >= 0).all() and dealt.sum(axis=1).tolist() == quotas.tolist()
    assert np.ptp(dealt.sum(axis=0)) <= 1


def mixed(spark, rows, targets, path):
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], "doc_id long, source string, text string, size long, bin string").repartition(4)
    texts = mixing.text_sizes(docs)
    sizes = mixing.source_sizes(texts)
    mixing.write_mix(docs, texts, {s: targets[s] * sizes[s] for s in sizes}, path)
    return spark.read.parquet(path).collect(), sizes


def test_mix_takes_its_targets_and_keeps_texts_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 20_000)
    draw = random.Random(4)
    sources = ["web", "web", "web", "code", None, ""]
    rows = [(i, draw.choice(sources), "".join(draw.choice(["añb", "c", "\U0001F600"]) + draw.choice([" ", "\n ", "\t"]) for _ in range(draw.choice([0, 1, 30, 400]))))
            for i in range(700)]
    rows += [(900, "web", None), (901, "code", " \n"), (902, "web", "  long " * 30_000), (None, "code", "no id"), *rows[:20]]
    targets = {"web": 0.7, "code": 2.0, None: 1.3, "": 0.0}
    got, sizes = mixed(spark, rows, targets, scratch + "/a")
    again, _ = mixed(spark, rows[::-1], targets, scratch + "/b")
    assert sorted(map(str, got)) == sorted(map(str, again))
    taken = Counter()
    for r in got:
        taken[r.source] += r.n_words
        assert len(r.text.split()) == r.n_words
    for source, size in sizes.items():
        assert abs(taken[source] - targets[source] * size) <= mixing.BLOCK_WORDS
    assert len({r.shard for r in got}) > 3
    # Everything from "code" is taken twice, so its pieces give back each text two times.
    pieces = defaultdict(set)
    for r in got:
        if r.source == "code":
            pieces[r.doc_id].add((r.first_word, r.text))
    texts = {i: t for i, s, t in rows if s == "code" and (t or "").split()}
    once = [i for i, n in Counter(i for i, s, t in rows if i in texts).items() if n == 1]
    assert {i: "".join(t for _, t in sorted(pieces[i])) for i in once} == {i: texts[i] for i in once}


def test_no_documents(spark, scratch):
    assert mixed(spark, [], {}, scratch + "/a")[0] == []
    assert mixed(spark, [(1, "web", None)], {"web": 1.5}, scratch + "/b")[0] == []

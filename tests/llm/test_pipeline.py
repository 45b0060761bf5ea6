"""The whole pipeline on a small corpus with known faults. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from postguard.llm import byte_bpe

SCHEMA = "doc_id long, text string, component_id string, source string"


def test_only_clean_documents_are_left(spark, scratch):
    draw = random.Random(3)
    words = {kind: ["".join(draw.choice(letters) for _ in range(6)) for _ in range(400)] for kind, letters in (("good", "abcdefg"), ("bad", "tuvwxyz"))}
    text = lambda kind, n=150: " ".join(draw.choice(words[kind]) for _ in range(n))
    good, bad = {i: text("good") for i in range(60)}, {i: text("bad") for i in range(100, 160)}
    item, passage = text("good", 60), text("good", 30)
    rows = [*good.items(), *bad.items(), (200, good[5]), (201, good[6] + " end"), (202, f"{text('good')} {item}"), (5, good[5])]
    rows += [(203, f"{text('good')} {passage}"), (204, f"{text('good')} {passage}"), (205, None), (206, ""), (None, text("good"))]
    labels = [(i, int(i < 100)) for i in (*good, *bad)]
    folder = f"{scratch}/tables"
    spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    encoding = byte_bpe.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    left = [(r.doc_id, encoding.decode(np.frombuffer(r.ids, "<u4").tolist())) for r in corpus_pipeline.run(spark, folder).collect()]
    left = {i: t for i, t in left if i not in (205, 206)}  # texts without words may go either way
    assert set(left) == {*good, 203, 204, None}
    assert all(left[i] == t for i, t in good.items())
    assert passage in left[203] and passage not in left[204] and left[204]

    none = spark.createDataFrame([], SCHEMA + ", n_chars int")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0

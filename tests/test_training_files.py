"""Training from plain text files, publishing a version, splits and stop-word lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postguard.operators.splits import random_holdout_split
from postguard.plans import jobs
from postguard.plans.text_model import GridPoint, grid_points
from postguard.plans.training import train_from_text_files
from postguard.session import shared_dir
from postguard.sources.models import latest_model_path
from postguard.sources.tables import stop_word_list


def test_text_files_give_a_published_model(spark, scratch):
    # Labelled lines made up for this test.
    lines = [f"what a lovely day {i}x in the park\tnormal\t3" for i in range(60)] + [f"you utter trash clown {i}y go away\tabusive\t4" for i in range(60)]
    spark.createDataFrame([(v,) for v in lines * 3], "value string").write.text(f"{scratch}/corpus")
    spark.createDataFrame([("The",), ("a",), ("",)], "value string").write.text(f"{scratch}/stop")
    points: list[GridPoint] = grid_points()[-1:]
    row = train_from_text_files(
        spark, f"{scratch}/corpus", f"{scratch}/stop", f"{scratch}/models", f"{scratch}/work", points=points, versioned=True).first()
    assert row.train_rows + row.test_rows == 360 and row.test_rows % 3 == 0
    assert row.num_features == points[0].num_features and row.correct == row.test_rows
    assert latest_model_path(spark, f"{scratch}/models") is not None
    assert latest_model_path(spark, f"{scratch}/nothing") is None


@pytest.mark.parametrize("job", [jobs.training_rows, jobs.quarantine_corpus_lines])
def test_corpus_tables_are_written(spark, data_root, job):
    files = job(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and all(shared_dir(spark).removeprefix("file:") in f for f in files)


def test_three_parts_have_their_sizes(spark):
    parts = random_holdout_split(spark.range(20000), (60, 20, 20), names=("a", "b", "c")).groupBy("part").count().collect()
    assert all(abs(r["count"] / 20000 - {"a": 0.6}.get(r["part"], 0.2)) < 0.02 for r in parts) and len(parts) == 3


def test_long_stop_word_lists_with_repeats(spark):
    words = spark.range(240_000).select(F.concat(F.lit("W"), (F.col("id") % 120_000).cast("string")).alias("word"))
    assert len(stop_word_list(words)) == 120_000

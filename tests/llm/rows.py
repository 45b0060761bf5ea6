"""Small tables for the tests of the training-data operators. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, component_id string, spots string, ids string"


def docs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A documents table with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(3)


def passages(seed: int, count: int) -> list[tuple[int, str]]:
    """Texts put together from shared passages, with very repetitive ones among them."""
    draw = random.Random(seed)
    parts = ["".join(draw.choice("abcdé \n") for _ in range(draw.randint(90, 300))) for _ in range(9)]
    rows = []
    for i in range(count):
        text = "".join(draw.choice(parts)[draw.randint(0, 60):] for _ in range(draw.randint(0, 4)))
        rows.append((i, text + "ab" * draw.choice([0, 0, 0, 120])))
    return rows


ODD = [(None, "one two three four five"), (7, None), (8, ""), (9, " \n\t"), (7, None), (10, "Ab " * 4000), (11, "Ab " * 4000)]

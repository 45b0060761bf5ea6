"""Connected components of a link table that may hold very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postguard.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; nulls, self-links and repeats are
    ignored. Returns ``node`` and ``component`` for every node that is not itself
    the smallest of its component. Large-star and small-star steps alternate until
    nothing changes, so a task only ever holds links, never a whole component.
    """
    shared_dir(links.sparkSession)  # makes sure a checkpoint folder is set
    arcs = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("a is not null and b is not null and node > root")
        .distinct()
        .checkpoint()  # the links are costly to find, and every step reads them twice
    )
    seen = None
    while True:
        arcs = _small_star(_large_star(arcs)).checkpoint()
        state = arcs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            return arcs.select("node", F.col("root").alias("component"))
        seen = state


def _large_star(arcs: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest neighbour."""
    both = arcs.union(arcs.select("root", "node")).toDF("node", "other")
    low = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.join(low, "node").where("other > node")
        .select(F.col("other").alias("node"), F.least("node", "low").alias("root"))
        .distinct()
    )


def _small_star(arcs: DataFrame) -> DataFrame:
    """Hang every smaller neighbour of a node, and the node, on the smallest one."""
    low = arcs.groupBy("node").agg(F.min("root").alias("low"))
    moved = arcs.join(low, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(low).distinct()

"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it if it lies within a cap around it. Directions
are sums of one short random direction from each of three blocks of coordinates, so a
vector finds all filters that it passes from a few inner products. Similar vectors pass
common filters. Those that do are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postguard.llm.buckets import compare_in_buckets, spanning_roots
from postguard.llm.components import components
from postguard.session import work_dir

SIMILARITY = 0.9
#: Vectors expected to pass a filter.
BUCKET_ROWS = 2
#: Pairs at exactly the least similarity that a plan is tried on, and how many may pass no common filter.
TRIALS, MISSED = 2000, 10
BLOCKS = 3
#: Most sums of two inner products that are held at a time.
_CELLS = 1 << 21


@dataclass(frozen=True)
class CapPlan:
    """Caps hold vectors whose inner product with the filter is at least ``least``."""

    least: float
    directions: int
    codes: int


def cap_plan(vectors: int, size: int, similarity: float = SIMILARITY) -> CapPlan:
    """Caps that shrink as vectors get more, so that buckets stay small.

    A code has enough directions for a pair of the least similarity to share about one of
    its filters. Independent codes are added until such pairs meet, as tried on random ones.
    """
    draw, normal = np.random.default_rng(0), NormalDist()
    one, other = draw.standard_normal((2, TRIALS, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    other = similarity * one + math.sqrt(1 - similarity**2) * other
    height = normal.inv_cdf(1 - min(BUCKET_ROWS / max(vectors, 1), 0.05))
    while True:
        x = np.linspace(height, height + 8, 1000)
        tail = np.array([1 - normal.cdf((height - similarity * v) / math.sqrt(1 - similarity**2)) for v in x])
        both = float((np.exp(-x * x / 2) / math.sqrt(2 * math.pi) * tail).sum() * (x[1] - x[0]))
        least, count, apart = height * math.sqrt(BLOCKS / size), math.ceil(both ** (-1 / BLOCKS)), np.ones(TRIALS, bool)
        for code in range(300):
            left = np.flatnonzero(apart)
            apart[left] = _apart(one[left], other[left], least, count, code)
            if apart.sum() <= MISSED:
                return CapPlan(least, count, code + 1)
            if code == 9 and apart.mean() > 0.5:
                break
        height *= 0.9  # short vectors don't reach that far


def _apart(one: np.ndarray, other: np.ndarray, least: float, count: int, code: int) -> np.ndarray:
    """Which pairs have no common filter in a code."""
    apart, rows = np.ones(len(one), bool), max(_CELLS // count**2, 1)
    for i in range(0, len(one), rows):
        (a, f), (b, g) = (passed_filters(v[i:i + rows], least, count, code) for v in (one, other))
        apart[i + np.intersect1d(a * count**BLOCKS + f, b * count**BLOCKS + g) // count**BLOCKS] = False
    return apart


@lru_cache(maxsize=128)
def _directions(size: int, count: int, code: int) -> list[np.ndarray]:
    """Random unit directions of each block of coordinates, turned at random; the same in every task."""
    draw = np.random.default_rng((size, code))
    turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
    blocks = [draw.standard_normal((count, len(part))) for part in np.array_split(np.arange(size), BLOCKS)]
    units = [b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12) for b in blocks]
    return [b @ turn[part] for b, part in zip(units, np.array_split(np.arange(size), BLOCKS), strict=True)]


def passed_filters(units: np.ndarray, least: float, count: int, code: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and filter numbers of all caps that these unit vectors lie in, by row."""
    first, second, third = (units @ d.T for d in _directions(units.shape[1], count, code))
    pair = first[:, :, None] + second[:, None, :]
    row, a, b = np.nonzero(pair >= (least - third.max(axis=1))[:, None, None])  # the others can't get there
    at, c = np.nonzero(pair[row, a, b][:, None] + third[row] >= least)
    return row[at], (a[at] * count + b[at]) * count + c


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors with at least this cosine, in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns per row ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest ``vec_id`` that links reach, itself
    included) and ``kept`` (it is that one). Vectors that are null, zero or hold null or
    non-finite numbers link with nothing, nor do vectors of different lengths. Equal vectors
    count as links of each other, repeated rows too. Rows without an id count as links, and
    join a component only through their equals.
    """
    spark = vectors.sparkSession
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, value).alias("value"))
    path = work_dir(spark, "vectors")
    groups = rows.where("value is not null").groupBy("value").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    groups.withColumn("id", F.xxhash64("value")).write.parquet(path)
    groups = spark.read.parquet(path)

    path = work_dir(spark, "vector-links")
    _links(groups, similarity).write.parquet(path)
    links = spark.read.parquet(path)
    near = links.groupBy("id").agg(F.sum("n").alias("near"))
    joined = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = groups.join(near, "id", "left").join(joined, F.col("id") == F.col("node"), "left").select(
        "value", "first_id", "copies", F.coalesce("component", "id").alias("group"), F.coalesce("near", F.lit(0)).alias("near"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "group").select("value", "component_id", (F.col("near") + F.col("copies") - 1).alias("n_links"))
    return rows.join(named, "value", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))


def _links(groups: DataFrame, similarity: float) -> DataFrame:
    """``id``, ``n`` (rows it links to) and ``root`` (a vector of its group), from each bucket."""
    sizes = groups.groupBy(F.size("value").alias("size")).count().collect()  # one row for each length of vector
    plans = {r["size"]: cap_plan(r["count"], r["size"], similarity) for r in sizes}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pa.compute.list_value_length(batch["value"]))
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                plan = plans[int(size)]
                rows = max(_CELLS // plan.directions**2, 1)
                for i in range(0, own.num_rows, rows):
                    yield _passes(own.slice(i, rows), int(size), plan)

    def compare(group: pa.RecordBatch, apart: np.ndarray) -> pa.RecordBatch | None:
        units = _units(np.stack([_unpack(v.as_py(), group["bucket"][0].as_py() >> 44) for v in group["vector"]]))
        near = (units @ units.T >= similarity) & apart
        if not near.any():
            return None
        some = np.flatnonzero(near.any(axis=1))
        near, ids = near[np.ix_(some, some)], np.asarray(group["id"])[some]
        # A pair counts in the first bucket that it shares, and only there.
        filters = [np.asarray(group["filters"][int(i)].values) for i in some]
        earlier = [f[f < group["bucket"][0].as_py()] for f in filters]
        known, column = np.unique(np.concatenate(earlier), return_inverse=True)
        if len(known):
            has = np.zeros((len(some), len(known)), np.float32)
            has[np.repeat(np.arange(len(some)), [len(e) for e in earlier]), column] = 1
            near &= has[:, has.sum(axis=0) > 1] @ has[:, has.sum(axis=0) > 1].T == 0
        root = spanning_roots(near)
        n = near @ np.asarray(group["copies"])[some]
        return pa.RecordBatch.from_arrays([pa.array(x[n > 0]) for x in (ids, n, ids[root])], ["id", "n", "root"])

    path = work_dir(groups.sparkSession, "filters")
    groups.select("id", "copies", "value").mapInArrow(run, "id long, copies long, vector binary, filters array<long>").write.parquet(path)
    found = groups.sparkSession.read.parquet(path)
    return compare_in_buckets(found.select("id", F.explode("filters").alias("bucket")), compare, "id long, n long, root long", 512, found)


def _units(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _pack(values: np.ndarray) -> bytes:
    """Single precision if nothing is lost by it."""
    with np.errstate(over="ignore"):
        short = values.astype(np.float32)
    return (short if (short == values).all() else values).tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, np.float32 if len(data) == 4 * size else np.float64).astype(np.float64)


def _passes(rows: pa.RecordBatch, size: int, plan: CapPlan) -> pa.RecordBatch:
    """Each vector with the filters that it passes, ascending."""
    values = np.asarray(rows["value"].flatten()).reshape(-1, size)
    found = [passed_filters(_units(values), plan.least, plan.directions, code) for code in range(plan.codes)]
    row = np.concatenate([r for r, _ in found])
    filters = np.concatenate([f + code * plan.directions**BLOCKS for code, (_, f) in enumerate(found)])
    order = np.argsort(row, kind="stable")
    filters = filters[order] + (size << 44)  # vectors of another length have filters of their own
    ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(values)))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [rows["id"], rows["copies"], pa.array([_pack(v) for v in values], pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(filters))],
        ["id", "copies", "vector", "filters"])

"""Near-duplicate texts by SimHash fingerprints within a few differing bits.

Candidates come from the generalised pigeonhole principle: bits that tend to agree
are grouped into the same partition, each fingerprint spreads its allowed distance
unevenly over the partitions so that few candidates are expected, and every
candidate is verified on all 64 bits. No link within the radius is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postguard.llm.buckets import compare_in_buckets, spanning_roots
from postguard.llm.components import components
from postguard.session import work_dir

BITS = 64
#: Partitions of the fingerprint; each has 16 bits, so their histograms have at most 65,536 rows each.
PARTS = 4
WIDTH = BITS // PARTS
HASH_SEED = 42
_CHUNK = 1 << 16


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, in order; of all words if there are fewer."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    joined = b" ".join(tokens)
    starts = [0, *accumulate(len(t) + 1 for t in tokens)]
    last = min(words, len(tokens))
    ends = starts[last:]
    return np.fromiter((xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))


def fingerprint(text: str | None, words: int) -> int:
    """The signed 64-bit SimHash: a bit is set if it is set in over half the shingle hashes."""
    hashes = shingle_hashes(text or "", words)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i:i + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0].astype(np.int64))


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (long) of each whole text; null and blank texts get 0.

    Words are cut at ASCII white space and A-Z is lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` that links reach, itself included. Equal fingerprints always link. Rows
    without a ``doc_id`` are kept; they join their fingerprint's component, or get null
    if nobody in it has an id. Repeated rows get the same result; other columns are ignored.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    fingerprints(docs, words).write.parquet(path)
    prints = spark.read.parquet(path)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = components(fingerprint_links(firsts.where("id is not null"), radius))
    named = firsts.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between ids that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has ``id`` and ``fingerprint``, each fingerprint once. The links span each
    linked group; they are not all of its pairs.
    """
    order = _bit_order(prints)
    near = _near_counts(prints, order, radius)
    table = prints.sparkSession.sparkContext.broadcast(near)  # PARTS x (radius + 1) x 65,536 counts at any data size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.asarray(batch["fingerprint"])
            values = _part_values(marks, order)
            buckets, rows = _probes(values, allocate(table.value, values, radius))
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets), batch["id"].take(pa.array(rows)), pa.array(marks[rows])], ["bucket", "id", "fingerprint"])

    def linked(group: pa.RecordBatch, apart: np.ndarray) -> pa.RecordBatch | None:
        marks, ids = np.asarray(group["fingerprint"]).view(np.uint64), np.asarray(group["id"])
        near = (np.bitwise_count(marks[:, None] ^ marks[None, :]) <= radius) & apart
        if not near.any():
            return None
        root = spanning_roots(near)
        moved = ids != ids[root]
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root][moved])], ["a", "b"])

    probes = prints.select("id", "fingerprint").mapInArrow(run, "bucket long, id long, fingerprint long")
    return compare_in_buckets(probes, linked, "a long, b long")


def _bit_order(prints: DataFrame) -> np.ndarray:
    """Bits in an order that puts those which vary together into the same partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            for i in range(0, batch.num_rows, _CHUNK):
                bits = _bits(np.asarray(batch["fingerprint"])[i:i + _CHUNK]).astype(np.float32)
                total, rows = total + bits.T @ bits, rows + len(bits)
        flat = np.append(total.ravel(), rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in sums:
        flat[cell] = n
    both, rows = flat[:-1].reshape(BITS, BITS), max(flat[-1], 1.0)
    share = np.diag(both) / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    together = np.abs(both / rows - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(together, 0)
    free, order = list(range(BITS)), []
    while free:
        part = [max(free, key=lambda b: together[b, free].max())]
        free.remove(part[0])
        while len(part) < WIDTH:
            part.append(max(free, key=lambda b: together[b, part].sum()))
            free.remove(part[-1])
        order += part
    return np.array(order)


def _bits(marks: np.ndarray) -> np.ndarray:
    return np.unpackbits(marks.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def _part_values(marks: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The value of each partition of each fingerprint, as rows x PARTS."""
    packed = np.ascontiguousarray(np.packbits(_bits(marks)[:, order], axis=1))
    return packed.view(">u2").astype(np.int64)


def _near_counts(prints: DataFrame, order: np.ndarray, radius: int) -> np.ndarray:
    """How many fingerprints lie within 0..radius bits of each value of each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PARTS << WIDTH, np.int64)
        for batch in batches:
            cells = _part_values(np.asarray(batch["fingerprint"]), order) + (np.arange(PARTS) << WIDTH)
            counts += np.bincount(cells.ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    exact = np.zeros(PARTS << WIDTH, np.float32)
    exact[sums["cell"].to_numpy(np.int64)] = sums["n"]
    at = np.zeros((radius + 1, PARTS, 1 << WIDTH), np.float32)
    at[0] = exact.reshape(PARTS, -1)
    values = np.arange(1 << WIDTH)
    for bit in range(WIDTH):  # values that differ in this bit are one step further away
        at[1:] += at[:-1][:, :, values ^ (1 << bit)]
    return np.cumsum(at, axis=0).transpose(1, 0, 2).copy()


def _masks(distance: int) -> np.ndarray:
    """Every change of at most ``distance`` bits to a partition's value."""
    values = np.arange(1 << WIDTH)
    return values[np.bitwise_count(values) <= distance]


def allocate(near: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """Share the radius out over the partitions, by dynamic programming for each fingerprint.

    Returns for each partition one more than the distance to look at there; 0 skips it.
    They add up to ``radius + 1``: fingerprints further apart than that in every
    partition differ in more than ``radius`` bits. The cost of a share is the number of
    values to look up plus the number of fingerprints expected there.
    """
    rows = len(values)
    best = np.full((radius + 2, rows), np.inf)
    best[0] = 0
    picks = []
    for part in range(values.shape[1]):
        cost = [np.zeros(rows), *(len(_masks(e)) + near[part, e, values[:, part]] for e in range(radius + 1))]
        new, pick = np.full_like(best, np.inf), np.zeros(best.shape, np.int64)
        for total in range(radius + 2):
            for share in range(total + 1):
                trial = best[total - share] + cost[share]
                less = trial < new[total]
                new[total][less], pick[total][less] = trial[less], share
        best = new
        picks.append(pick)
    left, shares = np.full(rows, radius + 1), np.zeros(values.shape, np.int64)
    for part in reversed(range(values.shape[1])):
        shares[:, part] = picks[part][left, np.arange(rows)]
        left -= shares[:, part]
    return shares


def _probes(values: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers and row numbers: each row under its own values and those it looks up."""
    buckets, rows = [], []
    for part in range(values.shape[1]):
        base = np.int64(part) << WIDTH
        for share in np.unique(shares[:, part]):
            at = np.flatnonzero(shares[:, part] == share)
            masks = _masks(max(int(share) - 1, 0))
            buckets.append(((values[at, part][:, None] ^ masks[None, :]) + base).ravel())
            rows.append(np.repeat(at, len(masks)))
    return np.concatenate(buckets), np.concatenate(rows)

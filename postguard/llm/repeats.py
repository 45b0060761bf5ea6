"""Remove long passages that already occur earlier in the corpus, byte for byte.

Every window of ``length`` bytes is put into a bucket by its smallest hashed gram, its
anchor, so equal windows meet wherever they stand. Neighbouring windows with the same
anchor travel as one run. Equal runs are settled as they are counted; runs that share an
anchor but differ may still share some windows, and suffix arrays over them find which.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from postguard.llm.suffixes import suffix_array
from postguard.session import work_dir

#: Shortest repeated passage that is removed, in bytes.
LENGTH = 100
#: Bytes of the grams that anchors are chosen from.
GRAM = 32
#: Suffix arrays are built over about this many bytes at a time.
CHUNK_BYTES = 1 << 18
#: Windows are looked at in groups of this many to see whether they may be shared.
STRIDE = 8
#: Anchors with more differing runs than this have their windows settled one by one.
HOT_RUNS = 4000
_SEPARATOR = 0xFF  # never part of UTF-8
_OCCURRENCE = "anchor long, content long, doc_key long, spot long"
#: A spot holds a run's first byte, its number of windows, where its anchor is, and a mark of the text.
_WINDOWS, _ANCHOR, _TEXT = 25, 18, 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 100-byte string that also starts earlier.

    "Earlier" is a smaller ``doc_id`` or an earlier byte of the same text; matches never
    cross texts, and strings are judged on the input. Returns per row ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary).
    Null texts count as empty; a null ``doc_id`` comes before all others. Rows that repeat
    both id and text are one document and get the same result. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spots in zip(batch["text"], batch["spots"], strict=True):
                data = np.frombuffer(_encoded(text.as_py()), np.uint8)
                gone = covered(len(data), spots)
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = _with_spots(docs.select(F.col("doc_id").cast("long"), "text"), repeated_runs(docs))
    return marked.select("doc_id", "text", F.col("__spots").alias("spots")).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with repeated passages cut from ``text``.

    As ``remove_repeats``, but a character goes only if all of its bytes do. Null texts stay null.
    """

    @F.pandas_udf("string")
    def cut(texts, spots):
        return texts.combine(spots, lambda t, s: t if t is None or s is None else _cut_characters(t, s))

    marked = _with_spots(docs, repeated_runs(docs))
    return marked.withColumn("text", cut("text", "__spots")).select(docs.columns)


def _cut_characters(text: str, spots: Iterable[int]) -> str:
    data = np.frombuffer(_encoded(text), np.uint8)
    gone = covered(len(data), spots)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    whole = np.logical_and.reduceat(gone, starts) if len(starts) else gone
    return data[~np.repeat(whole, np.diff(starts, append=len(data)))].tobytes().decode("utf-8", "surrogatepass")


def covered(n_bytes: int, spots: Iterable[int] | pa.Scalar) -> np.ndarray:
    """Which bytes the windows of these runs cover."""
    steps = np.zeros(n_bytes + 1, np.int32)
    spots = spots.values if isinstance(spots, pa.ListScalar) else spots
    if spots is not None and len(spots):
        found = np.asarray(spots, np.int64)
        np.add.at(steps, found >> 32, 1)
        np.add.at(steps, (found >> 32) + _windows(found) + LENGTH - 1, -1)
    return np.cumsum(steps[:-1]) > 0


def _windows(spots: np.ndarray) -> np.ndarray:
    return (spots >> _WINDOWS) & 127


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _doc_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))


def _text_mark() -> Column:
    """Tells texts apart that share a doc_id."""
    return F.pmod(F.xxhash64("text"), F.lit(1 << _ANCHOR))


def _with_spots(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each text with the list of its own runs; a text has no more runs than bytes."""
    lists = runs.groupBy("doc_key", F.col("spot").bitwiseAND((1 << _ANCHOR) - 1).alias("text_mark")).agg(F.collect_list("spot").alias("__spots"))
    here = docs.withColumns({"__key": _doc_key(), "__mark": _text_mark()})
    return here.join(lists, (F.col("__key") == lists["doc_key"]) & (F.col("__mark") == lists["text_mark"]), "left")


def repeated_runs(docs: DataFrame, hot_runs: int = HOT_RUNS) -> DataFrame:
    """``doc_key`` and ``spot`` of all runs of windows that also start earlier."""
    spark = docs.sparkSession
    runs = docs.select(_doc_key().alias("doc_key"), _text_mark().alias("text_mark"), "text").mapInArrow(_cut_runs, f"{_OCCURRENCE}, settled boolean")
    path = work_dir(spark, "runs")
    _compare_equal(runs).write.parquet(path)
    found = spark.read.parquet(path)

    differing = found.where("not settled").drop("settled", "content")
    hot = differing.groupBy("anchor").count().where(F.col("count") > hot_runs).select("anchor", F.lit(True).alias("hot"))
    asked = differing.join(hot, "anchor", "left").select("doc_key", "spot", F.struct("anchor", "spot", F.coalesce("hot", F.lit(False)).alias("hot")).alias("run"))
    lists = asked.groupBy("doc_key", F.col("spot").bitwiseAND((1 << _ANCHOR) - 1).alias("text_mark")).agg(F.collect_list("run").alias("runs"))
    texts = docs.select(_doc_key().alias("doc_key"), _text_mark().alias("text_mark"), "text").join(lists, ["doc_key", "text_mark"])
    path = work_dir(spark, "passages")
    texts.select("doc_key", "text", "runs").mapInArrow(_cut_passages, f"{_OCCURRENCE}, passage binary").write.parquet(path)
    passages = spark.read.parquet(path)

    order = ["anchor", "doc_key", "spot"]
    sorted_out = (
        passages.where("passage is not null").select(*order, "passage").repartition("anchor")
        .sortWithinPartitions(*order).mapInArrow(_compare_passages, "doc_key long, spot long")
    )
    single = _compare_equal(passages.where("passage is null").drop("passage").withColumn("settled", F.lit(False)))
    return found.where("settled").select("doc_key", "spot").union(sorted_out).union(single.where("settled").select("doc_key", "spot"))


def anchored_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor position, first window and end of each run of windows with one anchor."""
    hashes, power, width = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < GRAM:  # hash of twice as many bytes from two neighbours
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        power, width = power * power % (1 << 64), 2 * width
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    place = np.uint64((1 << 31) - 1)
    least, width, grams = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while 2 * width <= grams:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - (grams - width)], least[grams - width:])
    anchors = (least & place).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
    return hashes[anchors[starts]].view(np.int64), anchors[starts], starts, np.append(starts[1:], len(anchors))


def _signed(values: Iterable[int], count: int) -> np.ndarray:
    return np.fromiter(values, np.uint64, count).view(np.int64)


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of each text. Those that repeat within a batch are settled here, so copies don't pile up."""
    for batch in batches:
        parts = [np.empty((4, 0), np.int64)]
        for key, mark, text in zip(*(batch[c].to_pylist() for c in ("doc_key", "text_mark", "text")), strict=True):
            data = _encoded(text)
            if len(data) >= LENGTH:
                anchor, at, start, end = anchored_runs(np.frombuffer(data, np.uint8))
                content = _signed((xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), (end + LENGTH - 1).tolist(), strict=True)), len(start))
                spot = (start << 32) | ((end - start) << _WINDOWS) | ((at - start) << _ANCHOR) | mark
                parts.append(np.stack([anchor, content, np.full(len(start), key), spot]))
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        settled = np.zeros(rows.shape[1], bool)
        settled[1:] = (rows[:2, 1:] == rows[:2, :-1]).all(axis=0)
        again = np.append(False, (rows[:, 1:] == rows[:, :-1]).all(axis=0))[:len(settled)]
        settled = _later(settled, again)
        rows[0, settled] = rows[3, settled] ^ (rows[2, settled] * 0x9E3779B1)  # these need no bucket; spread them
        yield _rows([*rows, settled], ["anchor", "content", "doc_key", "spot", "settled"], ~again)


def _later(same: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Rows that follow another row of their group, other than as a repeat of its first row."""
    return same & ~again


def _rows(columns: list[np.ndarray], names: list[str], where: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c[where]) for c in columns], names)


def _compare_equal(runs: DataFrame) -> DataFrame:
    """Settle every run that equals an earlier one; keep first runs whose anchor has others too.

    Sorted rows stream through each task, which remembers one row only.
    """
    names = ["anchor", "content", "doc_key", "spot"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, first, shared = np.empty((4, 0), np.int64), np.empty((4, 0), np.int64), False
        for batch in batches:
            done = np.asarray(batch["settled"].to_numpy(zero_copy_only=False), bool)
            if done.any():
                yield _rows([*(np.asarray(batch[n]) for n in names), done], [*names, "settled"], done)
            rows = np.stack([np.asarray(batch[n]) for n in names])[:, ~done]
            if not rows.shape[1]:
                continue
            joined = np.concatenate([before, rows], axis=1)
            skip = before.shape[1]
            same = np.append(False, (joined[:2, 1:] == joined[:2, :-1]).all(axis=0))[skip:]
            again = np.append(False, (joined[:, 1:] == joined[:, :-1]).all(axis=0))[skip:]
            later = _later(same, again)
            yield _rows([*rows, later], [*names, "settled"], later)
            firsts = np.concatenate([first, rows[:, ~same]], axis=1)
            if firsts.shape[1]:
                next_same = firsts[0, 1:] == firsts[0, :-1]
                known = np.append(shared, next_same) | np.append(next_same, False)
                ready = np.arange(firsts.shape[1]) < firsts.shape[1] - 1
                yield _rows([*firsts, np.zeros(len(known), bool)], [*names, "settled"], known & ready)
                first, shared = firsts[:, -1:], bool(known[-1])
            before = rows[:, -1:]
        if shared:
            yield _rows([*first, np.zeros(1, bool)], [*names, "settled"], np.ones(1, bool))

    return runs.repartition("anchor").sortWithinPartitions(*names).mapInArrow(run, f"{_OCCURRENCE}, settled boolean")


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run; for hot anchors each window by itself, as a run with its own anchor."""
    for batch in batches:
        rows: list[tuple] = []
        for key, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_key", "text", "runs")), strict=True):
            data = _encoded(text)
            for run in runs:
                spot, start = run["spot"], run["spot"] >> 32
                windows = (spot >> _WINDOWS) & 127
                if not run["hot"]:
                    rows.append((run["anchor"], 0, key, spot, data[start:start + windows + LENGTH - 1]))
                    continue
                for at in range(start, start + windows):
                    window = data[at:at + LENGTH]
                    anchor, content = _signed((xxh64_intdigest(window), xxh3_64_intdigest(window)), 2).tolist()
                    rows.append((anchor, content, key, (at << 32) | (1 << _WINDOWS) | (spot & ((1 << _ANCHOR) - 1)), None))
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
            ["anchor", "content", "doc_key", "spot", "passage"])


def _compare_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of differing runs, a bounded number of whole buckets at a time."""
    bucket: list[tuple] = []
    chunk: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_key", "spot", "passage")), strict=True):
            if bucket and row[0] != bucket[-1][0]:
                kept = _may_share(bucket)
                chunk, size, bucket = chunk + kept, size + sum(len(r[3]) for r in kept), []
                if size >= CHUNK_BYTES:
                    yield repeated_windows(chunk)
                    chunk, size = [], 0
            if not bucket or row != bucket[-1]:
                bucket.append(row)
    yield repeated_windows(chunk + _may_share(bucket))


def _may_share(bucket: list[tuple]) -> list[tuple]:
    """The part of each run whose windows may stand in another run too.

    Windows that reach ``reach`` to ``reach + STRIDE - 1`` bytes to the left of the anchor
    all contain one stretch around it; if no other run has that stretch, none of them is shared.
    """
    seen: dict[tuple, int] = {}
    stretches = []
    for _, _, spot, passage in bucket:
        at, windows = (spot >> _ANCHOR) & 127, (spot >> _WINDOWS) & 127
        first = max(at - windows + 1, 0) // STRIDE * STRIDE
        own = [(reach, passage[at - reach:at - reach + LENGTH - STRIDE + 1]) for reach in range(first, at + 1, STRIDE)]
        stretches.append(own)
        for s in own:
            seen[s] = seen.get(s, 0) + 1
    kept = []
    for (anchor, key, spot, passage), own in zip(bucket, stretches, strict=True):
        shared = [s[0] for s in own if seen[s] > 1]
        if shared:
            at, windows = (spot >> _ANCHOR) & 127, (spot >> _WINDOWS) & 127
            start, end = max(at - shared[-1] - STRIDE + 1, 0), min(at - shared[0] + 1, windows)
            spot = ((spot >> 32) + start) << 32 | (end - start) << _WINDOWS | (at - start) << _ANCHOR | spot & ((1 << _ANCHOR) - 1)
            kept.append((anchor, key, spot, passage[start:end + LENGTH - 1]))
    return kept


def repeated_windows(runs: list[tuple]) -> pa.RecordBatch:
    """Windows of these runs (anchor, doc_key, spot, bytes) that also start earlier in another one."""
    found: list[tuple[int, int]] = []
    text: list[int] = []
    owner, offset = [], []
    grams: dict[bytes, int] = {}
    for k, (_, _, spot, passage) in enumerate(runs):
        # All windows contain the whole anchor, so one symbol can stand for it.
        at, windows = (spot >> _ANCHOR) & 127, len(passage) - LENGTH + 1
        text += passage[:at]
        text.append(grams.setdefault(passage[at:at + GRAM], _SEPARATOR + 1 + len(grams)))
        text += passage[at + GRAM:]
        text.append(_SEPARATOR)
        owner += [k] * windows + [-1] * (LENGTH - GRAM + 1)
        offset += [*range(windows), *[0] * (LENGTH - GRAM + 1)]
    window, same = None, []
    for at in suffix_array(text) if runs else []:
        k = owner[at]
        if k < 0:
            continue
        own = runs[k][3][offset[at]:offset[at] + LENGTH]
        if own != window:
            if len(same) > 1:
                found += _all_but_first(same, runs)
            window, same = own, []
        same.append((k, offset[at]))
    found += _all_but_first(same, runs)
    keys, spots = zip(*found, strict=True) if found else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(spots, pa.int64())], ["doc_key", "spot"])


def _all_but_first(same: list[tuple[int, int]], runs: list[tuple]) -> list[tuple[int, int]]:
    if len(same) < 2:
        return []
    places = sorted((runs[k][1], ((runs[k][2] >> 32) + o) << 32 | 1 << _WINDOWS | runs[k][2] & ((1 << _ANCHOR) - 1)) for k, o in same)
    return places[1:]

"""Find fixed phrases of a corpus with a weighted graph of its word sequences.

Every edge of the graph is a run of ``max_words`` words and leads from its first words to its
last ones; its weight is how often it occurs. Only these longest runs are counted in the
texts; rare ones are cut short before. The count of a shorter run is the weight that flows out of it, and how often a piece
of text ends with it. Edges that always follow each other are joined into paths. Joined
nodes are part of a longer phrase that is just as frequent, so they are no phrases
themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postguard.session import shared_dir, work_dir

#: Scores are the share of its parts' chances that a phrase makes up, in millionths.
SCALE = 1_000_000
#: Signs and line breaks that no phrase goes across become line feeds, and tabs blanks.
_SIGNS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
#: Bytes of text that a task counts at a time.
TEXT_BYTES = 1 << 20
#: Bits of the filter of frequent hashes, 16 MB. With a fuller filter, more rare runs are counted in vain.
FILTER_BITS = 1 << 27
_PART_BYTES = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Groups that the phrases of a language are ranked in before the best of all are.
_GROUPS = 16


def run_counts(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """Runs of up to ``max_words`` words that occur at least ``min_count`` times: ``lang``, ``run``, ``size``, ``n``.

    ``docs`` has ``lang`` and ``text``. Runs are joined with blanks. A row of size 0 for each
    language has the number of all words.

    Most runs are rare, and would fill the shuffle. So pairs of neighbouring words are first counted by a hash. No frequent
    run has a pair whose hash is rare, so runs end before such pairs. What is left is counted exactly, by its words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    # Tasks have counted their pairs already, so these are shuffled as they are.
    often = texts.mapInArrow(_hashed_pairs, "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    spot = F.col("hash").bitwiseAND(FILTER_BITS - 1) + 1  # bitmaps count from 1
    marks = often.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    seen = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in marks.collect():  # at most as many parts of 4 KB as the filter has, whatever the corpus
        seen[(row["part"] - 1) * _PART_BYTES:][:_PART_BYTES] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(seen)
    runs = texts.mapInArrow(lambda batches: _frequent_runs(batches, max_words, shared.value), "lang string, run string, n long")
    path = work_dir(spark, "longest-runs")
    runs.groupBy("lang", "run").agg(F.sum("n").alias("n")).write.parquet(path)
    longest = spark.read.parquet(path)
    found = [longest.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit("").alias("run"), F.lit(0).alias("size"), "n")]
    for size in range(1, max_words + 1):
        # What flows out of a node, and what ends there.
        level = longest if size == max_words else longest.groupBy("lang", _words(F.col("run"), size).alias("run")).agg(F.sum("n").alias("n"))
        found.append(level.where(F.col("n") >= min_count).select("lang", "run", _size(F.col("run")).alias("size"), "n").where(F.col("size") == size))
    return reduce(DataFrame.union, found)


@dataclass
class _Sequence:
    """The words of some texts of one language, end to end, as numbers; 0 stands between pieces."""

    lang: str
    ids: np.ndarray
    words: list[bytes]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where pairs of neighbouring words begin, and their hashes."""
        own = np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64)[self.ids]
        starts = np.flatnonzero((self.ids[:-1] != 0) & (self.ids[1:] != 0))
        first = own[starts] ^ np.uint64(xxhash.xxh64_intdigest(self.lang))
        return starts, (first * _MIX ^ first >> np.uint64(29) ^ own[starts + 1]) * _MIX


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[_Sequence]:
    """Texts as sequences of about a megabyte each. Longer texts are cut where a piece ends."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            data, at = (text.as_py() or "").encode().lower().translate(_SIGNS), 0
            while at <= len(data):
                end = data.find(b"\n", at + TEXT_BYTES)
                end = len(data) if end < 0 else end
                held.setdefault(lang, []).append(data[at:end])
                sizes[lang] += end - at + 1
                at = end + 1
                if sizes[lang] > TEXT_BYTES:
                    del sizes[lang]
                    yield _numbered(lang, held.pop(lang))
    for lang, parts in held.items():
        yield _numbered(lang, parts)


def _numbered(lang: str, parts: list[bytes]) -> _Sequence:
    found = b"\n".join(parts).replace(b"\n", b" \n ").split(b" ")
    known = {b"\n": 0, b"": -1}
    ids = np.fromiter((known.setdefault(w, len(known) - 1) for w in found), np.int64, len(found))
    return _Sequence(lang, np.append(ids[ids >= 0], 0), [b"\n", *list(known)[2:]])


def _hashed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each hash of a pair occurs in some text."""
    for texts in _sequences(batches):
        values, n = np.unique(texts.pairs()[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["hash", "n"])


def _frequent_runs(batches: Iterator[pa.RecordBatch], max_words: int, seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """From each word on, the longest run that may be frequent, counted in some text."""
    last = np.uint64(len(seen) * 8 - 1)
    for texts in _sequences(batches):
        starts, hashes = texts.pairs()
        spot = hashes & last
        often = np.zeros(len(texts.ids), bool)
        often[starts] = seen[(spot >> np.uint64(3)).astype(np.int64)] >> (spot & np.uint64(7)).astype(np.uint8) & 1
        sizes, reach = (texts.ids != 0).astype(np.int64), often
        for size in range(2, max_words + 1):
            sizes[:len(reach)][reach] = size
            reach = reach[:-1] & often[size - 1:]
        starts = np.flatnonzero(sizes)
        columns = [np.where(sizes[starts] > k, texts.ids[np.minimum(starts + k, len(sizes) - 1)], 0) for k in range(max_words)]
        order = np.lexsort(columns)
        sorted_ = np.stack(columns, axis=1)[order]
        first = np.flatnonzero(np.append(True, (sorted_[1:] != sorted_[:-1]).any(axis=1))) if len(order) else order
        n = np.diff(np.append(first, len(order)))
        runs = [b" ".join([texts.words[i] for i in row if i]) for row in sorted_[first].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([texts.lang] * len(runs), pa.string()), pa.array(runs, pa.binary()).cast(pa.string()), pa.array(n)], ["lang", "run", "n"])


def _size(run: Column) -> Column:
    return F.length(run) - F.length(F.replace(run, F.lit(" "), F.lit(""))) + 1


def _words(run: Column, count: Column | int) -> Column:
    """The first ``count`` words of a run, or the last ones if it is negative; all if there are fewer."""
    return F.call_function("substring_index", run, F.lit(" "), count if isinstance(count, Column) else F.lit(count))


def joined_paths(counts: DataFrame, max_words: int = 3) -> DataFrame:
    """Edges joined where nothing branches: ``lang``, ``path`` (its words, in order) and ``n``.

    Two edges are joined if the node between them occurs just as often as both. Every edge is in one
    path. Each step joins edges to the one twice as far back, and a path is no longer than
    the longest piece of text, so there are few steps.
    """
    shared_dir(counts.sparkSession)  # makes sure a checkpoint folder is set
    edges = counts.where(F.col("size") == max_words).select("lang", "run", "n")
    nodes = counts.where(F.col("size") == max_words - 1).select("lang", F.col("run").alias("node"), F.col("n").alias("flow"))
    into = edges.select("lang", F.col("run").alias("before"), _words(F.col("run"), 1 - max_words).alias("node"), "n")
    out_of = edges.select("lang", "run", _words(F.col("run"), max_words - 1).alias("node"), "n")
    inner = into.join(nodes, ["lang", "node"]).where("n = flow").drop("flow")
    follows = out_of.join(inner, ["lang", "node", "n"]).select("lang", "run", "before")
    # ``head`` is the edge ``steps`` back; it is the path's first one once that has none before it.
    links = edges.join(follows, ["lang", "run"], "left").select(
        "lang", "run", "n", F.coalesce("before", "run").alias("head"), F.when(F.col("before").isNull(), 0).otherwise(1).alias("steps")).checkpoint()
    while True:
        back = links.where("steps > 0").select("lang", F.col("run").alias("head"), F.col("head").alias("further"), F.col("steps").alias("more"))
        if links.join(back, ["lang", "head"], "left_semi").isEmpty():
            break
        links = links.join(back, ["lang", "head"], "left").select(
            "lang", "run", "n", F.coalesce("further", "head").alias("head"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")).checkpoint()
    last = F.transform(F.array_sort(F.collect_list(F.struct("steps", _words(F.col("run"), -1).alias("word")))), lambda s: s["word"])
    return links.groupBy("lang", "head", "n").agg(last.alias("words")).select(
        "lang", F.concat(F.split("head", " "), F.slice("words", 2, F.size("words"))).alias("path"), "n")


def find_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of its parts, cut where
    the score is lowest), ``n`` (words of the language) and ``score``. Phrases inside a longer one
    with at least ``covered_percent`` of their count are left out. Null and empty texts have no
    words; a null language counts as ``und``; repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "runs")
    run_counts(docs, max_words, min_count).write.parquet(path)
    counts = spark.read.parquet(path)
    paths = joined_paths(counts, max_words)
    on_paths = paths.select("lang", "n", "path", F.explode(F.sequence(F.lit(1), F.size("path") - max_words + 1)).alias("at"))
    part = lambda start, size: F.array_join(F.slice("path", start, size), " ")
    longest = on_paths.select("lang", part(F.col("at"), max_words).alias("run"), F.lit(max_words).alias("size"), "n")
    joined = on_paths.where("at > 1").select("lang", part(F.col("at"), max_words - 1).alias("run"))
    shorter = counts.where(F.col("size").between(2, max_words - 1)).select("lang", "run", "size", "n").join(joined, ["lang", "run"], "left_anti")
    return ranked(counts, _uncovered(longest.union(shorter), counts, covered_percent), top)


def ranked(counts: DataFrame, phrases: DataFrame, top: int) -> DataFrame:
    """Score phrases (``lang``, ``run``, ``size``, ``n``) by the counts of their parts, and rank each language's best."""
    known = counts.select("lang", "run", "n")
    parts = F.sequence(F.lit(1), F.col("size") - 1)
    cuts = (
        phrases.select("lang", "run", "size", F.col("n").alias("a"), F.explode(parts).alias("k"))
        .select("*", _words(F.col("run"), F.col("k")).alias("first"), _words(F.col("run"), F.col("k") - F.col("size")).alias("rest"))
        .join(known.toDF("lang", "first", "l"), ["lang", "first"])
        .join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
    )
    # Decimals, as the products may not fit a long.
    a, l, r = (f"CAST({name} AS DECIMAL(19, 0))" for name in "alr")
    cuts = cuts.withColumn("score", F.expr(f"({SCALE} * {a} * {a}) div ({l} * {r})"))
    best = cuts.groupBy("lang", "run", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    found = best.select("lang", F.col("run").alias("phrase"), "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("run"), F.lit(_GROUPS)).alias("group"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of a language are among the best of its groups, so no task ranks a whole language.
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _uncovered(phrases: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Phrases that no longer run contains almost as often."""
    longer = counts.where("size > 2").select("lang", "n", F.split("run", " ").alias("words"), "size")
    parts = longer.select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    parts = parts.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
    cover = parts.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("run")).agg(F.max("n").alias("most"))
    return phrases.join(cover, ["lang", "run"], "left").where(F.col("most").isNull() | (F.col("most") * 100 < F.col("n") * percent)).drop("most")

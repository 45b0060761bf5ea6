"""Find benchmark items inside documents, also when slightly changed.

An item can only be in a document that has most of its shingles somewhere. Windows as long as the item
are cut there, lined up with each shared shingle, and wherever enough of them follow, in any order. Each
window gets a SimHash fingerprint. Fingerprints are cut into one block more than the bits that may differ,
so those within the radius agree on a block and a join on item and block finds them all. The exact
similarity of the shingle counts then decides. All of it is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postguard.llm.words import bound, plain_words, shingle_hashes
from postguard.session import work_dir

BITS = 64
#: Words in a shingle.
SHINGLE_WORDS = 5
#: Least weighted Jaccard similarity of the shingle counts.
SIMILARITY = 0.8
#: Windows with similarity 0.8 differ in 10 of 64 bits on average; more than 23 is 5 standard deviations off.
RADIUS = 23
#: Benchmark shingles and window places up to this many rows are sent to every task; more are shuffled.
BROADCAST_ROWS = 1_000_000


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which documents contain which items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns the
    best window of each pair with a similarity of at least 0.8: ``doc_id``, ``item_id``,
    ``first_word`` (from 0) and ``similarity``. Case, punctuation and white space don't count.
    Items of fewer than five words are found where they stand word for word. Rows without id or
    text are skipped, and so are items without words. Repeated rows count once; an id that stands for several texts gets
    the best match of any of them.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "items")
    known = items.select("item_id", plain_words(F.col("text")).alias("words")).where("item_id is not null")
    short = known.where(F.size("words").between(1, SHINGLE_WORDS - 1))
    known = known.withColumn("hashes", shingle_hashes(F.col("words"), SHINGLE_WORDS)).where("size(hashes) > 0")
    known.select("item_id", F.size("words").alias("n_words"), "hashes", F.xxhash64("item_id", "hashes").alias("item_key")).dropDuplicates(["item_key"]).write.parquet(path)
    known = spark.read.parquet(path)

    windows = _windows(docs.select("doc_id", "text").where("doc_id is not null"), known)
    path = work_dir(spark, "windows")
    windows.write.parquet(path)
    windows = spark.read.parquet(path)
    found = _verified(_within_radius(windows, known), windows, known)
    return reduce(DataFrame.union, _short_items(docs, short), found)


def _short_items(docs: DataFrame, items: DataFrame) -> Iterator[DataFrame]:
    """Where the words of short items stand in the documents, for each length that there is."""
    lengths = sorted(r[0] for r in items.select(F.size("words")).distinct().collect())
    for length in lengths:
        wanted = items.where(F.size("words") == length).select("item_id", shingle_hashes(F.col("words"), length)[0].alias("hash")).distinct()
        runs = docs.where("doc_id is not null").select("doc_id", F.posexplode(shingle_hashes(plain_words(F.col("text")), length)).alias("place", "hash"))
        # Only the first place counts, so common words are one row for each document.
        first = runs.groupBy("doc_id", "hash").agg(F.min("place").alias("first_word"))
        yield first.join(wanted, "hash").select("doc_id", "item_id", "first_word", F.lit(1.0))


def _bounded(df: DataFrame) -> DataFrame:
    """Send a counted, small table to every task; leave a larger one to a shuffled join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _counted(known: DataFrame) -> DataFrame:
    """How often each item has each of its shingles, out of how many."""
    return known.select("item_key", F.size("hashes").alias("size"), F.explode("hashes").alias("hash")).groupBy("item_key", "size", "hash").agg(F.count("*").alias("item_n"))


def _windows(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Windows of the documents that may be similar to an item of their size, and that item.

    The most similar window can always start at a shared shingle: moving the start on to
    the next one loses nothing in common. So no other starts are needed.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "shared")
    shingles = docs.select("doc_id", F.posexplode(shingle_hashes(plain_words(F.col("text")), SHINGLE_WORDS)).alias("place", "hash"))
    shingles.join(_bounded(known.select(F.explode("hashes").alias("hash")).distinct()), "hash").distinct().write.parquet(path)
    shared = spark.read.parquet(path)

    path = work_dir(spark, "pairs")
    present = shared.select("doc_id", "hash").distinct().join(_counted(known), "hash").groupBy("doc_id", "item_key", "size").agg(F.sum("item_n").alias("present"))
    present.where(F.col("present") >= F.col("size") * SIMILARITY - 1e-6).select("doc_id", "item_key").write.parquet(path)
    pairs = spark.read.parquet(path)

    marks = known.select("item_key", "n_words", F.posexplode("hashes").alias("offset", "hash"))
    here = shared.join(pairs, "doc_id").join(marks, ["item_key", "hash"])
    lined_up = here.select("doc_id", "item_key", "n_words", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("first_word"))
    full = here.groupBy("doc_id", "item_key", "n_words").agg(F.sort_array(F.collect_set("place")).alias("places")).select(
        "doc_id", "item_key", "n_words", F.explode(_full_starts(F.col("places"), F.col("n_words") - SHINGLE_WORDS + 1)).alias("first_word"))
    places = lined_up.union(full).distinct()
    # Only the few documents that may hold an item are cut into words again.
    some = docs.join(_bounded(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    words = some.select("doc_id", shingle_hashes(plain_words(F.col("text")), SHINGLE_WORDS).alias("all"))
    cut = F.slice("all", F.col("first_word") + 1, F.col("n_words") - SHINGLE_WORDS + 1)
    return (
        words.join(places, "doc_id").select("doc_id", "item_key", "first_word", cut.alias("hashes")).where("size(hashes) > 0")
        .withColumn("window_id", F.xxhash64("doc_id", "item_key", "first_word", "hashes"))
        .dropDuplicates(["window_id"])
    )


def _full_starts(places: Column, size: Column) -> Column:
    """Those of the sorted places from which a window of ``size`` shingles has enough others to be similar.

    A window that the document's end cuts short needs the fewest: the similarity's share of ``size``.
    """
    more = F.ceil(size * SIMILARITY - 1e-6).cast("int") - 1
    return bound(places, lambda own: F.filter(own, lambda start, i: F.get(own, i + more) < start + size))


def fingerprint(hashes: Column) -> Column:
    """The 64-bit SimHash of an array of 64-bit hashes: bits set in over half of them."""

    def bit(hashes: Column, place: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, place).cast("int"))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long"))

    places = F.sequence(F.lit(0), F.lit(BITS - 1))
    return bound(hashes, lambda own: F.aggregate(places, F.lit(0).cast("long"), lambda total, b: total.bitwiseOR(bit(own, b))))


def _blocks(prints: DataFrame) -> DataFrame:
    """One row for each block of the fingerprint; there is one more than bits may differ."""
    edges = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    spans = list(zip(edges[:-1], edges[1:], strict=True))
    values = bound(F.col("print"), lambda p: F.array(*(F.shiftrightunsigned(p, a).bitwiseAND((1 << (b - a)) - 1) for a, b in spans)))
    return prints.select("*", F.posexplode(values).alias("block", "value"))


def _within_radius(windows: DataFrame, known: DataFrame) -> DataFrame:
    """Windows whose fingerprint differs from their item's in few bits."""
    left = _blocks(windows.select("window_id", "item_key", fingerprint(F.col("hashes")).alias("print")))
    right = _blocks(known.select("item_key", fingerprint(F.col("hashes")).alias("print"))).withColumnRenamed("print", "item_print")
    differing = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    return left.join(right, ["item_key", "block", "value"]).where(differing <= RADIUS).select("window_id").distinct()


def _verified(near: DataFrame, windows: DataFrame, known: DataFrame) -> DataFrame:
    """Keep windows whose shingle counts are similar enough to their item's, and the best one of each document and item."""
    here = windows.join(near, "window_id").withColumn("n", F.size("hashes")).select("window_id", "doc_id", "item_key", "first_word", "n", F.explode("hashes").alias("hash"))
    here = here.groupBy("window_id", "doc_id", "item_key", "first_word", "n", "hash").agg(F.count("*").alias("times"))
    common = here.join(_counted(known), ["item_key", "hash"]).groupBy("window_id", "doc_id", "item_key", "first_word", "n", "size").agg(
        F.sum(F.least("times", "item_n")).alias("common"))
    similar = common.withColumn("similarity", F.col("common") / (F.col("n") + F.col("size") - F.col("common"))).where(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"))).alias("best")
    return similar.join(known.select("item_key", "item_id"), "item_key").groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.similarity")

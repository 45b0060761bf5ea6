"""Mix sources to target sizes: exact quotas of blocks, dealt out to output shards at random.

Texts are cut into blocks of words, and every block gets a random number from its text's id. Sorted by it,
the blocks of a source are shuffled, and a source gives as many of them as its target asks for. A tree
splits these quotas over the shards: at every node, the left half gets a random draw without
replacement from the node's blocks. So each shard's share is a stretch of the shuffled
blocks, and no block is drawn twice before all are drawn once. To find the ends of these stretches, numbers are
counted in cells, without moving a text. Inside a shard, the blocks stand in random order. Everything random depends on the seed and
the ids alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postguard.session import work_dir

#: What counts as a word: anything between white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block. The end of a text may make a shorter one.
BLOCK_WORDS = 256
#: Cells that the blocks of a source are counted in, by the order they are drawn in.
CELL_BITS = 12
#: Words in an output shard, about 100 MB of text.
SHARD_WORDS = 1 << 24
#: Texts that are cut at a time.
TEXTS = 500
#: Turns the order in a shard around for blocks drawn again.
_TURN = 0x2545F4914F6CDD1D
_PIECES = "doc_id long, source string, shard int, place long, first_word long, n_words long, text string"


def word_count(text: Column) -> Column:
    """The number of words; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of each text, written once, so that texts aren't counted again."""
    path = work_dir(docs.sparkSession, "text-sizes")
    docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def source_sizes(texts: DataFrame) -> dict[str | None, int]:
    """Words of each source, in code-point order with null last. Sources are few: each needs a weight."""
    rows = texts.groupBy("source").agg(F.sum("size").alias("words")).collect()
    return {r["source"]: r["words"] for r in sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))}


def target_words(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: int = 2) -> list[float]:
    """Share ``total`` by weight. No source gives more than ``repeats`` times its size; others share what it can't give."""
    most, weights = np.array(sizes, float) * repeats, np.array(weights, float)
    targets, open_ = np.zeros(len(most)), np.ones(len(most), bool)
    while open_.any():
        shares = weights * (total - targets[~open_].sum()) / weights[open_].sum()
        over = open_ & (shares >= most)
        if not over.any():
            targets[open_] = shares[open_]
            break
        targets[over] = most[over]
        open_ &= ~over
    return targets.tolist()


def shard_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (rows) for each shard (columns). Shards get equally many blocks, give or take one."""
    dealt, nodes = np.zeros((len(quotas), shards), np.int64), [(0, shards, quotas)]
    while nodes:
        low, high, held = nodes.pop()
        if high - low == 1:
            dealt[:, low] = held
            continue
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(held, int(held.sum()) * (middle - low) // (high - low), method="marginals")
        nodes += [(low, middle, left), (middle, high, held - left)]
    return dealt


def _keys(seed: int, doc_id: Column, size: Column) -> Column:
    """A random 64-bit number for each block of a text, from its id alone. Sorted by it, a source's blocks are shuffled."""
    numbers = F.sequence(F.lit(0), F.ceil(size / BLOCK_WORDS).cast("int") - 1)
    return F.transform(numbers, lambda i: F.xxhash64(F.lit(seed), doc_id, i))


def _cell(key: Column) -> Column:
    return F.shiftright(key, 64 - CELL_BITS) + (1 << (CELL_BITS - 1))


def _draws(cells: np.ndarray, target: float, repeats: int) -> int:
    """How many blocks to draw for ``target`` words: all of them some times, and then whole cells.

    ``cells`` has the blocks and words of each cell.
    """
    blocks, words = cells.sum(axis=0)
    if not words:
        return 0
    rounds = min(int(target // words), repeats)
    reached = np.append(0, cells[:, 1].cumsum())
    more = int(np.abs(reached - (target - rounds * words)).argmin()) if rounds < repeats else 0
    return int(rounds * blocks + cells[:more, 0].sum())


def _edges(blocks: DataFrame, cells: dict[str | None, np.ndarray], starts: dict[str | None, np.ndarray], repeats: int) -> dict[str | None, np.ndarray]:
    """For each source and round, the key at which each shard's share begins.

    Shards get the blocks from one start to the next, counted through all rounds. The cell of a start is known; only
    the blocks of such cells are sorted to find its key.
    """
    wanted, edges = [], {}
    for source, counts in cells.items():
        total, upto = int(counts[:, 0].sum()), counts[:, 0].cumsum()
        edges[source] = np.full((repeats, len(starts[source])), np.iinfo(np.int64).max)
        for turn in range(repeats):
            inside = starts[source] - turn * total
            edges[source][turn, inside <= 0] = np.iinfo(np.int64).min
            for shard in np.flatnonzero((inside > 0) & (inside < total)).tolist():
                cell = int(np.searchsorted(upto, inside[shard], "right"))
                wanted.append((source, cell, int(inside[shard] - upto[cell] + counts[cell, 0]) + 1, turn, shard))
    table = blocks.sparkSession.createDataFrame(wanted, "of string, at int, rank int, turn int, shard int")
    some = table.select("of", "at").distinct()
    ranked = blocks.join(some, blocks["source"].eqNullSafe(some["of"]) & (blocks["cell"] == some["at"])).select(
        "of", "at", "key", F.row_number().over(Window.partitionBy("of", "at").orderBy("key")).alias("rank")).alias("r")
    same = F.col("r.of").eqNullSafe(F.col("t.of")) & (F.col("r.at") == F.col("t.at")) & (F.col("r.rank") == F.col("t.rank"))
    for row in ranked.join(table.alias("t"), same).select("t.of", "turn", "shard", "key").collect():  # one for each source and shard
        edges[row["of"]][row["turn"], row["shard"]] = row["key"]
    return edges


def write_mix(
    docs: DataFrame, texts: DataFrame, targets: dict[str | None, float], path: str, repeats: int = 2, seed: int = 0
) -> None:
    """Write a mix that takes about ``targets`` words of each source, as Parquet under ``path``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``texts`` comes from :func:`text_sizes`. Each row written is a
    piece of a text: ``doc_id``, ``source``, ``shard``, ``place``, ``first_word``, ``n_words``, ``text``. The rows of a
    shard stand in the order of ``place``; pieces of one text, put together by ``first_word``, give it back as it was.
    A source misses its target by half a block at most while it has few blocks, and by one in 8,192 of its size beyond
    that. Texts without words are left out; a null source is a source of its own; repeated rows are texts like any other.
    """
    blocks = texts.where("size > 0").select("source", "size", F.posexplode(_keys(seed, F.col("doc_id"), F.col("size"))).alias("i", "key"))
    blocks = blocks.select("source", "key", _cell(F.col("key")).cast("int").alias("cell"), F.least(F.lit(BLOCK_WORDS), F.col("size") - F.col("i") * BLOCK_WORDS).alias("words"))
    cells = {source: np.zeros((1 << CELL_BITS, 2), np.int64) for source in targets}
    for r in blocks.groupBy("source", "cell").agg(F.count("*").alias("n"), F.sum("words").alias("words")).collect():  # at most 4,096 a source
        cells[r["source"]][r["cell"]] = r["n"], r["words"]
    quotas = np.array([_draws(cells[s], targets[s], repeats) for s in targets], np.int64)
    shards = max(1, -(-int(sum(targets.values())) // SHARD_WORDS))
    starts = np.hstack([np.zeros((len(quotas), 1), np.int64), shard_quotas(quotas, shards, seed).cumsum(axis=1)])
    shared = docs.sparkSession.sparkContext.broadcast(_edges(blocks, cells, dict(zip(targets, starts, strict=True)), repeats))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, TEXTS):
                yield _pieces(whole.slice(i, TEXTS), shared.value, shards)

    sized = docs.select(F.col("doc_id").cast("long"), "source", "text", word_count(F.col("text")).alias("size")).where("size > 0")
    pieces = sized.withColumn("keys", _keys(seed, F.col("doc_id"), F.col("size"))).mapInArrow(run, _PIECES)
    pieces.repartitionById(shards, "shard").sortWithinPartitions("shard", "place", "doc_id", "first_word").write.option("compression", "zstd").parquet(path)


def _pieces(batch: pa.RecordBatch, edges: dict[str | None, np.ndarray], shards: int) -> pa.RecordBatch:
    """Cut the drawn blocks out of their texts, with the white space after them. Neighbours that meet in a shard stay apart."""
    rows, shard, place, first, count, cut = [], [], [], [], [], []
    for row, (source, text, size, keys) in enumerate(zip(*(batch[c].to_pylist() for c in ("source", "text", "size", "keys")), strict=True)):
        keys, marks = np.array(keys, np.int64), None
        for turn, starts in enumerate(edges[source]):
            of = np.searchsorted(starts, keys, "right") - 1
            for block in np.flatnonzero((of >= 0) & (of < shards)).tolist():
                low, high = block * BLOCK_WORDS, min((block + 1) * BLOCK_WORDS, size)
                if marks is None and size > BLOCK_WORDS:
                    marks = [m.start() for m in re.finditer(WORD, text)] + [len(text)]
                    marks[0] = 0
                rows.append(row)
                shard.append(int(of[block]))
                place.append(int(keys[block]) ^ _TURN * turn)
                first.append(low)
                count.append(high - low)
                cut.append(text[marks[low]:marks[high]] if marks else text)
    taken = pa.array(rows, pa.int64())
    columns = [
        batch["doc_id"].take(taken), batch["source"].take(taken), pa.array(shard, pa.int32()), pa.array(place, pa.int64()),
        pa.array(first, pa.int64()), pa.array(count, pa.int64()), pa.array(cut, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "shard", "place", "first_word", "n_words", "text"])

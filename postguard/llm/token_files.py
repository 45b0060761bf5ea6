"""Store the token ids of a corpus in order, as compact binary files.

A file set is a folder with ``codes`` (the length of each id's Huffman code, from counts
over the whole corpus) and ``blocks``. A block holds the ids of consecutive documents as
one bit string, with the bit offset of every 256th id, and can be decoded by itself. Both
parts are Parquet, so they are written and committed by Spark on any shared storage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from postguard.llm.huffman import Codebook, code_lengths
from postguard.session import work_dir

#: A block is closed once it holds this many ids; documents are never cut.
BLOCK_IDS = 1 << 18
#: A worker remembers the ids of the first words it meets, up to about this many.
REMEMBERED_WORDS = 1_000_000
#: Texts encoded at a time, and words.
TEXTS, WORDS = 1000, 4096
_BLOCKS = "part int, first_id long, doc_ids array<long>, n_ids array<long>, checkpoints array<long>, bits binary"


# What the tokenizer's split pattern makes of a character, for those where that is beyond doubt.
_END, _BLANK, _WHITE, _OTHER, _SIGN, _DIGIT, _LETTER = range(7)
_SIGNS = "!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~"  # not those that stand inside words
_LETTERS = ("AZ", "az", "\u00c0\u00d6", "\u00d8\u00f6", "\u00f8\u024f", "\u0391\u03a1", "\u03a3\u03f5", "\u0400\u0481", "\u048a\u052f")
_WORD = re.compile(f" (?:[{''.join(f'{first}-{last}' for first, last in _LETTERS)}]+|[0-9]+)")


def _kinds() -> np.ndarray:
    """The kind of every character."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    kinds[[ord(c) for c in _SIGNS]] = _SIGN
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    for first, last in _LETTERS:
        kinds[ord(first):ord(last) + 1] = _LETTER
    kinds[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _WHITE
    kinds[ord(" ")] = _BLANK
    return kinds


def _is_cut(before: int, own: int, after: int) -> bool:
    """Whether the tokenizer always cuts before a character of kind ``own`` that stands between these two."""
    white = (_BLANK, _WHITE)
    if before in white:  # the last of several goes by itself, or with the next word if it is a blank
        return after not in (*white, _END) if own in white else before == _WHITE
    return own in white or (before != own and _OTHER not in (before, own))


_KINDS = _kinds()
_CUTS = np.array([_is_cut(i >> 6, i >> 3 & 7, i & 7) for i in range(7 << 6)])
#: The characters that stand for bytes in a byte-level vocabulary. Line ends, which part words here, become blanks.
_SPELT = np.array([b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else 0 for b in range(256)], "<u4")
_SPELT[_SPELT == 0] = 256 + np.arange((_SPELT == 0).sum())
_SPELT[ord("\n")] = ord(" ")


class WordEncoder:
    """Encodes texts word by word, remembering words.

    The ids of the pieces between places where the tokenizer always cuts, joined, are the
    ids of the text.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.letters = Tokenizer(self.tokenizer.model)  # for words that need no further cuts, already spelt in the vocabulary's characters
        self.letters.pre_tokenizer = CharDelimiterSplit(" ")
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token)  # byte-level tokens have one character for each byte
        self.known: dict[str, bytes] = dict(zip(_SIGNS, self._ids(list(_SIGNS)), strict=True))

    def encode(self, texts: list[str], end: int) -> list[bytes]:
        """Packed unsigned 32-bit ids of each text, followed by ``end``."""
        bounds = np.cumsum([0, *map(len, texts)])
        pieces, firsts = _pieces("".join(texts), bounds)
        # Each different piece is looked up once; Arrow then lays the ids of all pieces out in a row.
        pieces = pieces.dictionary_encode()
        ids = pa.array(self._lookup(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(pieces.indices)
        row, last = memoryview(ids.buffers()[2] or b""), np.array([end], "<u4").tobytes()
        places = np.frombuffer(ids.buffers()[1], np.int64)[firsts].tolist() if len(ids) else [0] * len(bounds)
        return [b"".join([row[a:b], last]) for a, b in pairwise(places)]

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces, remembering new ones while there is room."""
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        fresh = self._encode([pieces[i] for i in new])
        for i in new:
            found[i] = fresh[pieces[i]]
        if len(self.known) < REMEMBERED_WORDS:
            self.known |= fresh
        return found

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of different pieces. Words that follow a blank are encoded many at a time, as one text, whose ids are cut where words end."""
        words = [p for p in pieces if _WORD.fullmatch(p)]
        found = {}
        for i in range(0, len(words), WORDS):
            part = words[i:i + WORDS]
            data = np.frombuffer("\n".join([*part, ""]).encode(), np.uint8)
            ids = self._ids([_SPELT[data[:-1]].tobytes().decode("utf-32-le")], self.letters)[0]
            ends = np.flatnonzero(data == ord("\n")) - np.arange(len(part))
            cuts = 4 * (np.searchsorted(np.cumsum(self.lengths[np.frombuffer(ids, "<u4")]), ends) + 1)
            found |= {w: ids[a:b] for w, (a, b) in zip(part, pairwise([0, *cuts.tolist()]), strict=True)}
        others = [p for p in pieces if p not in found]
        return found | dict(zip(others, self._ids(others), strict=True))

    def _ids(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        encoded = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]


def _pieces(text: str, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut joined texts where the tokenizer always does; also returns the first piece of each text, and the number of pieces."""
    kinds, data = _KINDS[np.frombuffer(text.encode("utf-32-le"), "<u4")], text.encode()
    after = np.append(kinds[1:], np.uint8(_END))
    after[bounds[1:][bounds[1:] > 0] - 1] = _END
    cut = np.ones(len(kinds) + 1, bool)
    cut[1:-1] = _CUTS[(kinds[:-1].astype(np.uint16) << 6) | (kinds[1:] << 3) | after[1:]]
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    firsts = np.searchsorted(cuts, bounds)
    if len(data) > len(kinds):  # from characters to bytes
        cuts = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))[cuts]
    return pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]), firsts


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode(docs: DataFrame, tokenizer: str, end: int = 0) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, ``end`` included: packed, then compressed with zstd.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, squeeze = _encoder(tokenizer), zstandard.ZstdCompressor(1)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                part = batch.slice(i, TEXTS)
                ids = encoder.encode([t or "" for t in part["text"].to_pylist()], end)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([squeeze.compress(x) for x in ids], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def _unpacked(ids: pa.Array) -> list[np.ndarray]:
    expand = zstandard.ZstdDecompressor()
    return [np.frombuffer(expand.decompress(x.as_py()), "<u4") for x in ids]


def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus; as long as the vocabulary in use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                more = np.bincount(np.concatenate(_unpacked(batch["ids"].slice(i, TEXTS))), minlength=len(total))
                more[:len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    sums = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(sums["id"].max()) + 1 if len(sums) else 1, np.int64)
    counts[sums["id"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def write_corpus(docs: DataFrame, tokenizer: str, path: str, end: int = 0) -> None:
    """Encode all texts and write them under ``path`` in ascending order of ``doc_id``.

    Null texts count as empty and have the end id only; rows without an id come first;
    repeated rows are all written.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "token-ids")
    encode(docs, tokenizer, end).write.option("compression", "none").parquet(folder)
    encoded = spark.read.parquet(folder)
    lengths = code_lengths(id_counts(encoded))
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
    book = spark.sparkContext.broadcast(lengths)  # one number for each id of the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, first = Codebook.of(book.value), TaskContext.get().partitionId(), 0
        names, parts, held = [], [], 0

        def block() -> pa.RecordBatch:
            bits, checkpoints = codes.encode(np.concatenate(parts).astype(np.int64))
            row = [part, first, names, [len(p) for p in parts], checkpoints, bits]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, kinds, strict=True)], ["part", "first_id", "doc_ids", "n_ids", "checkpoints", "bits"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _unpacked(batch["ids"]), strict=True):
                names.append(doc_id)
                parts.append(ids)
                held += len(ids)
                if held >= BLOCK_IDS:
                    yield block()
                    first, names, parts, held = first + held, [], [], 0
        if parts:
            yield block()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, packed.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas().sort_values("id")["bits"].to_numpy(np.int64)
    book = spark.sparkContext.broadcast(codes)
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook.of(book.value)
        for batch in batches:
            for row in range(batch.num_rows):
                counts = np.asarray(batch["n_ids"][row].values)
                ends = np.cumsum(counts)
                ids = codes.decode(batch["bits"][row].as_py(), np.asarray(batch["checkpoints"][row].values), int(ends[-1])).astype("<u4")
                starts = ends - counts
                packed = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(starts + batch["start"][row].as_py()), pa.array(counts), pa.array(packed, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("offset"))  # one row for each written file
    placed = blocks.join(F.broadcast(offsets), "part").withColumn("start", F.col("first_id") + F.col("offset"))
    return placed.select("start", "doc_ids", "n_ids", "checkpoints", "bits").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")

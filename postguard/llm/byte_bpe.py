"""Byte-level BPE encoding and decoding of texts of any length.

A long text is encoded in halves. Where two encoded halves meet, the words around the
cut are encoded again, in a window that grows until it ends where a word surely ends on
both sides: at white space after another character, where the split pattern always
cuts. Ids outside that window can't change. Joining is associative, so the halves form a
tree. Decoding joins the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is split before merging: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts up to this many characters are encoded in one piece.
LEAF_CHARS = 2000
#: Characters on each side of a cut that are looked at first.
WINDOW_CHARS = 64
_WORD_END = re.compile(r"(?<=\S)(?= )")
#: Runs of white space from this length on are too much for the split pattern.
LONG_BLANKS = 100_000
_BLANKS = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_BLANKS},}}")


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file (base64, blank, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file; one per Python worker."""
    with open(path, "rb") as file:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file.readlines()), special_tokens={})


def _ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text in one piece. Very long white space is cut out as the pattern would: all but what stands before a word."""
    if len(text) < LONG_BLANKS:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in _BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()]) + encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def encode_text(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS) -> np.ndarray:
    """The ids of a whole text, as unsigned 32-bit integers."""
    if len(text) <= leaf:
        return np.array(_ids(encoding, text), "<u4")
    half = len(text) // 2
    return _join(encoding, text, half, encode_text(encoding, text[:half], leaf), encode_text(encoding, text[half:], leaf))


def _join(encoding: tiktoken.Encoding, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of ``text`` from those of its parts before and after ``cut``."""
    reach = WINDOW_CHARS
    while True:
        low, high = max(cut - reach, 0), min(cut + reach, len(text))
        start = next((m.start() for m in _WORD_END.finditer(text, low, cut) if m.start() > low), 0 if low == 0 else None)
        end = next((m.start() for m in _WORD_END.finditer(text, cut, high) if m.start() > cut), len(text) if high == len(text) else None)
        if start is not None and end is not None:
            break
        reach *= 2
    before = len(left) - len(_ids(encoding, text[start:cut]))
    after = len(_ids(encoding, text[cut:end]))
    return np.concatenate([left[:before], np.array(_ids(encoding, text[start:end]), "<u4"), right[after:]])


def decode_ids(encoding: tiktoken.Encoding, ids: np.ndarray, leaf: int = LEAF_CHARS) -> bytes:
    """The bytes of a sequence of ids."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode_ids(encoding, ids[:half], leaf) + decode_ids(encoding, ids[half:], leaf)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text: little-endian unsigned 32-bit integers, packed.

    ``ranks`` is the path of a rank file that every executor can open. Null and empty
    texts give no ids. Repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks)
        for batch in batches:
            ids = [encode_text(encoding, t.as_py() or "").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``ids`` stand for; null ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks)
        for batch in batches:
            data = [decode_ids(encoding, np.frombuffer(i.as_py() or b"", "<u4")) for i in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(data, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")

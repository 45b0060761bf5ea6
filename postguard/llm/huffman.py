"""Canonical Huffman codes of limited length for arrays of small integers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longest code. Up to 2**20 different ids can have one.
MAX_BITS = 20
#: Ids between two bit-offset checkpoints. Decoding goes on from all checkpoints at once.
STEP = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, the best possible under the limit; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    own, pairs, levels = counts[used].astype(np.float64), np.empty(0), []
    for _ in range(max_bits):  # package-merge: ids and pairs of the level before, lightest first
        both = np.concatenate([own, pairs])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(own))
        both = both[order]
        pairs = both[0:len(both) // 2 * 2:2] + both[1::2]
    take = 2 * len(used) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:take].sum())
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Codes in order of length, then id, so the lengths alone define them."""

    lengths: np.ndarray
    codes: np.ndarray
    table: np.ndarray

    @staticmethod
    def of(lengths: np.ndarray) -> Codebook:
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = 1 << (MAX_BITS - lengths[order])
        codes = np.zeros(len(lengths), np.uint64)
        codes[order] = (np.cumsum(room) - room) >> (MAX_BITS - lengths[order])
        table = np.zeros(1 << MAX_BITS, np.int32)  # next bits -> id and length
        filled = np.repeat((order << 5 | lengths[order]).astype(np.int32), room)
        table[:len(filled)] = filled
        return Codebook(lengths, codes, table)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of these ids and where every ``STEP``-th one starts."""
        bits = self.lengths[ids]
        at = np.cumsum(bits) - bits
        shifted = self.codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
        word, size = at >> 5, int(at[-1] >> 5) + 2 if len(ids) else 0
        # Codes don't overlap, so adding them up joins their bits.
        words = np.bincount(word, shifted >> np.uint64(32), size) + np.bincount(word + 1, shifted & np.uint64(0xFFFFFFFF), size)
        return words.astype(">u4").tobytes(), at[::STEP].astype(np.int64)

    def decode(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` ids."""
        padded = np.frombuffer(data + bytes(STEP * MAX_BITS // 8 + 8), np.uint8).astype(np.uint32)
        ahead = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        at, found = checkpoints.copy(), np.empty((STEP, len(checkpoints)), np.int32)
        for k in range(STEP):
            entry = self.table[(ahead[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32)) & np.uint32((1 << MAX_BITS) - 1)]
            found[k] = entry >> 5
            at += entry & 31
        return found.T.ravel()[:count]

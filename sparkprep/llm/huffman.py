"""Canonical Huffman codes of limited length, over arrays of token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

MAX_BITS = 20  # the coder's 32-bit windows allow up to 25
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits for each symbol that minimise the total for ``counts``, by package-merge.

    Every count must be positive.  The limit rises where that many symbols need more bits.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    max_bits = max(max_bits, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    row, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        at = np.argsort(both, kind="stable")
        row = both[at]
        is_leaf.append(at < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(is_leaf):
        own = int(leaf[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Code:
    """The canonical code of symbols ``ids`` with the given lengths: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, bits = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(bits.max(initial=1))
        spans = 1 << (self.width - bits)
        starts = np.cumsum(spans) - spans
        self.code = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        self.bits = np.zeros_like(self.code)
        self.code[self.ids], self.bits[self.ids] = starts >> (self.width - bits), bits

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbol and its bits for every possible next ``width`` bits."""
        bits = self.bits[self.ids]
        spans = 1 << (self.width - bits)
        missing = (1 << self.width) - int(spans.sum())
        symbols = np.append(np.repeat(self.ids.astype("<u4"), spans), np.zeros(missing, "<u4"))
        return symbols, np.append(np.repeat(bits.astype(np.uint8), spans), np.ones(missing, np.uint8))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit stream, and the bit offset of every 256th id as unsigned 64-bit integers."""
        if not len(ids):
            return b"", b""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        field = self.code[ids] << (64 - bits - (starts & 31))
        first = np.flatnonzero(np.diff(starts >> 5, prepend=-1))  # codes are shorter than 32 bits, so one starts in each word
        windows = np.bitwise_or.reduceat(field, first).view(np.uint64)
        stream = np.zeros(len(windows) + 1, ">u4")
        stream[:-1] = windows >> 32
        stream[1:] |= (windows & 0xFFFFFFFF).astype(np.uint32)
        return stream.tobytes()[: (int(ends[-1]) + 7) // 8], starts[::CHECKPOINT_IDS].astype("<u8").tobytes()

    def decode(self, stream: bytes, checkpoints: bytes, n_ids: int) -> np.ndarray:
        """The ids; all stretches between checkpoints advance together, one id at a time."""
        data = np.frombuffer(stream + bytes(8), np.uint8).astype(np.int64)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        out = np.empty((CHECKPOINT_IDS, len(at)), "<u4")
        symbol_of, bits_of = self.table
        last = len(window) - 1
        shift, mask = 32 - self.width, (1 << self.width) - 1
        for k in range(CHECKPOINT_IDS if len(at) else 0):
            entry = (window[np.minimum(at >> 3, last)] >> (shift - (at & 7))) & mask
            out[k] = symbol_of[entry]
            at += bits_of[entry]
        return out.T.reshape(-1)[:n_ids]

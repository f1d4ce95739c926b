"""Canonical Huffman codes of limited length, with vectorised encoding and table-driven decoding."""

from __future__ import annotations

import numpy as np

#: No code is longer, so that one table look-up decodes a symbol.
MAX_BITS = 18
#: A checkpoint notes the bit offset of every so many symbols; decoding can start at each.
CHECKPOINT = 512


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The code length of each symbol (0: never used) for the fewest bits in all, by package-merge.

    Each round pairs up the cheapest packages of the one before and sorts them in among the
    symbols; the 2n - 2 cheapest items of the last round tell how often each symbol is counted.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    rounds, weights = [], leaves
    rounds.append(np.ones(len(leaves), bool))
    for _ in range(max_bits - 1):
        pairs = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        weights = both[order]
        rounds.append(order < len(leaves))
    take = 2 * len(used) - 2
    for is_leaf in reversed(rounds):
        n = int(is_leaf[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that the lengths alone determine: ascending by length, then by symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    if len(used):
        longest = int(lengths[used].max())
        spans = np.uint64(1) << (longest - lengths[used].astype(np.uint64))
        codes[used] = (np.cumsum(spans) - spans) >> (longest - lengths[used].astype(np.uint64))
    return codes


def encode(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Encodes many sequences; sequence i is symbols[starts[i]:starts[i + 1]] and begins at a full byte.

    Returns the bytes, where each sequence's bytes start (and the last end), and the bit offset of every symbol.
    """
    bits = lengths[symbols].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    size = (ends[starts[1:]] - ends[starts[:-1]] + 7) // 8
    bytes_at = np.concatenate([[0], np.cumsum(size)])
    offset = ends[:-1] + np.repeat(bytes_at[:-1] * 8 - ends[starts[:-1]], np.diff(starts))
    words = np.zeros(bytes_at[-1] // 8 + 2, np.uint64)
    if len(symbols):
        word, room = offset >> 6, 64 - (offset & 63) - bits
        code = codes[symbols]
        over = room < 0
        high = np.where(over, code >> np.where(over, -room, 0).astype(np.uint64), code << np.where(over, 0, room).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.add.reduceat(high, first)
        words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return words.byteswap().tobytes()[: bytes_at[-1]], bytes_at, offset


class Decoder:
    """Decodes from many bit offsets at once with one table look-up a symbol."""

    def __init__(self, lengths: np.ndarray):
        self.bits = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        used = used[np.lexsort((used, lengths[used]))]
        spans = 1 << (self.bits - lengths[used].astype(np.int64))
        self.symbol = np.zeros(1 << self.bits, np.uint32)
        self.symbol[: spans.sum()] = np.repeat(used, spans)
        self.length = lengths.astype(np.int64)[self.symbol]

    def decode(self, data: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The symbols of all runs, one after the other; run i starts at bit offsets[i] and has counts[i] symbols."""
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        order = np.argsort(-counts, kind="stable")
        at, left = offsets[order].astype(np.int64), counts[order]
        target = (np.cumsum(counts) - counts)[order]
        out = np.zeros(int(counts.sum()), np.uint32)
        live = np.searchsorted(-left, -np.arange(1, left.max(initial=0) + 1), "right")
        for step, n in enumerate(live):
            here = at[:n]
            index = (window[here >> 3] >> (32 - self.bits - (here & 7)).astype(np.uint32)) & np.uint32((1 << self.bits) - 1)
            out[target[:n] + step] = self.symbol[index]
            here += self.length[index]
        return out

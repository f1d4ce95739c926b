"""Hashes of words and word sequences, computed for whole Arrow columns at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. All hashes are unsigned 64-bit integers and the same on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes hashed at once; a longer text is cut between words.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = mix(np.arange(1, 257))
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_PLACE = mix(np.arange(1 << 16) + (1 << 20)) | np.uint64(1)
#: Multipliers for the places in a word sequence.
PLACES = mix(np.arange(256) + (1 << 30)) | np.uint64(1)


def binary_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and where each value starts (and the last ends)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and where each text's words start (and the last end)."""
    data, offsets = binary_values(column)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end - 1]]:
            gap = np.flatnonzero(_SPACE[data[end : end + SLICE_BYTES]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + SLICE_BYTES, len(data))
        part = data[at:end]
        inside = ~_SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        begins[cut] = inside[cut]
        first = np.flatnonzero(begins)
        if len(first):
            at_word = np.maximum.accumulate(np.where(begins, np.arange(len(part)), 0))
            place = np.arange(len(part)) - at_word
            summed = np.add.reduceat(_BYTE[part] * _PLACE[place & 0xFFFF], first)
            hashes.append(mix(summed))
            starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def sequence_hashes(words: np.ndarray, places: list[int]) -> np.ndarray:
    """For every position, the hash of the words at the given distances after it."""
    n = len(words) - max(places)
    total = np.zeros(max(n, 0), np.uint64)
    for k in places if n > 0 else []:
        total += words[k : k + n] * PLACES[k]
    return mix(total)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """For every text, the sorted distinct hashes of its five-word sequences.

    A text with fewer words has its whole sequence as one; a text without words has none.
    """
    words, starts = word_hashes(column)
    runs = sequence_hashes(words, list(range(SHINGLE_WORDS)))
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            sets.append(mix((words[a:b] * PLACES[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

"""Words of whole texts as numpy arrays: boundaries, 64-bit hashes and rolling windows.

A word is a maximal run of characters other than the space and U+0009 to
U+000D. Texts stay in the bytes of their Arrow array and every step works on
all words of a batch at once, so a task needs a few dozen nanoseconds a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each ordered pair of hashes."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out += right
    out ^= np.uint64(0x2545F4914F6CDD1D)
    return mix(out)


@dataclass
class Words:
    """Words of a batch of texts; ``bounds[d]:bounds[d + 1]`` are the words of text ``d``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, eight bytes at a time."""
        size = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        at = np.ndarray((len(self.data) + 1,), "<u8", padded.data, strides=(1,))
        out = at[self.starts] & LOW_BYTES[np.minimum(size, 8)]
        out ^= size.astype(np.uint64) << np.uint64(56)
        mix(out)
        rest, done = np.flatnonzero(size > 8), 8
        while len(rest):
            part = at[self.starts[rest] + done] & LOW_BYTES[np.minimum(size[rest] - done, 8)]
            out[rest] = join_hashes(out[rest], part)
            done += 8
            rest = rest[size[rest] > done]
        return out


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins and the last one ends; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """The words of every text; a null text has none. ``lower`` folds A to Z."""
    data, offsets = text_buffer(texts)
    return runs(LOWER[data] if lower else data, ~IS_BLANK[data], offsets)


def runs(data: np.ndarray, chosen: np.ndarray, offsets: np.ndarray) -> Words:
    """The maximal runs of chosen bytes in every text."""
    inside = np.append(chosen, False)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[offsets[:-1]] = inside[offsets[:-1]]  # a text's end also ends its last word
    cut = offsets[1:][offsets[1:] > 0] - 1
    last[cut] = inside[cut]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, in order."""
    if len(hashes) < size:
        return hashes[:0]
    whole, covered, power, width = None, 0, hashes, 1
    while True:
        if size & width:
            whole = power if whole is None else join_hashes(whole[: len(power) - covered], power[covered : covered + len(whole)])
            covered += width
        if covered == size:
            return whole[: len(hashes) - size + 1].copy()
        power = join_hashes(power[:-width], power[width:])
        width *= 2


def inside_one_text(words: Words, size: int) -> np.ndarray:
    """For each rolling window, whether all its words belong to the same text."""
    owner = words.owner
    return owner[: max(0, len(owner) - size + 1)] == owner[size - 1 :]


def joined_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text again from its kept words, with one space between two words."""
    starts, ends, owner = words.starts[keep], words.ends[keep], words.owner[keep]
    more = np.zeros(len(owner), bool)
    more[:-1] = owner[1:] == owner[:-1]
    data = np.append(words.data, np.uint8(0))
    data[ends[more]] = 0x20
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    np.subtract.at(edge, ends + more, 1)
    size = np.bincount(owner, ends - starts + more, len(words.bounds) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)])
    kept = data[np.cumsum(edge[:-1], dtype=np.int8).astype(bool)]
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])

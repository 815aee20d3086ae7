"""Byte-level BPE of whole texts with the tokenizers library, one call per distinct word.

The tokenizer merges nothing across the borders of its split pattern, so texts
are cut there. All cuts, hashes and look-ups of a batch are array operations;
only words that this process has not met before reach the library.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelspark.llm.words import IS_BLANK, Words, text_buffer

SLOT_BITS = 22
MOST_WORDS = 1_800_000
LONG_BYTES = 64
LINES = 32
PIECE_BYTES = 4 << 20

# What a byte tells about its character: white space, letter, digit, other sign, or nothing alone.
BLANK, LETTER, DIGIT, SIGN, UNCLEAR = range(5)
KINDS = np.full(256, UNCLEAR, np.uint8)
KINDS[:128] = SIGN
KINDS[IS_BLANK] = BLANK
KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = LETTER
KINDS[ord("0") : ord("9") + 1] = DIGIT
KINDS[ord("'")] = UNCLEAR  # contractions are split in their own way
# This byte leads the letters U+00C0 to U+00FF, among which are two signs.
LATIN, LATIN_SIGNS = 0xC3, [0x97, 0xB7]
# Bytes that begin white space beyond ASCII, and that white space itself.
WIDE_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
WIDE_SPACE = re.compile("[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class KnownWords:
    """Token ids of words by 64-bit hash: an open table of slots beside one array of all ids.

    A new word has the hash of a known one with a probability below 2 ** -43. When
    ``MOST_WORDS`` are known the table starts anew, which bounds memory.
    """

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(1 << SLOT_BITS, np.uint64)
        self.numbers = np.zeros(1 << SLOT_BITS, np.int32)
        self.ends, self.ids = np.zeros(1, np.int32), np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return len(self.ends) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1 for those not known. No hash may be 0."""
        out, rows, wanted = np.full(len(hashes), -1, np.int32), np.arange(len(hashes)), hashes
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        while len(rows):
            there = self.hashes[slots]
            hit = there == wanted
            out[rows[hit]] = self.numbers[slots[hit]]
            more = ~hit & (there != 0)
            rows, wanted, slots = rows[more], wanted[more], (slots[more] + 1) & (len(self.hashes) - 1)
        return out

    def add(self, hashes: np.ndarray, count: np.ndarray, ids: np.ndarray) -> None:
        """Remember distinct new words; ``ids`` holds ``count`` ids of each in turn."""
        numbers = np.arange(len(self), len(self) + len(hashes), dtype=np.int32)
        self.ends = np.concatenate([self.ends, (len(self.ids) + np.cumsum(count)).astype(np.int32)])
        self.ids = np.concatenate([self.ids, ids])
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        while len(hashes):
            free = self.hashes[slots] == 0
            self.hashes[slots[free]] = hashes[free]
            placed = self.hashes[slots] == hashes
            self.numbers[slots[placed]] = numbers[placed]
            hashes, numbers, slots = hashes[~placed], numbers[~placed], (slots[~placed] + 1) & (len(self.hashes) - 1)


@lru_cache(maxsize=2)
def known_words(path: str) -> KnownWords:
    """The words that this process has encoded with a tokenizer, kept from task to task."""
    return KnownWords()


def _whole_texts(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, special: list[str]) -> np.ndarray:
    """Texts not to be cut: those with white space beyond ASCII or with the text of a special token."""
    whole = np.zeros(len(texts), bool)
    for token in special:
        whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
    wide = np.flatnonzero(WIDE_LEADS[data])
    for text in np.unique(np.searchsorted(offsets, wide, side="right") - 1).tolist():
        whole[text] |= bool(WIDE_SPACE.search(data[offsets[text] : offsets[text + 1]].tobytes().decode()))
    return np.flatnonzero(whole)


def cut_texts(texts: pa.Array, special: list[str]) -> tuple[Words, np.ndarray]:
    """Pieces that the tokenizer treats apart, and which of them are to be encoded alone.

    A word or sign takes the space before it; other white space makes pieces of its own.
    """
    data, offsets = text_buffer(texts)
    kinds = KINDS[data]
    after = np.flatnonzero(data[:-1] == LATIN) + 1
    kinds[after - 1] = kinds[after] = np.where(np.isin(data[after], LATIN_SIGNS), UNCLEAR, LETTER)
    blank = kinds == BLANK
    start = np.zeros(len(data) + 1, bool)
    start[offsets[:-1]] = True
    start = start[:-1]
    ends_text = np.append(start[1:], True)
    start[1:] |= blank[1:] & ~blank[:-1]  # a run of white space
    start[:-1] |= blank[:-1] & ~blank[1:] & ~ends_text[:-1]  # its last character, if a word follows
    start[1:] |= ~blank[1:] & blank[:-1] & (data[:-1] != 0x20)  # a word that takes no space
    whole = _whole_texts(texts, data, offsets, special)
    for text in whole.tolist():
        start[offsets[text] + 1 : offsets[text + 1]] = False
    starts = np.flatnonzero(start)
    unclear = np.zeros(len(starts) + 1, bool)
    unclear[np.searchsorted(starts, np.flatnonzero(kinds == UNCLEAR), side="right") - 1] = True
    unclear[np.searchsorted(starts, offsets[whole])] = True
    turns = np.flatnonzero((kinds[1:] != kinds[:-1]) & ~blank[1:] & ~blank[:-1]) + 1
    start[turns[~unclear[np.searchsorted(starts, turns, side="right") - 1]]] = True
    starts = np.flatnonzero(start)
    words = Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets))
    alone = blank[words.ends - 1] | (words.ends - starts > LONG_BYTES)
    alone[words.bounds[whole[offsets[whole + 1] > offsets[whole]]]] = True
    return words, alone


def _hashes(words: Words) -> np.ndarray:
    """A hash other than 0 of each piece; long ones are hashed one by one."""
    long = np.flatnonzero(words.ends - words.starts > LONG_BYTES)
    out = Words(words.data, words.starts, np.minimum(words.ends, words.starts + LONG_BYTES), words.bounds).hashes()
    for at in long.tolist():
        digest = hashlib.blake2b(words.data[words.starts[at] : words.ends[at]], digest_size=8).digest()
        out[at] = int.from_bytes(digest, "little")
    out[out == 0] = 1
    return out


def _encode_new(tokenizer: Tokenizer, words: Words, at: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each of the pieces ``at`` has, and all their ids. Those not ``alone`` come first and share lines."""
    data = words.data.tobytes()
    pieces = [data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
    single = int(np.count_nonzero(~alone))
    lines = [b"\n".join([*pieces[begin : min(begin + LINES, single)], b""]).decode() for begin in range(0, single, LINES)]
    found = [e.ids for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
    ids = np.fromiter(chain.from_iterable(found), np.uint32)
    line_end = ids == tokenizer.encode("\n", add_special_tokens=False).ids[0]
    count = np.diff(np.flatnonzero(line_end), prepend=-1) - 1
    rest = [np.array(tokenizer.encode(p.decode(), add_special_tokens=False).ids, np.uint32) for p in pieces[single:]]
    return np.concatenate([count, [len(r) for r in rest]]).astype(np.int64), np.concatenate([ids[~line_end], *rest])


def _encode_part(path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokenizer, known = load_tokenizer(path), known_words(path)
    words, alone = cut_texts(texts, [t.content for t in tokenizer.get_added_tokens_decoder().values()])
    hashes = _hashes(words)
    if len(known) > MOST_WORDS:
        known.clear()
    numbers = known.find(hashes)
    missing = np.flatnonzero(numbers < 0)
    if len(missing):
        new, first = np.unique(hashes[missing], return_index=True)
        at = missing[first]
        order = np.argsort(alone[at], kind="stable")
        known.add(new[order], *_encode_new(tokenizer, words, at[order], alone[at[order]]))
        numbers[missing] = known.find(hashes[missing])
    first = known.ends[numbers]
    count = known.ends[numbers + 1] - first
    ends = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
    ids = known.ids[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])]
    return ids, ends[words.bounds]


def encode_texts(path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and the bounds of each text's part. Null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ids, bounds, begin = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0, np.int64)
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, before + PIECE_BYTES, side="right")))
        part, part_bounds = _encode_part(path, texts.slice(begin, stop - begin))
        ids.append(part)
        bounds.append(part_bounds[1:] + bounds[-1][-1])
        begin = stop
    return np.concatenate(ids), np.concatenate(bounds)


def text_encoder(path: str, end: int | None = None) -> Callable[[pa.Array], list[bytes]]:
    """A function from texts to the little-endian uint32 ids of each; ``end`` is appended to every text."""
    tail = b"" if end is None else np.uint32(end).tobytes()

    def encode(texts: pa.Array) -> list[bytes]:
        ids, bounds = encode_texts(path, texts)
        data, at = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
        return [data[a:b] + tail for a, b in zip(at, at[1:])]

    return encode

"""BPE by speculation: greedy longest match first, exact merging only where that is wrong.

A token sequence is what BPE gives for a word exactly if each token is what BPE
gives for its own characters and no merge would ever cross the border between two
neighbours. So a greedy match over the vocabulary proposes tokens, the borders of
all words are checked together in arrays, and only words with a failing border
are merged pair by pair, again many at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, pre_tokenizers

from reelspark.llm.bytebpe import load_tokenizer
from reelspark.llm.neardup import pieces
from reelspark.llm.wordcache import WordCache

NEVER = np.int64(1 << 40)
WORD_END = ""
CACHE_WORDS = 150_000
LONGEST_WORD = 512
MERGE_ROWS = 4096
SPACE = regex.compile(r"\s+")
SEPARATORS = regex.compile(r"[\x1C-\x1F]")
NORMAL_WORDS = 64
ENCODED = "doc_id BIGINT, ids BINARY, decoded STRING"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


def _cut_bytes(tokens: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """The ids as little-endian uint32 bytes, cut before the given places."""
    data, ends = tokens.astype("<u4").tobytes(), [*(4 * cuts).tolist(), 4 * len(tokens)]
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def disputed_characters(pattern: str) -> frozenset[str]:
    """The characters that are letters or numbers here but not to the tokenizer, whose Unicode version differs."""
    library = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    # A letter makes one piece with the letter before it, and a number makes one piece with nothing.
    pieces = lambda before, found: {p for p, _ in library.pre_tokenize_str(" ".join(before + c for c in found))}
    letters, numbers = (regex.findall(rf"\p{{{kind}}}", every) for kind in "LN")
    joined, apart = pieces("a", letters), pieces("!", numbers)
    return frozenset([*(c for c in letters if "a" + c not in joined), *(c for c in numbers if "!" + c in apart)])


class WordBpe:
    """Merges, vocabulary and split pattern of a BPE tokenizer file with word ends."""

    def __init__(self, path: str):
        self.library: Tokenizer = load_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        self.names = {number: name for name, number in self.library.get_vocab(with_added_tokens=True).items()}
        self.special = [token["content"] for token in spec["added_tokens"]]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(f"{pattern}| ")
        self.disputed = disputed_characters(pattern)
        self.letters = {byte: letter for byte, letter in enumerate(byte_letters())}
        size = max(self.names) + 1
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        pairs, self.merged = [], np.zeros(len(model["merges"]), np.int64)
        for rank, (a, b) in enumerate(model["merges"]):
            token = vocab[a + b]
            self.rank[token], self.left[token], self.right[token] = rank, vocab[a], vocab[b]
            self.merged[rank] = token
            pairs.append(vocab[a] << 32 | vocab[b])
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = np.array(pairs)[order], order
        self.automaton = ahocorasick.Automaton()
        self.single = {}
        for name, number in vocab.items():
            key = name.removesuffix(self.suffix) + WORD_END if name.endswith(self.suffix) else name
            self.automaton.add_word(key, number)
            if len(key.rstrip(WORD_END)) == 1:
                self.single[key] = number
        self.automaton.make_automaton()

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; pairs that never merge get a rank above all others."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (a >= 0) & (b >= 0), self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border of each pair of neighbours.

        The merges that built both tokens are undone from the last to the first.
        Meanwhile the two parts at the border must not have merged earlier.
        """
        good = np.ones(len(a), bool)
        rows, limit = np.arange(len(a)), np.full(len(a), NEVER)
        while len(rows):
            crossed = self.pair_rank(a, b) < limit
            good[rows[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            more = ~crossed & (np.maximum(ra, rb) >= 0)
            rows, a, b, ra, rb = rows[more], a[more], b[more], ra[more], rb[more]
            undo = ra > rb
            limit = np.where(undo, ra, rb + 1)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
        return good

    def merge(self, words: list[str]) -> list[bytes]:
        """Exact BPE of words in byte letters: the lowest-ranked pair merges first, the leftmost of equals."""
        width = max(map(len, words)) + 1
        tokens = np.full((len(words), width), -1)
        for row, word in enumerate(words):
            tokens[row, : len(word)] = [*map(self.single.__getitem__, word[:-1]), self.single[word[-1] + WORD_END]]
        after = np.tile(np.arange(1, width + 1), (len(words), 1))
        before = np.tile(np.arange(-1, width - 1), (len(words), 1))
        ranks = np.full(tokens.shape, NEVER)
        ranks[:, :-1] = self.pair_rank(tokens[:, :-1], tokens[:, 1:])
        rows = np.arange(len(words))
        while True:
            at = ranks[rows].argmin(1)
            best = ranks[rows, at]
            rows, at, best = rows[best < NEVER], at[best < NEVER], best[best < NEVER]
            if not len(rows):
                return _cut_bytes(tokens[tokens >= 0], np.cumsum((tokens >= 0).sum(1))[:-1])
            gone = after[rows, at]
            follows, leads = after[rows, gone], before[rows, at]
            tokens[rows, at], tokens[rows, gone], ranks[rows, gone] = self.merged[best], -1, NEVER
            after[rows, at], before[rows, follows] = follows, at
            ranks[rows, at] = self.pair_rank(tokens[rows, at], tokens[rows, follows])
            has = leads >= 0
            ranks[rows[has], leads[has]] = self.pair_rank(tokens[rows[has], leads[has]], tokens[rows[has], at[has]])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Little-endian uint32 ids of words in byte letters."""
        found = list(self.automaton.iter_long(WORD_END.join([*words, ""])))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        last, tokens = np.array(found, np.int64).reshape(-1, 2).T
        owner = np.searchsorted(ends, last, side="right")
        bad = np.ones(len(words), bool)
        bad[owner[last == ends[owner] - 1]] = False  # a proposal must reach the word's end
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        bad[owner[inner[~self.compatible(tokens[inner], tokens[inner + 1])]]] = True
        out = _cut_bytes(tokens, np.searchsorted(owner, np.arange(1, len(words))))
        wrong = sorted(np.flatnonzero(bad).tolist(), key=lambda w: len(words[w]))
        for begin in range(0, len(wrong), MERGE_ROWS):
            part = wrong[begin : begin + MERGE_ROWS]
            for at, ids in zip(part, self.merge([words[w] for w in part]), strict=True):
                out[at] = ids
        return out

    def encode_pieces(self, texts: list[str]) -> list[bytes]:
        """Little-endian uint32 ids of short texts without white space."""
        parts: list[str] = []
        for begin in range(0, len(texts), NORMAL_WORDS):
            parts += self.split.findall(self.library.normalizer.normalize_str(" ".join(texts[begin : begin + NORMAL_WORDS])))
            parts.append(" ")
        distinct = [part for part in dict.fromkeys(parts) if part != " "]
        letters = "\n".join(distinct).encode().decode("latin-1").translate(self.letters | {10: "\n"}).split("\n") if distinct else []
        ids = dict(zip(distinct, self.encode_words(letters) if letters else [], strict=True))
        ids[" "] = None
        out, own = [], []
        for found in map(ids.__getitem__, parts):
            if found is None:
                out.append(b"".join(own))
                own = []
            else:
                own.append(found)
        return out

    def decode(self, ids: bytes) -> str:
        """The text of token ids, as the library joins them where a tokenizer names no decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def load_bpe(path: str) -> WordBpe:
    return WordBpe(path)


@lru_cache(maxsize=1)
def word_cache(path: str) -> WordCache:
    """The words that this process has encoded, kept from task to task."""
    return WordCache(CACHE_WORDS)


def cut_words(text: str) -> list[str]:
    """The words between white space as the tokenizer sees it; ``str.split`` also cuts at U+001C to U+001F."""
    return [w for w in SPACE.split(text) if w] if SEPARATORS.search(text) else text.split()


def encode_texts(bpe: WordBpe, texts: list[str], cache: WordCache) -> list[bytes]:
    """Ids of whole texts; ``cache`` remembers words between calls."""
    plain = [not any(s in t for s in bpe.special) for t in texts]
    cut = [cut_words(t) if ok else [] for t, ok in zip(texts, plain, strict=True)]
    new = cache.unknown(set().union(*cut))
    unusual = [w for w in new if len(w) > LONGEST_WORD or not (w.isascii() or bpe.disputed.isdisjoint(w))]
    new = list(set(new).difference(unusual))
    cache.update(zip(new, bpe.encode_pieces(new), strict=True))
    whole = lambda text: np.array(bpe.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    cache.update(zip(unusual, map(whole, unusual), strict=True))
    return [b"".join(map(cache.__getitem__, words)) if ok else whole(t) for t, words, ok in zip(texts, cut, plain, strict=True)]


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text with the tokenizer file at ``path`` and decode the ids again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row
    for each input row: ``doc_id``, ``ids`` (little-endian uint32) and ``decoded``.
    Null and empty texts have no ids and decode to an empty text. The result equals
    the tokenizers library's without special tokens added; texts with the text of a
    special token, words of over 512 characters and words with characters whose class
    Unicode versions dispute take the library's own path. ``path`` must be readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, cache = load_bpe(path), word_cache(path)
        for batch in pieces(batches):
            ids = encode_texts(bpe, batch["text"].fill_null("").to_pylist(), cache)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)

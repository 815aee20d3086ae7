"""Group the spelling variants of a corpus: words one edit apart, led by the most frequent one.

Words are found through an index of variable grams. A gram dictionary counts,
for each word length, how many words begin or end with which letters; only
frequent grams are kept, and a word is decomposed into the shortest gram at
either end that is not frequent. The two grams never overlap, so one edit affects one of them at
most, and near words meet in the list of the other. Where an edit can lie is also
what merges the lists: a pair counts in the list of the last gram only if the
first gram is affected. Every pair is verified letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.groups import found_in
from reelspark.llm.neardup import pieces
from reelspark.llm.storage import stored
from reelspark.llm.words import LOWER, Words, join_hashes, mix, runs, text_buffer

BATCH_BYTES = 8 << 20
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
LATIN = 0xC3  # leads the letters U+00C0 to U+00FF in UTF-8

SHORTEST_GRAM, LONGEST_GRAM = 2, 12
# A gram of more words than this is frequent; the limit rises so that the dictionary never holds more than MOST_GRAMS.
COMMON, MOST_GRAMS = 64, 200_000
# Lists of more words are compared block by block.
BLOCK_WORDS = 4096
BUCKET_ROWS = 200_000
PAIR_BYTES = 16 << 20

COUNTS = "word STRING, n BIGINT"
GRAMS = "gram BIGINT, words BIGINT"
LISTED = "bucket INT, size INT, gram BIGINT, block INT, first INT, word STRING, n BIGINT"
PAIRS = "word STRING, near STRING, near_n BIGINT"


def find_runs(texts: pa.Array) -> Words:
    """Maximal runs of the letters A to Z, a to z and U+00C0 to U+00FF, with A to Z in lower case."""
    data, offsets = text_buffer(texts)
    inside = IS_LETTER[data] | (data == LATIN)
    inside[1:] |= data[:-1] == LATIN
    return runs(LOWER[data], inside, offsets)


def _count_words(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Distinct words of ``shortest`` letters or more, counted batch by batch."""
    for batch in pieces(batches, BATCH_BYTES):
        found = find_runs(batch["text"])
        wide = np.concatenate([[0], np.cumsum(found.data == LATIN, dtype=np.int64)])
        enough = found.ends - found.starts - (wide[found.ends] - wide[found.starts]) >= shortest
        found = Words(found.data, found.starts[enough], found.ends[enough], found.bounds)
        _, first, count = np.unique(found.hashes(), return_index=True, return_counts=True)
        starts, size = found.starts[first], found.ends[first] - found.starts[first]
        ends = np.concatenate([[0], np.cumsum(size)])
        letters = found.data[np.repeat(starts - ends[:-1], size) + np.arange(ends[-1])]
        words = pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters)])
        yield pa.record_batch([words, pa.array(count.astype(np.int64))], names=["word", "n"])


def by_size(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The words of each length: the length, their rows and a matrix of their letters."""
    encoded = [w.encode("latin-1") for w in words.to_pylist()]
    size = np.fromiter(map(len, encoded), np.int64, len(encoded))
    for length in np.unique(size).tolist():
        rows = np.flatnonzero(size == length)
        yield length, rows, np.frombuffer(b"".join(encoded[r] for r in rows.tolist()), np.uint8).reshape(len(rows), length)


def grams(letters: np.ndarray, size: int, last: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the first (or last) letters of words that are listed under length ``size``, gram by longer gram.

    Together the longest first and last gram cover a word of that length just once.
    """
    most = min(LONGEST_GRAM, size - size // 2 if last else size // 2)
    found = np.full(len(letters), 2 * size + last, np.uint64)
    for taken in range(1, most + 1):
        found = join_hashes(found, letters[:, -taken if last else taken - 1].astype(np.uint64))
        if taken >= min(SHORTEST_GRAM, most):
            yield taken, found


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [g for size, _, letters in by_size(batch["word"]) for last in (False, True) for _, g in grams(letters, size, last)]
        gram, words = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        yield pa.record_batch([pa.array(gram.view(np.int64)), pa.array(words)], names=["gram", "words"])


def variable_gram(letters: np.ndarray, size: int, last: bool, frequent: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """The shortest gram at one end of each word that is not frequent, else the longest allowed.

    Returns its hash, its length and, if it is frequent all the same, how many words have it.
    """
    gram, length, crowd = np.zeros(len(letters), np.uint64), np.zeros(len(letters), np.int32), np.zeros(len(letters), np.int64)
    waiting = np.ones(len(letters), bool)
    for taken, found in grams(letters, size, last):
        at, there = found_in(found, frequent)
        gram[waiting], length[waiting] = found[waiting], taken
        crowd[waiting] = np.where(there, words[at], 0)[waiting] if len(words) else 0
        waiting &= there
    return gram, length, crowd


def _list_words(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, words: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Put every word on the lists of its two grams, under its own length and under the next one.

    ``first`` is the length of the first gram on lists of last grams, else 0. The
    words of a crowded list are dealt to blocks, and each pair of blocks is a list;
    ``block`` is 0 where a block meets itself, else it tells the two apart.
    """
    for batch in batches:
        for own, rows, letters in by_size(batch["word"]):
            dealt = letters.astype(np.uint64) @ mix(np.arange(1, own + 1, dtype=np.uint64))
            for size in (own, own + 1):
                _, reach, _ = first = variable_gram(letters, size, False, frequent, words)
                for (gram, _, crowd), before in ((first, np.zeros_like(reach)), (variable_gram(letters, size, True, frequent, words), reach)):
                    blocks = -(-crowd // BLOCK_WORDS)
                    blocks[blocks == 0] = 1
                    at = np.repeat(np.arange(len(rows)), blocks)
                    other = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                    mine = (mix(dealt.copy()) % blocks.astype(np.uint64)).astype(np.int64)[at]
                    listed = join_hashes(gram[at], (np.minimum(mine, other) << 32 | np.maximum(mine, other)).astype(np.uint64))
                    taken = pa.array(rows[at])
                    yield pa.record_batch([
                        pa.array((listed % np.uint64(buckets)).astype(np.int32)), pa.array(np.full(len(at), size, np.int32)),
                        pa.array(listed.view(np.int64)), pa.array((np.sign(other - mine) % 3).astype(np.int32)),
                        pa.array(before[at].astype(np.int32)), batch["word"].take(taken), batch["n"].take(taken),
                    ], names=[c.split()[0] for c in LISTED.split(", ")])


def _edit_places(left: np.ndarray, right: np.ndarray, longer: bool) -> np.ndarray:
    """Where each pair of words differs if one edit makes them equal, else -1.

    Both have a row per word. If ``longer``, the words on the left have one letter more.
    """
    places = right.shape[1]
    apart = left[:, :places] != right
    first = np.where(apart.any(1), apart.argmax(1), places)
    if not longer:
        return np.where(apart.sum(1) == 1, first, -1)
    shifted = (left[:, 1:] != right)[:, ::-1]
    last = np.where(shifted.any(1), places - 1 - shifted.argmax(1), -1)
    return np.where(last < first, first, -1)


def _near_pairs(rows: pa.Table) -> pa.Table:
    """All pairs of words on the lists of a bucket that are one edit apart, in both directions."""
    found = []
    listed = rows["size"].to_numpy()
    for size in np.unique(listed).tolist():
        of_size = np.flatnonzero(listed == size)
        part = rows.take(pa.array(of_size))
        words = part["word"].to_pylist()
        letters = np.frombuffer(b"".join(w.encode("latin-1").ljust(size, b"\0") for w in words), np.uint8).reshape(-1, size)
        guest = letters[:, -1] == 0
        gram, block, first = (part[c].to_numpy() for c in ("gram", "block", "first"))
        order = np.lexsort((guest, gram))  # words of full length lead each list
        last = np.searchsorted(gram[order], gram[order], side="right")
        met = np.where(guest[order], 0, last - np.arange(len(order)) - 1)
        ends = np.cumsum(met)
        begin, most = 0, max(1, PAIR_BYTES // size)
        while begin < len(order):
            stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + most, side="right")))
            count = met[begin:stop]
            at = np.repeat(np.arange(begin, stop), count)
            other = at + 1 + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
            a, b = order[at], order[other]
            allowed = (block[a] == 0) | (block[a] != block[b])
            for longer in (False, True):
                chosen = np.flatnonzero(allowed & (guest[b] == longer))
                x, y = a[chosen], b[chosen]
                place = _edit_places(letters[x], letters[y][:, : size - longer], longer)
                near = (place >= 0) & ((first[x] == 0) | (place < first[x]))
                found.append(of_size[np.stack([x[near], y[near]])])
            begin = stop
    a, b = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
    left, right = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
    return pa.table({"word": rows["word"].take(left), "near": rows["word"].take(right), "near_n": rows["n"].take(right)})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of distinct words one edit apart, in both directions.

    ``words`` has distinct ``word`` values of letters up to U+00FF, and ``n``.
    """
    total = words.agg(F.count("*"), F.sum(F.least(F.length("word"), F.lit(2 * LONGEST_GRAM)))).first()
    common = max(COMMON, (total[1] or 0) // MOST_GRAMS)
    dictionary = words.select("word").mapInArrow(_count_grams, GRAMS).groupBy("gram").agg(
        F.sum("words").alias("words")).where(F.col("words") > common).toArrow()
    frequent, held = dictionary["gram"].to_numpy().view(np.uint64), dictionary["words"].to_numpy()
    order, buckets = np.argsort(frequent), 4 * total[0] // BUCKET_ROWS + 1
    frequent, held = frequent[order], held[order]
    listed = words.select("word", "n").mapInArrow(lambda b: _list_words(b, frequent, held, buckets), LISTED)
    return listed.groupBy("bucket").applyInArrow(_near_pairs, PAIRS)


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word that each word's forms lead to; ``forms`` has ``word`` and ``form``."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Find the words of all texts and name the form that each one is a variant of.

    ``docs`` needs ``text``; other columns are ignored. Words are runs of Latin letters, with
    A to Z in lower case, that have ``shortest`` letters or more and occur ``least``
    times or more. A word's form is the most frequent word one letter away (inserted, deleted
    or replaced; the first in code-point order of equals) if that is at least ``times``
    as frequent. Returns ``word, n, n_near`` (how many words are one letter away),
    ``form`` and ``form_n`` (null without a form) and ``root``, the word that following the
    forms ends at. Null and empty texts have no words; an empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, or forms could lead in a circle")
    counted = docs.select("text").mapInArrow(lambda b: _count_words(b, shortest), COUNTS)
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    strong = -F.col("best.rank") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.rank")).alias("form_n")), "forms")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

"""Pack documents into as few training sequences of a fixed length as possible.

Only how many pieces there are of each length matters to the packing, and a
length is at most that of a sequence. So the plan is made from that small
table: a subset-sum over the lengths at hand, kept as bits of one integer, finds
the fullest sequence around the longest piece left. That combination is taken as
often as the pieces allow, then the next one is sought. Pieces are numbered
within their length, and the plan tells each number its sequence and place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.llm.bytebpe import encode_texts
from reelspark.llm.neardup import pieces
from reelspark.llm.storage import stored

PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, tokens BINARY, part INT, number BIGINT"
PACKED = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, tokens BINARY, sequence_id BIGINT, offset BIGINT"


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths of the pieces that fill ``room`` best, longest first; ``counts`` tells how many there are of each."""
    reach, full, tried = 1, 1 << room, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        tried.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            reach |= reach << length & (2 * full - 1)
        if reach & full:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(tried):
        while not before >> total & 1:
            total -= length
            chosen.append(length)
    return chosen[::-1]


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)`` for every kind of sequence; together they use up all pieces."""
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        lengths = [longest, *fullest(others, size - longest)]
        times = min(left[length] // lengths.count(length) for length in set(lengths))
        for length in lengths:
            left[length] -= times
            if not left[length]:
                del left[length]
        plan.append((times, lengths))
    return plan


class Places(NamedTuple):
    """Where the pieces of each length go: from number ``first`` on, ``share`` of them go to each sequence."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    share: np.ndarray


def place_lengths(plan: list[tuple[int, list[int]]]) -> Places:
    """The plan seen from the pieces, sorted by length and number."""
    rows, used, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for length in dict.fromkeys(lengths):
            share, first = lengths.count(length), used.get(length, 0)
            rows.append((length, first, sequence, offset, share))
            used[length] = first + share * times
            offset += share * length
        sequence += times
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def find_places(places: Places, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, given by their length and their number within that length."""
    key = lambda of, at: of.astype(np.int64) << 48 | at
    at = np.searchsorted(key(places.length, places.first), key(length, number), side="right") - 1
    turn, place = np.divmod(number - places.first[at], places.share[at])
    return places.sequence[at] + turn, places.offset[at] + place * length


def cut_pieces(batches: Iterator[pa.RecordBatch], path: str, size: int, end: int) -> Iterator[pa.RecordBatch]:
    """Encode texts and cut those above ``size`` ids; pieces are numbered within their length and task.

    Ids take two bytes each where all of a batch fit, else four.
    """
    part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
    for batch in pieces(batches):
        ids, bounds = encode_texts(path, batch["text"])
        ids = np.insert(ids, bounds[1:], np.uint32(end))
        ids = ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
        bounds = bounds + np.arange(len(bounds))
        tokens = np.diff(bounds)
        count = -(-tokens // size)
        owner = np.repeat(np.arange(len(tokens)), count)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        start = np.where(piece, tokens[owner] - (count[owner] - piece) * size, 0)
        begins = np.append(bounds[owner] + start, len(ids))
        length = np.diff(begins)
        order = np.argsort(length, kind="stable")
        among = np.bincount(length, minlength=size + 1)
        number = np.empty(len(length), np.int64)
        number[order] = np.arange(len(length)) + np.repeat(seen - np.cumsum(among) + among, among)
        seen += among
        data = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer((ids.itemsize * begins).astype(np.int32)), pa.py_buffer(ids)])
        yield pa.record_batch(
            [batch["doc_id"].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data,
             pa.array(np.full(len(length), part), pa.int32()), pa.array(number)],
            names=[c.split()[0] for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, path: str, size: int = 1024, end: int = 2) -> DataFrame:
    """Encode all texts and place them in sequences of at most ``size`` token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``path`` names a
    byte-level BPE tokenizer file that every executor can read, and ``end`` is
    appended to each document. Only a document longer than a sequence is cut; its
    first piece takes what the full ones leave over. Returns a row per piece:
    ``doc_id, piece, start, length, tokens`` (little-endian uint32), ``sequence_id``
    and ``offset``, its place there. Null and empty texts are a sole end mark. Repeated
    rows are packed each. An empty table gives an empty result.
    """
    cut = stored(docs.select("doc_id", "text").mapInArrow(lambda b: cut_pieces(b, path, size, end), PIECES), "pieces")
    counts = cut.groupBy("part", "length").agg(F.count("*").alias("n"))
    of_length = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = place_lengths(plan_sequences(of_length, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            length, tokens = batch["length"].to_numpy(), batch["tokens"].to_pylist()
            wide = [np.frombuffer(t, f"<u{len(t) // n}").astype("<u4").tobytes() for t, n in zip(tokens, length.tolist(), strict=True)]
            sequence, offset = find_places(places, length, batch["number"].to_numpy())
            yield pa.record_batch(
                [*(batch[c] for c in ("doc_id", "piece", "start", "length")), pa.array(wide, pa.binary()), pa.array(sequence), pa.array(offset)],
                names=[c.split()[0] for c in PACKED.split(", ")])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return cut.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "tokens", (F.col("before") + F.col("number")).alias("number")).mapInArrow(place, PACKED)

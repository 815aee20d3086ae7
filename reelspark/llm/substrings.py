"""Removal of word passages that repeat anywhere in a corpus, by fixed-block anchors.

A passage of ``window`` words always covers a whole aligned block of
``(window + 1) // 2`` words, so the search has three steps:

1. Every document's non-overlapping blocks form the index, and the rolling
   windows of all documents probe it. A block that meets a window other than
   itself is an anchor.
2. Each anchor is extended to the windows around it. A window's two halves name
   it, and windows that occur twice make up the maximal repeats.
3. Every word that such a window covers is removed.

Both lookups exchange packed hashes between document groups and hash buckets
(see ``groups``), so a passage that a third of all documents share weighs no
more in a task than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelspark.llm.groups import by_bucket, found_in, group_documents
from reelspark.llm.words import Words, find_words, inside_one_text, join_hashes, joined_texts, rolling

PROBES = "bucket INT, grp BIGINT, probes BINARY, blocks BINARY"
ANSWERS = "bucket INT, grp BIGINT, step INT, found BINARY"
OUTPUT = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING"


def _low_half(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after those of the bucket; a false match here only costs a needless extension."""
    return (hashes >> np.uint64(32 - bits)).astype(np.uint32)


def _aligned(words: Words, size: int) -> np.ndarray:
    """Starts of the non-overlapping blocks of every text."""
    place = np.arange(len(words.starts)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
    return np.flatnonzero((place % size == 0)[: max(0, len(place) - size + 1)] & inside_one_text(words, size))


class _Group:
    """One group's words, blocks and windows, computed alike in every step."""

    def __init__(self, docs: pa.Table, window: int, bits: int):
        self.words, self.window, self.bits = find_words(docs["text"]), window, bits
        self.size = (window + 1) // 2
        self.runs = rolling(self.words.hashes(), self.size)
        self.blocks = _aligned(self.words, self.size)

    def probes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """By bucket: distinct windows, whether each occurs twice here, and the sorted distinct blocks."""
        runs = self.runs[inside_one_text(self.words, self.size)]
        blocks = dict(by_bucket(self.runs[self.blocks], self.bits))
        for bucket, at in by_bucket(runs, self.bits):
            windows, count = np.unique(_low_half(runs[at], self.bits), return_counts=True)
            own = self.blocks[blocks[bucket]] if bucket in blocks else self.blocks[:0]
            yield bucket, windows, count > 1, np.unique(_low_half(self.runs[own], self.bits))

    def candidates(self, answers: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows whose own block is an anchor, and the windows' hashes."""
        anchor = np.zeros(len(self.runs) + self.size, bool)
        blocks = dict(by_bucket(self.runs[self.blocks], self.bits))
        for bucket, windows, twice, own in self.probes():
            if len(own):
                known = answers[bucket] | twice[found_in(own, windows)[0]]
                at = self.blocks[blocks[bucket]]
                anchor[at] = known[found_in(_low_half(self.runs[at], self.bits), own)[0]]
        near = np.zeros(len(anchor) + 1, np.int32)
        hits = np.flatnonzero(anchor)
        np.add.at(near, np.maximum(hits - self.size + 1, 0), 1)
        np.add.at(near, hits + 1, -1)
        whole = inside_one_text(self.words, self.window)
        starts = np.flatnonzero(whole & (np.cumsum(near)[: len(whole)] > 0))
        return starts, join_hashes(self.runs[starts], self.runs[starts + self.window - self.size])


def _found(answers: pa.Table, step: int) -> dict[int, np.ndarray]:
    rows = zip(answers["bucket"].to_pylist(), answers["step"].to_pylist(), answers["found"], strict=True)
    return {bucket: np.frombuffer(found.as_buffer(), bool) for bucket, of, found in rows if of == step}


def _packed(rows: list[tuple]) -> pa.Table:
    """Rows of ``(bucket, group, probes, blocks)``."""
    columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["bucket", "grp", "probes", "blocks"])


def _answers(bucket: int, groups: list[int], step: int, found: list[np.ndarray]) -> pa.Table:
    return pa.table({
        "bucket": pa.array([bucket] * len(groups), pa.int32()),
        "grp": pa.array(groups, pa.int64()),
        "step": pa.array([step] * len(groups), pa.int32()),
        "found": pa.array([f.tobytes() for f in found], pa.binary()),
    })


def _probe_blocks(rows: pa.Table) -> pa.Table:
    """One bucket: which blocks of each group meet windows of two groups."""
    blocks = [np.frombuffer(b.as_buffer(), np.uint32) for b in rows["blocks"]]
    index = np.unique(np.concatenate(blocks))
    met = np.zeros(len(index), np.int64)
    for probes in rows["probes"]:
        at, there = found_in(np.frombuffer(probes.as_buffer(), np.uint32), index)
        met[at[there]] += 1
    return _answers(rows["bucket"][0].as_py(), rows["grp"].to_pylist(), 1, [met[np.searchsorted(index, b)] > 1 for b in blocks])


def _match_windows(rows: pa.Table) -> pa.Table:
    """One bucket: which extended windows of each group occur in another group too."""
    windows = [np.frombuffer(p.as_buffer(), np.uint64) for p in rows["probes"]]
    every = np.sort(np.concatenate(windows))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    return _answers(rows["bucket"][0].as_py(), rows["grp"].to_pylist(), 2, [found_in(w, shared)[1] for w in windows])


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a ``window``-word passage that starts anywhere else too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each input row: ``doc_id, n_words, n_removed, text``, the text being
    the kept words joined by single spaces. Windows are judged on the input, so
    all copies of a passage go, also within one document. A null or empty text
    has no words and comes back empty; repeated rows are copies of each other;
    an empty table gives an empty result.
    """
    grouped, bits = group_documents(docs)

    def send_probes(docs: pa.Table) -> pa.Table:
        group = docs["grp"][0].as_py()
        return _packed([(b, group, w.tobytes(), own.tobytes()) for b, w, _, own in _Group(docs, window, bits).probes()])

    def send_windows(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(docs):
            return _packed([])
        _, keys = _Group(docs, window, bits).candidates(_found(answers, 1))
        group = docs["grp"][0].as_py()
        return _packed([(b, group, np.unique(keys[at]).tobytes(), b"") for b, at in by_bucket(keys, bits)])

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(docs, window, bits)
        starts, keys = group.candidates(_found(answers, 1))
        shared, twice = _found(answers, 2), np.zeros(len(keys), bool)
        for bucket, at in by_bucket(keys, bits):
            _, place, count = np.unique(keys[at], return_inverse=True, return_counts=True)
            twice[at] = (shared[bucket] | (count > 1))[place]
        edge = np.zeros(len(group.words.starts) + 1, np.int32)
        np.add.at(edge, starts[twice], 1)
        np.add.at(edge, starts[twice] + window, -1)
        keep = np.cumsum(edge[:-1]) == 0
        size = np.diff(group.words.bounds)
        kept = np.bincount(group.words.owner[keep], minlength=len(size))
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_words": pa.array(size, pa.int64()),
            "n_removed": pa.array(size - kept, pa.int64()),
            "text": joined_texts(group.words, keep).cast(pa.string()),
        })

    probes = grouped.groupBy("grp").applyInArrow(send_probes, PROBES)
    anchors = probes.groupBy("bucket").applyInArrow(_probe_blocks, ANSWERS)
    windows = grouped.groupBy("grp").cogroup(anchors.groupBy("grp")).applyInArrow(send_windows, PROBES)
    repeats = windows.groupBy("bucket").applyInArrow(_match_windows, ANSWERS)
    answers = anchors.unionByName(repeats)
    return grouped.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(cut, OUTPUT)

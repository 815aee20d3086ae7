"""Language-model scores of documents by stupid backoff over corpus-wide n-gram counts.

The count table is partitioned by n-gram hash. Documents meet it in groups: a
group sends each distinct n-gram once with its local count, the table's
partitions add up the counts of all groups and answer with the counts elsewhere, and the
group joins them to the n-grams of its documents and sums the scores.

Every document is scored against all others: its own n-grams are taken off the
counts, or no n-gram would ever be unseen and nothing would back off.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.groups import by_bucket, group_documents
from reelspark.llm.mixing import word_count
from reelspark.llm.words import find_words, inside_one_text, rolling

GRAMS = "bucket INT, grp BIGINT, grams BINARY, counts BINARY"
OTHERS = "bucket INT, grp BIGINT, others BINARY"
SCORES = "doc_id BIGINT, n_words BIGINT, log_score DOUBLE"


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of equal weight; small ones take little room."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True) + len(values).to_bytes(8, "little")


def _unpack(data: pa.Scalar) -> np.ndarray:
    data = data.as_py()
    size = int.from_bytes(data[-8:], "little")
    planes = np.frombuffer(pa.decompress(data[:-8], 8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


def _distinct(grams: np.ndarray, bits: int) -> np.ndarray:
    """What names an n-gram within its bucket: the 48 bits after those of the bucket."""
    return grams << np.uint64(bits) >> np.uint64(16)


class _Group:
    """The n-grams of one group's documents, order by order."""

    def __init__(self, texts: pa.ChunkedArray, order: int):
        self.words = find_words(texts, lower=True)
        hashes, owner = self.words.hashes(), self.words.owner
        self.starts = [np.flatnonzero(inside_one_text(self.words, n)) for n in range(1, order + 1)]
        self.grams = np.concatenate([rolling(hashes, n)[at] for n, at in enumerate(self.starts, 1)])
        self.owner = np.concatenate([owner[at] for at in self.starts])


def _count_others(rows: pa.Table) -> pa.Table:
    """One partition of the count table: how often each group's n-grams occur in all other groups."""
    grams = [np.cumsum(_unpack(data)) for data in rows["grams"]]
    counts = np.concatenate([_unpack(data) for data in rows["counts"]]).astype(np.int64)
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    others = np.bincount(place, counts).astype(np.int64)[place] - counts
    cuts = np.cumsum([len(g) for g in grams])[:-1]
    return pa.table({
        "bucket": rows["bucket"], "grp": rows["grp"],
        "others": pa.array([_pack(part) for part in np.split(others, cuts)], pa.binary()),
    })


def score_documents(docs: DataFrame, order: int = 3, discount: float = 0.4) -> DataFrame:
    """Stupid-backoff log score of every document under the n-grams of all other documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row
    for each input row: ``doc_id``, ``n_words``, ``log_score`` (natural logarithm,
    summed over the words) and ``mean_score`` (per word). Words are folded from A
    to Z. A word unknown to all other documents counts as if seen once. Null and
    empty texts have no words, score 0 and a null mean. Repeated rows are
    different documents that support each other.
    """
    grouped, bits = group_documents(docs)
    everything = docs.agg(F.sum(word_count(F.col("text")))).first()[0] or 0

    def send(rows: pa.Table) -> pa.Table:
        grams, out = _Group(rows["text"], order).grams, []
        for bucket, at in by_bucket(grams, bits):
            names, counts = np.unique(_distinct(grams[at], bits), return_counts=True)
            out.append((bucket, _pack(np.diff(names, prepend=np.uint64(0))), _pack(counts)))
        return pa.table({
            "bucket": pa.array([b for b, _, _ in out], pa.int32()), "grp": pa.array([rows["grp"][0].as_py()] * len(out), pa.int64()),
            "grams": pa.array([g for _, g, _ in out], pa.binary()), "counts": pa.array([c for _, _, c in out], pa.binary()),
        })

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(rows["text"], order)
        others = dict(zip(answers["bucket"].to_pylist(), answers["others"], strict=True))
        seen = np.zeros(len(group.grams), np.int64)
        for bucket, at in by_bucket(group.grams, bits):
            _, place, here = np.unique(_distinct(group.grams[at], bits), return_inverse=True, return_counts=True)
            own = group.owner[at] * (place.max() + 1) + place
            _, copy, count = np.unique(own, return_inverse=True, return_counts=True)
            seen[at] = (_unpack(others[bucket]).astype(np.int64) + here)[place] - count[copy]
        size = np.diff(group.words.bounds)
        owner = group.words.owner
        cuts = np.cumsum([len(at) for at in group.starts])
        lower = seen[: cuts[0]]
        chance = np.maximum(lower, 1) / np.maximum(everything - size[owner], 1)
        for n in range(2, order + 1):
            now, at = seen[cuts[n - 2] : cuts[n - 1]], group.starts[n - 1]
            before = np.zeros(len(owner), np.int64)
            before[group.starts[n - 2]] = lower
            last = at + n - 1
            chance *= discount
            chance[_early(group.words.bounds, n - 1)] /= discount  # no longer context there to back off from
            chance[last[now > 0]] = now[now > 0] / before[at[now > 0]]
            lower = now
        total = np.bincount(owner, np.log(chance), len(size))
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(size, pa.int64()), "log_score": pa.array(total, pa.float64())})

    others = grouped.groupBy("grp").applyInArrow(send, GRAMS).groupBy("bucket").applyInArrow(_count_others, OTHERS)
    scored = grouped.groupBy("grp").cogroup(others.groupBy("grp")).applyInArrow(score, SCORES)
    return scored.withColumn("mean_score", F.try_divide("log_score", "n_words"))


def _early(bounds: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` words of every text."""
    places = bounds[:-1, None] + np.arange(count)
    return places[places < bounds[1:, None]]

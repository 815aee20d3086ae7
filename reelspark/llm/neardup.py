"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared by their sets of word shingles. An ordinary table needs
its own MinHash values; here two collections of ``side`` short keys each are
computed, and every pair of a left and a right key names a table. That makes
``side ** 2`` tables from ``2 * side`` keys, so hashing costs about the square
root of what independent tables would.

Documents with the same shingle set form one class and count once from there
on. In each table bucket the class with the highest priority leads. The classes
that meet a leader in any table form its family, so any two classes that share
a bucket also share a family. Families are compared exactly on full sets, in
blocks of bounded size, and give only the links that connect their parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.components import connected_components
from reelspark.llm.storage import stored
from reelspark.llm.words import find_words, join_hashes, mix, rolling

SKETCH = "doc_id BIGINT, n_shingles BIGINT, class BINARY, left ARRAY<BIGINT>, right ARRAY<BIGINT>"
BLOCK_SHINGLES = 1 << 20
BATCH_BYTES = 4 << 20
MISSED = 0.001


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, sorted, and the bounds of each text's part.

    Words are folded from A to Z to lower case. A text shorter than a shingle has
    its whole word sequence as its only one; a text without words has none.
    """
    words = find_words(texts, lower=True)
    hashes, runs = words.hashes(), rolling(words.hashes(), size)
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        elif end > start:
            sets.append(rolling(hashes[start:end], end - start) ^ np.uint64(end - start))
        else:
            sets.append(hashes[:0])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else hashes), bounds


def _classes(sets: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """A 128-bit name for each distinct set; the empty set has none."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(seed)))]) for seed in (0x51ED270B, 0xD6E8FEB8)]
    names = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], 1)
    return [row.tobytes() if size else None for row, size in zip(names, np.diff(bounds), strict=True)]


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int, side: int, width: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, 2 * side * width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for batch in pieces(batches):
        sets, bounds = shingle_sets(batch["text"], shingle)
        full = np.flatnonzero(np.diff(bounds))
        keys = np.zeros((2 * side, len(full)), np.uint64)
        for place, seed in enumerate(seeds if len(full) else []):
            least = np.minimum.reduceat((sets ^ seed) * np.uint64(0xD1342543DE82EF95), bounds[full])
            keys[place // width] = join_hashes(keys[place // width], least)
        lists = [None] * len(bounds), [None] * len(bounds)
        for of, column in zip(lists, (keys[:side], keys[side:]), strict=True):
            for at, values in zip(full.tolist(), column.T.astype(np.int64), strict=True):
                of[at] = values
        yield pa.record_batch([
            batch["doc_id"], pa.array(np.diff(bounds), pa.int64()), pa.array(_classes(sets, bounds), pa.binary()),
            *(pa.array(of[: len(batch)], pa.list_(pa.int64())) for of in lists),
        ], names=["doc_id", "n_shingles", "class", "left", "right"])


def pieces(batches: Iterator[pa.RecordBatch], most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, at least one row each."""
    for batch in batches:
        rows = max(1, int(len(batch) * most / max(most, batch.nbytes)))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _compare(sets: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what reaches the percentage, from exact intersections.

    Sets outside the largest part so far are taken in turn and compared with
    all others, so of any link between two parts at least one end is taken.
    """
    size = np.diff(bounds)
    _, element = np.unique(sets, return_inverse=True)
    order = np.argsort(element, kind="stable")
    holders = np.repeat(np.arange(len(size)), size)[order]
    ends = np.cumsum(np.bincount(element))
    part, taken, links = np.arange(len(size)), np.zeros(len(size), bool), []
    while True:
        largest = np.bincount(part).argmax()
        waiting = np.flatnonzero(~taken & (part != largest))
        if not taken.any():
            waiting = np.arange(min(1, len(size)))
        if not len(waiting):
            return links
        one = waiting[0]
        taken[one] = True
        own = element[bounds[one] : bounds[one + 1]]
        first = np.where(own > 0, ends[own - 1], 0)
        count = ends[own] - first
        met = holders[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        both = np.bincount(met, minlength=len(size))
        near = np.flatnonzero(100 * both >= percent * (size + size[one] - both))
        for other in near[part[near] != part[one]].tolist():
            if part[other] != part[one]:
                links.append((one, other))
                part[part == part[other]] = part[one]


def keys_needed(percent: int, width: int) -> int:
    """The least ``side`` at which a pair at the threshold is missed with probability below ``MISSED``."""
    apart = 1 - (percent / 100) ** width
    return math.floor(math.log(MISSED / 2, apart)) + 1 if apart else 1


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, side: int | None = None, width: int = 3,
) -> DataFrame:
    """Link documents whose shingle sets reach a Jaccard similarity of ``percent`` and find the groups.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each input row: ``doc_id, n_shingles, component_id, kept``, where
    ``component_id`` is the smallest id of the group and ``kept`` marks that
    document. Null and empty texts have no shingles and stay alone. Repeated rows
    are copies of each other. A pair at the threshold ``s`` meets in no table
    with probability below ``2 * (1 - s ** width) ** side``; unless given, ``side``
    is chosen to keep that below 0.1 %. Every link is confirmed on the full sets.
    """
    side = side or keys_needed(percent, width)
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(lambda b: _sketch(b, shingle, side, width), SKETCH), "sketches")
    classes = sketches.where("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("left").alias("left"), F.first("right").alias("right"))
    tables = classes.select("class", "n", "first_id", "right", F.posexplode("left").alias("i", "l")).select(
        "class", "n", "first_id", "i", "l", F.posexplode("right").alias("j", "r")).select(
        F.xxhash64("i", "l", "j", "r").alias("key"), "class", "n", "first_id")
    leaders = tables.groupBy("key").agg(F.max("class").alias("leader"), F.count("*").alias("met")).where("met > 1")
    families = stored(tables.join(leaders.select("key", "leader"), "key").select("leader", "class", "n", "first_id").distinct(), "families")
    links = _family_links(docs, families, shingle, percent)
    parts = connected_components(links)
    of_class = classes.select("class", "first_id").join(parts, F.col("class") == F.col("node"), "left").select(
        "class", "first_id", F.coalesce("component", "class").alias("part"))
    named = of_class.join(of_class.groupBy("part").agg(F.min("first_id").alias("component_id")), "part").select("class", "component_id")
    found = sketches.select("doc_id", "n_shingles", "class").join(named, "class", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _family_links(docs: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Exact links within each family, whose blocks meet pair by pair when it is too large for one task."""
    blocks = families.groupBy("leader").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks"))
    placed = families.join(blocks, "leader").select("leader", "class", "first_id", own.alias("own"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 2, F.lit(0)))).alias("step"), "blocks")
    other = F.when(F.col("step") < F.col("own"), F.col("step")).otherwise(F.least(F.col("step") + 1, F.col("blocks") - 1))
    placed = placed.select(
        "leader", "class", "first_id", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))
    texts = docs.withColumnRenamed("doc_id", "first_id")

    def link(rows: pa.Table) -> pa.Table:
        sets, bounds = shingle_sets(rows["text"], shingle)
        asked = rows["class"].to_pylist()
        right = np.array([a == b for a, b in zip(asked, _classes(sets, bounds), strict=True)], bool)
        found = _compare(sets[np.repeat(right, np.diff(bounds))], np.concatenate([[0], np.cumsum(np.diff(bounds)[right])]), percent)
        names = [name for name, ok in zip(asked, right, strict=True) if ok]
        return pa.table({
            "a": pa.array([names[a] for a, _ in found], pa.binary()),
            "b": pa.array([names[b] for _, b in found], pa.binary()),
        })

    return placed.join(texts, "first_id").groupBy("leader", "low", "high").applyInArrow(link, "a BINARY, b BINARY")

"""Compress vectors to one byte per part by codebooks learned from all of them.

Vectors become integers and are cut into parts; each part position has its own
codebook, refined in rounds of assigning parts to their nearest entry and moving
entries to the mean of their parts. All arithmetic is on whole numbers, so the
result is exact and does not depend on how the work is split.

The parts of a position are sorted along a Hilbert curve and stored in flat
blocks with the box around their points and the sum of them. In each round the distances from a
box to the entries leave a short list that can hold the nearest entry of any
point inside. A list of one settles the block by its sum; otherwise its points
are compared with the listed entries only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.storage import stored

SCALE = 1024
BLOCK_POINTS = 128
# Sums of squared differences stay below 2 ** 63 up to here for parts of 64 numbers.
LARGEST = 1 << 27
POINTS = "part INT, place BIGINT, row BIGINT, point BINARY"
BLOCKS = "part INT, rows BINARY, points BINARY, low BINARY, high BINARY, total BINARY"
ASSIGNED = "row BIGINT, part INT, code INT, error BIGINT"


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below ``2 ** bits``, one row each.

    After J. Skilling, Programming the Hilbert curve (2004), on all points at once.
    """
    axes = points.T.astype(np.uint64)
    flips = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    for flip in flips:
        low = flip - np.uint64(1)
        for axis in axes:
            high = (axis & flip) != 0
            swap = np.where(high, np.uint64(0), (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros(len(points), np.uint64)
    for flip in flips:
        turn ^= np.where((axes[-1] & flip) != 0, flip - np.uint64(1), np.uint64(0))
    axes ^= turn
    place = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << np.uint64(1) | (axis >> np.uint64(bit) & np.uint64(1))
    return place


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _cut(batches: Iterator[pa.RecordBatch], parts: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """A row per vector and part, with its place on the curve; ``low`` and ``high`` bound all numbers."""
    for batch in batches:
        values = _matrix(batch["numbers"]) if len(batch) else np.zeros((0, parts), np.int64)
        width = values.shape[1] // parts
        bits = max(1, min(16, 63 // width))
        coarse = (values - low) * ((1 << bits) - 1) // max(1, high - low)
        for part in range(parts):
            own = slice(part * width, (part + 1) * width)
            # A curve over more axes than a number has bits orders by the first ones.
            place = hilbert_places(coarse[:, own][:, :63], bits).astype(np.int64)
            point = np.ascontiguousarray(values[:, own], np.int32)
            yield pa.record_batch([
                pa.array(np.full(len(values), part, np.int32)), pa.array(place), batch["row"],
                pa.array([p.tobytes() for p in point], pa.binary()),
            ], names=["part", "place", "row", "point"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive points of one part as blocks."""
    for batch in batches:
        part, row = batch["part"].to_numpy(), batch["row"].to_numpy()
        turns = np.flatnonzero(np.diff(part)) + 1
        blocks = []
        for begin, end in zip([0, *turns], [*turns, len(part)]):
            for start in range(begin, end, BLOCK_POINTS):
                own = slice(start, min(start + BLOCK_POINTS, end))
                data = b"".join(batch["point"][own.start : own.stop].to_pylist())
                points = np.frombuffer(data, np.int32).reshape(own.stop - own.start, -1)
                box = points.min(0), points.max(0), points.sum(0, dtype=np.int64)
                blocks.append((int(part[start]), row[own].tobytes(), data, *(side.tobytes() for side in box)))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("part", "rows", "points", "low", "high", "total"), b, strict=True)) for b in blocks],
            schema=pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in ("rows", "points", "low", "high", "total"))]))


def short_list(entries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The entries that can be the nearest one, or tie with it, for a point in the box."""
    least = np.maximum(np.maximum(low - entries, entries - high), 0)
    most = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((least * least).sum(1) <= (most * most).sum(1).min())


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, the first of equals, and its squared distance."""
    largest = max(np.abs(points).max(), np.abs(entries).max())
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64  # both are exact
    points, entries = points.astype(kind), entries.astype(kind)
    apart = (entries * entries).sum(1) - 2 * (points @ entries.T)
    code = apart.argmin(1)
    return code, (apart[np.arange(len(points)), code] + (points * points).sum(1)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
    """Every block with its part, its points and its short list."""
    for batch in batches:
        for block in batch.to_pylist():
            entries = books[block["part"]]
            low, high = (np.frombuffer(block[side], np.int32).astype(np.int64) for side in ("low", "high"))
            points = np.frombuffer(block["points"], np.int32).astype(np.int64).reshape(-1, entries.shape[1])
            yield block, block["part"], points, short_list(entries, low, high)


def _gather(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many parts each entry attracts in a task, and their sum."""
    count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    for block, part, points, listed in _blocks(batches, books):
        if len(listed) == 1:
            count[part, listed] += len(points)
            total[part, listed] += np.frombuffer(block["total"], np.int64)
        else:
            code = listed[nearest_entries(points, books[part][listed])[0]]
            count[part] += np.bincount(code, minlength=len(count[part]))
            np.add.at(total[part], code, points)
    part, entry = np.nonzero(count)
    sums = pa.array(list(total[part, entry]), pa.list_(pa.int64()))
    yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(count[part, entry]), sums], names=["part", "entry", "n", "sums"])


def _assign(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block, part, points, listed in _blocks(batches, books):
        code, error = nearest_entries(points, books[part][listed])
        yield pa.record_batch([
            pa.array(np.frombuffer(block["rows"], np.int64)), pa.array(np.full(len(code), part, np.int32)),
            pa.array(listed[code].astype(np.int32)), pa.array(error)], names=["row", "part", "code", "error"])


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each of ``parts`` equal parts of the vectors and encode all of them.

    ``vectors`` needs ``vec_id`` and ``vector``. Rows whose vector is null, empty or
    holds null or non-finite numbers are left out; all others come back with their
    columns, ``codes`` (an entry number per part) and ``error`` (squared distances to those
    entries, summed). Also returns the codebooks, an array of parts by entries by
    numbers. Numbers count in units of 1 / 1024, rounded down. The codebooks start as the
    vectors with the smallest ids, fewer than ``entries`` if there are not as many;
    equal ids rank by vector and null ids come last. Equal distances go to the first
    entry, and entries that nothing is near stay. Columns named like an added one are
    replaced. Raises ValueError if lengths differ or don't divide into the parts,
    or if a number lies beyond 131,072 either way.
    """
    vectors = vectors.drop("codes", "error")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    own = F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("own")
    kept = stored(vectors.where((F.size("vector") > 0) & finite).select(
        own, F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE)).alias("numbers"),
        F.monotonically_increasing_id().alias("row")), "vectors")
    low, high, short, long = kept.agg(
        F.min(F.array_min("numbers")), F.max(F.array_max("numbers")), F.min(F.size("numbers")), F.max(F.size("numbers"))).first()
    result = kept.select("own.*", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
    if short is None:
        return result, np.zeros((parts, 0, 0), np.int64)
    if short != long or long % parts or max(-low, high) > LARGEST:
        raise ValueError(f"vectors need one length that divides by {parts} and numbers up to {LARGEST // SCALE}")
    first = kept.orderBy(F.asc_nulls_last("own.vec_id"), "numbers").limit(entries).select("numbers").collect()
    books = np.array([r["numbers"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = books.shape[2]
    points = kept.select("row", "numbers").mapInArrow(lambda b: _cut(b, parts, low, high), POINTS)
    order = ["part", "place", "row"]
    blocks = stored(points.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pack, BLOCKS), "blocks")
    for _ in range(rounds):
        near = blocks.mapInArrow(lambda b, books=books: _gather(b, books), "part BIGINT, entry BIGINT, n BIGINT, sums ARRAY<BIGINT>")
        total = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
        moved = books.copy()
        for row in near.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("sums")).collect():
            moved[row["part"], row["entry"]] = np.array(row["sums"], np.int64) // row["n"]
        books = moved
    assigned = blocks.mapInArrow(lambda b: _assign(b, books), ASSIGNED)
    codes = F.transform(F.sort_array(F.collect_list(F.struct("part", "code"))), lambda c: c["code"])
    found = assigned.groupBy("row").agg(codes.alias("codes"), F.sum("error").alias("error"))
    return kept.select("row", "own").join(found, "row").select("own.*", "codes", "error"), books

"""Movies whose raters overlap: exact co-rating counts without a row per pair of ratings.

A self-join of the ratings on the user makes a row for every two movies a user
rated, so one heavy user alone yields millions. Here the movies are cut into a few
large blocks, and the ratings of two blocks pass through one task. It adds up the
co-ratings of a few thousand movies on each side at a time, in a table of one number
for every two movies. Only each movie's best neighbours of a block leave the task, so
what is shuffled is the ratings, once per block, and never the counts. The number of
blocks follows the ratings and the cores, not the movies, and a rating travels
as one number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.ranking import top_k_near_ties
from reelspark.operators.recommend import DEFAULT_BLOCK_ROWS, NEAR_TIE, k_best, row_top_k
from reelspark.operators.sparse import shared_weight
from reelspark.sources.store import written

PAIRS_PER_SLICE = 1 << 22
LEAST_PAIRS = 10_000

PAIR_SCHEMA = "mid INT, neighbor INT, n_both BIGINT, sim DOUBLE"


class _Movies:
    """Some movies with their raters, and the nearest other movies found so far."""

    def __init__(self, mids: np.ndarray, n: np.ndarray, users: np.ndarray, k: int):
        self.mids, self.n, self.k = mids, n, k
        # A movie and its number of raters in one number, which sorts by movie.
        self.sized = mids.astype(np.int64) << 32 | n
        order = np.argsort(users, kind="stable")
        self.raters = np.repeat(np.arange(len(mids)), n)[order], users[order], np.ones(len(users))
        self.rows, self.near, self.sims = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.floor = np.full(len(mids), np.finfo(np.float64).tiny)

    def meet(self, others: _Movies, sims: np.ndarray) -> None:
        """Keep the best of what was found before and of ``sims``, a row per movie and a column per other movie."""
        hopeful = np.flatnonzero(sims.max(axis=1) >= self.floor)
        sims = sims[hopeful]
        row, col = row_top_k(sims, sims >= self.floor[hopeful, None], self.k, NEAR_TIE)
        found = (self.rows, hopeful[row]), (self.near, others.sized[col]), (self.sims, sims[row, col])
        self.rows, self.near, self.sims, cut = k_best(*map(np.concatenate, found), len(self.mids), self.k, NEAR_TIE)
        self.floor = np.maximum(self.floor, cut - NEAR_TIE)

    def nearest(self) -> pa.RecordBatch:
        # The similarity is the number of common raters over this root, so it gives the number back.
        root = np.sqrt(self.n[self.rows].astype(np.float64) * (self.near & 0xFFFFFFFF))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.mids[self.rows], pa.int32()), pa.array((self.near >> 32).astype(np.int32)),
             pa.array(np.rint(self.sims * root).astype(np.int64)), pa.array(self.sims)],
            names=["mid", "neighbor", "n_both", "sim"])


def _parts(slices: list[np.ndarray], block_rows: int, k: int) -> list[_Movies]:
    """The movies of a block, ``block_rows`` at a time."""
    entries = np.sort(np.concatenate(slices))
    mids, users = (entries >> 32).astype(np.int32), entries.astype(np.int32)
    starts = np.flatnonzero(np.r_[True, mids[1:] != mids[:-1]])
    ends = np.r_[starts[1:], len(mids)]
    parts = []
    for at in range(0, len(starts), block_rows):
        first, last = starts[at : at + block_rows], ends[at : at + block_rows]
        parts.append(_Movies(mids[first], last - first, users[first[0] : last[-1]], k))
    return parts


def _compare(first: list[_Movies], second: list[_Movies]) -> None:
    """Every movie of one block with every movie of the other one, or of the same one."""
    for at, a in enumerate(first):
        for b in second[at:] if second is first else second:
            both = shared_weight(*a.raters, *b.raters, len(a.mids), len(b.mids))
            both /= np.sqrt(a.n[:, None].astype(np.float64) * b.n)
            if a is b:
                np.fill_diagonal(both, 0)
            else:
                b.meet(a, both.T)
            a.meet(b, both)


def _add_up(k: int, block_rows: int):
    def nearest(pair: list[int], sides: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        same = pair[0] == pair[1]
        if same or len(sides) == 2:
            first = _parts(sides[0], block_rows, k)
            second = first if same else _parts(sides[1], block_rows, k)
            _compare(first, second)
            for part in first if same else first + second:
                yield part.nearest()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The slices of both blocks of a pair, one pair after the other; a block with itself comes once."""
        pair, sides = None, {}
        for batch in batches:
            for row in range(batch.num_rows):
                *key, side = (batch.column(c)[row].as_py() for c in ("ablk", "bblk", "side"))
                if key != pair:
                    if pair:
                        yield from nearest(pair, sides)
                    pair, sides = key, {}
                sides.setdefault(side, []).append(batch.column("entries")[row].values.to_numpy())
        if pair:
            yield from nearest(pair, sides)

    return add_up


def blocks_for(n_rated: int, cores: int, slice_pairs: int = PAIRS_PER_SLICE) -> int:
    """Blocks of movies: enough pairs of them to keep the cores busy, and about two slices of ratings in each."""
    return max(1, math.ceil(n_rated / (2 * slice_pairs)), min(math.ceil(math.sqrt(4 * cores)), n_rated // LEAST_PAIRS))


def also_rated(
    ratings: DataFrame,
    k: int = 10,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    slice_pairs: int = PAIRS_PER_SLICE,
) -> DataFrame:
    """``(mid, rank, neighbor, n_both, sim)``: the ``k`` movies whose raters overlap most with each movie's.

    ``ratings`` holds 32-bit ``(uid, mid)``; repeated pairs count once. The similarity is the number of
    common raters over the root of the product of both movies' raters. Similarities within
    1e-12 of each other rank by neighbor. A task compares ``block_rows`` movies with as many others
    at once. Ratings are packed in slices of about ``slice_pairs`` for all blocks together.
    """
    rated = written(ratings.select("uid", "mid").distinct(), "rated-pairs")
    n_rated = rated.count()
    n_blocks = blocks_for(n_rated, ratings.sparkSession.sparkContext.defaultParallelism, slice_pairs)
    n_slices = max(1, math.ceil(n_rated / slice_pairs))
    block = F.pmod(F.xxhash64("mid"), F.lit(n_blocks)).cast("int").alias("blk")
    part = F.pmod(F.xxhash64("uid"), F.lit(n_slices)).cast("int").alias("slice")

    low_half = F.col("uid").cast("int").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    entry = F.shiftleft(F.col("mid").cast("int").cast("long"), 32).bitwiseOR(low_half)
    packed = rated.groupBy(block, part).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    later = F.explode(F.sequence(F.col("blk"), F.lit(n_blocks - 1))).alias("bblk")
    earlier = F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("ablk")
    first = packed.select(F.col("blk").alias("ablk"), later, "slice", F.lit(0).alias("side"), "entries")
    second = packed.select(earlier, F.col("blk").alias("bblk"), "slice", F.lit(1).alias("side"), "entries").where("ablk < bblk")
    number = F.expr("ablk + bblk * (bblk + 1) div 2").cast("int")
    rows = first.unionByName(second).repartitionById(n_blocks * (n_blocks + 1) // 2, number).sortWithinPartitions("ablk", "bblk")
    found = rows.select("ablk", "bblk", "side", "entries").mapInArrow(_add_up(k, block_rows), PAIR_SCHEMA)
    return top_k_near_ties(found, "mid", "sim", "neighbor", k, NEAR_TIE).select("mid", "rank", "neighbor", "n_both", "sim")

"""Approximate nearest neighbours by counting collisions on sorted projections.

Every vector is projected on a number of random lines and each line is kept as
one sorted array. A query opens a window around its own projection on all lines
and counts in how many windows each vector lies. The windows widen by a constant
factor (virtual rehashing: no line is ever hashed anew) until enough vectors
reach the collision threshold. Those are verified on the original vectors.

The index is built per block of vectors, and each group of queries visits every
block, so no task holds more than one block and one group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
LEAST_VERIFIED = 400
QUERY_ROWS = 4_096
NO_ID = -(2**63)
FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


class CollisionIndex:
    """One block of unit vectors: its projections, sorted on each line, and every vector's place there."""

    def __init__(self, units: np.ndarray, lines: int = 64, seed: int = 7):
        self.directions = np.random.default_rng(seed).standard_normal((units.shape[1], lines))
        values = (units @ self.directions).T
        order = np.argsort(values, axis=1, kind="stable")
        self.values = np.take_along_axis(values, order, 1)
        self.number = np.uint16 if len(units) < 1 << 16 else np.uint32
        self.places = np.empty(order.shape, self.number)
        np.put_along_axis(self.places, order, np.arange(order.shape[1], dtype=self.number)[None], 1)

    def candidates(self, query: np.ndarray, wanted: int, share: float = 0.8, width: float = 0.8, growth: float = 1.12) -> np.ndarray:
        """Places of the vectors that share at least ``share`` of the windows, once there are ``wanted`` of them."""
        centre = query @ self.directions
        least, wanted = math.ceil(share * len(centre)), min(wanted, self.values.shape[1])
        edges = lambda at, side: np.array([line.searchsorted(x, side) for line, x in zip(self.values, at, strict=True)])
        while True:
            low, high = edges(centre - width, "left"), edges(centre + width, "right")
            inside = self.places - low.astype(self.number)[:, None] < (high - low).astype(self.number)[:, None]
            found = np.flatnonzero(inside.view(np.uint8).sum(0, dtype=np.uint8) >= least)
            if len(found) >= wanted:
                return found
            width *= growth


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero and every component finite."""
    value = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan")))
    finite = F.forall(vector, lambda x: ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, verified: float = 0.1) -> DataFrame:
    """The ``k`` vectors of largest cosine found for every query.

    Both tables need ``vec_id`` and ``vector`` (an array of numbers); other columns
    are ignored. Returns ``query_id, rank, vec_id, score`` with ranks from 1,
    nearest first, ties to the smaller id. A vector is no neighbour of a query with
    its id. A vector without an id is found with a null ``vec_id``, but asks for no
    neighbours, as its rows could not be told apart. Vectors that are null, zero or hold null or non-finite components take
    no part, and only vectors of equal length are compared. With fewer than ``k``
    candidates all are returned. At least the share ``verified`` of each block, and
    400 vectors, are verified per query; that sets the recall.
    """
    rows = lambda df: df.where(usable(F.col("vector"))).select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("length"))
    vectors, queries = rows(vectors), rows(queries.where("vec_id IS NOT NULL"))
    blocks, groups = vectors.count() // BLOCK_ROWS + 1, queries.count() // QUERY_ROWS + 1
    part = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "block", "group"]

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(block) and len(asked):
            ids, matrix = block["vec_id"].to_numpy(), _matrix(block["vector"])
            norms = np.sqrt((matrix * matrix).sum(1))
            index = CollisionIndex(matrix / norms[:, None])
            for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["vector"]), strict=True):
                norm = np.sqrt((query * query).sum())
                near = index.candidates(query / norm, max(LEAST_VERIFIED, k + 1, math.ceil(verified * len(ids))))
                near = near[ids[near] != query_id]
                score = (matrix[near] * query).sum(1) / (norms[near] * norm)
                best = np.lexsort((ids[near], -score))[:k]
                out += zip([query_id] * len(best), ids[near[best]].tolist(), score[best].tolist(), strict=True)
        return pa.table([pa.array([row[c] for row in out], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    held = vectors.withColumn("block", part(blocks)).withColumn("group", every(groups)).groupBy(*keys)
    asked = queries.withColumn("group", part(groups)).withColumn("block", every(blocks)).groupBy(*keys)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    merged = held.cogroup(asked).applyInArrow(search, FOUND).groupBy("query_id").agg(best.alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.nullif("hit.vec_id", F.lit(NO_ID)).alias("vec_id"), (-F.col("hit.far")).alias("score"))

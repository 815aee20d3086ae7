"""Vectors for users that a stored factor model does not know, without training it again.

With the movie vectors fixed, a user's vector is the solution of one small
ridge regression over the movies they rated. Repeated ratings are added up per
user and movie first, so a user sends at most one row per movie. The rows then
arrive sorted by user, and each task adds them up as a stream: it holds one
``rank x rank`` matrix at a time, however many movies a user rated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR_SCHEMA = "uid INT, features ARRAY<DOUBLE>"


def _solve_users(reg_param: float):
    def vector(uid: int, n: float, gram: np.ndarray, target: np.ndarray) -> pa.RecordBatch:
        solved = np.linalg.solve(gram + reg_param * n * np.eye(len(target)), target)
        return pa.RecordBatch.from_arrays(
            [pa.array([uid], pa.int32()), pa.array([solved], pa.list_(pa.float64()))], names=["uid", "features"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uid = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            users, n, total = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("uid", "n", "total"))
            movies = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            movies = movies.astype(np.float64).reshape(batch.num_rows, -1)
            starts = np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                rows = slice(start, stop)
                if users[start] != uid:
                    if uid is not None:
                        yield vector(uid, count, gram, target)
                    uid, count, gram, target = users[start], 0, 0.0, 0.0
                count += n[rows].sum()
                gram = gram + (movies[rows] * n[rows, None]).T @ movies[rows]
                target = target + total[rows] @ movies[rows]
        if uid is not None:
            yield vector(uid, count, gram, target)

    return solve


def fold_in_users(ratings: DataFrame, movie_vectors: DataFrame, reg_param: float) -> DataFrame:
    """``(uid, features)``: the vector of every user in ``ratings`` under fixed movie vectors.

    The vector ``x`` solves ``(sum of y y^T + reg_param * n * I) x = sum of score * y`` over the
    user's ``n`` ratings of movies that have a vector ``y``; all repeats count. Users
    without such a rating get no row.
    """
    summed = ratings.groupBy("uid", "mid").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    rated = summed.join(movie_vectors.select(F.col("mid").cast("int").alias("mid"), "features"), "mid")
    rows = rated.select("uid", "mid", "n", "total", "features").repartition("uid").sortWithinPartitions("uid", "mid")
    return rows.mapInArrow(_solve_users(reg_param), VECTOR_SCHEMA)

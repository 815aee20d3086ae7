"""Top-k selection and ordered recommendation lists.

``top_k`` ranks rows inside groups with ``row_number`` and keeps ``rank <= k``.
Spark plans that filter as a ``WindowGroupLimit`` on both sides of the shuffle,
so every map task forwards at most ``k`` rows per group: a hot group (one movie
holding a tenth of all ratings, one very active user) costs ``k`` rows per task
in the exchange, not its full size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REC_SCHEMA = "array<struct<mid:int,score:double>>"


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group of ``by`` under ``order``.

    Adds ``rank_col`` (INT, from 1). ``order`` must be a total order inside a
    group, for example a score with a key as tie-breaker, so results are
    deterministic.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def top_k_near_ties(df: DataFrame, by: str, score: str, key: str, k: int, tie: float) -> DataFrame:
    """The ``k`` largest scores of each group, where scores at most ``tie`` apart rank by ``key``."""
    falling = Window.partitionBy(by).orderBy(F.desc(score), F.asc(key))
    drop = F.coalesce(F.lag(score).over(falling) - F.col(score) > tie, F.lit(False))
    levels = df.withColumn("drop", drop.cast("int")).withColumn("level", F.sum("drop").over(falling))
    return top_k(levels, [by], [F.asc("level"), F.asc(key)], k).drop("drop", "level")


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows of a whole table, ranked from 1.

    ``orderBy(...).limit(k)`` becomes ``TakeOrderedAndProject``: each task keeps
    its own best ``k`` and only those reach the final merge, so numbering the
    ``k`` survivors in one partition is cheap.
    """
    head = df.orderBy(*order).limit(k)
    return top_k(head, [], order, k, rank_col)


def nest_ranked(
    ranked: DataFrame,
    key: str = "uid",
    rank_col: str = "rank",
    item_col: str = "mid",
    score_col: str = "score",
) -> DataFrame:
    """Group ranked rows into one list per key, in rank order.

    Each group holds at most ``k`` rows (the output of ``top_k``), so the list
    built per key is bounded no matter how skewed the key is.
    """
    packed = F.sort_array(F.collect_list(F.struct(
        F.col(rank_col).alias("r"),
        F.col(item_col).cast("int").alias("mid"),
        F.col(score_col).cast("double").alias("score"),
    )))
    return ranked.groupBy(key).agg(
        F.transform(packed, lambda e: F.struct(e["mid"].alias("mid"), e["score"].alias("score")))
        .alias("recs")
    )


def flatten_lists(lists: DataFrame, key: str = "uid", list_col: str = "recs") -> DataFrame:
    """One row per list element with its 1-based position as ``rank``."""
    exploded = lists.select(key, F.posexplode(list_col).alias("pos", "e"))
    return exploded.select(
        key,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.mid").alias("mid"),
        F.col("e.score").alias("score"),
    )

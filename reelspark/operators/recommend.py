"""Exact top-k scoring with a factor model, without a row per (user, movie) pair.

Scoring every user against every movie is a dense matrix product. Written as a
cross join it produces one row per pair and drowns the shuffle. Here the queries
are cut into a few large groups, about as many as there are cores to keep busy.
All items pass by each group once, in ``mapInArrow``, so no row is made per pair and
the shuffle carries ``|Q| + |I| * groups`` vectors. A task holds its group and a few
thousand items, and only the final ``k`` items of every query leave it.

What a query has found so far prunes the rest: an item must beat its ``k``-th
best score. As a dot product is at most the product of both lengths, items are
scored in falling order of length, for as long as a query is left that they could
still satisfy. Products are taken in single precision first. Those that could
reach the ``k``-th best score, given the largest possible rounding error, are then
taken in double precision, so the lists are exact.

The same search serves three jobs: dot-product recommendations (optionally
leaving out pairs a user already rated), cosine nearest neighbours of movie
vectors (leaving out each movie itself), and lists for judging recommenders.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from reelspark.operators.ranking import REC_SCHEMA, nest_ranked
from reelspark.sources.store import written

DEFAULT_BLOCK_ROWS = 2048
LEAST_BLOCK_ROWS = 256
GROUP_ROWS = 1 << 18
GROUP_RATINGS = 1 << 20
LEAST_GROUP_RATINGS = 10_000
NEIGHBORS_AT_ONCE = 1 << 21
FIRST_STRIP = 128
STRIP = 256
NEAR_TIE = 1e-12
SCORE_TIE = 1e-9

# What a task reads, in this order.
QUERY, PAIR, ITEM = range(3)

RANKED_SCHEMA = "qid BIGINT, rank INT, iid BIGINT, score DOUBLE"


def _block_of(col: str, n_blocks: int):
    return F.pmod(F.xxhash64(F.col(col).cast("long")), F.lit(n_blocks)).cast("int")


def _vectors(rows: pa.RecordBatch, column: str, unit: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows, of length 1 if ``unit`` is set."""
    flat = rows.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(rows.num_rows, -1)
    if unit:
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return rows.column("id").to_numpy(), vectors


def _positions(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted id in ``ids``, or -1 where it is absent."""
    order = np.argsort(ids)
    at = np.clip(np.searchsorted(ids, wanted, sorter=order), 0, len(ids) - 1)
    pos = order[at]
    return np.where(ids[pos] == wanted, pos, -1)


def row_top_k(scores: np.ndarray, valid: np.ndarray, k: int, tie: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) indices of each row's ``k`` best valid scores.

    Of the scores within ``tie`` of the cut, the first ``k`` columns stay, so columns
    must be in the order that breaks ties and a row never gives more than ``2 * k``.
    """
    masked = np.where(valid, scores, -np.inf)
    if masked.shape[1] > k:
        cut = np.partition(masked, masked.shape[1] - k, axis=1)[:, masked.shape[1] - k]
        keep = valid & (masked >= cut[:, None] - tie)
        crowded = np.flatnonzero(keep.sum(axis=1) > k)
        level = keep[crowded] & (masked[crowded] <= cut[crowded, None] + tie)
        keep[crowded] &= ~level | (np.cumsum(level, axis=1) <= k)
    else:
        keep = valid
    return np.nonzero(keep)


def _places(rows: np.ndarray) -> np.ndarray:
    """Place of each entry, from 0, among those of its row; ``rows`` ascend."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


def _ranked(rows: np.ndarray, items: np.ndarray, scores: np.ndarray, k: int, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each row's first ``k`` entries in order, and their places from 0; scores at most ``tie`` apart rank by item."""
    order = np.lexsort((items, -scores, rows))
    rows, items, scores = rows[order], items[order], scores[order]
    drop = (np.diff(rows, prepend=-1) > 0) | (-np.diff(scores, prepend=np.inf) > tie)
    level = np.lexsort((items, np.cumsum(drop)))
    place = _places(rows)
    return order[level][place < k], place[place < k]


def k_best(rows: np.ndarray, items: np.ndarray, scores: np.ndarray, n_rows: int, k: int, tie: float) -> tuple:
    """Each row's ``k`` best entries, and of scores within ``tie`` of the last one the ``k`` smallest items.

    Returns rows, items and scores in order, and the ``k``-th best score of all ``n_rows`` rows.
    """
    order = np.lexsort((items, -scores, rows))
    rows, items, scores = rows[order], items[order], scores[order]
    place = _places(rows)
    last = np.flatnonzero(place == k - 1)
    cut = np.full(n_rows, -np.inf)
    cut[rows[last]] = scores[last]
    keep = place < k
    if tie:
        level = np.flatnonzero(np.abs(scores - cut[rows]) <= tie)
        level = level[np.lexsort((items[level], rows[level]))]
        keep[level] = _places(rows[level]) < k
    return rows[keep], items[keep], scores[keep], cut


class BestItems:
    """The best items so far of every query in one block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, above: float = 0.0, tie: float = 0.0):
        self.ids, self.queries, self.k, self.above, self.tie = ids, queries, k, above, tie
        self.lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        self.rough = (queries / np.where(self.lengths > 0, self.lengths, 1)[:, None]).astype(np.float32)
        self.slack = (queries.shape[1] + 4) * np.finfo(np.float32).eps
        self.floor = np.full(len(ids), above, np.float64)
        self.rows, self.items, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_products = 0

    def visit(self, ids: np.ndarray, items: np.ndarray, skip: tuple[np.ndarray, np.ndarray]) -> None:
        """Score a block of items, all but the pairs of ids in ``skip``, until no query can gain from the rest."""
        lengths = np.sqrt(np.einsum("ij,ij->i", items, items))
        order = np.argsort(-lengths, kind="stable")
        order = order[np.isfinite(lengths[order])]
        ids, items, lengths = ids[order], items[order], lengths[order]
        skip_row, skip_col = _positions(self.ids, skip[0]), _positions(ids, skip[1])
        known = (skip_row >= 0) & (skip_col >= 0)
        skip_row, skip_col = skip_row[known], skip_col[known]
        start, stop = 0, STRIP if len(self.rows) else FIRST_STRIP
        while start < len(ids):
            reach = self.lengths * lengths[start] * (1 + 1e-9)
            waiting = np.flatnonzero((reach > self.above) & (reach >= self.floor))
            if not len(waiting):
                return
            strip = items[start:stop]
            rough = self.rough[waiting] @ (strip / lengths[start]).astype(np.float32).T
            self.n_products += rough.size
            here = np.full(len(self.ids), -1)
            here[waiting] = np.arange(len(waiting))
            masked = (skip_col >= start) & (skip_col < stop) & (here[skip_row] >= 0)
            rough[here[skip_row[masked]], skip_col[masked] - start] = -np.inf
            least = (self.floor[waiting] / reach[waiting] - self.slack).astype(np.float32)
            hopeful = np.flatnonzero(rough.max(axis=1) >= least)
            row, col = np.nonzero(rough[hopeful] >= least[hopeful, None])
            row = waiting[hopeful[row]]
            scores = self._products(row, strip, col)
            fit = np.isfinite(scores) & (scores > self.above) & (scores >= self.floor[row])
            if fit.any():
                self.found.append((row[fit], ids[start + col[fit]], scores[fit]))
                if 2 * sum(len(rows) for rows, _, _ in self.found) > len(self.rows):
                    self._settle()
            start, stop = stop, stop + STRIP

    def _products(self, row: np.ndarray, items: np.ndarray, col: np.ndarray) -> np.ndarray:
        """Products in double precision of the given queries and items, all at once where they are many."""
        if 16 * len(row) > len(self.ids) * len(items):
            return (self.queries @ items.T)[row, col]
        return np.einsum("ij,ij->i", self.queries[row], items[col])

    def _settle(self) -> None:
        """Keep the best of old and new."""
        rows, items, scores = (np.concatenate(p) for p in zip((self.rows, self.items, self.scores), *self.found))
        self.found = []
        self.rows, self.items, self.scores, cut = k_best(rows, items, scores, len(self.ids), self.k, self.tie)
        self.floor = np.maximum(self.above, cut - self.tie)

    def ranked(self) -> pa.RecordBatch:
        """The ``k`` best of each query with ranks from 1; scores at most ``tie`` apart rank by item id."""
        self._settle()
        order, place = _ranked(self.rows, self.items, self.scores, self.k, self.tie)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[self.rows[order]]), pa.array(place + 1, pa.int32()), pa.array(self.items[order]), pa.array(self.scores[order])],
            names=["qid", "rank", "iid", "score"])


def _search(k: int, cosine: bool, among_themselves: bool, block_rows: int, above: float, tie: float):
    def blocks_of(queries: list, pairs: list) -> Iterator[tuple[BestItems, np.ndarray, np.ndarray]]:
        """The group's queries, which come in order of their ids, in blocks with the pairs to skip, by item."""
        ids, vectors = (np.concatenate(parts) for parts in zip(*queries))
        qids, iids = (np.concatenate(parts) for parts in zip((ids[:0], ids[:0]), *pairs))
        starts = np.arange(0, len(ids), block_rows)
        block = np.searchsorted(ids[starts], qids, side="right") - 1
        order = np.argsort(block, kind="stable")
        ends = np.searchsorted(block[order], np.arange(len(starts) + 1))
        for start, low, high in zip(starts, ends, ends[1:]):
            rows, mine = slice(start, start + block_rows), order[low:high]
            yield BestItems(ids[rows], vectors[rows], k, above, tie), qids[mine], iids[mine]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One group: its queries, the pairs to skip, then all items; each kind in order of its ``id``."""
        queries, pairs, blocks = [], [], None
        for batch in batches:
            ends = np.searchsorted(batch.column("kind").to_numpy(), [QUERY, PAIR, ITEM, ITEM + 1])
            of_query, of_pair, of_item = (batch.slice(low, high - low) for low, high in zip(ends, ends[1:]))
            if of_query.num_rows:
                queries.append(_vectors(of_query, "query", cosine))
            if of_pair.num_rows:
                pairs.append((of_pair.column("qid").to_numpy(), of_pair.column("id").to_numpy()))
            if not of_item.num_rows or not queries:
                continue
            blocks = blocks or list(blocks_of(queries, pairs))
            all_ids, all_items = _vectors(of_item, "item", cosine)
            for start in range(0, len(all_ids), block_rows):
                ids, items = all_ids[start : start + block_rows], all_items[start : start + block_rows]
                for best, qids, iids in blocks:
                    known = slice(np.searchsorted(iids, ids[0]), np.searchsorted(iids, ids[-1], side="right"))
                    best.visit(ids, items, (ids, ids) if among_themselves else (qids[known], iids[known]))
        for best, _, _ in blocks or []:
            yield best.ranked()

    return search


def top_k_scores(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    query_key: str = "uid",
    item_key: str = "mid",
    cosine: bool = False,
    among_themselves: bool = False,
    exclude_pairs: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    most_queries: int | None = None,
    above: float = 0.0,
    tie: float = 0.0,
) -> DataFrame:
    """Exact ``k`` best scores larger than ``above``, which is 0 at least, per query: ``(query_key, rank, item_key, score)``.

    ``queries`` and ``items`` hold one row per id with a ``features`` array. Order is
    score descending, then item id ascending; ranks start at 1. Scores within ``tie``
    of each other rank by item id. ``exclude_pairs`` (``query_key``, ``item_key``) lists
    pairs never to score. ``among_themselves`` says that both sides are the same vectors,
    none of which is compared with itself. ``block_rows`` vectors of each side are multiplied
    at once. ``most_queries`` bounds the number of queries where counting them is expensive.
    """
    n_queries = queries.count() if most_queries is None else most_queries
    tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
    groups = max(1, math.ceil(n_queries / GROUP_ROWS), min(tasks, n_queries // LEAST_BLOCK_ROWS))
    # Rows of one kind hold empty lists for the other, as Spark takes far longer to hand long runs of null lists to Python.
    no_query, no_item = (F.array().cast(df.schema["features"].dataType).alias(name) for df, name in ((queries, "query"), (items, "item")))

    def side(df: DataFrame, group: Column, kind: int, key: str, *vectors: Column) -> DataFrame:
        return df.select(group.alias("grp"), F.lit(kind).alias("kind"), F.col(key).cast("long").alias("id"), *vectors)

    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    rows = side(queries, _block_of(query_key, groups), QUERY, query_key, F.col("features").alias("query"), no_item).unionByName(
        side(items, every_group, ITEM, item_key, no_query, F.col("features").alias("item")))
    if exclude_pairs is not None:
        pairs = exclude_pairs.select(F.col(query_key).cast("long").alias("qid"), F.col(item_key).cast("long").alias("id")).distinct()
        rows = rows.unionByName(
            side(pairs, _block_of("qid", groups), PAIR, "id", no_query, no_item, F.col("qid")), allowMissingColumns=True)
    ranked = rows.repartitionById(groups, F.col("grp")).sortWithinPartitions("kind", "id").mapInArrow(
        _search(k, cosine, among_themselves, block_rows, above, tie), RANKED_SCHEMA)
    return ranked.select(F.col("qid").alias(query_key), "rank", F.col("iid").alias(item_key), "score")


def nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has at least one non-zero element."""
    return vectors.where(F.exists("features", lambda x: x != F.lit(0.0)))


def model_users(user_vectors: DataFrame, ratings: DataFrame) -> DataFrame:
    """Vectors of users who gave at least one rating, with an INT ``uid``."""
    raters = ratings.select(F.col("uid").cast("long").alias("uid")).distinct()
    return user_vectors.join(raters, "uid", "left_semi").select(
        F.col("uid").cast("int").alias("uid"), "features"
    )


def catalog_vectors(movie_vectors: DataFrame, catalog_mids: DataFrame) -> DataFrame:
    """Vectors of distinct catalog movies, with an INT ``mid``."""
    mids = catalog_mids.select(F.col("mid").cast("long").alias("mid")).distinct()
    return movie_vectors.join(mids, "mid", "left_semi").select(
        F.col("mid").cast("int").alias("mid"), "features"
    )


def recommend_top_k(
    users: DataFrame,
    movies: DataFrame,
    k: int = 10,
    exclude_pairs: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    most_queries: int | None = None,
) -> DataFrame:
    """Ranked ``(uid, rank, mid, score)``: each user's ``k`` best positive dot products."""
    ranked = top_k_scores(
        users, movies, k, exclude_pairs=exclude_pairs, block_rows=block_rows, most_queries=most_queries)
    return ranked.select(
        F.col("uid").cast("int").alias("uid"), "rank",
        F.col("mid").cast("int").alias("mid"), "score",
    )


def recommend_lists(
    users: DataFrame,
    movies: DataFrame,
    k: int = 10,
    exclude_pairs: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    most_queries: int | None = None,
) -> DataFrame:
    """``(uid, recs)`` lists of each user's ``k`` best positive movies."""
    return nest_ranked(recommend_top_k(users, movies, k, exclude_pairs, block_rows, most_queries))


def item_neighbors(movie_vectors: DataFrame, k: int = 20, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``(mid, rank, neighbor, sim)``: each movie's ``k`` nearest other movies by cosine.

    All-zero vectors take part on neither side; only positive similarities
    are kept. Similarities within 1e-12 of each other rank by neighbor, since
    equal directions can differ by a rounding error.
    """
    vectors = nonzero_vectors(movie_vectors).select("mid", "features")
    ranked = top_k_scores(
        vectors, vectors.withColumnRenamed("mid", "neighbor"), k, query_key="mid", item_key="neighbor", cosine=True,
        among_themselves=True, block_rows=block_rows, tie=NEAR_TIE,
    )
    return ranked.select(
        F.col("mid").cast("int").alias("mid"), "rank",
        F.col("neighbor").cast("int").alias("neighbor"), F.col("score").alias("sim"),
    )


def _neighbor_lists(k: int, tie: float):
    def score(users: np.ndarray, seen: np.ndarray, scores: np.ndarray, first: np.ndarray, n: np.ndarray, near: np.ndarray, sims: np.ndarray):
        """Users, movies and scores of the best neighbours of what a few users rated; ``first`` and ``n`` place each rating's neighbours."""
        rating = np.repeat(np.arange(len(users)), n)
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(rating))
        own, places = np.unique(users, return_inverse=True)
        pair = lambda of, mids: of << 32 | mids + (1 << 31)
        pairs, group = np.unique(pair(places[rating], near[at]), return_inverse=True)
        total = np.bincount(group, sims[at] * scores[rating]) / np.bincount(group, sims[at])
        new = ~np.isin(pairs, pair(places, seen))
        rows, mids, total = pairs[new] >> 32, (pairs[new] & 0xFFFFFFFF) - (1 << 31), total[new]
        # Means of equal ratings can differ in the last bit; without a tie, scores equal to nine places rank by movie.
        best, _ = _ranked(rows, mids, total if tie else np.rint(total * 1e9), k, tie)
        return own[rows[best]], mids[best], total[best]

    def lists(rated: pa.Table, held: pa.Table) -> pa.Table:
        """One group of users: their ratings, and the neighbours of every movie that one of them rated."""
        rated, held = rated.sort_by("uid").combine_chunks(), held.sort_by("movie").combine_chunks()
        users, mids, scores = (rated[c].to_numpy() for c in ("uid", "mid", "score"))
        found = [(users[:0], mids[:0], scores[:0])]
        if len(users) and len(held):
            near = held["near"].combine_chunks()
            ends = np.cumsum(near.value_lengths().to_numpy())
            others, sims = (c.to_numpy(zero_copy_only=False) for c in near.flatten().flatten())
            at = _positions(held["movie"].to_numpy(), mids)
            n = np.where((at >= 0) & ~np.isnan(scores), np.diff(ends, prepend=0)[at], 0)
            first = ends[at] - n
            starts = np.flatnonzero(np.diff(users, prepend=users[0] - 1))
            part = np.cumsum(n)[starts] // NEIGHBORS_AT_ONCE
            cuts = [*starts[np.flatnonzero(np.diff(part, prepend=-1))], len(users)]
            for low, high in zip(cuts, cuts[1:]):
                rows = slice(low, high)
                if n[rows].any():
                    found.append(score(users[rows], mids[rows], scores[rows], first[rows], n[rows], others.astype(np.int64), sims))
        users, mids, scores = map(np.concatenate, zip(*found))
        starts = np.flatnonzero(np.diff(users, prepend=users[0] - 1)) if len(users) else users
        recs = pa.StructArray.from_arrays([pa.array(mids.astype(np.int32)), pa.array(scores)], names=["mid", "score"])
        return pa.table({"uid": pa.array(users[starts]), "recs": pa.ListArray.from_arrays(pa.array(np.r_[starts, len(users)].astype(np.int32)), recs)})

    return lists


def neighbor_recs(
    neighbors: DataFrame,
    user_ratings: DataFrame,
    seen: DataFrame | None,
    catalog_mids: DataFrame | None,
    k: int = 10,
    tie: float = 0.0,
    group_ratings: int = GROUP_RATINGS,
) -> DataFrame:
    """Item-based lists: ``score(u, m) = sum(sim * r) / sum(sim)`` over rated neighbors.

    ``neighbors`` is ``(mid, neighbor, sim)``, ``user_ratings`` one
    ``(uid, mid, score)`` per rated movie, ``seen`` every further ``(uid, mid)`` that the user
    must not be offered, ``catalog_mids`` the movies that may be offered (None for all).
    With a ``tie``, scores at most that far apart rank by movie id.

    Users are dealt into groups of about ``group_ratings`` ratings. A group is sent each movie's
    neighbors once, however many of its users rated the movie, and only the lists leave it.
    """
    if catalog_mids is not None:
        neighbors = neighbors.join(catalog_mids.select(F.col("mid").alias("neighbor")).distinct(), "neighbor", "left_semi")
    rated = user_ratings.select("uid", "mid", F.col("score").cast("double").alias("score"))
    if seen is not None:
        rated = rated.unionByName(seen.select("uid", "mid", F.lit(math.nan).alias("score")))
    rated = written(rated, "rated-movies")
    n_rated, tasks = rated.count(), 2 * rated.sparkSession.sparkContext.defaultParallelism
    groups = max(1, math.ceil(n_rated / group_ratings), min(tasks, n_rated // LEAST_GROUP_RATINGS))
    uid, mid = (F.col(c).cast("long").alias(c) for c in ("uid", "mid"))
    dealt = rated.select(_block_of("uid", groups).alias("grp"), uid, mid, "score")
    near = neighbors.groupBy(mid).agg(F.collect_list(F.struct(F.col("neighbor").cast("int").alias("neighbor"), "sim")).alias("near"))
    held = dealt.where("NOT isnan(score)").select("grp", "mid").distinct().join(near, "mid").select(
        F.col("grp").alias("for_grp"), F.col("mid").alias("movie"), "near")
    lists = dealt.groupBy("grp").cogroup(held.groupBy("for_grp")).applyInArrow(
        _neighbor_lists(k, tie), f"uid BIGINT, recs {REC_SCHEMA}")
    return lists.select(F.col("uid").cast(user_ratings.schema["uid"].dataType).alias("uid"), "recs")


def rec_exposure(stored: DataFrame) -> DataFrame:
    """Per recommended movie: distinct users, list slots, best and mean position."""
    flat = explode_stored_recs(stored).where(F.col("mid").isNotNull())
    return flat.groupBy("mid").agg(
        F.count_distinct("uid").alias("n_users"),
        F.count(F.lit(1)).alias("n_slots"),
        F.min("rank").alias("best_rank"),
        F.avg("rank").alias("avg_rank"),
    )


def explode_stored_recs(stored: DataFrame) -> DataFrame:
    """One row per stored list element, in stored order, with the list's ``written_at``."""
    exploded = stored.select("uid", "written_at", F.posexplode("recs").alias("pos", "e"))
    return exploded.select(
        "uid",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.mid").cast("int").alias("mid"),
        F.col("e.score").cast("double").alias("score"),
        "written_at",
    )


def explain_recs(stored: DataFrame, user_ratings: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    """``(uid, rank, mid, because, weight)``: the rated movie that speaks most for each movie on the stored lists.

    ``user_ratings`` is one ``(uid, mid, score)`` per rated movie. A rated movie speaks for
    another one by the cosine of their vectors times its score; weights within 1e-9 of the
    largest tie, and the smallest id wins. Without a weight above 1e-9 both columns are null.
    A rating meets only the few movies on its own user's list, so the work follows the ratings.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    vectors = nonzero_vectors(movie_vectors).select(F.col("mid").cast("int").alias("mid"), "features", length.alias("length"))
    listed = explode_stored_recs(stored).where("mid IS NOT NULL").select("uid", "rank", "mid")
    reasons = user_ratings.where("score > 0").select(F.col("uid").cast("long").alias("uid"), "mid", "score")
    reasons = reasons.join(listed.select("uid").distinct(), "uid", "left_semi").join(vectors, "mid").select(
        "uid", F.col("mid").alias("because"), "score", F.col("features").alias("own"), F.col("length").alias("own_length"))
    products = F.zip_with("features", "own", lambda a, b: a.cast("double") * b.cast("double"))
    cosine = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / F.col("length") / F.col("own_length")
    weighed = listed.join(vectors, "mid").join(reasons, "uid").where("because != mid").select(
        "uid", "rank", "because", (cosine * F.col("score")).alias("weight")).where(F.col("weight") > SCORE_TIE)
    most = F.max("weight").over(Window.partitionBy("uid", "rank"))
    best = weighed.withColumn("most", most).where(F.col("weight") >= F.col("most") - SCORE_TIE)
    first = best.groupBy("uid", "rank").agg(F.min(F.struct("because", "weight")).alias("first"))
    return listed.join(first, ["uid", "rank"], "left").select("uid", "rank", "mid", "first.because", "first.weight")


def recs_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per user in either table: list sizes, kept, added and dropped mids, and order change.

    Both inputs are ``(uid, recs)``; a missing row counts as an empty list.
    Lists are bounded (ten entries), so the comparison runs as array
    expressions on one joined row per user.
    """
    def mids(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.col("uid").cast("long").alias("uid"),
            F.filter(F.transform("recs", lambda e: e["mid"]), lambda m: m.isNotNull()).alias(name),
        )

    empty = F.array().cast("array<int>")
    both = mids(old, "o").join(mids(new, "n"), "uid", "full")
    o, n = F.coalesce("o", empty), F.coalesce("n", empty)
    do, dn = F.array_distinct(o), F.array_distinct(n)
    return both.select(
        "uid",
        F.size(do).cast("int").alias("n_old"),
        F.size(dn).cast("int").alias("n_new"),
        F.size(F.array_intersect(do, dn)).cast("int").alias("n_kept"),
        F.size(F.array_except(dn, do)).cast("int").alias("n_added"),
        F.size(F.array_except(do, dn)).cast("int").alias("n_dropped"),
        (o != n).alias("changed"),
    )

"""Movie neighbours, item-based lists, list audits and holdout error against plain versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.operators import recommend
from reelspark.plans import batch
from reelspark.sources.tables import read_table

VECTORS = "mid LONG, features ARRAY<FLOAT>"


def plain_neighbours(rows, k=20):
    """Neighbours by brute force, near-equal similarities ordered by movie id."""
    rows = sorted((r for r in rows if any(r.features)), key=lambda r: r.mid)
    mids = np.array([r.mid for r in rows])
    x = np.array([r.features for r in rows], np.float64)
    norms = np.sqrt((x * x).sum(1))
    sims = x @ x.T / norms[:, None] / norms[None]
    found = {}
    for at, mid in enumerate(mids):
        order = [o for o in np.lexsort((mids, -sims[at])) if o != at and sims[at, o] > 0]
        level, levels = 0, {}
        for last, o in zip([None, *order], order):
            level += last is not None and sims[at, last] - sims[at, o] > 1e-12
            levels[o] = level
        order.sort(key=lambda o: (levels[o], mids[o]))
        found[int(mid)] = [(int(mids[o]), sims[at, o]) for o in order[:k]]
    return found


def test_item_similarity_matches_brute_force(spark, small):
    want = plain_neighbours(read_table(spark, small, "movie_vectors").collect())
    got = defaultdict(list)
    for r in sorted(batch.item_similarity_query(spark, small).collect(), key=lambda r: (r.mid, r.rank)):
        got[r.mid].append((r.neighbor, r.sim))
    for mid, near in want.items():
        assert [n for n, _ in got[mid]] == [n for n, _ in near], mid
        assert np.allclose([s for _, s in got[mid]], [s for _, s in near], atol=1e-9)


def test_blocks_do_not_change_the_neighbours(spark, small):
    vectors = read_table(spark, small, "movie_vectors")
    near = lambda rows: {(r.mid, r.rank): r.neighbor for r in recommend.item_neighbors(vectors, 5, block_rows=rows).collect()}
    assert near(50) == near(4096)


def test_parallel_vectors_rank_by_id(spark):
    """Multiples of one vector differ by rounding only, so ids decide, also across blocks."""
    rows = [(mid, [0.1 * f, 0.7 * f, 0.3 * f]) for mid, f in enumerate([3, 7, 1, 9, 11, 13, 17, 5], 1)]
    for block_rows in (2, 100):
        near = recommend.item_neighbors(spark.createDataFrame(rows, VECTORS), 3, block_rows=block_rows).collect()
        got = {(r.mid, r.rank): r.neighbor for r in near}
        assert [got[8, rank] for rank in (1, 2, 3)] == [1, 2, 3]
        assert [got[1, rank] for rank in (1, 2, 3)] == [2, 3, 4]


def test_item_based_recs_match_plain_version(spark, small):
    near = defaultdict(list)
    for r in batch.item_similarity_query(spark, small).collect():
        near[r.mid].append((r.neighbor, r.sim))
    catalog = {r.mid for r in batch.catalog_ids_query(spark, small).collect()}
    latest = defaultdict(dict)
    for r in sorted(batch.ratings_with_line(spark, small).collect(), key=lambda r: (r.timestamp, r.line_id)):
        latest[r.uid][r.mid] = r.score
    got = {r.uid: [(e.mid, e.score) for e in r.recs] for r in batch.item_based_recs_query(spark, small).collect()}
    for uid, rated in latest.items():
        sums = defaultdict(lambda: [0.0, 0.0])
        for mid, score in rated.items():
            for other, sim in near[mid]:
                if other in catalog and other not in rated:
                    sums[other][0] += sim * score
                    sums[other][1] += sim
        best = sorted((-round(a / b, 9), mid) for mid, (a, b) in sums.items())[:10]
        assert [m for m, _ in got.get(uid, [])] == [m for _, m in best], uid
        assert [s for _, s in got.get(uid, [])] == pytest.approx([-s for s, _ in best], abs=1e-8)


def test_neighbor_lists_by_hand_and_in_groups(spark):
    """Movie 3 is out of the catalog, user 2 may not be offered 5, and equal means rank by movie."""
    near = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.9), (1, 5, 0.25), (2, 1, 0.5), (2, 4, 0.5), (2, 5, 0.75)], "mid INT, neighbor INT, sim DOUBLE")
    rated = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 3.0), (3, 1, 1.0), (4, 9, 5.0)], "uid INT, mid INT, score DOUBLE")
    seen = spark.createDataFrame([(2, 5)], "uid INT, mid INT")
    mids = spark.createDataFrame([(m,) for m in (1, 2, 4, 5, 5)], "mid INT")
    for group_ratings in (1, 1000):
        found = recommend.neighbor_recs(near, rated, seen, mids, 10, group_ratings=group_ratings).collect()
        assert {r.uid: [tuple(e) for e in r.recs] for r in found} == {1: [(5, 2.5), (4, 2.0)], 2: [(2, 3.0)], 3: [(2, 1.0), (5, 1.0)]}


def test_neighbor_lists_leave_no_row_per_candidate_to_shuffle(spark):
    """Nothing is exchanged after the neighbours have met the ratings but what is grouped by user there."""
    near, rated = (spark.createDataFrame([(1, 2, 1.0)], f"{a} INT, {b} INT, {c} DOUBLE")
                   for a, b, c in (("mid", "neighbor", "sim"), ("uid", "mid", "score")))
    plan = recommend.neighbor_recs(near, rated, None, None)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("CoGroup")]


def test_recs_diff_by_hand(spark):
    schema = "uid LONG, recs ARRAY<STRUCT<mid: INT, score: DOUBLE>>"
    old = spark.createDataFrame([(1, [(1, 1.0), (2, 1.0)]), (2, [(5, 1.0)]), (3, [(7, 1.0), (None, 0.5)])], schema)
    new = spark.createDataFrame([(1, [(2, 1.0), (3, 1.0)]), (3, [(7, 9.0)]), (4, [(8, 1.0)])], schema)
    assert sorted(map(tuple, recommend.recs_diff(old, new).collect())) == [
        (1, 2, 2, 1, 1, 1, True), (2, 1, 0, 0, 0, 1, True), (3, 1, 1, 1, 0, 0, False), (4, 0, 1, 0, 1, 0, True)]


def test_short_vectors_are_skipped_without_changing_the_lists():
    """Items of very different lengths, some repeated, in two blocks, with pairs to leave out."""
    rng = np.random.default_rng(3)
    queries, items = rng.integers(-8, 9, (60, 6)).astype(float), rng.integers(-8, 9, (6000, 6)).astype(float)
    items[50:] /= 64.0
    items[5] = items[17] = items[30]
    ids, skip = rng.permutation(6000), (np.repeat(np.arange(60), 3), rng.integers(0, 6000, 180))
    best = recommend.BestItems(np.arange(60), queries, 10)
    for half in (slice(0, 3000), slice(3000, None)):
        best.visit(ids[half], items[half], skip)
    scores = queries @ items.T
    scores[skip[0], np.argsort(ids)[skip[1]]] = -np.inf
    want = []
    for query, row in enumerate(scores):
        order = [at for at in np.lexsort((ids, -row))[:10] if row[at] > 0]
        want += [(query, rank, ids[at], row[at]) for rank, at in enumerate(order, 1)]
    assert [tuple(r.values()) for r in best.ranked().to_pylist()] == want
    assert best.n_products < 0.8 * scores.size


def test_many_queries_meet_the_items_in_few_groups(spark):
    """Every group is sent all items, so there must not be a group per block of queries."""
    vector = F.array(F.lit(1.0), F.col("id").cast("double")).alias("features")
    queries, items = (spark.range(1, n + 1).select(F.col("id").alias(key), vector) for n, key in ((6000, "uid"), (30, "mid")))
    found = recommend.top_k_scores(queries, items, 2, block_rows=10)
    assert found.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert found.groupBy("rank", "mid").count().sort("rank").collect() == [(1, 30, 6000), (2, 29, 6000)]


def test_groups_read_empty_lists_not_null_ones(spark):
    """Runs of null lists take time with the square of their length on the way to Python."""
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], VECTORS)
    pairs = spark.createDataFrame([(1, 2)], "uid LONG, mid LONG")
    found = recommend.top_k_scores(vectors.withColumnRenamed("mid", "uid"), vectors, 2, exclude_pairs=pairs)
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "null AS query" not in plan and "null AS item" not in plan
    assert sorted((r.uid, r.mid) for r in found.collect()) == [(1, 1), (2, 1), (2, 2)]

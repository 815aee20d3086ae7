"""Co-rated movies, folded-in users, judged recommenders, and the tuning and refresh jobs."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelspark.operators import foldin, overlap
from reelspark.plans import batch, jobs
from reelspark.sources.tables import read_table

RATINGS = "uid INT, mid INT, score DOUBLE"


def test_co_rating_blocks_and_slices_do_not_change_the_result(spark, small):
    rated = batch.ratings(spark, small).rows.where("uid % 3 = 0")
    one = overlap.also_rated(rated, 10)
    many = overlap.also_rated(rated, 10, block_rows=60, slice_pairs=1500)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_co_rating_by_hand(spark):
    rows = [(1, 10), (1, 20), (1, 20), (2, 10), (2, 20), (2, 30), (3, 30), (4, 40)]
    got = {(r.mid, r.rank): (r.neighbor, r.n_both, round(r.sim, 9))
           for r in overlap.also_rated(spark.createDataFrame(rows, "uid INT, mid INT")).collect()}
    assert got == {(10, 1): (20, 2, 1.0), (10, 2): (30, 1, 0.5), (20, 1): (10, 2, 1.0), (20, 2): (30, 1, 0.5),
                   (30, 1): (10, 1, 0.5), (30, 2): (20, 1, 0.5)}
    assert overlap.also_rated(spark.createDataFrame([], "uid INT, mid INT")).count() == 0


def test_ratings_are_sent_to_few_blocks_however_many_movies_there_are():
    """Every block is sent to as many tasks as there are blocks."""
    assert overlap.blocks_for(40_000_000, 12) <= 10
    assert overlap.blocks_for(5_000, 12) == 1


def test_new_user_lists_match_plain_version(spark, small):
    known = {r.uid for r in read_table(spark, small, "user_vectors").select("uid").collect()}
    vectors = {r.mid: np.array(r.features, np.float64) for r in read_table(spark, small, "movie_vectors").collect()}
    catalog = sorted({r.mid for r in batch.catalog_ids_query(spark, small).collect()} & set(vectors))
    items = np.array([vectors[m] for m in catalog])
    rated = defaultdict(list)
    both = batch.ratings(spark, small).rows.select("uid", "mid", "score").unionByName(batch.feed_ratings(spark, small))
    for r in both.collect():
        if r.uid not in known and r.mid in vectors:
            rated[r.uid].append((r.mid, r.score))
    want = {}
    for uid, mine in rated.items():
        y, s = np.array([vectors[m] for m, _ in mine]), np.array([s for _, s in mine])
        scores = items @ np.linalg.solve(y.T @ y + 0.01 * len(mine) * np.eye(y.shape[1]), y.T @ s)
        best = sorted((-round(v, 8), m) for v, m in zip(scores, catalog) if v > 1e-9)[:10]
        if best:
            want[uid] = best
    got = {r.uid: r.recs for r in batch.new_user_recs_query(spark, small).collect()}
    assert got.keys() == want.keys()
    for uid, best in want.items():
        assert [e.mid for e in got[uid]] == [m for _, m in best], uid
        assert [e.score for e in got[uid]] == pytest.approx([-s for s, _ in best], abs=1e-7)


def test_a_user_spread_over_many_arrow_batches_is_solved_once(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 4))
    items = spark.createDataFrame([(m, v.tolist()) for m, v in enumerate(vectors)], "mid LONG, features ARRAY<FLOAT>")
    rows = [(uid, m, float(m % 5)) for uid in (1, 2) for m in range(300)] + [(2, 7, 3.0), (3, 999, 1.0)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = {r.uid: r.features for r in foldin.fold_in_users(spark.createDataFrame(rows, RATINGS), items, 0.1).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got.keys() == {1, 2}
    for uid in got:
        mine = [(m, s) for u, m, s in rows if u == uid]
        y, s = vectors[[m for m, _ in mine]].astype(np.float32).astype(np.float64), np.array([s for _, s in mine])
        assert got[uid] == pytest.approx(np.linalg.solve(y.T @ y + 0.1 * len(mine) * np.eye(4), y.T @ s), abs=1e-9)


def test_refresh_replaces_all_tables_or_none(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    store = jobs.new_store(spark)
    rows = jobs.refresh_recommender(spark, folder, store).collect()
    vectors = {(r.kind, r.id): np.array(r.features, np.float64) for r in rows}
    rated = batch.ratings(spark, folder).rows.select("uid", "mid").unionByName(
        batch.feed_ratings(spark, folder).select("uid", "mid")).collect()
    assert vectors.keys() == {("user", r.uid) for r in rated} | {("movie", r.mid) for r in rated}
    catalog = {r.mid for r in batch.catalog_ids_query(spark, folder).collect()}
    offered = sorted(m for kind, m in vectors if kind == "movie" and m in catalog)
    items = np.array([vectors["movie", m] for m in offered])
    for r in rows:
        if r.kind == "user":
            best = sorted((s for s in items @ vectors["user", r.id] if s > 0), reverse=True)[:10]
            assert [e.score for e in r.recs] == pytest.approx(best, abs=1e-6)
        else:
            assert len(r.recs) <= 20 and all(e.mid != r.id for e in r.recs)

    tables = ["user_vectors", "movie_vectors", "movie_neighbors", "user_recs"]
    before = {table: store.paths(table) for table in tables}
    monkeypatch.setattr(jobs.recommend, "recommend_lists", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.refresh_recommender(spark, folder, store)
    assert {table: store.paths(table) for table in tables} == before


def test_recommenders_are_compared_by_plain_rules(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.method: tuple(r)[1:] for r in batch.compare_recommenders_query(spark, folder).collect()}
    catalog = {r.mid for r in batch.catalog_ids_query(spark, folder).collect()}
    pairs = [(r.uid, r.mid) for r in batch.ratings(spark, folder).rows.collect()]
    order = sorted(((-n, m) for m, n in Counter(m for _, m in pairs if m in catalog).items()))
    seen, truth = defaultdict(set), defaultdict(set)
    for uid, mid in pairs:
        seen[uid].add(mid)
    for r in batch.feed_ratings(spark, folder).collect():
        if r.uid in seen and r.mid in catalog and r.mid not in seen[r.uid]:
            truth[r.uid].add(r.mid)
    users = {r.uid: np.array(r.features) for r in read_table(spark, folder, "user_vectors").collect()}
    items = {r.mid: np.array(r.features) for r in read_table(spark, folder, "movie_vectors").collect() if r.mid in catalog}
    lists = {"model": {}, "popular": {u: [m for _, m in order if m not in seen[u]][:10] for u in truth}}
    for uid in truth.keys() & users.keys():
        scores = ((round(-float(users[uid] @ v), 9), m) for m, v in items.items() if m not in seen[uid])
        lists["model"][uid] = [m for s, m in sorted(scores) if s < 0][:10]
    for method, query in (("item", batch.item_based_recs_query), ("content", batch.content_user_recs_query)):
        lists[method] = {r.uid: [e.mid for e in r.recs] for r in query(spark, folder).collect() if r.uid in truth}
    gain = lambda ranks: sum(1 / math.log2(r + 1) for r in ranks)
    for method, found in lists.items():
        found = {u: [r for r, m in enumerate(mids, 1) if m in truth[u]] for u, mids in found.items() if mids}
        recall = sum(len(h) / len(truth[u]) for u, h in found.items()) / len(truth)
        ndcg = sum(gain(h) / gain(range(1, min(10, len(truth[u])) + 1)) for u, h in found.items()) / len(truth)
        assert got[method] == pytest.approx((len(truth), len(found), sum(map(len, found.values())), recall, ndcg)), method

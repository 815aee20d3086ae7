"""Content-based neighbours, content recommendations, rank fusion and approximate similar pairs."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelspark.operators import similar
from reelspark.plans import batch, batch_sql
from reelspark.sources.tables import read_table

from .conftest import assert_same_rows, duck


def test_content_similar_matches_sql(spark, small):
    assert_same_rows(batch.content_similar_query(spark, small), duck(small), batch_sql.CONTENT_SIMILAR_SQL)


def test_content_user_recs_matches_sql(spark, small):
    flat = batch.content_user_recs_query(spark, small).select(
        "uid", F.transform("recs", lambda e: F.struct(e["mid"], F.round(e["score"], 9))).alias("recs")
    )
    con = duck(small)
    sql = f"SELECT uid, list({{'mid': r.mid, 's': round(r.score, 9)}}) FROM ({batch_sql.CONTENT_USER_RECS_SQL}) t, unnest(recs) u(r) GROUP BY uid"
    got = {r.uid: [tuple(e) for e in r.recs] for r in flat.collect()}
    want = {u: [(e["mid"], e["s"]) for e in lst] for u, lst in con.execute(sql).fetchall()}
    assert set(got) == set(want)
    for uid, lst in want.items():
        assert sorted(got[uid]) == sorted(lst), uid


def test_hybrid_recs_fuse_both_lists(spark, small):
    sums = defaultdict(lambda: defaultdict(float))
    for query in (batch.nest_recs_query, batch.content_user_recs_query):
        for r in query(spark, small).collect():
            for rank, e in enumerate(r.recs, 1):
                sums[r.uid][e.mid] += 1 / (60 + rank)
    want = {uid: sorted((-score, mid) for mid, score in movies.items())[:10] for uid, movies in sums.items()}
    got = {r.uid: [(-e.score, e.mid) for e in r.recs] for r in batch.hybrid_recs_query(spark, small).collect()}
    assert got == want


def test_approx_similar_movies_recall_and_exact_sims(spark, small):
    rows = [r for r in read_table(spark, small, "movie_vectors").collect() if any(r.features)]
    mids = np.array([r.mid for r in rows])
    x = np.array([r.features for r in rows], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    sims = x @ x.T
    a, b = np.nonzero(np.triu(sims >= 0.8, k=1))
    truth = {(min(mids[i], mids[j]), max(mids[i], mids[j])): sims[i, j] for i, j in zip(a, b)}
    got = batch.approx_similar_movies_query(spark, small).collect()
    keys = [(r.mid, r.neighbor) for r in got]
    assert len(keys) == len(set(keys))
    assert all(m < n for m, n in keys)
    index = {m: i for i, m in enumerate(mids)}
    for r in got:
        exact = sims[index[r.mid], index[r.neighbor]]
        assert exact >= 0.75 and abs(r.sim - exact) <= 1e-6
    if truth:
        assert len(set(keys) & set(truth)) >= 0.9 * len(truth)


def test_bands_stay_few_and_cut_buckets_give_each_pair_once(spark, small):
    bands, bits = similar.band_plan(2_000_000, 0.8)
    assert bands < 50 and 1 - (1 - (1 - math.acos(0.8) / math.pi) ** bits) ** bands >= 0.97
    vectors = read_table(spark, small, "movie_vectors")
    pairs = lambda **cut: sorted((r.mid, r.neighbor) for r in similar.similar_pairs(vectors, 0.5, **cut).collect())
    whole = pairs()
    assert whole and len(set(whole)) == len(whole) and pairs(block_rows=7) == whole

"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelspark.plans import batch


def test_raters_within_five_percent_and_exact_when_small(spark, small):
    ratings = batch.ratings(spark, small).rows
    exact = {r.mid: r.n for r in ratings.groupBy("mid").agg(F.count_distinct("uid").alias("n")).collect()}
    got = {r.mid: r.n_users_est for r in batch.approx_movie_raters_query(spark, small).collect()}
    assert set(got) == set(exact)
    for mid, n in exact.items():
        assert abs(got[mid] - n) <= 0.05 * n
        if n <= 20:
            assert got[mid] == n


def test_quantiles_are_observed_scores_near_their_rank(spark, small):
    ratings = batch.ratings(spark, small).rows
    scores = {}
    for r in ratings.select("mid", "score").collect():
        scores.setdefault(r.mid, []).append(r.score)
    for r in batch.approx_score_quantiles_query(spark, small).collect():
        values = sorted(scores[r.mid])
        n = len(values)
        assert r.n_ratings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ok = [i for i, x in enumerate(values, 1) if x == v and abs(i - target) <= slack]
            assert ok, (r.mid, q, v)


def test_popular_share_has_every_heavy_movie(spark, small):
    ratings = batch.ratings(spark, small).rows
    total = ratings.count()
    counts = {r.mid: r["count"] for r in ratings.groupBy("mid").count().collect()}
    got = {r.mid: r.n_est for r in batch.approx_popular_movies_query(spark, small).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[m] >= 0.009 * total and abs(got[m] - counts[m]) <= 0.001 * total for m in got)

"""Batch queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from reelspark.plans import batch, batch_sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (batch.load_movies_query, batch_sql.LOAD_MOVIES_SQL),
    (batch.load_ratings_query, batch_sql.LOAD_RATINGS_SQL),
    (batch.load_tags_query, batch_sql.LOAD_TAGS_SQL),
    (batch.load_report_query, batch_sql.LOAD_REPORT_SQL),
    (batch.tag_rollup_query, batch_sql.TAG_ROLLUP_SQL),
    (batch.movies_with_tags_query, batch_sql.MOVIES_WITH_TAGS_SQL),
    (batch.movie_records_query, batch_sql.PUBLISH_SEARCH_DOCS_SQL),
    (batch.orphan_ratings_query, batch_sql.ORPHAN_RATINGS_SQL),
    (batch.orphan_tags_query, batch_sql.ORPHAN_TAGS_SQL),
    (batch.repeat_ratings_query, batch_sql.REPEAT_RATINGS_SQL),
    (batch.repeat_movie_ids_query, batch_sql.REPEAT_MOVIE_IDS_SQL),
    (batch.tag_popularity_query, batch_sql.TAG_POPULARITY_SQL),
    (batch.genre_movie_counts_query, batch_sql.GENRE_MOVIE_COUNTS_SQL),
    (batch.unrated_catalog_movies_query, batch_sql.UNRATED_CATALOG_MOVIES_SQL),
    (batch.rating_triples_query, batch_sql.RATING_TRIPLES_SQL),
    (batch.catalog_ids_query, batch_sql.CATALOG_IDS_SQL),
    (batch.distinct_users_query, batch_sql.DISTINCT_USERS_SQL),
    (batch.movie_rating_stats_query, batch_sql.MOVIE_RATING_STATS_SQL),
    (batch.monthly_popularity_query, batch_sql.MONTHLY_POPULARITY_SQL),
    (batch.genre_top_movies_query, batch_sql.GENRE_TOP_MOVIES_SQL),
    (batch.popular_movies_query, batch_sql.POPULAR_MOVIES_SQL),
    (batch.monthly_top_movies_query, batch_sql.MONTHLY_TOP_MOVIES_SQL),
    (batch.user_rating_stats_query, batch_sql.USER_RATING_STATS_SQL),
    (batch.monthly_active_users_query, batch_sql.MONTHLY_ACTIVE_USERS_SQL),
    (batch.score_distribution_query, batch_sql.SCORE_DISTRIBUTION_SQL),
    (batch.user_recent_ratings_query, batch_sql.USER_RECENT_RATINGS_SQL),
    (batch.top_k_per_user_query, batch_sql.TOP_K_PER_USER_SQL),
    (batch.explode_stored_recs_query, batch_sql.EXPLODE_STORED_RECS_SQL),
    (batch.rec_exposure_query, batch_sql.REC_EXPOSURE_SQL),
    (batch.explain_recs_query, batch_sql.EXPLAIN_RECS_SQL),
    (batch.also_rated_query, batch_sql.ALSO_RATED_SQL),
    (batch.content_similar_bounded_query, batch_sql.CONTENT_SIMILAR_BOUNDED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), duck(small), sql)


def test_exclude_seen_matches_sql(spark, small):
    from reelspark.operators.ranking import flatten_lists

    flat = flatten_lists(batch.recs_exclude_seen_query(spark, small))
    assert_same_rows(flat, duck(small), batch_sql.RECS_EXCLUDE_SEEN_SQL)


def test_quarantine_counts(spark, small):
    got = {r["source"]: r["count"] for r in batch.quarantine_lines_query(spark, small).groupBy("source").count().collect()}
    want = dict(duck(small).execute(batch_sql.QUARANTINE_COUNT_SQL).fetchall())
    assert got == want

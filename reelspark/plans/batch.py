"""Batch queries over a data folder: each function takes ``(spark, folder)``.

``folder`` holds the input tables as Parquet (``movie_lines``, ``rating_lines``,
``tag_lines``, ``user_vectors``, ``movie_vectors``, ``stored_recs``,
``search_queries``, ``rating_feed``). The functions parse the raw lines with the loaders and
compose the operators; they return lazy DataFrames, so Spark plans each query
as a whole and prunes columns and pushes filters down to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import catalog, content, evaluate, foldin, overlap, recommend, search, similar, stats
from reelspark.operators.model import REG_PARAM
from reelspark.operators.ranking import nest_ranked
from reelspark.sources import lines
from reelspark.sources.store import written
from reelspark.sources.tables import read_table
from reelspark.streaming import feed


def movies(spark: SparkSession, folder: str) -> lines.Loaded:
    return lines.load_movies(read_table(spark, folder, "movie_lines"))


def ratings(spark: SparkSession, folder: str) -> lines.Loaded:
    return lines.load_ratings(read_table(spark, folder, "rating_lines"))


def tags(spark: SparkSession, folder: str) -> lines.Loaded:
    return lines.load_tags(read_table(spark, folder, "tag_lines"))


def ratings_with_line(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ratings with the ``line_id`` of their line."""
    parsed = ratings(spark, folder).parsed
    return parsed.where(F.col("reason").isNull()).select("line_id", *lines.RATING_COLUMNS)


def feed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``(uid, mid, score)`` of every distinct valid event in the feed so far."""
    return feed.first_events(feed.check_messages(read_table(spark, folder, "rating_feed"))).select("uid", "mid", "score")


def movie_records(spark: SparkSession, folder: str) -> DataFrame:
    """One enriched record per catalog ``mid`` (the search document of the movie)."""
    enriched = catalog.movies_with_tags(
        movies(spark, folder).rows, catalog.tag_rollup(tags(spark, folder).rows)
    )
    return catalog.movie_records(enriched)


def plain_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per catalog ``mid`` with null tags, for jobs that don't read them."""
    return catalog.movie_records(movies(spark, folder).rows.withColumn("tags", F.lit(None).cast("string")))


# Loaders and data-quality reports

def load_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    return movies(spark, folder).rows


def load_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return ratings(spark, folder).rows


def load_tags_query(spark: SparkSession, folder: str) -> DataFrame:
    return tags(spark, folder).rows


def quarantine_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return lines.quarantine_lines(
        movies(spark, folder), ratings(spark, folder), tags(spark, folder)
    )


def load_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return lines.load_report(movies(spark, folder), ratings(spark, folder), tags(spark, folder))


# Catalog

def tag_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.tag_rollup(tags(spark, folder).rows)


def movies_with_tags_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.movies_with_tags(
        movies(spark, folder).rows, catalog.tag_rollup(tags(spark, folder).rows)
    )


def movie_records_query(spark: SparkSession, folder: str) -> DataFrame:
    return movie_records(spark, folder)


def orphan_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.orphan_ratings(ratings(spark, folder).rows, movies(spark, folder).rows)


def orphan_tags_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.orphan_tags(tags(spark, folder).rows, movies(spark, folder).rows)


def repeat_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.repeat_ratings(ratings(spark, folder).rows)


def repeat_movie_ids_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.repeat_movie_ids(movies(spark, folder).rows)


def tag_popularity_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.tag_popularity(tags(spark, folder).rows)


def genre_movie_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.genre_movie_counts(plain_records(spark, folder))


def unrated_catalog_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.unrated_catalog_movies(plain_records(spark, folder), ratings(spark, folder).rows)


def rating_triples_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.rating_triples(ratings(spark, folder).rows)


def catalog_ids_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_ids(movies(spark, folder).rows)


def distinct_users_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.distinct_users(ratings(spark, folder).rows)


# Rating statistics

def movie_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.movie_rating_stats(ratings(spark, folder).rows)


def monthly_popularity_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.monthly_popularity(ratings(spark, folder).rows)


def genre_top_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.genre_top_movies(plain_records(spark, folder), ratings(spark, folder).rows)


def popular_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.popular_movies(ratings(spark, folder).rows, movies(spark, folder).rows)


def monthly_top_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.monthly_top_movies(ratings(spark, folder).rows, movies(spark, folder).rows)


def user_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_rating_stats(ratings(spark, folder).rows)


def monthly_active_users_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.monthly_active_users(ratings(spark, folder).rows)


def score_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.score_distribution(ratings(spark, folder).rows)


def user_recent_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_recent_ratings(ratings_with_line(spark, folder))


# Recommendations from the stored factor model

def stored_model_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(users, movies) vectors: rating users and distinct catalog movies with a vector."""
    users = recommend.model_users(read_table(spark, folder, "user_vectors"), ratings(spark, folder).rows)
    items = recommend.catalog_vectors(
        read_table(spark, folder, "movie_vectors"), catalog.catalog_ids(movies(spark, folder).rows)
    )
    return users, items


def stored_users(spark: SparkSession, folder: str) -> int:
    """Rows of the stored user vectors, which bound the model's users."""
    return read_table(spark, folder, "user_vectors").count()


def top_k_per_user_query(spark: SparkSession, folder: str) -> DataFrame:
    users, items = stored_model_inputs(spark, folder)
    return recommend.recommend_top_k(users, items, 10, most_queries=stored_users(spark, folder))


def nest_recs_query(spark: SparkSession, folder: str) -> DataFrame:
    users, items = stored_model_inputs(spark, folder)
    return recommend.recommend_lists(users, items, 10, most_queries=stored_users(spark, folder))


def recs_exclude_seen_query(spark: SparkSession, folder: str) -> DataFrame:
    users, items = stored_model_inputs(spark, folder)
    seen = ratings(spark, folder).rows.select("uid", "mid")
    return recommend.recommend_lists(
        users, items, 10, exclude_pairs=seen, most_queries=stored_users(spark, folder))


def item_similarity_query(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.item_neighbors(read_table(spark, folder, "movie_vectors"), 20)


def item_based_recs_query(spark: SparkSession, folder: str) -> DataFrame:
    neighbors = recommend.item_neighbors(read_table(spark, folder, "movie_vectors"), 20)
    latest = stats.latest_rating_per_pair(ratings_with_line(spark, folder))
    return recommend.neighbor_recs(
        neighbors, latest.select("uid", "mid", "score"), None, catalog.catalog_ids(movies(spark, folder).rows))


def explode_stored_recs_query(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.explode_stored_recs(read_table(spark, folder, "stored_recs"))


def rec_exposure_query(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.rec_exposure(read_table(spark, folder, "stored_recs"))


def explain_recs_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every movie on the stored lists, the movie the user rated that speaks most for it."""
    latest = stats.latest_rating_per_pair(ratings_with_line(spark, folder)).select("uid", "mid", "score")
    return recommend.explain_recs(read_table(spark, folder, "stored_recs"), latest, read_table(spark, folder, "movie_vectors"))


def recs_refresh_diff_query(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.recs_diff(read_table(spark, folder, "stored_recs"), nest_recs_query(spark, folder))


# Search

def search_postings_query(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_postings(movie_records(spark, folder))


def fuzzy_search_query(spark: SparkSession, folder: str) -> DataFrame:
    postings = search.search_postings(movie_records(spark, folder))
    return search.fuzzy_search(read_table(spark, folder, "search_queries"), postings)


# Approximate statistics

def approx_movie_raters_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_movie_raters(ratings(spark, folder).rows)


def approx_score_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_score_quantiles(ratings(spark, folder).rows)


def approx_popular_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    return stats.popular_share(ratings(spark, folder).rows)


# Content-based and hybrid recommendations

def content_similar_query(spark: SparkSession, folder: str) -> DataFrame:
    """Content neighbors; equal sums over different tokens can differ by a rounding error, so near-ties rank by id."""
    return content.content_similar(plain_records(spark, folder), tags(spark, folder).rows, 10, tie=recommend.NEAR_TIE)


def content_user_recs_query(spark: SparkSession, folder: str) -> DataFrame:
    latest = stats.latest_rating_per_pair(ratings_with_line(spark, folder))
    return content.content_user_recs(content_similar_query(spark, folder), latest, 10)


def hybrid_recs_query(spark: SparkSession, folder: str) -> DataFrame:
    return content.reciprocal_rank_fusion(
        [nest_recs_query(spark, folder), content_user_recs_query(spark, folder)], 10
    )


def approx_similar_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    return similar.similar_pairs(read_table(spark, folder, "movie_vectors"), 0.8)


def content_similar_bounded_query(spark: SparkSession, folder: str) -> DataFrame:
    """Content neighbors with every shared token counting, however common."""
    return content.content_similar(
        plain_records(spark, folder), tags(spark, folder).rows, 10, max_share=1.0, tie=recommend.SCORE_TIE)


def also_rated_query(spark: SparkSession, folder: str) -> DataFrame:
    mids = catalog.catalog_ids(movies(spark, folder).rows)
    return overlap.also_rated(ratings(spark, folder).rows.join(mids, "mid", "left_semi"), 10)


def new_user_recs_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ten movies for every rating user without a stored vector, from a vector solved on the spot."""
    vectors = read_table(spark, folder, "movie_vectors")
    rated = ratings(spark, folder).rows.select("uid", "mid", "score").unionByName(feed_ratings(spark, folder))
    unknown = rated.join(read_table(spark, folder, "user_vectors").select("uid"), "uid", "left_anti")
    users = written(foldin.fold_in_users(unknown, vectors, REG_PARAM), "new-users")
    items = recommend.catalog_vectors(vectors, catalog.catalog_ids(movies(spark, folder).rows))
    return nest_ranked(recommend.top_k_scores(
        users, items, 10, most_queries=users.count(), above=recommend.SCORE_TIE, tie=recommend.SCORE_TIE,
    ).withColumn("uid", F.col("uid").cast("int")))


def compare_recommenders_query(spark: SparkSession, folder: str) -> DataFrame:
    """Four recommenders judged by the movies that users rated for the first time in the feed.

    Lists are made for the judged users only. Scores within 1e-9 rank by movie id in all of them.
    """
    rated = written(stats.latest_rating_per_pair(ratings_with_line(spark, folder)).select("uid", "mid", "score"), "rated")
    mids = catalog.catalog_ids(movies(spark, folder).rows).distinct()
    truth = written(evaluate.later_ratings(feed_ratings(spark, folder), rated, mids), "later-ratings")
    users = truth.select("uid").distinct()
    known = rated.join(users, "uid", "left_semi")
    seen, tie = known.select("uid", "mid"), recommend.SCORE_TIE
    vectors = read_table(spark, folder, "movie_vectors")
    near = recommend.item_neighbors(vectors, 20)
    lists = {
        "model": recommend.top_k_scores(
            recommend.model_users(read_table(spark, folder, "user_vectors"), users), recommend.catalog_vectors(vectors, mids), 10,
            exclude_pairs=seen, most_queries=users.count(), tie=tie).select("uid", "rank", "mid"),
        "item": evaluate.ranked_rows(recommend.neighbor_recs(near, known, None, mids, 10, tie)),
        "content": evaluate.ranked_rows(content.content_user_recs(content_similar_query(spark, folder), known, 10, tie)),
        "popular": evaluate.popular_unseen(users, ratings(spark, folder).rows, evaluate.popularity_ranks(ratings(spark, folder).rows, mids)),
    }
    return evaluate.judge_lists(lists, truth)

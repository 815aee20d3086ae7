"""Rating statistics: per movie, per user, per month and per genre.

All statistics are grouped aggregates with map-side partial aggregation, so the
hot movie and the very active user collapse to one partial row per task before
any shuffle. Rankings use ``top_k`` (bounded per group on both shuffle sides).
Months are computed from epoch seconds with date arithmetic only, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.operators.catalog import catalog_mids, movie_genres
from reelspark.operators.ranking import global_top_k, top_k


def utc_month(epoch_seconds: Column | str) -> Column:
    """'YYYY-MM' of the UTC calendar month holding an epoch-seconds value."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    day = F.date_from_unix_date(F.floor(c.cast("long") / F.lit(86400)).cast("int"))
    return F.format_string("%04d-%02d", F.year(day), F.month(day))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Count and mean score per rated movie, repeats and orphans included."""
    return ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("score").alias("avg_score"),
    )


def monthly_popularity(ratings: DataFrame) -> DataFrame:
    """Ratings per UTC month and movie."""
    return ratings.groupBy(utc_month("timestamp").alias("month"), "mid").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )


def genre_top_movies(records: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Best mean-rated movies per genre token, ``k`` per genre, ties by mid."""
    stats = movie_rating_stats(ratings)
    scored = movie_genres(records).join(stats, "mid")
    ranked = top_k(scored, ["genre"], [F.desc("avg_score"), F.asc("mid")], k)
    return ranked.select("genre", "rank", "mid", "avg_score")


def popular_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """All-time most rated catalog movies, ranked, ties by mid."""
    counts = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("n_ratings"))
    counts = counts.join(catalog_mids(movies), "mid", "left_semi")
    ranked = global_top_k(counts, [F.desc("n_ratings"), F.asc("mid")], k)
    return ranked.select("rank", "mid", "n_ratings")


def monthly_top_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Most rated catalog movies of each UTC month, ``k`` per month."""
    counts = monthly_popularity(ratings).join(catalog_mids(movies), "mid", "left_semi")
    ranked = top_k(counts, ["month"], [F.desc("n_ratings"), F.asc("mid")], k)
    return ranked.select("month", "rank", "mid", "n_ratings")


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, mean score, first and last timestamp."""
    return ratings.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("mid").alias("n_movies"),
        F.avg("score").alias("avg_score"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def monthly_active_users(ratings: DataFrame) -> DataFrame:
    """Per UTC month: distinct raters, ratings and distinct movies."""
    return ratings.groupBy(utc_month("timestamp").alias("month")).agg(
        F.count_distinct("uid").alias("n_users"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("mid").alias("n_movies"),
    )


def score_distribution(ratings: DataFrame) -> DataFrame:
    """Histogram of score values per movie (``4`` and ``4.0`` are one value)."""
    return ratings.groupBy("mid", "score").agg(F.count(F.lit(1)).alias("n_ratings"))


def latest_rating_per_pair(ratings_with_line: DataFrame) -> DataFrame:
    """Each (uid, mid)'s latest rating: largest timestamp, then largest line_id.

    ``max`` over a ``(timestamp, line_id, score)`` struct is a partial
    aggregate, so repeated pairs shrink map-side.
    """
    best = ratings_with_line.groupBy("uid", "mid").agg(
        F.max(F.struct("timestamp", "line_id", "score")).alias("b")
    )
    return best.select(
        "uid", "mid",
        F.col("b.score").alias("score"),
        F.col("b.timestamp").alias("timestamp"),
        F.col("b.line_id").alias("line_id"),
    )


def user_recent_ratings(ratings_with_line: DataFrame, n: int = 20) -> DataFrame:
    """Each user's ``n`` most recently rated movies, newest first."""
    latest = latest_rating_per_pair(ratings_with_line)
    ranked = top_k(latest, ["uid"], [F.desc("timestamp"), F.desc("line_id")], n)
    return ranked.select("uid", "rank", "mid", "score", "timestamp")


def approx_movie_raters(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct raters per movie from one HyperLogLog sketch each.

    A sketch takes at most ``2 ** lg_k`` registers however many ratings a movie
    has. It starts as a plain list of hashes, so small counts are exact.
    """
    return ratings.groupBy("mid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", F.lit(lg_k))).alias("n_users_est")
    )


def approx_score_quantiles(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile score per movie from a bounded quantile sketch.

    ``percentile_approx`` returns an observed score whose rank is within
    ``n / accuracy`` of the requested one, using memory bounded by
    ``accuracy`` per movie.
    """
    return ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("score", 0.5, accuracy).alias("p50"),
        F.percentile_approx("score", 0.9, accuracy).alias("p90"),
    )


def popular_share(ratings: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Movies holding at least ``share`` of all ratings, with estimated counts, from one bounded sketch.

    A task keeps at most ``tracked`` movies, whatever their number. The sketch is off by at most
    3.5 / ``tracked`` of all ratings. A movie 5% below the share may appear, one 10% below never does.
    """
    most = int(2 / share)
    found = ratings.agg(F.count("mid").alias("total"), F.expr(f"approx_top_k(mid, {most}, {tracked})").alias("top"))
    return found.select("total", F.inline("top")).where(F.col("count") >= 0.95 * share * F.col("total")).select(
        F.col("item").alias("mid"), F.col("count").alias("n_est"))

"""Catalog enrichment and data-quality reports over the loaded tables.

Inputs are the typed rows of the loaders: ``movies`` (mid + nine text
columns), ``ratings`` (uid, mid, score, timestamp) and ``tags`` (uid, mid, tag,
timestamp). Repeated keys are expected everywhere; nothing here assumes a
unique ``mid``. Aggregations run before joins so that the join sides are one
row per key, and every aggregate combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import split_tokens
from reelspark.sources.lines import MOVIE_TEXT_COLUMNS

TAG_SEPARATOR = "|"


def tag_rollup(tags: DataFrame, sep: str = TAG_SEPARATOR) -> DataFrame:
    """Each tagged movie's distinct tags, sorted by code point, joined by ``sep``.

    Tags compare exactly (case, accents and the empty tag all count). Distinct
    ``(mid, tag)`` pairs are formed first with a map-side combine, so a heavily
    tagged movie ships each distinct tag once per task, not once per use.
    """
    pairs = tags.select("mid", "tag").distinct()
    return pairs.groupBy("mid").agg(
        F.array_join(F.array_sort(F.collect_list("tag")), sep).alias("tags")
    )


def movies_with_tags(movies: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left-join the tag rollup onto every catalog row; untagged movies get null.

    The rollup is one row per tagged mid, so the join never multiplies catalog
    rows; rollups of movies missing from the catalog fall away.
    """
    return movies.join(rollup, "mid", "left").select(
        "mid", *MOVIE_TEXT_COLUMNS, "tags"
    )


def movie_records(enriched: DataFrame) -> DataFrame:
    """One record per ``mid``: the smallest row by its text columns, then tags.

    Ordering is ascending by code point column by column, with a null ``tags``
    first. ``min`` over a struct is an ordinary partial aggregate, so repeated
    catalog ids are resolved without a window sort.
    """
    columns = [*MOVIE_TEXT_COLUMNS, "tags"]
    best = enriched.groupBy("mid").agg(F.min(F.struct(*columns)).alias("r"))
    return best.select("mid", *[F.col("r." + c).alias(c) for c in columns])


def catalog_mids(movies: DataFrame) -> DataFrame:
    """Distinct catalog movie ids."""
    return movies.select("mid").distinct()


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Movie id of every catalog row, repeats kept."""
    return movies.select("mid")


def rating_triples(ratings: DataFrame) -> DataFrame:
    """``(uid, mid, score)`` training triples; repeated pairs stay separate rows."""
    return ratings.select("uid", "mid", "score")


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Users with at least one rating."""
    return ratings.select("uid").distinct()


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalog, with rating and rater counts."""
    per_movie = ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("uid").alias("n_users"),
    )
    return per_movie.join(catalog_mids(movies), "mid", "left_anti")


def orphan_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Tagged movie ids missing from the catalog, with tag-row and distinct-tag counts."""
    per_movie = tags.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_tags"),
        F.count_distinct("tag").alias("n_distinct_tags"),
    )
    return per_movie.join(catalog_mids(movies), "mid", "left_anti")


def repeat_ratings(ratings: DataFrame) -> DataFrame:
    """User and movie pairs rated two or more times."""
    per_pair = ratings.groupBy("uid", "mid").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("score").alias("n_scores"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_pair.where(F.col("n_ratings") >= 2)


def repeat_movie_ids(movies: DataFrame) -> DataFrame:
    """Movie ids on two or more accepted catalog lines, with their distinct versions."""
    per_mid = movies.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(*MOVIE_TEXT_COLUMNS).alias("n_versions"),
    )
    return per_mid.where(F.col("n_lines") >= 2)


def tag_popularity(tags: DataFrame) -> DataFrame:
    """Uses, distinct movies and distinct users of every exact tag value."""
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_uses"),
        F.count_distinct("mid").alias("n_movies"),
        F.count_distinct("uid").alias("n_users"),
    )


def movie_genres(records: DataFrame) -> DataFrame:
    """``(mid, genre)`` for each distinct trimmed, non-empty genre token of a record."""
    return records.select(
        "mid", F.explode(F.array_distinct(split_tokens("genres"))).alias("genre")
    )


def genre_movie_counts(records: DataFrame) -> DataFrame:
    """Number of distinct movies per genre token (tokens compare exactly)."""
    return movie_genres(records).groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


def unrated_catalog_movies(records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog movies without any accepted rating: the cold-start set."""
    rated = ratings.select("mid").distinct()
    return records.join(rated, "mid", "left_anti").select("mid", "name")

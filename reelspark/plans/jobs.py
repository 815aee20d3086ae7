"""Jobs that store their results: loads, keyed copies, search documents and lists.

Every job writes into a :class:`~reelspark.sources.store.TableStore`, so a new
version becomes visible only once it is completely written and a failed run
leaves the previous version readable. Functions named ``*_query`` take
``(spark, folder)``, run the job against a fresh store in the cluster's shared
checkpoint folder and return what was stored, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import catalog, model, recommend, stats
from reelspark.operators.ranking import REC_SCHEMA, nest_ranked
from reelspark.plans import batch
from reelspark.sources import lines
from reelspark.sources.imports import MOVIE_TYPES, RATING_TYPES, require_values
from reelspark.sources.store import TableStore, shared_folder, written
from reelspark.sources.tables import read_table
from reelspark.sources.textfiles import read_text_lines

RATINGS_PER_BLOCK = 4_000_000

# Ranks and regularizations that the tuning job compares.
TUNED = [(rank, reg_param) for rank in (10, 50) for reg_param in (0.01, 0.1, 1.0)]

# Loaded fields are trimmed of control characters, so none equals the mark for null.
EXPORT_FORMATS = {
    "csv": {
        "quoteAll": "true", "escape": '"', "nullValue": "\x01", "multiLine": "true", "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    },
    "json": {},
    "orc": {},
}

KEYED_COPIES = [("movies", "mid"), ("ratings", "uid"), ("ratings", "mid"), ("tags", "uid"), ("tags", "mid")]


def new_store(spark: SparkSession, name: str = "store") -> TableStore:
    return TableStore(spark, shared_folder(spark, name))


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table STRING, rows BIGINT")


def store_tables(spark: SparkSession, folder: str, store: TableStore) -> dict[str, int]:
    """Parse the three files and replace the stored movies, ratings and tags as one version."""
    return store.write_many({
        "movies": batch.movies(spark, folder).rows,
        "ratings": batch.ratings(spark, folder).rows,
        "tags": batch.tags(spark, folder).rows,
    })


def store_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    return counts_frame(spark, store_tables(spark, folder, new_store(spark)))


def load_text_files(spark: SparkSession, paths: dict[str, str], store: TableStore) -> DataFrame:
    """Load the text files named under ``movies``, ``ratings`` and ``tags`` into the store.

    The accepted rows replace the three typed tables and the rejected lines, with
    their reasons, the ``quarantine`` table, all as one version. Returns every line:
    ``(source, line_no, line, accepted)``.
    """
    loaders = {"movies": lines.load_movies, "ratings": lines.load_ratings, "tags": lines.load_tags}
    loaded = {source: load(read_text_lines(spark, paths[source])) for source, load in loaders.items()}
    store.write_many({source: part.rows for source, part in loaded.items()} | {
        "quarantine": lines.quarantine_lines(**loaded)})
    found = [
        part.parsed.select(F.lit(source).alias("source"), F.col("line_id").alias("line_no"), "line",
                           F.col("reason").isNull().alias("accepted"))
        for source, part in loaded.items()
    ]
    return reduce(DataFrame.unionByName, found)


def export_copies(df: DataFrame, formats: dict[str, dict[str, str]], store: TableStore) -> DataFrame:
    """Export ``df`` once per format and return the copies read back, named in a ``format`` column.

    ``formats`` maps each Spark data source to its options.
    """
    copies = []
    for name, options in formats.items():
        path = store.export(name, df, name, options)
        copy = df.sparkSession.read.format(name).options(**options).schema(df.schema).load(path)
        copies.append(copy.select(F.lit(name).alias("format"), *df.columns))
    return reduce(DataFrame.unionByName, copies)


def export_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    return export_copies(written(batch.movies_with_tags_query(spark, folder), "catalog"), EXPORT_FORMATS, new_store(spark))


def scan_ratings(store: TableStore) -> DataFrame:
    return require_values(store.read("ratings"), RATING_TYPES, "rating")


def scan_movies(store: TableStore) -> DataFrame:
    return require_values(store.read("movies"), MOVIE_TYPES, "movie")


def scan_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    store_tables(spark, folder, store)
    return scan_ratings(store)


def scan_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    store_tables(spark, folder, store)
    return scan_movies(store)


def keyed_layout(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Store movies, ratings and tags once per key that they are looked up by, as one version.

    Each file is parsed once. ``store.lookup("ratings_by_uid", "uid", 7)`` then reads one bucket.
    """
    loaded = {"movies": batch.movies, "ratings": batch.ratings, "tags": batch.tags}
    tables = {table: written(load(spark, folder).rows, table) for table, load in loaded.items()}
    staged = {(table, key): store.stage_keyed(f"{table}_by_{key}", tables[table], key)[1] for table, key in KEYED_COPIES}
    store.commit([part for parts in staged.values() for part in parts])
    return spark.createDataFrame(
        [(table, key, sum(part.rows for part in parts)) for (table, key), parts in staged.items()], "table STRING, key STRING, rows BIGINT")


def keyed_layout_query(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_layout(spark, folder, new_store(spark))


def publish_search_docs(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Replace the search document set: one record per movie, keyed by ``mid``."""
    store.write("search_docs", batch.movie_records(spark, folder))
    return store.read("search_docs")


def publish_search_docs_query(spark: SparkSession, folder: str) -> DataFrame:
    return publish_search_docs(spark, folder, new_store(spark))


def store_user_recs(store: TableStore, recs: DataFrame) -> DataFrame:
    """Replace the stored recommendation lists and return them read back."""
    store.write("user_recs", recs)
    return store.read("user_recs")


def store_user_recs_query(spark: SparkSession, folder: str) -> DataFrame:
    return store_user_recs(new_store(spark), batch.nest_recs_query(spark, folder))


def recommend_from_stored_model_query(spark: SparkSession, folder: str) -> DataFrame:
    return store_user_recs(new_store(spark), batch.nest_recs_query(spark, folder))


def ingest_catalog(spark: SparkSession, folder: str, store: TableStore, preview: int = 20) -> DataFrame:
    """The catalog load: the parsed files, their rejects and the enriched catalog, visible together or not at all."""
    movies, ratings, tags = batch.movies(spark, folder), batch.ratings(spark, folder), batch.tags(spark, folder)
    stored_movies, movie_entry = store.stage("movies", movies.rows)
    stored_tags, tag_entry = store.stage("tags", tags.rows)
    rest = {
        "ratings": ratings.rows,
        "quarantine": lines.quarantine_lines(movies, ratings, tags),
        "movies_with_tags": catalog.movies_with_tags(stored_movies, catalog.tag_rollup(stored_tags)),
    }
    store.commit([movie_entry, tag_entry, *[store.stage(table, df)[1] for table, df in rest.items()]])
    result = store.read("movies_with_tags")
    if preview:
        result.show(preview)
    return result


def ingest_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_catalog(spark, folder, new_store(spark))


def batch_statistics(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Write the per-movie, popularity, monthly and genre statistics tables."""
    movies, ratings = batch.movies(spark, folder), batch.ratings(spark, folder)
    records = batch.plain_records(spark, folder)
    tables = {
        "movie_rating_stats": stats.movie_rating_stats(ratings.rows),
        "popular_movies": stats.popular_movies(ratings.rows, movies.rows),
        "monthly_top_movies": stats.monthly_top_movies(ratings.rows, movies.rows),
        "genre_top_movies": stats.genre_top_movies(records, ratings.rows),
    }
    counts = {name: store.write(name, df) for name, df in tables.items()}
    rejected = movies.rejected.select(F.lit("movies").alias("source"), "line_id", "line", "reason")
    rejected = rejected.unionByName(
        ratings.rejected.select(F.lit("ratings").alias("source"), "line_id", "line", "reason")
    )
    store.write("quarantine", rejected)
    return counts_frame(spark, counts)


def batch_statistics_query(spark: SparkSession, folder: str) -> DataFrame:
    return batch_statistics(spark, folder, new_store(spark))


def als_blocks(ratings: DataFrame) -> int:
    """Blocks for users and for movies: one per few million ratings, ten at least."""
    return max(10, ratings.count() // RATINGS_PER_BLOCK)


def als_train_query(spark: SparkSession, folder: str) -> DataFrame:
    """Factor model (rank 50, 5 iterations, regularization 0.01, seed 42) on all ratings."""
    triples = catalog.rating_triples(batch.ratings(spark, folder).rows)
    return model.factor_table(model.als_fit(triples, blocks=als_blocks(read_table(spark, folder, "rating_lines"))))


def als_holdout_rmse_query(spark: SparkSession, folder: str) -> DataFrame:
    triples = catalog.rating_triples(batch.ratings(spark, folder).rows)
    return model.holdout_rmse(triples, blocks=als_blocks(read_table(spark, folder, "rating_lines")))


def store_vectors(store: TableStore, fitted: model.FactorModel) -> tuple[DataFrame, DataFrame, list[tuple]]:
    """Stage a model's ``user_vectors`` and ``movie_vectors``: both read back, and their entries to commit."""
    users, user_entry = store.stage("user_vectors", fitted.userFactors.select(F.col("id").alias("uid"), "features"))
    movies, movie_entry = store.stage("movie_vectors", fitted.itemFactors.select(F.col("id").alias("mid"), "features"))
    return users, movies, [user_entry, movie_entry]


def tune_als(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Compare the settings of ``TUNED`` by holdout error and store the winner's vectors, trained on all ratings.

    If no held-out rating can be scored, nothing wins and nothing is stored.
    """
    triples = written(catalog.rating_triples(batch.ratings(spark, folder).rows), "triples")
    blocks = als_blocks(triples)
    found = model.compare_settings(triples, TUNED, blocks=blocks)
    for best in (s for s in found if s["best"]):
        fitted = model.als_fit(triples, rank=best["rank"], reg_param=best["regularization"], blocks=blocks)
        store.commit(store_vectors(store, fitted)[2])
    return spark.createDataFrame(
        [tuple(s.values()) for s in found],
        "rank INT, regularization DOUBLE, n_scored BIGINT, rmse DOUBLE, best BOOLEAN")


def tune_als_query(spark: SparkSession, folder: str) -> DataFrame:
    return tune_als(spark, folder, new_store(spark))


def refresh_recommender(spark: SparkSession, folder: str, store: TableStore, k: int = 10) -> DataFrame:
    """Train on filed and streamed ratings, then replace vectors, movie neighbors and user lists together.

    The four tables become visible in one commit, so a failed run leaves the old ones.
    Returns one row per user and movie: ``(kind, id, features, recs)``.
    """
    filed = catalog.rating_triples(batch.ratings(spark, folder).rows)
    triples = written(filed.unionByName(batch.feed_ratings(spark, folder)), "triples")
    users, movies, entries = store_vectors(store, model.als_fit(triples, blocks=als_blocks(triples)))
    neighbors, neighbor_entry = store.stage("movie_neighbors", recommend.item_neighbors(movies))
    items = recommend.catalog_vectors(movies, catalog.catalog_ids(batch.movies(spark, folder).rows))
    lists, list_entry = store.stage("user_recs", recommend.recommend_lists(users, items, k))
    store.commit([*entries, neighbor_entry, list_entry])

    def with_lists(kind: str, vectors: DataFrame, key: str, recs: DataFrame) -> DataFrame:
        return vectors.join(recs, key, "left").select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), "features",
            F.coalesce("recs", F.array().cast(REC_SCHEMA)).alias("recs"))

    near = nest_ranked(neighbors, "mid", item_col="neighbor", score_col="sim")
    return with_lists("user", users, "uid", lists).unionByName(with_lists("movie", movies, "mid", near))


def refresh_recommender_query(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_recommender(spark, folder, new_store(spark))


def recommend_users(spark: SparkSession, folder: str, store: TableStore, k: int = 10) -> DataFrame:
    """The offline recommender: store ratings and movies, train on the stored ratings,
    score every trained user against the catalog and replace the stored lists and
    the ``model`` they come from together."""
    store_tables(spark, folder, store)
    ratings, movies = scan_ratings(store), scan_movies(store)
    fitted = model.als_fit(catalog.rating_triples(ratings), blocks=als_blocks(ratings))
    store.write_many({
        "model": model.factor_table(fitted),
        "user_recs": model.model_recs(fitted, catalog.catalog_ids(movies), k),
    })
    return store.read("user_recs")


def recommend_users_query(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_users(spark, folder, new_store(spark))

"""Stored tables: read-back equality, atomic replacement and keyed lookups."""

from __future__ import annotations

import numpy as np
import pytest

from reelspark.plans import batch, batch_sql, jobs
from reelspark.sources.store import TableStore, shared_folder
from tests.conftest import assert_same_rows, duck, rows_of


def test_replace_keeps_old_version_when_write_fails(spark):
    store = TableStore(spark, shared_folder(spark, "test-store"))
    store.write("t", spark.range(3).toDF("x"))
    bad = spark.range(5).selectExpr(
        "assert_true(id < 2) IS NULL AS ok", "id AS x"
    )
    with pytest.raises(Exception):
        store.write("t", bad)
    assert sorted(r.x for r in store.read("t").collect()) == [0, 1, 2]
    store.write("t", spark.range(2).toDF("x"))
    assert store.read("t").count() == 2


def test_stored_tables_read_back_as_loaded(spark, small):
    store = jobs.new_store(spark)
    counts = jobs.store_tables(spark, small, store)
    assert counts["ratings"] == batch.ratings(spark, small).rows.count()
    assert rows_of(jobs.scan_ratings(store)) == rows_of(batch.ratings(spark, small).rows)
    assert rows_of(jobs.scan_movies(store)) == rows_of(batch.movies(spark, small).rows)


def test_scan_rejects_missing_columns(spark):
    store = TableStore(spark, shared_folder(spark, "test-store"))
    store.write("ratings", spark.createDataFrame([(1, 2)], "uid INT, mid INT"))
    with pytest.raises(ValueError, match="score"):
        jobs.scan_ratings(store)


def test_keyed_lookup_reads_one_bucket_of_a_size_that_follows_the_table(spark, small):
    ratings = batch.ratings(spark, small).rows.persist()
    for bucket_rows in (2_000, 10_000):
        store = TableStore(spark, shared_folder(spark, "test-store"), bucket_rows)
        jobs.keyed_layout(spark, small, store)
        assert len(store.paths("ratings_by_uid")) == ratings.count() // bucket_rows + 1
        for key, value in [("uid", 7), ("uid", 8), ("mid", 296), ("mid", -5)]:
            found = store.lookup(f"ratings_by_{key}", key, value)
            assert rows_of(found) == rows_of(ratings.where(f"{key} = {value}"))
            assert len({path.rsplit("/", 1)[0] for path in found.inputFiles()}) == 1
    ratings.unpersist()


def test_failed_catalog_load_changes_nothing(spark, small, monkeypatch):
    store = jobs.new_store(spark)
    store.write_many({name: spark.range(1) for name in ("movies", "tags", "ratings", "quarantine", "movies_with_tags")})
    broken = spark.range(3).selectExpr("assert_true(id < 1) IS NULL AS ok")
    monkeypatch.setattr(jobs.catalog, "movies_with_tags", lambda *_: broken)
    with pytest.raises(Exception, match="assert_true|not true"):
        jobs.ingest_catalog(spark, small, store, preview=0)
    for name in ("movies", "tags", "ratings", "quarantine", "movies_with_tags"):
        assert store.read(name).columns == ["id"], name


def test_recommend_users_stores_the_model_of_its_lists(spark, data_root):
    store = jobs.new_store(spark)
    lists = jobs.recommend_users(spark, f"{data_root}/sf0.001", store)
    vectors = {(r.kind, r.id): np.array(r.features) for r in store.read("model").collect()}
    for row in lists.limit(20).collect():
        for rec in row.recs:
            assert rec.score == pytest.approx(float(vectors["user", row.uid] @ vectors["movie", rec.mid]), abs=1e-4)


def test_changes_touch_only_their_buckets_and_survive_growth(spark):
    store = TableStore(spark, shared_folder(spark, "test-store"), bucket_rows=10)
    frame = lambda rows: spark.createDataFrame(rows, "k INT, x INT")
    combine = lambda old, new: old.join(new, "k", "left_anti").unionByName(new)
    want = {k: k for k in range(95)}
    assert store.write_keyed("t", frame(list(want.items())), "k") == 95
    before = set(store.paths("t"))
    assert len(before) == 10
    changed, parts = store.stage_changes("t", frame([(7, 70)]), "k", combine)
    assert set(store.paths("t")) == before
    store.commit(parts, 3, "s")
    want[7] = 70
    assert len(set(store.paths("t")) - before) == 1 and changed.count() < 30
    assert store.has_batch("s", 3) and not store.has_batch("s", 4) and not store.has_batch("r", 3)
    for turn in range(2):
        new = {k: turn for k in range(100, 260)}
        store.commit(store.stage_changes("t", frame(list(new.items())), "k", combine)[1])
        want |= new
        assert dict(map(tuple, store.read("t").collect())) == want
    assert len(store.paths("t")) > 40
    assert store.read("t", []).count() == 0


def test_merged_parts_keep_their_rows_and_stream(spark):
    store = jobs.new_store(spark)
    store.write("t", spark.range(3).toDF("x"))
    for number in range(3):
        store.commit([store.stage("t", spark.range(2).toDF("x"), "append")[1]], number, "s")
    rows = rows_of(store.read("t"))
    store.compact(["t"], max_parts=10)
    assert len(store.paths("t")) == 4
    store.compact(["t"], max_parts=3)
    assert len(store.paths("t")) == 1 and rows_of(store.read("t")) == rows and store.last_batch("t") == 2


def test_batch_statistics_tables_match_sql(spark, small):
    store = jobs.new_store(spark)
    counts = {r.table: r.rows for r in jobs.batch_statistics(spark, small, store).collect()}
    for table, sql in {
        "movie_rating_stats": batch_sql.MOVIE_RATING_STATS_SQL, "popular_movies": batch_sql.POPULAR_MOVIES_SQL,
        "monthly_top_movies": batch_sql.MONTHLY_TOP_MOVIES_SQL, "genre_top_movies": batch_sql.GENRE_TOP_MOVIES_SQL,
    }.items():
        assert_same_rows(store.read(table), duck(small), sql)
        assert counts.pop(table) == store.read(table).count()
    assert not counts

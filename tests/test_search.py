"""Word index and fuzzy search against brute-force SQL."""

from __future__ import annotations

import pyarrow as pa

from reelspark.functions.text import words
from reelspark.operators import search
from reelspark.plans import batch, batch_sql
from tests.conftest import assert_same_rows, duck


def test_postings_match_sql(spark, small):
    assert_same_rows(batch.search_postings_query(spark, small), duck(small), batch_sql.SEARCH_POSTINGS_SQL)


def test_fuzzy_search_matches_brute_force(spark, small):
    assert_same_rows(batch.fuzzy_search_query(spark, small), duck(small), batch_sql.FUZZY_SEARCH_SQL)


def test_close_words_finds_every_single_edit(spark):
    long_word = "a" * 20 + "b" * 20
    vocab = ["cat", "cart", "at", "cut", "dog", "", long_word, long_word[:25] + long_word[26:],
             long_word[:5] + "x" + long_word[6:], "a" * 31, "a" * 32, "a" * 33]
    terms = ["cat", long_word, "a" * 32]
    got = {
        (r.term, r.word)
        for r in search.close_words(
            spark.createDataFrame([(t,) for t in terms], "term STRING"),
            spark.createDataFrame([(w,) for w in vocab], "word STRING"),
        ).collect()
    }

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    want = {(t, w) for t in terms for w in vocab if lev(t, w) <= 1}
    assert got == want


def test_common_word_and_blocks_of_movies(spark):
    """Every movie holds one of the words; the best ten are the same however the movies are split."""
    postings = spark.createDataFrame(
        [("the", mid) for mid in range(1, 301)] + [("matrix", 250), ("matrx", 120), ("thy", 7)], "word STRING, mid INT")
    queries = spark.createDataFrame([(1, "The MATRIX"), (2, "the"), (3, None), (4, "zzz")], "query_id LONG, query STRING")
    for block_movies in (50, 1000):
        got = sorted(map(tuple, search.fuzzy_search(queries, postings, block_movies=block_movies).collect()))
        first = [(1, 1, 250, 2.0), (1, 2, 120, 1.5)] + [(1, rank, rank - 2, 1.0) for rank in range(3, 11)]
        assert got == first + [(2, rank, rank, 1.0) for rank in range(1, 11)]


def test_movies_of_a_word_are_sent_once_for_all_its_misspellings(spark, monkeypatch):
    def count_rows(k):
        return lambda asked, held: pa.table({
            "query_id": pa.array([1], pa.int64()), "mid": pa.array([len(held)], pa.int32()), "score": pa.array([1.0])})

    monkeypatch.setattr(search, "_best_of_block", count_rows)
    postings = spark.createDataFrame([("matrix", mid) for mid in range(1, 301)], "word STRING, mid INT")
    queries = spark.createDataFrame([(at, f"matri{letter}") for at, letter in enumerate("abcdefghijklm")], "query_id LONG, query STRING")
    assert sum(r.mid for r in search.fuzzy_search(queries, postings).collect()) == 1


def test_words_map_letters_one_to_one(spark):
    text = spark.createDataFrame([("İSTANBUL ΟΔΟΣ x² 7½ Ⅷ",)], "t string")
    assert text.select(words("t")).first()[0] == ["istanbul", "οδοσ", "x", "7"]

"""Word index of the catalog and fuzzy search with one typing error per term.

Words are maximal runs of Unicode letters or digits, lower-cased. The index
holds one row per (word, movie) with the word's occurrence count.

Fuzzy matching never compares a query term with the whole vocabulary. Two
words within Levenshtein distance 1 always share a *key*:

* words of up to ``SHORT`` characters emit themselves and every
  one-character deletion (a substitution deletes the same position on both
  sides, an insertion is undone by one deletion of the longer word);
* words of at least ``SHORT - 1`` characters also emit their first and last
  ``HALF`` characters: one edit cannot touch both ends of a long word.

Terms and vocabulary words are joined on these keys and every candidate
pair is confirmed with Spark's exact ``levenshtein``, so the result is exact.

A common word matches a large part of the catalog for every query that holds
it. Scores are therefore summed in arrays, for a large group of queries and a block of
movies at a time. A group is sent the movies of each word once, whatever terms the
word is close to, and only each query's best movies of a block leave the task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import words
from reelspark.operators.ranking import top_k
from reelspark.sources.store import written

SHORT = 32
HALF = 15
BLOCK_MOVIES = 16_384
GROUP_QUERIES = 32_768
LEAST_QUERIES = 256
SEARCH_FIELDS = ["name", "descri", "genres", "tags"]


def search_postings(records: DataFrame) -> DataFrame:
    """``(word, mid, n)``: occurrences of each word in a movie's name, synopsis, genres and tags."""
    all_words = F.concat(*[words(c) for c in SEARCH_FIELDS])
    return records.select("mid", F.explode(all_words).alias("word")).groupBy("word", "mid").agg(
        F.count(F.lit(1)).alias("n")
    )


def query_terms(queries: DataFrame) -> DataFrame:
    """``(query_id, term)``: the distinct words of each request."""
    return queries.select("query_id", F.explode(F.array_distinct(words("query"))).alias("term")).distinct()


def _keys(word: Column) -> Column:
    n = F.length(word)
    deletions = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(word, 1, i - 1), F.substring(word, i + 1, SHORT + 1)),
    )
    short = F.when(n <= SHORT, F.array_union(F.array(F.concat(F.lit("="), word)),
                                             F.transform(deletions, lambda d: F.concat(F.lit("="), d))))
    long_keys = F.when(n >= SHORT - 1, F.array(
        F.concat(F.lit("<"), F.substring(word, 1, HALF)),
        F.concat(F.lit(">"), F.substring(word, -HALF, HALF)),
    ))
    empty = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.coalesce(short, empty), F.coalesce(long_keys, empty)))


def close_words(terms: DataFrame, vocabulary: DataFrame, max_edits: int = 1) -> DataFrame:
    """``(term, word, d)`` for every vocabulary word within ``max_edits`` (at most 1) of a term."""
    t = terms.select("term").distinct().select("term", F.explode(_keys(F.col("term"))).alias("key"))
    v = vocabulary.select("word").distinct().select("word", F.explode(_keys(F.col("word"))).alias("key"))
    pairs = t.join(v, "key").select("term", "word").distinct()
    scored = pairs.select("term", "word", F.levenshtein("term", "word").alias("d"))
    return scored.where(F.col("d") <= max_edits)


def _best_of_block(k: int):
    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        """``asked`` holds the words close to each term of the queries, ``held`` the movies of the block under each word."""
        out: list[tuple[int, int, float]] = []
        if len(asked) and len(held):
            words_of = pa.chunked_array([*asked["match"].chunks, *held["word"].chunks]).combine_chunks().dictionary_encode()
            codes = words_of.indices.to_numpy()
            lists = held["mids"].combine_chunks()
            lengths = lists.value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            starts = ends - lengths
            mids, places = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            place_of = np.full(len(words_of.dictionary), -1)
            place_of[codes[len(asked) :]] = np.arange(len(held))
            at = place_of[codes[: len(asked)]]
            here = np.flatnonzero(at >= 0)
            terms = asked["term"].combine_chunks().dictionary_encode().indices.to_numpy()
            query_ids, d = asked["query_id"].to_numpy(), asked["d"].to_numpy()
            order = here[np.lexsort((-d[here], terms[here], query_ids[here]))]
            for rows in np.split(order, np.flatnonzero(np.diff(query_ids[order])) + 1) if len(order) else ():
                scores = np.zeros(len(mids))
                for term_rows in np.split(rows, np.flatnonzero(np.diff(terms[rows])) + 1):
                    points = np.zeros(len(mids))
                    for row in term_rows:  # the closest word comes last and counts
                        points[places[starts[at[row]] : ends[at[row]]]] = 1.0 / (1.0 + d[row])
                    scores += points
                hits = np.flatnonzero(scores)
                if len(hits) > k:
                    hits = hits[scores[hits] >= np.partition(scores[hits], -k)[-k]]
                best = hits[np.argsort(-scores[hits], kind="stable")[:k]]
                out += zip([int(query_ids[rows[0]])] * len(best), mids[best].tolist(), scores[best].tolist())
        columns = zip(*out) if out else ([], [], [])
        types = (pa.int64(), pa.int32(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "mid", "score"])

    return score


def fuzzy_search(
    queries: DataFrame, postings: DataFrame, k: int = 10, max_edits: int = 1, block_movies: int = BLOCK_MOVIES
) -> DataFrame:
    """``(query_id, rank, mid, score)``: movies by the sum over terms of ``1 / (1 + d)``."""
    postings = written(postings.select("word", "mid"), "search-words")
    terms = query_terms(queries)
    close = close_words(terms, postings, max_edits)
    blocks = math.ceil(postings.agg(F.count_distinct("mid")).first()[0] / block_movies) or 1
    n_queries, tasks = queries.count(), 2 * queries.sparkSession.sparkContext.defaultParallelism
    groups = max(1, math.ceil(n_queries / GROUP_QUERIES), min(math.ceil(tasks / blocks), n_queries // LEAST_QUERIES))
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    asked = written(terms.join(close, "term").select(
        F.col("query_id").cast("long").alias("query_id"), "term", F.col("word").alias("match"), "d",
        part("query_id", groups).alias("part")), "search-terms")
    # A word's movies go once to each group of queries that ask for it, however many of their terms it matches.
    askers = asked.groupBy(F.col("match").alias("word")).agg(F.collect_set("part").alias("parts"))
    held = postings.join(askers.select("word"), "word", "left_semi").groupBy("word", part("mid", blocks).alias("block")).agg(
        F.collect_list("mid").alias("mids")).join(askers, "word").select("word", "mids", "block", F.explode("parts").alias("part"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    best = asked.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInArrow(
        _best_of_block(k), "query_id BIGINT, mid INT, score DOUBLE")
    ranked = top_k(best, ["query_id"], [F.desc("score"), F.asc("mid")], k)
    return ranked.select("query_id", "rank", "mid", "score")

"""Reference SQL for the batch queries, in the DuckDB dialect.

Each constant states, over the raw input tables registered as views under
their own names, what one query of ``reelspark.plans.batch`` returns. The
test suite runs these in DuckDB and compares the results with the Spark
queries row for row. They are written for clarity, not speed.
"""

# Accepted catalog rows: trailing '^' removed, split on '^', ten fields or more,
# a signed 32-bit integer id and nine text fields trimmed of U+0000..U+0020.
MOVIES_SQL = r"""
WITH s AS (
  SELECT line_id, line, string_split(rtrim(line, '^'), '^') AS f FROM movie_lines
)
SELECT CAST(f[1] AS INTEGER) AS mid,
       regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
       regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS descri,
       regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS timelong,
       regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS issue,
       regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS shoot,
       regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS language,
       regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres,
       regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS actors,
       regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS directors,
       line_id
FROM s
WHERE len(f) >= 10
  AND regexp_full_match(f[1], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
"""

# Accepted rating rows: untrimmed signed 32-bit integers and a trimmed finite decimal score.
RATINGS_SQL = r"""
WITH s AS (
  SELECT line_id, string_split(rtrim(line, ','), ',') AS f FROM rating_lines
), t AS (
  SELECT line_id, f, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sc
  FROM s WHERE len(f) >= 4
)
SELECT CAST(f[1] AS INTEGER) AS uid, CAST(f[2] AS INTEGER) AS mid,
       CAST(sc AS DOUBLE) AS score, CAST(f[4] AS INTEGER) AS timestamp, line_id
FROM t
WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match(sc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(sc AS DOUBLE))
"""

# Accepted tag rows: like ratings, with the third field a trimmed free-text tag.
TAGS_SQL = r"""
WITH s AS (
  SELECT line_id, string_split(rtrim(line, ','), ',') AS f FROM tag_lines
)
SELECT CAST(f[1] AS INTEGER) AS uid, CAST(f[2] AS INTEGER) AS mid,
       regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tag,
       CAST(f[4] AS INTEGER) AS timestamp, line_id
FROM s
WHERE len(f) >= 4
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
"""

_LOADED = f"movies AS ({MOVIES_SQL}), ratings AS ({RATINGS_SQL}), tags AS ({TAGS_SQL})"

# Distinct tags per movie, sorted by code point and joined with '|'.
_ROLLUP = """rollup AS (
  SELECT mid, array_to_string(list_sort(list(DISTINCT tag COLLATE "c")), '|') AS tags
  FROM tags GROUP BY mid
)"""

# One record per mid: the smallest enriched row by its text columns, null tags first.
_RECORDS = """enriched AS (
  SELECT m.*, r.tags FROM movies m LEFT JOIN rollup r USING (mid)
), records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY
      name COLLATE "c", descri COLLATE "c", timelong COLLATE "c", issue COLLATE "c",
      shoot COLLATE "c", language COLLATE "c", genres COLLATE "c", actors COLLATE "c",
      directors COLLATE "c", tags COLLATE "c" NULLS FIRST) AS rn
    FROM enriched) WHERE rn = 1
)"""

_GENRES = r"""genres AS (
  SELECT DISTINCT mid, g AS genre FROM (
    SELECT mid, regexp_replace(unnest(string_split(genres, '|')),
                               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS g FROM records)
  WHERE g <> ''
)"""

_MONTH = "strftime(make_timestamp(CAST(timestamp AS BIGINT) * 1000000), '%Y-%m')"

LOAD_MOVIES_SQL = f"WITH {_LOADED} SELECT * EXCLUDE (line_id) FROM movies"
LOAD_RATINGS_SQL = f"WITH {_LOADED} SELECT * EXCLUDE (line_id) FROM ratings"
LOAD_TAGS_SQL = f"WITH {_LOADED} SELECT * EXCLUDE (line_id) FROM tags"

LOAD_REPORT_SQL = f"""WITH {_LOADED}
SELECT 'movies' AS source, (SELECT count(*) FROM movie_lines) AS n_lines,
       (SELECT count(*) FROM movies) AS n_accepted,
       (SELECT count(*) FROM movie_lines) - (SELECT count(*) FROM movies) AS n_rejected
UNION ALL
SELECT 'ratings', (SELECT count(*) FROM rating_lines), (SELECT count(*) FROM ratings),
       (SELECT count(*) FROM rating_lines) - (SELECT count(*) FROM ratings)
UNION ALL
SELECT 'tags', (SELECT count(*) FROM tag_lines), (SELECT count(*) FROM tags),
       (SELECT count(*) FROM tag_lines) - (SELECT count(*) FROM tags)
"""

TAG_ROLLUP_SQL = f"WITH {_LOADED}, {_ROLLUP} SELECT mid, tags FROM rollup"

MOVIES_WITH_TAGS_SQL = f"""WITH {_LOADED}, {_ROLLUP}
SELECT m.* EXCLUDE (line_id), r.tags FROM movies m LEFT JOIN rollup r USING (mid)"""

EXPORT_CATALOG_SQL = f"""SELECT f.format, m.*
FROM ({MOVIES_WITH_TAGS_SQL}) m, (VALUES ('csv'), ('json'), ('orc')) f(format)"""

PUBLISH_SEARCH_DOCS_SQL = f"WITH {_LOADED}, {_ROLLUP}, {_RECORDS} SELECT * EXCLUDE (line_id) FROM records"

ORPHAN_RATINGS_SQL = f"""WITH {_LOADED}
SELECT mid, count(*) AS n_ratings, count(DISTINCT uid) AS n_users FROM ratings
WHERE mid NOT IN (SELECT mid FROM movies) GROUP BY mid"""

ORPHAN_TAGS_SQL = f"""WITH {_LOADED}
SELECT mid, count(*) AS n_tags, count(DISTINCT tag) AS n_distinct_tags FROM tags
WHERE mid NOT IN (SELECT mid FROM movies) GROUP BY mid"""

REPEAT_RATINGS_SQL = f"""WITH {_LOADED}
SELECT uid, mid, count(*) AS n_ratings, count(DISTINCT score) AS n_scores,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ratings GROUP BY uid, mid HAVING count(*) >= 2"""

REPEAT_MOVIE_IDS_SQL = f"""WITH {_LOADED}
SELECT mid, count(*) AS n_lines,
       count(DISTINCT (name, descri, timelong, issue, shoot, language, genres, actors, directors))
         AS n_versions
FROM movies GROUP BY mid HAVING count(*) >= 2"""

TAG_POPULARITY_SQL = f"""WITH {_LOADED}
SELECT tag, count(*) AS n_uses, count(DISTINCT mid) AS n_movies, count(DISTINCT uid) AS n_users
FROM tags GROUP BY tag"""

GENRE_MOVIE_COUNTS_SQL = f"""WITH {_LOADED}, {_ROLLUP}, {_RECORDS}, {_GENRES}
SELECT genre, count(*) AS n_movies FROM genres GROUP BY genre"""

UNRATED_CATALOG_MOVIES_SQL = f"""WITH {_LOADED}, {_ROLLUP}, {_RECORDS}
SELECT mid, name FROM records WHERE mid NOT IN (SELECT mid FROM ratings)"""

RATING_TRIPLES_SQL = f"WITH {_LOADED} SELECT uid, mid, score FROM ratings"
CATALOG_IDS_SQL = f"WITH {_LOADED} SELECT mid FROM movies"
DISTINCT_USERS_SQL = f"WITH {_LOADED} SELECT DISTINCT uid FROM ratings"

MOVIE_RATING_STATS_SQL = f"""WITH {_LOADED}
SELECT mid, count(*) AS n_ratings, avg(score) AS avg_score FROM ratings GROUP BY mid"""

MONTHLY_POPULARITY_SQL = f"""WITH {_LOADED}
SELECT {_MONTH} AS month, mid, count(*) AS n_ratings FROM ratings GROUP BY ALL"""

GENRE_TOP_MOVIES_SQL = f"""WITH {_LOADED}, {_ROLLUP}, {_RECORDS}, {_GENRES},
stats AS (SELECT mid, avg(score) AS avg_score FROM ratings GROUP BY mid)
SELECT * FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_score DESC, mid) AS INTEGER)
         AS rank, mid, avg_score
  FROM genres JOIN stats USING (mid)) WHERE rank <= 10"""

POPULAR_MOVIES_SQL = f"""WITH {_LOADED}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, mid) AS INTEGER) AS rank,
         mid, count(*) AS n_ratings
  FROM ratings WHERE mid IN (SELECT mid FROM movies) GROUP BY mid) WHERE rank <= 10"""

MONTHLY_TOP_MOVIES_SQL = f"""WITH {_LOADED},
counts AS (SELECT {_MONTH} AS month, mid, count(*) AS n_ratings FROM ratings
           WHERE mid IN (SELECT mid FROM movies) GROUP BY ALL)
SELECT * FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY n_ratings DESC, mid) AS INTEGER)
         AS rank, mid, n_ratings FROM counts) WHERE rank <= 10"""

USER_RATING_STATS_SQL = f"""WITH {_LOADED}
SELECT uid, count(*) AS n_ratings, count(DISTINCT mid) AS n_movies, avg(score) AS avg_score,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM ratings GROUP BY uid"""

MONTHLY_ACTIVE_USERS_SQL = f"""WITH {_LOADED}
SELECT {_MONTH} AS month, count(DISTINCT uid) AS n_users, count(*) AS n_ratings,
       count(DISTINCT mid) AS n_movies FROM ratings GROUP BY ALL"""

SCORE_DISTRIBUTION_SQL = f"""WITH {_LOADED}
SELECT mid, score, count(*) AS n_ratings FROM ratings GROUP BY mid, score"""

USER_RECENT_RATINGS_SQL = f"""WITH {_LOADED},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid, mid
                 ORDER BY timestamp DESC, line_id DESC) AS rn FROM ratings) WHERE rn = 1)
SELECT * FROM (
  SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, line_id DESC)
         AS INTEGER) AS rank, mid, score, timestamp FROM latest) WHERE rank <= 20"""

# The rated movie whose cosine to a listed movie, times its latest score, is largest.
EXPLAIN_RECS_SQL = f"""WITH {_LOADED},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid, mid
                 ORDER BY timestamp DESC, line_id DESC) AS rn FROM ratings) WHERE rn = 1 AND score > 0),
vectors AS (
  SELECT mid, CAST(features AS DOUBLE[]) AS v FROM movie_vectors WHERE list_max(features) > 0 OR list_min(features) < 0),
listed AS (
  SELECT uid, rank, e.mid AS mid FROM (
    SELECT uid, CAST(generate_subscripts(recs, 1) AS INTEGER) AS rank, unnest(recs) AS e FROM stored_recs)
  WHERE e.mid IS NOT NULL),
weighed AS (
  SELECT l.uid, l.rank, r.mid AS because, list_cosine_similarity(a.v, b.v) * r.score AS weight
  FROM listed l JOIN latest r ON r.uid = l.uid AND r.mid <> l.mid
  JOIN vectors a ON a.mid = l.mid JOIN vectors b ON b.mid = r.mid),
best AS (
  SELECT uid, rank, min(because) AS because, arg_min(weight, because) AS weight FROM (
    SELECT *, max(weight) OVER (PARTITION BY uid, rank) AS most FROM weighed WHERE weight > 1e-9)
  WHERE weight >= most - 1e-9 GROUP BY uid, rank)
SELECT l.uid, l.rank, l.mid, b.because, b.weight FROM listed l LEFT JOIN best b ON b.uid = l.uid AND b.rank = l.rank"""

QUARANTINE_COUNT_SQL = f"""WITH {_LOADED}
SELECT 'movies' AS source, count(*) AS n FROM movie_lines WHERE line_id NOT IN (SELECT line_id FROM movies)
UNION ALL SELECT 'ratings', count(*) FROM rating_lines WHERE line_id NOT IN (SELECT line_id FROM ratings)
UNION ALL SELECT 'tags', count(*) FROM tag_lines WHERE line_id NOT IN (SELECT line_id FROM tags)"""

# Stored-model recommendations: users who rated and have a vector, distinct catalog
# movies with a vector, exact dot products, positive scores, ten per user.
_SCORED = f"""WITH {_LOADED},
users AS (SELECT uid, features FROM user_vectors WHERE uid IN (SELECT uid FROM ratings)),
items AS (SELECT mid, features FROM movie_vectors WHERE mid IN (SELECT mid FROM movies)),
scored AS (
  SELECT u.uid, i.mid,
         list_sum(list_transform(range(1, 51),
                  lambda x: CAST(u.features[x] AS DOUBLE) * CAST(i.features[x] AS DOUBLE))) AS score
  FROM users u, items i)"""

TOP_K_PER_USER_SQL = f"""{_SCORED}
SELECT * FROM (
  SELECT CAST(uid AS INTEGER) AS uid,
         CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS INTEGER) AS rank,
         CAST(mid AS INTEGER) AS mid, score
  FROM scored WHERE score > 0) WHERE rank <= 10"""

RECS_EXCLUDE_SEEN_SQL = f"""{_SCORED}
SELECT * FROM (
  SELECT CAST(uid AS INTEGER) AS uid,
         CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS INTEGER) AS rank,
         CAST(mid AS INTEGER) AS mid, score
  FROM scored WHERE score > 0
    AND (uid, mid) NOT IN (SELECT (uid, mid) FROM ratings)) WHERE rank <= 10"""

EXPLODE_STORED_RECS_SQL = """
SELECT uid, CAST(pos AS INTEGER) AS rank, e.mid AS mid, e.score AS score, written_at
FROM (SELECT uid, written_at, unnest(recs) AS e, generate_subscripts(recs, 1) AS pos
      FROM stored_recs)"""

REC_EXPOSURE_SQL = f"""WITH flat AS ({EXPLODE_STORED_RECS_SQL})
SELECT mid, count(DISTINCT uid) AS n_users, count(*) AS n_slots,
       CAST(min(rank) AS INTEGER) AS best_rank, avg(rank) AS avg_rank
FROM flat WHERE mid IS NOT NULL GROUP BY mid"""

# Word index: lower-cased runs of letters or digits of name, synopsis, genres and tags.
_WORDS = r"""words AS (
  SELECT mid, unnest(regexp_extract_all(lower(coalesce(name, '') || ' ' || coalesce(descri, '') || ' '
         || coalesce(genres, '') || ' ' || coalesce(tags, '')), '[\pL\pN]+')) AS word
  FROM records
)"""

SEARCH_POSTINGS_SQL = f"""WITH {_LOADED}, {_ROLLUP}, {_RECORDS}, {_WORDS}
SELECT word, mid, count(*) AS n FROM words GROUP BY word, mid"""

# Fuzzy search by brute force: every distinct term against every word of every movie.
FUZZY_SEARCH_SQL = rf"""WITH {_LOADED}, {_ROLLUP}, {_RECORDS}, {_WORDS},
terms AS (
  SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(query), '[\pL\pN]+')) AS term
  FROM search_queries WHERE query IS NOT NULL
),
vocab AS (SELECT DISTINCT word, mid FROM words),
best AS (
  SELECT t.query_id, t.term, v.mid, min(levenshtein(t.term, v.word)) AS d
  FROM terms t JOIN vocab v ON abs(length(t.term) - length(v.word)) <= 1
  GROUP BY ALL HAVING min(levenshtein(t.term, v.word)) <= 1
),
scored AS (SELECT query_id, mid, sum(1.0 / (1 + d)) AS score FROM best GROUP BY query_id, mid)
SELECT * FROM (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, mid) AS INTEGER)
         AS rank, mid, CAST(score AS DOUBLE) AS score
  FROM scored WHERE score > 0) WHERE rank <= 10"""

# Content tokens of each record (kind letter + trimmed value), IDF weights and cosine top ten.
_CONTENT = r"""fields AS (
  SELECT mid, 'g' AS kind, unnest(string_split(genres, '|')) AS v FROM records
  UNION ALL SELECT mid, 'a', unnest(string_split(actors, '|')) FROM records
  UNION ALL SELECT mid, 'd', unnest(string_split(directors, '|')) FROM records
), toks AS (
  SELECT DISTINCT mid, kind || t AS token FROM (
    SELECT mid, kind, regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM fields)
  WHERE t <> ''
  UNION
  SELECT DISTINCT mid, 't' || tag FROM tags WHERE tag <> '' AND mid IN (SELECT mid FROM records)
), n AS (SELECT count(DISTINCT mid) AS n FROM records),
df AS (SELECT token, count(*) AS df FROM toks GROUP BY token),
wt AS (SELECT token, ln(n.n / df.df) AS w FROM df, n WHERE df.df <= 0.05 * n.n),
tw AS (SELECT mid, token, w FROM toks JOIN wt USING (token)),
norms AS (SELECT mid, sqrt(sum(w * w)) AS norm FROM tw GROUP BY mid),
shared AS (
  SELECT a.mid, b.mid AS neighbor, sum(a.w * a.w) AS s
  FROM tw a JOIN tw b ON a.token = b.token AND a.mid <> b.mid GROUP BY ALL
), content AS (
  SELECT * FROM (
    SELECT p.mid, CAST(row_number() OVER (PARTITION BY p.mid ORDER BY
             round(s / (na.norm * nb.norm), 11) DESC, p.neighbor) AS INTEGER) AS rank,
           p.neighbor, least(s / (na.norm * nb.norm), 1.0) AS sim
    FROM shared p JOIN norms na ON na.mid = p.mid JOIN norms nb ON nb.mid = p.neighbor)
  WHERE rank <= 10
)"""

CONTENT_SIMILAR_SQL = f"WITH {_LOADED}, {_ROLLUP}, {_RECORDS}, {_CONTENT} SELECT * FROM content"

# The same neighbours with no token too common to count; near-equal similarities rank by neighbour.
CONTENT_SIMILAR_BOUNDED_SQL = CONTENT_SIMILAR_SQL.replace("0.05 * n.n", "n.n").replace(
    "norm), 11) DESC", "norm), 9) DESC")

# Common raters of every two catalog movies over the root of the product of their raters.
ALSO_RATED_SQL = f"""WITH {_LOADED}, pairs AS (
  SELECT DISTINCT uid, mid FROM ratings WHERE mid IN (SELECT mid FROM movies)
), sizes AS (SELECT mid, count(*) AS n FROM pairs GROUP BY mid),
both_rated AS (
  SELECT a.mid, b.mid AS neighbor, count(*) AS n_both
  FROM pairs a JOIN pairs b ON a.uid = b.uid AND a.mid <> b.mid GROUP BY ALL
), sims AS (
  SELECT p.*, n_both / sqrt(CAST(x.n AS DOUBLE) * y.n) AS sim
  FROM both_rated p JOIN sizes x ON x.mid = p.mid JOIN sizes y ON y.mid = p.neighbor
)
SELECT mid, rank, neighbor, n_both, sim FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY mid ORDER BY round(sim, 11) DESC, neighbor) AS INTEGER) AS rank
  FROM sims) WHERE rank <= 10"""

# Latest rating per pair, similarity-weighted mean over rated neighbours, ten unrated movies per user.
_CONTENT_RECS = """latest AS (
  SELECT uid, mid, arg_max(score, (timestamp, line_id)) AS r FROM ratings GROUP BY uid, mid
), cands AS (
  SELECT l.uid, c.neighbor AS mid, sum(c.sim * l.r) / sum(c.sim) AS score
  FROM latest l JOIN content c USING (mid) GROUP BY ALL
), unrated AS (
  SELECT * FROM cands WHERE (uid, mid) NOT IN (SELECT (uid, mid) FROM latest)
), content_recs AS (
  SELECT uid, list({'mid': mid, 'score': score} ORDER BY round(score, 9) DESC, mid) AS recs FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, mid) AS rn FROM unrated)
  WHERE rn <= 10 GROUP BY uid
)"""

CONTENT_USER_RECS_SQL = (
    f"WITH {_LOADED}, {_ROLLUP}, {_RECORDS}, {_CONTENT}, {_CONTENT_RECS} SELECT * FROM content_recs"
)

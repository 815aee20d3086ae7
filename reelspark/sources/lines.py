"""Loaders for the three delimited input files: catalog, ratings and tags.

Each input is a table of ``(line_id BIGINT, line STRING)``, one row per line of
the original file. A loader parses every line with a fixed positional schema and
returns the accepted rows as typed records and the rejected lines, with the
first rule they failed, as a quarantine. Nothing throws on bad data, and every
line lands in exactly one of the two outputs.

Parsing is pure column expressions (split, btrim, regex checks, ``try_cast``),
so it is a narrow, code-generated map over the scan with no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import (
    VISIBLE_TEXT,
    parse_finite_double,
    parse_int32,
    split_fields,
    strip_trailing,
    trim_blanks,
)

MOVIE_TEXT_COLUMNS = [
    "name", "descri", "timelong", "issue", "shoot",
    "language", "genres", "actors", "directors",
]
MOVIE_COLUMNS = ["mid", *MOVIE_TEXT_COLUMNS]
RATING_COLUMNS = ["uid", "mid", "score", "timestamp"]
TAG_COLUMNS = ["uid", "mid", "tag", "timestamp"]
QUARANTINE_COLUMNS = ["source", "line_id", "line", "reason"]


class Loaded(NamedTuple):
    """Result of a loader: typed rows and the rejected lines with a reason."""

    rows: DataFrame
    rejected: DataFrame
    parsed: DataFrame


def _first_failure(fewest: int, required: list[str]) -> Column:
    """Reason text of the first failed check, or null when all pass.

    A line needs ``fewest`` fields and a value in each of the ``required`` columns. A
    blank line has a single field, so only short lines are searched for text.
    """
    blank = F.when(F.col("line").rlike(VISIBLE_TEXT), "too few fields").otherwise("blank line")
    expr = F.when(F.col("_n") < fewest, blank)
    for name in required:
        expr = expr.when(F.col(name).isNull(), F.lit(f"bad {name}"))
    return expr


def _split(lines: DataFrame, delimiter: str) -> DataFrame:
    return lines.select(
        "line_id",
        "line",
        split_fields(strip_trailing("line", delimiter), delimiter).alias("_f"),
    )


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _parse(df: DataFrame, fewest: int, required: list[str], *columns: Column) -> DataFrame:
    """Evaluate the parsed columns once per line, next to ``line_id``, ``line`` and the ``reason`` for a rejection.

    The columns pass through a one-element ``inline``, which the optimizer
    does not push filters through: the reason and the accept/reject filters then
    test the computed values instead of re-splitting and re-parsing the line for
    every reference.
    """
    values = df.select("line_id", "line", F.inline(F.array(F.struct(F.size("_f").alias("_n"), *columns))))
    return values.withColumn("reason", _first_failure(fewest, required)).drop("_n")


def _finish(parsed: DataFrame, columns: list[str]) -> Loaded:
    rows = parsed.where(F.col("reason").isNull()).select(*columns)
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return Loaded(rows, rejected, parsed)


def load_movies(lines: DataFrame) -> Loaded:
    """Parse ``^``-delimited catalog lines into movie rows.

    Trailing ``^`` are removed before splitting; at least ten fields are needed
    and later ones are ignored. ``mid`` must be signed ASCII digits fitting 32
    bits; the nine text fields are trimmed of U+0000..U+0020 and never null.
    """
    df = _split(lines, "^")
    parsed = _parse(
        df, 10, ["mid"], parse_int32(_field(0)).alias("mid"),
        *[trim_blanks(_field(i + 1)).alias(name) for i, name in enumerate(MOVIE_TEXT_COLUMNS)],
    )
    return _finish(parsed, MOVIE_COLUMNS)


def load_ratings(lines: DataFrame) -> Loaded:
    """Parse ``uid,mid,score,timestamp`` lines into rating rows.

    Integers are untrimmed signed digits fitting 32 bits; the score is trimmed
    and must be a finite decimal number. There is no range check on scores.
    """
    df = _split(lines, ",")
    parsed = _parse(
        df, 4, RATING_COLUMNS,
        parse_int32(_field(0)).alias("uid"), parse_int32(_field(1)).alias("mid"),
        parse_finite_double(trim_blanks(_field(2))).alias("score"), parse_int32(_field(3)).alias("timestamp"),
    )
    return _finish(parsed, RATING_COLUMNS)


def load_tags(lines: DataFrame) -> Loaded:
    """Parse ``uid,mid,tag,timestamp`` lines into tag rows.

    Quotes protect nothing, so a tag holding a comma shifts the timestamp and
    usually rejects the line. The tag is trimmed; an empty tag is kept as ''.
    """
    df = _split(lines, ",")
    parsed = _parse(
        df, 4, ["uid", "mid", "timestamp"],
        parse_int32(_field(0)).alias("uid"), parse_int32(_field(1)).alias("mid"),
        trim_blanks(_field(2)).alias("tag"), parse_int32(_field(3)).alias("timestamp"),
    )
    return _finish(parsed, TAG_COLUMNS)


def quarantine_lines(movies: Loaded, ratings: Loaded, tags: Loaded) -> DataFrame:
    """All rejected lines of the three inputs with their source and reason."""
    parts = [
        loaded.rejected.select(F.lit(source).alias("source"), "line_id", "line", "reason")
        for source, loaded in (("movies", movies), ("ratings", ratings), ("tags", tags))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_report(movies: Loaded, ratings: Loaded, tags: Loaded) -> DataFrame:
    """Input, accepted and rejected line counts per source, one row each."""
    parts = [
        loaded.parsed.agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("reason").isNull()).alias("n_accepted"),
        ).select(F.lit(source).alias("source"), "n_lines", "n_accepted",
                 (F.col("n_lines") - F.col("n_accepted")).alias("n_rejected"))
        for source, loaded in (("movies", movies), ("ratings", ratings), ("tags", tags))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

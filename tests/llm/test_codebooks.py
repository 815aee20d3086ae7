"""Vector compression against a plain version that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.llm.codebooks import compress_vectors, hilbert_places, short_list

SCHEMA = "vec_id long, vector array<float>, codes string"


def plain_codes(rows, parts, entries, rounds):
    numbers = [[math.floor(1024 * x) for x in v] for _, v in rows]
    width = len(numbers[0]) // parts
    cut = [[tuple(n[p * width : (p + 1) * width]) for p in range(parts)] for n in numbers]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0], numbers[i]))[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]
    near = lambda point, book: min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for vector in cut:
                groups.setdefault(near(vector[p], book)[1], []).append(vector[p])
            for entry, points in groups.items():
                book[entry] = tuple(sum(c) // len(points) for c in zip(*points, strict=True))
    found = [[near(v[p], books[p]) for p in range(parts)] for v in cut]
    return [([i for _, i in f], sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize("scale", [1.0, 60_000.0])
def test_equals_comparing_everything(spark, scale):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [float(np.float32(scale * min(1, max(-1, c + rng.gauss(0, 0.1))))) for c in rng.choice(centres)]) for i in range(900)]
    rows += [(3, rows[3][1]), (3, rows[5][1]), (901, rows[3][1]), (902, [0.0] * 8)] + [(1000 + i, rows[8][1]) for i in range(400)]
    odd = [(903, None), (904, []), (905, [None] * 8), (906, [math.nan] + [0.0] * 7), (907, [math.inf] * 8)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA).repartition(7)
    found, books = compress_vectors(table, parts=4, entries=16, rounds=3)
    want, want_books = plain_codes(rows, 4, 16, 3)
    assert books.tolist() == [[list(e) for e in b] for b in want_books]
    key = lambda r: repr(r)
    assert sorted(((r.vec_id, r.vector, r.codes, r.error) for r in found.collect()), key=key) == sorted(
        ((*r, *w) for r, w in zip(rows, want, strict=True)), key=key)


def test_few_no_and_unfit_vectors(spark):
    found, books = compress_vectors(spark.createDataFrame([(None, [1.0, 2.0], "")], SCHEMA), parts=2)
    assert [(r.codes, r.error) for r in found.collect()] == [([0, 0], 0)]
    assert books.tolist() == [[[1024]], [[2048]]]
    assert compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    for vectors in ([[1.0, 2.0], [1.0]], [[1.0]], [[1e9, 0.0]]):
        with pytest.raises(ValueError):
            compress_vectors(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA), parts=2)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_curve_moves_one_step_at_a_time(axes, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
    places = hilbert_places(grid, bits)
    assert sorted(places.tolist()) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_short_list_holds_the_nearest_entry():
    rng = np.random.default_rng(3)
    for _ in range(200):
        entries, points = rng.integers(-9, 9, (20, 3)), rng.integers(-4, 4, (10, 3))
        listed = short_list(entries, points.min(0), points.max(0))
        apart = ((points[:, None] - entries[None]) ** 2).sum(2)
        assert set(apart.argmin(1)) <= set(listed.tolist())

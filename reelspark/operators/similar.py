"""Approximate high-similarity pairs of movie vectors with random-hyperplane hashing.

Every vector gets ``bands * bits`` sign bits from fixed random hyperplanes
(the same hyperplanes on every executor: they come from a seeded generator).
Two vectors at angle ``theta`` agree on a bit with probability
``1 - theta / pi``; a band is the concatenation of ``bits`` bits, and two movies
become candidates when they agree on a whole band. Bits grow with the logarithm
of the catalog, so a band's buckets keep their size; bands grow with them, so a
pair at the threshold still meets in some band with probability 0.97. More
similar pairs are found more often still.

A vector travels once per band, so buckets hold about two thousand movies, which keeps
the bands few. Candidates are never written out as rows: movies are grouped by
``(band, signature)``, a large bucket is cut into sub-blocks of bounded size, and each
pair of sub-blocks is one numpy matrix product that emits only pairs whose exact
cosine clears the threshold. Movies carry the signatures of all bands along, and a
pair is emitted only in the first band that it shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.recommend import DEFAULT_BLOCK_ROWS, nonzero_vectors
from reelspark.sources.store import written

BUCKET_MOVIES = 2048
FOUND = 0.97
SEED = 20240611

PAIR_SCHEMA = "mid BIGINT, neighbor BIGINT, sim DOUBLE"


def band_plan(n_movies: int, threshold: float, found: float = FOUND) -> tuple[int, int]:
    """(bands, bits) that keep buckets small and find a pair at ``threshold`` with probability ``found``."""
    bits = max(4, math.ceil(math.log2(max(n_movies, 1) / BUCKET_MOVIES)))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    bands = math.ceil(math.log(1 - found) / math.log1p(-meet)) if meet < 1 else 1
    return bands, bits


def _hyperplanes(dim: int, bands: int, bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dim, bands * bits))


def _signature_kernel(bands: int, bits: int, seed: int):
    weights = (1 << np.arange(bits, dtype=np.int64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            mids = batch.column("mid").to_numpy(zero_copy_only=False).astype(np.int64)
            feats = batch.column("features")
            flat = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            dim = flat.size // batch.num_rows
            x = flat.reshape(batch.num_rows, dim)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            if dim not in planes:
                planes[dim] = _hyperplanes(dim, bands, bits, seed)
            bits_set = (x @ planes[dim] >= 0).reshape(batch.num_rows, bands, bits)
            sigs = (bits_set.astype(np.int64) * weights).sum(axis=2)
            sig_lists = pa.FixedSizeListArray.from_arrays(pa.array(sigs.ravel(), pa.int32()), bands).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(mids), feats, sig_lists], names=["mid", "features", "sigs"])

    return sign


def _pairs_of(threshold: float):
    def verify(members: pa.Table) -> pa.Table:
        """The similar pairs of one sub-block, or between two, that no earlier band has brought together."""
        members = members.combine_chunks()
        mids, sub = members["mid"].to_numpy(), members["sub"].to_numpy()
        band, low, high = (members[c][0].as_py() for c in ("band", "low", "high"))
        vectors, sigs = (members[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(mids), -1) for c in ("features", "sigs"))
        vectors = vectors.astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        first, second = np.flatnonzero(sub == low), np.flatnonzero(sub == high)
        sims = vectors[first] @ vectors[second].T
        r, c = np.nonzero(sims >= threshold)
        a, b, sims = first[r], second[c], sims[r, c]
        new = mids[a] < mids[b] if low == high else mids[a] != mids[b]
        for earlier in range(band):
            new &= sigs[a, earlier] != sigs[b, earlier]
        a, b = mids[a[new]], mids[b[new]]
        return pa.table({"mid": np.minimum(a, b), "neighbor": np.maximum(a, b), "sim": sims[new]})

    return verify


def similar_pairs(
    movie_vectors: DataFrame,
    threshold: float = 0.8,
    *,
    seed: int = SEED,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``(mid, neighbor, sim)`` with ``mid < neighbor``: pairs found with cosine ``>= threshold``.

    Each returned ``sim`` is the exact cosine of the stored vectors; the pairs
    are a high-probability subset of all pairs above the threshold. All-zero
    vectors take no part.
    """
    vectors = nonzero_vectors(movie_vectors).select(F.col("mid").cast("long").alias("mid"), "features")
    bands, bits = band_plan(movie_vectors.count(), threshold)
    schema = f"mid BIGINT, features {vectors.schema['features'].dataType.simpleString()}, sigs ARRAY<INT>"
    hashed = written(vectors.mapInArrow(_signature_kernel(bands, bits, seed), schema), "signatures")
    signed = hashed.select("mid", "features", "sigs", F.posexplode("sigs").alias("band", "sig"))
    # There are far fewer buckets than movies. One of a single movie holds no pair, so its vector need not travel.
    sizes = signed.groupBy("band", "sig").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        "band", "sig", F.ceil(F.col("n") / F.lit(block_rows)).cast("int").alias("n_sub"))
    members = signed.join(F.broadcast(sizes), ["band", "sig"]).withColumn("sub", F.pmod(F.xxhash64("mid"), F.col("n_sub")).cast("int"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_sub") - 1))).select(
        "band", "sig", F.least("sub", "other").alias("low"), F.greatest("sub", "other").alias("high"), "sub", "mid", "features", "sigs")
    found = met.groupBy("band", "sig", "low", "high").applyInArrow(_pairs_of(threshold), PAIR_SCHEMA)
    pairs = found.groupBy("mid", "neighbor").agg(F.max("sim").alias("sim"))
    return pairs.select(
        F.col("mid").cast("int").alias("mid"), F.col("neighbor").cast("int").alias("neighbor"), "sim"
    )

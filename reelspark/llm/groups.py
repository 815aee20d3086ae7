"""Documents in groups of bounded size, and hashes packed by bucket.

Corpus-wide lookups of n-gram hashes would shuffle one row per word. Instead,
documents meet in groups of a few megabytes, each group sends one row per hash
bucket with all its distinct hashes packed into a binary value, and the bucket
answers with one packed value per group. However common a hash is, a group
sends it once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 6 << 20
WORD_BYTES = 6
BUCKET_HASHES = 2 << 20


def group_documents(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """``(grp, doc_id, text)`` in groups of about ``group_bytes``, and the bits that number the hash buckets.

    The number of groups and of buckets follow the total size of the texts.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(total / group_bytes) + 1
    bits = max(4, math.ceil(math.log2(total / WORD_BYTES / BUCKET_HASHES + 1)))
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("grp"), "doc_id", "text"), bits


def by_bucket(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that has hashes, with their positions. The highest bits of a hash are its bucket."""
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket)) if len(bucket) else []
    start = 0
    for number, end in enumerate(ends):
        if end > start:
            yield number, order[start:end]
        start = end


def found_in(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each value in the sorted array ``among``, and whether it is there."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values

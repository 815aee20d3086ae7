"""Shards of nearly equal size that never part equal texts.

Texts are ordered by hash and cut into slices, each of which holds all copies
of its texts; slices above an even share come first. A binary search finds the smallest capacity at which the slices,
taken in order, still fit into the wanted number of shards. The cuts keep to
that capacity and lie as near to even shares as it allows. Only the slice
sizes, whose number is fixed, reach the planning step.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 8192  # at least; many shards get 256 each
SALTS = 64
RECORD_BYTES = 16
ADDED = ["size", "shard", "slot"]


def _greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Starts of the shards after the first when each is filled in order up to the capacity."""
    cuts, load = [], 0
    for place, size in enumerate(sizes):
        if load + size > capacity and load:
            cuts.append(place)
            load = 0
        load += size
    return cuts


def plan_cuts(sizes: list[int], shards: int) -> list[int]:
    """Starts of the shards after the first, for the smallest possible largest shard."""
    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(_greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    # From which slice on the rest fits into 1, 2, ... shards of that capacity.
    fits = [len(sizes) - cut for cut in _greedy_cuts(sizes[::-1], low)]
    cuts, load, left = [], 0, sum(sizes)
    share = left / shards
    for place, size in enumerate(sizes):
        others = shards - len(cuts) - 1
        enough = load + size / 2 > share and (others > len(fits) or place >= fits[others - 1])
        if others and load and (load + size > low or enough):
            cuts.append(place)
            left -= load
            load, share = 0, left / others
        load += size
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``. Every row comes back with ``size``
    (UTF-8 bytes of the text plus a record header), ``shard`` from 0 and ``slot``,
    its gapless place in the shard from 0. Equal texts share a shard; null counts
    as an empty text. A group of copies larger than an even share fills a shard
    alone and the others share the rest. Columns named like an added one are
    replaced. An empty table gives an empty result.
    """
    text, slices_of_texts = F.coalesce("text", F.lit("")), max(SLICES, 256 * shards)
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ADDED]).alias("own"),
        (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        F.pmod(F.xxhash64(text), F.lit(slices_of_texts)).cast("int").alias("_slice"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("_salt"))
    cells = sized.groupBy("_slice", "_salt").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    slices = {row["_slice"]: row["bytes"] for row in cells.groupBy("_slice").agg(F.sum("bytes").alias("bytes")).collect()}
    share = sum(slices.values()) / shards
    order = sorted(range(slices_of_texts), key=lambda number: (slices.get(number, 0) <= share, number))
    cuts = plan_cuts([slices.get(number, 0) for number in order], shards)
    shard_of = {number: bisect_right(cuts, place) for place, number in enumerate(order)}
    table = F.split(F.lit(",".join(str(shard_of[number]) for number in range(slices_of_texts))), ",").cast("array<int>")
    shard = F.get(table, F.col("_slice"))
    earlier = lambda window: F.coalesce(F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_slice = cells.groupBy("_slice").agg(F.sum("rows").alias("rows")).select(
        F.col("_slice").alias("_of"), earlier(Window.partitionBy(shard).orderBy("_slice")).alias("before"))
    starts = cells.withColumn("inner", earlier(Window.partitionBy("_slice").orderBy("_salt"))).join(
        by_slice, F.col("_slice") == F.col("_of")).select(
        F.col("_slice").alias("_a"), F.col("_salt").alias("_b"), (F.col("before") + F.col("inner")).alias("start"))
    place = F.row_number().over(Window.partitionBy("_slice", "_salt").orderBy("own.doc_id")) - 1
    placed = sized.withColumn("_place", place).join(starts, F.expr("_slice = _a AND _salt = _b"))
    return placed.select(
        "own.*", "size", shard.alias("shard"), (F.col("start") + F.col("_place")).cast("long").alias("slot"))

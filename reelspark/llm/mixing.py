"""Mix sources to target weights over a training run whose weights change with time.

Each source has a weight schedule. Its integral over the run gives the words
that the source owes, its running integral the words owed up to any moment. The
source's documents are laid end to end in a shuffled order, pass after pass,
and the moment at which the demand reaches a document is its training position.
Sorting by position gives the curriculum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.llm.quality import BLANKS

# Weight at the start and the end of the run, dealt to the sources in order, again and again. The means are 5, 2 and 1.
SCHEDULE = [(6.0, 4.0), (1.0, 3.0), (1.0, 1.0)]
SLICES = 1024
BLANK_CHARS = "\x20\t\n\x0b\f\r"
ADDED = ["size", "source_size", "target", "positions"]


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK_CHARS))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, BLANKS, -1))).cast("long")


def source_targets(sizes: DataFrame, schedule: list[tuple[float, float]], most_passes: int) -> DataFrame:
    """Words that each source owes: its share of all words by mean weight, at most ``most_passes`` times its own.

    ``sizes`` has one row per source with its ``source_size``. What a full source
    can't give is shared out among the others by weight. Sources are taken in the
    order in which they fill up, so running sums tell where that stops.
    """
    everything = Window.partitionBy(F.lit(0))
    place = (F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1) % len(schedule)
    pick = lambda side: F.get(F.array(*[F.lit(float(pair[side])) for pair in schedule]), place)
    ranked = sizes.select("source", "source_size", pick(0).alias("from"), pick(1).alias("to")).withColumn(
        "weight", (F.col("from") + F.col("to")) / 2)
    most = F.col("source_size") * F.lit(float(most_passes))
    before = everything.orderBy(most / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    filled = ranked.withColumn("level", left / weight_left).withColumn("full", F.col("level") * F.col("weight") > most)
    level = F.min(F.when(~F.col("full"), F.struct(most / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return filled.select("source", "source_size", "from", "to", F.when(F.col("full"), most).otherwise(
        F.coalesce(level * F.col("weight"), F.lit(0.0))).alias("target"))


def _moment(share: Column) -> Column:
    """When a source has given this share of its words: its integrated linear schedule, inverted."""
    start, end = F.col("from"), F.col("to")
    root = F.sqrt(start * start + share * (end * end - start * start))
    return F.when(start == end, share).otherwise((root - start) / (end - start))


def _placed(docs: DataFrame, schedule: list[tuple[float, float]], most_passes: int) -> DataFrame:
    """The documents, packed in ``own``, with the columns that ``mix_sources`` adds, in no order."""
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ADDED]).alias("own")
    sized = docs.select(
        kept, "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("_order"),
        F.struct("doc_id", F.xxhash64("text")).alias("_tie")).withColumn("_slice", F.pmod("_order", F.lit(SLICES)))
    cells = sized.groupBy("source", "_slice").agg(F.sum("size").alias("cell"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell").alias("source_size")), schedule, most_passes)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("earlier", F.coalesce(F.sum("cell").over(earlier), F.lit(0))).alias("c").join(
        targets.alias("t"), F.expr("c.source <=> t.source")).select(
        F.col("c.source").alias("_source"), F.col("_slice").alias("_cell"), "earlier", "source_size", "from", "to", "target")
    run = Window.partitionBy("source", "_slice").orderBy("_order", "_tie", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_run", F.sum("size").over(run)).join(
        cells, F.expr("source <=> _source AND _slice = _cell"))
    middle = F.col("earlier") + F.col("_run") - F.col("size") / 2
    passes = F.filter(F.array(*map(F.lit, range(most_passes))), lambda n: n * F.col("source_size") + middle < F.col("target"))
    positions = F.transform(passes, lambda n: _moment((n * F.col("source_size") + middle) / F.col("target")))
    return placed.select("own", "size", "source_size", "target", positions.alias("positions"))


def mix_sources(docs: DataFrame, schedule: list[tuple[float, float]] = SCHEDULE, most_passes: int = 3) -> DataFrame:
    """Assign training positions so that every source gives the words its weights ask for.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Every row comes back with
    ``size`` (words), ``source_size``, ``target`` (of its source, in words) and
    ``positions``: the moments from 0 to 1 at which it is read, none if the source
    owes less than it has, up to ``most_passes`` if it owes more. Rows are sorted
    by first position, unread ones last. Documents are taken whole, so a source
    meets its target to within half a document. Sources follow each other by code
    point; the null source is the last. Null and empty texts have size 0. Columns
    named like an added one are replaced. Reruns give the same result.
    """
    placed = _placed(docs, schedule, most_passes).orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "own.doc_id")
    return placed.select("own.*", *ADDED)


def curriculum(docs: DataFrame, schedule: list[tuple[float, float]] = SCHEDULE, most_passes: int = 3) -> DataFrame:
    """The documents as they are read in training: a row for each reading, sorted by position.

    Takes the same input as ``mix_sources`` and keeps its columns. Documents that
    the mix doesn't read are left out, others come up to ``most_passes`` times.
    """
    read = _placed(docs, schedule, most_passes).withColumn("_position", F.explode("positions"))
    return read.orderBy("_position", "own.doc_id").select("own.*")

"""Reading plain text files as numbered lines, the form the loaders take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, line)`` of a UTF-8 text file, or of a folder of parts in name order.

    Lines end with a line feed, a carriage return or both, and count from 1 in file
    order. Files are read in splits by many tasks; only the line counts of the splits
    are added up in one place.
    """
    split = ["file", "start"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    sizes = lines.groupBy(*split).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.orderBy(*split)) - F.col("n")
    offsets = sizes.select(*split, (before - F.col("first") + 1).alias("offset"))
    return lines.join(offsets, split).select((F.col("at") + F.col("offset")).alias("line_id"), "line")

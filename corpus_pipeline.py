"""From raw documents to token ids: filter, deduplicate, redact, mix and encode a corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.mixing import curriculum
from reelspark.llm.neardup import near_duplicates
from reelspark.llm.quality import judge
from reelspark.llm.secrets import find_secrets, labelled_samples, redact, train_model
from reelspark.llm.storage import stored
from reelspark.llm.wordbpe import encode_and_decode


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return judge(docs).where("kept").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    Documents without an id rank behind all others: one stays only where its group
    has no document with an id.
    """
    # Hashes from 2 ** 62 on stand for missing ids.
    stand_in = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text", F.coalesce("doc_id", stand_in).alias("id"))
    kept = near_duplicates(own.select(F.col("id").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("id"))
    return own.join(kept, "id", "left_semi").dropDuplicates(["id", "text"]).select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    found = find_secrets(docs, train_model(labelled_samples(docs)))
    clean = found.withColumn("text", redact(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents in training order, as often as the weights of their sources ask for."""
    return curriculum(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    found = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.bytebpe import text_encoder
from reelspark.llm.codebooks import compress_vectors
from reelspark.llm.mixing import mix_sources
from reelspark.llm.neardup import near_duplicates
from reelspark.llm.neighbours import nearest
from reelspark.llm.packing import pack_documents
from reelspark.llm.quality import judge
from reelspark.llm.records import read_records, write_records
from reelspark.llm.scoring import score_documents
from reelspark.llm.secrets import find_secrets, labelled_samples, span_text, train_model
from reelspark.llm.sharding import shard_documents
from reelspark.llm.storage import shared_folder
from reelspark.llm.substrings import remove_repeats
from reelspark.llm.wordbpe import encode_and_decode

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents' ids and of the texts decoded from them."""
    found = encode_and_decode(_table(spark, folder, "documents"), _tokenizer(WORD_BPE))
    return found.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat in passages of 35 words, and a digest of the rest."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans_query(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by pattern, a digest of the pattern spans and all spans."""
    docs = _table(spark, folder, "documents")
    found = find_secrets(docs, train_model(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"))


def token_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to record files, read them back and report what they hold."""
    records = shared_folder(spark, "records")
    index = write_records(_table(spark, folder, "documents"), records, text_encoder(_tokenizer(BYTE_BPE), end=0))
    return read_records(index, records).select(
        "doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, in training order."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, for 40 shards of nearly equal bytes."""
    return shard_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it passes all rules."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = F.array_contains("failed", "n_words") | F.array_contains("failed", "repeat_ratio")
    return judge(_table(spark, folder, "documents")).select(
        "doc_id", *[F.col("metrics")[c].alias(c) for c in counts], failed.alias("base_failed"), "kept", "failed")


def nearest_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector, searched among all."""
    vectors = _table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def backoff_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Log score of every document under the trigram counts of all others."""
    return score_documents(_table(spark, folder, "documents"))


def vector_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, its error, the error of all vectors with its label and a digest of the codebooks."""
    found, books = compress_vectors(_table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return found.join(by_label, F.expr("label <=> of")).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def packed_sequences_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 token ids."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer(BYTE_BPE)).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")

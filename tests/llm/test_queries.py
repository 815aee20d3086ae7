"""Clashing column names, and the corpus jobs over whole tables against plain answers."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelspark.llm import queries
from reelspark.llm.bytebpe import load_tokenizer
from reelspark.llm.mixing import curriculum, mix_sources
from reelspark.llm.sharding import shard_documents

CLASHES = ["from", "to", "earlier", "start", "before", "own", "own_id", "c", "_", "run", "rows"]
TYPES = {
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "repeated_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "secret_spans": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "token_records": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "near_duplicates": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "quality_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                     "n_repeat_words bigint, base_failed boolean, kept boolean",
    "packed_sequences": "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    "nearest_vectors": "query_id bigint, rank int, vec_id bigint, score double",
    "vector_codes": "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string",
}


@pytest.mark.parametrize("operator", [mix_sources, curriculum, shard_documents])
def test_any_further_column_name_is_kept(spark, operator):
    docs = spark.createDataFrame([(i, "s", "a b " * i) for i in range(20)], "doc_id long, source string, text string")
    named = docs.select("*", *[F.col("doc_id").alias(c) for c in CLASHES])
    rows = operator(named).collect()
    assert rows and all(r[c] == r.doc_id for r in rows for c in CLASHES)


def test_copies_go_and_further_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 7), (2, "a b c d e f", 8), (None, "x y z", 9)], "doc_id long, text string, own_id long")
    assert sorted(r.own_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()) == [7, 9]


@pytest.mark.parametrize("name", TYPES)
def test_columns_types_and_empty_tables(spark, data_root, tmp_path, name):
    folder, query = os.path.join(data_root, "sf0.001"), getattr(queries, f"{name}_query")
    found = dict(query(spark, folder).dtypes)
    assert {c: found.get(c) for c in (pair.split()[0] for pair in TYPES[name].split(", "))} == dict(p.split() for p in TYPES[name].split(", "))
    table = "embeddings" if "vector" in name else "documents"
    spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert query(spark, str(tmp_path)).count() == 0


def test_digests_of_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    library = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, start = {d: library.encode(t, add_special_tokens=False).ids for d, t in texts.items()}, 0
    check = lambda tokens: zlib.crc32(b"".join(t.to_bytes(4, "little") for t in tokens))
    for r in sorted(queries.token_records_query(spark, folder).collect()):
        assert tuple(r) == (r.doc_id, start, len(ids[r.doc_id]) + 1, check([*ids[r.doc_id], 0]))
        start += r.n_tokens
    pieces = defaultdict(list)
    for r in queries.packed_sequences_query(spark, folder).collect():
        assert r.ids_crc32 == check([*ids[r.doc_id], 2][r.start : r.start + r.length])
        pieces[r.doc_id].append(r.length)
    assert {d: sum(p) for d, p in pieces.items()} == {d: len(i) + 1 for d, i in ids.items()}
    for r in queries.shards_query(spark, folder).collect():
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode()))

"""Encoding, record files, mixing, sharding, neighbour search and the pipeline."""

from __future__ import annotations

import os
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelspark.llm.bytebpe import load_tokenizer, text_encoder
from reelspark.llm.mixing import curriculum, mix_sources
from reelspark.llm.neighbours import CollisionIndex, nearest
from reelspark.llm.records import frame, read_records, unframe, write_records
from reelspark.llm.sharding import plan_cuts, shard_documents
from reelspark.llm.storage import shared_folder
from reelspark.llm.wordbpe import WordBpe, encode_and_decode, encode_texts
from reelspark.llm.wordcache import WordCache
from tests.llm import plain

BITS = [" ", " ", "\n", "a", "A", "b's", "é", "é", "İ", "Σ", "\t", "\xa0", "\x1c", "<|endoftext|>", " the", ".", "!!", "th", "ing", "漢"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choice(BITS) for _ in range(rng.randrange(16))) for _ in range(count)] + [None, "", "x" * 700, "ab " * 5 + "y" * 500]


def test_word_bpe_equals_the_library(spark, small):
    path = tokenizer("word_bpe_49k.json")
    texts = odd_texts(3000) + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").limit(200).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    library = load_tokenizer(path)
    for row in encode_and_decode(docs, path).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_unusual_spacing_is_encoded_by_words():
    bpe = WordBpe(tokenizer("word_bpe_49k.json"))
    texts = ["  two  spaces ", "a\n\nblank line\n", "tab\tand\u2003wide", "one\x1cword", " \n"]
    want = [np.array(bpe.library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]

    class NormalizerOnly:
        normalizer = bpe.library.normalizer

    bpe.library = NormalizerOnly()
    assert encode_texts(bpe, texts, WordCache(100)) == want


def test_every_character_is_split_as_the_library_does():
    bpe = WordBpe(tokenizer("word_bpe_49k.json"))
    texts = [f"ab{chr(c)}c1{chr(c)} {chr(c)}!" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x32000 or c % 97 == 0)]
    found, want = encode_texts(bpe, texts, WordCache(10**6)), bpe.library.encode_batch(texts, add_special_tokens=False)
    wrong = [hex(ord(t[2])) for t, f, w in zip(texts, found, want, strict=True) if np.frombuffer(f, "<u4").tolist() != w.ids]
    assert wrong == []


def test_record_files_round_trip(spark):
    path, folder = tokenizer("byte_bpe_50k.json"), shared_folder(spark, "records")
    texts = odd_texts(2000)
    docs = [(i * 7 % 997, t) for i, t in enumerate(texts)]
    index = write_records(spark.createDataFrame(docs, "doc_id long, text string"), folder, text_encoder(path, end=0))
    rows = sorted(read_records(index.orderBy(F.rand(3)), folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(d for d, _ in docs)
    assert [r.start for r in rows] == np.cumsum([0, *[len(r.tokens) // 4 for r in rows]])[:-1].tolist()
    library = load_tokenizer(path)
    want = Counter((d, tuple([*library.encode(t or "", add_special_tokens=False).ids, 0])) for d, t in docs)
    assert Counter((r.doc_id, struct.unpack(f"<{len(r.tokens) // 4}I", r.tokens)) for r in rows) == want


def test_damaged_records_are_refused():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    for place in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:place] + bytes([record[place] ^ 1]) + record[place + 1 :])


def test_mix_meets_its_targets(spark):
    docs = [(i, source, "w " * (1 + i % 9)) for source, count in (("a", 30), ("b", 400), ("c", 500), (None, 70), ("big", 1000)) for i in range(count)]
    docs += [(1, "empty", None), (2, "empty", "")]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    rows = mix_sources(table).collect()
    assert len(rows) == len(docs)
    own, taken, target = Counter(), Counter(), {}
    for row in rows:
        assert row.size == len(plain.words(row.text)) and len(row.positions) <= 3
        assert all(0 <= p <= 1 for p in row.positions)
        own[row.source] += row.size
        taken[row.source] += row.size * len(row.positions)
        target[row.source] = row.target
    total, order = sum(own.values()), ["a", "b", "big", "c", "empty", None]
    weight, full = dict(zip(order, [5, 2, 1, 5, 2, 1], strict=True)), set()
    while True:
        level = (total - sum(3 * own[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and level * weight[s] > 3 * own[s]}
        if not more:
            break
        full |= more
    for source in order:
        assert target[source] == pytest.approx(3 * own[source] if source in full else level * weight[source])
        assert abs(taken[source] - target[source]) <= 9
    read = curriculum(table.drop("size")).collect()
    assert Counter((r.doc_id, r.source) for r in read) == Counter((r.doc_id, r.source) for r in rows for _ in r.positions)


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(4)
    docs = [(i, rng.choice(["copy", None, ""]) if i % 4 == 0 else "x" * rng.randrange(200) + str(i)) for i in range(4000)]
    rows = shard_documents(spark.createDataFrame(docs, "doc_id long, text string"), 10).collect()
    size, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 16
        size[row.shard] += row.size
        slots[row.shard].append(row.slot)
        of_text[row.text or ""].add(row.shard)
    assert sorted(size) == list(range(10)) and max(size.values()) < 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())


def test_cuts_reach_the_smallest_capacity():
    rng = random.Random(6)
    for _ in range(50):
        sizes = [rng.randrange(20) for _ in range(9)]
        cuts = plan_cuts(sizes, 3)
        load = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True))
        assert len(cuts) <= 2
        assert load(cuts) == min(load([a, b]) for a in range(10) for b in range(a, 10))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((10, 24))
    vectors = [(i, (centres[i % 10] + rng.standard_normal(24)).tolist()) for i in range(3000)]
    vectors += [(4000, vectors[50][1]), (4001, vectors[50][1]), (5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<double>").withColumn("rank", F.lit("clash"))
    got = defaultdict(list)
    for row in nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    ids = np.array([i for i, _ in vectors[:3002]])
    units = np.array([v for _, v in vectors[:3002]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    hits = 0
    for query in ids[ids % 50 == 0].tolist():
        score = units @ units[np.flatnonzero(ids == query)[0]]
        score[ids == query] = -2
        hits += len({i for i, _ in got[query]} & set(ids[np.lexsort((ids, -score.round(12)))[:5]].tolist())) / 5
    assert [i for i, _ in got[50]][:2] == [4000, 4001]
    assert hits / len(got) >= 0.9 and set(got) == set(ids[ids % 50 == 0].tolist())


def test_documents_without_an_id_are_deduplicated(spark, small):
    docs = [(1, "one two three four five six"), (None, "one two three four five six"), (None, "no other text is like this one"),
            (None, "no other text is like this one"), (None, "and a third text that stands alone"), (2, "")]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(docs, "doc_id long, text string"), small).collect()
    assert Counter(map(tuple, kept)) == Counter([docs[0], docs[2], docs[4], docs[5]])


def test_large_blocks_of_vectors_are_searched():
    units = np.tile([[0.6, 0.8]], (1 << 16, 1))
    assert len(CollisionIndex(units, lines=4).candidates(units[0], 400)) == len(units)


def test_vectors_without_an_id(spark):
    vectors = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [1.0, 0.1]), (None, [0.1, 1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    found = nearest(table, table, k=1).orderBy("query_id").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(1, 1, None), (2, 1, None)]


def test_pipeline_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "", "en", "src0", 0), (None, "the " + " ".join(map(str, range(99))), "en", "src0", 293)], docs.schema)
    columns, docs = docs.columns, docs.union(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert 0 < last.count() == docs.count()


def test_encoder_appends_the_end_id():
    assert text_encoder(tokenizer("byte_bpe_50k.json"), end=0)(pa.array([""])) == [b"\0" * 4]

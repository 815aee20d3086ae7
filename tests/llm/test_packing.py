"""Sequence packing: every piece is placed once, sequences are gapless and nearly full. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.llm.bytebpe import load_tokenizer
from reelspark.llm.packing import fullest, pack_documents, plan_sequences

SCHEMA = "doc_id long, text string"


def test_fullest_combination_equals_trying_all():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randrange(1, 20): rng.randrange(1, 4) for _ in range(rng.randrange(5))}
        room = rng.randrange(30)
        sums = (sum(n * k for n, k in zip(counts, ks)) for ks in product(*(range(c + 1) for c in counts.values())))
        chosen = fullest(counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in Counter(chosen).items())


def test_plan_uses_all_pieces_in_few_sequences():
    rng = random.Random(5)
    counts = Counter(min(1024, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(200_000))
    plan = plan_sequences(counts, 1024)
    used = Counter()
    for times, lengths in plan:
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] += times
    assert used == counts
    least = -(-sum(n * k for n, k in counts.items()) // 1024)
    assert sum(times for times, _ in plan) <= 1.001 * least + 1


@pytest.mark.parametrize("size", [7, 64])
def test_documents_fill_sequences(spark, size):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(6)
    texts = [None, "", "same", "same", *(" ".join(rng.choices(["one", "two", "three"], k=rng.randrange(200))) for _ in range(300))]
    docs = [(i // 2 if i else None, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(docs, SCHEMA).withColumn("length", F.lit("clash")).repartition(5)
    found = pack_documents(table, path, size).collect()
    sequences = defaultdict(list)
    for row in found:
        assert len(row.tokens) == 4 * row.length <= 4 * size
        sequences[row.sequence_id].append((row.offset, row.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= size
    library = load_tokenizer(path)
    want = Counter()
    for doc_id, text in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
        want.update((doc_id, p, a, np.array(ids[a:b], "<u4").tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.tokens)) for r in found) == want


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0

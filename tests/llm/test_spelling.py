"""Spelling variants against a plain version that tries every edit. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelspark.llm import spelling
from reelspark.llm.spelling import spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {
        a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def plain_variants(texts, shortest, least):
    count = Counter(w for t in texts for w in RUN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= shortest)
    count = {w: n for w, n in count.items() if n >= least}
    letters, forms, out = {c for w in count for c in w}, {}, []
    near = {w: sorted((one_edit(w, letters) - {w}) & count.keys(), key=lambda x: (-count[x], x)) for w in count}
    for word, others in near.items():
        if others and count[others[0]] >= 2 * count[word]:
            forms[word] = others[0]
    for word, n in count.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out.append((word, n, len(near[word]), form, count.get(form), root))
    return sorted(out)


@pytest.mark.parametrize("crowded", [False, True])
def test_equals_trying_every_edit(spark, monkeypatch, crowded):
    if crowded:  # frequent grams, lists in several blocks, many buckets
        for name, value in (("COMMON", 3), ("BLOCK_WORDS", 4), ("BUCKET_ROWS", 50)):
            monkeypatch.setattr(spelling, name, value)
    rng = random.Random(9)
    words = ["".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(1500)]
    words += [w[: (i := rng.randrange(len(w)))] + rng.choice(["", "x", "É"]) + w[i + 1 :] for w in ["variations" * 2, "Spelling", "ÿorthography"] * 60]
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)] + [None, "", "-", "long" * 200, "long" * 200 + "x", "×÷×÷× ×÷×÷×"]
    texts += texts[:20] * 2 + texts[-6:] * 3
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    found = spelling_variants(docs)
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert sorted(map(tuple, found.collect())) == plain_variants(texts, 5, 3)


def test_forms_are_followed_to_the_end(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(21)]
    roots = spelling.follow_forms(spark.createDataFrame(chain, "word string, form string"))
    assert {tuple(r) for r in roots.collect()} == {(w, "w21") for w, _ in chain}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("1 2",)], "text string").withColumn("word", F.lit(1))).count() == 0

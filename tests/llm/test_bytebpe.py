"""The byte-level encoder against the tokenizers library itself. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from reelspark.llm.bytebpe import encode_texts, known_words, load_tokenizer

PARTS = [
    "a", "b", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x85", "é", "×", "1", "2", "'s", "'t", "<|endoftext|>", "　",
    "“", "x" * 70, "!", "?)", "\x0b", "​", "ß", "ñ", "word", " of ", "€", "日本", "\U0001f600"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(path: str, texts: list[str | None]) -> list[list[int]]:
    ids, bounds = encode_texts(path, pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


def library(path: str, texts: list[str | None]) -> list[list[int]]:
    return [e.ids for e in load_tokenizer(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_mixed_texts(path):
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(20_000))]
    assert ids_of(path, texts) == library(path, texts)


def test_every_character_between_words(path):
    texts = [f"ab{chr(c)}c {chr(c)} {chr(c)}1\n{chr(c)}" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    assert ids_of(path, texts) == library(path, texts)


def test_long_texts_and_a_full_table(path, monkeypatch):
    monkeypatch.setattr("reelspark.llm.bytebpe.MOST_WORDS", 100)
    rng = random.Random(2)
    long = " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(300_000))
    texts = [long, "x", "A" * 300_000, long[::-1]]
    assert ids_of(path, texts) == library(path, texts)
    assert len(known_words(path)) > 100
    assert ids_of(path, ["one more"]) == library(path, ["one more"])
    assert len(known_words(path)) < 100


def test_no_texts(path):
    ids, bounds = encode_texts(path, pa.array([], pa.string()))
    assert len(ids) == 0 and np.array_equal(bounds, [0])

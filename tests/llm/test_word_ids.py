"""Encoding the distinct words of a bucket. The words are made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np

from panenlake.llm import word_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_the_tokenizer_holds_few_words_at_a_time(monkeypatch):
    own, held = word_ids.tokenizer(PATH), []

    class Watched:
        def encode_batch_fast(self, words, **options):
            held.append(len(words))
            return own.encode_batch_fast(words, **options)

    monkeypatch.setattr(word_ids, "tokenizer", lambda path: Watched())
    words = [f" word{i}".encode() for i in range(25_000)]
    counts, ids = word_ids._encode(PATH, words)
    expected = [own.encode(w.decode(), add_special_tokens=False).ids for w in words]
    assert max(held) <= 10_000
    assert (counts.tolist(), ids.tolist()) == ([len(i) for i in expected], [x for i in expected for x in i])
    assert [len(part) for part in word_ids._encode(PATH, [])] == [0, 0]


def test_tokens_are_counted_from_word_lists_shorter_than_the_texts(spark):
    draw = random.Random(3)
    rare = [f"word{i}" for i in range(500)]
    texts = [None, "", " ", *(" ".join(draw.choice(["often", "also", draw.choice(rare)]) for _ in range(draw.randrange(1, 90))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    counted = word_ids.counted(docs, PATH, True, "id long, tokens long")
    own = word_ids.tokenizer(PATH)
    assert {r.id: r.tokens for r in counted.collect()} == {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_places_of_texts_survive_packing():
    texts, uses = np.array([0, 0, 70_000, 5, 3, 9]), np.array([3, 1, 2])
    assert word_ids._places(word_ids._steps(texts, uses).ravel(), uses).tolist() == texts.tolist()

"""The transducer coder against the tiktoken library; the texts are made up for these tests."""

from __future__ import annotations

import base64
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from panenlake.llm import transducer
from panenlake.llm.transducer import RANK_FILE, SPLIT_PATTERN, coder, encode_and_decode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
PARTS = ["a", "B", " ", "  ", "\n", "\t", " ", "　", "é", "́", "字", "😀", "'s", "12", ".", "<|endoftext|>", "\u0085", "\x1c", "ing", "aaaa"]


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    draw = random.Random(7)
    mixed = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(20))) for _ in range(2000)]
    letters = ["".join(draw.choice("etaoinshr") for _ in range(30)) for _ in range(500)]
    return [None, "", " ", "same", "same", "a" * 5000, " \n" * 3000, "ab" * 3000, "".join(draw.choice("ab") for _ in range(200_000)), *mixed, *letters]


def test_ids_and_bytes_equal_the_librarys(spark, library):
    texts = made_up_texts()
    rows = [(None if i == 3 else i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string").repartition(3)
    found = encode_and_decode(docs, PATH).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[3 if row.doc_id is None else row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert (row.n_tokens, bytes(row.decoded)) == (len(row.ids), text.encode())
    assert encode_and_decode(docs.limit(0), PATH).count() == 0


def test_tables_that_start_anew_change_nothing(library, monkeypatch):
    monkeypatch.setattr(transducer, "MOST_STATES", 50)
    monkeypatch.setattr(transducer, "MOST_WORDS", 20)
    own = transducer.Coder(PATH, SPLIT_PATTERN)
    for text in made_up_texts()[9:800]:
        assert own.encode(text) == library.encode_ordinary(text)


def test_ids_that_are_no_text_decode_with_replacement_characters(library):
    draw, own = random.Random(2), coder(PATH)
    for _ in range(2000):
        ids = [draw.randrange(300) for _ in range(draw.randrange(12))]
        assert own.decode(ids) == library.decode_bytes(ids).decode(errors="replace")


def test_a_word_met_often_is_encoded_once(library, monkeypatch):
    own, asked = transducer.Coder(PATH, SPLIT_PATTERN), []
    encode = own._transducer.encode
    monkeypatch.setattr(own._transducer, "encode", lambda word: asked.append(word) or encode(word))
    texts = [" often, often. often", None, "", "often often!"]
    at, ids, decoded = own.code(pa.array(texts))
    assert len(asked) == len(set(asked)) and asked.count(b" often") == 1
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode_ordinary(t or "") for t in texts]
    assert decoded == [(t or "").encode() for t in texts]


def test_a_full_table_keeps_the_states_it_has(library, monkeypatch):
    monkeypatch.setattr(transducer, "MOST_STATES", 20)
    own = transducer.Coder(PATH, SPLIT_PATTERN)._transducer
    first = own._start
    for word in ["interesting", "international", "little", "tables"] * 4:
        assert own.encode(word.encode()) == library.encode_ordinary(word)
    assert own._start is first and own._missed > 0 and len(own._states) == 20


def test_words_that_need_no_new_moves_are_read_together(library, monkeypatch):
    own, draw = transducer.Coder(PATH, SPLIT_PATTERN), random.Random(3)
    words = ["".join(draw.choice("etaoinshré") for _ in range(30)) for _ in range(200)]
    own.code(pa.array(words))
    monkeypatch.setattr(own._transducer, "encode", lambda word: pytest.fail(f"{word} was read by itself"))
    begun = [word[:n] for word in words for n in range(31)]
    at, ids, decoded = own.code(pa.array(begun))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode_ordinary(t) for t in begun]
    assert decoded == [t.encode() for t in begun]

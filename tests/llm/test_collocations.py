"""Collocations against a brute-force version; the texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from panenlake.llm import collocations as module
from panenlake.llm.collocations import collocations


def phrase_counts(docs):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            counts[lang].update(words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return counts, total


def by_brute_force(docs, least, covered, top):
    (counts, total), rows = phrase_counts(docs), []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and p in (q[:2], q[1:]) for q, b in found.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top])]
    return sorted(rows)


def made_up_docs():
    draw = random.Random(5)
    words = ["a", "B", "b", "new", "York", "é", "É", "字", "x\x1cy", "no break", "the", "of"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", ",", "!?", "\r\n"]
    docs = [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(60)))) for _ in range(150)]
    same = "a very common phrase of words"
    return docs + [("en", same)] * 40 + [("en", None), (None, ""), ("xx", "alone"), ("en", "word " * 3000), ("de", " ".join(f"w{i % 700}" for i in range(20_000)))]


@pytest.mark.parametrize("task,container,piece", [(1 << 19, 1 << 14, 1 << 18), (300, 20, 97)])
def test_tries_lose_no_phrase_however_often_they_spill(monkeypatch, task, container, piece):
    for name, value in (("TASK", task), ("CONTAINER", container), ("SLICE", piece)):
        monkeypatch.setattr(module, name, value)
    docs = [(lang or "und", text) for lang, text in made_up_docs() if text is not None]
    every_pair = np.full((2, 8192), 255, np.uint8)
    held, runs = Counter(), 0
    for pairs in (None, every_pair):
        batch = pa.RecordBatch.from_pydict({"lang": [lang for lang, _ in docs], "text": [text for _, text in docs]})
        for run in module._count(iter([batch]), pairs):
            runs += 1
            for row in run.to_pylist():
                held[row["lang"], *(row["head"] + " " + (row["last"] or "")).split(" ")] += row["n"]
    assert (runs > 100) == (task < 1000)
    expected = Counter()
    for lang, f in phrase_counts(docs)[0].items():
        expected.update({(lang, *p, *([""] if len(p) == 1 else [])): n for p, n in f.items()})
    assert held == expected


def test_equals_brute_force(spark):
    docs = [(t, lang, 1, "x") for lang, t in made_up_docs()]
    rows = spark.createDataFrame(docs, "text string, lang string, n int, head string").repartition(3)
    found = sorted(map(tuple, collocations(rows, least=10, covered=50, top=25).collect()))
    assert found == by_brute_force(made_up_docs(), 10, 50, 25)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0

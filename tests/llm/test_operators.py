"""Each operator against a brute-force version or an exact round trip, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import drop_leaks, keep_good, keep_one_of_similar
from panenlake.llm import simple8b
from panenlake.llm.bpe import encode_and_decode
from panenlake.llm.components import components
from panenlake.llm.id_files import read_ids, write_ids
from panenlake.llm.leaks import edits_within, find_leaks
from panenlake.llm.passages import remove_repeated_passages
from panenlake.llm.private_data import find_private_data, mask_private_data
from panenlake.llm.quality import quality_rules
from panenlake.llm.similar import similar_documents
from panenlake.llm.threads import link_quotations
from panenlake.llm.token_counts import commit_batch, count_tokens, token_totals
from panenlake.llm.toxicity import score_toxicity, train

DOCS = "doc_id long, text string, block string, rows long, row string, size int"


def docs_of(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in zip(ids, texts)], DOCS)


def words(n, seed, of=5000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(of)}" for _ in range(n)]


def odd_texts():
    shared, near = words(60, 1), words(200, 2)
    changed = near[:100] + ["new"] + near[101:]
    return [
        None, "", "  \n\t ", "one", "one", "two words", "Two Words", " ".join(near), " ".join(near), " ".join(changed).upper(),
        " ".join(words(50, 3) + shared + words(40, 4)), "\n".join(words(30, 5) + shared), " ".join(shared + shared), "x " * 300,
        " ".join(words(6000, 6)), "é  b  c <|endoftext|>  d́", "a" * 5000,
    ]


def found_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_simple8b_returns_what_it_packed():
    draw = np.random.default_rng(1)
    for values in ([], [0], [2**64 - 1, 15 << 60, 3, 2**63], [0] * 3000, draw.integers(0, 49_000, 5000), [1 << int(b) for b in draw.integers(0, 64, 4000)]):
        values = np.array([int(v) for v in values], dtype=np.uint64)
        assert simple8b.decode(simple8b.encode(values)).tolist() == values.tolist()
    with pytest.raises(ValueError):
        simple8b.decode(b"0" * 16)


def test_ids_and_text_equal_the_tokenizers_own(spark, tmp_path):
    from tokenizers import Tokenizer

    draw, parts = random.Random(3), ["a", "B", " ", "  ", "\n", "\t", " ", "　", "é", "́", "字", "😀", "'s", "12", ".", "<|endoftext|>", "\u0085", "Σ", "word"]
    texts = odd_texts() + ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(400)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    for row in encode_and_decode(docs_of(spark, texts).repartition(3), path).collect():
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), own.decode(ids, skip_special_tokens=False))

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, start = Tokenizer.from_file(path), 0
    write_ids(docs_of(spark, texts).repartition(3), path, str(tmp_path / "ids"))
    for row in sorted(read_ids(spark, str(tmp_path / "ids")).collect()):
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.ids, row.start) == (ids, start)
        start += len(ids)


def test_passages_that_occur_twice_go(spark):
    texts, counts = odd_texts(), Counter()
    for text in texts:
        own = found_words(text)
        counts.update(tuple(own[i : i + 35]) for i in range(len(own) - 34))
    for row in remove_repeated_passages(docs_of(spark, texts)).collect():
        own = found_words(texts[row.doc_id])
        gone = {k for i in range(len(own) - 34) if counts[tuple(own[i : i + 35])] > 1 for k in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)
    short = remove_repeated_passages(docs_of(spark, ["a b", None])).collect()
    assert sorted(r.n_removed for r in short) == [0, 0]


def test_similar_documents_share_a_component(spark):
    # Families whose members change more and more words, beside unrelated texts that share one passage.
    texts = odd_texts()
    for family in range(6):
        base = words(150, 50 + family)
        for changes in range(0, 12, 2):
            texts.append(" ".join(base[:changes] + [f"n{family}{changes}{k}" for k in range(changes)] + base[2 * changes :]))
    sets = []
    for text in texts:
        own = found_words((text or "").lower())
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = similar_documents(docs_of(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (5, 5), (31, 30)], "a long, b long")
    assert dict(components(links).collect()) == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_leaks_are_found_with_small_edits_only(spark):
    item, noise = words(40, 7), words(300, 8)
    edited = item[:10] + ["changed"] + item[12:30] + ["added"] + item[30:]
    texts = [" ".join(noise + item + noise), " ".join(noise + edited), " ".join(noise), " ".join(item[:20] + noise), None, ""]
    bench = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None), (5, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(docs_of(spark, texts), bench).collect()}
    assert found == {(0, 5): 0, (1, 5): 3}
    assert find_leaks(docs_of(spark, texts), bench.limit(0)).collect() == []


def test_no_leak_is_missed_at_the_accepted_edit_rate(spark):
    draw, items, texts = random.Random(9), [words(n, 600 + n) for n in range(9, 60)], []
    for item in items:
        for _ in range(6):
            own = list(item)
            for _ in range(len(item) // 5 + draw.randrange(2)):
                at = draw.randrange(len(own))
                own[at : at + 1] = draw.choice([["new"], [], [own[at], "new"]])
            texts.append(" ".join(words(20, len(texts)) + own + words(20, len(texts) + 1000)))
    code = {w: i for i, w in enumerate({w for t in [*items, *map(str.split, texts)] for w in t})}
    coded = [np.array([code[w] for w in t.split()]) for t in texts]
    edits = {(d, i): edits_within(np.array([code[w] for w in item]), coded[d]) for i, item in enumerate(items) for d in range(6 * i, 6 * i + 6)}
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(docs_of(spark, texts), bench).collect()}
    assert found == {(d, i): n for (d, i), n in edits.items() if n <= len(items[i]) // 5}


def test_short_items_match_word_for_word(spark):
    # Made-up items of four to eight words, each once whole and once with a changed word.
    items = {n: words(n, 900 + n) for n in range(4, 9)}
    texts = [" ".join(words(20, n) + own + words(20, 50 + n)) for n, own in items.items()]
    texts += [" ".join(words(20, n) + own[:2] + ["changed"] + own[3:] + words(20, 50 + n)) for n, own in items.items()]
    bench = spark.createDataFrame([(n, " ".join(own)) for n, own in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in find_leaks(docs_of(spark, texts), bench).collect()}
    assert found == {(n - 4, n, 0) for n in range(5, 9)}


def test_leaks_cut_off_by_the_edge_of_a_document(spark):
    item, noise = words(40, 7), words(30, 8)
    texts = [" ".join(noise), " ".join(item[3:] + noise), "", " ".join(noise + item[:-3]), " ".join(item[8:]), " ".join(item[9:])]
    bench = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.edits for r in find_leaks(docs_of(spark, texts).coalesce(1), bench).collect()}
    assert found == {1: 3, 3: 3, 4: 8}


def test_edit_distance_equals_the_table_method():
    draw = random.Random(2)
    for _ in range(500):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(low, 10))] for low in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert edits_within(np.array(a), np.array(b)) == min(row)


def test_quality_counts_and_verdict(spark):
    texts = odd_texts() + ["the cat sat on the mat and it was a good day for all of us\nyes it was", "BUY!!! NOW!!! " * 9, "a # b # c $ d % e & f * g | h < i > j"]
    for row in quality_rules(docs_of(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        own = found_words(text)
        grams = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        again = {k for i in range(len(own) - 4) if grams[tuple(own[i : i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if found_words(x)]
        assert tuple(row)[1:6] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(own) < 10 or 100 * len(again) > 20 * len(own))
    kept = {r.doc_id for r in quality_rules(docs_of(spark, texts)).where("kept").collect()}
    assert len(texts) - 3 in kept and not kept & {0, 1, 13, len(texts) - 2, len(texts) - 1}


def test_texts_in_other_scripts_are_not_judged_by_latin_stop_words(spark):
    draw, kept = random.Random(5), {}
    letters = {"Latin": "abcdefghij", "Cyrillic": "абвгдежзик", "Greek": "αβγδεζηθικ", "Arabic": "ابتثجحخدذر", "Devanagari": "कखगघचछिीुे", "Hangul": "가나다라마바사아자차"}
    for script, own in letters.items():
        text = " ".join("".join(draw.choice(own) for _ in range(6)) for _ in range(80))
        kept[script] = quality_rules(docs_of(spark, [text])).first().kept
    assert kept == {script: script != "Latin" for script in letters}


def test_long_runs_of_hyphens_take_linear_time(spark):
    # Made-up texts. With a search from every hyphen, this would take hours.
    found = find_private_data(docs_of(spark, ["-" * 1_000_000, "a-" * 500_000, "mail: ab12cd34ef"])).collect()
    assert [r.found for r in found] == [[], [], []]


def test_private_data_by_form_and_by_pattern(spark):
    # All data below are made up.
    seeds = [f"please write to contact: user{i}@mail.example today" for i in range(8)]
    texts = seeds + ["contact: ab12cd34ef is new", "room ab12cd34ef is not", "ip 10.0.0.300 and 10.0.0.30.5", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
                     "+1 (555) 010-9999 é +12", None, "a@b.c@d.e", "1" * 3000]
    found = {r.doc_id: [(s.kind, s.value) for s in r.found] for r in find_private_data(docs_of(spark, texts)).collect()}
    assert found[8] == [("other", "ab12cd34ef")] and found[9] == []
    assert found[10] == [("ip", "10.0.0.30")] and found[11] == [("card", "4111 1111 1111 1111")]
    assert found[12] == [("phone", "+1 (555) 010-9999")] and found[13] == [] and found[14] == [("email", "a@b.c")] and found[15] == []
    masked = {r.doc_id: r.text for r in mask_private_data(docs_of(spark, texts)).collect()}
    assert masked[0] == "please write to contact: <email> today" and masked[12] == "<phone> é +12" and masked[13] is None


def test_toxic_sentences_are_learned_from_document_labels(spark):
    draw = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        lines = [" ".join(words(8, 1000 * i + k, 300)) + "." for k in range(6)]
        if i % 4 == 0:
            lines[draw.randrange(6)] = "you " + draw.choice(["vile", "rotten"]) + "ly thing."
        texts.append(" ".join(lines))
        labels.append((i, int(i % 4 == 0)))
    docs = docs_of(spark, texts + [None, ""])
    model = train(docs, spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, toxic int"))
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all((rows[i].score >= 0.5) == bool(toxic) for i, toxic in labels if i % 5 == 0)
    assert all("thing" in s.sentence for i, _ in labels for s in rows[i].offending) and rows[400].score == rows[401].score == 0
    assert train(docs, spark.createDataFrame([], "doc_id long, toxic int"))[0].sum() == 0


def test_replies_follow_what_they_quote(spark):
    # A made-up exchange.
    texts = ["Shall we meet?\n\nI bring tea.", "> Shall  we meet?\nYes.\n> I bring tea.\nGood.", ">> shall we meet?\n> Yes.\n\nFine.", "Other.", None, "> Unknown words\nHm."]
    messages = spark.createDataFrame([(i, "user", t) for i, t in enumerate(texts)], "message_id long, role string, text string")
    found = [(r.conversation_id, r.depth, r.message_id, r.text) for r in link_quotations(messages).collect()]
    assert sorted(found) == [(0, 0, 0, "Shall we meet?\n\nI bring tea."), (0, 1, 1, "Yes.\n\nGood."), (0, 2, 2, "Fine."), (3, 0, 3, "Other."), (4, 0, 4, ""), (5, 0, 5, "Hm.")]


def test_replies_stay_in_their_conversation_when_passages_repeat(spark):
    # Made-up exchanges that begin alike and thank alike, written in turn.
    n, texts = 12, {}
    for c in range(n):
        texts[c] = f"Hello.\n\nQuestion {c}?"
        texts[n + c] = f"> Hello.\n>\n> Question {c}?\n\nThanks."
        texts[2 * n + c] = f"> Thanks.\n>\n>> Hello.\n>>\n>> Question {c}?\n\nBye."
    # These quote only what all conversations hold: the latest message before them that wrote it is meant.
    texts |= {100: "Hello.", 101: "> Hello.\nHi.", 102: "Hello.", 103: "> Hello.\nHi."}
    # Two passages that several wrote, but only one message wrote both.
    texts |= {200: "Red.\n\nMiddle.\n\nBlue.", 201: "Red.", 202: "Blue.", 203: "> Red.\n\nYes.\n\n> Blue.\n\nNo."}
    messages = spark.createDataFrame(list(texts.items()), "message_id long, text string")
    parents = {r.message_id: r.parent_id for r in link_quotations(messages).collect()}
    expected = {i: None if i < n else i - n for i in range(3 * n)} | {100: None, 101: 100, 102: None, 103: 102, 200: None, 201: None, 202: None, 203: 200}
    assert parents == expected


@pytest.mark.parametrize("n", [13, 1000])
def test_the_only_writer_of_all_quoted_passages_is_found_among_many_of_each(spark, n):
    # Made-up messages: one wrote both passages, with another between them, and many wrote one each.
    texts = ["Red.\n\nMiddle.\n\nBlue."] + ["Red.", "Blue."] * n + ["> Red.\n\nYes.\n\n> Blue.\n\nNo."]
    messages = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    parents = {r.message_id: r.parent_id for r in link_quotations(messages).collect()}
    assert parents == {i: None for i in range(2 * n + 1)} | {2 * n + 1: 0}


def test_token_counts_equal_the_tokenizers_own(spark):
    from tokenizers import Tokenizer

    for name, spaces in (("byte_bpe_50k", True), ("word_bpe_49k", False)):
        path, texts = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), odd_texts() + [" ".join(f"n{i}" for i in range(40_000))]
        own = Tokenizer.from_file(path)
        docs = spark.createDataFrame([(i, t, "web", None) for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
        found = {r.doc_id: r.tokens for r in count_tokens(docs, path, "v1", spaces).collect()}
        assert found == {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
        assert count_tokens(docs.limit(0), path, "v1", spaces).count() == 0


def test_token_totals_count_each_batch_once(spark, tmp_path):
    def changes(*rows):
        return spark.createDataFrame(rows, "change string, source string, lang string, tokenizer string, tokens long, old_tokens long")

    folder = str(tmp_path / "totals")
    commit_batch(changes(("insert", "a", "en", "v1", 10, None), ("insert", None, "en", "v1", 5, None), ("insert", "b", "en", "v1", 4, None)), folder, 1)
    for _ in range(2):
        commit_batch(changes(("revise", "a", "en", "v1", 12, 10), ("delete", "b", "en", "v1", 4, None), ("other", "a", "en", "v1", 99, 1)), folder, 2)
    assert {tuple(r) for r in token_totals(spark, folder).collect()} == {(None, "en", "v1", 1, 5), ("a", "en", "v1", 1, 12)}


def test_empty_tables_and_repeated_ids(spark):
    none, path = docs_of(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    operators = [quality_rules, similar_documents, remove_repeated_passages, find_private_data, lambda d: encode_and_decode(d, path)]
    for operator in operators:
        assert operator(none).count() == 0
        assert operator(docs_of(spark, ["one two", "one two", "three", None], [1, 1, 1, None])).count() == 4


def test_leaks_go_by_row_where_ids_are_null_or_repeat(spark, tmp_path):
    item = words(40, 7)
    spark.createDataFrame([(5, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaked, clean = " ".join(words(30, 8) + item), " ".join(words(60, 9))
    rows = [(None, leaked), (None, clean), (1, leaked), (1, clean)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted((r.doc_id or 0, r.text) for r in drop_leaks(spark, docs, str(tmp_path)).collect()) == [(0, clean), (1, clean)]


def test_corpus_stages_with_null_and_repeated_ids(spark):
    good = [f"the {' '.join(words(30, 70 + i))} and of to be with that have" for i in range(4)]
    rows = [(None, good[0]), (None, good[1]), (3, good[2]), (3, good[2]), (2, good[2] + " it"), (5, good[3]), (5, "bad"), (None, "bad")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = keep_good(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, t) for i, t in rows if t != "bad")
    left = keep_one_of_similar(spark, kept, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(0, good[0]), (0, good[1]), (2, good[2] + " it"), (5, good[3])])
    assert keep_one_of_similar(spark, docs.where("doc_id = 3"), "").count() == 1

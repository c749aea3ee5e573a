"""Operators on single texts: licence notices, token ids, benchmark passages, languages."""

from __future__ import annotations

import os
import random
import re

import pytest
import tiktoken

from regaudit.llm import byte_bpe, decontaminate, language_id, licence_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_licence_notices(docs):
    # texts made up for the test
    rows = [(1, "Released under the MIT License."), (2, "cc BY-nc, and CC by/NC again"), (3, None), (4, ""),
            (5, "under the mit"), (6, "Apache License, Version 2.0; under the under the MIT license"),
            (7, "éapache license version 2"), (8, "GNU General Public License, version 3"), (8, "none")]
    found = licence_scan.licence_report(docs(rows)).collect()
    assert len(found) == len(rows)
    found = {r["doc_id"]: r for r in found if r["doc_id"] != 8}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["base_labels"]) == (1, 1, "mit")
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"]) == (2, 0, 4)
    assert [found[i]["n_base"] for i in (3, 4, 5, 7)] == [0] * 4 and found[3]["first_word"] is None
    assert (found[6]["labels"], found[6]["last_word"]) == ("apache-2,mit", 7)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_standard_gpl_headers(docs):
    header = ("# This program is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation, either version {} of the License, or\n"
              "# (at your option) any later version.\n")
    rows = [(2, "x = 1\n" + header.format(2)), (3, header.format(3)), (4, header.format(3).replace("General", "Lesser General")),
            (5, "the Free Software Foundation, either version 3 of the License; GNU General Public License")]
    found = by_id(licence_scan.licence_report(docs(rows)))
    assert {i: r["labels"] for i, r in found.items()} == {2: "gpl-2", 3: "gpl-3", 4: "", 5: ""}
    assert found[3]["score"] == 1 and found[3]["n_base"] == 0


def test_token_ids_equal_the_rank_files_own_encoding(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    with open(path, "rb") as lines:
        tokens = byte_bpe.read_ranks(lines.readlines())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                            mergeable_ranks={t: i for i, t in enumerate(tokens)})
    random.seed(3)
    parts = ["a", "ab", "é", "你", "👍🏽", "'s", "'re", "'", " ", "  ", "\n", "\t", "12", "-=", "<|endoftext|>"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " ", "x" * 200_000, "word " * 50_000]
    coded = byte_bpe.encode(docs(list(enumerate(texts))), path, keep_text=True)
    rows = coded.withColumn("back", byte_bpe.decode(coded["ids"], byte_bpe.RANKS)).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == own.encode_ordinary(text)
        assert bytes(r["back"]) == text.encode()
        assert len(r["ends"]) == len(r["ids"]) and (not text or r["ends"][-1] == len(text))


def test_benchmark_passages(spark, docs):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(7, item), (8, "Über Straße"), (9, None), (9, "?!"), (None, "lost")],
                                  "item_id long, text string")
    rows = [(1, f"x {item.upper()}! y"), (2, item.replace("six", "6")), (3, "die Über--STRAßE,"), (4, None),
            (5, "")]
    found = by_id(decontaminate.contamination_report(docs(rows), items))
    assert [found[i]["n_hit"] for i in range(1, 6)] == [12, 0, 2, 0, 0]
    assert [found[i]["n_words"] for i in range(1, 6)] == [14, 12, 3, 0, 0]
    passage = by_id(decontaminate.find_passages(docs(rows), items))[1]["passages"][0]
    assert rows[0][1][passage["start"]:passage["end"]] == item.upper()
    assert by_id(decontaminate.contamination_report(docs(rows), items.limit(0)))[1]["n_hit"] == 0


def test_benchmark_passages_in_blocks_match_all_windows(spark, docs, monkeypatch):
    random.seed(9)
    vocabulary = [f"w{i}" for i in range(60)] + ["Äh", "ok"]
    items = [(i % 35, " ".join(random.choices(vocabulary, k=random.choice([1, 3, 9, 10, 14, 40]))))
             for i in range(40)] + [(50, "so " * 30), (51, "a b " * 12)]
    rows = [(5, "so " * 25 + "x a " + "b a " * 9)]
    for i in range(150):
        text = random.choices(vocabulary, k=random.randint(0, 40))
        for _ in range(random.randint(0, 3)):
            own = random.choice(items)[1].split()
            a = random.randrange(len(own))
            text += own[a:a + random.randint(5, 30)] + random.choices(vocabulary, k=random.randint(0, 3))
        rows.append((i % 140, " - ".join(text)))
    windows = {(item, tuple(w[k:k + 10])) for item, text in items for w in [words(text)]
               for k in range(max(1, len(w) - 9))}
    expected = []
    for doc, text in rows:
        own, hit, found = words(text), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if own[k] == window[0] and tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        expected.append((doc, len(own), len(hit), len(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for most in (decontaminate.BLOCK_BYTES, 1500):
        monkeypatch.setattr(decontaminate.item_blocks, "__defaults__", (most,))
        found = decontaminate.contamination_report(docs(rows), table).collect()
        assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["n_items"]) for r in found) == sorted(expected)


def test_languages(spark):
    vocabulary = {"aa": "the and of with from", "bb": "der und die mit für"}
    random.seed(5)
    rows = [(i, " ".join(random.choices(vocabulary[lang].split(), k=20)), lang)
            for i in range(200) for lang in [random.choice(["aa", "bb"])]]
    odd = [(1000, None, "aa"), (1001, "12 !!", "bb"), (1002, "the and of", None)]
    found = by_id(language_id.language_report(
        spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")))
    held = [(found[i]["lang_pred"], lang) for i, _, lang in rows if found[i]["held_out"]]
    assert held and all(a == b for a, b in held)
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und", "und", "aa"]
    unlabelled = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert by_id(language_id.language_report(unlabelled))[1]["lang_pred"] == "und"


@pytest.mark.parametrize("scan", [licence_scan.licence_report, byte_bpe.round_trip])
def test_no_texts(docs, scan):
    assert scan(docs([])).count() == 0

"""The stages of the corpus pipeline; all documents are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a table of documents from (doc_id, text, lang, source) rows."""
    return lambda rows: spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], COLUMNS)


def sources(df):
    return sorted(r["source"] for r in df.collect())


def test_short_benchmark_items_drop_only_their_own_texts(spark, documents, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "Paris"), (2, item), (2, "blue whale"), (3, None)], "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "We went to Paris by train.", None, "clean"), (2, "Paris!", None, "answer"),
            (3, f"so {item} and much more " + "text " * 40, None, "window"), (4, None, None, "null"),
            (None, "A blue whale is large", None, "no id"), (6, "the blue whale", None, "mostly"),
            (7, "Paris " * 12 + "text " * 20, None, "repeated word")]
    kept = corpus_pipeline.drop_benchmark_texts(spark, documents(rows), str(tmp_path))
    assert kept.columns == documents(rows).columns
    assert sources(kept) == ["clean", "no id", "null", "repeated word"]


def test_documents_stay_when_no_language_can_be_learned(spark, documents):
    rows = [(1, "some text", None, "latin"), (2, "12 !!", None, "digits"), (3, "你好", None, "han"),
            (4, None, "en", "null"), (None, "é", None, "no id")]
    kept = corpus_pipeline.keep_known_languages(spark, documents(rows), "")
    assert sources(kept) == ["han", "latin", "no id"]


def test_missing_and_repeated_ids_are_documents_of_their_own(spark, documents):
    english, german = "the house and the garden of the king ", "das haus und der garten des königs "
    rows = [(i, (english, german)[i % 2] + f"number {i} " * 3, ("en", "de")[i % 2], f"s{i}") for i in range(40)]
    rows += [(None, english * 2, "en", "null a"), (None, german * 2, None, "null b"),
             (7, english + "again", "en", "again a"), (7, german + "nochmal", "de", "again b")]
    docs = documents(rows)
    assert sources(corpus_pipeline.keep_known_languages(spark, docs, "")) == sorted(r[3] for r in rows)
    without_ids = documents([(None, *r[1:]) for r in rows])
    assert sources(corpus_pipeline.keep_known_languages(spark, without_ids, "")) == sorted(r[3] for r in rows)

    rows = [(5, "a\nb\nc\nd", None, "first"), (5, "x\na\nb\nc", None, "second"), (None, "a\nb\nc\ny", None, "null"),
            (None, "z", None, "other null"), (9, "a\nb\nc", None, "gone")]
    left = {r["source"]: (r["doc_id"], r["text"], r["n_chars"])
            for r in corpus_pipeline.drop_repeated_lines(spark, documents(rows), "").collect()}
    assert left.pop("null") == (None, "y", 1) and left.pop("other null") == (None, "z", 1)
    # which of two rows with one id comes first is open, but only one of them keeps the passage
    assert sorted(left) == ["first", "second"]
    assert sorted(text for _, text, _ in left.values()) in (["a\nb\nc\nd", "x"], ["d", "x\na\nb\nc"])

    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, long, None, "null copy"), (5, "one text", None, "a"), (5, "another text", None, "b"),
            (8, long, None, "copy"), (3, long + " more", None, "smallest"), (None, "third text", None, "c"),
            (None, None, None, "no text")]
    assert sources(corpus_pipeline.drop_near_duplicates(spark, documents(rows), "")) == [
        "a", "b", "c", "no text", "smallest"]


def test_all_stages(spark, tmp_path):
    """Copies, repeated lines and benchmark texts go; columns named like internal ones do no harm."""
    random.seed(2)
    vocabulary = {"en": "the house and garden of a king with many old trees near water".split(),
                  "de": "das haus und der garten des königs mit vielen alten bäumen am wasser".split()}
    text = lambda lang, n=60: " ".join(random.choices(vocabulary[lang], k=n))
    rows = [(i, text(lang), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    item, lines = text("en", 20), "\n".join(text("en", 9) for _ in range(4))
    rows += [(100, rows[0][1], "en"), (101, text("de") + " " + item, "de"), (102, "12 !!", None),
             (103, lines + "\n" + text("en"), "en"), (104, lines + "\nthe house of the king", "en"), (None, None, "en")]
    clashing = "doc_id long, text string, lang string, score int, key int, row int, document int, label string"
    spark.createDataFrame([(*r, 1, 2, 3, 4, "x") for r in rows], clashing) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "score", "key", "row", "document", "label"]
        assert {tuple(r)[3:] for r in docs.collect()} == {(1, 2, 3, 4, "x")}
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(60), 103, 104}
    assert all(r["decodes"] and r["n_tokens"] == len(r["ids"]) > 0 for r in found.values())
    assert found[104]["n_tokens"] < 12

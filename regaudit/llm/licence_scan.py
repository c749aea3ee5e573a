"""Licence notices in texts, found through a positional index of rare words.

Every template is a licence notice as words, with key phrases that a text must
hold at the right places. The corpus itself says which licence words are rare: a
first pass counts in how many texts each template word occurs. The rarest words of
a template are its entries in the index, with the places they have in the template. A
second pass looks up where a text holds them. Each word's places tell where the template
would begin; only beginnings on which all its words agree are left. There the key phrases
are verified, and the score is how much of the template, weighted by rarity, stands at
the expected places.

Both passes are array expressions over each text; only the word counts, one row
per template word, are shuffled or reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RARE_WORDS = 3  # index entries of a template, or fewer if its key phrases have fewer words
# Words are digits, letters and everything beyond ASCII; A-Z become lower case.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


@dataclass(frozen=True)
class Template:
    """A licence notice. ``keys`` must all be present; the rest only adds to the score."""

    label: str
    text: str
    keys: tuple[str, ...]
    base: bool = False


def _phrase(label: str, text: str) -> Template:
    return Template(label, text, (text,), base=True)


TEMPLATES = (
    _phrase("mit", "under the mit license"),
    _phrase("apache-2", "apache license version 2"),
    _phrase("cc-by-nc", "cc by nc"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software and associated documentation files",
             ("permission is hereby granted free of charge",)),
    Template("gpl-3", "licensed under the gnu general public license version 3",
             ("gnu general public license version 3",)),
    Template("gpl-2", "licensed under the gnu general public license version 2",
             ("gnu general public license version 2",)),
    *(Template(f"gpl-{version}", "this program is free software you can redistribute it and or modify it "
               "under the terms of the gnu general public license as published by the free software "
               f"foundation either version {version} of the license or at your option any later version",
               ("gnu general public license as published by the free software foundation",
                f"either version {version} of the license"))
      for version in (2, 3)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
             "are permitted provided that the following conditions are met",
             ("redistribution and use in source and binary forms",)),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             ("permission to use copy modify", "distribute this software for any purpose")),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license",
             ("creative commons attribution 4 0 international",)),
)


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; a null text has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + BETWEEN,
                        UPPER.lower() + " " * len(BETWEEN))
    return F.array_remove(F.split(plain, " +"), "")


def word_weights(texts: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of every template word over all texts."""
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    # One row per template word: the vocabulary bounds the result, not the corpus.
    rows = texts.select(F.explode(F.concat(
        F.array(F.lit("")), F.array_intersect(words_of(F.col("text")),
                                              F.array(*map(F.lit, vocabulary))))).alias("word")) \
        .groupBy("word").count().collect()
    found = {r["word"]: r["count"] for r in rows}
    total = found.get("", 0)
    return {w: math.log((1 + total) / (1 + found.get(w, 0))) + 1e-6 for w in vocabulary}


def _find(words: list[str], part: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i:i + len(part)] == part)


def _index(templates: tuple[Template, ...], weights: dict[str, float]) -> Column:
    """The index as an array of structs, one per template."""
    entries = []
    for t in templates:
        words = t.text.split()
        total = sum(weights[w] for w in words)
        keys = [k.split() for k in t.keys]
        # Index words come from key phrases, so every text that matches holds all of them.
        places = {w: _find(words, k) + k.index(w) for k in keys for w in k}
        rare = sorted(places, key=lambda w: -weights[w])[:RARE_WORDS]
        entries.append(F.struct(
            F.array(*[F.struct(F.lit(w).alias("word"), F.lit(places[w]).alias("place"))
                      for w in rare]).alias("rare"),
            F.lit(t.label).alias("label"), F.lit(t.base).alias("base"),
            F.array(*[F.struct(F.lit(_find(words, k)).alias("at"),
                               F.array(*map(F.lit, k)).alias("words")) for k in keys]).alias("keys"),
            F.array(*[F.struct(F.lit(w).alias("word"), F.lit(weights[w] / total).alias("weight"))
                      for w in words]).alias("words")))
    return F.array(*entries)


def scan_licences(texts: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence notices of every text.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``notices``, an array
    of (label, base, start, score): the word, counted from 0, at which the template
    begins, and the weighted share of its words found in place. ``start`` is below
    0 where a text begins inside a template. Null and empty texts have no words and
    no notices; repeated rows are scanned each on their own.
    """
    index = _index(templates, word_weights(texts, templates))
    rarest = F.array_distinct(F.transform(index, lambda t: t["rare"][0]["word"]))
    rare = F.array_distinct(F.flatten(F.transform(index, lambda t: t["rare"]["word"])))
    words = texts.select("doc_id", words_of(F.col("text")).alias("words"))
    spotted = words.select(
        "doc_id", "words",
        F.when(F.arrays_overlap("words", rarest), F.filter(
            F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
            lambda x: F.array_contains(rare, x["word"]))).alias("spots"))

    def stands(start: Column, key: Column) -> Column:
        first = start + key["at"] + 1
        return (first >= 1) & (F.slice("words", F.greatest(first, F.lit(1)), F.size(key["words"]))
                               == key["words"])

    def starts(t: Column) -> Column:
        """Where the template would begin by all of its index words."""
        by_word = F.transform(t["rare"], lambda r: F.transform(
            F.filter("spots", lambda s: s["word"] == r["word"]), lambda s: s["at"] - r["place"]))
        return F.aggregate(by_word, by_word[0], F.array_intersect)

    def placed(start: Column, t: Column) -> Column:
        share = F.aggregate(
            F.transform(t["words"], lambda w, i: F.when(
                F.get("words", start + i) == w["word"], w["weight"]).otherwise(0.0)),
            F.lit(0.0), lambda a, b: a + b)
        return F.struct(t["label"].alias("label"), t["base"].alias("base"), start.alias("start"),
                        F.least(F.round(share, 6), F.lit(1.0)).alias("score"))

    notices = F.when(F.col("spots").isNotNull(), F.flatten(F.transform(index, lambda t: F.transform(
        F.filter(starts(t), lambda start: F.forall(t["keys"], lambda k: stands(start, k))),
        lambda start: placed(start, t)))))
    return spotted.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.coalesce(notices, F.array().cast(
            "array<struct<label:string,base:boolean,start:int,score:double>>")).alias("notices"))


def licence_report(texts: DataFrame) -> DataFrame:
    """One row per text: its word count, where base notices stand, all labels and the best score."""
    found = scan_licences(texts)
    starts = F.transform(F.filter("notices", lambda n: n["base"]), lambda n: n["start"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(F.filter("notices", lambda n: n["base"])).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0))
        .alias("score"))

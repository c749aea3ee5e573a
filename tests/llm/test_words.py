"""Operators on the words of texts: periodic runs, spelling variants and toxicity.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from regaudit.llm import spelling, toxicity, word_runs


def runs_of(words):
    """(start, length, period) of every run, found by trying all periods at all places."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > at and end + p - at >= max(12, 2 * p):
                found.setdefault((at, end + p - at), p)
            at = max(end, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs(docs):
    random.seed(11)
    texts = [random.choices("abcdefgh"[:random.randint(1, 8)], k=random.randint(0, 90)) for _ in range(150)]
    texts += [list("xy" * 20 + "z") + ["q"] * 30, ["long"] * 5000, [f"w{i % 700}" for i in range(3000)],
              list("abcabcabcabd"), list("abcabcabcabc"), ["A", "a"] * 6]
    rows = [(i % 140, " \n".join(t)) for i, t in enumerate(texts)] + [(None, None), (500, ""), (501, "\t ")]
    expected = []
    for doc, text in rows:
        words = (text or "").split()
        runs = runs_of(words) if len(words) < 500 else [(0, len(words), 1 if words[0] == "long" else 700)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        expected.append((doc or -1, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = word_runs.find_runs(docs(rows)).collect()
    assert sorted((r["doc_id"] or -1, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found) \
        == sorted(expected)


def test_run_report(docs):
    rows = [(1, "a b " * 10 + "c " * 20), (2, "no run at all"), (3, None)]
    found = {r["doc_id"]: r for r in word_runs.run_report(docs(rows)).collect()}
    assert [found[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 20, 2, 10000]
    assert [found[2][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0] + [None] * 4
    assert found[2]["runs_sha256"] == found[3]["collapsed_sha256"]


def test_spelling_variants(docs):
    random.seed(13)
    words = {"".join(random.choices("abcé", k=random.randint(5, 9))): random.choice([4, 5, 6, 30, 200])
             for _ in range(700)}
    words |= {"receive": 900, "recieve": 3, "receve": 20, "receives": 150, "rceve": 50, "reeve": 9}
    rows = [(1, None), (2, ""), (None, "12 !!")]
    rows += [(random.randint(1, 9), f"{w.upper() if w.isascii() else w}-" * n) for w, n in words.items()]

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    used = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    expected, form = {}, {}
    for w, n in used.items():
        others = sorted((-used[x], x) for x in used if near(w, x))
        form[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
        expected[w] = (form[w], n, len(others), used.get(form[w]))
    found = {r["word"]: r for r in spelling.group_spellings(docs(rows)).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in found.items()} == expected
    for w, r in found.items():
        while form[w]:
            w = form[w]
        assert r["root"] == w
    assert found["receve"]["root"] == "receive"


def test_near_words_always_share_a_list():
    random.seed(3)
    for _ in range(2000):
        common = set(random.sample(["a", "b", " a", " b", "ab", "ba", " ab", "aa", " bb"], 4))
        word = "".join(random.choices("abc", k=random.randint(1, 9)))
        at = random.randint(0, len(word) - 1)
        other = word[:at] + random.choice(["", "x", "ab"[:1] + word[at]]) + word[at + 1:]
        assert spelling.unaffected(word, common) & spelling.unaffected(other, common)


def test_toxicity_follows_clauses(spark, docs):
    grammar = toxicity.Grammar()
    pattern = lambda text: [p for p, _ in grammar.clauses(text)]
    assert pattern("You are an idiot. Fine day!") == ["insult at somebody"]
    assert pattern("you\nan idiot") == ["insult"]
    assert pattern("He said: nothing. They called him an idiot") == ["reported insult"]
    assert pattern("She is not an idiot") == ["denied insult"]
    assert pattern("It is not far from here, you idiot") == ["insult at somebody"]
    assert pattern("I will hurt you") == ["threat at somebody"]
    assert pattern("no harm done, thank you") == []
    rows = [(1, "you idiot"), (2, "you are not an idiot"), (3, "a fine day"), (4, None), (None, ""), (1, "you idiot")]
    found = toxicity.judge_toxicity(docs(rows), grammar).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == len(rows) and score[1] > score[2] > score[3] == score[4] == score[None]


def test_toxicity_learns_words(spark, docs):
    random.seed(12)
    words = [f"{a}{b}" for a in "klmnp" for b in ("ara", "eto", "ilo", "uma")]
    rows, labels = [], []
    for i in range(900):
        bad = random.random() < 0.2
        text = random.choices(words, k=30)
        if bad:
            text[random.randrange(30)] = "zorbl" + random.choice(["ak", "ek", "ik"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(bad)))
    known = spark.createDataFrame(labels + [(5000, 1), (None, None)], "doc_id long, toxic int")
    found = toxicity.toxicity_report(docs(rows + [(901, None)]), known).collect()
    right = [r["predicted"] == dict(labels)[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] < 900]
    assert len(found) == 901 and len(right) > 100 and sum(right) >= 0.97 * len(right)
    assert all(r["predicted"] == 0 for r in toxicity.toxicity_report(docs(rows), known.limit(0)).collect())


@pytest.mark.parametrize("scan", [word_runs.run_report, spelling.group_spellings])
def test_no_texts(docs, scan):
    assert scan(docs([])).count() == 0

"""Operators that compare texts or vectors, against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from regaudit.llm import blocks, line_dedup, near_dedup, repeats, sharding, site_quality, vector_dedup


def components(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def made_up_texts(seed=1):
    """Random texts with exact copies, near copies, shared passages and odd rows."""
    random.seed(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [random.choices(words, k=random.randint(1, 250)) for _ in range(60)]
    for _ in range(60):
        copy = list(random.choice(texts))
        for _ in range(random.randint(0, 4)):
            copy[random.randrange(len(copy))] = random.choice(words)
        texts.append(copy)
    passage = random.choices(words, k=70)
    texts += [random.choices(words, k=random.randint(0, 40)) + passage + random.choices(words, k=9)
              for _ in range(20)]
    texts += [["of"] * 120, ["of"] * 75, ["a", "b"] * 60, ["a", "b"] * 40]
    return [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, " \n ")]


def test_near_duplicates(docs):
    rows = made_up_texts()
    sets = {}
    for i, text in rows:
        w = (text or "").split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = {r["doc_id"]: r for r in near_dedup.near_duplicate_report(docs(rows)).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_in_lists_and_groups_of_many_blocks(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "LONG_LIST", 6)
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 5 * near_dedup.LEAST_WEIGHT)
    test_near_duplicates(docs)


def test_connected_rows_are_not_copied_to_every_block(spark):
    """Of 1,000 rows in blocks of 20, all but ten are connected; the others meet everyone."""
    rows = spark.range(1000).selectExpr("0 as g", "id as node", "if(id < 990, 0, id) as label", "1 as one")
    placed = blocks.open_blocks(rows, ["g"], "node", "one", 20).collect()
    assert len(placed) < 2000
    places, met = defaultdict(list), set()
    for r in placed:
        places[r["left"], r["right"]].append(r)
    for group in places.values():
        links = blocks.compared(np.array([r["own"] for r in group]))
        met |= {(group[a]["node"], group[b]["node"]) for a, b in zip(*np.nonzero(links))}
    assert {(a, b) for a in range(990, 1000) for b in range(1000) if a != b} <= met


def test_near_duplicates_at_a_low_similarity(docs):
    rows = []
    for i in range(0, 80, 2):  # two texts with 40 of 80 words in common
        common = [f"c{i}x{k}" for k in range(40)]
        rows += [(j, " ".join(common + [f"o{j}x{k}" for k in range(20)])) for j in (i, i + 1)]
    found = near_dedup.link_texts(docs(rows), words=1, percent=50).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(80)}


def test_shingles_of_a_single_short_text():
    for text in ("one", "one two", "one two three", "one two three four"):
        assert [len(s) for s in near_dedup.shingle_sets(pa.array([text]), 5)] == [1]


def check_passages(docs, rows):
    """Compares the texts without repeated passages with those of a plain version."""
    first = defaultdict(lambda: 10 ** 9)
    split = {i: (t or "").split() for i, t in rows}
    for i, w in split.items():
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(first[tuple(w[k:k + 50])], i)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs(rows)).collect()}
    for i, w in split.items():
        gone = {x for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for x in range(k, k + 50)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_passages(docs):
    check_passages(docs, made_up_texts(2))


def test_passages_that_repeat_within_a_text(docs):
    """Equal windows lie next to each other, overlap, just touch or are far apart."""
    passage = [f"p{k}" for k in range(50)]
    own = lambda i, n: [f"own{i}x{k}" for k in range(n)]
    texts = []
    for i in range(24):
        loop = [f"w{k}" for k in range(1 + i % 3)] * 60
        texts.append(own(i, 3) + loop + own(i + 100, i % 5) + passage + own(i + 200, i % 4 * 20) + passage
                     + passage + own(i + 300, 2) + loop[:70])
    check_passages(docs, [(i, " ".join(t)) for i, t in enumerate(texts)])


def test_repeated_lines(docs):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "\n\n\n\n"),
            (7, "q\nq\nq\nq"), (None, "a\nb\nc")]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs(rows)).collect()}
    assert found == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb", 4: None, 5: "", 6: "\n\n\n\n",
                     7: "q\nq\nq", None: "a\nb\nc"}


def test_repeated_lines_match_a_plain_version(docs):
    random.seed(21)
    texts = {i: random.choices("abc", k=random.randint(0, 12)) for i in range(80)}
    first, expected = {}, {}
    for i, lines in texts.items():
        for k in range(len(lines) - 2):
            first.setdefault(tuple(lines[k:k + 3]), (i, k))
    for i, lines in texts.items():
        gone = set()
        for k in range(len(lines) - 2):
            doc, at = first[tuple(lines[k:k + 3])]
            if (doc, at) != (i, k):
                gone |= set(range(k, k + 3)) - (set(range(at, at + 3)) if doc == i else set())
        expected[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    found = line_dedup.remove_repeated_lines(docs([(i, "\n".join(t)) for i, t in texts.items()])).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in found} == expected


def test_shards(docs):
    rows = [(i, "text") for i in range(3000)] + [(None, None), (5, "text")]
    found = sharding.assign_shards(docs(rows)).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 40)
    assert len(found) == len(rows) and set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 130


def test_vectors(spark):
    random_ = np.random.default_rng(4)
    base = random_.normal(size=(300, 16))
    near = base[random_.integers(0, 40, 300)] + random_.normal(size=(300, 16)) * 0.12
    vectors = np.concatenate([base, near, near[:20]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0] * 16, None),
           (904, [None] * 16, 0), (905, [], 0)]
    found = {r["vec_id"]: r for r in vector_dedup.vector_report(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a, b in zip(*np.where(unit @ unit.T >= 0.93)) if a != b and a % 2 == b % 2]
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * len(links)
    partners, groups = Counter(a for a, _ in links), components(range(len(rows)), links)
    for i, _, _ in rows:  # none that isn't there, and no component across those of all links
        assert found[i]["n_links"] <= partners[i]
        assert groups[found[i]["component_id"]] == groups[i]
    assert all(found[i]["component_id"] == i and not found[i]["n_links"] for i in range(900, 906))
    assert len(found) == len(rows) + len(odd)


def test_vectors_of_several_lengths(spark):
    random_ = np.random.default_rng(8)
    rows, expected = [], {}
    for size, n in ((16, 400), (24, 300), (32, 1)):  # each vector has one near copy
        for v in random_.normal(size=(n, size)):
            at = len(rows)
            rows += [(at, v.tolist(), 1), (at + 1, (v * 2 + 1e-3).tolist(), 1)]
            expected |= {at: at, at + 1: at}
    found = vector_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == expected
    assert all(r["n_links"] == 1 for r in found)


def test_vectors_with_huge_and_tiny_components(spark):
    rows = [(1, [1e200, 2e200], 1), (2, [1.01e200, 2e200], 1), (3, [1e-200, 2e-200], 1), (4, [5e-324, 0.0], 1),
            (5, [1.7e308, 0.0], 1), (6, [-1.7e308, 1.7e308], 1)]
    found = vector_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == \
        {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_site_quality(spark):
    # Texts and labels made up for the test: "junk" marks low quality, "rude" toxic texts.
    random.seed(6)
    words = [f"w{i}" for i in range(50)]
    rows, labels = [], []
    for i in range(600):
        kind = random.choice(["good", "good", "junk", "rude"])
        own = random.choices(words, k=20) + ([kind] * 2 if kind != "good" else [])
        rows.append((i, " ".join(own), f"host{i % 5}", None))
        labels.append((i, int(kind != "junk"), int(kind == "rude"), kind == "good"))
    texts = spark.createDataFrame(rows + [(900, None, None, "p")], "doc_id long, text string, host string, path string")
    known = spark.createDataFrame([x[:3] for x in labels if x[0] % 2], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["kept"] for r in site_quality.judge_quality(texts, known).collect()}
    assert len(found) == 601
    unseen = [found[i] == good for i, _, _, good in labels if i % 2 == 0]
    assert sum(unseen) >= 0.95 * len(unseen)


def test_texts_that_share_an_id(docs):
    long = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"o{i}" for i in range(55))
    rows = [(1, long), (2, long + " end"), (2, other), (2, "short"), (3, other + " x"), (3, "y z"), (3, "y z")]
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_dedup.link_texts(docs(rows)).collect()}
    assert found == {(1, 56, 1), (2, 57, 1), (2, 51, 2), (2, 1, 2), (3, 52, 2), (3, 1, 3)}

    found = sorted((r["doc_id"], r["kept"]) for r in repeats.remove_repeats(docs(rows)).collect())
    assert found == sorted([(1, long), (2, "end"), (2, other), (2, "short"), (3, "x"), (3, "y z"), (3, "y z")])

    rows = [(1, "a\nb\nc"), (2, "x\na\nb\nc"), (2, "k\nl\nm"), (2, "k\nl")]
    found = sorted((r["doc_id"], r["text"]) for r in line_dedup.remove_repeated_lines(docs(rows)).collect())
    assert found == [(1, "a\nb\nc"), (2, "k\nl"), (2, "k\nl\nm"), (2, "x")]


def test_a_document_is_no_evidence_about_its_own_site(spark):
    rows = [(1, 0.6, 0.0, "alone", "p"), (2, 0.9, 0.0, "pair", "p"), (3, 0.0, 0.0, "pair", "p"),
            *((i, 0.1, 0.0, "big", "p") for i in range(4, 40))]
    judged = spark.createDataFrame(rows, "doc_id long, low double, toxic double, host string, path string")
    found = {r["doc_id"]: r for r in site_quality.with_shares(judged).collect()}
    assert abs(found[1]["share"] - found[1]["overall"]) < 1e-9
    assert found[2]["share"] < found[3]["share"]

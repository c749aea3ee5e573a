"""Toxicity of texts, judged by clauses that match a grammar instead of by single words.

Small finite-state transducers read a text word by word. One follows insults, the others
threats, people addressed, negation and reported speech. ``compose`` joins them to one
transducer over the kinds of words. At the end of each clause it tells which pattern the
clause matched, such as an insult at somebody, a denied insult or one in somebody's words.

Words carry weights. Besides the words stated below the grammar knows words and beginnings
of words that it learned: those that labelled toxic texts hold far more often than chance
allows. A clause counts with the weight of its heaviest word. What each pattern adds to a
text's odds is fitted on labelled texts, starting from the values in ``PATTERNS``, so denied
and reported insults count less than direct ones unless the labels say otherwise.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.llm.language_id import held_out
from regaudit.llm.near_dedup import shingle_sets, signature
from regaudit.llm.sampling import class_sample
from regaudit.session import discard, saved

SAMPLE = 8_000  # labelled texts of each class that weights are learned from, about
LEARNED = 20_000  # learned words and beginnings, at most
EVIDENCE = 22.0  # least likelihood ratio statistic of a learned word
TIMES = 20  # a learned word is at least this many times as frequent in toxic texts
SKETCHES = 4  # of two sampled texts that agree in one of so many MinHash values, one teaches
STEMS = (4, 5, 6)  # lengths of learned beginnings, in characters

# Words of the grammar by kind, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot idiots moron morons stupid scum loser losers worthless pathetic trash disgusting clown "
              "dumpfbacke dummkopf trottel abschaum versager widerlich "
              "imbécile crétin ordure minable dégoûtant estúpido imbécil escoria inútil asqueroso",
    "threat": "kill hurt beat punch strangle umbringen töten schlagen tuer frapper étrangler matar golpear",
    "target": "you your he she him her they them these those du dich ihr euch sie er "
              "tu toi vous il elle ils tú te usted ustedes ellos ella",
    "denial": "not no never nobody isn aren nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says say wrote called calls quoted claims sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
DENIED_WORDS = 4  # how many words a denial reaches
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
END = "end"

Machine = tuple[object, Callable[[object, str], object]]  # first state, and the next one for a kind of word


def seen(kind: str) -> Machine:
    """Whether the clause holds a word of this kind."""
    return False, lambda state, read: state or read == kind


def within(kind: str, words: int) -> Machine:
    """For how many more words a word of this kind still has effect."""
    return 0, lambda state, read: words if read == kind else max(0, state - 1)


def compose(machines: dict[str, Machine], kinds: list[str]) -> tuple[list[dict[str, int]], list[str]]:
    """One transducer that does what all machines do at once.

    Returns for each state the next one by kind of word, and the pattern that a clause ending
    there has matched. State 0 begins a clause.
    """
    names = list(machines)
    start = (*(machines[m][0] for m in names), "")
    states, table, patterns = {start: 0}, [], []
    for state in (queue := [start]):
        own = dict(zip(names, state))
        moves = {}
        for read in kinds:
            after = [machines[m][1](own[m], read) for m in names]
            matched = state[-1]
            if read in ("insult", "threat"):
                mood = "denied " if own["denial"] else "reported " if own["report"] else ""
                # a direct insult outweighs what else the clause holds
                matched = min(filter(None, (matched, mood + read)), key=lambda p: (" " in p, p))
            after = (*after, matched)
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            moves[read] = states[after]
        table.append(moves)
        aimed = state[-1] and " " not in state[-1] and own["target"]
        patterns.append(state[-1] + (" at somebody" if aimed else ""))
    return table, patterns


KINDS = [*WORDS, "other"]
TABLE, MATCHED = compose({"target": seen("target"), "denial": within("denial", DENIED_WORDS),
                          "report": seen("report")}, KINDS)
# What a clause of each pattern adds to the log odds of a text before anything is learned.
PATTERNS = {"insult": 1.0, "insult at somebody": 1.5, "threat": 0.2, "threat at somebody": 1.0,
            "denied insult": 0.3, "denied threat": 0.0, "reported insult": 0.3, "reported threat": 0.0}
ORDER = {p: i for i, p in enumerate(PATTERNS)}


@dataclass
class Grammar:
    """Kinds and weights of words and of beginnings of words, and what patterns are worth."""

    words: dict[str, tuple[str, float]] = field(default_factory=lambda: {
        w: (kind, 2.0) for kind, words in WORDS.items() for w in words.split()})
    stems: dict[str, float] = field(default_factory=dict)
    values: np.ndarray = field(default_factory=lambda: np.array([*PATTERNS.values()]))
    base: float = -2.0

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Pattern and weight of each clause that matches one."""
        state, weight = 0, 0.0
        for token in TOKEN.finditer(text):
            word = token.group().lower()
            if word in ".!?;:\n":
                if weight and MATCHED[state]:
                    yield MATCHED[state], weight
                state, weight = 0, 0.0
                continue
            kind, own = self.words.get(word, ("other", 0.0))
            if kind == "other" and self.stems:
                own = max(self.stems.get(word[:n], 0.0) for n in STEMS)
                kind = "insult" if own else kind
            if kind in ("insult", "threat"):
                weight = max(weight, own)
            if state or kind != "other":
                state = TABLE[state][kind]
        if weight and MATCHED[state]:
            yield MATCHED[state], weight

    def features(self, text: str) -> np.ndarray:
        """For each pattern the summed weight of its clauses, on a logarithmic scale."""
        total = np.zeros(len(ORDER))
        for pattern, weight in self.clauses(text):
            total[ORDER[pattern]] += weight
        return np.log1p(total)

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(features @ self.values + self.base, -30, 30))))


def word_evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How surely a word tells toxic texts from others: the likelihood ratio statistic.

    ``toxic`` and ``clean`` count the texts with the word. Zero if it is no more frequent in
    toxic ones.
    """
    share = n_toxic / (n_toxic + n_clean)
    both = toxic + clean
    part = lambda k, expected: k * np.log(np.maximum(k, 1e-9) / expected)
    statistic = 2 * (part(toxic, both * share) + part(clean, both * (1 - share)))
    return np.where(toxic > both * share, statistic, 0.0)


def unlike_texts(chosen: DataFrame) -> DataFrame:
    """One text of each group of near copies, which would otherwise pass for much evidence."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([signature(s)[:SKETCHES] for s in shingle_sets(batch["text"], 3)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(v) for v in values.T)],
                [*batch.schema.names, *(f"s{i}" for i in range(SKETCHES))])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    left = chosen.select("doc_id", "toxic", "text").mapInArrow(
        sketched, f"doc_id {kind}, toxic int, text string, " + ", ".join(f"s{i} int" for i in range(SKETCHES)))
    for i in range(SKETCHES):
        left = left.dropDuplicates(["toxic", f"s{i}"])
    return left.select("doc_id", "toxic", "text")


def learn_grammar(texts: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Grammar:
    """A grammar with the words and values that labelled texts teach.

    ``texts``: doc_id, text. ``labels``: doc_id, toxic (1 or 0). About ``sample`` texts of each
    class are used; a doc_id that repeats and near copies give one example. Without texts of both classes the
    grammar knows only the stated words.
    """
    grammar = Grammar()
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = saved(unlike_texts(texts.select("doc_id", "text").dropna().join(
        F.broadcast(class_sample(known, "toxic", sample)), "doc_id").dropDuplicates(["doc_id"])), "toxicity")
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        discard(chosen)
        return grammar

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                own = {w.lower() for w in TOKEN.findall(text.as_py())} - set(".!?;:\n")
                own |= {w[:n] + "*" for w in own for n in STEMS if len(w) > n}
                counts.update((w, toxic) for w in own)
            yield pa.RecordBatch.from_arrays([
                pa.array([w for w, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.int32()),
                pa.array(list(counts.values()), pa.int64())], ["word", "toxic", "n"])

    share = sizes[1] / (sizes[0] + sizes[1])
    least = EVIDENCE / (2 * np.log(1 / share))  # with fewer toxic texts no word can have the evidence
    rows = chosen.mapInArrow(counted, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")) \
        .where((F.col("bad") >= least) & (F.col("bad") * sizes[0] > TIMES * F.col("good") * sizes[1])) \
        .orderBy(F.desc("bad"), "word").limit(LEARNED).toArrow()
    bad, good = (rows[c].to_numpy().astype(float) for c in ("bad", "good"))
    sure = word_evidence(bad, good, sizes[1], sizes[0]) >= EVIDENCE
    weight = np.log((bad + 0.5) / (sizes[1] + 1)) - np.log((good + 0.5) / (sizes[0] + 1))
    for word, w in zip(np.array(rows["word"].to_pylist(), object)[sure], weight[sure].tolist()):
        if word.endswith("*"):
            grammar.stems[word[:-1]] = w
        elif grammar.words.get(word, ("insult",))[0] == "insult":
            grammar.words[word] = "insult", w

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["toxic"],
                pa.array([grammar.features(t.as_py()).tolist() for t in batch["text"]], pa.list_(pa.float64()))],
                ["doc_id", "toxic", "features"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = chosen.select("doc_id", "toxic", "text").mapInArrow(
        featured, f"doc_id {kind}, toxic int, features array<double>").toArrow().sort_by("doc_id")
    every = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    fit(grammar, np.array(rows["features"].to_pylist()), rows["toxic"].to_numpy(),
        np.array([every[k] / sizes[k] for k in (0, 1)]))
    discard(chosen)
    return grammar


def fit(grammar: Grammar, features: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray,
        pull: float = 0.02, rounds: int = 50) -> None:
    """Fits what patterns are worth by logistic regression, pulled toward the stated values.

    ``stands_for`` tells how many labelled texts each sampled one of a class stands for.
    """
    x = np.column_stack([features, np.ones(len(features))])
    prior = np.append([*PATTERNS.values()], grammar.base)
    strength = np.append(np.full(len(PATTERNS), pull), 1e-3)
    each = stands_for[toxic] * len(toxic) / stands_for[toxic].sum()
    w = prior.copy()
    for _ in range(rounds):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (each * (p - toxic)) + strength * (w - prior)
        curvature = (x * (each * p * (1 - p))[:, None]).T @ x + np.diag(strength)
        step = np.linalg.solve(curvature, gradient)
        w -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    grammar.values, grammar.base = w[:-1], float(w[-1])


def judge_toxicity(texts: DataFrame, grammar: Grammar) -> DataFrame:
    """The toxicity of every text and the patterns it rests on.

    Returns one row per input row: ``doc_id``, ``score`` (the chance of being toxic, 0 to 1)
    and ``patterns``, the number of matching clauses by pattern. Null and empty texts match
    nothing and get the score of such texts. Null and repeated ids change nothing.
    """
    shared = texts.sparkSession.sparkContext.broadcast(grammar)  # at most LEARNED words

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, patterns = [], []
            for text in batch.column(1):
                found, total = Counter(), np.zeros(len(ORDER))
                for pattern, weight in known.clauses(text.as_py() or ""):
                    found[pattern] += 1
                    total[ORDER[pattern]] += weight
                scores.append(known.score(np.log1p(total)))
                patterns.append(sorted(found.items()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(scores, pa.float64()), pa.array(patterns, pa.map_(pa.string(), pa.int64()))],
                ["doc_id", "score", "patterns"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {kind}, score double, patterns map<string, long>")


def toxicity_report(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores learned from the labelled texts that are not held out, a fifth of all."""
    grammar = learn_grammar(texts, labels.where(~held_out(F.col("doc_id"))))
    return judge_toxicity(texts, grammar).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

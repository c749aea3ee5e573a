"""Document quality from a text classifier and from the record of its site.

A classifier trained on labelled documents gives each text the chance of being good, low
in quality or toxic. Sites add what single texts can't show: the share of bad documents
of each host, and of each path within a host. A share is shrunk toward that of the level
above, the path toward its host and the host toward the whole corpus, the more so the
fewer documents it rests on. How strongly follows from how much sites really differ,
estimated from all of them. The shrunk share then replaces the corpus-wide share in the
document's odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regaudit.llm.logistic import Example, Model, train
from regaudit.llm.sampling import class_sample
from regaudit.llm.tokens import BYTES, LOWER, mix, text_slices, token_hashes
from regaudit.session import saved

SAMPLE = 1_000  # labelled documents of each class that the classifier is fitted on, about
FEATURES = 1 << 18
GOOD, LOW, TOXIC = "good", "low", "toxic"
# Words, and runs of punctuation as tokens of their own; blanks and controls separate them.
KINDS = np.array([1 if b > 127 or chr(b).isalnum() else 2 if b > 32 else 0 for b in BYTES.tolist()],
                 np.uint8)


def examples_of(column: pa.Array) -> Iterator[Example]:
    """Which tokens each text holds, and how much of it merely repeats the token before."""
    for _, _, data, bounds in text_slices(column):
        hashes, starts = token_hashes(LOWER[data], bounds, KINDS)
        for a, b in zip(starts.tolist(), starts[1:].tolist()):
            own = hashes[a:b]
            repeats = int(10 * (own[1:] == own[:-1]).mean()) if b - a > 1 else 0
            features = np.unique(np.append(own, mix(np.array([repeats], np.uint64)))
                                 % np.uint64(FEATURES)).astype(np.int64)
            yield features, np.ones(len(features))


def learn_quality(texts: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """A classifier of texts; None if no text is labelled.

    ``labels``: doc_id, quality (1 good, 0 low) and toxic (1 or 0). A doc_id that repeats
    gives one example; how common the classes are follows from all labels.
    """
    kind = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, LOW) \
        .when(F.col("quality") == 1, GOOD)
    known = labels.select("doc_id", kind.alias("kind")).dropna()
    chosen = class_sample(known, "kind", sample)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(
                [f for f, _ in examples_of(batch.column(0))], pa.list_(pa.int32()))], ["kind", "place", "features"])

    # The sample is small by its definition, so the texts stay where they are.
    rows = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .dropDuplicates(["doc_id", "kind"]) \
        .select("text", "kind", F.xxhash64("doc_id", F.lit("shuffled")).alias("place")) \
        .mapInArrow(counted, "kind string, place long, features array<int>") \
        .toArrow().sort_by([("place", "ascending"), ("kind", "ascending")])
    if not rows.num_rows:
        return None
    examples = [(f.values.to_numpy(), np.ones(len(f.values))) for f in rows["features"]]
    kinds = rows["kind"].to_pylist()
    model = train(examples, kinds, FEATURES, alpha=0.1, l1=5.0, l2=0.1)
    common = {r["kind"]: r["count"] for r in known.groupBy("kind").count().collect()}  # three rows
    model.prior = np.log([common[k] / kinds.count(k) for k in model.classes])
    return model


def classify(texts: DataFrame, model: Model | None) -> DataFrame:
    """All columns of ``texts`` but the text, with ``low`` and ``toxic``: chances from 0 to 1."""
    others = [c for c in texts.columns if c != "text"]
    if model is None:
        return texts.select(*others, F.lit(0.0).alias("low"), F.lit(0.0).alias("toxic"))
    shared = texts.sparkSession.sparkContext.broadcast(model)  # FEATURES x 3 numbers

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = np.array([shared.value.probabilities(e) for e in examples_of(batch.column("text"))]) \
                .reshape(batch.num_rows, -1)
            chance = lambda kind: pa.array(p[:, shared.value.classes.index(kind)] if
                                           kind in shared.value.classes else np.zeros(len(p)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), chance(LOW), chance(TOXIC)],
                                             [*others, "low", "toxic"])

    fields = ", ".join(f"`{c}` {t}" for c, t in texts.select(*others).dtypes)
    return texts.select(*others, "text").mapInArrow(judged, f"{fields}, low double, toxic double")


def log_odds(p: Column) -> Column:
    safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(safe / (1 - safe))


def with_shares(judged: DataFrame) -> DataFrame:
    """Adds ``share``, that of bad documents at the same site, and ``overall``, that of all.

    ``share`` is shrunk level by level. It leaves out the document itself, whose own chances
    must not count twice.
    """
    bad = F.least(F.lit(1.0), F.col("low") + F.col("toxic"))
    # Paths are summed before the shuffle; hosts are summed from their paths.
    paths = judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(bad).alias("bad"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("hn"), F.sum("bad").alias("hbad"))
    # The strength of the prior, in documents: how far the spread of the hosts' shares
    # exceeds what chance alone gives. One row for the whole corpus.
    every = hosts.agg(F.sum("hn").alias("n"), (F.sum("hbad") / F.sum("hn")).alias("mean"),
                      F.sum(F.col("hbad") * F.col("hbad") / F.col("hn")).alias("squares"),
                      F.sum(F.col("hn") * F.col("hn")).alias("nn"),
                      F.count(F.lit(1)).alias("hosts")).head()
    n, mean, hosts_n = every["n"] or 0, every["mean"] or 0.0, every["hosts"]
    noise = mean * (1 - mean)
    spread = ((every["squares"] or 0.0) - n * mean ** 2 - (hosts_n - 1) * noise) \
        / max(n - (every["nn"] or 0) / max(n, 1), 1e-9)
    strength = min(1e6, max(1.0, noise / spread - 1 if spread > 0 else 1e6))
    others = lambda total, n, prior: (F.greatest(total - bad, F.lit(0.0)) + strength * prior) / (n - 1 + strength)
    host_share = others(F.col("hbad"), F.col("hn"), F.lit(mean))
    share = others(F.col("bad"), F.col("n"), host_share)
    return judged.join(paths.join(hosts, "host"), ["host", "path"]) \
        .select(*judged.columns, share.alias("share"), F.lit(mean).alias("overall"))


def judge_quality(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document from its text and its site.

    ``texts``: doc_id, text, host and path; null hosts and paths are sites of their own,
    named by an empty string. Returns one row per input row: ``doc_id``, ``low`` and
    ``toxic`` (chances from the text alone), ``site_share`` (of bad documents, shrunk),
    ``score`` (the chance of being good, 0 to 1) and ``kept`` (score of at least a half).
    Null and empty texts are judged by their site. Rows that repeat a doc_id are documents of
    their own. Without any labelled text all score 1.
    """
    rows = texts.select("doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                            for c in ("host", "path")))
    # written once, without the texts: the shares of sites and the scores both need it
    judged = saved(classify(rows, learn_quality(texts, labels)), "quality")
    bad = F.least(F.lit(1.0), F.col("low") + F.col("toxic"))
    odds = log_odds(bad) + log_odds(F.col("share")) - log_odds(F.col("overall"))
    score = F.when(F.col("overall") > 0, 1 / (1 + F.exp(odds))).otherwise(1.0)
    return with_shares(judged).select(
        "doc_id", "low", "toxic", F.col("share").alias("site_share"), score.alias("score"),
        (score >= 0.5).alias("kept"))

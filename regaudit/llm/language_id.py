"""The language of texts, learned from labelled documents.

Texts become TF-IDF vectors of character 1- to 3-grams. Document frequencies come from
every labelled document. The classifier itself is fitted on a bounded sample, about
``SAMPLE`` documents for each language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regaudit.llm.logistic import Example, Model, train
from regaudit.llm.sampling import class_sample
from regaudit.llm.tokens import mix

SAMPLE = 500
BUCKETS = 1 << 16  # a power of two
STEP = 1 << 17  # characters of a text handled at once
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The code point itself for letters, a blank for all others."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def gram_counts(text: str) -> tuple[int, np.ndarray]:
    """The number of letters, and how often each bucket of n-grams occurs."""
    counts, letters = np.zeros(BUCKETS, np.int64), 0
    text = text.lower()
    for at in range(0, len(text), STEP):
        # two characters more, so that n-grams across steps count once
        codes = _letters()[np.frombuffer(
            text[at:at + STEP + 2].encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
        letters += int((codes[:STEP] != 32).sum())
        grams, found = codes[:STEP], []
        for n in (1, 2, 3):
            if n > 1:
                grams = grams[:max(0, len(codes) - n + 1)] * np.uint64(0x110000) \
                    + codes[n - 1:n - 1 + STEP][:len(grams)]
            found.append(grams * np.uint64(4) + np.uint64(n))
        buckets = mix(np.concatenate(found)) & np.uint64(BUCKETS - 1)
        counts += np.bincount(buckets.view(np.int64), minlength=BUCKETS)
    return letters, counts


def example_of(counts: np.ndarray, idf: np.ndarray) -> Example:
    features = np.flatnonzero(counts)
    values = (1 + np.log(counts[features])) * idf[features]
    return features, values / max(np.sqrt((values ** 2).sum()), 1e-9)


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; the last number counts the texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[:-1] += gram_counts(text.as_py())[1] > 0
                total[-1] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    # At most BUCKETS + 1 rows, however many texts there are.
    rows = texts.select("text").mapInArrow(counted, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS + 1)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def learn_languages(texts: DataFrame, sample: int = SAMPLE) -> tuple[Model, np.ndarray] | None:
    """A model and its inverse document frequencies; None without labelled texts.

    ``texts``: doc_id, text and lang. Rows without a text or a lang teach nothing; a doc_id
    that repeats within a language gives one example.
    """
    usable = texts.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    frequencies = _document_frequencies(usable)
    if not frequencies[-1]:
        return None
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang, place in zip(*batch.columns):
                features, values = example_of(gram_counts(text.as_py())[1], idf)
                yield pa.RecordBatch.from_pylist([{
                    "lang": lang.as_py(), "place": place.as_py(), "features": features, "values": values}],
                    schema=pa.schema({"lang": pa.string(), "place": pa.int64(), "features": pa.list_(pa.int32()),
                                      "values": pa.list_(pa.float32())}))

    rows = class_sample(usable, "lang", sample) \
        .select("text", "lang", F.xxhash64("doc_id", F.lit("shuffled")).alias("place")) \
        .mapInArrow(counted, "lang string, place long, features array<int>, values array<float>") \
        .toArrow().sort_by([("place", "ascending"), ("lang", "ascending")])
    examples = [(f.values.to_numpy(), v.values.to_numpy().astype(float))
                for f, v in zip(rows["features"], rows["values"])]
    return train(examples, rows["lang"].to_pylist(), BUCKETS), idf


def identify(texts: DataFrame, learned: tuple[Model, np.ndarray] | None,
             keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score``, its probability, for every row.

    Null texts, texts without a letter and all texts of an untrained model are ``und``
    with a score of 0.
    """
    if learned is None:
        return texts.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = texts.sparkSession.sparkContext.broadcast(learned)  # BUCKETS x languages
    schema = texts.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def predict(text: str) -> tuple[str, float]:
        model, idf = shared.value
        letters, counts = gram_counts(text)
        if not letters:
            return UNKNOWN, 0.0
        p = model.probabilities(example_of(counts, idf))
        return model.classes[int(p.argmax())], float(p.max())

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                *(batch[c] for c in keep), pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64())], [*keep, "lang_pred", "score"])

    return texts.select(*dict.fromkeys([*keep, "text"])).mapInArrow(predicted, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: a fifth of all."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def language_report(texts: DataFrame) -> DataFrame:
    """Predicted languages, learned from the labelled documents that are not held out."""
    learned = learn_languages(texts.where(~held_out(F.col("doc_id"))))
    return identify(texts, learned).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

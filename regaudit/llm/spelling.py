"""Groups of words that are spelling variants of one another.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Comparing all words is out of the question, so they meet through an index of variable-length
grams:

1. A dictionary holds the grams that begin many words or end many words. It is pruned by
   frequency, so its size has a fixed bound however many words there are.
2. Words are cut into grams from the front, and again from the back. A gram has at least
   ``SHORTEST`` characters and grows while it is in the dictionary, up to ``LONGEST``. Where a
   gram ends depends on its own characters alone.
3. An edit at a place affects at most one gram of each cut, the one that holds the place. All
   grams in front of it and all behind it stay as they are in the other word. Near words thus
   agree in all grams that an edit at that place leaves alone. Instead of merging the lists of
   these grams, a word is posted once under all of them together, for each place where the
   affected grams differ.
4. Words in one list are verified by their edit distance.

Every near pair meets in some list, whatever the dictionary holds: it only decides how long
lists are. Long lists are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.llm.blocks import pair_blocks
from regaudit.session import discard, saved

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 6
LEAST_USES = 5
TIMES = 5  # a form is used at least this many times as often as its variant
SHORTEST, LONGEST = 1, 3
GRAMS = 2_000  # entries of the dictionary, at most
COMMON = 0.02  # share of all words that a gram of the dictionary begins or ends, at least
BLOCK = 2_000


def count_words(texts: DataFrame, letters: int = LEAST_LETTERS, uses: int = LEAST_USES) -> DataFrame:
    """(word, n): words of at least ``letters`` characters with at least ``uses`` occurrences.

    Words are longest runs of Latin letters; A-Z count as lower case. Null texts have none.
    """
    return texts.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word")) \
        .where(F.length("word") >= letters).select(F.translate("word", UPPER, LOWER).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= uses)


def common_grams(words: DataFrame) -> set[str]:
    """Grams shorter than ``LONGEST`` that begin or end at least ``COMMON`` of all words.

    Those that end words are spelt backwards behind a blank. At most ``GRAMS`` rows.
    """
    ends = F.flatten(F.array(*[F.array(F.left("word", F.lit(n)), F.concat(
        F.lit(" "), F.left(F.reverse("word"), F.lit(n)))) for n in range(SHORTEST, LONGEST)]))
    counts = words.select(F.explode(ends).alias("gram")).groupBy("gram").count()
    limit = COMMON * words.count()
    return {r["gram"] for r in counts.where(F.col("count") >= limit)
            .orderBy(F.desc("count"), "gram").limit(GRAMS).collect()}


def whole_grams(word: str, common: Set[str], mark: str = "") -> list[int]:
    """For each number of characters from the front, how many of them are in finished grams."""
    start, done = 0, [0]
    for end in range(1, len(word) + 1):
        size = end - start
        if size >= SHORTEST and (size >= LONGEST or mark + word[start:end] not in common):
            start = end
        done.append(start)
    return done


def unaffected(word: str, common: Set[str]) -> set[str]:
    """What all grams hold that one edit leaves alone, for an edit at each place of the word."""
    front, back = whole_grams(word, common), whole_grams(word[::-1], common, " ")
    size = len(word)
    # a character is replaced or deleted, or one is inserted in front of it
    places = [(at, size - at - 1) for at in range(size)] + [(at, size - at) for at in range(size + 1)]
    return {f"{word[:front[a]]} {word[size - back[b]:]}" for a, b in places}


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): for every word all words at an edit distance of exactly one."""
    common = common_grams(words)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [sorted(unaffected(w, common)) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.string()))],
                                             ["word", "n", "lists"])

    postings = saved(words.select("word", "n").mapInArrow(posted, "word string, n long, lists array<string>")
                     .select("word", "n", F.explode("lists").alias("list"))
                     .select("word", "n", F.xxhash64("list").alias("list"), F.lit(1).alias("one")), "postings")
    met = pair_blocks(postings, ["list"], "word", "one", BLOCK).drop("one")
    other = met.select("list", "left", "right", F.col("word").alias("near"), F.col("n").alias("near_n"),
                       F.col("own").alias("near_own"))
    one_edit = (F.col("word") != F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1) \
        & ((F.col("left") == F.col("right")) | (F.col("own") != F.col("near_own"))) \
        & (F.levenshtein("word", "near", 1) == 1)
    return met.join(other, ["list", "left", "right"]).where(one_edit) \
        .select("word", "near", "near_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of forms lead to, for each row of (word, form).

    Each round doubles the steps taken. Forms are more frequent than their variants, so there
    are no circles.
    """
    state = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        after = saved(state.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "forms")
        discard(state)
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        state = after.select("word", "root")
        state.saved_at = after.saved_at


def group_spellings(texts: DataFrame, times: int = TIMES) -> DataFrame:
    """The words of a corpus with the usual form of each.

    Returns one row per word of :func:`count_words`: ``word``, ``form`` (the near word with
    most occurrences, ties by code points, if it has at least ``times`` as many as the word;
    else null), ``root`` (where following forms ends; the word itself without a form), ``n``,
    ``n_near`` (near words) and ``form_n``. Repeated texts count each time; without any text
    there are no rows. Only ``text`` is read.
    """
    words = saved(count_words(texts), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    known = words.join(best, "word", "left")
    usual = -F.col("best.n") >= times * F.col("n")
    named = saved(known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(usual, F.col("best.near")).alias("form"),
                               F.when(usual, -F.col("best.n")).alias("form_n")), "spellings")
    roots = last_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

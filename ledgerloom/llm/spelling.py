"""Spelling variants: words one letter apart, found by an index of grams of variable length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import persist

#: Shorter words have too many neighbours by chance.
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is so many times as frequent as its variant.
DOMINANCE = 10
#: Three letters are a gram of their own if the first two hold at least this share of all grams.
LONG_GRAM_SHARE = 1 / 5000

LETTERS = "A-Za-zÀ-ÿ"


def lower_ascii(word: Column) -> Column:
    """Lower-case A to Z and leave all other letters as they are."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, capitals, capitals.lower()))


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs, whatever the case of A to Z."""
    runs = F.split(F.coalesce("text", F.lit("")), f"[^{LETTERS}]+")
    as_written = documents.select(F.explode(runs).alias("run")).filter(F.length("run") >= LEAST_LETTERS).groupBy("run").agg(F.count("*").alias("n"))
    return as_written.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n"))


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """The grams of two and three letters that words are cut into, with their number of occurrences.

    All pairs of letters are grams.  Three letters are one only where their first two are frequent.
    The alphabet has 90 letters, so there are fewer than 740,000 grams however many words there are.
    """

    def grams(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length("word") - size + 1)
        return F.explode(F.transform(starts, lambda i: F.substr("word", i, F.lit(size)))).alias("gram")

    both = [words.select(grams(size)).groupBy("gram").agg(F.count("*").alias("n")) for size in (2, 3)]
    short = {r["gram"]: r["n"] for r in both[0].toLocalIterator()}
    least = max(sum(short.values()) * LONG_GRAM_SHARE, 2)
    long = {r["gram"]: r["n"] for r in both[1].toLocalIterator() if short[r["gram"][:2]] >= least}
    return short | long


def cut(word: str, dictionary: dict[str, int]) -> list[tuple[int, int]]:
    """The word's grams as (start, end): the longest at each place, unless an earlier one covers it."""
    grams, covered = [], 0
    for start in range(len(word) - 1):
        end = start + (3 if word[start : start + 3] in dictionary and start + 3 <= len(word) else 2)
        if end > covered:
            grams.append((start, end))
            covered = end
    return grams


def affected(grams: list[tuple[int, int]], length: int) -> int:
    """The most grams that one changed letter can touch.

    Whether a gram is cut at a place depends on the letters from one before it to two after it.
    """
    starts = np.array([start for start, _ in grams])
    places = np.arange(length + 1)[:, None]
    return int(((starts - 1 <= places) & (places <= starts + 2)).sum(axis=1).max())


def list_keys(word: str, dictionary: dict[str, int]) -> list[str]:
    """The lists of the index that hold the word.

    Two words one letter apart share all grams but those that the change can touch.  So of each
    word's rarest grams, one more than that number, at least one is common to both.  All letters on
    the far side of it from the change are equal too, and so are the two at the word's other end,
    unless the change is there: the list is that of these letters.  For a change among the first or
    last two letters, the list is that of all others.
    """
    grams = cut(word, dictionary)
    rarest = sorted(grams, key=lambda g: (dictionary[word[g[0] : g[1]]], word[g[0] : g[1]], g[0]))
    chosen = rarest[: affected(grams, len(word)) + 1]
    keys = {f"{word[:end]}-{word[-2:]}" for _, end in chosen} | {f"{word[:2]}-{word[start:]}" for start, _ in chosen}
    return sorted(keys | {f"{word[:-2]}-", f"{word[:-3]}-", f"-{word[2:]}", f"-{word[3:]}"})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` that one inserted, deleted or replaced letter turns into each other, both ways round.

    ``words`` holds distinct words of at least seven letters, in ``word``.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    @F.arrow_udf("array<string>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([list_keys(w, dictionary.value) for w in batch.to_pylist()], pa.list_(pa.string()))

    lists = persist(words.select("word", F.explode(keys("word")).alias("list")).withColumn("list", F.xxhash64("list")))
    # A list of one word has no pair; the others are merged.
    shared = lists.join(lists.groupBy("list").agg(F.count("*").alias("size")).filter("size > 1"), "list").select("list", "word")
    other = shared.withColumnRenamed("word", "near")
    alike = (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
    pairs = shared.join(other, "list").filter(alike & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word that a chain of ``form`` leads to.

    Each round doubles the length of chain that is known; every step is at least ten times as frequent
    as the one before, so a few rounds reach the end.
    """
    roots, open_ends = persist(forms.select("word", F.col("form").alias("root"))), True
    while open_ends:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = persist(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots, open_ends = step.select("word", "root"), not step.filter("moved").isEmpty()
    return roots


def group_variants(documents: DataFrame) -> DataFrame:
    """Words of a corpus with the more frequent spelling that each is a variant of.

    Words are runs of Latin letters in ``text``, without regard to the case of A to Z, of at least
    seven letters and two occurrences.  Two are near if one letter inserted, deleted or replaced
    turns one into the other.  Returns for every word: ``word``; ``form``, its most frequent near
    word if that is at least ten times as frequent as it (of equal ones the least), else null;
    ``root``, where following forms ends (the word itself if it has none); ``n``, its number of
    occurrences; ``n_near``, its number of near words; ``form_n``, the form's occurrences or null.

    Null and empty texts have no words.  Repeated rows count each.  An empty table gives no rows.
    """
    words = persist(count_words(documents).filter(F.col("n") >= LEAST_COUNT))
    pairs = near_words(words.select("word")).join(words.toDF("near", "near_n"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    told = words.join(pairs.groupBy("word").agg(best, F.count("*").alias("n_near")), "word", "left")
    dominant = -F.col("best.order") >= DOMINANCE * F.col("n")
    told = persist(told.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(dominant, F.col("best")).alias("best")))
    forms = told.filter("best is not null").select("word", F.col("best.near").alias("form"))
    return told.join(follow(forms), "word", "left").select(
        "word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", (-F.col("best.order")).alias("form_n")
    )

"""Language-model scores: stupid backoff over word pairs, counted in the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import persist, words

BACKOFF = 0.4
#: Word pairs that one task counts, on average.
PAIRS_PER_SHARD = 2_000_000
#: A word is common if it makes up one in so many.  There are no more of them than that, and all tasks know their counts.
COMMON_WORDS = 500_000
#: What stands before a text's first word and after its last.
START, END = 0, 1
WORD_BITS = np.uint64(32)


def word_ids(text: str) -> Column:
    """Each word as the lower 32 bits of its hash, then the end of the text."""
    ids = F.transform(words(F.col(text)), lambda w: F.xxhash64(w).bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.concat(ids, F.array(F.lit(END).cast("long")))


def pairs_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every word of a batch below its predecessor as one number, and the document of each."""
    lists = batch.column("words")
    sizes, second = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().view(np.uint64)
    first = np.roll(second, 1)
    first[np.cumsum(sizes) - sizes] = START
    return first << WORD_BITS | second, np.repeat(batch.column("doc_id").to_numpy(), sizes)


def even(keys: np.ndarray) -> np.ndarray:
    """Keys as evenly spread 32-bit numbers, to choose a shard by."""
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> WORD_BITS


def look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The count of each key in a sorted table, 0 if it is not there."""
    known, counts = table
    if not len(known):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, counts[at], 0.0)


def counted(rows: DataFrame, key: str, count: str) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select(key, count).toArrow()
    keys, counts = (table.column(c).to_numpy() for c in (key, count))
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], counts[order].astype(float)


def score_documents(documents: DataFrame) -> DataFrame:
    """The log-likelihood of each document by the counts of all others.

    A word after its predecessor scores the pair's count in other documents over the predecessor's
    count.  If no other document has the pair, it scores 0.4 times the word's share of all words.
    Counts cover every document; the start and the end of a text count as words.  Words are told
    apart by a 32-bit hash.

    Returns ``doc_id``, ``n_words`` (with the end), ``log_score`` (natural logarithm, summed over
    the words) and ``per_word``.  A null or empty text is an end after a start.  Rows with the same
    id are one document; null ids are left out.  An empty table gives no rows.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), word_ids("text").alias("words"))
    counts = persist(texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("count")))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    n_shards = max(1, math.ceil(total / PAIRS_PER_SHARD))
    is_common = F.col("count") * max(COMMON_WORDS, 4 * n_shards) >= total
    starts = counts.filter(F.col("word") == END).select(F.lit(START).cast("long").alias("word"), "count")
    common = counted(counts.filter(is_common).unionByName(starts), "word", "count")

    # A pair goes to the shard of its first word, which then can count both.  A heavy word would fill a
    # quarter of a shard, so each of its pairs goes its own way.  Pairs as frequent as that consist of heavy
    # words; they are added up first and then dealt out by document.
    quarter = total / (4 * n_shards)
    heavy = common[0][common[1] > quarter]

    def heavy_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, _ = pairs_of(batch)
            both = np.isin(pair >> WORD_BITS, heavy) & np.isin(pair & np.uint64(0xFFFFFFFF), heavy)
            found, n = np.unique(pair[both], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": found.view(np.int64), "n": n})

    added = texts.mapInArrow(heavy_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    lookup = context.broadcast((common, heavy, counted(added.filter(F.col("n") > quarter), "pair", "n")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, heavy, frequent = lookup.value
        for batch in batches:
            pair, doc = pairs_of(batch)
            first = pair >> WORD_BITS
            key = np.where(np.isin(first, heavy), pair, first)
            key = np.where(np.isin(pair, frequent[0]), doc.view(np.uint64), key)
            shard = even(key) % np.uint64(n_shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(n_shards + 1, dtype=np.uint64))
            for number in np.flatnonzero(np.diff(cuts)):
                rows = order[cuts[number] : cuts[number + 1]]
                yield pa.RecordBatch.from_pydict(
                    {"shard": pa.array([number], pa.int32()), "docs": pa.array([doc[rows]]), "pairs": pa.array([pair[rows].view(np.int64)])}
                )

    def score_shard(table: pa.Table) -> pa.Table:
        common, _, frequent = lookup.value
        doc, pair = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("docs", "pairs"))
        pair = pair.view(np.uint64)
        order = np.lexsort((doc, pair))
        doc, pair = doc[order], pair[order]

        def sizes(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Where each stretch of equal keys starts, and its length."""
            new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
            start = np.concatenate([[0], np.flatnonzero(new) + 1])
            return start, np.diff(np.append(start, len(pair)))

        own, n = sizes(pair, doc)
        _, of_pair = sizes(pair)
        _, of_first = sizes(pair >> WORD_BITS)
        everywhere, before = np.repeat(of_pair, of_pair)[own], np.repeat(of_first, of_first)[own]
        doc, pair = doc[own], pair[own]
        first, second = pair >> WORD_BITS, pair & np.uint64(0xFFFFFFFF)
        everywhere = np.maximum(look_up(pair, frequent), everywhere)
        before = np.maximum(look_up(first, common), before)

        seen, count = everywhere > n, look_up(second, common)
        score = n * np.log(np.where(seen, (everywhere - n) / before, BACKOFF * np.maximum(count, 1) / total))
        done = seen | (count > 0)
        who, part = np.unique(doc[done], return_inverse=True)
        sums, n_done = (np.bincount(part, x[done], minlength=len(who)) for x in (score, n))
        # Only a rare word that backs off still needs its count.  Other rows get negative numbers, which no
        # word has, so that they spread in the join.
        return pa.table(
            {
                "doc_id": np.concatenate([who, doc[~done]]),
                "word": np.concatenate([-1 - (who & 0xFFFFFFFF), second[~done].view(np.int64)]),
                "n": np.concatenate([n_done, n[~done]]).astype(np.int64),
                "log_score": np.concatenate([sums, np.zeros(int((~done).sum()))]),
            }
        )

    shards = texts.mapInArrow(deal, "shard int, docs array<long>, pairs array<long>")
    parts = shards.groupBy("shard").applyInArrow(score_shard, "doc_id long, word long, n long, log_score double")
    backed_off = F.col("n") * F.log(F.lit(BACKOFF) * F.col("count") / F.lit(float(max(total, 1))))
    scored = (
        parts.join(counts.filter(~is_common), "word", "left")
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_words"), F.sum(F.coalesce(backed_off, F.col("log_score"))).alias("log_score"))
    )
    return scored.withColumn("per_word", F.col("log_score") / F.col("n_words"))

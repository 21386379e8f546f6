"""Benchmark decontamination: find documents that hold a passage like a benchmark item."""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import bind, persist, words
from ledgerloom.llm.urls import MAX_FILTER_KEYS, build_level

SHINGLE = 5
RADIUS = 17
#: Bits of each block of a fingerprint.  Two fingerprints within the radius differ by at most
#: two bits in one of the six blocks at least.
BLOCKS = (10, 10, 10, 10, 10, 10)
BLOCK_FLIPS = RADIUS // len(BLOCKS)


def shingles(text: Column, step: int = 1) -> Column:
    """Hashes of the runs of five words that start at every ``step``-th word."""

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - SHINGLE + 1, F.lit(step))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, F.lit(SHINGLE))))
        return F.when(F.size(w) >= SHINGLE, hashes).otherwise(F.array().cast("array<bigint>"))

    return bind(words(text), runs)


def fingerprint(hashes: Column, n: Column) -> Column:
    """SimHash of 60 bits: a bit is set if more than half of the hashes have it.

    A long counts four of the bits at once, in lanes of 15 bits, for up to 32,767 hashes.
    """
    lanes = 1 | 1 << 15 | 1 << 30 | 1 << 45
    zero = F.lit(0).cast("long")

    def votes_from(shift: int) -> Column:
        return F.aggregate(hashes, zero, lambda a, h: a + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(lanes)))

    result = zero
    for shift in range(15):
        # Adding 16,383 minus half of n carries into a lane's top bit exactly where the votes exceed the half.
        carried = votes_from(shift) + (F.lit(16383) - F.floor(n / 2)) * F.lit(lanes)
        result = result.bitwiseOR(F.shiftleft(F.shiftrightunsigned(carried, 14).bitwiseAND(F.lit(lanes)), shift))
    return result


def blocks(print_: Column, flips: int) -> Column:
    """Each block of a fingerprint with up to ``flips`` bits changed, as an array of (block, value)."""
    parts, at = [], 0
    for number, width in enumerate(BLOCKS):
        value = F.shiftrightunsigned(print_, at).bitwiseAND(F.lit((1 << width) - 1))
        masks = [sum(1 << b for b in bits) for k in range(flips + 1) for bits in combinations(range(width), k)]
        parts += [F.struct(F.lit(number).alias("block"), value.bitwiseXOR(F.lit(mask)).alias("value")) for mask in masks]
        at += width
    return F.array(*parts)


def numbered(hashes: Column) -> Column:
    """A bag as a set: each hash is joined with how many equal ones came before it."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(hashes, F.lit(1), i), lambda x: x == h))))


def shared_needed(size: int, similarity: float) -> int:
    """Shingles that two bags of ``size`` must share for shared / all to reach the similarity."""
    return math.ceil(2 * similarity * size / (1 + similarity) - 1e-9)


def shared_with_shorter(size: Column, item_size: Column, similarity: float) -> Column:
    """Shingles that a bag must share with a greater one for shared / all to reach the similarity."""
    return F.ceil((size + item_size) * F.lit(similarity / (1 + similarity)) - 1e-9)


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents with a window of words like a benchmark item.

    An item of n words is held against every window of n words, and against the whole of a shorter
    document.  Both count as bags of five-word
    shingles, each weighted by how often it occurs; a leak has a weighted Jaccard similarity
    (sum of the lesser weights over sum of the greater) of at least ``similarity``.

    Returns one row for each document and item: ``doc_id``, ``item_id``, ``similarity`` of the
    best window and ``start``, its first word.  Texts that are null or shorter than five words
    match nothing.  Repeated rows give the same answer once; an empty table gives no rows.
    """
    items = persist(
        benchmark.select("item_id", shingles(F.col("text")).alias("item"))
        .withColumn("n", F.size("item"))
        .filter("n > 0")
        .dropDuplicates(["item_id", "item"])
        .withColumn("item_print", fingerprint(F.col("item"), F.col("n")))
    )
    # A filter holds two keys for each shingle.  A benchmark that does not fit one is searched for in parts.
    n_keys = items.agg(F.coalesce(F.sum(2 * F.col("n")), F.lit(0))).first()[0]
    parts = max(1, -(-n_keys // MAX_FILTER_KEYS))
    part = F.pmod(F.xxhash64("item_id", "item"), F.lit(parts))
    windows = reduce(DataFrame.unionByName, (persist(candidate_windows(documents, items.filter(part == i), similarity)) for i in range(parts)))
    windows = windows.distinct() if parts > 1 else windows

    # Copies of a passage are the same window: each is searched for once.
    searched = windows.dropDuplicates(["key"]).withColumn("print", fingerprint(F.col("hashes"), F.size("hashes")))
    index = items.select("item_id", "item", "n", "item_print", F.inline(blocks(F.col("item_print"), BLOCK_FLIPS)))
    pairs = searched.select("key", "hashes", "n", "print", F.inline(blocks(F.col("print"), 0))).join(index, ["n", "block", "value"])
    near = pairs.filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).dropDuplicates(["key", "item_id", "item"])
    shared = F.size(F.array_intersect(numbered(F.col("hashes")), numbered(F.col("item"))))
    found = near.select("key", "item_id", (shared / (F.size("hashes") + F.col("n") - shared)).alias("similarity")).filter(F.col("similarity") >= similarity)
    best = F.min(F.struct(-F.col("similarity"), "start"))
    return (
        windows.select("doc_id", "start", "key")
        .join(found, "key")
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best")["col1"]).alias("similarity"), F.col("best.start").alias("start"))
    )


def candidate_windows(documents: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Windows with as many benchmark shingles as the similarity demands: ``doc_id``, ``start``, ``n``, ``hashes``, ``key``.

    ``n`` is the size of the items that a window is for; a document with fewer shingles is one window.

    A Bloom filter holds each item's shingles, alone and together with the item's size.  It never
    misses one, so no similar window is lost.  Where a window does not start with a shared
    shingle, the next one shares as many; so only those that do, and the last one, are needed.
    """
    sizes = sorted(r.n for r in items.select("n").distinct().collect())
    if not sizes:
        return documents.sparkSession.createDataFrame([], "doc_id long, start int, n int, hashes array<long>, key long")
    shared = {n: shared_needed(n, similarity) for n in sizes}
    # Of every so many shingles one at least is shared, even if all others that may differ do.
    step = min(n // (n - shared[n] + 1) for n in sizes)

    each = items.select("n", F.explode("item").alias("h"))
    keys = each.select(F.explode(F.array("h", F.xxhash64("h", "n"))).alias("key")).distinct()
    known = build_level(keys, keys.count(), 0).contains

    size_table = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(shared[n]).alias("needed")) for n in sizes))

    def dense(hashes: Column, of_size: Column, size: Column) -> Column:
        """Where windows start among whose shingles enough are shared."""
        last = F.size(hashes) - size["n"]
        inside = F.filter(of_size, lambda p, i: (p <= last) & (F.get(of_size, i + size["needed"] - 1) < p + size["n"]))
        at_end = (last >= 0) & (F.get(of_size, F.size(of_size) - size["needed"]) >= last)
        whole = (last < 0) & (F.size(of_size) >= shared_with_shorter(F.size(hashes), size["n"], similarity))
        return F.when(whole, F.array(F.lit(0))).when(at_end, F.array_union(inside, F.array(last))).otherwise(inside)

    def cut(hashes: Column, at: Column, size: Column) -> Column:
        of_size = F.filter(at, lambda p: known(F.xxhash64(F.get(hashes, p), size["n"])))
        starts = bind(of_size, lambda found: dense(hashes, found, size))
        return F.transform(starts, lambda p: F.struct(p.alias("start"), size["n"].alias("n"), F.slice(hashes, p + 1, size["n"]).alias("hashes")))

    def enough(hashes: Column, at: Column, size: Column) -> Column:
        shorter = F.size(hashes) < size["n"]
        return F.size(at) >= F.when(shorter, shared_with_shorter(F.size(hashes), size["n"], similarity)).otherwise(size["needed"])

    def windows(hashes: Column) -> Column:
        at = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda p: known(F.get(hashes, p)))
        return bind(at, lambda a: F.flatten(F.transform(F.filter(size_table, lambda s: enough(hashes, a, s)), lambda s: cut(hashes, a, s))))

    suspects = documents.select("doc_id", "text").filter(F.exists(shingles(F.col("text"), step), known))
    found = suspects.select("doc_id", F.inline(bind(shingles(F.col("text")), windows)))
    return found.withColumn("key", F.xxhash64("hashes", "n"))

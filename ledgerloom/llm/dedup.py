"""Near-duplicate documents: weighted MinHash signatures by darts, banded joins, verified links."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from ledgerloom.llm.common import match_ids, persist
from ledgerloom.llm.decontam import shingles

#: 20 bands of 4 coordinates miss one pair in 30,000 at a similarity of 0.8, and fewer above it.
BANDS, ROWS = 20, 4
COORDINATES = BANDS * ROWS
#: Rows of the blocks in which the members of a group are compared, and elements compared at once.
APART_BLOCK, MEMBER_BLOCK, COLUMNS = 128, 512, 8192


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(elements: np.ndarray, owner: np.ndarray, n_owners: int) -> np.ndarray:
    """A weighted MinHash signature for each owner of a bag of elements.

    An element that occurs w times covers w cells.  Each cell is hit by darts at ranks that are a
    hash of the cell, one per unit of rank on average.  A dart falls on one coordinate of the
    signature, and the earliest dart on a coordinate is its value.  Two owners agree on a
    coordinate with the probability of their weighted Jaccard similarity.
    """
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(elements)), 0))
    cells = mix(elements.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * (np.arange(len(elements)) - first).astype(np.uint64))

    result = np.zeros(n_owners * COORDINATES, np.uint64)
    weight = np.bincount(owner, minlength=n_owners)
    # So many darts leave a coordinate empty in one signature of fifty; those get twice the ranks.
    limit = COORDINATES * (math.log(COORDINATES) + 4) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        inside = todo[owner]
        cell, who, rank = cells[inside], owner[inside], np.zeros(int(inside.sum()))
        earliest = np.full(n_owners * COORDINATES, np.inf)
        darts = []
        while len(cell):
            cell = mix(cell + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((cell >> np.uint64(11)).astype(float) + 1) / 2.0**53)
            hit = rank < limit[who]
            cell, who, rank = cell[hit], who[hit], rank[hit]
            place = who * COORDINATES + (mix(cell) % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(earliest, place, rank)
            darts.append((place, rank, cell))
        for place, rank, cell in darts:
            kept = rank == earliest[place]
            result[place[kept]] = cell[kept]
        full = np.isfinite(earliest).reshape(n_owners, COORDINATES).all(axis=1)
        todo &= ~full
        limit[todo] *= 2
    return result.reshape(n_owners, COORDINATES)


@F.arrow_udf(ArrayType(LongType()))
def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The hash of each band of a bag's signature; none for an empty bag."""
    for bags in batches:
        keys = []
        for start in range(0, len(bags), 500):
            part = bags.slice(start, 500)
            sizes = part.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(part)), sizes)
            found = signatures(part.flatten().to_numpy(), owner, len(part)).reshape(len(part), BANDS, ROWS)
            key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(part), 1))
            for row in range(ROWS):
                key = mix(key * np.uint64(31) + found[:, :, row])
            keys += [k if n else [] for k, n in zip(key.view(np.int64), sizes)]
        yield pa.array(keys, pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two bags of hashes."""

    def of(a: np.ndarray, b: np.ndarray) -> float:
        (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        shared = np.minimum(n[i], m[j]).sum()
        return float(shared / max(len(a) + len(b) - shared, 1))

    return pa.array([of(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(left, right)], pa.float64())


def connect(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges ``a``, ``b``: each ``node`` but the least, with its ``root``, the least.

    Every round hangs each node's greater neighbours, then its lesser ones, on the least node it
    knows, until nothing changes; the number of rounds grows with the logarithm of a chain's length.
    """

    def hang(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("root"))
        return pairs.join(least, "a").select("a", "b", F.least("a", "root").alias("root"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = persist(edges.filter("a != b").select(*down).distinct())
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        large = hang(both).filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        hung = hang(large.filter("a != b").distinct())
        small = hung.select("b", "root").union(hung.select("a", "root")).toDF("a", "b")
        edges = persist(small.filter("a != b").select(*down).distinct())
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def classify(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of each document: ``doc_id`` and ``class_id``, the least id among its near-duplicates.

    Documents are linked if the weighted Jaccard similarity of their five-word shingles reaches
    the threshold, and a class is what links connect.  Texts of fewer than five words, and null
    or empty ones, are linked only if they are equal.  Copies are searched for once.  Repeated
    ids share a class; null ids are left out.
    """
    text = F.coalesce("text", F.lit(""))
    copy = F.when(F.size("hashes") > 0, F.xxhash64("hashes")).otherwise(F.xxhash64(text))
    hashed = documents.filter("doc_id is not null").select("doc_id", "text", shingles(F.col("text")).alias("hashes"))
    sketches = persist(hashed.select("doc_id", copy.alias("copy"), band_keys("hashes").alias("bands")))

    originals = sketches.groupBy("copy").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    buckets = persist(originals.select("id", F.explode("bands").alias("band")))
    crowded = buckets.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    shared = persist(buckets.join(crowded, "band"))
    company = shared.groupBy("id").agg(F.sum("size").alias("company"))
    ranked = shared.join(company, "id")
    leaders = ranked.groupBy("band").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("leader"))
    members = persist(shared.select("band", "id").join(leaders, "band").select("id", "leader").distinct())

    # Every member of a bucket is held against its leader first: the one with the most company in
    # all its buckets, which in a group of edited copies is their original.
    led = members.filter("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    links = persist(verified(documents, led, threshold))
    classes = connect(links)

    # Then only members of different classes can hide a link; one of them is not in the leader's class.
    placed = members.join(classes.withColumnRenamed("node", "id"), "id", "left")
    placed = persist(placed.select("id", "leader", F.coalesce("root", "id").alias("class")))
    classes = connect(classes.toDF("a", "b").union(hidden_links(documents, placed, threshold)))

    of_copy = originals.select("copy", "id").join(classes.withColumnRenamed("node", "id"), "id", "left")
    return sketches.select("doc_id", "copy").join(of_copy, "copy").select("doc_id", F.coalesce("root", "id").alias("class_id"))


def bags_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingles of the documents whose ``id`` is asked for: ``id`` and ``bag``."""
    texts = match_ids(documents.select("doc_id", "text"), ids.select(F.col("id").alias("doc_id")), "left_semi").dropDuplicates(["doc_id"])
    return texts.select(F.col("doc_id").alias("id"), shingles(F.col("text")).alias("bag"))


def verified(documents: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose similarity reaches the threshold."""
    pairs = persist(pairs.distinct())
    bags = persist(bags_of(documents, pairs.select(F.explode(F.array("a", "b")).alias("id"))))
    both = pairs.join(bags.toDF("a", "a_bag"), "a").join(bags.toDF("b", "b_bag"), "b")
    return both.filter(similarity("a_bag", "b_bag") >= threshold).select("a", "b")


def hidden_links(documents: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between members of one leader's buckets that are in different classes.

    ``placed`` has each member's ``id``, ``leader`` and ``class``.  Members outside the leader's
    class are held against all others in blocks of bounded size, so that a large group is shared
    by many tasks and only its links leave them.
    """
    own = placed.filter("id = leader").select("leader", F.col("class").alias("leader_class"))
    judged = placed.filter("id != leader").join(own, "leader").withColumn("apart", F.col("class") != F.col("leader_class"))
    groups = judged.groupBy("leader").agg(
        F.ceil(F.sum(F.col("apart").cast("int")) / APART_BLOCK).cast("int").alias("apart_blocks"),
        F.ceil(F.count("*") / MEMBER_BLOCK).cast("int").alias("member_blocks"),
        F.count("*").alias("size"),
    )
    open_groups = persist(judged.join(groups.filter("apart_blocks > 0 and size > 1").drop("size"), "leader"))
    bins = open_groups.count() // MEMBER_BLOCK + 1
    members = persist(open_groups.join(bags_of(documents, open_groups), "id").withColumn("bin", F.pmod(F.xxhash64("leader"), F.lit(bins))))

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        spread = rows.select("id", "leader", "class", "bag", "bin", block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
        columns = ["id", "leader", "class", "bag", "bin", "apart_blocks", "member_blocks"]
        return spread.select(columns).toDF(*columns)

    keys = ["bin", "apart_blocks", "member_blocks"]

    def compare(apart: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        by_leader = dict(list(others.groupby("leader")))
        for leader, left in apart.groupby("leader"):
            right = by_leader.get(leader)
            if right is not None:
                near = similarities(list(left["bag"]), list(right["bag"])) >= threshold
                i, j = np.nonzero(near & (left["class"].to_numpy()[:, None] != right["class"].to_numpy()))
                found.append(pd.DataFrame({"a": left["id"].to_numpy()[i], "b": right["id"].to_numpy()[j]}))
        return pd.concat(found)

    apart = side(members.filter("apart"), "apart_blocks", "member_blocks").groupBy(*keys)
    return apart.cogroup(side(members, "member_blocks", "apart_blocks").groupBy(*keys)).applyInPandas(compare, "a long, b long")


def similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of every bag on the left with every bag on the right."""
    bags = [np.sort(b) for b in [*left, *right]]
    sizes = np.array([len(b) for b in bags])
    # Equal elements are numbered, which makes the bags sets.
    numbers = [np.arange(len(b)) - np.searchsorted(b, b) for b in bags]
    elements = mix(np.concatenate(bags).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.concatenate(numbers).astype(np.uint64))
    _, column = np.unique(elements, return_inverse=True)
    owner, order = np.repeat(np.arange(len(bags)), sizes), np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(bags), COLUMNS), np.float32)
        holds[owner[part], column[part] - start] = 1
        shared += holds[: len(left)] @ holds[len(left) :].T
    return shared / np.maximum(sizes[: len(left), None] + sizes[len(left) :] - shared, 1)

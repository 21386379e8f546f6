"""Nearest neighbours by inner product: a hierarchical k-means tree, searched best bin first."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 8000
BRANCHES = 12
LEAF_ROWS = 200
TEST_QUERIES = 400
TARGET_RECALL = 0.97
BLOCK_ROWS = 2048


@dataclass
class Tree:
    """Cluster centres by node; a node without children is a leaf.  ``visits``: leaves to search for each query."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    visits: int = 1

    def add(self, centre: np.ndarray) -> int:
        self.centres.append(centre)
        self.children.append([])
        return len(self.centres) - 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every node on the way down."""
        at = np.zeros(len(vectors), int)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            rows = np.flatnonzero(at == node)
            if self.children[node] and len(rows):
                at[rows] = np.array(self.children[node])[nearest(vectors[rows], np.stack([self.centres[c] for c in self.children[node]]))]
                open_nodes += self.children[node]
        return at

    def leaves_for(self, query: np.ndarray, visits: int) -> list[int]:
        """Leaves in the order of their promise: the open node whose centre has the largest inner product comes next."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (-float(self.centres[child] @ query), child))
        return found


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        label = nearest(vectors, centres)
        used = np.unique(label)
        centres = np.stack([vectors[label == c].mean(axis=0) for c in used])
    return centres, nearest(vectors, centres)


def fit_tree(sample: np.ndarray, k: int) -> Tree:
    """Split the sample until a leaf has at most 200 rows, then widen the search until it finds enough.

    The number of leaves to visit is the least with which test queries from the sample find 97% of
    their ``k`` nearest in the sample.
    """
    tree, rng = Tree(), np.random.default_rng(7)
    distinct = np.unique(sample, axis=0)
    todo = [(tree.add(distinct.mean(axis=0)), distinct)]
    while todo:
        node, rows = todo.pop()
        if len(rows) > LEAF_ROWS:
            centres, label = k_means(rows, min(BRANCHES, -(-len(rows) // LEAF_ROWS)), rng)
            for i, centre in enumerate(centres):
                if (label == i).any():
                    child = tree.add(centre)
                    tree.children[node].append(child)
                    todo.append((child, rows[label == i]))
    queries = distinct[rng.choice(len(distinct), min(TEST_QUERIES, len(distinct)), replace=False)]
    leaf, n_leaves = tree.leaf_of(distinct), sum(not c for c in tree.children)
    top = np.argsort(-queries @ distinct.T, axis=1)[:, : k + 1]
    found_after = np.zeros(n_leaves + 1)
    for query, wanted in zip(queries, leaf[top]):
        place = {node: i for i, node in enumerate(tree.leaves_for(query, n_leaves), 1)}
        np.add.at(found_after, [place[w] for w in wanted], 1 / top.size)
    tree.visits = int(np.searchsorted(np.cumsum(found_after), TARGET_RECALL - 1e-9))
    return tree


def usable(vector: Column) -> Column:
    """Not null, and neither zero nor with a null or non-finite component."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def search(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` says which rows are queries.  Nearness
    is the largest inner product in double precision; a query never finds itself; ties go to the
    smaller id.  Vectors that are null, zero, of another length than most, or that hold a null or
    non-finite component take no part.  An empty table gives no rows.

    The tree is fitted on a sample of at most 8,000 rows, and every row is indexed.  Of equal
    vectors only the first ``k + 1`` ids can be among a query's nearest, so only those are compared.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("v"), queries.alias("is_query"))
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("v") == sizes["size"])
    share = min(1.0, 0.9 * SAMPLE_ROWS / sizes["count"])
    chosen = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)).select("v").limit(SAMPLE_ROWS)
    tree = fit_tree(matrix(chosen.toArrow().column("v").combine_chunks()), k)

    @F.arrow_udf("int")
    def leaf(v: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(matrix(v)), pa.int32())

    @F.arrow_udf("array<int>")
    def leaves(v: pa.Array) -> pa.Array:
        return pa.array([tree.leaves_for(q, tree.visits) for q in matrix(v)], pa.list_(pa.int32()))

    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    indexed = rows.withColumn("copy", first).filter(F.col("copy") <= k + 1).select("vec_id", "v", leaf("v").alias("leaf"))
    asked = rows.filter("is_query").select("vec_id", "v", F.explode(leaves("v")).alias("leaf"))

    # Each leaf is split into blocks of rows and of queries, and every pair of blocks is one group.
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    split = F.broadcast(blocks(indexed, "row_blocks").join(blocks(asked, "query_blocks"), "leaf"))  # a row for each leaf of the bounded tree

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own)
        theirs = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        placed = side.join(split, "leaf").select("vec_id", "v", "leaf", mine, theirs)
        return placed.select("vec_id", "v", "leaf", "row_blocks", "query_blocks").toDF("vec_id", "v", "leaf", "row_block", "query_block")

    keys = ["leaf", "row_block", "query_block"]
    pairs = spread(asked, "query_blocks", "row_blocks").groupBy(*keys).cogroup(spread(indexed, "row_blocks", "query_blocks").groupBy(*keys))

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, of, x, q = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy(), np.stack(rows["v"].to_list()), np.stack(asked["v"].to_list())
        rough = q @ x.T
        rough[of[:, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(of), -np.finfo(float).max)
        query, row = np.nonzero((rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (rough > -np.inf))
        # Summed row by row, so that equal vectors have equal scores.
        score = np.concatenate([(x[row[i : i + BLOCK_ROWS]] * q[query[i : i + BLOCK_ROWS]]).sum(axis=1) for i in range(0, max(len(row), 1), BLOCK_ROWS)])
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pd.DataFrame({"query_id": of[query[best]], "vec_id": ids[row[best]], "score": score[best]})

    found = pairs.applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

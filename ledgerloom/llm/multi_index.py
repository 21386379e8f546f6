"""Near-duplicate vectors: an inverted multi-index over the two halves of each vector."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ann import k_means, matrix, usable
from ledgerloom.llm.common import persist
from ledgerloom.llm.dedup import connect
from ledgerloom.plans.jobs import write_table

#: Rows that the codebooks are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Rows of one label in a cell, on average.
CELL_ROWS = 200
MOST_CENTRES = 1000
#: Vectors whose partners are made to find out how far to search, and the share of them to find.
MADE_PAIRS = 2000
TARGET_RECALL = 0.99
#: Rows of a cell that one task holds at once, from each side.
BLOCK_ROWS = 2048


@dataclass
class Grid:
    """Cells of the product of two codebooks, one for each half of a vector.

    ``reach``: how much farther than the nearest cell a visited one may be (squared distance).
    """

    left: np.ndarray
    right: np.ndarray
    reach: float = 0.0

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much farther each centre is than the nearest one, for both halves."""
        half = self.left.shape[1]

        def beyond(part: np.ndarray, centres: np.ndarray) -> np.ndarray:
            far = (centres**2).sum(axis=1) - 2 * part @ centres.T
            return far - far.min(axis=1, keepdims=True)

        return beyond(vectors[:, :half], self.left), beyond(vectors[:, half:], self.right)

    def visits(self, left: np.ndarray, right: np.ndarray) -> list[int]:
        """The cells within reach, nearest first: both sorted lists of centres are walked together."""
        rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
        queue, cells = [(0.0, 0, 0)], []
        while queue and queue[0][0] <= self.reach:
            _, i, j = heapq.heappop(queue)
            cells.append(int(rows[i] * len(columns) + columns[j]))
            if j + 1 < len(columns):
                heapq.heappush(queue, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(queue, (left[rows[i + 1]], i + 1, 0))
        return cells


def unit(vectors: np.ndarray) -> np.ndarray:
    # Divided by the largest component first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_grid(sample: np.ndarray, centres: int, threshold: float) -> Grid:
    """Fit both codebooks, then widen the reach until enough partners are found.

    The partners are made: vectors in random directions whose cosine with a row of the sample is
    just the threshold, the hardest ones to find.  A pair is found if either end visits the other's cell.
    """
    rng, half = np.random.default_rng(11), (sample.shape[1] + 1) // 2
    grid = Grid(*(k_means(part, min(centres, len(part)), rng)[0] for part in (sample[:, :half], sample[:, half:])))
    one = sample[rng.integers(len(sample), size=MADE_PAIRS)]
    aside = rng.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = threshold * one + np.sqrt(1 - threshold**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    ends, row = (grid.distances(one), grid.distances(other)), np.arange(len(one))
    needed = [sum(far[row, near.argmin(axis=1)] for far, near in zip(a, b)) for a, b in (ends, ends[::-1])]
    grid.reach = float(np.quantile(np.minimum(*needed), TARGET_RECALL))
    return grid


def compare(asked: pd.DataFrame, rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the visitors of a cell and its residents: each end's number of them, and a root to join.

    A pair is met twice if both visit each other.  A resident therefore counts a visitor only where
    it does not visit the visitor's own cell.
    """
    nothing = pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
    if asked.empty or rows.empty:
        return nothing
    a, b = asked["id"].to_numpy(), rows["id"].to_numpy()
    near = unit(np.stack(asked["v"].to_list()).astype(float)) @ unit(np.stack(rows["v"].to_list()).astype(float)).T >= threshold
    near &= a[:, None] != b
    asked, rows, near = asked[near.any(axis=1)], rows[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
    if asked.empty:
        return nothing
    a, b = asked["id"].to_numpy(), rows["id"].to_numpy()
    homes, home = np.unique(asked["home"], return_inverse=True)
    returned = np.stack([np.isin(homes, cells) for cells in rows["cells"]])[:, home].T
    links = np.concatenate([near @ rows["copies"].to_numpy(), asked["copies"].to_numpy() @ (near & ~returned)])
    # Every row takes the least root among its links until none changes, so one row for each end tells all.
    root_a, root_b, before = a, b, None
    while before is None or (before != root_a).any():
        before = root_a
        root_b = np.minimum(root_b, np.where(near, root_a[:, None], np.iinfo(np.int64).max).min(axis=0))
        root_a = np.minimum(root_a, np.where(near, root_b, np.iinfo(np.int64).max).min(axis=1))
    return pd.DataFrame({"id": np.concatenate([a, b]), "links": links, "root": np.concatenate([root_a, root_b])})


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of the same label whose cosine reaches the threshold.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns a row for each of its rows:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the least id that links
    reach) and ``kept`` (whether that is its own).  Cosines are computed in double precision, and no
    link is below the threshold.  At least 99% of pairs just at the threshold are found, and more of
    the closer ones.

    Vectors link with nothing if they are null, zero, of another length than most, or without a
    label, or if they hold a null or non-finite component.  Equal vectors are searched for once and
    count each.  Rows that repeat an id count as vectors of their own.  An empty table gives no rows.

    The codebooks are fitted on at most 20,000 rows; every row is indexed.
    """
    copy = F.when(usable(F.col("embedding")) & F.col("label").isNotNull(), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("v"), copy.alias("copy"))
    originals = rows.filter("copy is not null").groupBy("copy").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v")
    )
    originals = persist(originals.filter("id is not null"))
    sizes = originals.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.approx_count_distinct("label").alias("labels"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    indexed = originals.filter(F.size("v") == most["size"])

    share = min(1.0, 0.9 * SAMPLE_ROWS / most["n"])
    chosen = indexed.filter(F.pmod(F.xxhash64("copy"), F.lit(1_000_000)) < F.lit(share * 1_000_000)).select("v").limit(SAMPLE_ROWS)
    centres = int(np.clip((most["n"] / most["labels"] / CELL_ROWS) ** 0.5, 1, MOST_CENTRES))
    sample = matrix(chosen.toArrow().column("v").combine_chunks())
    grid = fit_grid(unit(sample), centres, threshold) if len(sample) else Grid(np.zeros((1, (most["size"] + 1) // 2)), np.zeros((1, most["size"] // 2)))

    @F.arrow_udf("array<int>")
    def cells(v: pa.Array) -> pa.Array:
        return pa.array([grid.visits(*far) for far in zip(*grid.distances(unit(matrix(v))))], pa.list_(pa.int32()))

    placed = persist(indexed.withColumn("cells", cells("v")).withColumn("home", F.get("cells", F.lit(0))))
    residents = placed.withColumn("cell", F.col("home"))
    visitors = placed.withColumn("cell", F.explode("cells"))

    # A crowded cell is split into blocks of residents and of visitors, and every two blocks meet in a group.
    def crowd(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    blocks = crowd(residents, "own").join(crowd(visitors, "others"), ["label", "cell"]).filter("own > 1 or others > 1")
    blocks = write_table(vectors.sparkSession, "crowded_cells", blocks)

    keys = ["label", "cell", "own_block", "others_block"]

    def spread(side: DataFrame, mine: str, theirs: str) -> DataFrame:
        known = side.join(blocks, ["label", "cell"], "left").fillna(1, ["own", "others"])
        block = F.pmod(F.xxhash64("id"), F.col(mine)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col(theirs) - 1))
        columns = ["label", "cell", "id", "v", "copies", "home", "cells"]
        placed = known.select(*columns, block.alias(f"{mine}_block"), other.alias(f"{theirs}_block"))
        return placed.select(*columns, *keys[2:]).toDF(*columns, *keys[2:])

    met = spread(visitors, "others", "own").groupBy(*keys).cogroup(spread(residents, "own", "others").groupBy(*keys))
    found = persist(met.applyInPandas(lambda asked, rows: compare(asked, rows, threshold), "id long, links long, root long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connect(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    of_copy = originals.select("copy", "id", "copies").join(links, "id", "left").join(classes, "id", "left")
    known = of_copy.select("copy", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("root"))
    told = rows.select("vec_id", "copy").join(known, "copy", "left")
    return told.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce("root", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )

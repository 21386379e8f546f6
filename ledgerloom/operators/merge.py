"""Keyed upsert and conditional update over plain Parquet tables.

Parquet has no MERGE or UPDATE, so both are expressed as DataFrame plans whose
result is written as a new table version.  Keep callers behind these two
functions so a table format with ``MERGE INTO`` can replace them later.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


#: How many rows of a table one task takes where rows are dealt out by key.
ROWS_PER_TASK = 200_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks should share a stored table's rows; counting them reads only Parquet footers.

    Adaptive execution merges partitions by their compressed size.  A few narrow columns compress so
    well that a task would sort or group many millions of rows, in gigabytes of memory.
    """
    return -(-table.count() // ROWS_PER_TASK) or 1


def keyed_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``source``, insert the rest, delete nothing.

    The source keys are the right side of an anti join: when the batch is small,
    adaptive execution turns it into a broadcast and the large target is
    scanned once without being shuffled.  Keys compare exactly; NULL keys never
    match (the anti join drops no NULL-keyed target row).
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def later_runs(keys: Sequence[str]) -> WindowSpec:
    """The rows of a key that runs after a row's own wrote, the next run's last."""
    return Window.partitionBy(*keys).orderBy(F.desc("seq")).rangeBetween(Window.unboundedPreceding, -1)


def keyed_upserts(target: DataFrame, source: DataFrame, keys: Sequence[str], start: int) -> DataFrame:
    """``keyed_upsert`` for several runs in one pass: every row that the table holds after any of them.

    ``source`` has the rows of all runs with the run's ``seq``; target rows get ``start``, which is below
    them all.  ``until`` is the run that replaces a row, or NULL.  ``rows_after`` takes one run's table from it.
    """
    held = target.withColumn("seq", F.lit(start).cast("bigint")).unionByName(source.select("seq", *target.columns))
    return held.withColumn("until", F.min("seq").over(later_runs(keys)))


def rows_after(history: DataFrame, seq: int) -> DataFrame:
    """The rows that a table holds after run ``seq``."""
    return history.where((F.col("seq") <= seq) & (F.col("until").isNull() | (F.col("until") > seq)))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``condition`` holds; other rows and columns are unchanged."""
    return df.withColumns(
        {name: F.when(condition, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )

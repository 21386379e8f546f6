"""Expressions and table access that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.jobs import write_table
from ledgerloom.session import work_root
from ledgerloom.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table by name."""
    return spark.read.parquet(table_path(root, name))


def words(text: Column) -> Column:
    """Lower-case words: maximal runs of letters and digits; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once for each row.

    The optimizer may copy a column's expression to where the column is used.  Inside a function
    of array elements that would compute it again for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def persist(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and continue from there.

    The rows survive the loss of an executor, and what produced them does not run again.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def match_ids(documents: DataFrame, ids: DataFrame, how: str, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is among ``ids`` (``left_semi``) or is not (``left_anti``).

    The ids are written first.  Spark then knows their size: it broadcasts them if they are few,
    and only otherwise shuffles the texts.
    """
    known = write_table(documents.sparkSession, "ids", ids.select(key).distinct())
    return documents.join(known, key, how).select(documents.columns)

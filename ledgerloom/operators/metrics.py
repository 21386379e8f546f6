"""Dashboard figures and catalog row counts.

Counts use ``count_if`` and ``count``, which give 0 on empty input, and each
table is aggregated in one partial-and-final pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas as S


def status_counts(valid: DataFrame) -> DataFrame:
    """Active and expired trades in one pass; other status values count in neither."""
    return valid.agg(
        F.count_if(F.col("trade_status") == S.ACTIVE).cast("bigint").alias("active"),
        F.count_if(F.col("trade_status") == S.EXPIRED).cast("bigint").alias("expired"),
    )


def rejected_count(rejected: DataFrame) -> DataFrame:
    """Rows of the rejection log, repeats counted."""
    return rejected.agg(F.count(F.lit(1)).cast("bigint").alias("rejected"))


def trade_metrics(valid: DataFrame, rejected: DataFrame, *per: str) -> DataFrame:
    """One row: total, active, expired and rejected; total adds trades to rejected versions.

    With ``per``, columns that tell apart several states of the tables, one row for each state that has rows.
    Both tables are reduced to three flags and aggregated together in one pass.
    """
    flags = valid.select(
        *per,
        (F.col("trade_status") == S.ACTIVE).alias("is_active"),
        (F.col("trade_status") == S.EXPIRED).alias("is_expired"),
        F.lit(False).alias("is_rejected"),
    ).unionByName(
        rejected.select(
            *per, F.lit(False).alias("is_active"), F.lit(False).alias("is_expired"), F.lit(True).alias("is_rejected")
        )
    )
    counts = flags.groupBy(*per).agg(
        F.count_if("is_active").cast("bigint").alias("active"),
        F.count_if("is_expired").cast("bigint").alias("expired"),
        F.count_if("is_rejected").cast("bigint").alias("rejected"),
    )
    return counts.select(
        *per, (F.col("active") + F.col("expired") + F.col("rejected")).alias("total"), "active", "expired", "rejected"
    )


def status_breakdown(metrics: DataFrame) -> DataFrame:
    """The chart's three (status, count) rows in the order Active, Expired, Rejected; zeros kept."""
    return metrics.selectExpr(
        "stack(3, 'Active', active, 'Expired', expired, 'Rejected', rejected) as (status, count)"
    )


def layer_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per layer table, as a catalog publishes it."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in S.LAYER_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""The nine data checks over the staged, valid and rejected layers.

Each check can return its offending rows, and the suite counts them all in a
single aggregate per table (``count_if`` gives 0, never NULL, on an empty
table), plus one grouped count for the uniqueness check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas as S

# (table, column, check, accepted values) in the suite's order.
CHECKS = (
    (S.STAGED_TABLE, "trade_id", "not_null", None),
    (S.STAGED_TABLE, "version", "not_null", None),
    (S.VALID_TABLE, "trade_id", "not_null", None),
    (S.VALID_TABLE, "trade_id", "unique", None),
    (S.VALID_TABLE, "maturity_date", "not_null", None),
    (S.VALID_TABLE, "currency", "accepted_values", S.ACCEPTED_CURRENCIES),
    (S.VALID_TABLE, "trade_status", "accepted_values", S.ACCEPTED_STATUSES),
    (S.REJECTED_TABLE, "trade_id", "not_null", None),
    (S.REJECTED_TABLE, "rejection_reason", "not_null", None),
)

NOT_NULL_CHECKS = tuple((t, c) for t, c, kind, _ in CHECKS if kind == "not_null")
ACCEPTED_VALUE_CHECKS = tuple((t, c, v) for t, c, kind, v in CHECKS if kind == "accepted_values")


class DataCheckError(RuntimeError):
    """Raised when a data check finds offending rows."""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Non-NULL key values that occur in more than one row, with their number of rows."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return (
        df.where(cond)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-NULL value is outside the list (exact, case-sensitive, untrimmed)."""
    return df.where(~F.col(column).isin(list(values)))


def not_null_offenders(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per NULL value of each not-null check: table, column and the row's key."""
    parts = [
        check_not_null(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "trade_id", "version"
        )
        for t, c in NOT_NULL_CHECKS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_value_offenders(valid: DataFrame) -> DataFrame:
    """Values outside the accepted lists for currency and status, with their row counts."""
    parts = [
        check_accepted_values(valid, c, v)
        .groupBy(F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(c).alias("column_name"), "value", "rows")
        for _, c, v in ACCEPTED_VALUE_CHECKS
    ]
    return parts[0].unionByName(parts[1])


def check_suite(tables: Mapping[str, DataFrame], in_order: bool = True, per: Sequence[str] = (), undivided: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row per check with its number of offending rows; 0 when it passes.

    The rows come in the suite's order, unless ``in_order`` is off, which saves a sort.
    ``per`` names columns that tell apart several states of the tables: each is checked by itself, and a
    check that has nothing to count in a state has no row for it.  Where ``tables`` has several rows for one
    stored row, ``undivided`` has the tables to look for repeated keys in.

    Not-null and accepted-value checks of one table share a single aggregate
    (one scan per table); the uniqueness check is one grouped count.
    """
    per_table: dict[str, list[tuple[int, str, str, object]]] = {}
    for i, (t, c, kind, values) in enumerate(CHECKS):
        if kind == "not_null":
            per_table.setdefault(t, []).append((i, c, kind, F.count_if(F.col(c).isNull())))
        elif kind == "accepted_values":
            per_table.setdefault(t, []).append(
                (i, c, kind, F.count_if(~F.col(c).isin(list(values))))
            )
    parts = []
    for t, checks in per_table.items():
        agg = tables[t].groupBy(*per).agg(*[e.cast("bigint").alias(f"c{i}") for i, _, _, e in checks])
        stack = ", ".join(f"{i}, '{t}', '{c}', '{k}', c{i}" for i, c, k, _ in checks)
        parts.append(
            agg.selectExpr(
                *per,
                f"stack({len(checks)}, {stack}) as (ord, table_name, column_name, check_name, failures)",
            )
        )
    for i, (t, c, kind, _) in enumerate(CHECKS):
        if kind == "unique":
            dup = check_unique((undivided or tables)[t], [*per, c]).groupBy(*per).agg(
                F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("failures")
            )
            parts.append(
                dup.select(
                    *per,
                    F.lit(i).alias("ord"),
                    F.lit(t).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(kind).alias("check_name"),
                    "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.orderBy("ord") if in_order else out).drop("ord")


def failed_checks(results: list) -> list:
    """The result rows of checks that found offending rows."""
    return [r for r in results if r["failures"] > 0]


def enforce(results: list) -> None:
    """Fail the run when any check found offending rows (after the tables were written)."""
    bad = failed_checks(results)
    if bad:
        text = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}={r['failures']}" for r in bad)
        raise DataCheckError(f"data checks failed: {text}")

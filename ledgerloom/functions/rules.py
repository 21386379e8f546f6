"""Validation, status and rejection-message expressions of the valid layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom import schemas as S


def maturity_ok(maturity: str = "maturity_date", execution: str = "execution_date") -> Column:
    """Maturity is known and not before execution; equal dates pass."""
    m, e = F.col(maturity), F.col(execution)
    return m.isNotNull() & (m >= e)


def status_for(as_of: dt.date | Column, maturity: str = "maturity_date") -> Column:
    """EXPIRED when the trade matured before the business date, else ACTIVE (NULL maturity is ACTIVE)."""
    a = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.when(F.col(maturity) < a, F.lit(S.EXPIRED)).otherwise(F.lit(S.ACTIVE))


def is_stale(version: str = "version", existing: str = "existing_version") -> Column:
    """The version is below the trade's accepted version."""
    return F.col(existing).isNotNull() & (F.col(version) < F.col(existing))


def is_rejected(existing: str = "existing_version") -> Column:
    """A batch version fails maturity validation or is stale."""
    m, e = F.col("maturity_date"), F.col("execution_date")
    return m.isNull() | (m < e) | is_stale("version", existing)


def rejection_reason(existing: str = "existing_version") -> Column:
    """The message of the first rule a batch version breaks, with its offending values."""
    m, e, v, x = F.col("maturity_date"), F.col("execution_date"), F.col("version"), F.col(existing)
    return (
        F.when(m.isNull(), F.lit(S.REASON_INVALID_MATURITY))
        .when(
            m < e,
            F.concat(
                F.lit("MATURITY_BEFORE_EXECUTION: maturity_date ("),
                F.date_format(m, "yyyy-MM-dd"),
                F.lit(") < execution_date ("),
                F.date_format(e, "yyyy-MM-dd"),
                F.lit(")"),
            ),
        )
        .when(
            is_stale("version", existing),
            F.concat(
                F.lit("STALE_VERSION: incoming version ("),
                v.cast("string"),
                F.lit(") < existing version ("),
                x.cast("string"),
                F.lit(")"),
            ),
        )
        .otherwise(F.lit(S.REASON_UNKNOWN))
    )

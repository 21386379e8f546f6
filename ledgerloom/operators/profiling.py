"""Feed and layer analytics: volumes, quality, re-sends, exposure and ladders.

All are grouped aggregates with map-side partial aggregation, so a trade id
that holds a large share of the feed is pre-aggregated in every task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import schemas as S
from ledgerloom.functions.cleaning import (
    clean_text,
    clean_version,
    parse_decimal,
    parse_iso_date,
    trim_spaces,
)
from ledgerloom.operators.merge import tasks_for

PAYLOAD = ("counterparty", "notional", "currency", "maturity_date", "execution_date")


def cleaned_keys(raw: DataFrame) -> DataFrame:
    """Raw rows with trade_id and version cleaned, other columns as they are."""
    return raw.withColumns(
        {
            "trade_id": clean_text("trade_id", S.DEFAULT_TRADE_ID),
            "version": clean_version("version"),
        }
    )


def payload_key() -> F.Column:
    """One value per distinct payload; NULL fields compare equal to each other."""
    return F.struct(*[F.col(c) for c in PAYLOAD])


def currency_violations(raw: DataFrame) -> DataFrame:
    """Cleaned feed currencies outside the accepted list that would fail the valid layer's check."""
    cur = clean_text("currency", S.DEFAULT_CURRENCY)
    return (
        raw.select(cur.alias("currency"), clean_text("trade_id", S.DEFAULT_TRADE_ID).alias("trade_id"), "etl_date")
        .where(~F.col("currency").isin(list(S.ACCEPTED_CURRENCIES)))
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("trade_id").alias("trades"),
            F.min("etl_date").alias("first_etl_date"),
            F.max("etl_date").alias("last_etl_date"),
        )
    )


def execution_lag(raw: DataFrame) -> DataFrame:
    """Days between execution date and batch date, per batch date; unreadable dates left out."""
    e = parse_iso_date("execution_date")
    return (
        raw.select("etl_date", e.alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy("etl_date", F.datediff("etl_date", "e").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def daily_feed_volume(raw: DataFrame) -> DataFrame:
    """Per batch date: files, records, distinct cleaned trades and trade versions.

    The records of a trade version in a file are counted first.  So a task that reads records holds
    one entry for each version, not one for each of the distinct counts.
    """
    versions = cleaned_keys(raw).groupBy("etl_date", "source_file", "trade_id", "version").agg(F.count(F.lit(1)).alias("rows"))
    return versions.groupBy("etl_date").agg(
        F.count_distinct("source_file").alias("files"),
        F.sum("rows").alias("rows"),
        F.count_distinct("trade_id").alias("trades"),
        F.count_distinct("trade_id", "version").alias("versions"),
    )


def raw_field_quality(raw: DataFrame) -> DataFrame:
    """Missing, blank and unreadable values per raw field and batch date."""
    readers = {
        "version": lambda c: parse_decimal(c, 10, 0),
        "notional": lambda c: parse_decimal(c, 18, 2),
        "maturity_date": parse_iso_date,
        "execution_date": parse_iso_date,
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in S.FEED_FIELDS:
        c = F.col(name)
        blank = c.isNotNull() & (trim_spaces(c) == F.lit(""))
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(blank).alias(f"{name}__blank"))
        if name in readers:
            bad = c.isNotNull() & ~blank & readers[name](c).isNull()
            aggs.append(F.count_if(bad).alias(f"{name}__bad"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{name}__bad"))
    per_day = raw.groupBy("etl_date").agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__null`, `{n}__blank`, `{n}__bad`" for n in S.FEED_FIELDS)
    return per_day.selectExpr(
        "etl_date",
        "rows",
        f"stack({len(S.FEED_FIELDS)}, {stack}) as (column_name, null_count, blank_count, bad_count)",
    ).select("etl_date", "column_name", "rows", "null_count", "blank_count", "bad_count")


def duplicate_deliveries(cleaned: DataFrame) -> DataFrame:
    """Trade versions delivered more than once, and how many distinct payloads they carried."""
    return (
        cleaned.groupBy("trade_id", "version")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("etl_date").alias("days"),
            F.min("etl_date").alias("first_etl_date"),
            F.max("etl_date").alias("last_etl_date"),
            F.count_distinct(payload_key()).alias("payloads"),
        )
        .where(F.col("deliveries") > 1)
    )


def conflicting_resends(cleaned: DataFrame) -> DataFrame:
    """Same-day re-sends of one trade version whose payloads disagree."""
    return (
        cleaned.groupBy("trade_id", "version", "etl_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(payload_key()).alias("payloads"))
        .where(F.col("payloads") > 1)
    )


def out_of_order_versions(raw: DataFrame) -> DataFrame:
    """Versions that arrive after a higher version of the trade was delivered on an earlier day.

    Per trade, the highest version of each day is reduced first; a running
    maximum over strictly earlier days then gives ``higher_seen``.
    """
    k = cleaned_keys(raw).select("trade_id", "version", "etl_date").where(F.col("etl_date").isNotNull())
    per_day = k.groupBy("trade_id", "etl_date").agg(F.max("version").alias("day_max"))
    w = Window.partitionBy("trade_id").orderBy("etl_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_day.withColumn("higher_seen", F.max("day_max").over(w)).select(
        "trade_id", "etl_date", "higher_seen"
    )
    return (
        k.distinct()
        .join(seen, ["trade_id", "etl_date"])
        .where(F.col("higher_seen") > F.col("version"))
        .select("trade_id", "version", "etl_date", "higher_seen")
    )


def amendment_activity(raw: DataFrame) -> DataFrame:
    """Each cleaned trade's delivery history: versions, deliveries, highest version and active days.

    Most records are the only one of their version, so they are dealt out before they are grouped:
    a task then groups few of them, however many it read.
    """
    records = cleaned_keys(raw).select("trade_id", "version", "etl_date").repartition(tasks_for(raw), "trade_id", "version")
    return records.groupBy("trade_id").agg(
        F.count_distinct("version").alias("versions"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("version").alias("max_version"),
        F.min("etl_date").alias("first_etl_date"),
        F.max("etl_date").alias("last_etl_date"),
    )


def top_resent_trades(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k cleaned trade ids with the most raw deliveries (ties by id).

    Counting is a full aggregate; only the per-id counts are ranked, and the
    global top-k keeps at most k rows per task before its single final merge.
    """
    counts = cleaned_keys(raw).groupBy("trade_id").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("trade_id").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("trade_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "trade_id", "rows")


def approx_distinct_trades_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct cleaned trades per batch date."""
    return (
        raw.select("etl_date", clean_text("trade_id", S.DEFAULT_TRADE_ID).alias("trade_id"))
        .groupBy("etl_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("trade_id", rsd).cast("double").alias("approx_trades"),
        )
    )


def approx_notional_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate p50, p90, p99 of notional per stored currency."""
    q = F.percentile_approx(F.col("notional").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("currency", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_counterparty_rows(raw: DataFrame) -> DataFrame:
    """Raw rows per cleaned counterparty.

    A grouped count combines on the map side, so the exact answer moves one row
    per task and counterparty, which no sketch undercuts.
    """
    return (
        raw.groupBy(clean_text("counterparty", S.DEFAULT_COUNTERPARTY).alias("counterparty"))
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )


def counterparty_exposure(valid: DataFrame) -> DataFrame:
    """Active trades and exact notional per stored counterparty and currency."""
    return (
        valid.where(F.col("trade_status") == S.ACTIVE)
        .groupBy("counterparty", "currency")
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("notional").cast("decimal(28,2)").alias("notional"))
    )


def maturity_ladder(valid: DataFrame) -> DataFrame:
    """Active trades and exact notional per maturity month and stored currency."""
    return (
        valid.where(F.col("trade_status") == S.ACTIVE)
        .groupBy(F.trunc("maturity_date", "month").alias("maturity_month"), "currency")
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("notional").cast("decimal(28,2)").alias("notional"))
    )


def expiring_soon(valid: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """Active trades maturing within the horizon after the business date."""
    end = as_of + dt.timedelta(days=horizon_days)
    return valid.where(
        (F.col("trade_status") == S.ACTIVE) & F.col("maturity_date").between(F.lit(as_of), F.lit(end))
    ).select(
        "trade_id",
        "counterparty",
        "currency",
        "notional",
        "maturity_date",
        F.datediff("maturity_date", F.lit(as_of)).alias("days_to_maturity"),
    )


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Rejections and distinct trades per batch date and reason kind (text before the first colon)."""
    kind = F.split(F.col("rejection_reason"), ":", 2)[0]
    return rejected.groupBy("etl_date", kind.alias("reason_kind")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("trade_id").alias("trades")
    )


def version_gaps(staged: DataFrame) -> DataFrame:
    """Staged trades whose versions 1..max do not all exist."""
    per = staged.groupBy("trade_id").agg(
        F.max("version").alias("max_version"),
        F.count_distinct(F.when(F.col("version") >= 1, F.col("version"))).alias("present"),
    )
    return (
        per.where(F.col("max_version") >= 1)
        .withColumn("missing", F.col("max_version") - F.col("present"))
        .where(F.col("missing") > 0)
    )


def valid_rejected_overlap(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Trades both accepted and logged as rejected, with their version picture."""
    rej = rejected.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("rejected_versions"), F.max("version").alias("max_rejected_version")
    )
    return valid.select("trade_id", F.col("version").alias("valid_version")).join(rej, "trade_id").select(
        "trade_id",
        "valid_version",
        "rejected_versions",
        "max_rejected_version",
        (F.col("max_rejected_version") > F.col("valid_version")).alias("above_valid"),
    )


def trade_lineage(raw: DataFrame, staged: DataFrame, valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Every trade version across the four layers: raw deliveries, staged, valid, rejection reason."""
    no_reason = F.lit(None).cast("string")

    def tagged(keys: DataFrame, layer: str, reason: Column = no_reason) -> DataFrame:
        return keys.select("trade_id", "version", F.lit(layer).alias("layer"), reason.alias("rejection_reason"))

    rows = (
        tagged(cleaned_keys(raw), "raw")
        .unionByName(tagged(staged, "staged"))
        .unionByName(tagged(valid, "valid"))
        .unionByName(tagged(rejected, "rejected", F.col("rejection_reason")))
    )
    return rows.groupBy("trade_id", "version").agg(
        F.count_if(F.col("layer") == "raw").alias("raw_rows"),
        F.bool_or(F.col("layer") == "staged").alias("in_staged"),
        F.bool_or(F.col("layer") == "valid").alias("is_valid"),
        F.max("rejection_reason").alias("rejection_reason"),
    )

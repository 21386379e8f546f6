"""Simulated feed files: daily files of any size for trying out the pipeline.

A value is drawn from a hash of the trade, its date and the seed.  So the same parameters give the
same feed on any cluster, and a task that runs again writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas as S

HEADER = "TRADE_ID,VERSION,COUNTERPARTY,NOTIONAL,CURRENCY,MATURITY_DATE,EXECUTION_DATE"
#: Trades that one row unfolds into at a time.
BLOCK = 10_000


def simulate_trades(dates: DataFrame, plain: int = 1000, amended: int = 50, faulty: int = 50, seed: int = 0) -> DataFrame:
    """Raw feed rows for each distinct ``etl_date``: plain trades, amended ones and some that mature too early.

    Plain and faulty trades have one version between 1 and 3, amended ones two or three from 1 on.
    """
    total = plain + amended + faulty
    days = dates.select("etl_date").where("etl_date is not null").distinct()
    blocks = days.select("etl_date", F.explode(F.sequence(F.lit(0), F.lit(total // BLOCK).cast("long"))).alias("block"))
    first = F.col("block") * BLOCK
    trades = blocks.repartition("etl_date", "block").select("etl_date", F.explode(F.sequence(first, first + BLOCK - 1)).alias("number")).where(F.col("number") < total)

    def draw(what: str, choices: int, *of: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(what), "etl_date", "number", *of), F.lit(choices))

    is_amended = (F.col("number") >= plain) & (F.col("number") < plain + amended)
    versions = F.when(is_amended, F.sequence(F.lit(1).cast("long"), draw("versions", 2) + 2)).otherwise(F.array(draw("version", 3) + 1))
    rows = trades.withColumn("version", F.explode(versions))
    # An odd factor permutes the numbers below 2^32, so no two trades of a date share an id.
    trade = F.pmod(F.col("number") * 2654435761 + F.pmod(F.xxhash64(F.lit(seed), "etl_date"), F.lit(2**32)), F.lit(2**32))
    cents = draw("notional", 999_000_001, "version") + 1_000_000
    days_left = F.when(F.col("number") < plain + amended, draw("maturity", 1796, "version") + 30).otherwise(-1 - draw("maturity", 30, "version"))
    fields = {
        "trade_id": F.lpad(F.hex(trade), 8, "0"),
        "version": F.col("version"),
        "counterparty": F.concat(F.lit("CP_"), F.lpad((draw("counterparty", 20, "version") + 1).cast("string"), 3, "0")),
        "notional": (cents / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)"),
        "currency": F.get(F.array(*map(F.lit, S.ACCEPTED_CURRENCIES)), draw("currency", len(S.ACCEPTED_CURRENCIES), "version").cast("int")),
        "maturity_date": F.date_add("etl_date", days_left.cast("int")),
        "execution_date": F.col("etl_date"),
    }
    name = F.concat(F.lit("trades_"), F.col("etl_date").cast("string"), F.lit(".csv"))
    return rows.select(*(value.cast("string").alias(field) for field, value in fields.items()), "etl_date", name.alias("source_file"))


def write_feed(spark: SparkSession, trades: DataFrame, folder: str) -> str:
    """Write one CSV file for each ``source_file``, with a header and the rows in random order; return their folder.

    A feed file is one file however long, so one task writes each; it never holds the rows in memory.
    """
    lines = trades.select("source_file", F.xxhash64("trade_id", "version").alias("place"), F.concat_ws(",", *S.FEED_FIELDS).alias("value"))
    headers = trades.select("source_file").distinct().select("source_file", F.lit(None).cast("long").alias("place"), F.lit(HEADER).alias("value"))
    ordered = lines.unionByName(headers).repartition("source_file").sortWithinPartitions("source_file", F.asc_nulls_first("place"))
    ordered.select("source_file", "value").write.partitionBy("source_file").option("maxRecordsPerFile", 0).text(f"{folder}/parts")

    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path(f"{folder}/files"))
    for part in fs.globStatus(path(f"{folder}/parts/source_file=*/part-*")):
        name = part.getPath().getParent().getName().removeprefix("source_file=")
        fs.rename(part.getPath(), path(f"{folder}/files/{name}"))
    return f"{folder}/files"

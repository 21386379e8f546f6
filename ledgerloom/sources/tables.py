"""Reading the pipeline's tables with their fixed schemas.

A table is a Parquet path: a file or a folder.  Reading with the declared
schema means no footer sampling, a stable shape on an empty folder, and the
same column order everywhere.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom import schemas as S


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table read with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty frame of the schema (a table that does not exist yet); reading it starts no Python worker."""
    return spark.range(0).select(*(F.lit(None).cast(field.dataType).alias(field.name) for field in schema))


TABLE_SCHEMAS = {
    "raw_trades": S.RAW_SCHEMA,
    "staged_trades": S.STAGED_SCHEMA,
    "valid_trades": S.VALID_SCHEMA,
    "rejected_trades": S.REJECTED_SCHEMA,
    "landed_files": S.LANDED_FILES_SCHEMA,
    "file_lines": S.FILE_LINES_SCHEMA,
    "run_schedule": S.RUN_SCHEDULE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a named input table under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class TradeInputs:
    """The pipeline's input tables under one folder: stored layers, landing and schedule.

    ``moved`` names tables that lie elsewhere, with their paths.
    """

    spark: SparkSession
    root: str
    moved: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.moved.get(name) or table_path(self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    @property
    def raw(self) -> DataFrame:
        return self.table("raw_trades")

    @property
    def staged(self) -> DataFrame:
        return self.table("staged_trades")

    @property
    def valid(self) -> DataFrame:
        return self.table("valid_trades")

    @property
    def rejected(self) -> DataFrame:
        return self.table("rejected_trades")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def file_lines(self) -> DataFrame:
        return self.table("file_lines")

    @property
    def run_schedule(self) -> DataFrame:
        return self.table("run_schedule")

    def layers(self) -> dict[str, DataFrame]:
        return {
            S.RAW_TABLE: self.raw,
            S.STAGED_TABLE: self.staged,
            S.VALID_TABLE: self.valid,
            S.REJECTED_TABLE: self.rejected,
        }

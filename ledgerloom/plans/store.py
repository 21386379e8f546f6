"""Committed versions of the pipeline's layer tables under one folder.

Plain Parquet cannot be updated in place and a table being read cannot be
overwritten, so every run writes its keyed tables as new folders and then
records a commit.  Readers only ever open folders named
by the latest commit, so they never see a half-written table; a run that
stops before its commit is simply repeated, overwriting its own uncommitted
folders.

Layout under the store root::

    raw/pass=<n>/etl_date=<d>/           rows appended by the runs of pass n (raw is append-only)
    ledger/pass=<n>/                     names and ids of the files that they loaded; 0: those of the stored raw table
    staged/seq=<n>/                      the staged layer as run n left it, if n is the last run of its pass
    valid/seq=<n>/                       (likewise)
    rejected/seq=<n>/                    (likewise)
    batches/pass=<n>/                    the trade versions that the runs staged, with what decides on each
    valid_changes/pass=<n>/              the trades whose accepted state they changed
    rejections/pass=<n>/                 the trade versions that they rejected
    <layer>_history/pass=<n>/            the rows that each run of a pass of several wrote to the layer, and those before
                                         them, with the run that replaced each: the layer as every one of them left it
    commits/seq=<n>/                     one JSON record per committed run

A pass is one run or several that were worked out together, named by the first of them; rows of the
appended tables name their run.

A run amends trades of every age, so parts by date would nearly all be
rewritten by each run, as many small files.  A layer is one folder instead,
and a commit names the folder that holds it.  Runs of one pass share the rows that they did not
change: each of their commits names the history and the run, and ``layer`` reads that run's table from it.
A commit says whether its run loaded files and wrote layers.  Appended tables
are read by the runs that commits name, so what a stopped run left behind is
never seen, whatever runs next.  A commit record also carries the run's
status, its data-check results and its dashboard counts.  Commit 0 points at
the stored input tables.
This is a single-writer output convention (one run at a time), not a storage
engine: everything is written and read with Spark's own Parquet and JSON
sources.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerloom import schemas as S
from ledgerloom.operators.accept import valid_after
from ledgerloom.operators.merge import keyed_upsert, rows_after
from ledgerloom.sources.tables import empty_table, read_table

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_id", T.LongType()),
    ]
)

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)

LAYER_SCHEMAS = {"staged": S.STAGED_SCHEMA, "valid": S.VALID_SCHEMA, "rejected": S.REJECTED_SCHEMA}

# A row's first run, the run that replaced it and, in valid, the one that expired it.
HISTORY_SCHEMAS = {
    name: T.StructType([*schema.fields, *(T.StructField(c, T.LongType()) for c in ("seq", "until", *(["expired_by"] if name == "valid" else [])))])
    for name, schema in LAYER_SCHEMAS.items()
}

# What makes up a trade's accepted state, and the states that runs began.
STATE_COLUMNS = ("version", "counterparty", "notional", "currency", "maturity_date", "execution_date", "trade_status")
CHANGES_SCHEMA = T.StructType([S.VALID_SCHEMA[c] for c in ("trade_id", *STATE_COLUMNS)])

# The one part of a layer that a run writes whole.  Any other part is a history, named by the run whose table to take.
WHOLE = "all"


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """A table, or None if its path does not exist; every other failure to read it is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


GROWTH_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("added", T.LongType()),
        T.StructField("replaced", T.LongType()),
        T.StructField("expired", T.LongType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("etl_date", T.DateType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("now", T.TimestampNTZType()),
        T.StructField("base_raw", T.StringType()),
        T.StructField("staged", T.StringType()),
        T.StructField("valid", T.StringType()),
        T.StructField("rejected", T.StringType()),
        T.StructField("staged_parts", T.MapType(T.StringType(), T.StringType())),
        T.StructField("valid_parts", T.MapType(T.StringType(), T.StringType())),
        T.StructField("rejected_parts", T.MapType(T.StringType(), T.StringType())),
        T.StructField("pass_seq", T.LongType()),
        T.StructField("has_load", T.BooleanType()),
        T.StructField("has_layers", T.BooleanType()),
        T.StructField("checks", T.ArrayType(CHECK_RESULT_SCHEMA)),
        T.StructField("status", T.StringType()),
        T.StructField("growth", T.ArrayType(GROWTH_SCHEMA)),
        T.StructField("total", T.LongType()),
        T.StructField("active", T.LongType()),
        T.StructField("expired", T.LongType()),
        T.StructField("rejected_count", T.LongType()),
        T.StructField("layer_rows", T.MapType(T.StringType(), T.LongType())),
    ]
)


def numbered(rows: DataFrame, key: str, seq: int) -> DataFrame:
    """Rows with their run in ``key``: ``seq``, unless they name it already."""
    return rows if key in rows.columns else rows.withColumn(key, F.lit(seq).cast("bigint"))


@dataclass(frozen=True)
class Commit:
    """One committed state of the layers."""

    seq: int
    label: str | None = None
    etl_date: dt.date | None = None
    as_of: dt.date | None = None
    now: dt.datetime | None = None
    base_raw: str | None = None
    staged: str | None = None
    valid: str | None = None
    rejected: str | None = None
    staged_parts: dict | None = None
    valid_parts: dict | None = None
    rejected_parts: dict | None = None
    pass_seq: int | None = None
    has_load: bool = False
    has_layers: bool = False
    checks: list | None = None
    status: str | None = None
    growth: list | None = None
    total: int | None = None
    active: int | None = None
    expired: int | None = None
    rejected_count: int | None = None
    layer_rows: dict | None = None

    def as_row(self) -> dict:
        return {f: getattr(self, f) for f in COMMIT_SCHEMA.fieldNames()}

    def layer_state(self, name: str) -> tuple[str | None, dict | None]:
        """A layer's stored form: a single stored table (path) or the folders that runs wrote."""
        return getattr(self, name), getattr(self, f"{name}_parts")

    def carry(self, **changes) -> "Commit":
        """The next commit: this one's layers and base tables, with the given changes."""
        keep = {f: getattr(self, f) for f in ("base_raw", "staged", "valid", "rejected", "staged_parts", "valid_parts", "rejected_parts", "layer_rows")}
        keep.update(changes)
        return Commit(**keep)

    @property
    def checks_failed(self) -> int:
        return sum(1 for c in self.checks or [] if c["failures"] > 0)


@dataclass
class LayerStore:
    """The committed layer tables of one pipeline state folder."""

    spark: SparkSession
    root: str
    _head: Commit | None = field(default=None, repr=False)
    _known: list | None = field(default=None, repr=False)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # -- commits -----------------------------------------------------------
    def commits(self) -> DataFrame:
        found = if_present(lambda: self.spark.read.schema(COMMIT_SCHEMA).json(self.path("commits")))
        return empty_table(self.spark, COMMIT_SCHEMA) if found is None else found

    def latest(self) -> Commit | None:
        """The latest commit this writer knows of (read from storage the first time)."""
        if self._known is None:
            return self.head()
        return self._head

    def head(self) -> Commit | None:
        """The latest commit, read from storage, or None for an empty store.

        The commit records are small (one per run) and are kept in memory until
        the next call, so a run does not re-read them.
        """
        self._known = sorted((Commit(**r.asDict()) for r in self.commits().collect()), key=lambda c: c.seq)
        self._head = self._known[-1] if self._known else None
        return self._head

    def known_commits(self) -> list:
        if self._known is None:
            self.head()
        return self._known

    def commit(self, c: Commit) -> Commit:
        """Record a commit; its folders become visible to readers only now."""
        record = json.dumps({k: v for k, v in c.as_row().items() if k != "seq" and v is not None}, default=lambda moment: moment.isoformat())
        self.spark.range(1, numPartitions=1).select(F.lit(record)).write.mode("overwrite").text(self.path("commits", f"seq={c.seq}"))
        self._known = [k for k in self.known_commits() if k.seq < c.seq] + [c]
        self._head = c
        return c

    def initialize(self, raw: str | None, staged: str | None, valid: str | None, rejected: str | None) -> Commit:
        """Create commit 0 from stored tables (paths, or None for an empty layer).

        The names already loaded into the stored raw table form the base ledger.
        A raw path without a table starts an empty raw layer.
        """
        head = self.head()
        if head is not None:
            return head
        raw_df = if_present(lambda: read_table(self.spark, raw, S.RAW_SCHEMA)) if raw else None
        if raw_df is None:
            raw, raw_df = None, empty_table(self.spark, S.RAW_SCHEMA)
        names = raw_df.where(F.col("source_file").isNotNull()).select(F.col("source_file").alias("file_name")).distinct()
        self.write_ledger(0, names.withColumn("file_id", F.lit(None).cast("bigint")))
        return self.commit(Commit(seq=0, label="initial", base_raw=raw, has_load=True, staged=staged, valid=valid, rejected=rejected))

    # -- readers -----------------------------------------------------------
    def _layer(self, path: str | None, schema: T.StructType) -> DataFrame:
        return read_table(self.spark, path, schema) if path else empty_table(self.spark, schema)

    def appended(self, name: str, schema: T.StructType, seqs: list[int], key: str = "seq") -> DataFrame:
        """Rows that the given runs appended to a table, with each row's run in ``key``."""
        full = T.StructType([*schema.fields, T.StructField(key, T.LongType())])
        stored = T.StructType([*full.fields, T.StructField("pass", T.LongType())])
        found = if_present(lambda: self.spark.read.schema(stored).parquet(self.path(name))) if seqs else None
        if found is None:
            return empty_table(self.spark, full)
        # A pass may have been stopped after some of its runs; others then repeated the rest.
        shared = {c.seq: c.pass_seq for c in self.known_commits() if c.pass_seq is not None}
        passes = {seq: shared.get(seq, seq) for seq in seqs}
        run = F.concat_ws("/", "pass", key).isin([f"{p}/{seq}" for seq, p in passes.items()])
        return found.where(F.col("pass").isin(sorted(set(passes.values()))) & run).select(*full.fieldNames())

    def loads(self, upto: int) -> list[int]:
        """The committed runs up to ``upto`` that loaded files."""
        return [c.seq for c in self.known_commits() if c.has_load and c.seq <= upto]

    def raw(self, head: Commit, pending: int | None = None) -> DataFrame:
        """Stored raw rows plus every committed load up to ``head``, and that of a run still under way."""
        base = self._layer(head.base_raw, S.RAW_SCHEMA)
        return base.unionByName(self.loaded_rows(head, pending))

    def loaded_rows(self, head: Commit, pending: int | None = None) -> DataFrame:
        """Only the rows appended by loads (not the stored raw table)."""
        seqs = self.loads(head.seq) + ([] if pending is None else [pending])
        return self.appended("raw", S.RAW_SCHEMA, seqs, "load_seq").select(*S.RAW_COLUMNS)

    def raw_by_load(self, head: Commit) -> DataFrame:
        """All raw rows with the run that loaded each, ``load_seq``; 0 for stored ones."""
        stored = self._layer(head.base_raw, S.RAW_SCHEMA).withColumn("load_seq", F.lit(0).cast("bigint"))
        return stored.unionByName(self.appended("raw", S.RAW_SCHEMA, self.loads(head.seq), "load_seq"))

    def load_sizes(self) -> DataFrame:
        """Rows appended to raw by each committed load: ``seq`` and ``rows``; a load without rows is left out."""
        loads = self.appended("raw", S.RAW_SCHEMA, self.loads(self.head().seq), "load_seq")
        return loads.groupBy(F.col("load_seq").alias("seq")).agg(F.count(F.lit(1)).alias("rows"))

    def ledger(self, head: Commit) -> DataFrame:
        """Every file loaded so far with the run that loaded it, ``load_seq``; 0 for the stored raw table's."""
        return self.appended("ledger", LEDGER_SCHEMA, self.loads(head.seq), "load_seq")

    def run_seqs(self, head: Commit) -> list[int]:
        return [c.seq for c in self.known_commits() if c.has_layers and c.seq <= head.seq]

    def rejections(self, head: Commit) -> DataFrame:
        """The trade versions that each committed run rejected, with the run's ``seq``."""
        return self.appended("rejections", S.REJECTED_SCHEMA, self.run_seqs(head))

    def valid_states(self, head: Commit) -> DataFrame:
        """Every accepted state that a trade has had, with the run that began it: ``seq``, 0 before the first run."""
        first = next(c for c in self.known_commits() if c.seq == 0)
        start = self.valid(first).select(*CHANGES_SCHEMA.fieldNames(), F.lit(0).cast("bigint").alias("seq"))
        return start.unionByName(self.appended("valid_changes", CHANGES_SCHEMA, self.run_seqs(head)))

    def checks(self) -> DataFrame:
        """Data-check results of every committed run, with its ``seq``."""
        return self.commits().select("seq", F.explode("checks").alias("c")).select("seq", "c.*")

    def layer(self, name: str, state: tuple[str | None, dict | None]) -> DataFrame:
        """A keyed layer in one of its stored forms."""
        schema = LAYER_SCHEMAS[name]
        path, parts = state
        if parts:
            [(part, folder)] = parts.items()
            if part == WHOLE:
                return read_table(self.spark, folder, schema)
            after = valid_after if name == "valid" else rows_after
            return after(read_table(self.spark, folder, HISTORY_SCHEMAS[name]), int(part)).select(*schema.fieldNames())
        return self._layer(path if parts is None else None, schema)

    def staged(self, head: Commit) -> DataFrame:
        return self.layer("staged", head.layer_state("staged"))

    def valid(self, head: Commit) -> DataFrame:
        return self.layer("valid", head.layer_state("valid"))

    def rejected(self, head: Commit) -> DataFrame:
        return self.layer("rejected", head.layer_state("rejected"))

    def layers(self, head: Commit) -> dict[str, DataFrame]:
        return {
            S.RAW_TABLE: self.raw(head),
            S.STAGED_TABLE: self.staged(head),
            S.VALID_TABLE: self.valid(head),
            S.REJECTED_TABLE: self.rejected(head),
        }

    def layer_rows(self, head: Commit) -> dict[str, int]:
        """Row count of each keyed layer."""
        layers = {f"{name}_trades": self.layer(name, head.layer_state(name)) for name in LAYER_SCHEMAS}
        return {name: df.count() for name, df in layers.items()}

    # -- writers -----------------------------------------------------------
    def write_load(self, seq: int, rows: DataFrame) -> None:
        """Write a run's raw rows, partitioned by etl_date, as load ``seq``.

        The folder belongs to run ``seq`` and is overwritten whole if the run is
        repeated before its commit.  Rows of several runs name theirs in ``load_seq``.
        """
        numbered(rows, "load_seq", seq).select(*S.RAW_COLUMNS, "load_seq").write.mode("overwrite").partitionBy("etl_date").parquet(
            self.path("raw", f"pass={seq}")
        )

    def write_ledger(self, seq: int, files: DataFrame) -> DataFrame:
        """Write the names and ids of the files that run ``seq`` loads, and return them as written."""
        return self.append("ledger", seq, numbered(files, "load_seq", seq).select(*LEDGER_SCHEMA.fieldNames(), "load_seq"))

    def append(self, name: str, seq: int, rows: DataFrame) -> DataFrame:
        """Write run ``seq``'s rows of an appended table, or those of the pass that it begins, and return them as written.

        Readers see them once the run's commit says so.
        """
        rows = numbered(rows, "seq", seq) if "load_seq" not in rows.columns else rows
        folder = self.path(name, f"pass={seq}")
        rows.write.mode("overwrite").parquet(folder)
        return read_table(self.spark, folder, rows.schema)

    def upsert_layer(
        self,
        name: str,
        seq: int,
        state: tuple[str | None, dict | None] | None,
        new: DataFrame,
        keys: tuple[str, ...],
        update: Callable[[DataFrame], DataFrame] | None = None,
    ) -> dict:
        """Upsert ``new`` into a keyed layer and write the result, with ``update`` applied, as run ``seq``'s folder.

        ``state`` None replaces the layer.  Returns the layer's new folders.
        """
        out = new.select(*LAYER_SCHEMAS[name].fieldNames())
        if state is not None:
            out = keyed_upsert(self.layer(name, state), out, keys)
        if update is not None:
            out = update(out)
        return self.write_layer(name, seq, out)

    def write_layer(self, name: str, seq: int, rows: DataFrame) -> dict:
        """Write a keyed layer whole as run ``seq``'s folder; returns the layer's new folders."""
        folder = self.path(name, f"seq={seq}")
        rows.select(*LAYER_SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(folder)
        return {WHOLE: folder}

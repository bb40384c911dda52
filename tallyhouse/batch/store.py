"""The stored warehouse: Parquet tables whose batches become visible only when they commit.

Each attempt to apply a batch gets a fresh ``batch_id`` and writes under ``batch_id=<id>``
partitions: whole snapshots for the staging masters and dimensions, new rows only for raw
landings, rejects, the sales ledger, the fact and the file manifest.  Nothing it writes is read
until a SUCCESS event for that id is appended to the audit table, so a batch is published all at
once or not at all, and a failed or crashed attempt leaves only unreferenced partitions behind.
The audit table itself is append-only: a RUNNING event at start and a SUCCESS or FAILED event at
the end, so the record of an attempt survives the attempt's own failure.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyhouse.feeds import FEEDS
from tallyhouse.plans.warehouse import COUNTER_COLUMNS, Warehouse
from tallyhouse.session import together

SNAPSHOTS = ("stage_store", "stage_product", "stage_customer", "dim_store", "dim_product",
             "dim_customer")
APPENDS = ("stage_sales", "fact_sales")
BY_DATE = frozenset(f"raw_{name}" for name in FEEDS)  # tables kept in folders by batch date
AUDIT_SCHEMA = ("batch_id bigint, commit_id bigint, batch_date date, status string, "
                + ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS)
                + ", error_message string, event_time timestamp_ntz, event_seq int, "
                  "state_written boolean, replaced array<string>")
AUDIT_LOG_SCHEMA = ("batch_id bigint, batch_date date, status string, "
                    + ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS)
                    + ", error_message string, started_at timestamp_ntz, finished_at timestamp_ntz,"
                      " commit_id bigint, state_written boolean")
WITHDRAWN = "WITHDRAWN"  # status of a failed run of several dates, which are attempted again in shorter runs
IGNORED_PARTITION = 0  # manifest rows of files that belong to no batch are always visible


@dataclass(frozen=True)
class Commit:
    commit_id: int
    batch_date: dt.date | None  # none for a rewrite of stored rows
    state_written: bool
    replaced: frozenset[str] = frozenset()  # partitions, as <table>/<batch id>, whose rows this commit holds anew


class WarehouseStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # The audit table has one writer, this store, so its committed ids are re-read only
        # after this store appends an event.
        self._commits: list[Commit] | None = None

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}"

    def partition_path(self, table: str, batch_id: int) -> str:
        return f"{self.path}/{table}/batch_id={batch_id}"

    # ---- audit ----------------------------------------------------------------------------

    def append_events(self, rows: list[dict]) -> None:
        names = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
        data = [tuple(r.get(n) for n in names) for r in rows]
        (self.spark.createDataFrame(data, AUDIT_SCHEMA).coalesce(1)
             .write.mode("append").parquet(self.table_path("audit")))
        self._commits = None

    def events(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.table_path("audit"))
        except AnalysisException:
            return None

    def next_batch_id(self) -> int:
        ev = self.events()
        if ev is None:
            return 1
        top = ev.agg(F.max("batch_id")).first()[0]
        return int(top or 0) + 1

    def audit_log(self) -> DataFrame:
        """One row per attempt at a batch: its latest event, with start and finish times.

        Withdrawn runs are left out: each of their dates has an attempt of its own, or is still pending.
        """
        ev = self.events()
        if ev is not None:
            ev = ev.where(F.col("batch_date").isNotNull())
        if ev is None:
            return self.spark.createDataFrame([], AUDIT_LOG_SCHEMA)
        last = F.max_by(F.struct(*[F.col(c) for c in ev.columns]), F.col("event_seq"))
        per = ev.groupBy("batch_id").agg(
            last.alias("e"),
            F.min(F.when(F.col("event_seq") == 0, F.col("event_time"))).alias("started_at"),
            F.max(F.when(F.col("event_seq") == 1, F.col("event_time"))).alias("finished_at"))
        return per.where(F.col("e.status") != WITHDRAWN).select("batch_id", "e.batch_date", "e.status",
                          *[F.col(f"e.{c}") for c in COUNTER_COLUMNS],
                          "e.error_message", "started_at", "finished_at",
                          "e.commit_id", "e.state_written")

    def commits(self) -> list[Commit]:
        """Successful attempts in batch-id order (a list bounded by the number of attempts)."""
        if self._commits is None:
            ev = self.events()
            rows = [] if ev is None else (
                ev.where(F.col("status") == "SUCCESS").orderBy("batch_id")
                  .select("commit_id", "batch_date", "state_written", "replaced").collect())
            self._commits = [Commit(int(r[0]), r[1], bool(r[2]), frozenset(r[3] or ())) for r in rows]
        return list(self._commits)

    def committed_dates(self) -> list[dt.date]:
        return sorted({c.batch_date for c in self.commits() if c.batch_date is not None})

    # ---- data -----------------------------------------------------------------------------

    def write_partition(self, table: str, batch_id: int, df: DataFrame) -> None:
        """What a batch adds to ``table``."""
        by = ("batch_date",) if table in BY_DATE else ()
        df.write.mode("errorifexists").partitionBy(*by).parquet(self.partition_path(table, batch_id))

    def visible(self, table: str) -> list[int]:
        """Ids of the partitions of ``table`` that readers see: committed, and not replaced since."""
        commits = self.commits()
        replaced = frozenset().union(*(c.replaced for c in commits))
        return sorted({c.commit_id for c in commits if f"{table}/{c.commit_id}" not in replaced})

    def replace(self, rewritten: dict[str, tuple[list[int], DataFrame]], at: dt.datetime,
                snapshots: dict[str, DataFrame] | None = None) -> None:
        """Hold the rows of some partitions anew: per table, the ids of its partitions and their new rows.

        ``snapshots`` has all the masters and dimensions, if any of them changes too.  One event switches
        everything, so readers see the old partitions or the new one.  The old files stay for readers that
        still use them.
        """
        commit_id = self.next_batch_id()
        event = {"batch_id": commit_id, "commit_id": commit_id, "event_time": at,
                 "state_written": snapshots is not None}
        # A rewrite that fails leaves files behind, so its id must not be given out again.
        self.append_events([{**event, "status": "RUNNING", "event_seq": 0}])
        written = {table: rows for table, (_, rows) in rewritten.items()} | (snapshots or {})
        together({table: partial(self.write_partition, table, commit_id, rows) for table, rows in written.items()})
        self.append_events([{**event, "status": "SUCCESS", "event_seq": 1,
                             "replaced": [f"{table}/{i}" for table, (ids, _) in rewritten.items() for i in ids]}])

    def files(self, table: str) -> DataFrame:
        """``batch_id`` and ``length`` of every data file that a full read of ``table`` opens."""
        try:
            listed = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                          .load(self.table_path(table)))
        except AnalysisException:
            return self.spark.createDataFrame([], "batch_id int, length bigint")
        return listed.where(F.col("batch_id").isin(*self.visible(table))).select("batch_id", "length")

    def read_committed(self, table: str, also: tuple[int, ...] = ()) -> DataFrame | None:
        """Rows of ``table`` written by committed batches, and by the partitions ``also`` (pruned by id)."""
        return self.read_partitions(table, [*self.visible(table), *also])

    def read_partitions(self, table: str, ids: list[int]) -> DataFrame | None:
        """Rows of some partitions of ``table``; None if there are no ids or no such table."""
        rows = self._partitions(table, ids)
        return None if rows is None else rows.drop("batch_id")

    def _partitions(self, table: str, ids: list[int]) -> DataFrame | None:
        if not ids:
            return None
        try:
            df = self.spark.read.option("basePath", self.table_path(table)).parquet(
                self.table_path(table))
        except AnalysisException:
            return None
        return df.where(F.col("batch_id").isin(*ids))

    def exchanged(self, table: str, gone: DataFrame, new: DataFrame) -> tuple[list[int], DataFrame]:
        """What ``replace`` needs to put the rows ``new`` in the place of the rows that match ``gone``.

        ``gone`` holds values of some of the table's columns.  Only partitions with such rows are rewritten.
        """
        stored = self._partitions(table, self.visible(table))
        if stored is None:
            return [], new
        hit = stored.join(gone, gone.columns, "left_semi").select("batch_id").distinct()
        ids = [r[0] for r in hit.collect()]  # at most one per batch
        kept = self.read_partitions(table, ids)
        return ids, new if kept is None else kept.join(gone, gone.columns, "left_anti").unionByName(new)

    def read_state(self) -> Warehouse | None:
        commits = self.commits()
        with_state = [c.commit_id for c in commits if c.state_written]
        if not with_state:
            return None
        latest = max(with_state)
        snaps = {t: self.spark.read.parquet(self.partition_path(t, latest)) for t in SNAPSHOTS}
        appends = {t: self.read_committed(t) for t in APPENDS}
        return Warehouse(**snaps, **appends)

    def applied_files(self) -> DataFrame:
        """Every file that a committed batch has applied: ``file_path``, ``batch_date`` and the commit's ``recorded_seq``."""
        listed = self.read_committed("manifest")
        return (self.spark.createDataFrame([], "file_path string, batch_date date, recorded_seq bigint")
                if listed is None else listed.select("file_path", "batch_date", "recorded_seq"))

    def manifest(self) -> DataFrame | None:
        m = self.read_committed("manifest", (IGNORED_PARTITION,))
        if m is None:
            return None
        latest = F.max_by(F.struct(*[F.col(c) for c in m.columns]), F.col("recorded_seq"))
        return m.groupBy("file_path").agg(latest.alias("m")).select("m.*").drop("recorded_seq")

    def branch(self, path: str) -> WarehouseStore:
        """A new warehouse at ``path`` with the state, manifest and audit log committed here.

        Runs tried on it leave this warehouse alone.
        """
        new = WarehouseStore(self.spark, path)
        states = sorted({c.commit_id for c in self.commits() if c.state_written})
        if states:
            for name, df in self.read_state().tables().items():
                new.write_partition(name, states[-1], df)
        listed = self.read_committed("manifest", (IGNORED_PARTITION,))
        if listed is not None:
            new.write_partition("manifest", IGNORED_PARTITION, listed)
        if self.events() is not None:
            self.events().write.parquet(new.table_path("audit"))
        return new

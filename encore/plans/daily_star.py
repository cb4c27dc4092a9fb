"""The star schema kept in day partitions and brought up to date file by file.

The fact and the time dimension are partitioned by event day, so a daily file costs the days it touches. Users, songs and
artists are small; each load writes them anew as a numbered snapshot. A ledger of load attempts decides what counts: a
file is loaded when the ledger says 'success', and the snapshots of the last such attempt are the current ones. A run that
stops anywhere continues with the file it stopped at, and repeating that file changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from encore.functions import batch_date, epoch_ms_to_second
from encore.operators.merge import keep_latest_batch
from encore.operators.partitioned import DayTable
from encore.operators.relational import best_row_per_key
from encore.plans import loads, star
from encore.plans.staging import STAGED_LOG_COLUMNS, file_verdicts, parse_log_lines
from encore.session import read_table, work_dir

log = logging.getLogger(__name__)

LEDGER_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("attempt", IntegerType()),
    StructField("status", StringType()),
    StructField("started_at", TimestampType()),
    StructField("finished_at", TimestampType()),
    StructField("snapshot", LongType()),
])
DIMENSIONS = {"users": star.USERS_SCHEMA, "songs": star.SONGS_SCHEMA, "artists": star.ARTISTS_SCHEMA}


class EmptyTable(RuntimeError):
    """A load left a table of the star schema without rows."""


def event_day(ts: str) -> Column:
    """UTC date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_second(ts))


def days_of(events: DataFrame) -> list[dt.date | None]:
    """Event days in a batch, None included where a row has no time. A daily file has few."""
    return [r[0] for r in events.select(event_day("ts")).distinct().collect()]


@dataclass
class DailyStar:
    """The stored star schema under one folder."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        self.fact = DayTable(self.spark, f"{self.root}/songplays", star.SONGPLAYS_SCHEMA, tuple(star.SONGPLAYS_KEY))
        self.times = DayTable(self.spark, f"{self.root}/times", star.TIMES_SCHEMA, tuple(star.TIMES_KEY))
        self._note(self.spark.createDataFrame([], LEDGER_SCHEMA))

    def _note(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(f"{self.root}/ledger")

    @property
    def _entries(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/ledger")

    def ledger(self) -> DataFrame:
        """One row for each attempt to load a file, with its last known status."""
        return best_row_per_key(self._entries, ["source_file", "attempt"], [F.col("finished_at").desc_nulls_last()])

    def loaded_files(self) -> DataFrame:
        return self._entries.where("status = 'success'").select("source_file").distinct()

    def dimension(self, name: str, snapshot: int | None = None) -> DataFrame:
        """Users, songs or artists as of the last successful load, or of one snapshot."""
        if snapshot is None:
            snapshot = self._entries.where("status = 'success'").agg(F.coalesce(F.max("snapshot"), F.lit(0))).first()[0]
        return self.spark.read.schema(DIMENSIONS[name]).parquet(f"{self.root}/{name}/snapshot-{snapshot:08d}")

    def _write(self, name: str, rows: DataFrame, snapshot: int) -> None:
        rows.write.parquet(f"{self.root}/{name}/snapshot-{snapshot:08d}")

    def start(self, events: DataFrame, catalog: DataFrame, users: DataFrame, ledger: DataFrame) -> None:
        """Fill an empty star schema with a range of days in one pass, and take over a ledger of earlier loads."""
        self._write("users", loads.backfill_users(users, events), 0)
        self._write("songs", star.song_rows(catalog), 0)
        self._write("artists", star.artist_rows(catalog), 0)
        self.times.append(star.time_rows(events), event_day("time_id"))
        daily = star.fact_rows(events, self.dimension("artists", 0), self.dimension("songs", 0), carry=("batch_date",))
        self.fact.append(keep_latest_batch(daily, star.SONGPLAYS_KEY, "batch_date").drop("batch_date"), event_day("unix_ts"))
        self._note(ledger.select(*(F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA if f.name != "snapshot"), F.lit(None).cast("long").alias("snapshot")))

    def _attempt(self, source_file: str) -> tuple[int, int]:
        """Numbers of a new attempt and of its snapshots. No two attempts share a snapshot."""
        last = self._entries.agg(F.max(F.when(F.col("source_file") == source_file, F.col("attempt"))), F.max("snapshot")).first()
        return (last[0] or 0) + 1, (last[1] or 0) + 1

    def load_file(self, source_file: str, events: DataFrame, catalog: DataFrame) -> None:
        """Load one daily file: users, songs, artists and times first, then the fact, then the ledger.

        Raises ``EmptyTable``, and notes the failure, when songs, artists, times or the fact have no rows afterwards."""
        attempt, snapshot = self._attempt(source_file)
        started = dt.datetime.now()

        def note(status: str, finished: dt.datetime | None) -> None:
            self._note(self.spark.createDataFrame([(source_file, attempt, status, started, finished, snapshot)], LEDGER_SCHEMA).coalesce(1))

        note("running", None)
        try:
            self._write("users", star.load_users(self.dimension("users"), events), snapshot)
            self._write("songs", star.load_songs(self.dimension("songs"), catalog), snapshot)
            self._write("artists", star.load_artists(self.dimension("artists"), catalog), snapshot)
            days = days_of(events)
            known = self.times.stored(days).select(*star.TIMES_SCHEMA.fieldNames())
            self.times.append(star.new_time_rows(known, events), event_day("time_id"), source_file)
            rows = star.fact_rows(events, self.dimension("artists", snapshot), self.dimension("songs", snapshot))
            self.fact.replace(rows, event_day("unix_ts"), days, source_file)
            tables = {"songs": self.dimension("songs", snapshot), "artists": self.dimension("artists", snapshot), "times": self.times.read(), "songplays": self.fact.read()}
            if empty := [name for name, table in tables.items() if table.isEmpty()]:
                raise EmptyTable(f"{source_file} left {', '.join(empty)} without rows")
        except Exception:
            note("failed", dt.datetime.now())
            raise
        note("success", dt.datetime.now())

    def reject(self, source_file: str, reason: str) -> None:
        """Note that a file could not be read; nothing of it is loaded."""
        now = dt.datetime.now()
        log.error("%s is not loaded: %s", source_file, reason)
        self._note(self.spark.createDataFrame([(source_file, self._attempt(source_file)[0], "failed", now, now, None)], LEDGER_SCHEMA).coalesce(1))


def pending_files(target: DailyStar, lines: DataFrame) -> Iterator[tuple[str, str | None, DataFrame]]:
    """Raw files without a success in the ledger, in date order, as (name, why it is unusable, typed rows).

    All lines are parsed once and stored by file, so each load reads its own part."""
    pending = lines.join(target.loaded_files(), "source_file", "left_anti")
    folder = work_dir(target.spark, "parsed-lines")
    parsed = parse_log_lines(pending)
    parsed.write.partitionBy("source_file").parquet(folder)
    stored = target.spark.read.schema(parsed.schema).parquet(folder)
    # One row for each pending file; files without a date in their name come last.
    order = [F.col("day").asc_nulls_last(), "source_file"]
    for r in file_verdicts(stored).withColumn("day", batch_date("source_file")).orderBy(*order).collect():
        reason = f"line {r.first_bad_line}: {r.reason}" if r.bad_lines else None
        yield r.source_file, reason, stored.where((F.col("source_file") == r.source_file) & ~F.col("blank")).select(*STAGED_LOG_COLUMNS)


def catch_up(target: DailyStar, lines: DataFrame, catalog: DataFrame) -> list[str]:
    """Load every pending raw file in date order; returns the files loaded.

    A file loads whole or not at all. The first one that cannot be read, or whose load fails its check, is noted as failed
    and ends the run, because later days build on it."""
    loaded = []
    for source_file, reason, events in pending_files(target, lines):
        if reason:
            target.reject(source_file, reason)
            break
        try:
            target.load_file(source_file, events, catalog)
        except EmptyTable as failed:
            log.error("%s", failed)
            break
        loaded.append(source_file)
    return loaded


def run_catch_up_load(spark: SparkSession, folder: str, first=loads.FIRST_DAY, last=loads.LAST_DAY) -> DataFrame:
    """The play fact after loading all pending raw files on top of the staged days from ``first`` to ``last``."""
    target = DailyStar(spark, work_dir(spark, "daily-star"))
    catalog = read_table(spark, folder, "song_catalog")
    events = loads.events_of_days(read_table(spark, folder, "listens"), first, last)
    target.start(events, catalog, star.known_users(read_table(spark, folder, "known_users")), read_table(spark, folder, "loaded_files"))
    catch_up(target, read_table(spark, folder, "log_lines"), catalog)
    return target.fact.read()


CHANGES = "batch_date date, event_day date, deleted bigint, inserted bigint, rows_after bigint"


def load_days(fact: DayTable, daily: DataFrame) -> DataFrame:
    """Load fact rows (with ``batch_date``) day by day; one row for each batch and event day says what changed.

    Only partitions with plays of the batch are read and rewritten."""
    # One entry for each batch and event day that occur together.
    touched: dict[dt.date, list[dt.date | None]] = {}
    for r in daily.select("batch_date", event_day("unix_ts").alias("day")).distinct().collect():
        touched.setdefault(r.batch_date, []).append(r.day)
    changes, rows_of = [], {}
    for batch in sorted(touched):
        days = touched[batch]
        fact.replace(daily.where(F.col("batch_date") == F.lit(batch)).drop("batch_date"), event_day("unix_ts"), days, batch.isoformat())
        for day, (inserted, after) in fact.counts(days, batch.isoformat()).items():
            changes.append((batch, day, rows_of.get(day, 0) + inserted - after, inserted, after))
            rows_of[day] = after
    return fact.spark.createDataFrame(changes, CHANGES)


def run_load_fact_by_day(spark: SparkSession, folder: str, first=loads.FIRST_DAY, last=loads.LAST_DAY) -> DataFrame:
    """What each daily file from ``first`` to ``last`` changed in a fact that has one partition per event day."""
    events = loads.events_of_days(read_table(spark, folder, "listens"), first, last)
    prepared = loads.daily_fact_rows(events, read_table(spark, folder, "song_catalog"))
    rows = work_dir(spark, "daily-rows")
    prepared.write.partitionBy("batch_date").parquet(rows)
    fact = DayTable(spark, work_dir(spark, "fact-by-day"), star.SONGPLAYS_SCHEMA, tuple(star.SONGPLAYS_KEY))
    return load_days(fact, spark.read.schema(prepared.schema).parquet(rows))

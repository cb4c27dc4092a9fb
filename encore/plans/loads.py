"""Loads over days: one day, a backfilled range, a replayed day, a full refresh.

A row's batch date is the date in its daily file's name.  Loading days one
after another with delete-then-insert has a closed form that needs a single
pass over the range, which is what the range loads compute:

* fact: for each non-NULL (ts, sessionid) only the distinct play rows of its
  latest batch date survive; rows with a NULL key part survive from every day
  (distinct within the day), because NULL never matches a delete;
* users: each user id seen takes its state from its last batch date, or
  disappears when it was not signed in on that date;
* times: grow by the ts values not seen before.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from encore.functions import batch_date, user_id
from encore.operators.merge import keep_latest_batch, replace_by_key
from encore.operators.quality import QualityCheckFailed, SqlRule, enforce, quality_report, sql_rule_report
from encore.operators.relational import best_row_per_key
from encore.operators.sinks import Warehouse
from encore.plans.star import (
    ARTISTS_KEY,
    ARTISTS_SCHEMA,
    LOGGED_IN,
    SONGPLAYS_KEY,
    SONGPLAYS_SCHEMA,
    SONGS_KEY,
    SONGS_SCHEMA,
    TIMES_SCHEMA,
    USERS_KEY,
    USERS_SCHEMA,
    artist_rows,
    build_star,
    fact_rows,
    known_users,
    load_artists,
    load_songs,
    load_times,
    new_time_rows,
    load_users,
    song_rows,
    user_delete_keys,
    user_rows,
)
from encore.session import read_table, work_dir

log = logging.getLogger(__name__)

STAR_TABLES = ("users", "songs", "artists", "times", "songplays")
STAR_SCHEMAS = {
    "users": USERS_SCHEMA,
    "songs": SONGS_SCHEMA,
    "artists": ARTISTS_SCHEMA,
    "times": TIMES_SCHEMA,
    "songplays": SONGPLAYS_SCHEMA,
}

FIRST_DAY = dt.date(2018, 11, 1)
LAST_DAY = dt.date(2018, 11, 30)


def _date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def with_batch_date(events: DataFrame) -> DataFrame:
    return events.withColumn("batch_date", batch_date("source_file"))


def events_of_days(events: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Events whose batch date lies in [first, last], with a ``batch_date`` column."""
    first, last = _date(first), _date(last)
    dated = with_batch_date(events)
    return dated.where(F.col("batch_date").between(F.lit(first), F.lit(last)))


def events_of_day(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Events of one daily file.  The name test is pushed to the Parquet scan."""
    day = _date(day)
    named = events.where(F.col("source_file").contains(day.isoformat()))
    return events_of_days(named, day, day)


# ---------------------------------------------------------------- one day, stored

FACT_LOG_SCHEMA = StructType(list(SONGPLAYS_SCHEMA.fields)).add("load_seq", LongType())


COMPACTED_SCHEMA = StructType().add("through_seq", LongType())


def _compacted_through(warehouse: Warehouse) -> int:
    if not warehouse.exists("songplays_compacted"):
        return 0
    return warehouse.read("songplays_compacted").first()["through_seq"]


def stored_fact(warehouse: Warehouse) -> DataFrame:
    """The stored fact: per (unix_ts, session_id), the rows of the latest load that carried it.

    The fact is an append-only log of loads, so a load writes only its own
    rows; this view applies the deletes.  A NULL key part never matches, so
    such rows survive from every load, as with delete-then-insert.  Loads
    folded into the compacted base by ``compact_fact`` are read from it, and
    only the later loads are applied on top: base rows whose key a later load
    carries are replaced by that load's rows.
    """
    through = _compacted_through(warehouse)
    log = warehouse.log("songplays").read(FACT_LOG_SCHEMA, after=through)
    tail = keep_latest_batch(log, SONGPLAYS_KEY, "load_seq").drop("load_seq")
    if through == 0:
        return tail
    base = warehouse.read(_base_name(through), SONGPLAYS_SCHEMA)
    return replace_by_key(base, tail, SONGPLAYS_KEY)


def _base_name(through: int) -> str:
    return f"songplays_base_{through:012d}"


def compact_fact(warehouse: Warehouse) -> int:
    """Fold every committed load of the fact into a new base table; returns the last load folded.

    A base is named after the last load in it, so recording that number is the
    one step that switches readers over: a compaction that stops before it
    leaves them on the previous base.  The log itself is left untouched.
    """
    through = max(warehouse.log("songplays").committed(), default=0)
    before = _compacted_through(warehouse)
    if through <= before:
        return through
    newer = warehouse.log("songplays").read(FACT_LOG_SCHEMA, after=before).where(F.col("load_seq") <= F.lit(through))
    latest = keep_latest_batch(newer, SONGPLAYS_KEY, "load_seq").drop("load_seq")
    base = warehouse.read(_base_name(before), SONGPLAYS_SCHEMA) if before else None
    folded = latest if base is None else replace_by_key(base, latest, SONGPLAYS_KEY)
    warehouse.replace(_base_name(through), folded)
    warehouse.replace("songplays_compacted", warehouse.spark.createDataFrame([(through,)], COMPACTED_SCHEMA))
    return through


def stored_times(warehouse: Warehouse) -> DataFrame:
    """The stored time dimension: every appended row (each ts is appended once)."""
    return warehouse.log("times").read(TIMES_SCHEMA)


def stored_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """All five stored tables."""
    return {
        "users": warehouse.read("users", USERS_SCHEMA),
        "songs": warehouse.read("songs", SONGS_SCHEMA),
        "artists": warehouse.read("artists", ARTISTS_SCHEMA),
        "times": stored_times(warehouse),
        "songplays": stored_fact(warehouse),
    }


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row count observed while it is written (no extra pass)."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def load_day(warehouse: Warehouse, events: DataFrame, catalog: DataFrame, rules: DataFrame | None = None) -> dict:
    """Load one batch into the stored star schema, then run the quality rules.

    Dimensions load before the fact, and the fact looks its ids up in the
    dimensions just written.  Users, songs and artists are written as new
    snapshots; times and the fact only append this batch's rows, so a day's
    load costs the day's data, not the whole history.  A failed step leaves
    the earlier state readable, and a rerun of the same day changes nothing
    for non-NULL keys.  The rules run after all loads; every rule is
    evaluated and any failure raises after the report.

    Returns the rows each table's insert wrote (deletes are not counted) and
    the quality report.
    """
    wh = warehouse
    inserted = {}
    users, inserted["users"] = counted(user_rows(events))
    wh.replace("users", replace_by_key(wh.read("users", USERS_SCHEMA), users, USERS_KEY, delete_keys=user_delete_keys(events)))
    songs, inserted["songs"] = counted(song_rows(catalog))
    wh.replace("songs", replace_by_key(wh.read("songs", SONGS_SCHEMA), songs, SONGS_KEY))
    artists, inserted["artists"] = counted(artist_rows(catalog))
    wh.replace("artists", replace_by_key(wh.read("artists", ARTISTS_SCHEMA), artists, ARTISTS_KEY))
    times = wh.log("times")
    new_times, inserted["times"] = counted(new_time_rows(stored_times(wh), events))
    times.append(new_times, times.next_segment())
    fact = wh.log("songplays")
    seq = fact.next_segment()
    rows, inserted["songplays"] = counted(fact_rows(events, wh.read("artists"), wh.read("songs")))
    fact.append(rows.withColumn("load_seq", F.lit(seq).cast("bigint")), seq)
    result = {"inserted": {t: o.get.get("rows", 0) for t, o in inserted.items()}, "report": []}
    if rules is not None:
        result["report"] = enforce(quality_report(rules, stored_star(wh)))
    return result


def run_daily_load(spark: SparkSession, folder: str, day: dt.date | str = "2018-11-15") -> DataFrame:
    """The song-play fact after loading one day over the known users, checked by the rules.

    The checks run after the loads have been committed, so a failed rule fails
    the run (it is logged with every rule's result) without undoing the load;
    the stored fact is returned either way.
    """
    warehouse = Warehouse(spark, work_dir(spark, "daily-load"))
    warehouse.replace("users", known_users(read_table(spark, folder, "known_users")))
    events = events_of_day(read_table(spark, folder, "listens"), day).drop("batch_date")
    try:
        load_day(warehouse, events, read_table(spark, folder, "song_catalog"), read_table(spark, folder, "quality_rules"))
    except QualityCheckFailed as failed:
        log.error("daily load of %s failed its quality gate: %s", day, failed)
    return stored_fact(warehouse)


# ---------------------------------------------------------------- ranges in one pass

def daily_fact_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows of each day, distinct within the day, with their ``batch_date``."""
    return fact_rows(events, artist_rows(catalog), song_rows(catalog), carry=("batch_date",))


def backfill_fact(events: DataFrame, catalog: DataFrame, null_safe: bool = False) -> DataFrame:
    """The fact a day-by-day replay of ``events`` (with ``batch_date``) would leave."""
    daily = daily_fact_rows(events, catalog)
    return keep_latest_batch(daily, SONGPLAYS_KEY, "batch_date", null_safe=null_safe).drop("batch_date")


def backfill_user_rows(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(inserted rows, delete keys) equal to replaying the users load day by day.

    Each user id takes its last batch date over all its events; it gets the
    latest signed-in row of that date, or no row when it was not signed in then.
    """
    ids = events.select(user_id("userid").alias("user_id"), "batch_date").where(F.col("user_id").isNotNull())
    last = ids.groupBy("user_id").agg(F.max("batch_date").alias("batch_date"))
    signed_in = events.where(F.col("auth") == LOGGED_IN)
    per_day = best_row_per_key(
        signed_in.select(
            user_id("userid").alias("user_id"), "batch_date", "ts",
            F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"), "gender", "level",
        ),
        ["user_id", "batch_date"],
        [
            F.col("ts").desc_nulls_first(),
            F.col("first_name").asc_nulls_last(),
            F.col("last_name").asc_nulls_last(),
            F.col("gender").asc_nulls_last(),
            F.col("level").asc_nulls_last(),
        ],
    )
    rows = per_day.join(last, ["user_id", "batch_date"]).select(*USERS_SCHEMA.fieldNames())
    return rows, last.select("user_id")


def backfill_users(users: DataFrame, events: DataFrame) -> DataFrame:
    rows, delete_keys = backfill_user_rows(events)
    return replace_by_key(users, rows, USERS_KEY, delete_keys=delete_keys)


def backfill(events: DataFrame, catalog: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """All five tables after loading every batch date of ``events`` in date order.

    The catalog has no date and is loaded once.
    """
    spark = events.sparkSession
    return {
        "users": backfill_users(users, events),
        "songs": load_songs(spark.createDataFrame([], SONGS_SCHEMA), catalog),
        "artists": load_artists(spark.createDataFrame([], ARTISTS_SCHEMA), catalog),
        "times": load_times(spark.createDataFrame([], TIMES_SCHEMA), events),
        "songplays": backfill_fact(events, catalog),
    }


def load_range(warehouse: Warehouse, events: DataFrame, catalog: DataFrame) -> None:
    """Load every batch date of ``events`` into the stored star schema in one pass.

    Leaves what loading the dates one after another would leave in all five
    tables.  The fact looks its ids up in the dimensions just written.
    """
    wh = warehouse
    wh.replace("users", backfill_users(wh.read("users", USERS_SCHEMA), events))
    wh.replace("songs", load_songs(wh.read("songs", SONGS_SCHEMA), catalog))
    wh.replace("artists", load_artists(wh.read("artists", ARTISTS_SCHEMA), catalog))
    times, fact = wh.log("times"), wh.log("songplays")
    times.append(new_time_rows(stored_times(wh), events), times.next_segment())
    seq = fact.next_segment()
    daily = fact_rows(events, wh.read("artists"), wh.read("songs"), carry=("batch_date",))
    rows = keep_latest_batch(daily, SONGPLAYS_KEY, "batch_date").drop("batch_date")
    fact.append(rows.withColumn("load_seq", F.lit(seq).cast("bigint")), seq)


def run_backfill_range(spark: SparkSession, folder: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """The stored fact after loading the daily files from ``first`` to ``last`` into all five tables."""
    warehouse = Warehouse(spark, work_dir(spark, "backfill"))
    warehouse.replace("users", known_users(read_table(spark, folder, "known_users")))
    load_range(warehouse, events_of_days(read_table(spark, folder, "listens"), first, last), read_table(spark, folder, "song_catalog"))
    return stored_fact(warehouse)


def run_backfill_users(spark: SparkSession, folder: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """The users table after loading the daily files from ``first`` to ``last`` in order."""
    events = events_of_days(read_table(spark, folder, "listens"), first, last)
    return backfill_users(known_users(read_table(spark, folder, "known_users")), events)


def run_replay_day(spark: SparkSession, folder: str, day="2018-11-10", first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Users after loading the range and then loading ``day`` once more.

    Replaying an old day rolls its users back to that day's state.
    """
    listens = read_table(spark, folder, "listens")
    after_range = backfill_users(known_users(read_table(spark, folder, "known_users")), events_of_days(listens, first, last))
    return load_users(after_range, events_of_day(listens, day))


def run_full_refresh(spark: SparkSession, folder: str, table: str = "users") -> DataFrame:
    """One dimension (users, songs, artists or times) rebuilt from the staged data alone: the target is emptied first."""
    if table not in STAR_TABLES or table == "songplays":
        raise ValueError(f"{table} is not a dimension")
    return build_star(read_table(spark, folder, "listens"), read_table(spark, folder, "song_catalog"))[table]


def run_null_safe_replace(spark: SparkSession, folder: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """The fact after loading the range twice with NULL keys matching each other.

    With null-safe keys each (ts, sessionid), NULLs included, keeps the rows of
    its latest batch date, so the second pass changes nothing.
    """
    events = events_of_days(read_table(spark, folder, "listens"), first, last)
    return backfill_fact(events, read_table(spark, folder, "song_catalog"), null_safe=True)


def load_row_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per batch date: rows the fact insert writes, and fact rows its delete removes.

    A fact row of day e with key k is deleted by the next day after e whose
    plays carry k; NULL keys are never deleted.
    """
    daily = daily_fact_rows(events, catalog)
    inserted = daily.groupBy("batch_date").agg(F.count(F.lit(1)).alias("inserted"))
    keyed = daily.where(F.col("unix_ts").isNotNull() & F.col("session_id").isNotNull())
    per_key_day = keyed.groupBy("unix_ts", "session_id", "batch_date").agg(F.count(F.lit(1)).alias("n"))
    nxt = F.lead("batch_date").over(Window.partitionBy("unix_ts", "session_id").orderBy("batch_date"))
    deleted = (
        per_key_day.withColumn("deleted_on", nxt).where(F.col("deleted_on").isNotNull())
        .groupBy(F.col("deleted_on").alias("batch_date")).agg(F.sum("n").alias("deleted"))
    )
    days = events.select("batch_date").distinct()
    return days.join(inserted, "batch_date", "left").join(deleted, "batch_date", "left").select(
        "batch_date",
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"),
    )


def run_load_row_count(spark: SparkSession, folder: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Rows inserted and deleted in the fact by each day of the range."""
    events = events_of_days(read_table(spark, folder, "listens"), first, last)
    return load_row_counts(events, read_table(spark, folder, "song_catalog"))


def check_tables(warehouse: Warehouse, rules: DataFrame, tables: dict[str, DataFrame], report: str = "quality_report") -> None:
    """Evaluate every rule, store the report, then raise if any rule failed."""
    warehouse.replace(report, quality_report(rules, tables))
    enforce(warehouse.read(report))


def run_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report of every rule, over a one-batch load of all staged data. A failed rule fails the check (it is logged)."""
    warehouse = Warehouse(spark, work_dir(spark, "quality"))
    users, listens, catalog, rules = (read_table(spark, folder, t) for t in ("known_users", "listens", "song_catalog", "quality_rules"))
    try:
        check_tables(warehouse, rules, build_star(listens, catalog, users))
    except QualityCheckFailed as failed:
        log.error("%s", failed)
    return warehouse.read("quality_report")


#: The fact is not empty and has artists, times are recent, the first user is known, every play has its time row.
SQL_RULES = (
    SqlRule(1, "SELECT COUNT(*) FROM songplays", 0),
    SqlRule(2, "SELECT COUNT(DISTINCT artist_id) FROM songplays", 0),
    SqlRule(3, "SELECT MIN(year_col) FROM times", 2017),
    SqlRule(4, "SELECT user_id FROM users WHERE user_id = 1", 0),
    SqlRule(5, "SELECT 1 - COUNT(*) FROM songplays WHERE NOT EXISTS (SELECT 1 FROM times WHERE time_id = unix_ts)", 0),
)


def check_with_sql(warehouse: Warehouse, rules: tuple[SqlRule, ...] = SQL_RULES, report: str = "sql_quality_report") -> None:
    """Run the rules' queries on the stored star schema, store the report, then raise if any rule failed.

    The queries name the tables plainly. Their views live in a session of their own and leave the caller's alone.
    """
    session = warehouse.spark.newSession()
    for name in STAR_TABLES:
        Warehouse(session, warehouse.root).read(name).createOrReplaceTempView(name)
    warehouse.replace(report, sql_rule_report(session, rules))
    enforce(warehouse.read(report))


def run_sql_quality_rules(spark: SparkSession, folder: str, rules: tuple[SqlRule, ...] = SQL_RULES) -> DataFrame:
    """The report of rules that carry their own query, over a one-batch load of all staged data."""
    warehouse = Warehouse(spark, work_dir(spark, "sql-quality"))
    users, listens, catalog = (read_table(spark, folder, t) for t in ("known_users", "listens", "song_catalog"))
    for name, table in build_star(listens, catalog, users).items():
        warehouse.replace(name, table)
    try:
        check_with_sql(warehouse, rules)
    except QualityCheckFailed as failed:
        log.error("%s", failed)
    return warehouse.read("sql_quality_report")


# ---------------------------------------------------------------- caller SQL

# Plays of each song in each month; table names are parameters bound to DataFrames.
SONG_MONTHS_SQL = """
SELECT trim(song) AS song, date_format(timestampadd(DAY, floor(ts / 86400000), TIMESTAMP_NTZ'1970-01-01 00:00:00'), 'yyyy-MM') AS month, count(*) AS plays
FROM {events}
WHERE page = 'NextSong' AND song IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def sql_load(spark: SparkSession, select: str, tables: dict[str, DataFrame], target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a caller's SELECT, merged into ``target`` by ``keys``.

    ``select`` names its inputs as ``{name}`` placeholders; each is bound to the
    DataFrame of that name, so table names stay configurable and no temporary
    view leaks into the session.
    """
    rows = spark.sql(select, **tables)
    return replace_by_key(target, rows, keys)


def run_sql_load(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per song and month from SQL text: the first half of the month, then the month whole, merged by key."""
    listens = read_table(spark, folder, "listens")
    target = spark.createDataFrame([], "song string, month string, plays bigint")
    for last in ("2018-11-15", LAST_DAY):
        target = sql_load(spark, SONG_MONTHS_SQL, {"events": events_of_days(listens, FIRST_DAY, last)}, target, ["song", "month"])
    return target

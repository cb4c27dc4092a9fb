"""The star schema: four dimensions and the song-play fact.

Each ``*_rows`` function turns staged data into the rows one load inserts;
each ``load_*`` function applies those rows to a current target with the
table's load mode.  ``run_*`` functions read the given tables from a folder
and return the table after one load of all staged data into empty targets
(users start from the known users).

Staged activity (``listens``) has one row per logged event; the staged catalog
(``song_catalog``) one row per catalog record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from encore.functions import (
    bounded_text,
    default_if_blank,
    epoch_ms_to_second,
    text_to_double,
    user_id,
    weekday_name,
)
from encore.operators.merge import distinct_rows, replace_by_key
from encore.operators.relational import best_row_per_key, lookup_best
from encore.operators.sinks import Warehouse
from encore.session import read_table, work_dir

SONGPLAYS_SCHEMA = StructType([
    StructField("unix_ts", LongType()),
    StructField("session_id", LongType()),
    StructField("artist_id", StringType()),
    StructField("song_id", StringType()),
    StructField("user_id", IntegerType()),
    StructField("level", StringType()),
    StructField("user_location", StringType()),
    StructField("user_agent", StringType()),
    StructField("user_logged", StringType()),
    StructField("creation_timestamp", TimestampNTZType()),
])
USERS_SCHEMA = StructType([
    StructField("user_id", IntegerType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("gender", StringType()),
    StructField("level", StringType()),
])
SONGS_SCHEMA = StructType([
    StructField("song_id", StringType()),
    StructField("song_title", StringType()),
    StructField("artist_id", StringType()),
    StructField("song_year", IntegerType()),
    StructField("duration", DoubleType()),
])
ARTISTS_SCHEMA = StructType([
    StructField("artist_id", StringType()),
    StructField("artist_name", StringType()),
    StructField("artist_location", StringType()),
    StructField("artist_latitude", DoubleType()),
    StructField("artist_longitude", DoubleType()),
])
TIMES_SCHEMA = StructType([
    StructField("time_id", LongType()),
    StructField("ts_formatted", TimestampNTZType()),
    StructField("year_col", IntegerType()),
    StructField("month_col", IntegerType()),
    StructField("day_col", IntegerType()),
    StructField("hour_col", IntegerType()),
    StructField("day_name", StringType()),
])

# Load keys: rows of a target whose key occurs in the batch are replaced.
SONGPLAYS_KEY = ["unix_ts", "session_id"]
USERS_KEY = ["user_id"]
SONGS_KEY = ["song_id", "artist_id", "duration"]
ARTISTS_KEY = ["artist_id"]
TIMES_KEY = ["time_id"]

# Placeholders the artists dimension uses for an unknown place or coordinate.
UNKNOWN_LOCATION = "Unknown"
UNKNOWN_COORDINATE = "-9999"

# The auth value of an event made by a signed-in user, and the page of a song play.
LOGGED_IN = "Logged In"
PLAY_PAGE = "NextSong"


def known_users(users: DataFrame) -> DataFrame:
    """A users table as stored elsewhere (user_id of any integer type) in the users schema."""
    return users.select(
        F.col("user_id").cast("int").alias("user_id"),
        "first_name", "last_name", "gender", "level",
    )


# ---------------------------------------------------------------- users

def user_rows(events: DataFrame) -> DataFrame:
    """Latest signed-in state per user id in a batch of events.

    Among rows with auth exactly 'Logged In', per user id the row with the
    greatest ts wins; a NULL ts counts as the greatest; remaining ties go to the
    least first name, last name, gender and level, NULLs last.  A signed-in row
    without a user id inserts nothing: a NULL key could never be replaced.
    """
    rows = events.where(F.col("auth") == LOGGED_IN).select(
        user_id("userid").alias("user_id"),
        "ts",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
    )
    order = [
        F.col("ts").desc_nulls_first(),
        F.col("first_name").asc_nulls_last(),
        F.col("last_name").asc_nulls_last(),
        F.col("gender").asc_nulls_last(),
        F.col("level").asc_nulls_last(),
    ]
    return best_row_per_key(rows.where(F.col("user_id").isNotNull()), ["user_id"], order).drop("ts")


def user_delete_keys(events: DataFrame) -> DataFrame:
    """Every user id seen in the batch, whatever its auth: all of them are replaced."""
    return events.select(user_id("userid").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def load_users(target: DataFrame, events: DataFrame) -> DataFrame:
    """Users after one batch: every id seen is removed, then signed-in states are inserted.

    A user seen in the batch only while not signed in therefore disappears.
    """
    return replace_by_key(target, user_rows(events), USERS_KEY, delete_keys=user_delete_keys(events))


# ---------------------------------------------------------------- songs

def song_rows(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) of the staged catalog.

    The duration text is trimmed and read as DOUBLE, so spellings of one number
    collapse; a song delivered with two durations keeps both rows.
    """
    return catalog.select(
        "song_id",
        F.col("title").alias("song_title"),
        "artist_id",
        F.col("year").cast("int").alias("song_year"),
        text_to_double("duration").alias("duration"),
    ).distinct()


def load_songs(target: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songs replaced on (song_id, artist_id, duration)."""
    return replace_by_key(target, song_rows(catalog), SONGS_KEY)


# ---------------------------------------------------------------- artists

def artist_rows(catalog: DataFrame) -> DataFrame:
    """One row per artist id, taken whole from its record with the shortest name.

    Ties go to the least name, then the least defaulted location, latitude and
    longitude text.  A blank place becomes 'Unknown' (other places are kept
    untrimmed) and a blank coordinate -9999.  Coordinates are converted only
    after ranking, and a winning coordinate that is not a number fails the job.
    """
    defaulted = catalog.select(
        "artist_id",
        "artist_name",
        default_if_blank("artist_location", UNKNOWN_LOCATION).alias("artist_location"),
        default_if_blank("artist_latitude", UNKNOWN_COORDINATE).alias("lat_text"),
        default_if_blank("artist_longitude", UNKNOWN_COORDINATE).alias("lon_text"),
    )
    order = [
        F.length("artist_name").asc_nulls_last(),
        F.col("artist_name").asc_nulls_last(),
        F.col("artist_location").asc_nulls_last(),
        F.col("lat_text").asc_nulls_last(),
        F.col("lon_text").asc_nulls_last(),
    ]
    best = best_row_per_key(defaulted, ["artist_id"], order)
    return best.select(
        "artist_id",
        "artist_name",
        "artist_location",
        text_to_double("lat_text").alias("artist_latitude"),
        text_to_double("lon_text").alias("artist_longitude"),
    )


def load_artists(target: DataFrame, catalog: DataFrame) -> DataFrame:
    """Artists replaced by artist_id."""
    return replace_by_key(target, artist_rows(catalog), ARTISTS_KEY)


# ---------------------------------------------------------------- times

def time_rows(events: DataFrame) -> DataFrame:
    """One row per distinct event ts (a NULL ts gives one all-NULL row).

    The timestamp parts are computed once per distinct ts, after deduplication.
    """
    ts = events.select(F.col("ts").alias("time_id")).distinct()
    t = epoch_ms_to_second("time_id")
    return ts.select(
        "time_id",
        t.alias("ts_formatted"),
        F.year(t).alias("year_col"),
        F.month(t).alias("month_col"),
        F.dayofmonth(t).alias("day_col"),
        F.hour(t).alias("hour_col"),
        weekday_name(t).alias("day_name"),
    )


def new_time_rows(target: DataFrame, events: DataFrame) -> DataFrame:
    """Time rows of the batch whose ts is not yet in ``target``.

    Only target rows inside the batch's ts range can match, so the anti join
    reads that slice of the target: the bounds are scalar subqueries, one
    aggregate over the batch.
    """
    rows = time_rows(events)
    lo = events.agg(F.min("ts")).scalar()
    hi = events.agg(F.max("ts")).scalar()
    window = target.where(F.col("time_id").between(lo, hi))
    return rows.join(window.select("time_id"), "time_id", "left_anti")


def load_times(target: DataFrame, events: DataFrame) -> DataFrame:
    """Times grow by the ts values not yet present; existing rows never change."""
    return target.unionByName(new_time_rows(target, events))


# ---------------------------------------------------------------- fact

def play_rows(events: DataFrame) -> DataFrame:
    """Song plays: events whose page is exactly 'NextSong' (no filter on auth)."""
    return events.where(F.col("page") == PLAY_PAGE)


def artist_lookup_order() -> list:
    """Best artist among namesakes: real coordinates before placeholders, then place, then id."""
    return [
        F.col("artist_latitude").desc_nulls_first(),
        F.col("artist_longitude").desc_nulls_first(),
        F.col("artist_location").asc_nulls_last(),
        F.col("artist_id").asc_nulls_last(),
    ]


def song_lookup_order() -> list:
    """Best song among same titles: the latest year (an unknown NULL year first), then id."""
    return [F.col("song_year").desc_nulls_first(), F.col("song_id").asc_nulls_last()]


def fact_rows(events: DataFrame, artists: DataFrame, songs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct song-play rows of a batch, with artist and song ids looked up.

    artist_id: best artist whose name equals the logged artist exactly.
    song_id: best song whose title equals the logged song with outer spaces
    trimmed.  A miss gives NULL and no play is added or dropped by a lookup.
    Rows sharing (ts, sessionid) but differing elsewhere all stay.  ``carry``
    names event columns (such as the batch date) kept beside the fact columns
    and included in the deduplication.
    """
    plays = play_rows(events).select(
        "ts", "sessionid", "userid", "auth", "level", "artist", "song", "location", "useragent", *carry
    )
    with_artist = lookup_best(plays, artists, F.col("artist"), "artist_name", artist_lookup_order(), "artist_id")
    with_song = lookup_best(with_artist, songs, F.trim(F.col("song")), "song_title", song_lookup_order(), "song_id")
    rows = with_song.select(
        F.col("ts").alias("unix_ts"),
        F.col("sessionid").alias("session_id"),
        "artist_id",
        "song_id",
        user_id("userid").alias("user_id"),
        "level",
        F.col("location").alias("user_location"),
        F.col("useragent").alias("user_agent"),
        bounded_text("auth", 25).alias("user_logged"),
        epoch_ms_to_second("ts").alias("creation_timestamp"),
        *carry,
    )
    return distinct_rows(rows, SONGPLAYS_KEY, plays.count())


def load_songplays(target: DataFrame, rows: DataFrame, null_safe: bool = False) -> DataFrame:
    """Fact rows replaced on (unix_ts, session_id); NULL keys match only with ``null_safe``."""
    return replace_by_key(target, rows, SONGPLAYS_KEY, null_safe=null_safe)


# ---------------------------------------------------------------- one-batch builds

def build_star(events: DataFrame, catalog: DataFrame, users: DataFrame | None = None) -> dict[str, DataFrame]:
    """All five tables after loading one batch into empty targets.

    ``users`` is the users table before the load (empty when omitted).
    """
    spark = events.sparkSession

    def empty(schema: StructType) -> DataFrame:
        return spark.createDataFrame([], schema)

    start_users = known_users(users) if users is not None else empty(USERS_SCHEMA)
    songs = load_songs(empty(SONGS_SCHEMA), catalog)
    artists = load_artists(empty(ARTISTS_SCHEMA), catalog)
    return {
        "users": load_users(start_users, events),
        "songs": songs,
        "artists": artists,
        "times": load_times(empty(TIMES_SCHEMA), events),
        "songplays": load_songplays(empty(SONGPLAYS_SCHEMA), fact_rows(events, artists, songs)),
    }


def run_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """The stored users table after all staged activity has replaced the known users in it."""
    warehouse = Warehouse(spark, work_dir(spark, "users"))
    warehouse.replace("users", known_users(read_table(spark, folder, "known_users")))
    warehouse.replace("users", load_users(warehouse.read("users"), read_table(spark, folder, "listens")))
    return warehouse.read("users")


def run_dim_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs dimension from the whole staged catalog."""
    return load_songs(spark.createDataFrame([], SONGS_SCHEMA), read_table(spark, folder, "song_catalog"))


def run_dim_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists dimension from the whole staged catalog."""
    return load_artists(spark.createDataFrame([], ARTISTS_SCHEMA), read_table(spark, folder, "song_catalog"))


def run_dim_times(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension from all staged events."""
    return load_times(spark.createDataFrame([], TIMES_SCHEMA), read_table(spark, folder, "listens"))


def run_fact_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Song-play fact from all staged events as one batch."""
    catalog = read_table(spark, folder, "song_catalog")
    events = read_table(spark, folder, "listens")
    rows = fact_rows(events, artist_rows(catalog), song_rows(catalog))
    return load_songplays(spark.createDataFrame([], SONGPLAYS_SCHEMA), rows)

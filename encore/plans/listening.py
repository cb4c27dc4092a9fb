"""What the star schema overwrites or leaves out: users' histories, track matches and load on the players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import epoch_ms_to_second, text_to_double, user_id
from encore.operators.relational import best_row_per_key, consecutive_pairs
from encore.plans.activity import clean_events, clean_plays
from encore.plans.star import LOGGED_IN
from encore.session import read_table

HOUR_MS = 3_600_000
STATE = ("first_name", "last_name", "gender", "level")


def user_history(listens: DataFrame) -> DataFrame:
    """One row per period in which a signed-in user's name, gender and plan stayed the same.

    ``to_ts`` is the start of the user's next period, NULL for the last. Of several states at one moment the least
    counts, NULLs last. The walk over a user's events is split by hour, so a shared account does not meet in one task.
    """
    seen = clean_events(listens).where(F.col("auth") == LOGGED_IN).select(
        user_id("userid").alias("user_id"), "ts", F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"), "gender", "level"
    ).where("user_id is not null and ts is not null")
    states = best_row_per_key(seen, ["user_id", "ts"], [F.col(c).asc_nulls_last() for c in STATE]).select(
        "user_id", "ts", F.struct("ts", *STATE).alias("state")
    )
    moves = consecutive_pairs(states, ["user_id"], ["ts"], "state", F.floor(F.col("ts") / HOUR_MS))
    same = F.struct(*(F.col(f"state.{c}") for c in STATE)).eqNullSafe(F.struct(*(F.col(f"next_state.{c}") for c in STATE)))
    starts = moves.where(~same).select("user_id", F.col("next_state").alias("state")).unionByName(
        states.groupBy("user_id").agg(F.min("state").alias("state"))
    )
    following = F.lead("state.ts").over(Window.partitionBy("user_id").orderBy("state.ts"))
    return starts.select("user_id", *(f"state.{c}" for c in STATE), F.col("state.ts").alias("from_ts"), following.alias("to_ts"))


def run_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of every user in the staged activity."""
    return user_history(read_table(spark, folder, "listens"))


def match_tracks(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each logged (artist, song, length) to the catalog song of that title and artist with the nearest duration.

    Letter case and outer spaces do not matter. ``gap_seconds`` is the difference in duration; ties, and all songs
    where the log has no length, go to the least song id. Tracks without a match keep NULL ids.
    """
    tracks = clean_plays(listens).where("artist is not null and song is not null").groupBy("artist", "song", "length").agg(
        F.count("*").alias("plays")
    )
    songs = catalog.select(
        F.lower(F.trim("title")).alias("title"), F.lower(F.trim("artist_name")).alias("name"), text_to_double("duration").alias("duration"),
        "song_id", "artist_id",
    ).distinct()
    fits = (F.lower(F.trim("song")) == F.col("title")) & (F.lower(F.trim("artist")) == F.col("name"))
    gap = F.abs(F.col("duration") - F.col("length")).alias("gap_seconds")
    matched = tracks.join(songs, fits, "left").select("artist", "song", "length", "song_id", "artist_id", gap, "plays")
    order = [F.col(c).asc_nulls_last() for c in ("gap_seconds", "song_id", "artist_id")]
    return best_row_per_key(matched, ["artist", "song", "length"], order)


def run_match_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog matches of every track in the staged activity."""
    return match_tracks(read_table(spark, folder, "listens"), read_table(spark, folder, "song_catalog"))


def peak_concurrent_plays(listens: DataFrame) -> DataFrame:
    """Per UTC date the greatest number of songs playing at one moment, and the first such moment.

    A play runs from its ``ts`` for its whole seconds, end excluded. Plays are cut at full hours and each hour is
    counted by itself, so a busy day is spread over tasks.
    """
    end = F.col("ts") + F.floor("length") * 1000
    plays = clean_plays(listens).where("ts is not null and length >= 1").select("ts", end.alias("end"))
    first, last = F.floor(F.col("ts") / HOUR_MS), F.floor((F.col("end") - 1) / HOUR_MS)
    cut = plays.withColumn("hour", F.explode(F.sequence(first, last)))
    edges = F.array(
        F.struct(F.greatest("ts", F.col("hour") * HOUR_MS).alias("at"), F.lit(1).alias("step")),
        F.struct(F.least("end", (F.col("hour") + 1) * HOUR_MS).alias("at"), F.lit(-1).alias("step")),
    )
    steps = cut.select("hour", F.inline(edges)).groupBy("hour", "at").agg(F.sum("step").alias("step"))
    playing = F.sum("step").over(Window.partitionBy("hour").orderBy("at"))
    highest = F.max(F.struct(F.col("playing"), (-F.col("at")).alias("before"))).alias("top")
    return (
        steps.select(F.to_date(epoch_ms_to_second(F.col("hour") * HOUR_MS)).alias("day"), "at", playing.alias("playing"))
        .groupBy("day")
        .agg(highest)
        .select("day", F.col("top.playing").alias("peak"), (-F.col("top.before")).alias("peak_ts"))
    )


def run_peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Daily peaks over the staged activity."""
    return peak_concurrent_plays(read_table(spark, folder, "listens"))

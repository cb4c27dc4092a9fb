"""Reports over the activity log.

Most reports read *clean events*: staged events with exact repeats counted
once and, for each non-NULL (ts, sessionid), only the rows of its latest batch
date (a later file corrects an earlier one).  *Clean plays* are the clean
events whose page is exactly 'NextSong'.  Dates and hours are those of ts as
UTC wall time, and a user id is the staged text trimmed and read as an INT
(blank gives NULL).

The reports are group-bys with partial aggregation before the shuffle.  Where
an order inside a group matters, the group is split (per user and hour, per
session) so that one hot account never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import batch_date, epoch_ms_to_second, user_id, weekday_name
from encore.operators.merge import latest_distinct_rows
from encore.plans.star import (
    PLAY_PAGE,
    LOGGED_IN,
    artist_lookup_order,
    artist_rows,
    build_star,
    fact_rows,
    load_songplays,
    song_lookup_order,
    song_rows,
    SONGPLAYS_SCHEMA,
)
from encore.operators.relational import consecutive_pairs, lookup_best
from encore.session import read_table

PAID = "paid"
FREE = "free"


# ---------------------------------------------------------------- cleaning

def clean_events(listens: DataFrame) -> DataFrame:
    """Events without exact repeats and without rows a later daily file corrected.

    Adds ``batch_date``.  Exact repeats share their file, so deduplicating
    first and then keeping each key's latest batch gives the same rows as the
    reverse order.  Both work on rows dealt by key once: hardly any row has a
    copy, so collapsing copies before the shuffle would only hold a whole
    input split in a task's memory.
    """
    return latest_distinct_rows(listens.withColumn("batch_date", batch_date("source_file")), ["ts", "sessionid"], "batch_date")


def clean_plays(listens: DataFrame) -> DataFrame:
    """Clean events that are song plays; the page filter reaches the Parquet scan."""
    return clean_events(listens.where(F.col("page") == PLAY_PAGE))


def with_time(df: DataFrame) -> DataFrame:
    """Adds play_date (DATE) and hour (INT) of ts, UTC."""
    t = epoch_ms_to_second("ts")
    return df.withColumn("play_date", F.to_date(t)).withColumn("hour", F.hour(t))


def _hour_piece() -> Column:
    """Hour of ts since the epoch: the piece by which ordered walks are split."""
    return F.floor(F.col("ts") / F.lit(3_600_000))


def _uid() -> Column:
    return user_id("userid")


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _ratio(num: str, den: str) -> Column:
    return (F.col(num).cast("double") / F.col(den).cast("double"))


def _listens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listens")


# ---------------------------------------------------------------- plays over time

def plays_per_day_hour(listens: DataFrame) -> DataFrame:
    plays = with_time(clean_plays(listens).where(F.col("ts").isNotNull()))
    return plays.groupBy("play_date", "hour").agg(
        _count().alias("plays"), F.countDistinct(_uid()).alias("listeners")
    )


def run_plays_per_day_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners per day and hour."""
    return plays_per_day_hour(_listens(spark, folder))


def paid_share_per_day(listens: DataFrame) -> DataFrame:
    plays = with_time(clean_plays(listens).where(F.col("ts").isNotNull()))
    counts = plays.groupBy("play_date").agg(
        _count().alias("plays"), _count_if(F.col("level") == PAID).alias("paid_plays")
    )
    return counts.withColumn("paid_share", _ratio("paid_plays", "plays"))


def run_paid_share_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of plays made on the paid plan, per day."""
    return paid_share_per_day(_listens(spark, folder))


def weekday_hour_heatmap(listens: DataFrame) -> DataFrame:
    plays = with_time(clean_plays(listens).where(F.col("ts").isNotNull()))
    plays = plays.withColumn("day_name", weekday_name("play_date"))
    cells = plays.groupBy("day_name", "hour").agg(_count().alias("plays"))
    days = plays.groupBy("day_name").agg(F.countDistinct("play_date").alias("days"))
    return cells.join(days, "day_name").select(
        "day_name", "hour", "plays", "days", _ratio("plays", "days").alias("avg_plays")
    )


def run_weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per weekday and hour, averaged over the days of that weekday."""
    return weekday_hour_heatmap(_listens(spark, folder))


# ---------------------------------------------------------------- songs and artists

def _trimmed(c: str) -> Column:
    return F.trim(F.col(c))


def top_songs_per_day(listens: DataFrame, k: int = 10) -> DataFrame:
    plays = with_time(clean_plays(listens).where(F.col("ts").isNotNull() & F.col("song").isNotNull()))
    counts = plays.groupBy("play_date", _trimmed("song").alias("song"), _trimmed("artist").alias("artist")).agg(
        _count().alias("plays")
    )
    w = Window.partitionBy("play_date").orderBy(
        F.col("plays").desc(), F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("play_date", "rank", "song", "artist", "plays")


def run_top_songs_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played (song, artist) per day."""
    return top_songs_per_day(_listens(spark, folder))


def top_artists_per_month(listens: DataFrame, k: int = 20) -> DataFrame:
    plays = with_time(clean_plays(listens).withColumn("uid", _uid()).where(
        F.col("ts").isNotNull() & F.col("artist").isNotNull() & F.col("uid").isNotNull()
    ))
    counts = plays.groupBy(F.date_format("play_date", "yyyy-MM").alias("month"), _trimmed("artist").alias("artist")).agg(
        F.countDistinct("uid").alias("listeners"), _count().alias("plays")
    )
    w = Window.partitionBy("month").orderBy(F.col("listeners").desc(), F.col("plays").desc(), F.col("artist").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "artist", "listeners", "plays")


def run_top_artists_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty artists with the most distinct listeners per month."""
    return top_artists_per_month(_listens(spark, folder))


def listener_counts_per_artist(listens: DataFrame) -> DataFrame:
    plays = clean_plays(listens).where(F.col("artist").isNotNull())
    return plays.groupBy(_trimmed("artist").alias("artist")).agg(
        _count().alias("plays"),
        _count_if(F.col("level") == PAID).alias("paid_plays"),
        F.countDistinct(_uid()).alias("listeners"),
    )


def run_listener_counts_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, paid plays and distinct listeners per artist name."""
    return listener_counts_per_artist(_listens(spark, folder))


def song_rank_changes(listens: DataFrame) -> DataFrame:
    """Dense rank of each song per day by plays, with its rank the day before.

    A dense rank is one plus the number of distinct play counts above the
    song's count that day, so the window runs over the distinct counts of a day
    (a few hundred values) instead of over every song played that day.
    """
    plays = with_time(clean_plays(listens).where(F.col("ts").isNotNull() & F.col("song").isNotNull()))
    counts = plays.groupBy("play_date", _trimmed("song").alias("song")).agg(_count().alias("plays"))
    levels = counts.select("play_date", "plays").distinct()
    levels = levels.withColumn(
        "rank", F.row_number().over(Window.partitionBy("play_date").orderBy(F.col("plays").desc())).cast("int")
    )
    ranked = counts.join(levels, ["play_date", "plays"])
    prev = ranked.select(
        F.date_add("play_date", 1).alias("play_date"), "song", F.col("rank").alias("prev_rank")
    )
    return ranked.join(prev, ["play_date", "song"], "left").select("play_date", "song", "plays", "rank", "prev_rank")


def run_song_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dense rank of each song by plays, with the previous day's rank."""
    return song_rank_changes(_listens(spark, folder))


# ---------------------------------------------------------------- users

def user_level_changes(listens: DataFrame) -> DataFrame:
    """Plan changes per user between free and paid, in ts order (free first on equal ts).

    The ordered walk over a user's events is split by hour (see
    ``consecutive_pairs``), so a hot account is never sorted whole.
    """
    ev = clean_events(listens).withColumn("uid", _uid()).where(
        (F.col("auth") == LOGGED_IN) & F.col("uid").isNotNull() & F.col("ts").isNotNull()
        & F.col("level").isin(FREE, PAID)
    ).select("uid", "ts", "level")
    # 'free' sorts before 'paid', so ordering by (ts, level) puts free first on equal ts.
    steps = consecutive_pairs(ev, ["uid"], ["ts", "level"], "level", _hour_piece())
    changes = steps.groupBy("uid").agg(
        _count_if((F.col("level") == FREE) & (F.col("next_level") == PAID)).alias("upgrades"),
        _count_if((F.col("level") == PAID) & (F.col("next_level") == FREE)).alias("downgrades"),
    )
    ends = ev.groupBy("uid").agg(
        F.min(F.struct("ts", "level")).getField("level").alias("first_level"),
        F.max(F.struct("ts", "level")).getField("level").alias("last_level"),
    )
    return ends.join(changes, "uid", "left").select(
        F.col("uid").alias("user_id"),
        F.coalesce("upgrades", F.lit(0)).cast("bigint").alias("upgrades"),
        F.coalesce("downgrades", F.lit(0)).cast("bigint").alias("downgrades"),
        "first_level", "last_level",
    )


def run_user_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrades, downgrades, first and last plan per signed-in user."""
    return user_level_changes(_listens(spark, folder))


def _active(listens: DataFrame) -> DataFrame:
    """Clean signed-in events with a ts and a user id, with activity_date."""
    ev = clean_events(listens).withColumn("uid", _uid())
    ev = ev.where((F.col("auth") == LOGGED_IN) & F.col("ts").isNotNull() & F.col("uid").isNotNull())
    return ev.withColumn("activity_date", F.to_date(epoch_ms_to_second("ts")))


def daily_active_users(listens: DataFrame) -> DataFrame:
    return _active(listens).groupBy("activity_date").agg(
        F.countDistinct("uid").alias("active_users"),
        F.countDistinct(F.when(F.col("level") == PAID, F.col("uid"))).alias("paid_users"),
    )


def run_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active and paying users per day."""
    return daily_active_users(_listens(spark, folder))


def rolling_active_users(listens: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users active in the ``days`` days ending on each date.

    Each (user, active date) is spread to the dates whose window contains it,
    then counted; every date from the first to the last active date gets a row.
    """
    active = _active(listens).select("uid", "activity_date").distinct()
    spread = active.select(
        "uid", F.explode(F.sequence("activity_date", F.date_add("activity_date", days - 1))).alias("activity_date")
    )
    counts = spread.groupBy("activity_date").agg(F.countDistinct("uid").alias("users7"))
    span = active.agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("activity_date"))
    return calendar.join(counts, "activity_date", "left").select(
        "activity_date", F.coalesce("users7", F.lit(0)).cast("bigint").alias("users7")
    )


def run_rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users active in the seven days ending on each day."""
    return rolling_active_users(_listens(spark, folder))


def listening_time_per_user(listens: DataFrame) -> DataFrame:
    plays = with_time(clean_plays(listens).withColumn("uid", _uid()).where(F.col("uid").isNotNull()))
    return plays.groupBy(F.col("uid").alias("user_id")).agg(
        _count().alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
        F.countDistinct(_trimmed("song")).alias("songs"),
        F.countDistinct("play_date").alias("active_days"),
    )


def run_listening_time_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, seconds listened, distinct songs and active days per user."""
    return listening_time_per_user(_listens(spark, folder))


def feedback_per_user(listens: DataFrame) -> DataFrame:
    ev = clean_events(listens).withColumn("uid", _uid()).where(F.col("uid").isNotNull())
    counts = ev.groupBy(F.col("uid").alias("user_id")).agg(
        _count_if(F.col("page") == "Thumbs Up").alias("thumbs_up"),
        _count_if(F.col("page") == "Thumbs Down").alias("thumbs_down"),
        _count_if(F.col("page") == "Add to Playlist").alias("playlist_adds"),
    )
    votes = F.col("thumbs_up") + F.col("thumbs_down")
    return counts.withColumn("up_share", F.when(votes > 0, F.col("thumbs_up").cast("double") / votes))


def run_feedback_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Thumbs up, thumbs down, playlist adds and the up share per user."""
    return feedback_per_user(_listens(spark, folder))


def upgrade_funnel(listens: DataFrame) -> DataFrame:
    """Per day: users who viewed the upgrade page, submitted, and did both in one session.

    Conversion needs an 'Upgrade' row and a later-or-equal 'Submit Upgrade'
    row in one session on that date: per (date, user, session) the earliest
    view must not be after the latest submission.
    """
    ev = clean_events(listens).withColumn("uid", _uid()).where(
        F.col("ts").isNotNull() & F.col("uid").isNotNull() & F.col("page").isin("Upgrade", "Submit Upgrade")
    )
    ev = ev.withColumn("activity_date", F.to_date(epoch_ms_to_second("ts")))
    per_session = ev.groupBy("activity_date", "uid", "sessionid").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("first_view"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("last_submit"),
    )
    converted = per_session.where(
        F.col("sessionid").isNotNull() & (F.col("first_view") <= F.col("last_submit"))
    ).groupBy("activity_date").agg(F.countDistinct("uid").alias("converted"))
    seen = per_session.groupBy("activity_date").agg(
        F.countDistinct(F.when(F.col("first_view").isNotNull(), F.col("uid"))).alias("viewed"),
        F.countDistinct(F.when(F.col("last_submit").isNotNull(), F.col("uid"))).alias("submitted"),
    )
    return seen.join(converted, "activity_date", "left").select(
        "activity_date", "viewed", "submitted", F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted")
    )


def run_upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily upgrade funnel: viewed, submitted, converted in one session."""
    return upgrade_funnel(_listens(spark, folder))


def registration_cohorts(listens: DataFrame) -> DataFrame:
    ev = clean_events(listens).withColumn("uid", _uid()).where(
        F.col("uid").isNotNull() & F.col("registration").isNotNull()
    )
    per_user = ev.groupBy("uid").agg(
        F.min("registration").alias("registration"),
        _count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.max((F.col("level") == PAID).cast("int")).alias("paid"),
    )
    cohort = F.date_format(F.to_date(epoch_ms_to_second("registration")), "yyyy-MM")
    return per_user.groupBy(cohort.alias("cohort")).agg(
        _count().alias("users"),
        F.sum("plays").cast("bigint").alias("plays"),
        _count_if(F.col("paid") == 1).alias("paid_users"),
    )


def run_registration_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Users, plays and paying users per sign-up month."""
    return registration_cohorts(_listens(spark, folder))


def new_vs_returning_listeners(listens: DataFrame) -> DataFrame:
    plays = with_time(clean_plays(listens).withColumn("uid", _uid()).where(
        F.col("ts").isNotNull() & F.col("uid").isNotNull()
    ))
    days = plays.select("uid", "play_date").distinct()
    first = days.groupBy("uid").agg(F.min("play_date").alias("first_day"))
    marked = days.join(first, "uid")
    return marked.groupBy("play_date").agg(
        _count().alias("listeners"),
        _count_if(F.col("play_date") == F.col("first_day")).alias("new_listeners"),
    ).withColumn("returning", F.col("listeners") - F.col("new_listeners"))


def run_new_vs_returning_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, first-time listeners versus returning ones."""
    return new_vs_returning_listeners(_listens(spark, folder))


def session_gaps(listens: DataFrame) -> DataFrame:
    """Gaps between a user's consecutive session starts, summarised per user.

    Events collapse to one row per session, and the walk over a user's
    sessions is split by day, so even a very active account is never sorted
    whole.  The mean gap telescopes to (last start - first start) / (sessions - 1).
    """
    ev = clean_events(listens).withColumn("uid", _uid()).where(
        F.col("uid").isNotNull() & F.col("ts").isNotNull() & F.col("sessionid").isNotNull()
    )
    starts = ev.groupBy("uid", "sessionid").agg(F.min("ts").alias("start"))
    day = F.floor(F.col("start") / F.lit(86_400_000))
    pairs = consecutive_pairs(starts, ["uid"], ["start", "sessionid"], "start", day)
    gaps = pairs.groupBy("uid").agg(
        F.min((F.col("next_start") - F.col("start")) / F.lit(1000.0)).alias("min_gap"),
        F.max((F.col("next_start") - F.col("start")) / F.lit(1000.0)).alias("max_gap"),
    )
    spans = starts.groupBy("uid").agg(
        _count().alias("sessions"), F.min("start").alias("first"), F.max("start").alias("last")
    ).where(F.col("sessions") >= 2)
    return spans.join(gaps, "uid").select(
        F.col("uid").alias("user_id"), "sessions", "min_gap", "max_gap",
        ((F.col("last") - F.col("first")) / F.lit(1000.0) / (F.col("sessions") - 1)).alias("avg_gap"),
    )


def run_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time between consecutive sessions per user."""
    return session_gaps(_listens(spark, folder))


def adverts_per_free_user(listens: DataFrame) -> DataFrame:
    ev = clean_events(listens).withColumn("uid", _uid()).where((F.col("level") == FREE) & F.col("uid").isNotNull())
    counts = ev.groupBy(F.col("uid").alias("user_id")).agg(
        _count_if(F.col("page") == "Roll Advert").alias("adverts"),
        _count_if(F.col("page") == PLAY_PAGE).alias("plays"),
    ).where(F.col("plays") > 0)
    return counts.withColumn("adverts_per_play", _ratio("adverts", "plays"))


def run_adverts_per_free_user(spark: SparkSession, folder: str) -> DataFrame:
    """Adverts per play for each user on the free plan."""
    return adverts_per_free_user(_listens(spark, folder))


def churned_users(listens: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation, with their plays and last plan before it."""
    ev = clean_events(listens).withColumn("uid", _uid()).where(F.col("uid").isNotNull())
    churn = ev.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull()).groupBy("uid").agg(
        F.min("ts").alias("churn_ts")
    )
    before = ev.join(churn, "uid").where(F.col("ts") < F.col("churn_ts"))
    # Latest row before churning; on equal ts a 'paid' row wins.
    summary = before.groupBy("uid").agg(
        _count_if(F.col("page") == PLAY_PAGE).alias("plays_before"),
        F.max(F.struct("ts", (F.col("level") == PAID).alias("is_paid"), "level")).getField("level").alias("last_level"),
    )
    return churn.join(summary, "uid", "left").select(
        F.col("uid").alias("user_id"),
        epoch_ms_to_second("churn_ts").alias("churned_at"),
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
        "last_level",
    )


def run_churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled users with their activity before cancelling."""
    return churned_users(_listens(spark, folder))


def top_users_by_plays(listens: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most plays; a top-k sort, then ranks over those k rows only."""
    plays = clean_plays(listens).withColumn("uid", _uid()).where(F.col("uid").isNotNull())
    per_user = plays.groupBy(F.col("uid").alias("user_id")).agg(_count().alias("plays"))
    total = plays.agg(_count()).scalar()
    top = per_user.orderBy(F.col("plays").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("user_id").asc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "user_id", "plays",
        (F.col("plays").cast("double") / total.cast("double")).alias("share"),
    )


def run_top_users_by_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred users with the most plays and their share of all plays."""
    return top_users_by_plays(_listens(spark, folder))


# ---------------------------------------------------------------- places, agents, pages

def location_plays(listens: DataFrame) -> DataFrame:
    plays = clean_plays(listens).where(F.col("location").isNotNull())
    total = plays.agg(_count()).scalar()
    counts = plays.groupBy("location", "level").agg(
        _count().alias("plays"), F.countDistinct(_uid()).alias("listeners")
    )
    return counts.withColumn("share", F.col("plays").cast("double") / total.cast("double"))


def run_location_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and share of plays per location and plan."""
    return location_plays(_listens(spark, folder))


def error_rate_by_agent(listens: DataFrame) -> DataFrame:
    ev = clean_events(listens).where(F.col("useragent").isNotNull())
    counts = ev.groupBy("useragent").agg(_count().alias("events"), _count_if(F.col("status") == 404).alias("errors"))
    return counts.withColumn("error_rate", _ratio("errors", "events"))


def run_error_rate_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requests answered 404, per user agent."""
    return error_rate_by_agent(_listens(spark, folder))


def session_summary(listens: DataFrame) -> DataFrame:
    ev = clean_events(listens).where(F.col("sessionid").isNotNull() & F.col("ts").isNotNull())
    agg = ev.groupBy("sessionid").agg(
        F.max(_uid()).alias("user_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        _count().alias("events"),
        _count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.coalesce(F.sum(F.when(F.col("page") == PLAY_PAGE, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
    )
    return agg.select(
        "sessionid", "user_id",
        epoch_ms_to_second("first_ts").alias("started"),
        epoch_ms_to_second("last_ts").alias("ended"),
        "events", "plays", "listen_seconds",
    )


def run_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Span, events, plays and seconds listened per session."""
    return session_summary(_listens(spark, folder))


def page_transitions(listens: DataFrame) -> DataFrame:
    """Moves from each page to the next within a session (order: ts, item number, page)."""
    ev = clean_events(listens).where(F.col("sessionid").isNotNull() & F.col("ts").isNotNull())
    moves = consecutive_pairs(ev, ["sessionid"], ["ts", "iteminsession", "page"], "page", _hour_piece())
    return moves.groupBy("page", "next_page").agg(_count().alias("transitions"))


def run_page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from one page to the next within a session."""
    return page_transitions(_listens(spark, folder))


# ---------------------------------------------------------------- over the star schema

def play_details(tables: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with the user's first name, song title, artist name and weekday.

    Every dimension is reduced to one row per key before the left joins, so no
    fact row is lost or multiplied.
    """
    fact = tables["songplays"]
    users = tables["users"].select("user_id", "first_name")
    artists = tables["artists"].select("artist_id", "artist_name")
    titles = tables["songs"].groupBy("song_id").agg(F.min("song_title").alias("song_title"))
    days = tables["times"].select(F.col("time_id").alias("unix_ts"), "day_name")
    joined = (
        fact.join(users, "user_id", "left")
        .join(titles, "song_id", "left")
        .join(artists, "artist_id", "left")
        .join(days, "unix_ts", "left")
    )
    return joined.select("unix_ts", "session_id", "user_id", "first_name", "level", "song_title", "artist_name", "day_name")


def run_play_details(spark: SparkSession, folder: str) -> DataFrame:
    """Readable play records: the fact joined with all four dimensions."""
    tables = build_star(
        read_table(spark, folder, "listens"),
        read_table(spark, folder, "song_catalog"),
        read_table(spark, folder, "known_users"),
    )
    return play_details(tables)


def unmatched_plays(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Logged (artist, song) texts whose lookup misses an artist id or a song id.

    The lookups depend only on the text, so they run once per distinct pair.
    """
    plays = listens.where(F.col("page") == PLAY_PAGE).distinct()
    pairs = plays.groupBy("artist", "song").agg(_count().alias("plays"))
    with_artist = lookup_best(pairs, artist_rows(catalog), F.col("artist"), "artist_name", artist_lookup_order(), "artist_id")
    with_song = lookup_best(with_artist, song_rows(catalog), F.trim(F.col("song")), "song_title", song_lookup_order(), "song_id")
    return with_song.where(F.col("artist_id").isNull() | F.col("song_id").isNull()).select(
        "artist", "song",
        F.col("artist_id").isNull().alias("artist_missing"),
        F.col("song_id").isNull().alias("song_missing"),
        "plays",
    )


def run_unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Logged artist and song texts that found no artist id or no song id."""
    return unmatched_plays(read_table(spark, folder, "listens"), read_table(spark, folder, "song_catalog"))


def artist_first_play(fact: DataFrame, artists: DataFrame) -> DataFrame:
    rows = fact.join(artists.select("artist_id"), "artist_id", "left_semi")
    return rows.groupBy("artist_id").agg(
        F.min("creation_timestamp").alias("first_play"),
        F.max("creation_timestamp").alias("last_play"),
        _count().alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
    )


def run_artist_first_play(spark: SparkSession, folder: str) -> DataFrame:
    """First and last play, plays and listeners per catalogued artist."""
    catalog = read_table(spark, folder, "song_catalog")
    artists = artist_rows(catalog)
    rows = fact_rows(read_table(spark, folder, "listens"), artists, song_rows(catalog))
    fact = load_songplays(read_table(spark, folder, "listens").sparkSession.createDataFrame([], SONGPLAYS_SCHEMA), rows)
    return artist_first_play(fact, artists)


# ---------------------------------------------------------------- files

def late_row_report(listens: DataFrame) -> DataFrame:
    """Per daily file: rows, rows whose event day precedes the file's date, and how late."""
    dated = listens.select(
        "source_file", batch_date("source_file").alias("batch_date"), "ts",
        F.to_date(epoch_ms_to_second("ts")).alias("event_date"),
    )
    late = F.col("ts").isNotNull() & (F.col("event_date") < F.col("batch_date"))
    return dated.groupBy("source_file", "batch_date").agg(
        _count().alias("n_rows"),
        _count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("batch_date", "event_date"))), F.lit(0)).cast("int").alias("max_days_late"),
        _count_if(F.col("ts").isNull()).alias("null_ts_rows"),
    )


def run_late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows per daily file."""
    return late_row_report(_listens(spark, folder))


def duplicate_event_report(listens: DataFrame) -> DataFrame:
    """Per daily file: exact repeats, and plays a later file corrects."""
    copies = listens.groupBy(*listens.columns).agg(_count().alias("copies"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), _count().alias("distinct_rows")
    )
    keys = listens.where(
        (F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & F.col("sessionid").isNotNull()
    ).select("source_file", batch_date("source_file").alias("batch_date"), "ts", "sessionid").distinct()
    latest = keys.groupBy("ts", "sessionid").agg(F.max("batch_date").alias("latest"))
    corrected = keys.join(latest, ["ts", "sessionid"]).where(F.col("latest") > F.col("batch_date")).groupBy(
        "source_file"
    ).agg(_count().alias("corrected"))
    return per_file.join(corrected, "source_file", "left").select(
        "source_file", "n_rows",
        (F.col("n_rows") - F.col("distinct_rows")).alias("repeats"),
        F.coalesce("corrected", F.lit(0)).cast("bigint").alias("corrected"),
    )


def run_duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and later-corrected plays per daily file."""
    return duplicate_event_report(_listens(spark, folder))

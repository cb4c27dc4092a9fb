"""Properties of the loads over generated batches (all values made up by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.plans import loads, star

SCHEMA = (
    "source_file string, ts bigint, sessionid bigint, userid string, auth string, page string, level string, "
    "artist string, song string, firstname string, lastname string, gender string, location string, useragent string"
)
DAYS = [dt.date(2018, 11, d) for d in (3, 4, 5)]

event = st.tuples(
    st.sampled_from(DAYS),
    st.sampled_from([None, 1541203200500, 1541206800000, 1541289599999]),
    st.sampled_from([None, 1, 2]),
    st.sampled_from(["", " 7", "8", "9 "]),
    st.sampled_from(["Logged In", "Logged Out", "Cancelled"]),
    st.sampled_from(["NextSong", "NextSong", "Home"]),
    st.sampled_from(["free", "paid"]),
    st.sampled_from([None, "Nova", " Nova", "Kite"]),
    st.sampled_from([None, "Rain", " Dust ", "Nope"]),
    st.sampled_from([None, "Ann", "Bo"]),
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _events(spark, rows):
    data = [
        (f"log_data/2018/11/{d.isoformat()}-events.json", ts, sid, uid, auth, page, level, artist, song, name, "L", "F", "X", "UA")
        for d, ts, sid, uid, auth, page, level, artist, song, name in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


def _catalog(spark):
    return spark.createDataFrame(
        [("S1", "Rain", 1999, "200.5", "A1", "Nova", "Oslo", "59.9", "10.7"),
         ("S2", "Dust", None, "180", "A2", "Kite", "", None, " ")],
        "song_id string, title string, year int, duration string, artist_id string, artist_name string, "
        "artist_location string, artist_latitude string, artist_longitude string",
    )


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=12))
def test_one_pass_backfill_equals_day_by_day_replay(spark, rows):
    events = loads.with_batch_date(_events(spark, rows))
    catalog = _catalog(spark)
    artists, songs = star.artist_rows(catalog), star.song_rows(catalog)
    fact = spark.createDataFrame([], star.SONGPLAYS_SCHEMA)
    users = spark.createDataFrame([(7, "Old", "U", "M", "free")], star.USERS_SCHEMA)
    replay_users = users
    for d in DAYS:
        day = events.where(F.col("batch_date") == F.lit(d)).drop("batch_date")
        fact = star.load_songplays(fact, star.fact_rows(day, artists, songs))
        replay_users = star.load_users(replay_users, day)
        fact, replay_users = spark.createDataFrame(fact.collect(), fact.schema), spark.createDataFrame(replay_users.collect(), replay_users.schema)
    tables = loads.backfill(events, catalog, users)
    assert _bag(tables["songplays"]) == _bag(fact)
    assert _bag(tables["users"]) == _bag(replay_users)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=12))
def test_reloading_a_batch_changes_nothing_for_non_null_keys(spark, rows):
    events = _events(spark, rows)
    catalog = _catalog(spark)
    rows_ = star.fact_rows(events, star.artist_rows(catalog), star.song_rows(catalog))
    once = star.load_songplays(spark.createDataFrame([], star.SONGPLAYS_SCHEMA), rows_)
    twice = star.load_songplays(once, rows_)
    keyed = F.col("unix_ts").isNotNull() & F.col("session_id").isNotNull()
    assert _bag(once.where(keyed)) == _bag(twice.where(keyed))
    assert _bag(star.load_songplays(once, rows_, null_safe=True)) == _bag(once)
    users_once = star.load_users(spark.createDataFrame([], star.USERS_SCHEMA), events)
    assert _bag(star.load_users(users_once, events)) == _bag(users_once)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=12))
def test_lookups_neither_add_nor_drop_plays_and_ignore_input_order(spark, rows):
    events = _events(spark, rows)
    catalog = _catalog(spark)
    artists, songs = star.artist_rows(catalog), star.song_rows(catalog)
    got = star.fact_rows(events, artists, songs)
    plays = events.where(F.col("page") == "NextSong")
    bare = plays.select("ts", "sessionid", "userid", "auth", "level", "artist", "song", "location", "useragent").distinct()
    assert got.count() == bare.count()
    shuffled = spark.createDataFrame(list(reversed(events.collect())), events.schema).repartition(3)
    assert _bag(star.fact_rows(shuffled, artists, songs)) == _bag(got)

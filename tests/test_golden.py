"""A two-day load with answers worked out by hand.

All rows are made up for the test: two daily files and a small catalog.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators.sinks import Warehouse
from encore.plans import loads, star
from encore.session import work_dir

LISTENS = (
    "source_file string, ts bigint, sessionid bigint, userid string, auth string, page string, "
    "level string, artist string, song string, firstname string, lastname string, gender string, "
    "location string, useragent string"
)
CATALOG = (
    "song_id string, title string, year int, duration string, artist_id string, artist_name string, "
    "artist_location string, artist_latitude string, artist_longitude string"
)
DAY1 = "log_data/2018/11/2018-11-03-events.json"
DAY2 = "log_data/2018/11/2018-11-04-events.json"


def _events(spark):
    def ev(f, ts, sid, uid, auth, page, level, artist=None, song=None):
        return (f, ts, sid, uid, auth, page, level, artist, song, "F" + uid if uid else None, "L", "F", "X", "UA")
    return spark.createDataFrame([
        ev(DAY1, 1541203200500, 1, "10", "Logged In", "NextSong", "free", "Nova", "Rain"),
        ev(DAY1, 1541203200500, 1, "10", "Logged In", "NextSong", "free", "Nova", "Rain"),
        ev(DAY1, 1541206800000, 1, "10", "Logged In", "NextSong", "paid", "Kite", " Dust "),
        ev(DAY1, 1541210400000, 2, "20", "Logged In", "Home", "free"),
        ev(DAY1, 1541214000000, 4, "", "Logged Out", "Home", "free"),
        ev(DAY1, 1541289599999, 3, "30", "Logged In", "NextSong", "free", " Nova", "Nope"),
        ev(DAY2, 1541289600000, 5, "10", "Logged In", "NextSong", "free", "Nova", "Dust"),
        ev(DAY2, 1541293200000, 6, "20", "Logged Out", "Home", "free"),
        ev(DAY2, 1541289599999, 3, "30", "Logged In", "NextSong", "paid", "Kite", "Rain"),
    ], LISTENS)


def _catalog(spark):
    return spark.createDataFrame([
        ("S1", "Rain", 1999, "200.5", "A1", "Nova", "Oslo", "59.9", "10.7"),
        ("S2", "Rain", 2005, "180.0", "A2", "Kite", " ", None, ""),
        ("S3", "Dust", None, "240.25", "A1", "Nova feat. Kite", "Bergen", "60.4", "5.3"),
        ("S4", "Dust", 2010, "150.0", "A3", "Nova", "Lima", "-12.0", "-77.0"),
        ("S4", "Dust", 2010, "150.0", "A3", "Nova", "Lima", "-12.0", "-77.0"),
    ], CATALOG)


def _fact(wh):
    return sorted(
        (r["unix_ts"], r["session_id"], r["artist_id"], r["song_id"], r["user_id"], r["level"], r["creation_timestamp"])
        for r in loads.stored_fact(wh).collect()
    )


ROW1 = (1541203200500, 1, "A1", "S2", 10, "free", dt.datetime(2018, 11, 3, 0, 0, 0))
ROW2 = (1541206800000, 1, "A2", "S3", 10, "paid", dt.datetime(2018, 11, 3, 1, 0, 0))
ROW3 = (1541289599999, 3, None, None, 30, "free", dt.datetime(2018, 11, 3, 23, 59, 59))
ROW4 = (1541289599999, 3, "A2", "S2", 30, "paid", dt.datetime(2018, 11, 3, 23, 59, 59))
ROW5 = (1541289600000, 5, "A1", "S3", 10, "free", dt.datetime(2018, 11, 4, 0, 0, 0))


@pytest.fixture
def loaded(spark):
    wh = Warehouse(spark, work_dir(spark, "golden"))
    events, catalog = _events(spark), _catalog(spark)
    day1 = events.where(F.col("source_file") == DAY1)
    day2 = events.where(F.col("source_file") == DAY2)
    counts = loads.load_day(wh, day1, catalog)["inserted"]
    assert counts == {"users": 3, "songs": 4, "artists": 3, "times": 5, "songplays": 3}
    after_day1 = {t: df.collect() for t, df in loads.stored_star(wh).items() if t != "songplays"}
    assert _fact(wh) == sorted([ROW1, ROW2, ROW3], key=repr)
    loads.load_day(wh, day2, catalog)
    return wh, after_day1, day1, day2, catalog


def _key(row):
    return repr(row)


def test_day_one_tables(loaded):
    _, first, *_ = loaded
    artists = sorted((r[0], r[1], r[2], r[3], r[4]) for r in first["artists"])
    assert artists == [("A1", "Nova", "Oslo", 59.9, 10.7), ("A2", "Kite", "Unknown", -9999.0, -9999.0), ("A3", "Nova", "Lima", -12.0, -77.0)]
    assert sorted(r["song_id"] for r in first["songs"]) == ["S1", "S2", "S3", "S4"]
    assert sorted((r["user_id"], r["level"]) for r in first["users"]) == [(10, "paid"), (20, "free"), (30, "free")]
    times = first["times"]
    assert len(times) == 5 and {r["day_name"] for r in times} == {"Saturday"}
    assert sorted(r["hour_col"] for r in times) == [0, 1, 2, 3, 23]


def test_day_two_tables(loaded):
    wh, *_ = loaded
    assert _fact(wh) == sorted([ROW1, ROW2, ROW4, ROW5], key=repr)
    assert sorted((r["user_id"], r["level"]) for r in wh.read("users").collect()) == [(10, "free"), (30, "paid")]
    times = loads.stored_times(wh).collect()
    assert len(times) == 7
    assert sorted(r["hour_col"] for r in times if r["day_name"] == "Sunday") == [0, 1]


def test_rerun_changes_nothing(loaded):
    wh, _, _, day2, catalog = loaded
    before = {t: sorted(map(tuple, df.collect()), key=_key) for t, df in loads.stored_star(wh).items()}
    loads.load_day(wh, day2, catalog)
    after = {t: sorted(map(tuple, df.collect()), key=_key) for t, df in loads.stored_star(wh).items()}
    assert before == after


def test_replaying_day_one_rolls_users_back(loaded):
    wh, _, day1, _, catalog = loaded
    loads.load_day(wh, day1, catalog)
    assert {r["user_id"]: r["level"] for r in wh.read("users").collect()}[10] == "paid"


def test_one_pass_backfill_equals_day_by_day(loaded, spark):
    wh, *_ = loaded
    events = loads.with_batch_date(_events(spark))
    tables = loads.backfill(events, _catalog(spark), spark.createDataFrame([], star.USERS_SCHEMA))
    for name in ("songplays", "users", "times"):
        stored = loads.stored_star(wh)[name]
        assert sorted(map(tuple, tables[name].collect()), key=_key) == sorted(map(tuple, stored.collect()), key=_key), name


def test_null_keys_never_match_unless_null_safe(spark):
    rows = spark.createDataFrame([(None, 1, "x"), (5, None, "y")], "unix_ts bigint, session_id bigint, v string")
    from encore.operators.merge import replace_by_key

    plain = replace_by_key(replace_by_key(rows.limit(0), rows, ["unix_ts", "session_id"]), rows, ["unix_ts", "session_id"])
    safe = replace_by_key(replace_by_key(rows.limit(0), rows, ["unix_ts", "session_id"], null_safe=True), rows,
                          ["unix_ts", "session_id"], null_safe=True)
    assert plain.count() == 4 and safe.count() == 2


def test_compaction_keeps_the_fact_and_later_loads_apply_on_top(loaded):
    wh, _, day1, day2, catalog = loaded
    before = _fact(wh)
    assert loads.compact_fact(wh) == 2
    assert _fact(wh) == before
    # Replaying day 1 after compaction rolls its keys back, as without compaction.
    loads.load_day(wh, day1, catalog)
    assert _fact(wh) == sorted([ROW1, ROW2, ROW3, ROW5], key=repr)
    assert loads.compact_fact(wh) == 3
    assert _fact(wh) == sorted([ROW1, ROW2, ROW3, ROW5], key=repr)
    loads.load_day(wh, day2, catalog)
    assert _fact(wh) == sorted([ROW1, ROW2, ROW4, ROW5], key=repr)


def test_compaction_that_stops_half_way_changes_nothing(loaded, monkeypatch):
    wh, _, _, day2, catalog = loaded

    def fact():
        return sorted(map(tuple, loads.stored_fact(wh).collect()), key=_key)

    loads.compact_fact(wh)
    loads.load_day(wh, day2.withColumn("sessionid", F.lit(None).cast("bigint")), catalog)
    before, replace = fact(), Warehouse.replace

    def stopping(self, name, df):
        if name == "songplays_compacted":
            raise RuntimeError("stopped before the switch")
        return replace(self, name, df)

    monkeypatch.setattr(Warehouse, "replace", stopping)
    with pytest.raises(RuntimeError):
        loads.compact_fact(wh)
    assert fact() == before
    monkeypatch.undo()
    assert loads.compact_fact(wh) == 3 and fact() == before


def test_range_load_leaves_all_tables_as_daily_loads_do(loaded, spark):
    wh, *_ = loaded
    at_once = Warehouse(spark, work_dir(spark, "golden-range"))
    loads.load_range(at_once, loads.with_batch_date(_events(spark)), _catalog(spark))
    want, got = loads.stored_star(wh), loads.stored_star(at_once)
    for name in loads.STAR_TABLES:
        assert sorted(map(tuple, got[name].collect()), key=_key) == sorted(map(tuple, want[name].collect()), key=_key), name


def test_failed_rule_raises_and_leaves_the_load_readable(loaded, spark):
    wh, _, day1, _, catalog = loaded
    rules = spark.createDataFrame(
        [(1, "s", "users", "COUNT_OF_RECORDS", 1000)],
        "rule_id bigint, schema_name string, table_name string, quality_rule string, min_count bigint",
    )
    with pytest.raises(loads.QualityCheckFailed):
        loads.load_day(wh, day1, catalog, rules)
    assert _fact(wh) == sorted([ROW1, ROW2, ROW3, ROW5], key=repr)

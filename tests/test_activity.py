import pytest

from encore.operators import merge
from encore.plans import activity

NAMES = [
    "plays_per_day_hour", "paid_share_per_day", "weekday_hour_heatmap", "top_songs_per_day",
    "top_artists_per_month", "listener_counts_per_artist", "song_rank_changes", "user_level_changes",
    "daily_active_users", "rolling_active_users", "listening_time_per_user", "feedback_per_user",
    "upgrade_funnel", "registration_cohorts", "new_vs_returning_listeners", "session_gaps",
    "adverts_per_free_user", "churned_users", "top_users_by_plays", "location_plays",
    "error_rate_by_agent", "session_summary", "page_transitions", "late_row_report",
    "duplicate_event_report",
]


def test_events_are_cleaned_in_one_shuffle(spark):
    names = [f"log_data/2018/11/2018-11-0{d}-events.json" for d in (3, 4)]
    rows = [(names[0], 1, 1, "free"), (names[0], 1, 1, "free"), (names[1], 1, 1, "paid"), (names[0], 2, 1, "free"), (names[0], 2, 1, "paid")]
    rows += [(name, None, 1, "free") for name in (*names, names[0])] + [(None, 2, 1, "free"), (None, 3, None, "free")]
    events = spark.createDataFrame(rows, "source_file string, ts long, sessionid long, level string")
    cleaned = activity.clean_events(events)
    want = {*rows} - {rows[0], (None, 2, 1, "free")}
    got = [tuple(r)[:4] for r in cleaned.collect()]
    assert len(got) == len(want) and {*got} == want
    assert activity.clean_events(events)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_more_events_are_cleaned_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 10)
    rows = [("log_data/2018/11/2018-11-03-events.json", n, n % 7) for n in range(400)]
    events = spark.createDataFrame(rows, "source_file string, ts long, sessionid long")
    cleaned = activity.clean_events(events)
    assert cleaned.rdd.getNumPartitions() == 40 and cleaned.count() == 400

import pytest

from encore.plans import listening, statement_sql
from tests.compare import assert_same

NAMES = ["user_history", "match_tracks", "peak_concurrent_plays"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(listening, f"run_{name}")(spark, sf001), sf001, statement_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_sql(spark, odd, name):
    assert_same(getattr(listening, f"run_{name}")(spark, odd), odd, statement_sql(name))


def test_peak_carries_over_midnight_and_ends_do_not_overlap(spark):
    day = 86_400_000
    plays = [(day - 10_000, 30.9), (day - 5_000, 20.0), (day + 15_000, 60.0), (day + 20_000, 1.0), (5, 0.5)]
    rows = [("2018-11-01-events.json", "NextSong", ts, k, length) for k, (ts, length) in enumerate(plays)]
    listens = spark.createDataFrame(rows, "source_file string, page string, ts bigint, sessionid bigint, length double")
    got = {(str(r["day"]), r["peak"], r["peak_ts"]) for r in listening.peak_concurrent_plays(listens).collect()}
    assert got == {("1970-01-01", 2, day - 5_000), ("1970-01-02", 2, day)}

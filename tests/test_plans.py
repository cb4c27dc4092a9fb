"""Physical plans of the batch jobs: no Python evaluation, no cartesian products,
no unpartitioned window except over a bounded top-k."""

import pytest

from encore.plans import activity, catalog, loads, star
from encore.session import read_table


def _users(spark, folder):
    """The query behind the stored users table."""
    return star.load_users(star.known_users(read_table(spark, folder, "known_users")), read_table(spark, folder, "listens"))


def _range_fact(spark, folder):
    """The query behind the stored fact of a range."""
    events = loads.with_batch_date(read_table(spark, folder, "listens"))
    return loads.backfill_fact(events, read_table(spark, folder, "song_catalog"))
BOUNDED_TOP_K = {"top_users_by_plays"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(activity.run_plays_per_day_hour(spark, sf0001))
    assert "EqualTo(page,NextSong)" in plan.split("PushedFilters: ", 1)[1].split("]", 1)[0]

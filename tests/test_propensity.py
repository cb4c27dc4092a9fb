import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from encore.plans import propensity

LISTENS = "source_file string, userid string, sessionid long, ts long, iteminsession int, level string, page string"
FILE = "2018-11-01-events.json"
WEEK = propensity.WEEK_MS
LAST = 10 * WEEK


@pytest.fixture(scope="module")
def events():
    """Six weeks of free users: who looks at the upgrade page mostly upgrades, and who sees errors cancels, a week later."""
    rng = random.Random(6)
    rows, looked, failed = [], set(), set()
    for user in range(1, 121):
        look = fail = False
        for week in reversed(range(6)):
            pages = ["NextSong"] * rng.randint(1, 6) + ["Submit Upgrade"] * (look if rng.random() < 0.9 else not look and rng.random() < 0.1)
            if fail and rng.random() < 0.9:
                pages.append("Cancellation Confirmation")
            look, fail = rng.random() < 0.3, rng.random() < 0.1
            pages += ["Upgrade"] * look + ["Error"] * 3 * fail
            rows += [(FILE, str(user), user, LAST - week * WEEK - rng.randrange(WEEK), n, "free", page) for n, page in enumerate(pages)]
            if "Cancellation Confirmation" in pages:
                break
        else:
            looked |= {user} if look else set()
            failed |= {user} if fail else set()
    rows += [(FILE, "", None, LAST, 0, "free", "Home"), (FILE, "5", 5, None, 0, "paid", "NextSong"), rows[0]]
    return rows, looked, failed


def ranked_right(score: dict, good: set) -> float:
    """Share of (good, other) pairs in which the good one has the higher score."""
    pairs = [(score[a], score[b]) for a in good for b in score.keys() - good]
    return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)


def test_users_about_to_upgrade_rank_first(spark, events):
    rows, looked, _ = events
    got = {r.user_id: r.score for r in propensity.upgrade_propensity(spark.createDataFrame(rows, LISTENS)).collect()}
    assert len(got) == 120 and all(0 <= s <= 1 for s in got.values())
    assert ranked_right(got, looked & got.keys()) > 0.85


def test_scores_after_metrics_were_observed_in_the_session(spark, events):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    scored = propensity.upgrade_propensity(spark.createDataFrame(events[0], LISTENS))
    assert scored.where("score between 0 and 1").count() == 120


def test_every_user_is_scored_before_cancelling(spark, events):
    rows, _, failed = events
    got = propensity.churn_scores(spark.createDataFrame(rows, LISTENS)).collect()
    gone = {int(r[1]): (LAST - r[3]) // WEEK for r in rows if r[-1] == "Cancellation Confirmation"}
    assert len(got) == 120 and {r.user_id: r.weeks_ago - 1 for r in got if r.cancelled} == gone
    assert ranked_right({r.user_id: r.score for r in got if not r.cancelled}, failed) > 0.9


def test_examples_count_what_was_done_by_then(spark, events):
    rows = events[0]
    got = propensity.weekly_examples(spark.createDataFrame(rows, LISTENS), "Submit Upgrade").collect()
    seen = [(int(r[1]), (LAST - r[3]) // WEEK, r[-1]) for r in {*rows} if r[1] and r[3] is not None]
    first = {u: max(w for v, w, _ in seen if v == u) for u, _, _ in seen}
    assert sorted((r.user_id, r.week) for r in got) == sorted((u, w) for u in first for w in range(first[u] + 2))
    for r in got[::7]:
        own = [(w - r.week, page) for u, w, page in seen if u == r.user_id]
        assert r.plays_week == own.count((0, "NextSong"))
        assert r.plays_recent == sum(0 <= ago < 4 and page == "NextSong" for ago, page in own)
        assert r.reached_before == any(ago >= 0 and page == "Submit Upgrade" for ago, page in own)
        assert r.reached_next == (None if r.week == 0 else (-1, "Submit Upgrade") in own)


def test_later_events_change_no_earlier_example(spark, events):
    rows = [r for r in events[0] if r[3] is not None]
    early = [r for r in rows if r[3] <= LAST - WEEK] + [(FILE, "", None, LAST - WEEK, 0, "free", "Home")]

    def examples(part, skip):
        found = propensity.weekly_examples(spark.createDataFrame(part, LISTENS), "Submit Upgrade").drop("reached_next").collect()
        return {(r.user_id, r.week - skip): r[2:] for r in found if r.week >= skip}

    then = examples(early, 0)
    assert then and then == {k: v for k, v in examples(rows, 1).items() if k in then}


def test_one_week_of_events_gives_no_score(spark):
    rows = [(FILE, "1", 1, 5, 0, "free", "NextSong"), (FILE, "2", 2, 6, 0, "paid", "NextSong")]
    assert [(r.user_id, r.score) for r in propensity.upgrade_propensity(spark.createDataFrame(rows, LISTENS)).collect()] == [(1, None)]
    assert propensity.upgrade_propensity(spark.createDataFrame([], LISTENS)).isEmpty()

import pytest

from encore.session import work_dir
from encore.streaming import adverts

HOUR = 3_600_000
DAY = 24 * HOUR
AD, UP = adverts.ADVERT, adverts.UPGRADE


def _batch(spark, day, *rows):
    table = [(f"2018-11-{day:02}-events.json", ts, user, page) for ts, user, page in rows]
    return spark.createDataFrame(table, "source_file string, ts bigint, userid string, page string")


@pytest.mark.parametrize("repeat", [False, True])
def test_matches_survive_repeated_batches_and_late_rows_go_aside(spark, repeat):
    folder = work_dir(spark, "adverts-test")
    process = adverts.advert_upgrade_batches(folder)
    batches = [
        _batch(spark, 1, (30 * HOUR, " 7 ", UP), (9 * DAY, "9", "Home")),
        _batch(spark, 2, (6 * HOUR, "7", AD), (9 * DAY - 1, "8", AD), (9 * DAY - 1, "8", AD), (4 * DAY - 1, "5", AD), (4 * DAY, "5", AD)),
        _batch(spark, 3, (10 * DAY - 1, "8", UP), (10 * DAY, "8", UP), (5 * DAY, "5", UP), (9 * DAY, "", AD), (None, "8", AD)),
    ]
    for k, batch in enumerate(batches):
        process(batch, k)
        if repeat:  # delivered again after a failure
            process(batch, k)
    found = {(r.user_id, r.upgrade_ts): (r.adverts, r.last_advert_ts) for r in adverts.advert_upgrades(spark, folder).collect()}
    assert found == {(8, 10 * DAY - 1): (1, 9 * DAY - 1), (5, 5 * DAY): (1, 4 * DAY)}
    late = [(r.user_id, r.ts) for r in adverts.late_marks(spark, folder).collect()]
    assert sorted(late) == [(5, 4 * DAY - 1), (7, 6 * HOUR)]

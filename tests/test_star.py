from encore.operators import merge
from encore.plans import star


def test_more_plays_are_made_distinct_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 10)
    names = ["userid", "page", "auth", "level", "artist", "song", "location", "useragent"]
    rows = [(n % 400, n % 5, "7", star.PLAY_PAGE, *("x" * 6)) for n in range(405)]
    plays = spark.createDataFrame(rows, f"ts long, sessionid long, {', '.join(f'{n} string' for n in names)}")
    fact = star.fact_rows(plays, spark.createDataFrame([], star.ARTISTS_SCHEMA), spark.createDataFrame([], star.SONGS_SCHEMA))
    assert fact.rdd.getNumPartitions() == 41 and fact.count() == 400

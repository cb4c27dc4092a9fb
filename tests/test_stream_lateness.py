"""Late plays in the streaming counts and sessions. All events are made up for the test."""

from encore.operators.merge import keep_latest_batch
from pyspark.sql import functions as F
START = 1_541_376_000_000  # 2018-11-05


def _batch(spark, day, times, page="NextSong"):
    name = f"log_data/2018/11/2018-11-{day:02d}-events.json"
    return spark.createDataFrame([(name, t, "7", page) for t in times], "source_file string, ts long, userid string, page string")


def test_rows_without_a_batch_date_are_not_lost(spark):
    rows = spark.createDataFrame([(1, None), (2, "2018-11-01"), (2, None), (None, None)], "k int, d string").select("k", F.to_date("d").alias("d"))
    for null_safe in (True, False):
        kept = [(r.k, r.d is None) for r in keep_latest_batch(rows, ["k"], "d", null_safe).collect()]
        assert sorted(kept, key=str) == [(1, True), (2, False), (None, True)]

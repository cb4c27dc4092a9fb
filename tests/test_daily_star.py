import pytest
from pyspark.sql import functions as F

from encore.operators.partitioned import DayTable
from encore.plans import daily_star, loads, star
from encore.session import read_table, work_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _inputs(spark, folder):
    names = ("listens", "log_lines", "song_catalog", "known_users", "loaded_files")
    return {n: read_table(spark, folder, n) for n in names}


def _started(spark, tables):
    target = daily_star.DailyStar(spark, work_dir(spark, "daily-star-test"))
    events = loads.events_of_days(tables["listens"], loads.FIRST_DAY, loads.LAST_DAY)
    target.start(events, tables["song_catalog"], star.known_users(tables["known_users"]), tables["loaded_files"])
    return target


def test_a_load_that_leaves_a_table_empty_fails(spark, sf0001):
    tables = _inputs(spark, sf0001)
    target = daily_star.DailyStar(spark, work_dir(spark, "daily-star-test"))
    none = {n: t.limit(0) for n, t in tables.items()}
    target.start(loads.with_batch_date(none["listens"]), none["song_catalog"], star.known_users(none["known_users"]), none["loaded_files"])
    assert daily_star.catch_up(target, tables["log_lines"], none["song_catalog"]) == []
    assert [r.status for r in target.ledger().collect()] == ["failed"]


def test_a_merge_reads_the_touched_days_and_shuffles_only_new_rows(spark):
    fact = DayTable(spark, work_dir(spark, "fact-test"), star.SONGPLAYS_SCHEMA, tuple(star.SONGPLAYS_KEY))
    day = 86_400_000

    def plays(*rows):
        table = spark.createDataFrame([(d * day + n, n, level) for d, n, level in rows], "unix_ts bigint, session_id bigint, level string")
        other = [F.lit(None).cast(f.dataType).alias(f.name) for f in star.SONGPLAYS_SCHEMA if f.name not in table.columns]
        return table.select("*", *other)

    days = daily_star.days_of(plays((1, 0, "")).select(F.col("unix_ts").alias("ts")))
    at = daily_star.event_day("unix_ts")
    fact.append(plays(*((d, n, "free") for d in (1, 2) for n in range(50))), at)
    rows = plays((1, 7, "paid"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = fact.merged(rows, at, days, "x")
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    old = plan.split("LeftAnti", 1)[1].split("Exchange", 1)[0]
    assert "FileScan" in old and "Bucketed: true" in old
    assert {path.split("event_day=")[1][:10] for path in merged.inputFiles()} == {"1970-01-02"}
    for _ in range(2):  # a repeated load changes nothing
        fact.replace(rows, at, days, "x")
        assert {(r.level, r["count"]) for r in fact.read().groupBy("level").count().collect()} == {("free", 99), ("paid", 1)}

import pytest

from encore.plans import loads, star
from tests.compare import assert_same

CASES = {
    "dim_users": star.run_dim_users,
    "dim_songs": star.run_dim_songs,
    "dim_artists": star.run_dim_artists,
    "dim_times": star.run_dim_times,
    "full_refresh": loads.run_full_refresh,
    "backfill_users": loads.run_backfill_users,
    "replay_day": loads.run_replay_day,
    "backfill_range": loads.run_backfill_range,
    "null_safe_replace": loads.run_null_safe_replace,
    "load_row_count": loads.run_load_row_count,
    "daily_load": loads.run_daily_load,
    "quality_report": loads.run_quality_report,
}


def test_sql_load_counts_plays_per_song_and_month(spark, sf001):
    statement = """
        SELECT trim(song, ' ') AS song, strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, count(*) AS plays
        FROM listens WHERE page = 'NextSong' AND song IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
    """
    assert_same(loads.run_sql_load(spark, sf001), sf001, statement)


def test_quality_gate_raises_after_reporting_every_rule(spark, sf0001):
    from encore.operators.quality import QualityCheckFailed, enforce

    report = loads.run_quality_report(spark, sf0001)
    rows = {r["rule_id"]: r["status"] for r in report.collect()}
    assert rows[7] == "skipped" and rows[8] == "failed" and rows[1] == "passed"
    with pytest.raises(QualityCheckFailed):
        enforce(report)


def test_rules_after_one_that_stops_while_running_are_still_checked(spark):
    from encore.operators.quality import SqlRule, sql_rule_report

    rules = [SqlRule(1, "SELECT 1 / 0", 0), SqlRule(2, "SELECT nothing", 0), SqlRule(3, "SELECT 2", 1)]
    assert [(r.result, r.status) for r in sql_rule_report(spark, rules).collect()] == [(None, "failed"), (None, "failed"), (2, "passed")]


def test_the_quality_check_stores_its_report_and_then_fails(spark, sf0001):
    from encore.operators.quality import QualityCheckFailed
    from encore.operators.sinks import Warehouse
    from encore.session import read_table, work_dir

    warehouse = Warehouse(spark, work_dir(spark, "quality-test"))
    tables = {"users": read_table(spark, sf0001, "known_users")}
    with pytest.raises(QualityCheckFailed):
        loads.check_tables(warehouse, read_table(spark, sf0001, "quality_rules"), tables)
    assert warehouse.read("quality_report").count() == read_table(spark, sf0001, "quality_rules").count()

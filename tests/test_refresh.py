"""Dimension refreshes, rules that carry SQL, and loads through a path file, on small made-up rows."""

import json

import pytest

from encore.operators.quality import QualityCheckFailed, SqlRule
from encore.operators.sinks import Warehouse
from encore.plans import dimensions, loads
from encore.plans.star import USERS_SCHEMA
from encore.session import work_dir


def test_key_changes(spark):
    schema = "k int, v string"
    before = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, None), (None, "x"), (4, "old")], schema)
    after = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "b"), (3, None), (None, "x"), (5, "new")], schema)
    got = {tuple(r) for r in dimensions.key_changes(before, after, "k").collect()}
    assert got == {("1", "kept"), ("2", "changed"), ("3", "kept"), (None, "kept"), ("4", "removed"), ("5", "added")}


def test_a_dimension_that_is_not_emptied_keeps_other_keys(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/listens.parquet")
    catalog = spark.read.parquet(f"{sf0001}/song_catalog.parquet")
    warehouse = Warehouse(spark, work_dir(spark, "refresh-test"))
    old = spark.createDataFrame([(-1, "Ada", "Old", "F", "free")], USERS_SCHEMA)
    warehouse.replace("users", old)
    report = dimensions.refresh_dimensions(warehouse, events, catalog, emptied=("songs",))
    assert report.where("dimension = 'users' and key = '-1'").first()["change"] == "kept"
    report = dimensions.refresh_dimensions(warehouse, events, catalog)
    changes = {tuple(r) for r in report.select("dimension", "change").distinct().collect()}
    assert changes == {("songs", "kept"), ("artists", "kept"), ("times", "kept"), ("users", "kept"), ("users", "removed")}


def test_sql_rules_are_all_reported_before_the_run_fails(spark, sf0001):
    rules = (
        SqlRule(1, "SELECT COUNT(*), 'more' AS x, 'columns' AS x FROM songplays", 0),
        SqlRule(2, "SELECT user_id FROM users WHERE false", 0),
        SqlRule(3, "SELECT 7", 7),
        SqlRule(4, "SELECT * FROM no_such_table", 0),
        SqlRule(5, "SELECT 'word'", 0),
        SqlRule(6, "SELECT 8", 7),
    )
    report = {r["rule_id"]: (r["result"], r["status"]) for r in loads.run_sql_quality_rules(spark, sf0001, rules).collect()}
    plays = report.pop(1)
    assert plays[0] > 0 and plays[1] == "passed"
    assert report == {2: (None, "failed"), 3: (7, "failed"), 4: (None, "failed"), 5: (None, "failed"), 6: (8, "passed")}
    assert not spark.catalog.tableExists("songplays")
    warehouse = Warehouse(spark, work_dir(spark, "sql-rules-test"))
    for name, schema in loads.STAR_SCHEMAS.items():
        warehouse.replace(name, spark.createDataFrame([], schema))
    with pytest.raises(QualityCheckFailed):
        loads.check_with_sql(warehouse)
    assert warehouse.read("sql_quality_report").count() == len(loads.SQL_RULES)

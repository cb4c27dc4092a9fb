"""Dimensions reloaded from newly delivered data, and what the reload changed.

The four dimensions are stored as snapshots here, so each can be emptied before it is loaded again.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.sinks import Warehouse
from encore.plans.staging import quarantine_catalog, stage_log_files
from encore.plans.star import (
    ARTISTS_SCHEMA,
    SONGS_SCHEMA,
    TIMES_SCHEMA,
    USERS_SCHEMA,
    build_star,
    load_artists,
    load_songs,
    load_times,
    load_users,
)
from encore.session import read_table, work_dir

#: Key, schema and load of each dimension.
DIMENSIONS = {
    "songs": ("song_id", SONGS_SCHEMA, load_songs),
    "artists": ("artist_id", ARTISTS_SCHEMA, load_artists),
    "times": ("time_id", TIMES_SCHEMA, load_times),
    "users": ("user_id", USERS_SCHEMA, load_users),
}


def key_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Say of each key, NULL included, whether it was added, removed, changed or kept.

    A key is kept when it has the same set of distinct rows on both sides.
    """
    rows = before.withColumn("__old", F.lit(True)).unionByName(after.withColumn("__old", F.lit(False)))
    sides = rows.groupBy(*before.columns).agg(F.bool_or("__old").alias("was"), F.bool_or(~F.col("__old")).alias("is"))
    keys = sides.groupBy(key).agg(F.bool_or("was").alias("was"), F.bool_or("is").alias("is"), F.bool_and(F.col("was") & F.col("is")).alias("same"))
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").when(F.col("same"), "kept").otherwise("changed")
    return keys.select(F.col(key).cast("string").alias("key"), change.alias("change"))


def refresh_dimensions(warehouse: Warehouse, events: DataFrame, catalog: DataFrame, emptied: Collection[str] = tuple(DIMENSIONS)) -> DataFrame:
    """Load new data into all stored dimensions and report every key's change (dimension, key, change).

    Dimensions in ``emptied`` lose their old rows first; the others keep what the new data does not replace.
    """
    reports = []
    for name, (key, schema, load) in DIMENSIONS.items():
        before = warehouse.read(name, schema)
        target = warehouse.spark.createDataFrame([], schema) if name in emptied else before
        warehouse.replace(name, load(target, catalog if name in ("songs", "artists") else events))
        reports.append(key_changes(before, warehouse.read(name), key).select(F.lit(name).alias("dimension"), "key", "change"))
    return reduce(DataFrame.unionByName, reports)


def run_refresh_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Changes when the dimensions of the staged tables are emptied and reloaded from the raw files of a new delivery."""
    warehouse = Warehouse(spark, work_dir(spark, "refresh"))
    old = build_star(*(read_table(spark, folder, t) for t in ("listens", "song_catalog", "known_users")))
    for name in DIMENSIONS:
        warehouse.replace(name, old[name])
    quarantine_catalog(warehouse, read_table(spark, folder, "catalog_files"))
    events = stage_log_files(warehouse, read_table(spark, folder, "log_lines"))
    return refresh_dimensions(warehouse, events, warehouse.read("stg_song"))

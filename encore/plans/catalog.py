"""Audits of the staged song catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import is_blank, text_to_double
from encore.session import read_table


def _distinct_with_null(c: Column) -> Column:
    """Distinct values, NULL counted as one value."""
    return F.countDistinct(c) + F.max(c.isNull().cast("int"))


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Songs whose records disagree on duration, title, year or artist."""
    per_song = catalog.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        _distinct_with_null(text_to_double("duration")).cast("bigint").alias("durations"),
        _distinct_with_null(F.col("title")).cast("bigint").alias("titles"),
        _distinct_with_null(F.col("year")).cast("bigint").alias("years"),
        _distinct_with_null(F.col("artist_id")).cast("bigint").alias("artists"),
    )
    return per_song.where(
        (F.col("durations") > 1) | (F.col("titles") > 1) | (F.col("years") > 1) | (F.col("artists") > 1)
    )


def run_catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Songs with disagreeing catalog records."""
    return catalog_conflicts(read_table(spark, folder, "song_catalog"))


def artist_coordinates_audit(catalog: DataFrame) -> DataFrame:
    """Per artist: records, distinct names, places and coordinate pairs, and the shortest name."""
    both = ~is_blank("artist_latitude") & ~is_blank("artist_longitude")
    pair = F.when(both, F.struct(
        text_to_double("artist_latitude").alias("lat"), text_to_double("artist_longitude").alias("lon")
    ))
    return catalog.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("artist_name").alias("names"),
        F.countDistinct(F.nullif(F.trim("artist_location"), F.lit(""))).alias("locations"),
        F.countDistinct(pair).alias("coordinate_pairs"),
        F.min(F.struct(F.length("artist_name").alias("n"), F.col("artist_name").alias("name"))).getField("name").alias("shortest_name"),
    )


def run_artist_coordinates_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How consistent each artist's catalog records are."""
    return artist_coordinates_audit(read_table(spark, folder, "song_catalog"))

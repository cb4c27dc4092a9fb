"""Readers for raw files: daily activity logs and catalog files under a prefix.

Daily log files are laid out as ``<root>/YYYY/MM/YYYY-MM-DD-events.json``; a
run reads only the files of its dates (an explicit path list, so no listing
of the whole tree).  Catalog files are single JSON objects anywhere below a
prefix, read with recursive lookup so nested folders are never missed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def daily_log_path(root: str, day: dt.date) -> str:
    """Path of one day's activity file."""
    return f"{root.rstrip('/')}/{day:%Y}/{day:%m}/{day:%Y-%m-%d}-events.json"


def read_log_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw lines of the given log files as (source_file, line_no, line).

    ``line_no`` counts lines from 1 within each file, so each file is read
    whole by one task; the daily layout bounds a file to one day of one
    producer, and parallelism comes from the number of files.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.split("value", r"\r?\n").alias("lines"),
    )
    exploded = files.select(
        "source_file", F.size("lines").alias("n"), F.posexplode("lines").alias("pos", "line")
    )
    # A final newline leaves one empty element after the last line.
    trailing = (F.col("line") == "") & (F.col("pos") == F.col("n") - 1)
    return exploded.where(~trailing).select(
        "source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_days(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Raw lines of the daily files from ``first`` to ``last``; a missing day fails the read."""
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return read_log_lines(spark, [daily_log_path(root, d) for d in days])


def read_path_file(spark: SparkSession, path: str) -> list[str]:
    """The expressions of a path file, ``{"jsonpaths": ["$.key", ...]}``, in order."""
    row = spark.read.schema("jsonpaths array<string>").json(path, multiLine=True).first()
    if row is None or not row["jsonpaths"]:
        raise ValueError(f"{path} lists no JSON paths")
    return row["jsonpaths"]


def read_catalog_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file below ``prefix`` at any depth, one row per file (file_path, body).

    A prefix that matches nothing yields an empty table rather than an error.
    """
    try:
        files = spark.read.option("recursiveFileLookup", "true").text(prefix, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], "file_path string, body string")
    return files.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))

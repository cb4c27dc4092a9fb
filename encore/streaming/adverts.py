"""Upgrades in the event stream, matched with the adverts that their users were shown before.

Every micro-batch writes its adverts and upgrades as a partition of its own, so one that Spark delivers again after a
failure replaces what it wrote before. Matches follow from what is stored, whichever of the two events arrived first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import batch_date, user_id

DAY_MS = 86_400_000
ADVERT, UPGRADE = "Roll Advert", "Submit Upgrade"
MARKS = "user_id int, ts bigint, page string, late boolean, batch_id bigint"
PROGRESS = "batch_date date, max_ts bigint, batch_id bigint"


def _write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    marked = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    marked.write.partitionBy("batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    spark.createDataFrame([], schema).write.partitionBy("batch_id").mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def advert_upgrade_batches(folder: str, allowed_ms: int = 5 * DAY_MS) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that stores adverts and upgrades of known users under ``folder``.

    A row is late when its ``ts`` is more than ``allowed_ms`` below the greatest one of all earlier batch dates."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn("batch_date", batch_date("source_file"))
        here = dated.groupBy("batch_date").agg(F.max("ts").alias("max_ts"))
        before = _stored(spark, f"{folder}/progress", PROGRESS).where(F.col("batch_id") < batch_id).drop("batch_id")
        # One row for each batch date so far.
        reached = {r.batch_date: r.max_ts for r in before.unionByName(here).groupBy("batch_date").agg(F.max("max_ts").alias("max_ts")).collect() if r.batch_date and r.max_ts is not None}
        own = [r.batch_date for r in here.collect()]
        behind = F.lit(False)
        for day in own:
            earlier = [ts for d, ts in reached.items() if day and d < day]
            if earlier:
                behind = behind | ((F.col("batch_date") == F.lit(day)) & (F.col("ts") < max(earlier) - allowed_ms))
        marks = dated.where(F.col("page").isin(ADVERT, UPGRADE)).select(
            user_id("userid").alias("user_id"), "ts", "page", F.coalesce(behind, F.lit(False)).alias("late")
        )
        _write_batch(marks.dropna(subset=["user_id", "ts"]), f"{folder}/marks", batch_id)
        _write_batch(here, f"{folder}/progress", batch_id)

    return process


def late_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Adverts and upgrades that came too late to be matched."""
    return _stored(spark, f"{folder}/marks", MARKS).where("late").drop("late", "batch_id")


def advert_upgrades(spark: SparkSession, folder: str, within_ms: int = DAY_MS) -> DataFrame:
    """Each upgrade with the adverts that its user was shown in the ``within_ms`` before, where there were any.

    Time is cut into bins of that length, and an upgrade looks into its own and the one before, so users' events meet bin
    by bin and not all with all."""
    marks = _stored(spark, f"{folder}/marks", MARKS).where("not late").select("user_id", "ts", "page").distinct()
    bin_of = F.floor(F.col("ts") / within_ms)
    adverts = marks.where(F.col("page") == ADVERT).select("user_id", F.col("ts").alias("advert_ts"), bin_of.alias("bin"))
    upgrades = marks.where(F.col("page") == UPGRADE).select("user_id", F.col("ts").alias("upgrade_ts"), F.explode(F.array(bin_of, bin_of - 1)).alias("bin"))
    shown = F.col("advert_ts").between(F.col("upgrade_ts") - within_ms, F.col("upgrade_ts"))
    return (
        upgrades.join(adverts, ["user_id", "bin"])
        .where(shown)
        .groupBy("user_id", "upgrade_ts")
        .agg(F.count("*").alias("adverts"), F.max("advert_ts").alias("last_advert_ts"))
    )

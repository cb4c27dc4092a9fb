"""Spark tables with one partition per day, in which a load rewrites only the days it touches.

Rows are dealt into buckets by their key inside each partition. A keyed load therefore joins the stored rows where they
lie: only the new rows are shuffled. Partitions are replaced by Spark's dynamic overwrite, which writes the new files
aside and swaps folders when all tasks have finished. Every row remembers the load that brought it, so a load that
stopped half way can simply run again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

DAY = "event_day"
LOADED_FROM = "loaded_from"


@dataclass(frozen=True)
class DayTable:
    """A table at ``location`` with the columns of ``schema``, partitioned by the date column `event_day`.

    The first use in a session registers the table and the partitions that the folder holds. ``buckets`` is fixed when
    the table is first written; give it so many that a bucket of one day fits into a task.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: tuple[str, ...]
    buckets: int = 8

    def __post_init__(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self._stored_schema)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({DAY}) CLUSTERED BY ({', '.join(self.keys)}) INTO {self.buckets} BUCKETS LOCATION '{self.location}'"
        )
        # Writing nothing makes the folder when there is none and leaves an existing one as it is.
        self.spark.createDataFrame([], self._stored_schema).write.partitionBy(DAY).mode("append").parquet(self.location)
        self.spark.catalog.recoverPartitions(self.name)

    @property
    def name(self) -> str:
        return f"encore_{hashlib.md5(self.location.encode()).hexdigest()}"

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(LOADED_FROM, StringType()), StructField(DAY, DateType())])

    def stored(self, days: Iterable[dt.date | None] | None = None) -> DataFrame:
        """Rows with their day and load; of the given days only, None being the day of rows without one."""
        table = self.spark.table(self.name)
        if days is None:
            return table
        days = set(days)
        dated = F.col(DAY).isin(sorted(d for d in days if d is not None))
        return table.where(dated | F.col(DAY).isNull() if None in days else dated)

    def read(self) -> DataFrame:
        return self.stored().select(*self.schema.fieldNames())

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        rows.select(*self._stored_schema.fieldNames()).write.insertInto(self.name, overwrite=overwrite)

    def _marked(self, rows: DataFrame, day: Column, loaded_from: str | None) -> DataFrame:
        marked = rows.withColumn(DAY, day).withColumn(LOADED_FROM, F.lit(loaded_from).cast("string"))
        return marked.repartition(self.buckets, *self.keys)

    def append(self, rows: DataFrame, day: Column, loaded_from: str | None = None) -> None:
        """Add rows; ``day`` says in which partition each belongs."""
        self._insert(self._marked(rows, day, loaded_from), overwrite=False)

    def add_missing(self, rows: DataFrame, day: Column, days: Iterable[dt.date | None]) -> None:
        """Add the rows that the partitions of ``days`` lack, each once; ``days`` must name every day of theirs.

        All columns are compared and NULLs are equal, so adding the same rows again changes nothing."""
        new = self._marked(rows, day, None).select(*self._stored_schema.fieldNames())
        self._insert(new.subtract(self.stored(days)), overwrite=False)

    def merged(self, rows: DataFrame, day: Column, days: Iterable[dt.date | None], loaded_from: str) -> DataFrame:
        """The partitions of ``days`` after ``rows`` have replaced the stored rows of equal key. NULL keys match nothing.

        What an earlier attempt of the same load left there goes too."""
        old = self.stored(days).where(~F.col(LOADED_FROM).eqNullSafe(F.lit(loaded_from)))
        new = self._marked(rows, day, loaded_from)
        same = reduce(lambda a, b: a & b, (old[k] == new[k] for k in self.keys))
        return old.join(new.select(*self.keys), same, "left_anti").unionByName(new)

    def replace(self, rows: DataFrame, day: Column, days: Iterable[dt.date | None], loaded_from: str) -> None:
        """Merge ``rows`` by key. ``days`` must name every day of theirs; no other partition is read or written."""
        self._insert(self.merged(rows, day, days, loaded_from), overwrite=True)

    def counts(self, days: Sequence[dt.date | None], loaded_from: str) -> dict[dt.date | None, tuple[int, int]]:
        """For each of the days: the rows that a load brought, and all rows."""
        own = F.count(F.when(F.col(LOADED_FROM) == loaded_from, 1))
        found = self.stored(days).groupBy(DAY).agg(own.alias("own"), F.count("*").alias("all")).collect()
        return {d: (0, 0) for d in days} | {r[DAY]: (r["own"], r["all"]) for r in found}

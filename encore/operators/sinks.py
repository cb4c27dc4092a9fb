"""Table storage for the star schema: snapshot writes that never touch live data.

A table is a folder of numbered snapshots.  A load writes a complete new
snapshot next to the old ones and then records it in the table's commit log;
readers take the newest committed snapshot.  A load that fails half way leaves
the previous snapshot readable, a rerun simply commits another snapshot, and no
file that a reader may be scanning is ever overwritten or removed.  The commit
log is itself written and read with Spark, so the folder may live on any file
system the cluster can reach.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass
class Warehouse:
    """Named tables under one root folder."""

    spark: SparkSession
    root: str
    _versions: dict[str, int] = field(default_factory=dict)
    _logs: dict[str, "SegmentLog"] = field(default_factory=dict)

    def _table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def version(self, name: str) -> int:
        """Newest committed snapshot number of ``name`` (0 when it has none)."""
        if name not in self._versions:
            try:
                log = self.spark.read.schema("version INT").option("recursiveFileLookup", "true").json(f"{self._table_dir(name)}/_commits")
                latest = log.agg(F.max("version")).first()[0]
            except AnalysisException:
                latest = None
            self._versions[name] = latest or 0
        return self._versions[name]

    def exists(self, name: str) -> bool:
        return self.version(name) > 0

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current snapshot; an empty table of ``schema`` when none was committed."""
        v = self.version(name)
        if v == 0:
            if schema is None:
                raise KeyError(f"table {name} has no committed snapshot")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self._table_dir(name)}/snapshot-{v:06d}")

    def log(self, name: str) -> "SegmentLog":
        """An append-only table under this root, for tables that only grow by loads."""
        if name not in self._logs:
            self._logs[name] = SegmentLog(self.spark, self._table_dir(name))
        return self._logs[name]

    def replace(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot of ``name`` and commit it; returns its version."""
        v = self.version(name) + 1
        df.write.mode("errorifexists").parquet(f"{self._table_dir(name)}/snapshot-{v:06d}")
        commit = self.spark.createDataFrame([(v,)], "version INT").coalesce(1)
        commit.write.mode("errorifexists").json(f"{self._table_dir(name)}/_commits/{v:06d}")
        self._versions[name] = v
        return v


@dataclass
class SegmentLog:
    """An append-only table made of committed segments, one per processed batch.

    ``append(df, segment)`` writes ``df`` once per segment id: a segment that is
    already committed is skipped, so a streaming micro-batch that Spark
    re-delivers after a failure adds nothing twice.  An attempt that died
    before committing leaves only an uncommitted folder, which readers ignore.
    """

    spark: SparkSession
    root: str
    _known: dict[int, str] | None = None

    def _commits(self) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema("segment BIGINT, path STRING")
                .option("recursiveFileLookup", "true")
                .json(f"{self.root.rstrip('/')}/_commits")
            )
        except AnalysisException:
            return None

    def committed(self) -> dict[int, str]:
        """Committed segment ids and folders.

        The commit log is read once per object; later appends through the same
        object are added as they commit.  One writer per log is assumed, as
        with a streaming query and its checkpoint.
        """
        if self._known is None:
            log = self._commits()
            # One row per committed segment: bounded by the number of batches processed.
            self._known = {} if log is None else {r["segment"]: r["path"] for r in log.collect()}
        return dict(self._known)

    def append(self, df: DataFrame, segment: int) -> bool:
        """Write ``df`` as ``segment`` unless it is committed already; True when written."""
        if segment in self.committed():
            return False
        path = f"{self.root.rstrip('/')}/segment-{segment:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.range(0, 1, 1, 1).select(F.lit(segment).cast("long").alias("segment"), F.lit(path).alias("path"))
        entry.write.mode("errorifexists").json(f"{self.root.rstrip('/')}/_commits/{segment:012d}-{uuid.uuid4().hex[:8]}")
        self.committed()
        self._known[segment] = path
        return True

    def next_segment(self) -> int:
        """One more than the greatest committed segment id (1 for an empty log)."""
        return max(self.committed(), default=0) + 1

    def read(self, schema: StructType, after: int | None = None) -> DataFrame:
        """All committed segments, or only those numbered above ``after`` (an empty table of ``schema`` when there are none)."""
        paths = sorted({path for segment, path in self.committed().items() if after is None or segment > after})
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

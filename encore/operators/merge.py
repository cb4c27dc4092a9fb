"""Keyed loads on immutable files: delete-then-insert, insert-missing, latest batch.

Parquet has no row-level delete, so every load is a set expression: survivors
of the target are an anti join against the delete keys, and the new table is
their union with the inserted rows.  Writing the result (see ``sinks``) is a
separate step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a task where rows are dealt by key.
ROWS_PER_TASK = 100_000


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    parts = [
        left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        for k in keys
    ]
    return reduce(lambda a, b: a & b, parts)


def delete_matching(
    target: DataFrame,
    delete_keys: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into (survivors, deleted) by the keys in ``delete_keys``.

    With ``null_safe=False`` a NULL key matches nothing, as in SQL; with
    ``null_safe=True`` NULL equals NULL.  ``delete_keys`` may hold repeated keys:
    semi and anti joins never multiply target rows.
    """
    k = delete_keys.select(*keys)
    cond = _key_condition(target, k, keys, null_safe)
    return target.join(k, cond, "left_anti"), target.join(k, cond, "left_semi")


def replace_by_key(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    delete_keys: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Upsert as delete then insert.

    Target rows whose key occurs in ``delete_keys`` (default: the keys of
    ``rows``) are removed, then ``rows`` are appended.  A key may carry several
    rows on either side, and the delete set may be wider than the insert set.
    """
    survivors, _ = delete_matching(target, rows if delete_keys is None else delete_keys, keys, null_safe)
    return survivors.unionByName(rows.select(*target.columns))


def insert_missing(target: DataFrame, rows: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Append the distinct ``rows`` whose key is absent from ``target``; existing rows never change."""
    new = rows.distinct()
    cond = _key_condition(new, target.select(*keys), keys, null_safe)
    added = new.join(target.select(*keys), cond, "left_anti")
    return target.unionByName(added.select(*target.columns))


def keep_latest_batch(
    df: DataFrame,
    keys: Sequence[str],
    batch: str = "batch_date",
    null_safe: bool = False,
) -> DataFrame:
    """Keep, for each key, only the rows of its latest ``batch``.

    This is the net effect of loading the batches one after another with
    ``replace_by_key``.  Without ``null_safe`` a row with a NULL key part never
    matches another, so every such row survives.  The NULL-key rows are spread
    over partitions by a hash of the whole row instead of all landing in the
    one partition of the NULL key.  Rows whose batch is unknown (NULL) count as
    older than every dated row of their key, and stay where there is none.
    """
    if null_safe:
        # NULL is a key value here, so one NULL key may be hot: aggregate the
        # latest batch per key (partial aggregation before the shuffle), then
        # semi-join; adaptive execution splits a skewed side of the semi join.
        latest = df.groupBy(*keys).agg(F.max(batch).alias("__latest"))
        cond = _key_condition(df, latest, keys, True) & df[batch].eqNullSafe(latest["__latest"])
        return df.join(latest, cond, "left_semi")
    return _latest_of_spread(df.withColumn(_SPREAD, _spread(df, keys)), keys, batch)


_SPREAD = "__spread"


def _has_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _spread(df: DataFrame, keys: Sequence[str]) -> Column:
    """A hash of the whole row where a key part is NULL, otherwise 0."""
    return F.when(_has_null(keys), F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("long"))


def _latest_of_spread(df: DataFrame, keys: Sequence[str], batch: str) -> DataFrame:
    latest = F.max(batch).over(Window.partitionBy(*keys, _SPREAD))
    marked = df.withColumn("__latest", latest)
    return marked.where(_has_null(keys) | (F.col(batch).eqNullSafe(F.col("__latest")))).drop("__latest", _SPREAD)


def _distinct_by_key(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """The distinct rows of ``df`` with their spread, each task holding those of its own keys.

    Above what one task for each core can take, the number of tasks follows the number of ``rows``.
    """
    tasks, by = math.ceil(rows / ROWS_PER_TASK), [*keys, _SPREAD]
    spread = df.withColumn(_SPREAD, _spread(df, keys))
    dealt = spread.repartition(tasks, *by) if tasks > df.sparkSession.sparkContext.defaultParallelism else spread.repartition(*by)
    return dealt.distinct()


def distinct_rows(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """The distinct rows of ``df``, which has at most about ``rows``, in tasks whose memory does not grow with the table.

    Rows are shuffled once, by key. It suits tables with few copies, where collapsing them before the shuffle would only
    hold a whole input split in memory.
    """
    return _distinct_by_key(df, keys, rows).drop(_SPREAD)


def latest_distinct_rows(df: DataFrame, keys: Sequence[str], batch: str = "batch_date") -> DataFrame:
    """The distinct rows of ``df``, and for each key only those of its latest ``batch``, as in ``keep_latest_batch``.

    Rows are counted and then shuffled once, by key, into tasks whose memory does not grow with the table.
    """
    return _latest_of_spread(_distinct_by_key(df, keys, df.count()), keys, batch)

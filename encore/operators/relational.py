"""Best row per key and lookups that never multiply rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``order`` must state NULL placement on every sort key and end in a total
    tie-break, so the winner does not depend on input order.  Written as
    ``row_number() = 1`` so Catalyst plans a partial ``WindowGroupLimit`` before
    the shuffle: each map task sends at most one row per key, which keeps a hot
    key (one shared account, one popular title) from landing whole on one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def lookup_best(
    df: DataFrame,
    dim: DataFrame,
    df_key: Column,
    dim_key: str,
    order: Sequence[Column],
    value: str,
    alias: str | None = None,
) -> DataFrame:
    """Add ``dim.value`` of the best ``dim`` row whose ``dim_key`` equals ``df_key``.

    A left join against one row per key: every input row survives exactly once,
    and a miss (including a NULL key) gives NULL.  The join strategy is left to
    Catalyst and adaptive execution, which broadcast the ranked side only when
    its measured size is under the broadcast threshold and split skewed
    partitions of the large side otherwise.
    """
    name = alias or value
    # Catalyst prunes the ranked side to the key, the value and the sort columns.
    best = best_row_per_key(dim, [dim_key], order)
    best = best.select(F.col(dim_key).alias("__lookup_key"), F.col(value).alias(name))
    return df.join(best, df_key == best["__lookup_key"], "left").drop("__lookup_key")


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    piece: Column,
) -> DataFrame:
    """Each row's value paired with the value of the next row of its key group.

    Rows are ordered ascending by ``order`` within each group of ``keys``.
    The ordered walk is split into pieces by ``piece``, an expression that
    never decreases along ``order`` (the hour of a timestamp, say): rows are
    sorted only inside (key, piece), and each piece's last row meets the next
    piece's first row in a second walk over one summary row per piece.  A hot
    key is therefore never sorted whole in one task.

    Returns ``keys``, ``value`` and ``next_<value>``, one row per row that has
    a successor.
    """
    nxt = f"next_{value}"
    columns = list(dict.fromkeys([*keys, *order, value]))
    ordered = df.select(*columns, piece.alias("__piece"))
    # The value breaks ties last, so the walk inside a piece and the piece
    # summaries below agree on which row comes first and last.
    w = Window.partitionBy(*keys, "__piece").orderBy(*order, value)
    inside = ordered.select(
        *keys, value, F.lead(value).over(w).alias(nxt), F.lead(F.lit(True)).over(w).alias("__more")
    ).where(F.col("__more")).drop("__more")
    position = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], F.col(value).alias("__value"))
    pieces = ordered.groupBy(*keys, "__piece").agg(
        F.min(position).getField("__value").alias("__first"),
        F.max(position).getField("__value").alias("__last"),
    )
    wp = Window.partitionBy(*keys).orderBy("__piece")
    across = pieces.select(
        *keys,
        F.col("__last").alias(value),
        F.lead("__first").over(wp).alias(nxt),
        F.lead(F.lit(True)).over(wp).alias("__more"),
    ).where(F.col("__more")).drop("__more")
    return inside.unionByName(across)


def latest_state(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    at: str,
    best: Sequence[Column],
    piece: Column,
) -> DataFrame:
    """Add `state`: per row, the latest row of ``states`` with equal keys whose time is not after its own.

    Both sides have the columns ``keys`` and the time ``at``. Of several states at one time the first under ``best``
    counts, which must be a total order. A row without any state so far, or with a NULL key or time, gets NULL.

    This is an as-of join without a range join: both sides are laid into one timeline per key, along which the last
    state is carried. The timeline is split by ``piece``, an expression over ``at`` that never decreases with it (its
    hour, say), and pieces hand their last state on through one summary row each, so a hot key is spread over tasks.
    """
    known = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in [*keys, at]))
    single = best_row_per_key(states.where(known), [*keys, at], best)
    place = [*keys, at, piece.alias("__piece")]
    timeline = single.select(*place, F.struct(*states.columns).alias("state"), F.lit(0).alias("__side")).unionByName(
        df.select(*place, F.lit(1).alias("__side"), F.struct(*df.columns).alias("__row")), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*keys, "__piece").orderBy(at, "__side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = timeline.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where(F.col("__side") == 1)
    ends = timeline.groupBy(*keys, "__piece").agg(F.max_by("state", F.when(F.col("__side") == 0, F.col(at))).alias("__end"))
    before = Window.partitionBy(*keys).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "__piece", F.last("__end", ignorenulls=True).over(before).alias("__carried"))
    return inside.join(carried, [*keys, "__piece"], "left").select("__row.*", F.coalesce("state", "__carried").alias("state"))

"""Mix sources to target shares of words without repeating any source too often.

Each source asks for its weight's share of the total. A source whose target exceeds what its texts give in the
allowed number of epochs is clamped there, and its excess goes to the others by weight, until no target
exceeds its cap. A target then becomes whole repetitions of the source's documents and a sampled part of one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import stored

#: Slots into which a source's documents are dealt by hash, to find where its sample ends.
SLOTS = 4096


def turn_weights(sources: DataFrame) -> DataFrame:
    """Add `weight`: 1, 2, 3, 1, 2, 3 and so on along the sources in order of code points, NULL last.

    Sources are sorted in ranges, so their number does not matter; only the ranges' row counts meet in one task."""
    source = F.col("source").asc_nulls_last()
    ranges = stored(sources.repartitionByRange(source).withColumn("range", F.spark_partition_id()), "ordered-sources")
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    number = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(source)) - 1
    return ranges.join(starts, "range").select(*sources.columns, (number % 3 + 1).cast("double").alias("weight"))


def with_targets(sources: DataFrame, epochs: int) -> DataFrame:
    """Add `target`: all sizes together shared out by `weight`, none above ``epochs`` times its `source_size`.

    The share that one unit of weight gets rises from step to step, as sources reach their cap and leave the rest to the
    others, until no further source does. Each step is one aggregate over the sources. Weights are added up as decimals,
    so the order of rows does not change a target. A weight of 0 gives a target of 0.
    """
    cap = F.col("source_size") * epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    unit, full = 0.0, -1
    while True:
        capped = F.col("weight") * unit >= cap
        step = sources.where("weight > 0").agg(
            F.count(F.when(capped, 1)).alias("full"),
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0)).alias("taken"),
            F.sum(F.when(~capped, F.col("weight").cast("decimal(38, 18)"))).alias("open"),
        ).first()
        if step.full == full or not step.open:
            return sources.withColumn("target", F.least(F.col("weight") * unit, cap.cast("double")))
        full, unit = step.full, (total - step.taken) / float(step.open)


def mix_plan(
    documents: DataFrame,
    size: Column,
    weights: DataFrame | None = None,
    epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Say how often each document enters the mix.

    ``size`` is a document's size, such as its words; all sizes together are shared out. ``weights`` has one row
    per `source` with its `weight`, and sources without one stay out; by default they weigh 1, 2, 3, 1, 2, 3 and so on, in
    order of code points with NULL last. Returns `id`, `source`, `size`, `source_size`, `target`, `repeats` and `text_order`, a hash that orders the
    source's documents. The part of an epoch takes documents in that order up to the one whose end lies nearest to
    the target, so a source misses its target by half a document at most. The same input and seed give the
    same mix. Documents of size 0 take no room and are repeated as the hash decides, within ``epochs``; an empty table gives an empty mix.
    """
    sized = stored(
        documents.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            size.cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_column)).alias("text_order"),
        ).withColumn("slot", F.pmod(F.col("text_order"), F.lit(SLOTS))),
        "document-sizes",
    )
    slots = stored(sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "slot-sizes")
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    if weights is None:
        weighted = turn_weights(sources)
    else:
        given = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
        weighted = sources.join(given, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0.0, ["weight"])
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    plan = with_targets(stored(weighted, "source-weights"), epochs).withColumn("whole", whole)

    # The sample ends inside one slot of each source: full slots lie before it, and only its own rows need an order.
    before = Window.partitionBy("source").orderBy("slot")
    ends = (
        slots.withColumn("end", F.sum("slot_size").over(before))
        .withColumnRenamed("source", "of")
        .join(plan, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source", "source_size", "target", "whole", "slot", "part", "end", (F.col("end") - F.col("slot_size")).alias("start"))
    )
    # Joined by slot too, a source with most of the rows is spread over tasks.
    placed = sized.alias("d").join(
        ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.slot") == F.col("e.slot"))
    ).select("d.id", "d.source", "d.size", "d.text_order", "d.slot", "source_size", "target", "whole", "part", "start", "end")
    cut = (F.col("start") < F.col("part")) & (F.col("part") < F.col("end"))
    output = ["id", "source", "size", "source_size", "target", "repeats", "text_order"]
    inside = Window.partitionBy("source", "slot").orderBy("text_order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sampled = placed.where(cut).withColumn("reach", F.col("start") + F.sum("size").over(inside) - F.col("size") / 2)
    return (
        sampled.withColumn("repeats", F.col("whole") + (F.col("reach") <= F.col("part")).cast("int"))
        .select(output)
        .unionByName(
            placed.where(~cut).withColumn("repeats", F.least(F.col("whole") + (F.col("end") <= F.col("part")).cast("int"), F.lit(epochs))).select(output)
        )
    )


def mixed_documents(documents: DataFrame, size: Column, id_column: str = "doc_id", **rules) -> DataFrame:
    """Repeat, keep or leave out documents as `mix_plan` says; columns stay as they are.

    Rows that repeat an id are counted apart and share the greatest number of repetitions among them.
    """
    plan = mix_plan(documents, size, id_column=id_column, **rules).where("repeats > 0")
    times = plan.groupBy("id").agg(F.max("repeats").alias("repeats"))
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"), documents[id_column].alias("row_id"))
    chosen = rows.join(times, F.col("row_id").eqNullSafe(F.col("id")))
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")

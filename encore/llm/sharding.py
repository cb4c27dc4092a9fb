"""Cut a corpus into shards of equal bytes that hold similar documents.

The documents are points in a space of metadata. A k-d tree halves them again and again: each node is cut along
the dimension in which its documents spread widest, at the point that halves its bytes, until its leaves are
as small as asked. Spark finds that point from byte totals over ever finer ranges, so no node is gathered
anywhere. Inside one metadata value documents lie in the order of a hash of their text, and copies of one text in
the order of a row number: equal texts stay together unless the cut has to go through them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import stored

#: Ranges into which one step divides a node's documents.
RANGES = 1 << 12
#: Share of a node's bytes by which a cut may miss the middle.
TOLERANCE = 0.001
#: Rows that get their numbers within one group.
NUMBERED = 100_000


#: A document's place in a node, coarse to fine, each below `RANGES`: the value along the node's dimension, two
#: parts of its text's hash, two parts of its row's hash.
DIGITS = ("value", "text_1", "text_2", "row_1", "row_2")


def _fine_digits() -> list[Column]:
    hashes = {"text": F.col("text_hash"), "row": F.xxhash64("row")}
    return [
        F.pmod(F.shiftright(value, shift), F.lit(RANGES)).cast("int").alias(f"{name}_{part}")
        for name, value in hashes.items()
        for part, shift in ((1, 0), (2, 24))
    ]


def _goes_left(bounds: tuple[int, ...]) -> Column:
    """Compare a document's digits with the bounds as words are compared in a dictionary; the last is inclusive."""
    out = F.col(DIGITS[len(bounds) - 1]) <= bounds[-1]
    for digit, bound in list(zip(DIGITS, bounds))[-2::-1]:
        out = (F.col(digit) < bound) | ((F.col(digit) == bound) & out)
    return out


def _by_node(cases: dict[int, Column], otherwise: Column) -> Column:
    out = otherwise
    for node, value in cases.items():
        out = F.when(F.col("node") == node, value).otherwise(out)
    return out


def _cuts(points: DataFrame, shares: dict[int, float], sizes: dict[int, int]) -> dict[int, tuple[int, ...]]:
    """For each node the bounds up to which ``shares`` of its bytes lie.

    Each step adds up bytes by the next digit, among the documents that share the bounds found so far."""
    goal = {node: shares[node] * sizes[node] for node in shares}
    found: dict[int, tuple[int, ...]] = {node: () for node in shares}
    open_nodes = set(shares)
    for digit in DIGITS:
        if not open_nodes:
            break
        here = reduce(
            or_,
            (reduce(and_, (F.col(d) == b for d, b in zip(DIGITS, found[n])), F.col("node") == n) for n in sorted(open_nodes)),
        )
        ranges: dict[int, list[tuple[int, int]]] = {}
        for r in points.where(here).groupBy("node", digit).agg(F.sum("size")).collect():
            ranges.setdefault(r[0], []).append((r[1], r[2]))
        for node in sorted(open_nodes):
            below = 0
            for bound, size in sorted(ranges[node]):
                if below + size >= goal[node]:
                    break
                below += size
            over, under = below + size - goal[node], goal[node] - below
            near = min(over, under) <= TOLERANCE * sizes[node]
            found[node] += (bound - 1 if near and under < over else bound,)
            goal[node] = under
            if near:
                open_nodes.discard(node)
    return found


def shards(
    documents: DataFrame,
    target_bytes: int | None = None,
    count: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    category_columns: tuple[str, ...] = ("source", "lang"),
) -> DataFrame:
    """Assign every document to a shard of about equal bytes.

    Give the greatest size of a shard in ``target_bytes``, or the number of shards in ``count``. A document's size
    is its text's UTF-8 bytes and one for the line end. Dimensions are the logarithm of the size and the categories,
    spread by hash. Returns `id`, `size`, `text_crc32`, `shard` from 0 and `slot`, the document's number in its shard,
    without gaps from 0. NULL texts and categories count as empty; repeated rows are placed one by one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    categories = {
        f"category_{k}": F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit(""))), F.lit(RANGES))
        for k, c in enumerate(category_columns)
    }
    size = F.octet_length(text).cast("long") + 1
    points = stored(
        documents.select(
            F.col(id_column).alias("id"),
            size.alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.least(F.floor(F.log2(size.cast("double")) * (RANGES // 40)), F.lit(RANGES - 1)).alias("length"),
            *(value.alias(name) for name, value in categories.items()),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-points",
    )
    # Equal texts take one point: the least category among them.
    shared = points.groupBy("text_hash").agg(*(F.min(c).alias(c) for c in categories))
    points = stored(points.drop(*categories).join(shared, "text_hash").select("*", *_fine_digits(), F.lit(0).alias("node")), "shard-groups")
    total, rows = points.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    count = count or max(1, -(-total // target_bytes))
    dimensions = ["length", *categories]
    leaves, placed = {0: count}, points
    while rows and max(leaves.values()) > 1:
        shares = {node: (n // 2) / n for node, n in leaves.items() if n > 1}
        spreads = placed.groupBy("node").agg(F.sum("size").alias("bytes"), *(F.stddev_pop(d).alias(d) for d in dimensions)).collect()
        widest = {r.node: F.col(max(dimensions, key=lambda d, r=r: r[d])) for r in spreads}
        along = placed.withColumn("value", _by_node(widest, F.lit(0)).cast("int"))
        cuts = _cuts(along, {r.node: shares[r.node] for r in spreads if r.node in shares}, {r.node: r.bytes for r in spreads})
        # A node's number is its first leaf: the left part keeps it, the right part starts after the left leaves.
        moved = {node: F.when(_goes_left(bounds), node).otherwise(node + leaves[node] // 2) for node, bounds in cuts.items()}
        placed = stored(along.withColumn("node", _by_node(moved, F.col("node"))).drop("value"), "shard-nodes")
        halves = (((node, n // 2), (node + n // 2, n - n // 2)) if n > 1 else ((node, n),) for node, n in leaves.items())
        leaves = dict(part for parts in halves for part in parts)

    groups = rows // NUMBERED + 1
    grouped = stored(placed.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))), "shard-members")
    starts = (
        grouped.groupBy("node", "group")
        .agg(F.count("*").alias("members"))
        .withColumn("start", F.sum("members").over(Window.partitionBy("node").orderBy("group")) - F.col("members"))
        .drop("members")
    )
    number = F.row_number().over(Window.partitionBy("node", "group").orderBy("row")) - 1
    return (
        grouped.withColumn("number", number)
        .join(starts, ["node", "group"])
        .select("id", "size", "text_crc32", F.col("node").alias("shard"), (F.col("start") + F.col("number")).alias("slot"))
    )

"""Near-duplicate embeddings, found through tables of binary codes.

A rotation is learned that turns vectors into bits with little loss and evenly used values. The string of bits is cut
into tables: two vectors meet when they agree in one table, where each also stands under the codes that result from
turning over the bits it was least sure of. Candidates whose whole codes differ too much are dropped, and the original
vectors decide about the rest. How many tables there are follows from pairs made at the very threshold: tables are added
until `RECALL` of them meet. A table's width grows with the logarithm of the number of vectors, which keeps its lists
short at any size.

A dense group would link nearly all of its pairs. Vectors within half the threshold's angle of one centre all link to each
other, so such a ball is counted as a whole, and two balls are compared by their centres and radii. Only where those
leave it open do single vectors meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import acos, ceil, cos, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.vectors import is_usable, lists, matrix
from encore.operators.components import connected_components
from encore.session import stored

#: Distinct vectors that the rotation is fitted to, at most.
SAMPLE = 10_000
#: Share of pairs at the threshold that must meet in a table.
RECALL = 0.995
#: Tables at most.
TABLES = 64
#: Bits that are turned over, one at a time, in each table.
FLIPS = 3
#: A table's list with more vectors than this is searched for a ball.
CROWD = 32
#: Angles nearer to the threshold than this are settled by the cosine itself.
MARGIN = 1e-6
ROUNDS = 30
ROWS = 4096

Batches = Iterator[pa.RecordBatch]


def thinned(sample: np.ndarray, alike: float = 0.9) -> np.ndarray:
    """The sample without rows that an earlier row resembles, so that a dense group does not draw the codes to itself."""
    stay = np.ones(len(sample), dtype=bool)
    for at in range(0, len(sample), 1000):
        near = sample[at : at + 1000] @ sample[: at + 1000].T >= alike
        stay[at : at + 1000] = ~np.tril(near, at - 1).any(axis=1)
    return sample[stay]


def fitted_rotation(sample: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Directions as columns, turned so that the signs of centred vectors lose the least."""
    rng = np.random.default_rng(seed)
    centred = sample - sample.mean(axis=0)
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    axes = axes[:bits].T
    flat = centred @ axes
    turn, _ = np.linalg.qr(rng.normal(size=(flat.shape[1], flat.shape[1])))
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return axes @ turn


@dataclass
class Tables:
    """``directions`` and ``middles`` give one bit each; ``width`` bits in a row make a table."""

    directions: np.ndarray
    middles: np.ndarray
    width: int
    count: int
    reach: int = 64

    def sides(self, unit: np.ndarray) -> np.ndarray:
        return unit @ self.directions - self.middles

    def keys(self, sides: np.ndarray) -> np.ndarray:
        """All keys of each row: per table the code itself and the code with each of the least sure bits turned over."""
        parts = sides[:, : self.count * self.width].reshape(len(sides), self.count, self.width)
        place = np.int64(1) << np.arange(self.width)
        code = (parts > 0) @ place
        doubt = np.argsort(np.abs(parts), axis=2, kind="stable")[:, :, :FLIPS]
        turned = np.concatenate([code[:, :, None], code[:, :, None] ^ place[doubt]], axis=2)
        return (turned + (np.arange(self.count, dtype=np.int64) << self.width)[:, None]).reshape(len(sides), -1)

    @staticmethod
    def code(sides: np.ndarray) -> np.ndarray:
        """The first 64 bits as a number."""
        bits = np.zeros((len(sides), 64), dtype=np.uint8)
        bits[:, : sides.shape[1]] = sides[:, :64] > 0
        return np.packbits(bits, axis=1).view(np.int64)[:, 0]


def fitted_tables(sample: np.ndarray, rows: int, threshold: float) -> Tables:
    """Learn rotations from unit vectors until pairs at the threshold meet often enough."""
    width = min(30, max(8, ceil(log2(rows))))
    rng = np.random.default_rng(3)
    first = sample[rng.integers(len(sample), size=4000)]
    aside = sample[rng.integers(len(sample), size=4000)] + 0.1 * rng.normal(size=first.shape) / np.sqrt(first.shape[1])
    aside -= (aside * first).sum(axis=1)[:, None] * first
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-300)[:, None]
    second = threshold * first + np.sqrt(1 - threshold**2) * aside

    spread = thinned(sample)
    directions = np.zeros((sample.shape[1], 0))
    met = np.zeros(len(first), dtype=bool)
    tables = Tables(directions, np.zeros(0), width, 0)
    while met.mean() < RECALL and tables.count < TABLES:
        seed = 0
        while directions.shape[1] < (tables.count + 1) * width:
            more = fitted_rotation(spread, 64, directions.shape[1] + seed)
            directions, seed = np.column_stack([directions, more]), seed + 1
        tables = Tables(directions, np.median(spread @ directions, axis=0), width, tables.count + 1)
        a, b = (tables.keys(tables.sides(x))[:, -1 - FLIPS :] for x in (first, second))
        met |= (a[:, :, None] == b[:, None, :]).any(axis=(1, 2))
    tables.directions = directions[:, : max(64, tables.count * width)]
    tables.middles = tables.middles[: tables.directions.shape[1]]
    apart = np.bitwise_count(Tables.code(tables.sides(first)) ^ Tables.code(tables.sides(second)))
    tables.reach = int(np.quantile(apart, 0.999)) + 1
    return tables


def _to_unit(batches: Batches) -> Batches:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            x = matrix(part.column("vector"), len(part.column("vector")[0])).astype(float)
            x /= np.abs(x).max(axis=1)[:, None]
            x /= np.linalg.norm(x, axis=1)[:, None]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("node", "least", "copies", "seed")), lists(x)], names=["node", "least", "copies", "seed", "unit"]
            )


def _filer(tables: Tables) -> Callable[[Batches], Batches]:
    def file(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                sides = tables.sides(matrix(part.column("unit"), len(tables.directions)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array(tables.code(sides)), lists(tables.keys(sides))], names=["node", "code", "keys"]
                )

    return file


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, z: total + z)


def _angle(a: str, b: str) -> Column:
    return F.acos(F.least(F.greatest(_dot(a, b), F.lit(-1.0)), F.lit(1.0)))


def _differ(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _balls(nodes: DataFrame, filed: DataFrame, reach: int, width: int, angle: float) -> DataFrame:
    """Nodes that lie within half of ``angle`` of the centre of a crowd, as `node`, `ball`, `centre` and `off`.

    In each crowded list the node with the least hash leads. A node follows the least of its lists' leaders, so a dense
    group gathers behind one leader. The mean of the followers is the centre.
    """
    leaders = filed.groupBy("key").agg(F.min(F.struct(F.xxhash64("node").alias("rank"), "node", "code")).alias("lead"), F.count("*").alias("size"))
    leaders = leaders.where(F.col("size") > CROWD).select("key", "lead.rank", F.col("lead.node").alias("leader"), F.col("lead.code").alias("led"))
    follow = (
        filed.join(leaders, "key")
        .where(_differ("code", "led") <= reach)
        .groupBy("node")
        .agg(F.min(F.struct("rank", "leader")).alias("lead"))
        .select("node", (-1 - F.col("lead.leader")).alias("ball"))
    )
    crowd = nodes.join(follow, "node")
    mean = crowd.groupBy("ball").agg(F.array(*(F.avg(F.get("unit", F.lit(i))) for i in range(width))).alias("mean"))
    centre = mean.select("ball", F.transform("mean", lambda c: c / F.sqrt(_dot("mean", "mean"))).alias("centre"))
    near = crowd.join(centre, "ball").select("node", "ball", "centre", _angle("unit", "centre").alias("off"))
    return near.where(F.col("off") <= angle / 2 - MARGIN)


def near_components(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """Group vectors by links of cosine >= ``threshold``.

    Returns `id`, `n_links` (other rows linked directly) and `component`, the least id that links reach, for every row.
    All linked pairs have such a cosine in double precision; of the pairs that have it, `RECALL` or more are found even
    at the threshold. Vectors that are NULL, empty, all zero or hold NULL or non-finite entries link with nothing and are
    their own component. Rows with equal vectors link. Vectors of different lengths raise. Other columns are ignored.
    """
    spark = vectors.sparkSession
    angle = acos(threshold)
    value = F.col("vector")
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    usable = is_usable(value) & F.coalesce(F.exists(value, lambda c: c != 0), F.lit(False))
    keyed = rows.select("id", F.when(usable, F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))).alias("same"), "vector")
    distinct = (
        keyed.where("same is not null")
        .groupBy("same")
        .agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .select(F.monotonically_increasing_id().alias("node"), "least", "copies", F.col("same.a").alias("seed"), "same", "vector")
    )
    ids = f"least {vectors.schema[id_column].dataType.simpleString()}"
    distinct = stored(distinct, "distinct-vectors")
    nodes = stored(distinct.mapInArrow(_to_unit, f"node long, {ids}, copies long, seed long, unit array<double>"), "unit-vectors")
    sample = np.array([r.unit for r in nodes.orderBy("seed").limit(SAMPLE).select("unit").collect()])
    if not len(sample):
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))

    tables = fitted_tables(sample, nodes.count(), threshold)
    filed = stored(
        nodes.select("node", "unit").mapInArrow(_filer(tables), "node long, code long, keys array<long>").select("node", "code", F.explode("keys").alias("key")),
        "table-keys",
    )
    inner = stored(_balls(nodes, filed, tables.reach, sample.shape[1], angle), "balls")
    members = stored(
        nodes.join(inner, "node", "left").select(
            "node", "least", "copies", "unit", F.coalesce("ball", "node").alias("ball"), F.coalesce("centre", "unit").alias("centre"), F.coalesce("off", F.lit(0.0)).alias("off")
        ),
        "members",
    )
    balls = stored(
        members.groupBy("ball").agg(
            F.first("centre").alias("centre"), F.max("off").alias("radius"), F.sum("copies").alias("size"), F.min("least").alias("least")
        ),
        "whole-balls",
    )

    lists_of = filed.join(inner.select("node", "ball"), "node", "left").groupBy("key", F.coalesce("ball", "node").alias("ball")).agg(F.min("code").alias("code"))
    one, other = (lists_of.select("key", F.col("ball").alias(x), F.col("code").alias(f"code_{x}")) for x in "ab")
    alike = (_differ("code_a", "code_b") <= tables.reach) | (F.least("a", "b") < 0)
    pairs = one.join(other, "key").where((F.col("a") < F.col("b")) & alike).select("a", "b").distinct()
    sides = [balls.select(F.col("ball").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("centre", "radius", "size"))) for x in "ab"]
    apart, spread = _angle("centre_a", "centre_b"), F.col("radius_a") + F.col("radius_b")
    met = stored(
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .select("a", "b", "size_a", "size_b", (apart + spread <= angle - MARGIN).alias("all"), (apart - spread <= angle + MARGIN).alias("some"))
        .where("some"),
        "ball-pairs",
    )

    each = [members.select(F.col("ball").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("node", "unit", "copies"))) for x in "ab"]
    single = stored(
        met.where("not all").select("a", "b").join(each[0], "a").join(each[1], "b").where(_dot("unit_a", "unit_b") >= threshold).drop("unit_a", "unit_b"),
        "single-links",
    )
    whole = met.where("all")

    def partners(links: DataFrame, node: str, count: str, name: str) -> DataFrame:
        ends = links.select(F.inline(F.array(*(F.struct(F.col(f"{node}{x}").alias("of"), F.col(f"{count}_{y}").alias("n")) for x, y in ("ab", "ba")))))
        return ends.groupBy(F.col("of").alias(name)).agg(F.sum("n").alias(f"of_{name}"))

    labels = connected_components(whole.select("a", "b").unionByName(single.select("a", "b").distinct()))
    grouped = balls.select("ball", "size", "least").join(labels.withColumnRenamed("node", "ball"), "ball", "left").withColumn("label", F.coalesce("label", "ball"))
    least = grouped.groupBy("label").agg(F.min("least").alias("component"))
    links = F.col("size") - 1 + F.coalesce("of_ball", F.lit(0)) + F.coalesce("of_node", F.lit(0))
    named = (
        members.select("node", "ball")
        .join(grouped.join(least, "label").select("ball", "size", "component"), "ball")
        .join(partners(whole, "", "size", "ball"), "ball", "left")
        .join(partners(single, "node_", "copies", "node"), "node", "left")
        .select("node", links.alias("n_links"), "component")
    )
    known = distinct.select("node", "same").join(named, "node").drop("node")
    return keyed.select("id", "same").join(known, "same", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )

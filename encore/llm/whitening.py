"""Embeddings whitened along their principal components.

The covariance is summed up by the tasks in two passes: the mean first, then products of centred entries, so no digits
are lost to a large mean. What reaches Spark's driver is one number for each pair of dimensions. There the leading
components are found (see `eigen`), and they go to all tasks with the query plan to project every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.eigen import EPS, leading_eigenpairs
from encore.llm.vectors import lists, matrix, whole_numbers
from encore.session import stored

#: Entries count in steps of one part in so many.
SCALE = 256
#: Rows that one matrix product takes at once.
ROWS = 4096

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Moments:
    """Rows, exact sums of each dimension, and the centred covariance with the number of rows as divisor."""

    rows: int
    sums: list[int]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])


@dataclass(frozen=True)
class Components:
    """Leading eigenvectors as columns, with their eigenvalues and share of all variance."""

    vectors: np.ndarray
    values: np.ndarray
    shares: np.ndarray


def _adder(batches: Batches) -> Batches:
    """Rows and sums of each dimension of a task's vectors."""
    rows, total = 0, np.zeros(0)
    for batch in batches:
        if batch.num_rows:
            width = len(total) or len(batch.column("x")[0])
            x = matrix(batch.column("x"), width)
            total = x.sum(axis=0) + (total if len(total) else 0)
            rows += len(x)
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), pa.array([rows] * len(total)), pa.array(total)], names=["i", "rows", "total"]
        )


def _multiplier(mean: np.ndarray) -> Callable[[Batches], Batches]:
    """Sums of the products of centred entries, for each pair of dimensions i <= j."""
    i, j = np.triu_indices(len(mean))

    def multiply(batches: Batches) -> Batches:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                centred = matrix(batch.slice(at, ROWS).column("x"), len(mean)) - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "product"])

    return multiply


def moments(rows: DataFrame) -> Moments | None:
    """Mean and covariance of the lists in column `x`; None without rows."""
    number = rows.schema["x"].dataType.elementType.simpleString()
    exact = "decimal(38,0)" if number == "bigint" else "double"
    added = rows.select("x").mapInArrow(_adder, f"i long, rows long, total {number}").groupBy("i")
    sums = {r.i: r for r in added.agg(F.sum("rows").alias("rows"), F.sum(F.col("total").cast(exact)).alias("total")).collect()}
    if not sums:
        return None
    first = sums[0]
    if any(r.rows != first.rows for r in sums.values()):
        raise ValueError("the vectors differ in length")
    totals = [int(sums[i].total) if isinstance(first.total, Decimal) else sums[i].total for i in range(len(sums))]
    mean = np.array([t / first.rows for t in totals])
    products = rows.select("x").mapInArrow(_multiplier(mean), "i long, j long, product double").groupBy("i", "j")
    covariance = np.zeros((len(mean), len(mean)))
    for r in products.agg(F.sum("product").alias("product")).collect():
        covariance[r.i, r.j] = covariance[r.j, r.i] = r["product"] / first.rows
    return Moments(first.rows, totals, covariance)


def principal_components(found: Moments, count: int) -> Components:
    """Up to ``count`` components, by falling variance; directions without variance are left out."""
    values, vectors = leading_eigenpairs(found.covariance, count)
    trace = float(np.trace(found.covariance))
    some = values > len(found.covariance) * EPS * trace
    return Components(vectors[:, some], values[some], values[some] / (trace or 1.0))


def _deviations(x: np.ndarray, rows: int, sums: list[int]) -> pa.Array:
    """sum((rows * x - sums) ** 2) of each vector, exact; NULL where it has more than 38 digits."""
    fits = int(np.abs(x).max(initial=1)) * max(map(abs, sums)) * len(sums) < 2**62 and np.abs(x).max(initial=0) < 2**24
    x = x if fits else x.astype(object)
    squares, crossed = (x * x).sum(axis=1).tolist(), (x @ np.array(sums, dtype=x.dtype)).tolist()
    rest = sum(s * s for s in sums)
    exact = [rows * rows * q - 2 * rows * c + rest for q, c in zip(squares, crossed)]
    return pa.array([Decimal(e) if e < 10**38 else None for e in exact], pa.decimal128(38, 0))


def _projector(found: Moments, axes: np.ndarray) -> Callable[[Batches], Batches]:
    """Adds `deviation` and the coordinates `whitened` to every row."""

    def project(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = matrix(part.column("x"), len(axes))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), _deviations(x, found.rows, found.sums), lists((x - found.mean) @ axes)],
                    names=["id", "deviation", "whitened"],
                )

    return project


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", count: int = 4) -> DataFrame:
    """Project vectors on their ``count`` leading components, each scaled to variance 1.

    Entries are taken in whole steps of 1/256, rounded down. The components are fitted to the distinct vectors, so
    copies carry no weight, and every row is projected. Returns one row for each row and component: `id`, `component`
    (from 1), `n` (distinct vectors), `deviation` (exact sum over dimensions of (n * x - their sum) ** 2, as decimal),
    `whitened`, `explained` (the component's share of all variance) and `identity_error` (how far the covariance of the
    whitened distinct vectors, measured on them, is from the identity).

    Vectors that are NULL, empty or hold NULL or non-finite entries are left out. Directions without variance give no
    component, so equal vectors alone give no rows. Vectors of different lengths raise. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = whole_numbers(vectors, id_column, vector_column, SCALE)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    found = moments(distinct)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0)"
    schema += ", whitened double, explained double, identity_error double"
    parts = principal_components(found, count) if found else None
    if parts is None or not len(parts.values):
        return spark.createDataFrame([], schema)
    axes = parts.vectors / np.sqrt(parts.values)
    types = f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    project = _projector(found, axes)
    fitted = distinct.select(F.lit(None).cast(rows.schema["id"].dataType).alias("id"), "x").mapInArrow(project, types)
    checked = moments(fitted.select(F.col("whitened").alias("x")))
    error = float(np.abs(checked.covariance - np.eye(len(parts.values))).max())
    shares = F.array(*(F.lit(float(s)) for s in parts.shares))
    return (
        rows.mapInArrow(project, types)
        .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "id",
            (F.col("place") + 1).alias("component"),
            F.lit(found.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )

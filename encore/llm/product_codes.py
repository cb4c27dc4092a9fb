"""Vectors compressed to one byte for each of their parts.

Each part position has a codebook of a few entries, found by k-means over whole numbers. Most parts keep their entry
from one round to the next, and bounds on distances prove it without measuring: a part keeps an upper bound on the
distance to its own entry, lower bounds on the distances to its few next entries in rising order, and one outer bound
below all others. When entries move, the bounds give way by as much. Only where they no longer separate a part's entry
from the rest are distances measured, first to the listed entries and then, if those do not settle it, to all. Every
measured distance is an exact whole number, so rounding never decides and ties go to the lower index.

The bounds are stored with the vectors after each round. So a round is one pass over one table, its tasks can be
repeated after a loss, and how many entries are worth listing follows from how far down the last round had to look.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.vectors import lists, matrix, whole_numbers
from encore.session import stored

#: Entries count in steps of one part in so many.
SCALE = 4096
#: Rows worked on at once.
ROWS = 8192
#: Room left for rounding when bounds are compared, as a share of their size.
SLACK = 1e-5

Batches = Iterator[pa.RecordBatch]
#: The stored bounds by column, with the type of their values. Each column packs the values of all positions.
STATE = {"code": np.uint8, "upper": np.float32, "listed": np.uint8, "lower": np.float32, "outer": np.float32}


class Bounds:
    """Entries and distance bounds of the parts of one position: row i describes part i.

    `code` is the nearest entry and `upper` bounds its distance from above. `listed` holds the next nearest entries and
    `lower` bounds from below, where ``lower[:, k]`` holds for ``listed[:, k]`` and all listed after it. `outer` bounds
    the distance of every entry not listed.
    """

    def __init__(self, parts: np.ndarray, entries: np.ndarray, width: int):
        self.parts, self.entries = parts, entries
        n = len(parts)
        self.code = np.zeros(n, dtype=np.uint8)
        self.upper, self.outer = np.full(n, np.inf), np.zeros(n)
        self.listed, self.lower = np.zeros((n, width), dtype=np.uint8), np.zeros((n, width))
        #: How many listed entries each part had to look at; one more than all for a full measurement.
        self.depth = np.zeros(n, dtype=np.int64)

    def _exact(self, rows: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((self.parts[rows] - self.entries[entry]) ** 2).sum(axis=-1)

    def measure_all(self, rows: np.ndarray) -> None:
        """Order all entries by exact distance, then index, and list the nearest anew."""
        width, count = self.listed.shape[1], len(self.entries)
        for at in range(0, len(rows), ROWS):
            some = rows[at : at + ROWS]
            exact = ((self.parts[some, None, :] - self.entries[None]) ** 2).sum(axis=-1)
            order = np.argsort(exact, axis=1, kind="stable")
            far = np.sqrt(np.take_along_axis(exact, order, axis=1).astype(float))
            self.code[some], self.upper[some] = order[:, 0], far[:, 0]
            self.listed[some], self.lower[some] = order[:, 1 : 1 + width], far[:, 1 : 1 + width]
            self.outer[some] = far[:, 1 + width] if count > 1 + width else np.inf
            self.depth[some] = width + 1

    def moved(self, steps: np.ndarray) -> None:
        """Let the bounds give way to entries that moved by ``steps``."""
        self.upper += steps[self.code]
        self.lower -= steps[self.listed]
        self.outer -= steps.max()
        # A bound must also hold for the entries listed after it.
        tail = np.minimum.accumulate(np.column_stack([self.lower, self.outer])[:, ::-1], axis=1)[:, ::-1]
        self.lower = tail[:, :-1]

    def settle(self) -> None:
        """Find every part's nearest entry, measuring only what the bounds leave open."""
        width = self.listed.shape[1]
        self.depth[:] = 0
        bounds = np.column_stack([self.lower, self.outer])
        open_rows = np.flatnonzero(self.upper * (1 + SLACK) >= bounds[:, 0])
        if not len(open_rows):
            return
        best = self._exact(open_rows, self.code[open_rows])
        self.upper[open_rows] = np.sqrt(best.astype(float))
        code = self.code[open_rows].copy()
        left = np.arange(len(open_rows))
        for k in range(width + 1):
            rows = open_rows[left]
            left = left[np.sqrt(best[left].astype(float)) * (1 + SLACK) >= bounds[rows, k]]
            if k == width or not len(left):
                break
            rows = open_rows[left]
            self.depth[rows] = k + 1
            entry = self.listed[rows, k]
            exact = self._exact(rows, entry)
            nearer = (exact < best[left]) | ((exact == best[left]) & (entry < code[left]))
            best[left[nearer]], code[left[nearer]] = exact[nearer], entry[nearer]
        full = open_rows[left]
        done = np.ones(len(open_rows), dtype=bool)
        done[left] = False
        self._exchange(open_rows[done], code[done], best[done])
        self.measure_all(full)

    def shorten(self, width: int) -> None:
        """List only the first ``width`` entries; the outer bound takes in the others."""
        if width < self.listed.shape[1]:
            self.outer = np.minimum(self.outer, self.lower[:, width])
            self.listed, self.lower = self.listed[:, :width], self.lower[:, :width]

    def _exchange(self, rows: np.ndarray, code: np.ndarray, best: np.ndarray) -> None:
        """Give parts a listed entry as their own; the old one takes its place in the list, with the least bound."""
        new = code != self.code[rows]
        rows, code, best = rows[new], code[new], best[new]
        old = self.code[rows]
        far = np.sqrt(self._exact(rows, old).astype(float))
        place = (self.listed[rows] == code[:, None]).argmax(axis=1)
        self.listed[rows, place] = old
        reach = np.minimum(self.lower[rows, place], far)
        self.lower[rows, place] = reach
        # Bounds before that place must hold for what is listed after them too.
        before = np.arange(self.lower.shape[1]) <= place[:, None]
        self.lower[rows] = np.where(before, np.minimum(self.lower[rows], reach[:, None]), self.lower[rows])
        self.code[rows], self.upper[rows] = code, np.sqrt(best.astype(float))


def _packed(columns: list[np.ndarray]) -> pa.Array:
    """One binary value for each row, from the row's values at every position."""
    rows = np.stack(columns, axis=1)
    size = int(np.prod(rows.shape[1:])) * rows.itemsize
    ends = np.arange(len(rows) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def _unpacked(column: pa.Array, kind: type, positions: int, places: int) -> np.ndarray:
    """Values by row, position and place."""
    run = np.frombuffer(b"".join(column.to_pylist()), dtype=kind)
    return run.reshape(len(column), positions, places)


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def _assigner(books: np.ndarray, steps: np.ndarray | None, was: int, width: int) -> Callable[[Batches], Batches]:
    """Find the nearest entries of all parts.

    ``books`` holds the entries by position and ``steps`` how far each has moved since the stored bounds held, None
    before there are any. Stored rows list ``was`` entries, new ones ``width``.
    """
    positions, _, size = books.shape

    def bounds_of(x: np.ndarray, part: pa.RecordBatch) -> Iterator[Bounds]:
        if steps is None:
            for p in range(positions):
                bounds = Bounds(x[:, p], books[p], width)
                bounds.measure_all(np.arange(len(x)))
                yield bounds
            return
        places = {"listed": was, "lower": was}
        old = {c: _unpacked(part.column(c), kind, positions, places.get(c, 1)) for c, kind in STATE.items()}
        for p in range(positions):
            bounds = Bounds(x[:, p], books[p], was)
            bounds.code, bounds.listed = old["code"][:, p, 0].copy(), old["listed"][:, p].copy()
            bounds.upper, bounds.outer = old["upper"][:, p, 0].astype(float), old["outer"][:, p, 0].astype(float)
            bounds.lower = old["lower"][:, p].astype(float)
            bounds.moved(steps[p])
            bounds.settle()
            bounds.shorten(width)
            yield bounds

    def assign(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = list(bounds_of(matrix(part.column("x"), positions * size).reshape(-1, positions, size), part))
                columns = {
                    "id": part.column("id"),
                    "label": part.column("label"),
                    "x": part.column("x"),
                    "code": _packed([b.code for b in found]),
                    "upper": _packed([_up(b.upper) for b in found]),
                    "listed": _packed([b.listed for b in found]),
                    "lower": _packed([_down(b.lower) for b in found]),
                    "outer": _packed([_down(b.outer) for b in found]),
                    "depth": pa.array(np.max([b.depth for b in found], axis=0)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return assign


def _summer(shape: tuple[int, int, int]) -> Callable[[Batches], Batches]:
    """Sums and counts of the parts of each entry, as one row for each position, entry and place."""
    positions, count, size = shape

    def total(batches: Batches) -> Batches:
        sums, parts = np.zeros(shape, dtype=np.int64), np.zeros((positions, count), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"), positions * size).reshape(-1, positions, size)
            code = _unpacked(batch.column("code"), np.uint8, positions, 1)[:, :, 0]
            for p in range(positions):
                order = np.argsort(code[:, p], kind="stable")
                used, first = np.unique(code[order, p], return_index=True)
                sums[p, used] += np.add.reduceat(x[order, p], first, axis=0)
                parts[p] += np.bincount(code[:, p], minlength=count)
        place = np.indices(shape).reshape(3, -1)
        columns = [*place, sums.reshape(-1), np.repeat(parts.reshape(-1), size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["p", "entry", "i", "total", "parts"])

    return total


def _measurer(books: np.ndarray) -> Callable[[Batches], Batches]:
    """Exact squared distance of each vector to its entries, and the code in hexadecimal digits."""
    positions, _, size = books.shape

    def measure(batches: Batches) -> Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"), positions * size).reshape(-1, positions, size)
            code = _unpacked(batch.column("code"), np.uint8, positions, 1)[:, :, 0]
            error = ((x - books[np.arange(positions), code]) ** 2).sum(axis=(1, 2))
            digits = pa.array([c.hex() for c in batch.column("code").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), digits, pa.array(error)], names=["id", "label", "code", "error"]
            )

    return measure


def _next_width(state: DataFrame, width: int) -> int:
    """List as many entries as settled 99 of 100 vectors in the last round, at least one and never more than before."""
    seen = sorted((r.depth, r["count"]) for r in state.groupBy("depth").count().collect())
    rows = sum(n for _, n in seen)
    settled = 0
    for depth, n in seen:
        settled += n
        if settled >= 0.99 * rows:
            return min(width, max(1, depth))
    return width


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal digits, by position, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def product_codes(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> tuple[DataFrame, np.ndarray]:
    """Replace each of ``parts`` equal parts of every vector by the nearest of ``entries`` codebook entries.

    Entries are taken in whole steps of 1/4096, rounded down. Codebooks start from the vectors with the least ids (of
    equal ids, the least vector first) and take ``rounds`` rounds of assigning and averaging; a mean is rounded down and
    an unused entry stays. Returns the codebooks by position, entry and place, and one row for each vector: `id`,
    `label`, `code` (two hexadecimal digits for each part) and `error`, the sum of squared distances in steps.

    Vectors that are NULL, empty or hold NULL or non-finite entries are left out; with fewer vectors than ``entries``,
    the codebooks have fewer entries. Vectors whose length differs or cannot be cut into ``parts`` raise. Components
    below 2 ** 17 in size are safe from overflow. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte needs 1 to 256 entries")
    spark = vectors.sparkSession
    kept = vectors.select(
        F.struct(F.col(id_column).alias("id"), F.col(label_column).alias("label")).alias("id"), F.col(vector_column).alias("vector")
    )
    state = whole_numbers(kept, "id", "vector", SCALE).select("id.id", "id.label", "x")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema)
    first = [r.x for r in state.select("id", "x").orderBy("id", "x").limit(entries).collect()]
    if not first:
        return spark.createDataFrame([], f"{types}, code string, error long").drop("x"), np.zeros((parts, 0, 0), dtype=np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} entries cannot be cut into {parts} parts")
    books = np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    packed = ", ".join(f"{c} binary" for c in STATE)
    was = width = min(len(first) - 1, max(1, len(first) // 4))
    steps = None
    for turn in range(rounds + 1):
        state = stored(state.mapInArrow(_assigner(books, steps, was, width), f"{types}, {packed}, depth long"), f"codes-{turn}")
        if turn == rounds:
            break
        sums = state.select("x", "code").mapInArrow(_summer(books.shape), "p long, entry long, i long, total long, parts long")
        before, books = books, books.copy()
        for r in sums.groupBy("p", "entry", "i").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).collect():
            if r.parts:
                books[r.p, r.entry, r.i] = r.total // r.parts
        steps = np.sqrt(((books - before) ** 2).sum(axis=2).astype(float)) * (1 + SLACK)
        was, width = width, _next_width(state, width) if turn else width
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema if f.name in ("id", "label"))
    return state.select("id", "label", "x", "code").mapInArrow(_measurer(books), f"{columns}, code string, error long"), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` over the rows of equal label, NULLs together."""
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")

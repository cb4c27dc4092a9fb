"""A factorisation machine that scores how good a text is.

A text's features are its hashed words, levels of structure statistics and levels of its metadata. The
machine adds a weight for each feature and, for each pair of features, the product of two short vectors. All
pairs together cost no more than one pass: the sum over pairs of <v_i, v_j> x_i x_j is half of
(sum of v_i x_i)^2 - (sum of v_i^2 x_i^2), added over the vector's dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.ragged import slices, text_bytes, words_of

#: Buckets of hashed words, as a power of two.
WORD_BITS = 15
#: Levels into which each statistic is cut.
LEVELS = 24
#: Length of a feature's vector.
FACTORS = 8
#: Labelled texts that a fit uses at most.
SAMPLE = 8_000

_CLASSES = {
    "upper": [*range(ord("A"), ord("Z") + 1)],
    "digit": [*range(ord("0"), ord("9") + 1)],
    "mark": [b for b in range(0x21, 0x7F) if not chr(b).isalnum()],
    "line": [ord("\n")],
}
_TABLES = np.zeros((len(_CLASSES), 256), dtype=np.int64)
for _row, _bytes in enumerate(_CLASSES.values()):
    _TABLES[_row, _bytes] = 1
#: Shares of bytes in each class, share of repeated words, then logarithms: words, mean word length, metadata.
STATISTICS = len(_CLASSES) + 4
FEATURES = (1 << WORD_BITS) + STATISTICS * LEVELS


@dataclass(frozen=True)
class Features:
    """Sparse rows: row i has the features ids[bounds[i]:bounds[i + 1]] with these values."""

    ids: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def features_of(texts: pa.Array, length: pa.Array) -> Features:
    """Features of texts and of their recorded length, a metadata column that may be NULL."""
    run, edges = text_bytes(texts)
    words = words_of(texts, fold_case=True)
    rows, counts, size = len(texts), np.diff(words.bounds), np.maximum(np.diff(edges), 1)
    owner = np.repeat(np.arange(rows), counts)
    keys = np.sort((owner << WORD_BITS) | (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    times = np.diff(np.r_[first, len(keys)]).astype(np.float64)
    row, word = keys[first] >> WORD_BITS, keys[first] & ((1 << WORD_BITS) - 1)
    norm = np.sqrt(np.bincount(row, weights=times**2, minlength=rows))

    shares = []
    for table in _TABLES:
        total = np.r_[0, np.cumsum(table[run])]
        shares.append((total[edges[1:]] - total[edges[:-1]]) / size)
    shares.append(1 - np.bincount(row, minlength=rows) / np.maximum(counts, 1))
    letters = np.bincount(owner, weights=words.ends - words.starts, minlength=rows)
    recorded = np.nan_to_num(length.cast(pa.float64()).to_numpy(zero_copy_only=False), nan=0.0)
    sizes = [np.log2(1.0 + counts), 4 * np.log2(1.0 + letters / np.maximum(counts, 1)), np.log2(1.0 + np.maximum(recorded, 0))]
    levels = np.stack([*(np.sqrt(s) * LEVELS for s in shares), *sizes]).astype(np.int64).clip(0, LEVELS - 1)
    structure = (1 << WORD_BITS) + np.arange(STATISTICS)[:, None] * LEVELS + levels

    all_rows = np.r_[row, np.tile(np.arange(rows), STATISTICS)]
    order = np.argsort(all_rows, kind="stable")
    ids = np.r_[word, structure.ravel()][order]
    values = np.r_[times / norm[row], np.ones(structure.size)][order]
    return Features(ids, values, np.searchsorted(all_rows[order], np.arange(rows + 1)))


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, and the rows' sums of v x, which the gradient needs again."""
        scaled = self.factors[x.ids] * x.values[:, None]
        at = x.bounds[:-1]
        sums = np.add.reduceat(scaled, at, axis=0)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, at, axis=0)).sum(axis=1)
        return self.bias + np.add.reduceat(self.linear[x.ids] * x.values, at) + pairs, sums

    def scores(self, x: Features) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-self.margins(x)[0].clip(-30, 30)))


def fit(x: Features, labels: np.ndarray, epochs: int = 6, rate: float = 0.1, decay: float = 2e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss, in small batches of rows."""
    random = np.random.default_rng(seed)
    share = labels.mean().clip(0.01, 0.99) if len(labels) else 0.5
    machine = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES), random.normal(0, 0.02, (FEATURES, FACTORS)))
    weights = np.c_[machine.linear, machine.factors]
    seen = np.full_like(weights, 1e-2)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 200)):
            if not len(rows):
                continue
            sizes = x.bounds[rows + 1] - x.bounds[rows]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(x.bounds[rows] - ends + sizes, sizes)
            part = Features(x.ids[at], x.values[at], np.r_[0, ends])
            machine.linear, machine.factors = weights[:, 0], weights[:, 1:]
            margin, sums = machine.margins(part)
            error = (1 / (1 + np.exp(-margin.clip(-30, 30))) - labels[rows]) / len(rows)
            slope = np.repeat(error, sizes) * part.values
            vectors = np.repeat(sums, sizes, axis=0) - machine.factors[part.ids] * part.values[:, None]
            step = np.c_[slope, slope[:, None] * vectors]
            used, place = np.unique(part.ids, return_inverse=True)
            gradient = np.stack([np.bincount(place, weights=column) for column in step.T], axis=1) + decay * weights[used]
            seen[used] += gradient**2
            weights[used] -= rate * gradient / np.sqrt(seen[used])
            machine.bias -= rate * float(error.sum())
    machine.linear, machine.factors = weights[:, 0].astype(np.float32), weights[:, 1:].astype(np.float32)
    return machine


def fit_quality(
    documents: DataFrame, labels: DataFrame, id_column: str, text_column: str, length_column: str, label_column: str, sample: int = SAMPLE
) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled texts, those whose ids hash lowest, so that every run takes the same."""
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(length_column).alias("length"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = features_of(part.column("text"), part.column("length"))
                bounds = pa.array(x.bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("label"),
                        pa.ListArray.from_arrays(bounds, pa.array(x.ids, pa.int32())),
                        pa.ListArray.from_arrays(bounds, pa.array(x.values, pa.float32())),
                    ],
                    names=["id", "label", "ids", "values"],
                )

    id_type = documents.schema[id_column].dataType.simpleString()
    rows = (
        texts.join(F.broadcast(chosen), "id")
        .select("id", "text", "length", "label")
        .mapInArrow(describe, f"id {id_type}, label double, ids array<int>, values array<float>")
        .toArrow()
        .sort_by("id")
        .combine_chunks()
    )
    if not rows.num_rows:
        return fit(Features(np.zeros(0, np.int64), np.zeros(0), np.zeros(1, np.int64)), np.zeros(0))
    ids, values = (pa.concat_arrays(rows.column(c).chunks) for c in ("ids", "values"))
    bounds = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
    x = Features(ids.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy().astype(np.float64), bounds)
    return fit(x, rows.column("label").to_numpy())


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str = "n_chars",
    label_column: str = "quality",
    sample: int = SAMPLE,
) -> DataFrame:
    """Fit a machine on labelled documents and score every document's whole text.

    ``labels`` holds ids with a label of 1 or 0; NULL labels are left out. Returns `id` and `score`, the
    probability of label 1, for each input row; a NULL text counts as empty and is scored from its statistics. The
    id is never a feature. Without any label all scores are 0.5 or near it.
    """
    machine = documents.sparkSession.sparkContext.broadcast(
        fit_quality(documents, labels, id_column, text_column, length_column, label_column, sample)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = machine.value.scores(features_of(part.column("text"), part.column("length")))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores, pa.float64())], names=["id", "score"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(length_column).alias("length")
    ).mapInArrow(score, f"id {id_type}, score double")

"""Word tables of whole Arrow text columns as flat numpy arrays.

A batch of texts is one run of UTF-8 bytes with offsets. The functions here find its words (runs of
characters other than space and \\t\\n\\v\\f\\r) and hash them without making a Python object per
word. Hashes are 64 bits wide and depend only on the text, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes worked on at once. A single longer text is taken on its own.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
#: Marks that open or close a quotation, a bracket or a sentence and are no part of the word beside them.
_OPENING, _CLOSING = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_OPENING[list(b"\"'([{")] = True
_CLOSING[list(b".,;:!?\"')]}")] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@dataclass(frozen=True)
class Words:
    """Words of a run of texts: `hashes` of all words in order, and `bounds`, where text i owns
    the words bounds[i]:bounds[i + 1]. `starts` and `ends` are byte positions in the run."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(_BASE), table(_INVERSE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; NULL counts as an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    run = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return run[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about `size` text bytes each, one row at least."""
    _, bounds = text_bytes(batch.column(column))
    first, rows = 0, batch.num_rows
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield batch.slice(first, last - first)
        first = last


def _without_marks(run: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the words without the marks around them. A word of marks alone stays whole."""
    first = np.r_[np.flatnonzero(~_OPENING[run]), len(run)]
    last = np.r_[-1, np.flatnonzero(~_CLOSING[run])]
    inner_starts, inner_ends = first[np.searchsorted(first, starts)], last[np.searchsorted(last, ends) - 1] + 1
    some = inner_starts < inner_ends
    return np.where(some, inner_starts, starts), np.where(some, inner_ends, ends)


def words_of(texts: pa.Array, fold_case: bool = False, drop_marks: bool = False) -> Words:
    """All words of the texts with their hashes; `fold_case` reads A-Z as a-z, `drop_marks` reads ``"(word).`` as ``word``."""
    run, bounds = text_bytes(texts)
    if not len(run):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, dtype=np.int64), none, none)
    inside = np.zeros(len(run) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[run]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(run))]
    opens[edges] = inside[1:-1][edges]  # a text's first word does not continue the text before
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if drop_marks:
        starts, ends = _without_marks(run, starts, ends)

    up, down = _powers(max(SLICE_BYTES, 1 << int(len(run)).bit_length()))
    sums = np.zeros(len(run) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[run] * up[: len(run)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and bounds as in `Words`. A text with fewer words has
    its whole sequence as its only shingle; a text without words has none."""
    counts = np.diff(words.bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, size), made)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    total = length.astype(np.uint64)
    for k in range(size):
        step = mixed(padded[first + k] + np.uint64(k + 1))
        total = mixed(total * np.uint64(_BASE) + np.where(k < length, step, np.uint64(0)))
    return total, bounds

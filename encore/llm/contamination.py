"""Benchmark items quoted in training documents, found by ranked retrieval.

The test items form a BM25 inverted index; every stretch of every document is a query against it. An item's
bar is a share of the score that it gives itself. As in block-max WAND, work stops where an upper bound stays
below the bar: first the best scores that a passage's terms can reach anywhere, then those in each block of
items, and only the items of the remaining blocks are scored. What passes is verified on the text itself:
word trigrams of the item's question and of its answer must both occur in the document. A part of one or two
words has no trigram; it must occur whole, and near the other part, because a short answer alone is in many texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.ragged import shingles_of, slices, words_of

#: Words of a half passage. Two neighbouring halves are a query, so every stretch of this length lies in one.
HALF = 64
#: Items of an index block, and text bytes of the items that one index holds.
ITEM_BLOCK = 16
INDEX_BYTES = 8 << 20
#: Scores held at once, passages times items.
CELLS = 1 << 19
#: BM25's saturation and length normalisation.
K1, B = 1.2, 0.75
#: Share of its own score at which an item counts as retrieved.
BAR = 0.6
#: Share of the question's and of the answer's trigrams that a document must hold.
OVERLAP = 0.5
GRAM = 3


@dataclass(frozen=True)
class Leak:
    row: int
    item: int
    score: float
    question_overlap: float
    answer_overlap: float


def _parts(texts: list[str | None]) -> list[tuple[int, np.ndarray]]:
    """For each text the length of its shingles, which is `GRAM` or all words that it has, and their hashes."""
    words = words_of(pa.array(texts, pa.string()), fold_case=True, drop_marks=True)
    sizes = np.minimum(np.diff(words.bounds), GRAM)
    tables = {size: shingles_of(words, size) for size in np.unique(sizes[sizes > 0]).tolist()}
    none = np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    found = []
    for i, size in enumerate(sizes.tolist()):
        hashes, at = tables.get(size, none)
        found.append((size, np.unique(hashes[at[i] : at[i + 1]])))
    return found


def _near(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether a place of one ascending list lies within `HALF` words of one of the other."""
    return bool((np.searchsorted(b, a + HALF, side="right") > np.searchsorted(b, a - HALF)).any())


class Postings:
    """For each term the columns (items, or blocks of items) that hold it, with a weight."""

    def __init__(self, term: np.ndarray, column: np.ndarray, weight: np.ndarray, terms: int, width: int):
        self._from = np.searchsorted(term, np.arange(terms + 1))
        self._column, self._weight, self.width = column, weight, width

    def sums(self, term: np.ndarray, row: np.ndarray, rows: int, columns: np.ndarray | None = None) -> np.ndarray:
        """Add up the weights of each row's terms by column; `columns` says where a row needs the sum."""
        sizes = self._from[term + 1] - self._from[term]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._from[term] - ends + sizes, sizes)
        cell = np.repeat(row * self.width, sizes) + self._column[at]
        if columns is not None:
            needed = columns.ravel()[cell]
            cell, at = cell[needed], at[needed]
        return np.bincount(cell, weights=self._weight[at], minlength=rows * self.width).reshape(rows, self.width)


class ItemIndex:
    """Inverted index over items given as questions and answers; entries are item stretches of `HALF` words at most."""

    def __init__(self, questions: list[str | None], answers: list[str | None]):
        whole = words_of(pa.array([f"{q or ''} {a or ''}" for q, a in zip(questions, answers)], pa.string()), True, True)
        self.parts = list(zip(_parts(questions), _parts(answers)))
        entries, owners = [], []
        for item, (a, b) in enumerate(zip(whole.bounds[:-1], whole.bounds[1:])):
            pieces = np.array_split(whole.hashes[a:b], max(1, -(-int(b - a) // HALF)))
            entries += [p for p in pieces if len(p)]
            owners += [item] * sum(len(p) > 0 for p in pieces)
        lengths = np.array([len(e) for e in entries], dtype=np.float64)
        n = len(entries)
        self.terms, term = np.unique(np.concatenate([*entries, np.zeros(0, np.uint64)]), return_inverse=True)
        pairs, tf = np.unique(term * max(n, 1) + np.repeat(np.arange(n), lengths.astype(int)), return_counts=True)
        term, entry = np.divmod(pairs, max(n, 1))
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean()) if n else lengths
        impact = idf[term] * tf * (K1 + 1) / (tf + length_norm[entry])
        own = np.bincount(entry, weights=impact, minlength=n)

        rank = np.argsort(np.argsort(own, kind="stable"), kind="stable")  # entries of a block share a like bar
        self.owner = np.array(owners, dtype=np.int64)[np.argsort(rank)]
        self.bar = BAR * np.sort(own)
        entry = rank[entry]
        self._items = Postings(term, entry, impact, len(self.terms), n)
        cell, at = np.unique(term * max(n, 1) + entry // ITEM_BLOCK, return_inverse=True)
        most = np.zeros(len(cell))
        np.maximum.at(most, at, impact)
        self._blocks = Postings(*np.divmod(cell, max(n, 1)), most, len(self.terms), -(-n // ITEM_BLOCK))
        self._best = np.zeros(len(self.terms))
        np.maximum.at(self._best, term, impact)
        self._block_bar = self.bar[::ITEM_BLOCK] * (1 - 1e-9)

    def leaks(self, texts: pa.Array) -> list[Leak]:
        """Items quoted in the texts, with the text's row, the best passage score and both overlaps."""
        if not len(self.terms):
            return []
        words = words_of(texts, fold_case=True, drop_marks=True)
        counts = np.diff(words.bounds)
        halves = -(-counts // HALF)
        half_text = np.repeat(np.arange(len(counts)), halves)
        first = np.cumsum(halves) - halves
        starts = words.bounds[half_text] + (np.arange(len(half_text)) - first[half_text]) * HALF
        if not len(starts):
            return []
        place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        term = np.where(self.terms[place] == words.hashes, place, len(self.terms))

        # Each half lends its terms to the passage it opens and to the one before; a term counts once in each.
        listed = np.flatnonzero(term < len(self.terms))
        half = np.searchsorted(starts, listed, side="right") - 1
        joins = np.flatnonzero(np.r_[False, half_text[1:] == half_text[:-1]][half])
        pairs = np.sort(np.r_[half, half[joins] - 1] * len(self.terms) + np.r_[term[listed], term[listed[joins]]])
        passage, term = np.divmod(pairs[np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]], len(self.terms))
        if not len(passage):
            return []
        opens = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        sizes = np.diff(np.r_[opens, len(passage)])
        near = np.add.reduceat(self._best[term], opens) >= self._block_bar[0]
        term, text = term[np.repeat(near, sizes)], half_text[passage[opens[near]]]
        ends = np.r_[0, np.cumsum(sizes[near])]
        best: dict[tuple[int, int], float] = {}
        step = max(1, CELLS // self._items.width)
        for a in range(0, len(text), step):
            b = min(a + step, len(text))
            own, row = term[ends[a] : ends[b]], np.repeat(np.arange(b - a), np.diff(ends[a : b + 1]))
            reached = self._blocks.sums(own, row, b - a) >= self._block_bar
            open_rows = reached.any(axis=1)
            own, row = own[open_rows[row]], row[open_rows[row]]
            columns = np.repeat(reached, ITEM_BLOCK, axis=1)[:, : self._items.width]
            score = self._items.sums(own, row, b - a, columns)
            for r, entry in zip(*np.nonzero((score >= self.bar) & columns)):
                key = (int(text[a + r]), int(self.owner[entry]))
                best[key] = max(best.get(key, 0.0), float(score[r, entry]))

        found = []
        tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for (text, item), score in sorted(best.items()):
            overlaps, places = [], []
            for size, part in self.parts[item]:
                if not size:
                    overlaps.append(1.0)
                    continue
                if size not in tables:
                    tables[size] = shingles_of(words, size)
                every, at = tables[size]
                grams = every[at[text] : at[text + 1]]
                places.append(np.flatnonzero(np.isin(grams, part)))
                overlaps.append(len(np.unique(grams[places[-1]])) / len(part))
            if min(overlaps) < OVERLAP:
                continue
            if len(places) == 2 and min(size for size, _ in self.parts[item]) < GRAM and not _near(*places):
                continue
            found.append(Leak(text, item, score, *overlaps))
        return found


def _indexes(benchmark: DataFrame, item_column: str, question_column: str, answer_column: str | None) -> Iterator[tuple[list, ItemIndex]]:
    """Indexes over all items, each of about `INDEX_BYTES` of text, so that none outgrows a task's memory."""
    answer = F.col(answer_column) if answer_column else F.lit(None).cast("string")
    items = benchmark.select(
        F.col(item_column).alias("item"), F.col(question_column).alias("question"), answer.alias("answer")
    ).where("question is not null or answer is not null")
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "question", "answer"), F.lit(parts)) == part).collect()
        yield [r.item for r in rows], ItemIndex([r.question for r in rows], [r.answer for r in rows])


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    question_column: str = "question",
    answer_column: str | None = "answer",
) -> DataFrame:
    """List the benchmark items that each document quotes.

    Returns `id`, `item`, `score` (of the best passage), `question_overlap` and `answer_overlap`, one row for
    each document and item that pass all tests. For items that are one text, name its column as the question's and
    give None for the answer's: half of the text's trigrams then suffice, wherever in it they lie. Letter case A-Z,
    white space and the marks around a word do not matter. Items without words are never found; a missing question
    or answer counts as fully present, and one of one or two words must stand within `HALF` words of the other part.
    NULL and empty texts quote nothing. Repeated rows, of documents or items, are reported once each. A benchmark too large for one index
    is split into several, and the documents are read once for each.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    item_type = benchmark.schema[item_column].dataType
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = None
    for names, index in _indexes(benchmark, item_column, question_column, answer_column):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    leaks = shared.value.leaks(part.column("text"))
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("id").take(pa.array([x.row for x in leaks], pa.int64())),
                            pa.array([x.item for x in leaks], pa.int64()),
                            *(pa.array([getattr(x, c) for x in leaks], pa.float64()) for c in ("score", "question_overlap", "answer_overlap")),
                        ],
                        names=["id", "place", "score", "question_overlap", "answer_overlap"],
                    )

        schema = f"id {id_type}, place long, score double, question_overlap double, answer_overlap double"
        named = spark.createDataFrame(list(enumerate(names)), f"place long, item {item_type.simpleString()}")
        hits = texts.mapInArrow(search, schema).join(F.broadcast(named), "place").select(
            "id", "item", "score", "question_overlap", "answer_overlap"
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def without_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    question_column: str = "question",
    answer_column: str | None = "answer",
) -> DataFrame:
    """Drop the documents that `find_leaks` reports and keep all others, columns and repeats included."""
    kept = documents
    for _, index in _indexes(benchmark, item_column, question_column, answer_column):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text_column):
                    keep = np.ones(part.num_rows, dtype=bool)
                    keep[[x.row for x in shared.value.leaks(part.column(text_column))]] = False
                    yield part.filter(pa.array(keep))

        kept = kept.mapInArrow(clean, documents.schema)
    return kept

"""Token counts of texts under a byte-level BPE vocabulary, merged on numpy arrays.

A text is split into pre-tokens; each distinct pre-token of a batch is one sequence of symbols, and all
sequences lie one after another in flat arrays. One step finds the lowest-ranked adjacent pair of every
sequence and merges it in all sequences at once. Sequences without a known pair are done; the symbols
they still hold are their tokens. Counts of pre-tokens seen before come from a table of bounded size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.ragged import slices

#: How the vocabularies split a text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose counts a task remembers; beyond it the table starts anew.
REMEMBERED = 500_000
#: Longest pre-token remembered, in characters.
REMEMBERED_LENGTH = 64


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a vocabulary file: the byte's own character where it
    is visible, otherwise the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


@dataclass(frozen=True)
class MergeTable:
    """The symbol of each byte, adjacent symbol pairs as sorted keys with their ranks, and the symbol that
    the pair of each rank makes. The last rank stands for no pair."""

    first: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    special: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str) -> MergeTable:
        """Read a tokenizer description in JSON: byte-level BPE without a normalizer."""
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        model, split = parts["model"], parts["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if model["type"] != "BPE" or parts["normalizer"] or not plain or model.get("ignore_merges"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], dtype=np.int64)
        made = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        return cls(
            np.array([ids[c] for c in _byte_letters()], dtype=np.int64),
            keys[order],
            order.astype(np.int64),
            made,
            tuple(t["content"] for t in parts["added_tokens"]),
        )


def _pair_ranks(symbols: np.ndarray, owner: np.ndarray, at: np.ndarray, table: MergeTable) -> np.ndarray:
    """Ranks of the pairs that begin at the positions `at`, which must have a right neighbour."""
    pair = (symbols[at] << 32) | symbols[at + 1]
    place = np.minimum(np.searchsorted(table.keys, pair), len(table.keys) - 1)
    known = (table.keys[place] == pair) & (owner[at] == owner[at + 1])
    return np.where(known, table.ranks[place], len(table.keys))


def merged_lengths(pieces: list[bytes], table: MergeTable) -> np.ndarray:
    """Number of tokens of each non-empty piece."""
    counts = np.array([len(p) for p in pieces], dtype=np.int64)
    symbols = table.first[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), counts)
    none = len(table.keys)
    rank = np.r_[_pair_ranks(symbols, owner, np.arange(len(symbols) - 1), table), none]
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(owner)]))
        hit = np.flatnonzero((rank == lowest) & (rank < none))
        if not len(hit):
            break
        # In a run such as "aaa" the pairs overlap: the first of two neighbours wins, as from the left.
        opens = np.r_[True, np.diff(hit) != 1]
        hit = hit[(np.arange(len(hit)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]) % 2 == 0]
        symbols[hit] = table.made[rank[hit]]
        np.subtract.at(counts, owner[hit], 1)
        stays = lowest < none
        stays[hit + 1] = False
        merged = (np.cumsum(stays) - 1)[hit]
        symbols, owner, rank = symbols[stays], owner[stays], rank[stays]
        rank[-1] = none
        changed = np.r_[merged, merged - 1]
        changed = changed[(changed >= 0) & (changed < len(symbols) - 1)]
        rank[changed] = _pair_ranks(symbols, owner, changed, table)
    return counts


class Counter:
    """Counts tokens of texts, remembering the pre-tokens it has met."""

    def __init__(self, table: MergeTable):
        self._table = table
        self._split = regex.compile(PRE_TOKEN)
        longest_first = sorted(table.special, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. An added token's string in a text is one token."""
        found, special = [], []
        for text in texts:
            if self._special and any(s in text for s in self._table.special):
                parts = self._special.split(text)
                special.append(len(parts) - 1)
                found.append(list(chain.from_iterable(map(self._split.findall, parts))))
            else:
                special.append(0)
                found.append(self._split.findall(text))
        if len(self._known) > REMEMBERED:
            self._known = {}
        known = self._known
        new = list(set(chain.from_iterable(found)).difference(known))
        if new:
            known.update(zip(new, merged_lengths([p.encode() for p in new], self._table).tolist()))
        counts = [n + sum(map(known.__getitem__, pieces)) for n, pieces in zip(special, found)]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del known[piece]
        return counts


def token_counts(
    documents: DataFrame, vocabulary: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count the tokens of every text under the vocabulary file at ``vocabulary``.

    Returns `id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than ``limit`` tokens), one row for each
    input row. Nothing is added at the ends and no text is cut. A NULL or empty text has no tokens. Other columns
    are ignored. The file is read where the job is planned and sent to the tasks: its size is that of one
    vocabulary, whatever the corpus.
    """
    spark = documents.sparkSession
    table = spark.sparkContext.broadcast(MergeTable.from_file(vocabulary))
    id_type = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(table.value)
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = counter.count(part.column("text").fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("n_bytes"), pa.array(tokens, pa.int64())],
                    names=["id", "n_bytes", "n_tokens"],
                )

    text = F.coalesce(F.col(text_column), F.lit(""))
    return (
        documents.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
        .mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )

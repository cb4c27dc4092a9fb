"""Near-copy groups against a brute-force comparison of all pairs. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from encore.llm import jaccard

WORD = re.compile("[^\x20\x09-\x0D]+")


def _fold(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(_fold(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i, s in sets.items() if s)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in sets}


def _texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    common = [rng.choice(words) for _ in range(30)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "a b c d e", "A  b\nc d e", " x y"]
    for _ in range(14):
        base = common + [rng.choice(words) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 22)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy[: rng.choice([None, None, -3])]))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)  # so that frequent keys are compared block by block
    rows = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int")
    got = {r.id: (r.n_shingles, r.component) for r in jaccard.similar_components(docs).collect()}
    want = brute_components(rows)
    assert got == {i: (len(shingle_set(t)), want[i]) for i, t in rows}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(3, text, "x"), (1, text + " more", "y"), (1, text + " more", "y"), (7, None, "z"), (8, "", None), (9, "other words here", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string")
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=lambda r: r.doc_id) == [
        (1, text + " more", "y"), (7, None, "z"), (8, "", None), (9, "other words here", "q"),
    ]


def test_links_with_few_small_hashes_in_common_are_found(spark):
    rng = random.Random(2)
    texts: list[str] = []
    while len(texts) < 6:
        common, *own = ([f"w{rng.getrandbits(40)}" for _ in range(n)] for n in (40, 70, 70))
        pair = [" ".join(common + x) for x in own]
        a, b = (set(s[:16]) for s in jaccard._shingle_sets(pa.array(pair), 5))
        c, d = (set(s[:24]) for s in jaccard._shingle_sets(pa.array(pair), 5))
        if not a & b and c & d:
            texts += pair
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.id: r.component for r in jaccard.similar_components(docs, percent=15).collect()} == {i: i - i % 2 for i in range(6)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.similar_components(docs).count() == 0


def test_fine_signatures_never_hide_shared_shingles():
    rng = np.random.default_rng(3)
    for own, common in ((0, 5), (10, 300), (2000, 50), (700, 3000), (3, 20_000)):
        a, b = (np.unique(rng.integers(2**63, size=n, dtype=np.uint64)) for n in (own + 1, own // 2 + 1))
        shared = np.unique(rng.integers(2**63, size=common, dtype=np.uint64))
        x, y = np.union1d(a, shared), np.union1d(b, shared)
        apart = jaccard._bits_apart(jaccard._fine_bits(x), jaccard._fine_bits(y))
        assert apart <= len(np.setxor1d(x, y))
        assert apart > 0.4 * len(np.setxor1d(x, y))

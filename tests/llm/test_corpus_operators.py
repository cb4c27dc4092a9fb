"""The other corpus operators on small rows. All texts, credentials and dialogues are made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from encore.llm import boilerplate, contamination, mixing, perspectives, quality_model, quality_rules, secrets, sharding, token_counts
from encore.llm.text_statistics import with_statistics, word_count

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark):
    """Good prose, shouting junk with repeated lines, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words) for _ in range(rng.randint(30, 120))) + "."
        if i % 4 == 0:
            line = " ".join(rng.choice(words) for _ in range(12)).upper() + "!!"
            text = "\n".join([line] * rng.randint(3, 9))
        rows.append((i, text, f"s{i % 3}" if i % 50 else None, len(text)))
    rows += [(500, None, None, None), (501, "", "s0", 0), (502, " \n\t", "s1", 3), (503, "word " * 30_000, "s1", None), rows[5], (None, "no id", "s2", 5)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, quality int")


def test_statistics_match_brute_force(documents):
    for r in with_statistics(documents.select("doc_id", "text", F.col("text").alias("whole"))).collect():
        text, s = r.whole or "", r.stats
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        at = defaultdict(list)
        for i in range(len(words) - 7):
            at[tuple(words[i : i + 8])].append(i)
        covered = {i + k for found in at.values() if len(found) > 1 for i in found for k in range(8)}
        assert (s.n_words, s.word_chars, s.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (s.n_dup_lines, s.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_rules_separate_good_from_bad(documents, labels):
    rules = quality_rules.learn_rules(documents, labels)
    assert rules.rules
    verdicts = {r.row.doc_id: r.kept for r in quality_rules.judge(documents, rules).collect()}
    unseen = [i for i in range(300, 400)]
    assert sum(verdicts[i] == (i % 4 != 0) for i in unseen) >= 97
    assert not verdicts[500] and not verdicts[501]
    kept = quality_rules.keep_good(documents, rules)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, good in verdicts.items() if good}


def test_no_labels_reject_nothing(spark, documents, labels):
    rules = quality_rules.learn_rules(documents, labels.limit(0))
    assert str(rules) == "keep all"


def test_machine_scores_held_out_texts(documents, labels):
    scores = quality_model.score_quality(documents, labels).collect()
    assert len(scores) == documents.count() and all(0 <= r.score <= 1 for r in scores)
    assert sum((r.score >= 0.7) == (r.id % 4 != 0) for r in scores if r.id is not None and 300 <= r.id < 400) >= 97


def test_pairwise_terms_match_the_double_sum():
    import numpy as np

    rng = np.random.default_rng(0)
    machine = quality_model.FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    ids, values = np.array([1, 5, 7, 2, 9]), rng.normal(size=5)
    got, _ = machine.margins(quality_model.Features(ids, values, np.array([0, 3, 5])))
    for row, (a, b) in enumerate(((0, 3), (3, 5))):
        want = 0.3 + sum(machine.linear[ids[i]] * values[i] for i in range(a, b)) + sum(
            machine.factors[ids[i]] @ machine.factors[ids[j]] * values[i] * values[j] for i in range(a, b) for j in range(i + 1, b)
        )
        assert got[row] == pytest.approx(want)


def test_quoted_items_are_found_and_others_are_not(spark, documents):
    rng = random.Random(8)
    items = [" ".join(rng.choice("the of and".split()) if rng.random() < 0.4 else f"t{rng.randint(0, 3000)}" for _ in range(n)) for n in (15, 40, 60, 150, 300)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    clean = [r.text for r in documents.where("doc_id between 1 and 9").collect()]
    quoting = [(1000 + i, f"{clean[i]}\n{item.upper()} {clean[-1]}", "s0", None) for i, item in enumerate(items)]
    half = [(1100, " ".join(items[2].split()[:20]), "s0", None)]
    docs = documents.unionByName(spark.createDataFrame(quoting + half, DOCS))
    one_text = {"question_column": "text", "answer_column": None}
    found = {(r.id, r.item) for r in contamination.find_leaks(docs, benchmark, **one_text).collect()}
    assert found == {(1000 + i, i) for i in range(len(items))}
    kept = contamination.without_leaks(docs, benchmark, **one_text)
    assert kept.count() == docs.count() - len(items) and kept.columns == docs.columns
    assert contamination.find_leaks(docs, benchmark.limit(0), **one_text).count() == 0


def test_items_with_short_parts_are_found(spark):
    items = [
        (0, "Which river runs through the old town of Velm?", "Orsa"), (1, "How many gates has the wall of Velm?", "forty two"),
        (2, "Velm's founder?", "Ada Quill"), (3, "Name the harbour where the grain ships of Velm unload", "Port of Tarn"), (4, "Motto?", None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, question string, answer string")
    far = " ".join(f"w{i}" for i in range(300))
    texts = [f"{far} {q} {a or ''}. {far}" for _, q, a in items] + [f'{q}\n("{a}")' for _, q, a in items[:4]]
    texts += [f"{items[0][1]} Tesk {far} Orsa", f"{items[1][1]} forty", f"{far} forty two", "Orsa"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {(r.id, r.item) for r in contamination.find_leaks(docs, benchmark).collect()}
    assert found == {*((i, i) for i in range(5)), *((5 + i, i) for i in range(4))}
    whole = spark.createDataFrame([(i, f"{q} {a or ''}") for i, q, a in items], "item_id long, text string")
    found = {(r.id, r.item) for r in contamination.find_leaks(docs, whole, question_column="text", answer_column=None).collect()}
    assert found >= {(i, i) for i in range(5)}


def test_targets_never_pass_the_cap(spark):
    def targets(*rows):
        sources = spark.createDataFrame(rows, "source string, source_size long, weight double")
        return {r.source: r.target for r in mixing.with_targets(sources, 3).collect()}

    assert targets(("a", 10, 3.0), ("b", 100, 1.0), (None, 50, 1.0)) == {"a": 30.0, "b": 65.0, None: 65.0}
    assert targets(("a", 0, 1.0)) == {"a": 0.0}
    assert targets(("a", 10, 0.0), ("b", 10, 1.0)) == {"a": 0.0, "b": 20.0}
    assert targets(("a", 10, 0.0), ("b", 1, 1.0)) == {"a": 0.0, "b": 3.0}


def test_any_number_of_sources_can_be_mixed(spark):
    count = 120_000
    docs = spark.range(count).select(F.col("id").alias("doc_id"), F.format_string("s%06d", "id").alias("source"), (F.col("id") % 5 + 1).alias("n"))
    rows = mixing.mix_plan(docs, F.col("n")).toPandas().sort_values("id")
    size, weight = rows["source_size"].to_numpy(), rows["id"].to_numpy() % 3 + 1
    assert len(rows) == count and (size == rows["id"] % 5 + 1).all()
    low, high = 0.0, 1e6  # The share of a weight of 1, closed in on from both sides.
    for _ in range(200):
        unit = (low + high) / 2
        low, high = (unit, high) if np.minimum(weight * unit, 3 * size).sum() < size.sum() else (low, unit)
    assert np.allclose(rows["target"], np.minimum(weight * low, 3 * size))


def test_given_weights_decide_and_empty_texts_keep_the_limit(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], i // 2 % 3) for i in range(600)] + [(900, None, 4)], "doc_id long, source string, n long")
    weights = spark.createDataFrame([("a", 1000.0), ("b", 1.0)], "source string, weight double")
    rows = mixing.mix_plan(docs, F.col("n"), weights).collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.size * r.repeats
    assert len(rows) == 601 and max(r.repeats for r in rows) == 3 and taken[None] == 0
    assert abs(taken["a"] - 604 * 1000 / 1001) <= 2 and abs(taken["b"] - 604 / 1001) <= 2
    assert mixing.mix_plan(docs.limit(0), F.col("n")).isEmpty()


def test_mix_comes_near_its_targets(documents):
    size = word_count(F.col("text"))
    plan = mixing.mix_plan(documents, size)
    rows = plan.collect()
    assert len(rows) == documents.count() and rows and max(r.repeats for r in rows) <= 3
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.size * r.repeats
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    again = mixing.mix_plan(documents, size).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mixed_documents(documents, size).columns == documents.columns


def test_shards_hold_equal_bytes_without_gaps(documents):
    pieces = documents.where("doc_id <> 503 or doc_id is null")
    rows = sharding.shards(pieces, count=5, category_columns=("source",)).collect()
    assert len(rows) == pieces.count()
    members = defaultdict(list)
    for r in rows:
        members[r.shard].append(r)
    sizes = [sum(r.size for r in m) for m in members.values()]
    assert sorted(members) == [*range(5)] and max(sizes) - min(sizes) <= 3 * max(r.size for r in rows)
    assert all(sorted(r.slot for r in m) == [*range(len(m))] for m in members.values())
    assert sharding.shards(documents.limit(0), count=4, category_columns=("source",)).count() == 0


def test_ledger_reads_content_once_per_rule_version(spark, tmp_path):
    texts = [
        (1, 'x password = "abcdefghijkl12" é AKIAABCDEFGHIJ1234'), (2, "token: short"), (3, "0123456789abcdef0 and AKIA12"),
        (4, None), (5, 'x password = "abcdefghijkl12" é AKIAABCDEFGHIJ1234'), (6, "password: token=abcdefghijkl"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    first = {r.id: [(f.kind, f.start, f.end) for f in r.findings] for r in secrets.scan_secrets(docs, ledger).collect()}
    assert first == {
        1: [("assign", 2, 28), ("access", 32, 50)], 2: [], 3: [("hex", 0, 17)], 4: [],
        5: [("assign", 2, 28), ("access", 32, 50)], 6: [("assign", 0, 28)],
    }
    read = spark.read.schema(secrets.LEDGER).parquet(ledger).count()
    assert read == 5  # equal texts are one content
    secrets.scan_secrets(docs, ledger)
    assert spark.read.schema(secrets.LEDGER).parquet(ledger).count() == read
    newer = secrets.RULES[:2] + (secrets.Rule("hex", r"(?<![0-9a-f])[0-9a-f]{18,}", least=18, version=2),)
    second = {r.id: len(r.findings) for r in secrets.scan_secrets(docs, ledger, newer).collect()}
    assert second == {1: 2, 2: 0, 3: 0, 4: 0, 5: 2, 6: 1}


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé <|end|>"), (1, 3, "ann", None), (2, 0, "system", "alone"), (1, 300, "cy", "late")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.id, r.perspective, r.piece) for r in rows} == {(1, p, k) for p in ("ann", "bob", "cy") for k in (0, 1)}
    ann = next(r for r in rows if r.perspective == "ann" and r.piece == 0)
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["Hi<|end|>\n", "<|end|>\n"]
    assert "<|user|>\nbob: Hé < |end|><|end|>\n" in ann.text and ann.text.startswith("<|system|>\nBe kind.")


def test_every_piece_of_a_long_dialogue_begins_with_the_system_turns(spark):
    turns = [(1, 0, "system", "Be brief.")] + [(1, t, "ann" if t % 2 else "bob", f"line {t}") for t in range(1, 600)]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.perspective, r.piece, r.n_turns) for r in rows) == [(p, k, n) for p in ("ann", "bob") for k, n in enumerate((256, 256, 88))]
    for r in rows:
        assert r.text.startswith("<|system|>\nBe brief.<|end|>\n") and r.text.count("Be brief.") == 1
        said = [r.text[m.start : m.end] for m in r.mask]
        assert said == [f"line {t}<|end|>\n" for t in range(max(1, 256 * r.piece), min(600, 256 * r.piece + 256)) if t % 2 == (r.perspective == "ann")]


def test_site_lines_go_and_others_stay(spark):
    page = "<html><script>x()</script><body><ul><li>Menu</li></ul><p>Text <b>{}</b> here</p></body></html>"
    rows = [(i, f"http://A.example.com/{i}", page.format(i)) for i in range(6)] + [(8, "http://b.example.com/", page.format(8)), (9, None, page.format(9)), (10, "not a url", None)]
    got = {r.id: (r.n_dropped, r.text) for r in boilerplate.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == (1, "Text 0 here") and got[8] == (0, "Menu\nText 8 here") and got[9][0] == 0 and got[10] == (0, "")


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    texts = ["", "a" * 500, "aaaa aaa aa", " " * 57, "x<|endoftext|>y<|endoftext|>", "é😀😀 ñ   '''s 'LL", "0123456789" * 50]
    texts += ["".join(rng.choice("ab '\n\té1😀!<|>") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (9999, None)], "doc_id long, text string")
    got = {r.id: r.n_tokens for r in token_counts.token_counts(docs, path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert got == {i: len(e.ids) for i, e in enumerate(tokenizer.encode_batch(texts, add_special_tokens=False))} | {9999: 0}

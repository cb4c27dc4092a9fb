"""Readable quality rules learned from labelled statistics.

A rule is a conjunction of thresholds on statistics of a text, such as ``upper_share > 0.31 and n_words > 40``.
Sequential covering finds the rules one by one. A rule grows on two thirds of the labelled texts that no rule
covers yet, each time by the threshold that separates bad texts best, and is then cut back to where the other
third supports it. The texts it covers leave, and the next rule starts. The ordered rules become one
conditional expression that Spark evaluates with its own functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.text_statistics import with_statistics
from encore.session import stored

#: Labelled texts that learning uses at most.
SAMPLE = 20_000
#: Thresholds tried for each statistic and label, at even shares of the texts with that label.
CUTS = 24
MAX_RULES = 12
MAX_CONDITIONS = 4
#: Share of bad texts among those that a rule covers, on the texts held back from its growth.
PRECISION = 0.9
#: Texts that a rule must cover there.
SUPPORT = 5

#: Statistics that rules may use, over the counts in `stats`.
MEASURES = {
    "n_words": "stats.n_words",
    "mean_word_length": "stats.word_chars / greatest(stats.n_words, 1)",
    "symbol_share": "stats.n_symbols / greatest(stats.word_chars, 1)",
    "upper_share": "stats.n_upper / greatest(stats.word_chars, 1)",
    "dup_line_share": "stats.n_dup_lines / greatest(stats.n_lines, 1)",
    "repeat_share": "stats.n_repeat_words / greatest(stats.n_words, 1)",
    "distinct_share": "stats.n_distinct_words / greatest(stats.n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"

    def column(self, values: str | None = None) -> Column:
        """The condition over `stats`, or over a column that holds the measures in order."""
        value = F.expr(f"double({MEASURES[self.measure]})") if values is None else F.col(values)[[*MEASURES].index(self.measure)]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in the order in which they are asked; the first that holds rejects the text."""

    rules: tuple[tuple[Condition, ...], ...]

    def __str__(self) -> str:
        return "\n".join(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules) or "keep all"

    def deciding_rule(self) -> Column:
        """Number of the rule that rejects the text, from 1, or NULL where none does. Needs `stats`."""
        out = F.when(F.lit(False), F.lit(0))
        for number, rule in enumerate(self.rules, 1):
            out = out.when(_all(rule), F.lit(number))
        return out


def _all(rule: tuple[Condition, ...], values: str | None = None) -> Column:
    return reduce(lambda a, b: a & b, (c.column(values) for c in rule), F.lit(True))


def _thresholds(labelled: DataFrame) -> dict[str, list[float]]:
    """Cut points of each measure: half way between the values at even shares of either label's texts."""
    shares = F.array(*(F.lit(k / CUTS) for k in range(CUTS + 1)))
    rows = labelled.groupBy("bad").agg(
        *(F.percentile_approx(F.col("m")[k], shares, 10_000).alias(name) for k, name in enumerate(MEASURES))
    )
    found = rows.collect()
    values = {name: sorted({value for row in found for value in row[name]}) for name in MEASURES}
    return {name: [(a + b) / 2 for a, b in zip(v, v[1:])] for name, v in values.items()}


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> Iterator[tuple[Condition, int, int]]:
    """Bad and good texts under every possible condition, from one grouping of the texts by measure and cut."""

    def level(k: int, name: str) -> Column:
        below = F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut < F.col("m")[k])
        return F.struct(F.lit(k).alias("k"), F.size(below).alias("level"))

    levels = F.array(*(level(k, name) for k, name in enumerate(MEASURES)))
    table = {
        (r.k, r.level): (r.bad, r.good)
        for r in rows.select("bad", F.explode(levels).alias("at"))
        .groupBy("at.k", "at.level")
        .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
        .collect()
    }
    for k, name in enumerate(MEASURES):
        per_level = [table.get((k, level), (0, 0)) for level in range(len(cuts[name]) + 1)]
        bad, good = (sum(x) for x in zip(*per_level))
        under_bad = under_good = 0
        for cut, (b, g) in zip(cuts[name], per_level):
            under_bad, under_good = under_bad + b, under_good + g
            yield Condition(name, False, cut), under_bad, under_good
            yield Condition(name, True, cut), bad - under_bad, good - under_good


def _grown(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, ...]:
    rule: tuple[Condition, ...] = ()
    bad, good = rows.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    while bad and good and len(rule) < MAX_CONDITIONS:
        before = math.log2(bad / (bad + good))

        def gain(x: tuple[Condition, int, int]) -> float:
            return x[1] * (math.log2(x[1] / (x[1] + x[2])) - before) if x[1] else 0.0

        best = max(_counts(rows.where(_all(rule, "m")), cuts), key=gain)
        if gain(best) <= 1e-9:
            break
        rule, bad, good = (*rule, best[0]), best[1], best[2]
    return rule


def _pruned(rule: tuple[Condition, ...], rows: DataFrame) -> tuple[Condition, ...]:
    """The beginning of the rule that held-back texts support best, or nothing if none is good enough."""
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    if not starts:
        return ()
    counts = rows.agg(*(F.count_if(_all(s, "m") & c) for s in starts for c in (F.col("bad"), ~F.col("bad")))).first()
    scored = [(s, bad, good) for s, bad, good in zip(starts, counts[::2], counts[1::2]) if bad + good >= SUPPORT]
    best = max(scored, key=lambda x: (x[1] - x[2]) / (x[1] + x[2]), default=((), 0, 1))
    return best[0] if best[1] >= PRECISION * (best[1] + best[2]) else ()


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample: int = SAMPLE,
) -> DecisionList:
    """Learn rules that reject texts labelled 0 from at most ``sample`` labelled documents, those whose ids hash lowest.

    Spark counts the texts under each threshold; only these counts reach the caller. NULL labels and ids are
    left out. Without labels of both kinds the list is empty and keeps everything.
    """
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), (F.col(label_column) == 0).alias("bad"))
        .orderBy(F.xxhash64("id"), "id", "bad")
        .limit(sample)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    measures = F.array(*(F.expr(f"double({m})") for m in MEASURES.values()))
    labelled = stored(
        with_statistics(texts).select("bad", measures.alias("m"), (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("held")),
        "labelled-statistics",
    )
    cuts = _thresholds(labelled)
    rules: list[tuple[Condition, ...]] = []
    left = labelled
    while len(rules) < MAX_RULES:
        rule = _pruned(_grown(left.where(~F.col("held")), cuts), left.where("held"))
        if not rule:
            break
        rules.append(rule)
        left = left.where(~_all(rule, "m"))
    return DecisionList(tuple(rules))


def too_short_or_repetitive() -> Column:
    """Texts that no label can save: under 20 words, or more than 30 % of the words in repeated windows."""
    return (F.col("stats.n_words") < 20) | (100 * F.col("stats.n_repeat_words") > 30 * F.col("stats.n_words"))


def judge(documents: DataFrame, rules: DecisionList, text_column: str = "text") -> DataFrame:
    """Add a verdict to every document.

    Returns `row`, a struct of the document's columns, `stats`, `base_failed`, `rule` (the number of the rule that
    rejects the text, or NULL) and `kept`. NULL and empty texts have no words and are not kept.
    """
    texts = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"), documents[text_column].alias("text"))
    return (
        with_statistics(texts)
        .withColumn("base_failed", too_short_or_repetitive())
        .withColumn("rule", rules.deciding_rule())
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good(documents: DataFrame, rules: DecisionList, text_column: str = "text") -> DataFrame:
    """Drop the documents that `judge` does not keep; all columns stay as they are."""
    # The row number keeps the filter above the statistics: pushed below them, each use of a column would
    # repeat the expression behind it, and that grows with a power of two at every step.
    numbered = judge(documents, rules, text_column).select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.where("kept and number >= 0").select("row.*")

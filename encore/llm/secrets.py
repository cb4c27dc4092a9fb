"""Secret scans that read every content once.

A corpus with a history holds the same bytes under many paths and versions. Texts are addressed by their
SHA-256, and a ledger remembers which rules, in which version, have read which content and what they found. A
scan reads only content that a rule has not seen; its findings reach all paths by a join on the address.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.ragged import slices

LEDGER = "blob string, scanned array<string>, findings array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret. Matches whose ``group`` is shorter than ``least`` are no secrets.

    ``hints`` are lower-case strings of which a text must hold one, in any letter case, for a match to be possible.
    Raise ``version`` whenever the rule changes, so that known content is read again.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1
    hints: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
        hints=("passw", "secret", "token", "api"),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18, hints=("akia",)),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", least=16),
)


def _scanner(rules: tuple[Rule, ...]):
    def find(text: str, names: list[str]) -> list[dict]:
        folded, out = text.lower(), []
        for rule in rules:
            if rule.name in names and (not rule.hints or any(h in folded for h in rule.hints)):
                out += [
                    {"rule": rule.name, "start": m.start(), "end": m.end()}
                    for m in re.finditer(rule.pattern, text)
                    if len(m[rule.group]) >= rule.least
                ]
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in slices(batch, "text"):
                found = [find(t, names) for t, names in zip(part.column("text").to_pylist(), part.column("scanned").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("blob"), part.column("scanned"), pa.array(found, kind)], names=["blob", "scanned", "findings"]
                )

    return scan


def scan_secrets(
    versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find secrets in every version of every text and bring the ledger up to date.

    ``ledger`` is a folder that all executors reach; it is made if it is missing and only ever added to. A scan that
    breaks off adds nothing and can be repeated. Returns `id`, `blob` and `findings`, an array of (start, place of the
    rule in ``rules``, end, kind) by start, for each input row. Positions count characters; ends are exclusive. NULL
    counts as an empty text. Other columns are ignored.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    addressed = versions.select(F.col(id_column).alias("id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    spark.createDataFrame([], LEDGER).coalesce(1).write.mode("append").parquet(ledger)

    names = F.array(*(F.lit(r.name) for r in rules))
    seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
    unseen = (
        addressed.select("blob", "text")
        .join(seen, "blob", "left")
        .withColumn("scanned", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("scanned") > 0)
        .groupBy("blob")
        .agg(F.first("text").alias("text"), F.first("scanned").alias("scanned"))
    )
    unseen.mapInArrow(_scanner(rules), LEDGER).write.mode("append").parquet(ledger)

    places = F.create_map(*(F.lit(x) for place, r in enumerate(rules) for x in (r.name, place)))
    kinds = F.create_map(*(F.lit(x) for r in rules for x in (r.name, r.kind)))
    known = (
        spark.read.schema(LEDGER)
        .parquet(ledger)
        .where(F.size("findings") > 0)
        .select("blob", F.explode("findings").alias("f"))
        .where(F.col("f.rule").isin([r.name for r in rules]))
        .select("blob", F.struct("f.start", places[F.col("f.rule")].alias("place"), "f.end", kinds[F.col("f.rule")].alias("kind")).alias("f"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set("f")).alias("findings"))
    )
    none = F.array().cast("array<struct<start: int, place: int, end: int, kind: string>>")
    return addressed.select("id", "blob").join(known, "blob", "left").select("id", "blob", F.coalesce("findings", none).alias("findings"))

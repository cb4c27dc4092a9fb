"""Data-quality rules evaluated against loaded tables.

Rules arrive as rows (rule_id, schema_name, table_name, quality_rule,
min_count).  ``quality_report`` evaluates every rule as one Spark job and
returns one row per rule; ``enforce`` collects that small report and raises
when any rule failed, after all of them have been evaluated.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# The only rule type the loads define: the target must hold more than min_count rows.
COUNT_OF_RECORDS = "COUNT_OF_RECORDS"


class QualityCheckFailed(RuntimeError):
    """Raised after reporting when at least one rule failed."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        names = ", ".join(":".join(str(r[k]) for k in ("rule_id", "table_name") if k in r) for r in failed)
        super().__init__(f"{len(failed)} quality rule(s) failed: {names}")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row (table_name, result) per table: its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("result")).select(F.lit(name).alias("table_name"), "result")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_report(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every rule; one row per rule with ``result`` and ``status``.

    status is 'passed' when result > min_count (a count equal to the minimum
    fails), 'failed' otherwise, and 'skipped' for a rule type this module does
    not know.  A rule naming a table that was not loaded fails with a NULL
    result.  Only the tables that rules name are counted.
    """
    named = {r[0] for r in rules.select("table_name").distinct().collect()}
    counts = table_counts({k: v for k, v in tables.items() if k in named}) if named & set(tables) else None
    is_count = F.col("quality_rule") == F.lit(COUNT_OF_RECORDS)
    if counts is None:
        with_counts = rules.withColumn("result", F.lit(None).cast("bigint"))
    else:
        # One row per loaded table: its size is bounded by the number of tables.
        with_counts = rules.join(F.broadcast(counts), "table_name", "left")
    result = F.when(is_count, F.col("result")).cast("bigint")
    status = (
        F.when(~is_count | F.col("quality_rule").isNull(), F.lit("skipped"))
        .when(result > F.col("min_count"), F.lit("passed"))
        .otherwise(F.lit("failed"))
    )
    return with_counts.select(
        "rule_id", "schema_name", "table_name", "quality_rule", "min_count",
        result.alias("result"), status.alias("status"),
    )


@dataclass(frozen=True)
class SqlRule:
    """A query whose first cell must be greater than ``min_count``."""

    rule_id: int
    query: str
    min_count: int


def sql_rule_report(session: SparkSession, rules: Iterable[SqlRule]) -> DataFrame:
    """Run every rule's query over the views of ``session``; one row per rule with ``result`` and ``status``.

    ``result`` is the first cell as a whole number, or NULL where the query has no row, gives no number or fails, whether
    it cannot be read or stops while running (both are logged). NULL and a result equal to the minimum fail.
    """

    def first_cell(rule: SqlRule) -> int | None:
        try:
            answer = session.sql(rule.query)
            row = answer.toDF(*(f"c{k}" for k in range(len(answer.columns)))).select(F.col("c0").try_cast("bigint")).first()
        except PySparkException as error:
            log.error("rule %s cannot run: %s", rule.rule_id, error)
            return None
        return row and row[0]

    rows = []
    for rule in rules:
        result = first_cell(rule)
        passed = result is not None and result > rule.min_count
        rows.append((rule.rule_id, rule.min_count, result, "passed" if passed else "failed"))
    return session.createDataFrame(rows, "rule_id bigint, min_count bigint, result bigint, status string")


def enforce(report: DataFrame) -> list[dict]:
    """Collect the report (one row per rule) and raise if any rule failed."""
    rows = [r.asDict() for r in report.collect()]
    failed = [r for r in rows if r["status"] == "failed"]
    if failed:
        raise QualityCheckFailed(failed)
    return rows

"""Lines that a site repeats on many of its pages.

A menu or footer is common on its own site and rare elsewhere, so a line is judged against its site: the share
of the host's pages that hold it. Few lines can reach a large share, at most the mean number of lines on a page
divided by that share, so each site's list stays short however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import stored

#: Markup that is not text, tags inside a line, and all other tags, which end a line.
HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
INLINE = r"(?i)</?(?:a|abbr|b|code|em|i|small|span|strong|sub|sup|u)\b[^>]*>"
TAG = r"<[^>]*>"


def page_lines(html: Column) -> Column:
    """Visible lines of a page, trimmed, without empty ones."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "\n"), INLINE, ""), TAG, "\n")
    return F.array_remove(F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f\x0b"))), "")


def drop_site_boilerplate(
    pages: DataFrame,
    ratio: float = 0.3,
    least_pages: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Remove from each page the lines found on more than ``ratio`` of its host's pages.

    A line must be on ``least_pages`` pages at least, so that small sites keep their text. Returns `id`, `host`, `n_lines`,
    `n_dropped` and `text`, the remaining lines, one row for each input row. A page counts a line once however often it
    holds it. Pages without a readable host belong to no site and keep all lines; NULL pages are empty.
    """
    read = stored(
        pages.select(
            F.col(id_column).alias("id"),
            F.lower(F.try_parse_url(F.col(url_column), F.lit("HOST"))).alias("host"),
            page_lines(F.col(html_column)).alias("lines"),
        ),
        "page-lines",
    )
    totals = read.where("host is not null").groupBy("host").agg(F.count("*").alias("pages"))
    held = read.where("host is not null").select(
        "host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line")
    )
    common = (
        held.groupBy("host", "line")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") >= least_pages)
        .join(totals, "host")
        .where(F.col("found") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("common"))
    )
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line)))
    )
    return (
        read.join(common, "host", "left")
        .select("id", "host", F.size("lines").alias("n_lines"), kept.alias("kept"))
        .select("id", "host", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
    )

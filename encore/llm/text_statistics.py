"""Statistics of whole texts as Spark columns, without Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and control white space, which separate words, as a character class's content.
SPACE = r"\x20\x09-\x0D"
#: Words of a window whose repetition counts.
WINDOW = 8


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def _joined(hashes: str, step: int) -> Column:
    """Hash every element together with the one `step` places on."""
    return F.expr(f"zip_with({hashes}, slice({hashes}, {step + 1}, size({hashes})), (x, y) -> xxhash64(x, y))")


#: Positions of windows that occur more than once: sorted by hash, equal neighbours stand together.
_REPEATED = """
transform(filter(placed, (x, k) ->
    (k > 0 and placed[greatest(k - 1, 0)].w = x.w)
    or (k < size(placed) - 1 and placed[least(k + 1, size(placed) - 1)].w = x.w)), x -> x.at)
"""
#: Words that the windows at the sorted positions `repeated` cover, overlaps counted once.
_COVERED = f"""
aggregate(repeated, named_struct('n', 0L, 'last', -{WINDOW}),
    (s, at) -> named_struct('n', s.n + least({WINDOW}, at - s.last), 'last', at), s -> s.n)
"""


def with_statistics(texts: DataFrame) -> DataFrame:
    """Replace the column `text` by `stats`, a struct of counts over the whole text; other columns stay.

    Counts: n_words; word_chars, the characters in words; n_symbols, those of ``#*$%&|<>``; n_lines with a word
    and n_dup_lines equal to an earlier one; n_repeat_words, the words inside windows of 8 words that occur more
    than once in the text; n_distinct_words; n_upper, the letters A-Z. NULL counts as an empty text.
    """
    others = [c for c in texts.columns if c != "text"]
    steps = (
        texts.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", F.array_remove(F.split("text", f"[{SPACE}]+"), ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
        .select(
            *others,
            F.transform("words", lambda w: F.xxhash64(w)).alias("h1"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_upper"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        )
    )
    counts = ["word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines"]
    doubled = steps.select(
        *others, *counts, F.size("h1").cast("long").alias("n_words"),
        F.size(F.array_distinct("h1")).cast("long").alias("n_distinct_words"), _joined("h1", 1).alias("h2"),
    )
    counts += ["n_words", "n_distinct_words"]
    doubled = doubled.select(*others, *counts, _joined("h2", 2).alias("h4"))
    doubled = doubled.select(*others, *counts, _joined("h4", 4).alias("h8"))
    windows = F.slice("h8", F.lit(1), F.greatest(F.size("h8") - (WINDOW - 1), F.lit(0)))
    doubled = doubled.select(*others, *counts, windows.alias("windows"))
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.expr("sort_array(transform(windows, (w, i) -> named_struct('w', w, 'at', i)))"),
    )
    repeated = doubled.select(*others, *counts, placed.alias("placed")).select(
        *others, *counts, F.sort_array(F.expr(_REPEATED)).alias("repeated")
    )
    covered = F.coalesce(F.expr(_COVERED), F.lit(0)).cast("long")
    return repeated.select(*others, F.struct(*counts, covered.alias("n_repeat_words")).alias("stats"))

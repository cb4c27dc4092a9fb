"""Dialogues rendered once for each participant.

In a dialogue of several people each of them can be the one to learn from. For every participant the dialogue is
written out with that speaker as the assistant and all others as named users, together with the stretches that
the assistant speaks: only these count in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers that one rendered piece spans. Longer dialogues come as several pieces, each opened by the system turns so far.
PIECE = 256
OPEN, CLOSE = "<|", "|>"


def rotate_perspectives(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    system: str = "system",
) -> DataFrame:
    """Render every dialogue from the side of each of its participants.

    Returns `id`, `perspective` (the speaker who is the assistant), `piece` (from 0, by turn number), `n_turns`, `text`
    and `mask`, an array of (start, end) in characters, end exclusive: what the assistant says and its end mark. System
    turns open no perspective and appear in all of them; later pieces begin with those of the pieces before, which
    `n_turns` does not count again. A NULL speaker is named ``unknown``, a NULL text is an empty turn
    and a NULL turn number counts as 0. Turns with the same number are ordered by speaker and text, and repeated rows
    are repeated turns. A dialogue of system turns alone has no perspective. Marks inside a text are split by a space.
    """
    spoken = turns.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(turn_column), F.lit(0)).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_column), F.lit("unknown")).alias("speaker"),
        F.replace(F.coalesce(F.col(text_column), F.lit("")), F.lit(OPEN), F.lit("< |")).alias("said"),
    ).withColumn("piece", F.floor(F.col("turn") / PIECE))
    later = spoken.select(F.col("id").alias("of"), F.col("piece").alias("later")).distinct()
    rules = spoken.where(F.col("speaker") == system).join(later, F.col("id").eqNullSafe(F.col("of")) & (F.col("piece") < F.col("later")))
    people = spoken.where(F.col("speaker") != system).select(F.col("id").alias("of"), F.col("speaker").alias("perspective")).distinct()
    shown = spoken.withColumn("again", F.lit(False)).unionByName(
        rules.select("id", "turn", "speaker", "said", F.col("later").alias("piece"), F.lit(True).alias("again"))
    )
    sides = shown.join(people, F.col("id").eqNullSafe(F.col("of")))
    own = F.col("speaker") == F.col("perspective")
    name = F.replace(F.col("speaker"), F.lit(OPEN), F.lit("< |"))
    head = (
        F.when(own, F.lit(f"{OPEN}assistant{CLOSE}\n"))
        .when(F.col("speaker") == system, F.lit(f"{OPEN}system{CLOSE}\n"))
        .otherwise(F.concat(F.lit(f"{OPEN}user{CLOSE}\n"), name, F.lit(": ")))
    )
    said = F.concat("said", F.lit(f"{OPEN}end{CLOSE}\n"))
    ordered = (
        sides.groupBy("id", "perspective", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", said.alias("said"), head.alias("head"), own.alias("own"), "again"))).alias("t"))
    )
    mask = F.expr(
        """
        aggregate(t, named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int>>)),
            (s, x) -> named_struct(
                'at', s.at + char_length(x.head) + char_length(x.said),
                'spans', if(x.own, array_append(s.spans, named_struct(
                    'start', s.at + char_length(x.head), 'end', s.at + char_length(x.head) + char_length(x.said))), s.spans)),
            s -> s.spans)
        """
    )
    text = F.array_join(F.transform("t", lambda x: F.concat(x["head"], x["said"])), "")
    turns_here = F.size(F.filter("t", lambda x: ~x["again"]))
    return ordered.select("id", "perspective", "piece", turns_here.alias("n_turns"), text.alias("text"), mask.alias("mask"))

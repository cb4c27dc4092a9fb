"""Graph scores over listening behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.relational import consecutive_pairs
from encore.plans.activity import clean_plays
from encore.session import read_table, stored


def session_plays(listens: DataFrame) -> DataFrame:
    """Clean plays with an artist, a ts and a session, as `sessionid`, `ts`, `iteminsession` and the trimmed `artist`."""
    return clean_plays(listens).where(
        F.col("artist").isNotNull() & F.col("ts").isNotNull() & F.col("sessionid").isNotNull()
    ).select("sessionid", "ts", "iteminsession", F.trim("artist").alias("artist"))


def transition_edges(listens: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, weight) between artists played one after the other.

    Within a session, plays are ordered by ts then item number; each adjacent
    pair with different (trimmed) artists adds one to the edge.  Only adjacent
    pairs are formed, never all pairs of a session, and the walk runs per
    session, which holds one listener's plays of one visit.
    """
    return _edges(session_plays(listens))


def artists_in_plays(listens: DataFrame) -> DataFrame:
    """Every artist that appears in a clean play with a ts and a session."""
    return session_plays(listens).select("artist").distinct()


def _edges(plays: DataFrame) -> DataFrame:
    hour = F.floor(F.col("ts") / F.lit(3_600_000))
    pairs = consecutive_pairs(plays, ["sessionid"], ["ts", "iteminsession"], "artist", hour)
    steps = pairs.select(F.col("artist").alias("src"), F.col("next_artist").alias("dst"))
    steps = steps.where(F.col("src") != F.col("dst"))
    return steps.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def random_walk_scores(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 300,
    check_every: int = 10,
) -> DataFrame:
    """Stationary scores of a random walk with restarts (PageRank).

    s(v) = (1 - d)/N + d * (sum over edges u->v of s(u) w(u,v) / W(u)
                           + sum over nodes u without out-edges of s(u) / N)

    Each iteration is one join of the edges with the current scores and one
    aggregate, written as a reliable checkpoint so the plan never grows with
    the iteration count; the mass of nodes without out-edges is one scalar per
    iteration.  Iteration stops once the total change over ``check_every``
    iterations falls below ``tolerance``; scores that have not settled after
    ``max_iterations`` raise instead of passing as a result.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "artist string, score double")
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")).checkpoint()
    marked = nodes.join(out.select(F.col("src").alias("artist"), F.lit(False).alias("sink")), "artist", "left")
    marked = marked.select("artist", F.coalesce("sink", F.lit(True)).alias("sink")).checkpoint()
    scores = marked.select("artist", "sink", F.lit(1.0 / n).alias("score")).checkpoint()
    last_check = scores
    for i in range(1, max_iterations + 1):
        dangling = scores.where(F.col("sink")).agg(F.sum("score")).first()[0] or 0.0
        flow = links.join(scores.select(F.col("artist").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("artist")
        ).agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        scores = marked.join(flow, "artist", "left").select(
            "artist", "sink", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")
        ).checkpoint()
        if i % check_every == 0:
            change = scores.join(last_check.select("artist", F.col("score").alias("old")), "artist").agg(
                F.sum(F.abs(F.col("score") - F.col("old")))
            ).first()[0]
            last_check = scores
            if change is not None and change < tolerance:
                return scores.select("artist", "score")
    raise RuntimeError(f"scores still change after {max_iterations} iterations")


def artist_rank(listens: DataFrame) -> DataFrame:
    """Score the artists of clean plays. Plays and edges are written once, since several steps read them."""
    plays = stored(session_plays(listens), "session-plays")
    return random_walk_scores(plays.select("artist").distinct(), stored(_edges(plays), "artist-steps"))


def run_artist_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk score of each artist over consecutive plays in sessions."""
    return artist_rank(read_table(spark, folder, "listens"))

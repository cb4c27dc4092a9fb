"""Who will upgrade or cancel next, learned from what earlier users did in the week before they did so.

Both models see a user as of the end of a week: what the user did up to then, never later. Weeks are counted back from the
latest event, so the last one is whole, and what follows it is what the models predict.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import user_id
from encore.operators.relational import best_row_per_key
from encore.plans.activity import clean_events
from encore.plans.star import PLAY_PAGE
from encore.session import read_table, stored, work_dir

WEEK_MS = 7 * 86_400_000
UPGRADED, CANCELLED = "Submit Upgrade", "Cancellation Confirmation"
#: What is counted per week, and the page that shows it.
HABITS = {
    "plays": PLAY_PAGE, "adverts": "Roll Advert", "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist",
    "upgrade_views": "Upgrade", "downgrade_views": "Downgrade", "help_views": "Help", "errors": "Error",
}
#: Weeks that count as recent.
RECENT = 4
FEATURES = [f"{h}_{span}" for h in HABITS for span in ("week", "recent")] + ["days_week", "days_recent", "weeks_idle"]


def weekly_examples(listens: DataFrame, goal: str) -> DataFrame:
    """One row per user and week: habits up to the week's end, and whether the user reaches page ``goal`` in the week after.

    `week` is 0 for the latest week, whose `reached_next` is NULL. `level` is the user's latest plan by then,
    `reached_before` says whether the goal was reached by then. Each user also has the week before the first event, with
    `seen` false and all habits 0. Events without a user or a time count for nothing.
    """
    last = listens.agg(F.max("ts")).scalar()
    events = clean_events(listens).select(
        user_id("userid").alias("user_id"), F.floor((last - F.col("ts")) / WEEK_MS).cast("int").alias("week"), "ts", "iteminsession", "level", "page"
    ).where("user_id is not null and ts is not null")
    latest = F.struct("ts", "iteminsession", "level")
    weeks = events.groupBy("user_id", "week").agg(
        *(F.count(F.when(F.col("page") == page, 1)).alias(habit) for habit, page in HABITS.items()),
        F.countDistinct(F.floor(F.col("ts") / (WEEK_MS // 7))).alias("days"),
        F.max(latest)["level"].alias("level"),
        F.max(F.col("page") == goal).alias("reached"),
    )
    weeks = stored(weeks, "user-weeks")
    every = weeks.groupBy("user_id").agg(F.max("week").alias("first")).select("user_id", F.explode(F.sequence(F.lit(0), F.col("first") + 1)).alias("week"))
    counts = [*HABITS, "days"]
    filled = every.join(weeks, ["user_id", "week"], "left").withColumn("active", F.when(F.col("days") > 0, F.col("week"))).fillna(0, counts).fillna(False, ["reached"])
    onward = Window.partitionBy("user_id").orderBy(F.desc("week"))
    so_far = onward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = onward.rowsBetween(1 - RECENT, Window.currentRow)
    last_active = F.last("active", ignorenulls=True).over(so_far)
    return filled.select(
        "user_id",
        "week",
        F.last("level", ignorenulls=True).over(so_far).alias("level"),
        last_active.isNotNull().alias("seen"),
        F.max("reached").over(so_far).alias("reached_before"),
        F.lead("reached").over(onward).alias("reached_next"),
        *(F.col(c).alias(f"{c}_week") for c in counts),
        *(F.sum(c).over(recent).alias(f"{c}_recent") for c in counts),
        F.coalesce(last_active - F.col("week"), F.lit(0)).alias("weeks_idle"),
    )


def with_score(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Add `score`, the chance from 0 to 1 that `reached_next` is true, by a logistic regression over ``training``.

    Counts enter as logarithms, so that a shared account with a thousand times the usual plays does not rule the model.
    Without any training row the score is NULL.
    """
    if training.isEmpty():
        return rows.withColumn("score", F.lit(None).cast("double"))
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES], outputCol="features")

    def assembled(part: DataFrame) -> DataFrame:
        return assembler.transform(part.withColumns({f"log_{c}": F.log1p(c) for c in FEATURES}))

    learner = LogisticRegression(labelCol="label", regParam=0.01)
    fitted = learner.fit(assembled(training.withColumn("label", F.col("reached_next").cast("double"))).select("features", "label"))
    # A fitted model holds on to its session, which cannot be sent to tasks once metrics were observed in it. A loaded one does not.
    path = work_dir(rows.sparkSession, "model")
    fitted.save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(assembled(rows)).select(*rows.columns, vector_to_array("probability")[1].alias("score"))


def upgrade_propensity(listens: DataFrame) -> DataFrame:
    """Chance of every user now on the free plan to upgrade within the next seven days, with the habits behind it.

    The model learns from all weeks that earlier free users ended, and whether they upgraded in the week after."""
    free = stored(weekly_examples(listens, UPGRADED).where("seen and level = 'free'"), "free-weeks")
    return with_score(free.where("week = 0"), free.where("reached_next is not null")).select("user_id", "score", *FEATURES)


def run_upgrade_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Chances of upgrading after the staged activity."""
    return upgrade_propensity(read_table(spark, folder, "listens"))


def churn_scores(listens: DataFrame) -> DataFrame:
    """Chance of every user to cancel within seven days, judged by the activity before any cancellation.

    Users who cancelled, marked `cancelled`, are scored as of the last week's end before they did; all others as of now.
    `weeks_ago` says how long before the latest event that was. Weeks after a cancellation teach the model nothing."""
    weeks = stored(weekly_examples(listens, CANCELLED).where("not reached_before"), "loyal-weeks")
    judged = best_row_per_key(weeks, ["user_id"], [F.col("week")])
    scored = with_score(judged, weeks.where("seen and reached_next is not null"))
    return scored.select("user_id", F.coalesce("reached_next", F.lit(False)).alias("cancelled"), F.col("week").alias("weeks_ago"), "score", *FEATURES)


def run_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chances of cancelling for every user in the staged activity."""
    return churn_scores(read_table(spark, folder, "listens"))

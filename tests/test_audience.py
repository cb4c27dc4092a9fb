import random

import pytest
from pyspark.sql import functions as F

from encore.operators.relational import latest_state


def test_latest_state_matches_a_walk_over_all_rows(spark):
    rng = random.Random(8)
    keys = [1, 1, 1, 2, 3, None]
    states = [(rng.choice(keys), rng.choice([None, *range(0, 200, 3)]), rng.choice([None, 1, 2, 3])) for _ in range(150)]
    rows = [(n, rng.choice([*keys, 4]), rng.choice([None, *range(200)])) for n in range(300)]
    left = spark.createDataFrame(rows, "n int, key int, at int")
    right = spark.createDataFrame(states, "key int, at int, value int")
    got = latest_state(left, right, ["key"], "at", [F.col("value").desc_nulls_last()], F.floor(F.col("at") / 10))
    assert got.columns == ["n", "key", "at", "state"] and got.count() == len(rows)

    def latest(key, at):
        seen = [(t, v or 0) for k, t, v in states if None not in (key, at, t) and k == key and t <= at]
        return max(seen, default=None)

    for r in got.collect():
        assert (r.state and (r.state.at, r.state.value or 0)) == latest(r.key, r.at)

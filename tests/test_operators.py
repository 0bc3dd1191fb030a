"""Operators checked against brute force on small made-up inputs."""

from __future__ import annotations

import random

from quarry.operators import quantiles, ratings
from quarry.functions.numbers import strict_long, trimmed_int, wrap_int32
from pyspark.sql import functions as F


def test_kth_smallest_by_narrowing(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    rng = random.Random(7)
    values = sorted(set(rng.randrange(-10**12, 10**12) for _ in range(500)))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for k in (1, 2, 137, 250, len(values)):
        assert quantiles.kth_smallest(df, "v", k) == values[k - 1]
    assert quantiles.lower_median(df, "v") == values[(len(values) + 1) // 2 - 1]


def test_activity_span_deals_rows_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 10)
    # made-up ratings: three users rate 7 movies on 5 days, every movie more than once
    rows = [(n % 3, n % 7, n % 5 * 86_400 + n) for n in range(210)]
    found = ratings.user_activity_span(spark.createDataFrame(rows, "userid int, movieid int, times int"))
    assert "hashpartitioning(userid#" in (plan := found._jdf.queryExecution().toString()) and ", 21), REPARTITION_BY_NUM" in plan
    assert sorted((r["userid"], r["ratings"], r["movies"], r["active_days"]) for r in found.collect()) == [(u, 70, 7, 5) for u in range(3)]


def test_activity_span_moves_each_rating_once(spark, monkeypatch):
    # made-up ratings: repeated rows, and rows without a movie, a time or a user
    rows = [(1, 5, 0), (1, 5, 0), (1, 5, 86_400), (1, None, -1), (1, 6, None), (2, None, None), (2, None, None), (None, 5, 0)]
    given = spark.createDataFrame(rows, "userid int, movieid int, times int")
    for size in (1_000, 3):  # rows as they lie, and dealt to three tasks
        monkeypatch.setattr(ratings, "ROWS_PER_TASK", size)
        found = ratings.user_activity_span(given)
        times = F.unix_seconds("first_time").alias("first"), F.unix_seconds("last_time").alias("last")
        assert sorted(map(tuple, found.select("userid", "ratings", "movies", "active_days", *times).collect())) == [(1, 5, 2, 3, -1, 86_400), (2, 2, 0, 0, None, None)]
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
        assert plan.count("Exchange hashpartitioning") == 2 and "Expand" not in plan


def test_number_rules(spark):
    texts = ["5", "+5", "-0", " 5", "5 ", "1.5", "1e3", "0x1F", "٣", "", "9223372036854775807", "9223372036854775808"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_long(F.col("t"))).collect()]
    assert got == [5, 5, 0, None, None, None, None, None, None, None, 9223372036854775807, None]
    ints = [r[0] for r in df.select(trimmed_int(F.col("t"))).collect()]
    assert ints[:5] == [5, 5, 0, 5, 5] and ints[-2:] == [None, None]
    wrapped = spark.createDataFrame([(3_000_000_000,), (-2_147_483_649,), (7,)], "x long").select(wrap_int32(F.col("x")))
    assert [r[0] for r in wrapped.collect()] == [-1294967296, 2147483647, 7]

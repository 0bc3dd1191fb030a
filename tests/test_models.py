"""Rating models on made-up ratings with known effects, and recommendations against a full ranking."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.operators.models import recommend_unseen, time_split_rmse, train_factor_model


def made_up_ratings(spark, effect: float):
    """40 users rate 30 movies; women and comedies get ``effect`` more."""
    rng = random.Random(5)
    users = [(u, "F" if u % 2 else "M", 25, u % 3) for u in range(40)]
    movies = [(m, "Comedy" if m % 3 else "Drama") for m in range(30)]
    rows = []
    for u, sex, _, _ in users:
        for m, kind in movies:
            rate = 2.5 + effect * (sex == "F") + effect * (kind == "Comedy") + rng.choice([-1, 0, 1])
            rows.append((u, m, min(5, max(1, round(rate))), rng.randrange(10_000)))
    return (
        spark.createDataFrame(rows, "userid int, movieid int, rate int, times int"),
        spark.createDataFrame(users + users[:3], "userid int, sex string, age int, occupation int"),
        spark.createDataFrame(movies, "movieid int, movietype string"),
    )


def test_model_uses_user_and_movie_effects(spark):
    found = time_split_rmse(*made_up_ratings(spark, 1.0)).first()
    assert found["train_rows"] + found["test_rows"] == 1200
    assert found["model_rmse"] < 0.9 * found["baseline_rmse"]


def test_model_without_effects_equals_the_mean(spark):
    found = time_split_rmse(*made_up_ratings(spark, 0.0)).first()
    assert found["model_rmse"] < 1.01 * found["baseline_rmse"]


def test_recommendations_equal_a_full_ranking(spark):
    ratings, _, movies = made_up_ratings(spark, 1.0)
    busy = ratings.filter("movieid < 3 + userid % 26")  # some users have seen nearly all movies
    model = train_factor_model(spark, busy, rank=3, iterations=2)
    catalog = movies.filter("movieid <> 1").select("movieid")
    seen = busy.select("userid", "movieid")
    found = {(r["userid"], r["rank"]): round(r["score"], 4) for r in recommend_unseen(model, seen, catalog, 4).collect()}
    every = model.recommendForAllUsers(30).select("userid", F.explode("recommendations").alias("r")).select("userid", "r.*").collect()
    known = {(r["userid"], r["movieid"]) for r in seen.collect()}
    expected = {}
    for user in range(40):
        left = sorted((-r["rating"] for r in every if r["userid"] == user and r["movieid"] != 1 and (user, r["movieid"]) not in known))
        expected |= {(user, i + 1): round(-score, 4) for i, score in enumerate(left[:4])}
    assert found == expected


def test_best_unseen_items_of_made_up_factors(monkeypatch):
    monkeypatch.setattr(models, "USERS_AT_ONCE", 7)
    monkeypatch.setattr(models, "ITEMS_AT_ONCE", 6)
    rng = np.random.default_rng(3)
    users, items = (rng.integers(-3, 4, (n, 2)).astype(np.float32) for n in (20, 50))  # whole numbers, so many scores are equal
    seen = [None, list(range(48)), *[rng.choice(60, n, replace=False).tolist() for n in range(18)]]
    given = pa.table({"userid": pa.array(range(20), pa.int32()), "features": users.tolist(), "seen": pa.array(seen, pa.list_(pa.int32()))})
    offered = pa.table({"movieid": pa.array(range(50), pa.int32()), "features": items.tolist()})
    found = [(r["userid"], r["movieid"], r["score"]) for r in models.best_unseen(given, offered, 4).to_pylist()]
    expected = []
    for user in range(20):
        left = sorted((-float(users[user] @ items[m]), m) for m in range(50) if m not in (seen[user] or []))
        expected += [(user, m, -score) for score, m in left[:4]]
    assert found == expected

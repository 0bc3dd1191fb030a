"""Learned models over ratings and traffic, built on Spark ML's distributed estimators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ratings import latest_per_pair
from quarry.session import saved, shared_dir, ship_package

BLOCK_ITEMS = BLOCK_USERS = 1 << 17
LEAST_TASKS = 64  # so that smaller tables are spread over many tasks too
USERS_AT_ONCE, ITEMS_AT_ONCE = 512, 2048
NO_SCORES = pa.table([pa.array([], pa.int32()), pa.array([], pa.int32()), pa.array([], pa.float64())], ["userid", "movieid", "score"])


def training_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, movie), the newest, keeping only rates on the 1-5 scale."""
    latest = latest_per_pair(ratings)
    return latest.filter(F.col("rate").between(1, 5)).select("userid", "movieid", F.col("rate").cast("float").alias("rate"))


def train_factor_model(spark: SparkSession, train: DataFrame, rank: int = 12, iterations: int = 10, reg: float = 0.08) -> ALSModel:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    als = ALS(
        userCol="userid", itemCol="movieid", ratingCol="rate", rank=rank, maxIter=iterations, regParam=reg,
        coldStartStrategy="nan", nonnegative=False, seed=42, checkpointInterval=5,
    )
    return als.fit(train)


def best_unseen(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """(userid, movieid, score): each user's ``k`` best of ``items`` without those in the user's list ``seen``; equal scores go to the smaller id.

    Items are taken in order of their factors' length. No score exceeds the product of both lengths, so a user is done once that
    product falls below the k-th best score so far.
    """
    factors = [np.stack(side["features"].to_numpy()).astype(np.float32) for side in (users, items)]
    lengths = [np.linalg.norm(f, axis=1) for f in factors]
    order = np.argsort(-lengths[1], kind="stable")
    ids, vectors, reach = items["movieid"].to_numpy()[order], factors[1][order], lengths[1][order] * 1.0001  # more than rounding adds
    by_id = np.argsort(ids)
    lists = users["seen"].combine_chunks()
    owner, seen = np.repeat(np.arange(len(users)), lists.value_lengths().fill_null(0).to_numpy()), lists.flatten().to_numpy()
    place = by_id[np.minimum(np.searchsorted(ids, seen, sorter=by_id), len(ids) - 1)]
    owner, place = owner[ids[place] == seen], place[ids[place] == seen]

    found = []
    for first in range(0, len(users), USERS_AT_ONCE):
        own, long = factors[0][first : first + USERS_AT_ONCE], lengths[0][first : first + USERS_AT_ONCE]
        low, high = np.searchsorted(owner, [first, first + len(own)])
        ordered = low + np.argsort(place[low:high], kind="stable")
        hidden, hidden_from = place[ordered], owner[ordered] - first
        best = np.full((len(own), k), -np.inf, dtype=np.float32)  # the k-th best score stands first
        for at in range(0, len(ids), ITEMS_AT_ONCE):
            active = np.flatnonzero(long * reach[at] >= best[:, 0])
            if not len(active):
                break
            scores = own[active] @ vectors[at : at + ITEMS_AT_ONCE].T
            row = np.full(len(own), -1)
            row[active] = np.arange(len(active))
            low, high = np.searchsorted(hidden, [at, at + ITEMS_AT_ONCE])
            rows = row[hidden_from[low:high]]
            scores[rows[rows >= 0], hidden[low:high][rows >= 0] - at] = -np.inf
            rounding = long[active] * reach[at] * 1e-5
            better = np.flatnonzero(scores.max(axis=1) >= best[active, 0] - rounding)
            active, scores, rounding = active[better], scores[better], rounding[better]
            best[active] = np.partition(np.concatenate([best[active], scores], axis=1), -k, axis=1)[:, -k:]
            best[active] = np.sort(best[active], axis=1)
            rows, columns = np.nonzero((scores >= (best[active, 0] - rounding)[:, None]) & (scores > -np.inf))
            found.append((first + active[rows], at + columns))
    user, item = (np.concatenate(c) for c in zip((np.zeros(0, np.int64),) * 2, *found))
    # Added up from the first factor to the last, as the model does, so that the last digits are the same too.
    movie, score = ids[item], np.cumsum(factors[0][user] * vectors[item], axis=1, dtype=np.float32)[:, -1]
    ranked = np.lexsort((movie, -score, user))
    user, movie, score = user[ranked], movie[ranked], score[ranked]
    top = np.arange(len(user)) - np.searchsorted(user, user) < k
    columns = [users["userid"].to_numpy()[user[top]], movie[top], score[top].astype(np.float64)]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.float64()))], ["userid", "movieid", "score"])


def recommend_unseen(model: ALSModel, seen: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
    """Top k catalog items per user excluding items the user has seen.

    Users and items are dealt to blocks. Each two blocks are one task, which leaves out what its users have seen and returns at most k
    items for each of them.
    """
    ship_package(seen.sparkSession)
    items = model.itemFactors.select(F.col("id").alias("movieid"), "features").join(catalog, "movieid", "left_semi")
    users = model.userFactors.select(F.col("id").alias("userid"), "features")
    item_blocks = math.ceil(items.count() / BLOCK_ITEMS) or 1
    user_blocks = max(math.ceil(LEAST_TASKS / item_blocks), math.ceil(users.count() / BLOCK_USERS))

    def block(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("int")), F.lit(blocks)).cast("int")

    task = F.col("user_block") * item_blocks + F.col("item_block")
    known = seen.groupBy("userid", block("movieid", item_blocks).alias("item_block")).agg(F.collect_list(F.col("movieid").cast("int")).alias("seen"))
    users = users.join(seen.select("userid").distinct(), "userid", "left_semi")
    users = users.withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1)))).join(known, ["userid", "item_block"], "left")
    users = users.withColumn("user_block", block("userid", user_blocks)).select(task.alias("task"), "userid", "features", "seen")
    items = items.withColumn("item_block", block("movieid", item_blocks)).withColumn("user_block", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))))
    items = items.select(task.alias("task"), "movieid", "features")

    def best_of_blocks(users: pa.Table, items: pa.Table) -> pa.Table:
        return best_unseen(users, items, k) if len(users) and len(items) else NO_SCORES

    dealt = [side.repartition(item_blocks * user_blocks, "task").groupBy("task") for side in (users, items)]
    found = dealt[0].cogroup(dealt[1]).applyInArrow(best_of_blocks, "userid int, movieid int, score double")
    best = Window.partitionBy("userid").orderBy(F.col("score").desc(), F.col("movieid").asc())
    ranked = found.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("userid", "rank", "movieid", "score")


def level_effects(rows: DataFrame, level: str, rest: str) -> DataFrame | None:
    """(level, effect): how far the mean of ``rest`` lies from 0 at each level, shrunk by how much of that is chance.

    None if the levels differ no more than chance explains (two standard deviations).
    """
    sums = rows.filter(F.col(level).isNotNull()).groupBy(level).agg(
        F.count(F.lit(1)).alias("n"), F.sum(rest).alias("s"), F.sum(F.col(rest) * F.col(rest)).alias("q")
    )
    sums = saved(sums, "level-sums")
    total = sums.agg(F.count(F.lit(1)).alias("levels"), F.sum("n").alias("n"), F.sum("q").alias("q"), F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between")).first()
    if not total["n"] or total["n"] <= total["levels"]:
        return None
    within = (total["q"] - total["between"]) / (total["n"] - total["levels"])
    spread = (total["between"] - within * (total["levels"] + 2 * (2 * total["levels"]) ** 0.5)) / total["n"]
    if spread <= 0:
        return None
    return sums.select(level, (F.col("s") / (F.col("n") + F.lit(within / spread))).alias("effect"))


def time_split_rmse(ratings: DataFrame, users: DataFrame, movies: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Older ratings train, the newest ``test_share`` by time test; a model of shrunk effects versus the global mean.

    The effects of genres, age and sex, occupation, movie and user are learned one after the other, each from what the earlier ones leave.
    ``covered_rows`` counts the test rows whose user and movie both occur in the training rows. Repeated ids in ``users`` or ``movies`` count once.
    """
    usable = ratings.filter(
        F.col("userid").isNotNull() & F.col("movieid").isNotNull() & F.col("times").isNotNull() & F.col("rate").between(1, 5)
    ).select("userid", "movieid", F.col("rate").cast("double").alias("rate"), "times")
    people = users.groupBy("userid").agg(F.min(F.struct("sex", "age", "occupation")).alias("u"))
    people = people.select("userid", F.concat_ws(" ", "u.sex", "u.age").alias("age_and_sex"), F.col("u.occupation").alias("occupation"))
    genres = movies.groupBy("movieid").agg(F.min("movietype").alias("genres"))
    rows = usable.join(people, "userid", "left").join(genres, "movieid", "left")
    cutoff = usable.agg(F.percentile_approx("times", 1.0 - test_share, 10_000)).first()[0]
    older = F.col("times") < F.lit(cutoff)
    mean = usable.filter(older).agg(F.avg("rate")).first()[0]
    rows = saved(rows.withColumn("older", older).withColumn("rest", F.col("rate") - F.lit(mean)), "rating-rows")
    for level in ("genres", "age_and_sex", "occupation", "movieid", "userid"):
        effects = level_effects(rows.filter("older"), level, "rest")
        if effects is not None:
            rows = rows.join(effects, level, "left").withColumn("rest", F.col("rest") - F.coalesce("effect", F.lit(0.0))).drop("effect")
    for key in ("userid", "movieid"):
        known = rows.filter("older").select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        rows = rows.join(known, key, "left")
    newer = F.col("older") == F.lit(False)
    predicted = F.least(F.greatest(F.col("rate") - F.col("rest"), F.lit(1.0)), F.lit(5.0))
    return rows.agg(
        F.count(F.when(F.col("older"), 1)).alias("train_rows"),
        F.count(F.when(newer, 1)).alias("test_rows"),
        F.count(F.when(newer & F.col("known_userid") & F.col("known_movieid"), 1)).alias("covered_rows"),
        F.lit(mean).alias("global_mean"),
        F.sqrt(F.avg(F.when(newer, F.pow(F.col("rate") - F.lit(mean), 2)))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.when(newer, F.pow(F.col("rate") - predicted, 2)))).alias("model_rmse"),
    )


def usage_clusters(lines: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster phones by log volume, line count and share of lines in each UTC hour of day.

    ``lines`` holds distinct valid lines with phone, up, down and event_ms.
    """
    hod = lines.withColumn("hod", (F.floor(F.col("event_ms") / 3_600_000) % 24).cast("int"))
    totals = hod.groupBy("phone").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down")
    )
    hours = hod.groupBy("phone").pivot("hod", list(range(24))).count().na.fill(0)
    feats = totals.join(hours, "phone")
    share_cols = [(F.col(str(h)) / F.col("lines")).alias(f"h{h}") for h in range(24)]
    feats = feats.select(
        "phone", "lines", "up", "down",
        F.log1p(F.greatest(F.col("up"), F.lit(0))).alias("log_up"),
        F.log1p(F.greatest(F.col("down"), F.lit(0))).alias("log_down"),
        F.log1p("lines").alias("log_lines"),
        *share_cols,
    )
    inputs = ["log_up", "log_down", "log_lines", *[f"h{h}" for h in range(24)]]
    vec = VectorAssembler(inputCols=inputs, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    n = feats.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    peak = F.array_position(F.array(*[F.col(f"h{h}") for h in range(24)]), F.array_max(F.array(*[F.col(f"h{h}") for h in range(24)]))) - 1
    return model.transform(scaled).select(
        "phone", F.col("cluster").cast("int").alias("cluster"), "lines", "up", "down", peak.cast("int").alias("peak_hour")
    )

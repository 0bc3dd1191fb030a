"""Rating jobs over a folder holding ``user_lines``, ``movie_lines`` and ``rating_lines``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_day_from_seconds
from quarry.operators import ratings as R
from quarry.plans.versioned import VersionedTable
from quarry.session import new_run_dir, saved, setting
from quarry.sources.delimited import (
    MOVIE_FIELDS,
    RATING_FIELDS,
    USER_FIELDS,
    dat_rejects,
    latin1_text,
    parse_movies,
    parse_ratings,
    parse_users,
    read_dat_lines,
)
from quarry.sources.tables import read_table


def users_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_users(read_table(spark, tables_dir, "user_lines").select("line_id", "line"))


def movies_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_movies(read_table(spark, tables_dir, "movie_lines").select("line_id", "line"))


def ratings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_ratings(read_table(spark, tables_dir, "rating_lines").select("line_id", "line"))


def _umr(spark: SparkSession, tables_dir: str):
    return users_of(spark, tables_dir), movies_of(spark, tables_dir), ratings_of(spark, tables_dir)


def movie_id_param(movie_id) -> int:
    """Accept an integer or a numeric string; anything else fails before a job starts."""
    text = str(movie_id).strip()
    if not text.lstrip("+-").isdigit() or not text.isascii():
        raise ValueError(f"movie_id must be an integer, got {movie_id!r}")
    return int(text)


# -- parsing and loading ---------------------------------------------------------------

def parse_user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_of(spark, tables_dir)


def parse_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_of(spark, tables_dir)


def parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_of(spark, tables_dir)


def rating_files_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = dat_rejects(read_table(spark, tables_dir, "user_lines"), "user_lines", USER_FIELDS)
    movies = dat_rejects(
        read_table(spark, tables_dir, "movie_lines"), "movie_lines", MOVIE_FIELDS, latin1_text(F.col("line"))
    )
    ratings = dat_rejects(read_table(spark, tables_dir, "rating_lines"), "rating_lines", RATING_FIELDS)
    return users.unionByName(movies).unionByName(ratings)


RATING_TABLES = {
    "t_user": USER_FIELDS,
    "t_movie": MOVIE_FIELDS,
    "t_rating": RATING_FIELDS,
}


def declare_rating_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the three typed Parquet tables; an existing table is an error."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, layout in RATING_TABLES.items():
        cols = ", ".join(f"`{c}` {t.upper()}" for c, t in layout)
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({cols}) USING parquet")


def load_overwrite(parsed: DataFrame, database: str, table: str) -> None:
    """Replace a table's contents with the parsed rows (loading twice does not double them)."""
    cols = [c for c, _ in RATING_TABLES[table]]
    parsed.select(*cols).write.insertInto(f"`{database}`.`{table}`", overwrite=True)


def load_rating_files(spark: SparkSession, tables_dir: str, database: str) -> DataFrame:
    """Load user, movie and rating lines into the declared tables; one count row per table."""
    load_overwrite(users_of(spark, tables_dir), database, "t_user")
    load_overwrite(movies_of(spark, tables_dir), database, "t_movie")
    load_overwrite(ratings_of(spark, tables_dir), database, "t_rating")
    counts = [
        spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in RATING_TABLES
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def rating_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "rating-tables")
    database = f"ratings_{uuid.uuid4().hex[:12]}"
    declare_rating_tables(spark, database, run)
    return load_rating_files(spark, tables_dir, database)


def report_rating_files(spark: SparkSession, users_path: str, movies_path: str, ratings_path: str, database: str) -> DataFrame:
    """Load '::' text files into the declared tables of ``database`` and answer three questions from these tables.

    (question, answer, avgrate, total): 1 is the mean rating of one movie per rater age, 2 the titles that men rate highest, 3 the
    movies behind the top ratings of the woman who rated most. Answers are ages, titles and movie ids as text. Loading replaces earlier contents.
    """
    load_overwrite(parse_users(read_dat_lines(spark, users_path)), database, "t_user")
    load_overwrite(parse_movies(read_dat_lines(spark, movies_path, as_bytes=True)), database, "t_movie")
    load_overwrite(parse_ratings(read_dat_lines(spark, ratings_path)), database, "t_rating")
    tables = [spark.table(f"`{database}`.`{name}`") for name in RATING_TABLES]
    no_mean, no_total = F.lit(None).cast("double").alias("avgrate"), F.lit(None).cast("long").alias("total")
    by_age = R.avg_rating_by_age(*tables, 2116).select(F.lit(1).alias("question"), F.col("age").cast("string").alias("answer"), "avgrate", no_total)
    titles = R.top_rated_movies(*tables).select(F.lit(2), "name", "avgrate", "total")
    picks = R.top_reviewer_picks(*tables).select(F.lit(3), F.col("movieid").cast("string"), no_mean, no_total)
    return by_age.union(titles).union(picks)


YEARS_AT_ONCE = 32  # files that a task keeps open while it splits rows by year


def build_rating_facts(users: DataFrame, movies: DataFrame, ratings: DataFrame, path: str) -> DataFrame:
    """Join parsed ratings to their users and movies, write the wide table to ``path`` split by year, and return it.

    Ratings of unknown users or movies drop out; a user or movie that is listed twice gives a row for each listing. The rows
    replace what an earlier build wrote. Each task keeps a file open for every year it meets, so that it need not hold and sort its
    rows first; only rows of years beyond the first ``YEARS_AT_ONCE`` are sorted.
    """
    wide = (
        ratings.withColumnRenamed("line_id", "rating_line_id")
        .join(users.withColumnRenamed("line_id", "user_line_id"), "userid")
        .join(movies.withColumnRenamed("line_id", "movie_line_id"), "movieid")
        .select(
            "rating_line_id", "user_line_id", "movie_line_id", "userid", "sex", "age", "occupation", "zipcode", "movieid", "moviename", "movietype",
            "rate", "times", F.year(utc_day_from_seconds(F.col("times"))).alias("year"),
        )
    )
    with setting(users.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(YEARS_AT_ONCE)):
        wide.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(path)
    return users.sparkSession.read.schema(wide.schema).parquet(path)


def rating_facts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_rating_facts(*_umr(spark, tables_dir), f"{new_run_dir(spark, 'rating-facts')}/facts")


def ratings_user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's number of ratings and mean rating per genre."""
    return R.user_genre_profile(movies_of(spark, tables_dir), ratings_of(spark, tables_dir))


# -- star-join questions ---------------------------------------------------------------

def avg_rating_by_age(spark: SparkSession, tables_dir: str, movie_id=2116) -> DataFrame:
    u, m, r = _umr(spark, tables_dir)
    return R.avg_rating_by_age(u, m, r, movie_id_param(movie_id))


def avg_rating_by_movie_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_rating_by_movie_age(*_umr(spark, tables_dir))


def top_rated_movies(spark: SparkSession, tables_dir: str, sex: str = "M", more_than: int = 50, k: int = 10) -> DataFrame:
    u, m, r = _umr(spark, tables_dir)
    return R.top_rated_movies(u, m, r, sex, more_than, k)


def title_stats_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.title_stats_by_sex(*_umr(spark, tables_dir))


def top_movies_per_age(spark: SparkSession, tables_dir: str, more_than: int = 50, k: int = 10) -> DataFrame:
    u, m, r = _umr(spark, tables_dir)
    return R.top_titles_per_age(u, m, r, more_than, k)


def rating_gap_by_sex(spark: SparkSession, tables_dir: str, more_than: int = 50) -> DataFrame:
    u, m, r = _umr(spark, tables_dir)
    return R.rating_gap_by_sex(u, m, r, more_than)


def most_active_user(spark: SparkSession, tables_dir: str, sex: str = "F") -> DataFrame:
    return R.most_active_user(users_of(spark, tables_dir), ratings_of(spark, tables_dir), sex)


def user_top_ratings(spark: SparkSession, tables_dir: str, sex: str = "F", k: int = 10) -> DataFrame:
    users, ratings = users_of(spark, tables_dir), ratings_of(spark, tables_dir)
    return R.top_ratings_of(ratings, R.most_active_user(users, ratings, sex), k)


def top_reviewer_picks(spark: SparkSession, tables_dir: str, sex: str = "F", k: int = 10) -> DataFrame:
    u, m, r = _umr(spark, tables_dir)
    return R.top_reviewer_picks(u, m, r, sex, k)


def rating_count_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_rating_counts(users_of(spark, tables_dir), ratings_of(spark, tables_dir))


def ratings_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ratings_by_user_attribute(users_of(spark, tables_dir), ratings_of(spark, tables_dir), "occupation")


def rating_rollup_sex_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rollup_sex_age(users_of(spark, tables_dir), ratings_of(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.orphan_ratings(*_umr(spark, tables_dir))


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.genre_rating_stats(movies_of(spark, tables_dir), ratings_of(spark, tables_dir))


def top_movies_per_genre(spark: SparkSession, tables_dir: str, more_than: int = 50, k: int = 10) -> DataFrame:
    return R.top_movies_per_genre(movies_of(spark, tables_dir), ratings_of(spark, tables_dir), more_than, k)


def shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.shared_titles(movies_of(spark, tables_dir))


# -- ratings file alone ----------------------------------------------------------------

def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.movie_rating_stats(ratings_of(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_histogram(ratings_of(spark, tables_dir))


def duplicate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_ratings(ratings_of(spark, tables_dir))


def ratings_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly(ratings_of(spark, tables_dir))


def monthly_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_movie(ratings_of(spark, tables_dir))


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_activity_span(ratings_of(spark, tables_dir))


def approx_distinct_raters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    r = ratings_of(spark, tables_dir).filter(F.col("movieid").isNotNull())
    return r.groupBy("movieid").agg(F.approx_count_distinct("userid", rsd).cast("long").alias("raters_estimate"))


def approx_user_activity_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    r = ratings_of(spark, tables_dir).filter(F.col("userid").isNotNull())
    per_user = r.groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q")
    return per_user.agg(q).select(
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")
    )


# -- keyed table of the newest rating per (user, movie) ---------------------------------

LATEST_SCHEMA = "userid int, movieid int, rate int, times int, line_id long"


def upsert_ratings(table: VersionedTable, tag: str, ratings: DataFrame) -> None:
    """Merge ratings into the (userid, movieid) table.

    The newest-wins rule is a maximum, so ratings can come in any order and any number of times.
    """
    table.commit(tag, R.latest_per_pair(table.current().unionByName(ratings.select("userid", "movieid", "rate", "times", "line_id"))))


def latest_rating_table(spark: SparkSession, rating_lines: DataFrame, state_dir: str) -> DataFrame:
    """Merge all given rating lines, from however many files, in one pass and return the resulting table."""
    table = VersionedTable(spark, state_dir, LATEST_SCHEMA)
    upsert_ratings(table, f"merge-{len(table.commits())}", parse_ratings(rating_lines))
    return table.current()


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "rating_lines").select("line_id", "file", "line")
    return latest_rating_table(spark, lines, new_run_dir(spark, "latest-ratings"))


# -- co-rating neighbours ----------------------------------------------------------------

def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10, movie_blocks: int | None = None) -> DataFrame:
    """For each movie, the k movies with the most common raters (ties to the smaller id)."""
    from quarry.operators.cooccurrence import top_co_rated

    r = ratings_of(spark, tables_dir)
    rated = r.filter(F.col("userid").isNotNull() & F.col("movieid").isNotNull() & F.col("rate").isNotNull())
    pairs = top_co_rated(saved(rated.select("userid", "movieid").distinct(), "rated-pairs"), k, movie_blocks)
    order = [F.col("co_raters").desc(), F.col("other_movieid").asc()]
    return R.top_k_per_group(pairs, ["movieid"], order, k).select("movieid", "rank", "other_movieid", "co_raters")


# -- factor models -----------------------------------------------------------------------

def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k catalog movies per user that the user has not rated, from an ALS model on all ratings."""
    from quarry.operators.models import recommend_unseen, train_factor_model, training_ratings

    ratings = saved(ratings_of(spark, tables_dir), "parsed-ratings")  # read several times below
    train = training_ratings(ratings)
    model = train_factor_model(spark, train)
    catalog = movies_of(spark, tables_dir).filter(F.col("movieid").isNotNull()).select("movieid").distinct()
    seen = ratings.filter(F.col("userid").isNotNull() & F.col("movieid").isNotNull()).select("userid", "movieid").distinct()
    return recommend_unseen(model, seen, catalog, k)


def rating_model_rmse(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    """Learn from older ratings, user and movie lines, predict newer ratings; RMSE of the model and of the global mean."""
    from quarry.operators.models import time_split_rmse

    return time_split_rmse(ratings_of(spark, tables_dir), users_of(spark, tables_dir), movies_of(spark, tables_dir), test_share)

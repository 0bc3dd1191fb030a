"""Movie-rating questions over parsed users, movies and ratings.

Inputs are the typed frames of :mod:`quarry.sources.delimited`. Joins are inner
equi-joins: NULL ids never match and a user or movie listed twice multiplies
its rows, exactly as a SQL join over the raw files would.

Scale notes. The rating table is the fact table and one account may hold a
large share of it. Questions about users alone reduce ratings per userid
(count, rated count, rate sum) before joining the user lines, so a hot account
becomes one partial-aggregate row. Questions about (user attribute, title)
join ratings to users, reduce per (attribute, movieid) with partial
aggregation, and only then join the movie lines, so the movie join sees one
row per (attribute, movie) instead of one per rating. Genre questions reduce
per movieid before exploding genres. Every mean is the ratio of exact integer
sums, which equals ``avg`` over the joined rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_day_from_seconds

ROWS_PER_TASK = 1_000_000  # ratings whose distinct pairs one task holds in memory


def mean_of(rate_sum: str = "rate_sum", rated: str = "rated") -> Column:
    """Mean rating from exact sums; NULL when no rating has a value."""
    return F.when(F.col(rated) > 0, F.col(rate_sum).cast("double") / F.col(rated))


def reduce_ratings(ratings: DataFrame, *keys: str, nullable: tuple[str, ...] = ()) -> DataFrame:
    """Per key: rows, rated (non-NULL rate) and rate_sum; rows with a NULL key are dropped
    unless the key is listed in ``nullable`` (then NULL forms its own group)."""
    cond = F.lit(True)
    for k in keys:
        if k not in nullable:
            cond = cond & F.col(k).isNotNull()
    return ratings.filter(cond).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rate").alias("rated"),
        F.sum("rate").alias("rate_sum"),
    )


def sum_reduced(df: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate reduced rows by new keys."""
    return df.groupBy(*keys).agg(
        F.sum("rows").alias("total"),
        F.sum("rated").alias("rated"),
        F.sum("rate_sum").alias("rate_sum"),
    )


def movie_lines_per_id(movies: DataFrame) -> DataFrame:
    """How many movie lines carry each non-NULL movieid (the join multiplicity)."""
    return movies.filter(F.col("movieid").isNotNull()).groupBy("movieid").agg(F.count(F.lit(1)).alias("m_lines"))


def user_lines_per_id(users: DataFrame, *attrs: str) -> DataFrame:
    """Users with a non-NULL id, with the listed attributes (one row per user line)."""
    return users.filter(F.col("userid").isNotNull()).select("userid", *attrs)


# -- single-movie and whole-catalog means --------------------------------------

def avg_rating_by_age(users: DataFrame, movies: DataFrame, ratings: DataFrame, movie_id: int) -> DataFrame:
    """Mean rate of one movie per rater age; empty if the movie is not in the catalog."""
    r = ratings.filter(F.col("movieid") == movie_id).select("userid", "movieid", "rate")
    m = movies.filter(F.col("movieid") == movie_id).select("movieid")
    u = users.select("userid", "age")
    return r.join(u, "userid").join(m, "movieid").groupBy("age").agg(F.avg("rate").alias("avgrate"))


def rated_by_users(users: DataFrame, ratings: DataFrame, user_attrs: list[str]) -> DataFrame:
    """Ratings reduced per userid first, then joined to the user lines (which multiply)."""
    return reduce_ratings(ratings, "userid").join(user_lines_per_id(users, *user_attrs), "userid")


def reduce_joined(users: DataFrame, ratings: DataFrame, user_attrs: list[str], keys: list[str]) -> DataFrame:
    """ratings joined to users, reduced per (user_attrs, keys); attributes may be NULL groups."""
    r = ratings.select("userid", *keys, "rate")
    for k in ["userid", *keys]:
        r = r.filter(F.col(k).isNotNull())
    joined = r.join(user_lines_per_id(users, *user_attrs), "userid")
    return reduce_ratings(joined, *user_attrs, *keys, nullable=tuple(user_attrs))


def avg_rating_by_movie_age(users: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    per = reduce_joined(users, ratings, ["age"], ["movieid"])
    joined = per.join(movie_lines_per_id(movies), "movieid")
    return joined.select(
        "movieid", "age", mean_of().alias("avgrate"), (F.col("rows") * F.col("m_lines")).alias("total")
    )


def title_stats(users: DataFrame, movies: DataFrame, ratings: DataFrame, by: str, sex: str | None = None) -> DataFrame:
    """Per (user attribute ``by``, title): total joined rows, rated, rate_sum.

    Titles shared by several ids merge. ``sex`` keeps only users of that exact sex.
    """
    u = users if sex is None else users.filter(F.col("sex") == sex)
    per = reduce_joined(u, ratings, [by], ["movieid"])
    names = movies.filter(F.col("movieid").isNotNull()).select("movieid", F.col("moviename").alias("name"))
    return sum_reduced(per.join(names, "movieid"), by, "name")


def title_stats_by_sex(users: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    s = title_stats(users, movies, ratings, "sex")
    return s.select("sex", "name", mean_of().alias("avgrate"), "total")


def top_rated_movies(
    users: DataFrame, movies: DataFrame, ratings: DataFrame, sex: str = "M", more_than: int = 50, k: int = 10
) -> DataFrame:
    """The k best-rated titles among those rated more than ``more_than`` times by one sex."""
    s = title_stats(users, movies, ratings, "sex", sex=sex).filter(F.col("total") > more_than)
    ranked = s.select("sex", "name", mean_of().alias("avgrate"), "total")
    return ranked.orderBy(F.col("avgrate").desc_nulls_last(), F.col("name").asc_nulls_last()).limit(k)


def top_titles_per_age(
    users: DataFrame, movies: DataFrame, ratings: DataFrame, more_than: int = 50, k: int = 10
) -> DataFrame:
    s = title_stats(users, movies, ratings, "age").filter(F.col("total") > more_than)
    s = s.select("age", "name", mean_of().alias("avgrate"), "total")
    return top_k_per_group(s, ["age"], [F.col("avgrate").desc_nulls_last(), F.col("name").asc_nulls_last()], k).select(
        "age", "rank", "name", "avgrate", "total"
    )


def rating_gap_by_sex(users: DataFrame, movies: DataFrame, ratings: DataFrame, more_than: int = 50) -> DataFrame:
    s = title_stats(users.filter(F.col("sex").isin("F", "M")), movies, ratings, "sex")
    by_name = s.groupBy("name").agg(
        *[
            agg
            for sex in ("f", "m")
            for agg in (
                F.sum(F.when(F.col("sex") == sex.upper(), F.col("total"))).alias(f"total_{sex}"),
                F.sum(F.when(F.col("sex") == sex.upper(), F.col("rated"))).alias(f"rated_{sex}"),
                F.sum(F.when(F.col("sex") == sex.upper(), F.col("rate_sum"))).alias(f"sum_{sex}"),
            )
        ]
    )
    both = by_name.filter((F.col("total_f") > more_than) & (F.col("total_m") > more_than))
    avg_f, avg_m = mean_of("sum_f", "rated_f"), mean_of("sum_m", "rated_m")
    return both.select(
        "name", avg_f.alias("avg_f"), avg_m.alias("avg_m"), (avg_f - avg_m).alias("gap"), "total_f", "total_m"
    )


# -- per-user questions ------------------------------------------------------------

def user_rating_counts(users: DataFrame, ratings: DataFrame, sex: str | None = None) -> DataFrame:
    """Per known userid: total joined rows and rated rows (user lines multiply)."""
    u = users if sex is None else users.filter(F.col("sex") == sex)
    per = rated_by_users(u, ratings, [])
    return per.groupBy("userid").agg(F.sum("rows").alias("total"), F.sum("rated").alias("rated"))


def most_active_user(users: DataFrame, ratings: DataFrame, sex: str = "F") -> DataFrame:
    """The user of ``sex`` with the most joined rows (ties to the smallest id): userid, total."""
    counts = user_rating_counts(users, ratings, sex)
    return counts.orderBy(F.col("total").desc(), F.col("userid").asc()).limit(1).select("userid", "total")


def top_ratings_of(ratings: DataFrame, user: DataFrame, k: int = 10) -> DataFrame:
    """The k highest rating rows of the single user in ``user`` (rate desc, movieid asc, NULLs last)."""
    rows = ratings.join(F.broadcast(user.select("userid")), "userid", "left_semi")
    order = [F.col("rate").desc_nulls_last(), F.col("movieid").asc_nulls_last()]
    top = rows.select("movieid", "rate").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "movieid", "rate")


def top_reviewer_picks(users: DataFrame, movies: DataFrame, ratings: DataFrame, sex: str = "F", k: int = 10) -> DataFrame:
    """Distinct catalog movie ids behind the top k ratings of the most active user of ``sex``."""
    picks = top_ratings_of(ratings, most_active_user(users, ratings, sex), k)
    known = movies.filter(F.col("movieid").isNotNull()).select("movieid")
    return picks.select("movieid").join(known, "movieid", "left_semi").distinct()


def ratings_by_user_attribute(users: DataFrame, ratings: DataFrame, attr: str) -> DataFrame:
    """Per user attribute value: total, avgrate, raters (distinct userids)."""
    per = rated_by_users(users, ratings, [attr])
    return per.groupBy(attr).agg(
        F.sum("rows").alias("total"),
        F.sum("rated").alias("rated"),
        F.sum("rate_sum").alias("rate_sum"),
        F.count_distinct("userid").alias("raters"),
    ).select(attr, "total", mean_of().alias("avgrate"), "raters")


def rollup_sex_age(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Means and counts per (sex, age), per sex and overall, with a level column."""
    per = rated_by_users(users, ratings, ["sex", "age"])
    g = per.rollup("sex", "age").agg(
        F.sum("rows").alias("total"),
        F.sum("rated").alias("rated"),
        F.sum("rate_sum").alias("rate_sum"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "sex_age").when(F.col("_gid") == 1, "sex").otherwise("all")
    return g.select(level.alias("level"), "sex", "age", "total", mean_of().alias("avgrate"))


# -- ratings file alone -------------------------------------------------------------

def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rate").alias("rated"),
        F.avg("rate").alias("avgrate"),
        F.count_distinct("userid").alias("raters"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("movieid").isNotNull()).groupBy("movieid", "rate").agg(F.count(F.lit(1)).alias("ratings"))


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    pairs = ratings.filter(F.col("userid").isNotNull() & F.col("movieid").isNotNull())
    return pairs.groupBy("userid", "movieid").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("rate").alias("distinct_rates"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    ).filter(F.col("ratings") > 1)


def orphan_ratings(users: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings with both ids present where the user or the movie is not listed."""
    ku = users.filter(F.col("userid").isNotNull()).select("userid").distinct().withColumn("_ku", F.lit(True))
    km = movies.filter(F.col("movieid").isNotNull()).select("movieid").distinct().withColumn("_km", F.lit(True))
    r = ratings.filter(F.col("userid").isNotNull() & F.col("movieid").isNotNull()).select("line_id", "userid", "movieid")
    j = r.join(ku, "userid", "left").join(km, "movieid", "left").filter(F.col("_ku").isNull() | F.col("_km").isNull())
    missing = (
        F.when(F.col("_ku").isNull() & F.col("_km").isNull(), "both").when(F.col("_ku").isNull(), "user").otherwise("movie")
    )
    return j.select("line_id", "userid", "movieid", missing.alias("missing"))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Newest rating per (userid, movieid): greatest times (NULL oldest), then greatest line_id."""
    pairs = ratings.filter(F.col("userid").isNotNull() & F.col("movieid").isNotNull())
    newest = F.max(
        F.struct(
            F.col("times").isNotNull().alias("has_time"),
            F.coalesce("times", F.lit(0)).alias("t"),
            F.col("line_id").alias("line_id"),
            F.col("rate").alias("rate"),
            F.col("times").alias("times"),
        )
    ).alias("w")
    return pairs.groupBy("userid", "movieid").agg(newest).select(
        "userid", "movieid", "w.rate", "w.times", "w.line_id"
    )


def yearly(ratings: DataFrame) -> DataFrame:
    r = ratings.filter(F.col("times").isNotNull()).withColumn("year", F.year(utc_day_from_seconds(F.col("times"))))
    return r.groupBy("year").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rate").alias("avgrate"), F.count_distinct("userid").alias("users")
    )


def monthly_movie(ratings: DataFrame) -> DataFrame:
    r = ratings.filter(F.col("movieid").isNotNull() & F.col("times").isNotNull())
    r = r.withColumn("month", F.trunc(utc_day_from_seconds(F.col("times")), "month"))
    return r.groupBy("movieid", "month").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rate").alias("avgrate"))


def user_activity_span(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, first and last time, and days with a rating.

    A file of lines is small for the rows it holds, and nearly every row is a pair of its own to the distinct count. So rows are
    dealt first: tasks grow in number, not in memory, with the table. All ratings of a user and movie then lie in one task, where the
    first of them counts the movie. Days are few, as times are 32-bit seconds, so each task passes on a user's days as one set.
    """
    tasks = math.ceil(ratings.count() / ROWS_PER_TASK)
    r = ratings.filter(F.col("userid").isNotNull()).select("userid", "movieid", "times")
    if tasks > 1:
        r = r.repartition(tasks, "userid", "movieid")
    nth = F.row_number().over(Window.partitionBy("userid", "movieid").orderBy("times"))
    return r.withColumn("new_movie", F.when(nth == 1, F.col("movieid"))).groupBy("userid").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("new_movie").alias("movies"),
        F.timestamp_seconds(F.min("times").cast("long")).alias("first_time"),
        F.timestamp_seconds(F.max("times").cast("long")).alias("last_time"),
        F.size(F.collect_set(utc_day_from_seconds(F.col("times")))).cast("long").alias("active_days"),
    )


def shared_titles(movies: DataFrame) -> DataFrame:
    m = movies.filter(F.col("moviename").isNotNull() & F.col("movieid").isNotNull())
    g = m.groupBy(F.col("moviename").alias("name")).agg(
        F.count_distinct("movieid").alias("ids"), F.sort_array(F.collect_set("movieid")).alias("movieids")
    )
    return g.filter(F.col("ids") > 1)


# -- genres ----------------------------------------------------------------------------

def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie line, distinct non-empty genre): movieid, genre."""
    pieces = F.array_distinct(F.filter(F.split(F.col("movietype"), r"\|", -1), lambda g: g != F.lit("")))
    return movies.filter(F.col("movieid").isNotNull()).select("movieid", F.explode(pieces).alias("genre"))


def genre_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    per_movie = reduce_ratings(ratings, "movieid")
    j = per_movie.join(movie_genres(movies), "movieid")
    return j.groupBy("genre").agg(
        F.sum("rows").alias("total"),
        F.sum("rated").alias("rated"),
        F.sum("rate_sum").alias("rate_sum"),
        F.count_distinct("movieid").alias("movies"),
    ).select("genre", "total", mean_of().alias("avgrate"), "movies")


def user_genre_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and genre: ratings (those without a value included) and the mean of the values."""
    per_pair = reduce_ratings(ratings, "userid", "movieid")
    return sum_reduced(per_pair.join(movie_genres(movies), "movieid"), "userid", "genre").select(
        "userid", "genre", F.col("total").alias("ratings"), mean_of().alias("avgrate")
    )


def top_movies_per_genre(movies: DataFrame, ratings: DataFrame, more_than: int = 50, k: int = 10) -> DataFrame:
    per_movie = reduce_ratings(ratings, "movieid")
    pairs = sum_reduced(per_movie.join(movie_genres(movies), "movieid"), "genre", "movieid")
    pairs = pairs.filter(F.col("total") > more_than).select("genre", "movieid", mean_of().alias("avgrate"), "total")
    order = [F.col("avgrate").desc_nulls_last(), F.col("movieid").asc()]
    return top_k_per_group(pairs, ["genre"], order, k).select("genre", "rank", "movieid", "avgrate", "total")


# -- helpers ---------------------------------------------------------------------------

def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a ``rank`` INT column is added)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)

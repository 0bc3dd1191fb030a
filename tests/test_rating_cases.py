"""Hand-built '::' files: users, movies and ratings with orphans, NULLs, repeats and Latin-1 text."""

from __future__ import annotations

import pytest

from quarry.operators import ratings as R
from quarry.sources.delimited import MOVIE_FIELDS, RATING_FIELDS, USER_FIELDS, dat_rejects, latin1_text, parse_movies, parse_ratings, parse_users, read_dat_lines

# Made-up rows for the test: movie 999 and user 9 are orphans, one rating is NULL.
USERS = ["1::F::25::10::02460", "2::F::35::4::55455-1234", "3::M::25::7::10001", "4::M::25::0::10002", "5::M::45::1::10003"]
MOVIES = [
    "10::Alpha (1990)::Drama",
    "20::Twin (1995)::Comedy|Drama",
    "21::Twin (1995)::Horror",
    '30::"Unrated" Tale, The (2000)::Drama',
    "2116::Café: Part 2 (1978)::Animation",
]
RATINGS = [
    "1::2116::4::1", "1::10::5::2", "1::999::5::3", "1::20::3::4", "2::2116::2::5", "2::10::1::6", "3::2116::5::7",
    "3::20::4::8", "4::21::2::9", "4::10::5::10", "5::20::3::11", "5::10::4::12", "5::2116::\\N::13", "9::2116::1::14",
]


def lines(spark, texts, binary=False):
    rows = [(i, t.encode("latin-1") if binary else t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"line_id long, line {'binary' if binary else 'string'}")


@pytest.fixture()
def umr(spark):
    return (
        parse_users(lines(spark, USERS)),
        parse_movies(lines(spark, MOVIES, binary=True)),
        parse_ratings(lines(spark, RATINGS)),
    )


def test_mean_by_age(umr):
    got = sorted(tuple(r) for r in R.avg_rating_by_age(*umr, 2116).collect())
    assert got == sorted([(25, 4.5), (35, 2.0), (45, None)], key=lambda r: r)
    assert R.avg_rating_by_age(*umr, 999).count() == 0


def test_top_titles_merge_shared_names(umr):
    got = [tuple(r) for r in R.top_rated_movies(*umr, sex="M", more_than=1).collect()]
    assert got == [("M", "Café: Part 2 (1978)", 5.0, 2), ("M", "Alpha (1990)", 4.5, 2), ("M", "Twin (1995)", 3.0, 3)]
    assert [r["name"] for r in R.top_rated_movies(*umr, sex="M", more_than=2).collect()] == ["Twin (1995)"]


def test_most_active_and_picks(umr):
    users, movies, ratings = umr
    assert [tuple(r) for r in R.most_active_user(users, ratings, "F").collect()] == [(1, 4)]
    assert sorted(r[0] for r in R.top_reviewer_picks(users, movies, ratings, "F", 3).collect()) == [10, 2116]
    assert [r[0] for r in R.top_reviewer_picks(users, movies, ratings, "F", 1).collect()] == [10]


def test_malformed_user_lines(spark):
    # made-up malformed lines
    texts = ["1::F::1::10::02460", "2::M::56::16::55455-1234", "3::M::25", "4::M::25::1::2::extra", "5::::25::1::2",
             "6::\\N::\\N::1::2", "", "7::M:: 25 ::1::2\r"]
    got = [tuple(r)[1:] for r in parse_users(lines(spark, texts)).orderBy("line_id").collect()]
    assert got == [
        (1, "F", 1, 10, 2460), (2, "M", 56, 16, None), (3, "M", 25, None, None), (4, "M", 25, 1, 2),
        (5, "", 25, 1, 2), (6, None, None, 1, 2), (None, None, None, None, None), (7, "M", 25, 1, 2),
    ]
    reasons = {r["line_id"]: r["reason"] for r in dat_rejects(lines(spark, texts), "user_lines", USER_FIELDS).collect()}
    assert reasons == {1: "value", 2: "fields", 3: "fields", 6: "fields"}


def test_one_pattern_settles_clean_lines(spark):
    # made-up lines, some of them malformed, one without text and one repeated
    ratings = {
        "1::2::3::978300760": None, "1::2::3::978300760\r": None, " 1 ::+2::-3::\\N": None, "1::2::3::1999999999": None,
        "1::2::3::2147483647": None, "1::2::3::-2147483648": None, "1::2::3::0000000000000000004": None,
        "1::2::3::2147483648": "value", "1::2::3::4\r\r": "value", "1::2::3::4\n": "value", "\t1::2::3::4": "value", "1::::3::4": "value",
        " \\N::2::3::4": "value", "1:::2::3::4": "value", "1::2::3": "fields", "1::2::3::4::": "fields", "": "fields", "\r": "fields",
    }
    texts = [*ratings, "1::2::3"]
    rows = spark.createDataFrame([*enumerate(texts), (3, "x"), (99, None)], "line_id long, line string")
    rejects = dat_rejects(rows, "rating_lines", RATING_FIELDS)
    want = [(i, ratings[t]) for i, t in enumerate(texts) if ratings[t]] + [(3, "fields")]
    assert sorted((r["line_id"], r["reason"]) for r in rejects.collect()) == sorted(want)
    movies = lines(spark, ["1::Café::Drama", "2::Café: Part 2::Drama", "3::A:::B", "4::A::B::C", "x::A::B", "::::"], binary=True)
    found = dat_rejects(movies, "movie_lines", MOVIE_FIELDS, latin1_text(movies["line"]))
    assert sorted((r["line_id"], r["reason"]) for r in found.collect()) == [(3, "fields"), (4, "value"), (5, "value")]
    # the pattern comes before the checks of single fields
    checks = rejects._jdf.queryExecution().optimizedPlan().toString().split("Filter ")[1]
    assert 0 < checks.find("NOT RLIKE(line#") < checks.find("regexp_replace")


def test_latin1_file_round_trip(spark, scratch):
    path = f"{scratch}/movies.dat"
    with open(path, "wb") as f:
        f.write(("\n".join(MOVIES) + "\n").encode("latin-1"))
    movies = parse_movies(read_dat_lines(spark, path, as_bytes=True))
    names = sorted(r["moviename"] for r in movies.collect())
    assert "Café: Part 2 (1978)" in names and '"Unrated" Tale, The (2000)' in names


def test_genres_count_each_listed_genre_once(spark):
    # made-up movie lines: a repeated genre, an empty piece and a NULL genre list
    movies = parse_movies(lines(spark, ["1::A (1)::Drama|Drama||Comedy", "2::B (2)", "3::C (3)::Drama"], binary=True))
    ratings = parse_ratings(lines(spark, ["1::1::4::1", "1::2::5::2", "2::3::2::3", "2::1::\\N::4"]))
    got = sorted(tuple(r) for r in R.genre_rating_stats(movies, ratings).collect())
    assert got == [("Comedy", 2, 4.0, 1), ("Drama", 3, 3.0, 2)]


def test_latest_rating_rule(spark):
    ratings = parse_ratings(lines(spark, ["1::1::3::\\N", "1::1::4::5", "1::1::2::5", "2::2::1::\\N", "2::2::5::\\N"]))
    got = sorted(tuple(r) for r in R.latest_per_pair(ratings).collect())
    assert got == [(1, 1, 2, 5, 2), (2, 2, 5, None, 4)]

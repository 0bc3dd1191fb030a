"""Reference SQL (DuckDB dialect) for the rating jobs over the raw line tables.

The parse rules are restated here in SQL so that tests compare two independent
readings of the '::' files. Lists are 1-based.
"""


def _int(x: str) -> str:
    return (
        f"CASE WHEN {x} <> '\\N' AND regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({x}, ' ') AS INTEGER) END"
    )


def _text(x: str) -> str:
    return f"CASE WHEN {x} <> '\\N' THEN {x} END"


def _unreadable(x: str) -> str:
    return (
        f"NOT ({x} = '\\N' OR (regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') "
        f"AND TRY_CAST(trim({x}, ' ') AS INTEGER) IS NOT NULL))"
    )


_LATIN1 = (
    "array_to_string(list_transform(range(0, octet_length(line)), lambda i: "
    "chr(CAST(('0x' || substr(hex(line), CAST(2 * i + 1 AS INTEGER), 2)) AS INTEGER))), '')"
)

_PARSE = f"""
u_raw AS (SELECT line_id, string_split(regexp_replace(line, '\\r$', ''), '::') AS f FROM user_lines),
users AS (
    SELECT line_id, {_int('f[1]')} AS userid, {_text('f[2]')} AS sex, {_int('f[3]')} AS age,
           {_int('f[4]')} AS occupation, {_int('f[5]')} AS zipcode
    FROM u_raw
),
m_raw AS (SELECT line_id, string_split(regexp_replace({_LATIN1}, '\\r$', ''), '::') AS f FROM movie_lines),
movies AS (
    SELECT line_id, {_int('f[1]')} AS movieid, {_text('f[2]')} AS moviename, {_text('f[3]')} AS movietype FROM m_raw
),
r_raw AS (SELECT line_id, string_split(regexp_replace(line, '\\r$', ''), '::') AS f FROM rating_lines),
ratings AS (
    SELECT line_id, {_int('f[1]')} AS userid, {_int('f[2]')} AS movieid, {_int('f[3]')} AS rate,
           {_int('f[4]')} AS times
    FROM r_raw
),
joined AS (
    SELECT r.line_id, r.userid, r.movieid, r.rate, r.times, u.sex, u.age, u.occupation, m.moviename
    FROM ratings r JOIN users u ON u.userid = r.userid JOIN movies m ON m.movieid = r.movieid
),
user_ratings AS (
    SELECT r.line_id, r.userid, r.movieid, r.rate, u.sex, u.age, u.occupation
    FROM ratings r JOIN users u ON u.userid = r.userid
),
genres AS (
    SELECT movieid, unnest(list_distinct(list_filter(string_split(movietype, '|'), lambda g: g <> ''))) AS genre
    FROM movies WHERE movieid IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + _PARSE + body


PARSED_USERS_SQL = _with("SELECT line_id, userid, sex, age, occupation, zipcode FROM users")
PARSED_MOVIES_SQL = _with("SELECT line_id, movieid, moviename, movietype FROM movies")
PARSED_RATINGS_SQL = _with("SELECT line_id, userid, movieid, rate, times FROM ratings")

UNCLEAN_LINES_SQL = _with(f"""
SELECT * FROM (
    SELECT 'user_lines' AS table_name, line_id,
           CASE WHEN len(f) <> 5 THEN 'fields'
                WHEN {_unreadable('f[1]')} OR {_unreadable('f[3]')} OR {_unreadable('f[4]')} OR {_unreadable('f[5]')}
                THEN 'value' END AS reason
    FROM u_raw
    UNION ALL
    SELECT 'movie_lines', line_id,
           CASE WHEN len(f) <> 3 THEN 'fields' WHEN {_unreadable('f[1]')} THEN 'value' END
    FROM m_raw
    UNION ALL
    SELECT 'rating_lines', line_id,
           CASE WHEN len(f) <> 4 THEN 'fields'
                WHEN {_unreadable('f[1]')} OR {_unreadable('f[2]')} OR {_unreadable('f[3]')} OR {_unreadable('f[4]')}
                THEN 'value' END
    FROM r_raw
) WHERE reason IS NOT NULL
""")

LOADED_ROW_COUNTS_SQL = """
SELECT 't_user' AS table_name, count(*) AS row_count FROM user_lines
UNION ALL SELECT 't_movie', count(*) FROM movie_lines
UNION ALL SELECT 't_rating', count(*) FROM rating_lines
"""

MOVIE_2116_MEAN_BY_AGE_SQL = _with("""
SELECT age, avg(rate) AS avgrate FROM joined WHERE movieid = 2116 GROUP BY age
""")

MEAN_BY_MOVIE_AND_AGE_SQL = _with("""
SELECT movieid, age, avg(rate) AS avgrate, count(*) AS total FROM joined GROUP BY movieid, age
""")

TITLE_STATS_BY_SEX_SQL = _with("""
SELECT sex, moviename AS name, avg(rate) AS avgrate, count(*) AS total FROM joined GROUP BY sex, moviename
""")

TOP_TITLES_BY_MEN_SQL = _with("""
SELECT sex, moviename AS name, avg(rate) AS avgrate, count(*) AS total
FROM joined WHERE sex = 'M' GROUP BY sex, moviename HAVING count(*) > 50
ORDER BY avgrate DESC NULLS LAST, name ASC NULLS LAST LIMIT 10
""")

TOP_TITLES_PER_AGE_SQL = _with("""
SELECT age, rank, name, avgrate, total FROM (
    SELECT age, moviename AS name, avg(rate) AS avgrate, count(*) AS total,
           CAST(row_number() OVER (PARTITION BY age ORDER BY avg(rate) DESC NULLS LAST, moviename ASC NULLS LAST)
                AS INTEGER) AS rank
    FROM joined GROUP BY age, moviename HAVING count(*) > 50
) WHERE rank <= 10
""")

TITLE_GAP_BY_SEX_SQL = _with("""
, per AS (
    SELECT moviename AS name,
           avg(rate) FILTER (WHERE sex = 'F') AS avg_f, avg(rate) FILTER (WHERE sex = 'M') AS avg_m,
           count(*) FILTER (WHERE sex = 'F') AS total_f, count(*) FILTER (WHERE sex = 'M') AS total_m
    FROM joined WHERE sex IN ('F', 'M') GROUP BY moviename
)
SELECT name, avg_f, avg_m, avg_f - avg_m AS gap, total_f, total_m FROM per WHERE total_f > 50 AND total_m > 50
""")

_MOST_ACTIVE_F = """
SELECT userid, count(*) AS total FROM user_ratings WHERE sex = 'F'
GROUP BY userid ORDER BY total DESC, userid LIMIT 1
"""

MOST_ACTIVE_WOMAN_SQL = _with(_MOST_ACTIVE_F)

_TOP10_ROWS = f"""
, top_user AS ({_MOST_ACTIVE_F}),
picks AS (
    SELECT movieid, rate FROM ratings WHERE userid = (SELECT userid FROM top_user)
    ORDER BY rate DESC NULLS LAST, movieid ASC NULLS LAST LIMIT 10
)
"""

TOP_RATINGS_OF_MOST_ACTIVE_WOMAN_SQL = _with(_TOP10_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, movieid ASC NULLS LAST) AS INTEGER) AS rank, movieid, rate
FROM picks
""")

TOP_REVIEWER_PICKS_SQL = _with(_TOP10_ROWS + """
SELECT DISTINCT movieid FROM picks WHERE movieid IN (SELECT movieid FROM movies)
""")

RATINGS_PER_KNOWN_USER_SQL = _with("""
SELECT userid, count(*) AS total, count(rate) AS rated FROM user_ratings GROUP BY userid
""")

RATINGS_BY_OCCUPATION_SQL = _with("""
SELECT occupation, count(*) AS total, avg(rate) AS avgrate, count(DISTINCT userid) AS raters
FROM user_ratings GROUP BY occupation
""")

SEX_AGE_ROLLUP_SQL = _with("""
SELECT CASE grouping(sex, age) WHEN 0 THEN 'sex_age' WHEN 1 THEN 'sex' ELSE 'all' END AS level,
       sex, age, count(*) AS total, avg(rate) AS avgrate
FROM user_ratings GROUP BY ROLLUP (sex, age)
""")

ORPHAN_RATINGS_SQL = _with("""
SELECT line_id, userid, movieid,
       CASE WHEN NOT ku AND NOT km THEN 'both' WHEN NOT ku THEN 'user' ELSE 'movie' END AS missing
FROM (
    SELECT line_id, userid, movieid,
           userid IN (SELECT userid FROM users WHERE userid IS NOT NULL) AS ku,
           movieid IN (SELECT movieid FROM movies WHERE movieid IS NOT NULL) AS km
    FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL
) WHERE NOT ku OR NOT km
""")

GENRE_STATS_SQL = _with("""
SELECT g.genre, count(*) AS total, avg(r.rate) AS avgrate, count(DISTINCT g.movieid) AS movies
FROM ratings r JOIN genres g ON g.movieid = r.movieid GROUP BY g.genre
""")

USER_GENRE_PROFILE_SQL = _with("""
SELECT r.userid, g.genre, count(*) AS ratings, avg(r.rate) AS avgrate
FROM ratings r JOIN genres g ON g.movieid = r.movieid WHERE r.userid IS NOT NULL GROUP BY 1, 2
""")

WIDE_RATINGS_SQL = _with("""
SELECT r.line_id AS rating_line_id, u.line_id AS user_line_id, m.line_id AS movie_line_id, r.userid, u.sex, u.age, u.occupation, u.zipcode,
       r.movieid, m.moviename, m.movietype, r.rate, r.times,
       CAST(year(make_timestamp(CAST(r.times AS BIGINT) * 1000000)) AS INTEGER) AS year
FROM ratings r JOIN users u ON u.userid = r.userid JOIN movies m ON m.movieid = r.movieid
""")

TOP_MOVIES_PER_GENRE_SQL = _with("""
SELECT genre, rank, movieid, avgrate, total FROM (
    SELECT g.genre, g.movieid, avg(r.rate) AS avgrate, count(*) AS total,
           CAST(row_number() OVER (PARTITION BY g.genre ORDER BY avg(r.rate) DESC NULLS LAST, g.movieid) AS INTEGER) AS rank
    FROM ratings r JOIN genres g ON g.movieid = r.movieid
    GROUP BY g.genre, g.movieid HAVING count(*) > 50
) WHERE rank <= 10
""")

SHARED_TITLES_SQL = _with("""
SELECT moviename AS name, count(DISTINCT movieid) AS ids, list_sort(list_distinct(list(movieid))) AS movieids
FROM movies WHERE moviename IS NOT NULL AND movieid IS NOT NULL
GROUP BY moviename HAVING count(DISTINCT movieid) > 1
""")

MOVIE_STATS_SQL = _with("""
SELECT movieid, count(*) AS ratings, count(rate) AS rated, avg(rate) AS avgrate, count(DISTINCT userid) AS raters
FROM ratings WHERE movieid IS NOT NULL GROUP BY movieid
""")

MOVIE_COUNTS_SQL = _with("""
SELECT movieid, count(*) AS ratings, count(rate) AS rated, CAST(coalesce(sum(rate), 0) AS BIGINT) AS rate_sum, avg(rate) AS avgrate
FROM ratings WHERE movieid IS NOT NULL GROUP BY movieid
""")

RATING_HISTOGRAM_SQL = _with("""
SELECT movieid, rate, count(*) AS ratings FROM ratings WHERE movieid IS NOT NULL GROUP BY movieid, rate
""")

DUPLICATE_PAIRS_SQL = _with("""
SELECT userid, movieid, count(*) AS ratings, count(DISTINCT rate) AS distinct_rates,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL
GROUP BY userid, movieid HAVING count(*) > 1
""")

_TS = "make_timestamp(CAST(times AS BIGINT) * 1000000)"

YEARLY_SQL = _with(f"""
SELECT CAST(year({_TS}) AS INTEGER) AS year, count(*) AS ratings, avg(rate) AS avgrate, count(DISTINCT userid) AS users
FROM ratings WHERE times IS NOT NULL GROUP BY 1
""")

MONTHLY_MOVIE_SQL = _with(f"""
SELECT movieid, CAST(date_trunc('month', {_TS}) AS DATE) AS month, count(*) AS ratings, avg(rate) AS avgrate
FROM ratings WHERE movieid IS NOT NULL AND times IS NOT NULL GROUP BY 1, 2
""")

USER_ACTIVITY_SPAN_SQL = _with("""
SELECT userid, count(*) AS ratings, count(DISTINCT movieid) AS movies,
       make_timestamp(CAST(min(times) AS BIGINT) * 1000000) AS first_time,
       make_timestamp(CAST(max(times) AS BIGINT) * 1000000) AS last_time,
       count(DISTINCT CAST(make_timestamp(CAST(times AS BIGINT) * 1000000) AS DATE)) AS active_days
FROM ratings WHERE userid IS NOT NULL GROUP BY userid
""")

LATEST_PER_PAIR_SQL = _with("""
SELECT userid, movieid, rate, times, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY userid, movieid ORDER BY times DESC NULLS LAST, line_id DESC) AS rn
    FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL
) WHERE rn = 1
""")

CO_RATED_TOP10_SQL = _with("""
, rated AS (
    SELECT DISTINCT userid, movieid FROM ratings
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rate IS NOT NULL
),
pairs AS (
    SELECT a.movieid AS movieid, b.movieid AS other_movieid, count(*) AS co_raters
    FROM rated a JOIN rated b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY 1, 2
)
SELECT movieid, rank, other_movieid, co_raters FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY movieid ORDER BY co_raters DESC, other_movieid) AS INTEGER) AS rank
    FROM pairs
) WHERE rank <= 10
""")

THREE_QUESTIONS_SQL = f"""
SELECT 1 AS question, CAST(age AS VARCHAR) AS answer, avgrate, CAST(NULL AS BIGINT) AS total FROM ({MOVIE_2116_MEAN_BY_AGE_SQL})
UNION ALL SELECT 2, name, avgrate, total FROM ({TOP_TITLES_BY_MEN_SQL})
UNION ALL SELECT 3, CAST(movieid AS VARCHAR), NULL, NULL FROM ({TOP_REVIEWER_PICKS_SQL})
"""

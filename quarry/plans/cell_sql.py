"""Reference SQL (DuckDB dialect) for the cell jobs over ``cell_log``, ``cell_tables`` and ``student_records``.

The history rule is written as an explicit stack walk (a recursive query that
pushes on put and pops on delete), independent of the window formula the Spark
job uses.
"""

_KEY = "table_name, row_key, family, qualifier"

_CHECKED = f"""
changes AS (SELECT DISTINCT seq, batch_id, table_name, row_key, family, qualifier, value, op FROM cell_log),
checked AS (
    SELECT c.*, list_filter([
        CASE WHEN t.table_name IS NULL THEN 'table' END,
        CASE WHEN t.table_name IS NOT NULL AND NOT list_contains(t.families, c.family) THEN 'family' END,
        CASE WHEN t.table_name IS NOT NULL AND c.row_key = '' THEN 'row_key' END,
        CASE WHEN t.table_name IS NOT NULL AND c.op NOT IN ('put', 'delete') THEN 'op' END,
        CASE WHEN t.table_name IS NOT NULL AND c.op = 'put' AND c.value IS NULL THEN 'value' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM changes c LEFT JOIN cell_tables t ON t.table_name = c.table_name
),
bad AS (SELECT DISTINCT batch_id FROM checked WHERE len(reasons) > 0),
accepted AS (SELECT * FROM checked WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY seq DESC) AS rn FROM accepted
    ) WHERE rn = 1
),
current AS (SELECT {_KEY}, value, seq FROM newest WHERE op = 'put')
"""


def _with(body: str) -> str:
    return "WITH " + _CHECKED + body


CURRENT_CELLS_SQL = _with("SELECT * FROM current")

BATCH_REJECTS_SQL = _with("""
SELECT batch_id, count(*) AS changes, count(*) FILTER (WHERE len(reasons) > 0) AS bad_changes,
       list_sort(list_distinct(flatten(list(reasons)))) AS reasons
FROM checked WHERE batch_id IN (SELECT batch_id FROM bad) GROUP BY batch_id
""")

BATCH_APPLY_REPORT_SQL = _with("""
, marked AS (SELECT *, batch_id IN (SELECT batch_id FROM bad) AS is_bad FROM checked),
per AS (
    SELECT table_name,
           count(DISTINCT batch_id) FILTER (WHERE NOT is_bad) AS good_batches,
           count(DISTINCT batch_id) FILTER (WHERE is_bad) AS bad_batches,
           count(DISTINCT seq) FILTER (WHERE NOT is_bad) AS changes
    FROM marked GROUP BY table_name
),
cells AS (SELECT table_name, count(*) AS cells FROM current GROUP BY table_name)
SELECT t.table_name, coalesce(p.good_batches, 0) AS good_batches, coalesce(p.bad_batches, 0) AS bad_batches,
       coalesce(p.changes, 0) AS changes, coalesce(c.cells, 0) AS cells
FROM cell_tables t LEFT JOIN per p ON p.table_name = t.table_name LEFT JOIN cells c ON c.table_name = t.table_name
""")

_HISTORY = "WITH RECURSIVE " + _CHECKED + f"""
, steps AS (
    SELECT {_KEY}, seq, op, value, row_number() OVER (PARTITION BY {_KEY} ORDER BY seq) AS i FROM accepted
),
walk AS (
    SELECT DISTINCT {_KEY}, CAST(0 AS BIGINT) AS i, CAST([] AS STRUCT(v VARCHAR, s BIGINT)[]) AS stack FROM steps
    UNION ALL
    SELECT w.table_name, w.row_key, w.family, w.qualifier, s.i,
           CASE WHEN s.op = 'put' THEN list_append(w.stack, {{'v': s.value, 's': s.seq}})
                WHEN len(w.stack) = 0 THEN w.stack
                ELSE w.stack[1:len(w.stack) - 1] END
    FROM walk w JOIN steps s
      ON s.table_name = w.table_name AND s.row_key = w.row_key AND s.family = w.family
     AND s.qualifier = w.qualifier AND s.i = w.i + 1
),
final AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY i DESC) AS rn FROM walk
    ) WHERE rn = 1
)
"""
CURRENT_CELLS_WITH_HISTORY_SQL = _HISTORY + f"SELECT {_KEY}, stack[len(stack)].v AS value, stack[len(stack)].s AS seq FROM final WHERE len(stack) > 0"

LAST_THREE_VERSIONS_SQL = _HISTORY + f"""
SELECT {_KEY}, CAST(version AS INTEGER) AS version, stack[len(stack) + 1 - version].v AS value, stack[len(stack) + 1 - version].s AS seq
FROM final, range(1, 4) AS versions(version) WHERE version <= len(stack)
"""

STUDENT_ID_LOOKUP_SQL = _with("""
SELECT row_key, qualifier, value FROM current
WHERE table_name = 'campus:students' AND family = 'info' AND qualifier = 'student_id'
  AND row_key IN (SELECT name FROM student_records)
""")

STUDENT_TABLE_SCAN_SQL = _with("""
SELECT row_key, family, qualifier, value FROM current WHERE table_name = 'campus:students'
ORDER BY row_key, family, qualifier
""")

STUDENT_TABLE_RANGE_SQL = _with("""
SELECT row_key, family, qualifier, value FROM current
WHERE table_name = 'campus:students' AND encode(row_key) >= encode('N') AND encode(row_key) < encode('\u00c9')
ORDER BY row_key, family, qualifier
""")

STUDENT_TABLE_WITHOUT_IDS_SQL = _with("""
SELECT row_key, family, qualifier, value FROM current
WHERE table_name = 'campus:students'
  AND NOT (family = 'info' AND qualifier = 'student_id' AND row_key IN (SELECT name FROM student_records))
ORDER BY row_key, family, qualifier
""")

FAMILY_SIZES_SQL = _with("""
SELECT table_name, family, count(*) AS cells, count(DISTINCT row_key) AS rows, CAST(sum(strlen(value)) AS BIGINT) AS value_bytes
FROM current GROUP BY table_name, family
""")

COMPACTED_LOG_SQL = _with(f"""
SELECT {_KEY}, seq, op, CASE WHEN op = 'put' THEN value END AS value FROM newest
""")

STATE_AT_LOWER_MEDIAN_SQL = "WITH " + _CHECKED.replace(
    "newest AS (", "cut AS (SELECT * FROM accepted WHERE seq <= (SELECT seq FROM (SELECT seq, "
    "row_number() OVER (ORDER BY seq) AS rn, count(*) OVER () AS n FROM (SELECT DISTINCT seq FROM cell_log)) "
    "WHERE rn = (n + 1) // 2)),\nnewest AS ("
).replace("FROM accepted\n    ) WHERE rn = 1", "FROM cut\n    ) WHERE rn = 1") + "SELECT * FROM current"

CHANGED_SINCE_LOWER_MEDIAN_SQL = f"""
WITH earlier AS ({STATE_AT_LOWER_MEDIAN_SQL}), later AS ({CURRENT_CELLS_SQL})
SELECT table_name, row_key, family, qualifier,
       CASE WHEN e.seq IS NULL THEN 'added' WHEN l.seq IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.value AS old_value, l.value AS new_value
FROM earlier e FULL JOIN later l USING ({_KEY}) WHERE e.value IS DISTINCT FROM l.value
"""

_STUDENT_CELLS = """
records AS (SELECT DISTINCT name, student_id, class, understanding, programming FROM student_records),
cells AS (
    SELECT name AS row_key, 'info' AS family, 'student_id' AS qualifier, CAST(student_id AS VARCHAR) AS value, student_id
    FROM records WHERE student_id IS NOT NULL
    UNION ALL SELECT name, 'info', 'class', CAST(class AS VARCHAR), student_id FROM records WHERE class IS NOT NULL
    UNION ALL SELECT name, 'score', 'understanding', CAST(understanding AS VARCHAR), student_id
    FROM records WHERE understanding IS NOT NULL
    UNION ALL SELECT name, 'score', 'programming', CAST(programming AS VARCHAR), student_id
    FROM records WHERE programming IS NOT NULL
)
"""

STUDENT_RECORD_CELLS_SQL = "WITH " + _STUDENT_CELLS + """
SELECT row_key, family, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY student_id DESC) AS rn FROM cells
) WHERE rn = 1 ORDER BY row_key, family, qualifier
"""


def _num(q: str) -> str:
    v = f"max(value) FILTER (WHERE family = '{'info' if q in ('student_id', 'class') else 'score'}' AND qualifier = '{q}')"
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END AS {q}"


STUDENT_SCORES_SQL = _with(f"""
SELECT row_key AS name, {_num('student_id')}, {_num('class')}, {_num('understanding')}, {_num('programming')}
FROM current WHERE table_name = 'campus:students' GROUP BY row_key
""")

CLASS_AVERAGES_SQL = """
SELECT class, count(*) AS students, avg(understanding) AS avg_understanding, avg(programming) AS avg_programming
FROM student_records GROUP BY class
"""

NEW_NAMESPACES_SQL = "SELECT DISTINCT namespace, false AS existed FROM cell_tables"
NEW_TABLES_SQL = "SELECT table_name, true AS created FROM cell_tables"
DROPPED_TABLES_SQL = "SELECT table_name, true AS dropped FROM cell_tables"

"""Reference SQL (DuckDB dialect) for the traffic jobs, over the raw ``traffic_log`` table.

Each constant states what a job returns in plain SQL, independently of the
Spark code; tests run both and compare. Lists are 1-based here, so field 1 of
a line (0-based) is ``f[2]``.
"""

_LINES = r"""
parsed AS (
    SELECT line_id, source, received_at, line,
           string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM traffic_log
),
classified AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS up,
           CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS down,
           CASE WHEN regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) <= 9223372036854775
                THEN TRY_CAST(f[1] AS BIGINT) END AS event_ms
    FROM parsed
),
lines AS (
    SELECT *, f[2] AS phone,
           CASE WHEN len(f) < 10 THEN 'short'
                WHEN up IS NULL OR down IS NULL THEN 'rejected'
                ELSE 'valid' END AS status
    FROM classified
),
valid AS (SELECT * FROM lines WHERE status = 'valid'),
unique_valid AS (
    SELECT DISTINCT line_id, phone, up, down, event_ms, f[5] AS host, f[6] AS site_type FROM valid
)
"""


def _with(body: str) -> str:
    return "WITH " + _LINES + body


VALID_RECORDS_SQL = _with("""
SELECT line_id, phone, up, down, up + down AS total FROM valid
""")

REJECTED_LINES_SQL = _with("""
SELECT line_id, line, CASE WHEN up IS NULL THEN 'up' ELSE 'down' END AS bad_field
FROM lines WHERE status = 'rejected'
""")

LINE_QUALITY_PER_SOURCE_SQL = _with("""
SELECT source, count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'short') AS short,
       count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM lines GROUP BY source
""")

PHONE_TOTALS_SQL = _with("""
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM valid GROUP BY phone ORDER BY phone
""")

_WRAP = "(((({x}) % 4294967296 + 4294967296) % 4294967296 + 2147483648) % 4294967296 - 2147483648)"

PHONE_TOTALS_WRAPPED_SQL = _with(f"""
SELECT phone,
       CAST({_WRAP.format(x='sum(up)')} AS BIGINT) AS up,
       CAST({_WRAP.format(x='sum(down)')} AS BIGINT) AS down,
       CAST({_WRAP.format(x='sum(up) + sum(down)')} AS BIGINT) AS total
FROM valid GROUP BY phone ORDER BY phone
""")

OVERFLOW_PHONES_SQL = _with(f"""
SELECT phone, up, down, total,
       CAST({_WRAP.format(x='up')} AS BIGINT) AS up32,
       CAST({_WRAP.format(x='down')} AS BIGINT) AS down32,
       CAST({_WRAP.format(x='total')} AS BIGINT) AS total32
FROM (SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
             CAST(sum(up) + sum(down) AS BIGINT) AS total
      FROM valid GROUP BY phone)
WHERE up NOT BETWEEN -2147483648 AND 2147483647
   OR down NOT BETWEEN -2147483648 AND 2147483647
   OR total NOT BETWEEN -2147483648 AND 2147483647
""")

DEDUP_PHONE_TOTALS_SQL = _with("""
SELECT phone, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM unique_valid GROUP BY phone
""")

TOP_PHONES_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY total DESC, phone) AS INTEGER) AS rank, phone, total, lines
FROM (SELECT phone, count(*) AS lines, CAST(sum(up) + sum(down) AS BIGINT) AS total
      FROM unique_valid GROUP BY phone)
ORDER BY total DESC, phone LIMIT 10
""")

TOTALS_BY_HOST_SQL = _with("""
SELECT host, count(*) AS lines, count(DISTINCT phone) AS phones,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM unique_valid GROUP BY host
""")

TOTALS_BY_SITE_TYPE_SQL = _with("""
, per_type AS (
    SELECT site_type, count(*) AS lines, count(DISTINCT phone) AS phones,
           CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
           CAST(sum(up) + sum(down) AS BIGINT) AS total
    FROM unique_valid GROUP BY site_type
)
SELECT *, CASE WHEN sum(total) OVER () <> 0 THEN total / sum(total) OVER () END AS share FROM per_type
""")

HOURLY_VOLUME_SQL = _with("""
SELECT epoch_ms((event_ms // 3600000) * 3600000) AS hour, count(*) AS lines, count(DISTINCT phone) AS phones,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM unique_valid WHERE event_ms IS NOT NULL GROUP BY 1
""")

DAILY_PHONE_TOTALS_SQL = _with("""
SELECT phone, CAST(epoch_ms(event_ms) AS DATE) AS day, count(*) AS lines,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM unique_valid WHERE event_ms IS NOT NULL GROUP BY 1, 2
""")

PHONE_FIRST_AND_LAST_SQL = _with("""
SELECT phone, epoch_ms(min(event_ms)) AS first_time, epoch_ms(max(event_ms)) AS last_time, count(*) AS lines
FROM unique_valid WHERE event_ms IS NOT NULL GROUP BY phone
""")

USAGE_SPIKES_SQL = f"""
WITH daily AS ({DAILY_PHONE_TOTALS_SQL}),
usual AS (
    SELECT d.phone, d.day, d.total, count(*) AS earlier_days, sum(e.total) AS moved
    FROM daily d JOIN daily e ON e.phone = d.phone AND e.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL
)
SELECT phone, day, total, earlier_days, moved / earlier_days AS usual_total, total / (moved / earlier_days) AS ratio
FROM usual WHERE moved > 0 AND total::HUGEINT * earlier_days > 3 * moved
"""

TYPED_LINES_SQL = _with(r"""
SELECT source, epoch_ms(event_ms) AS event_time, phone, f[3] AS access_point, f[4] AS client_ip, f[5] AS host, f[6] AS site_type,
       CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS up_packets,
       CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS down_packets,
       up, down, regexp_replace(f[11], '\r$', '') AS status
FROM valid
""")

LATE_LINES_SQL = _with("""
SELECT DISTINCT line_id, phone, epoch_ms(event_ms) AS event_time, make_timestamp(epoch_us(received_at)) AS received_at,
       epoch_ms(received_at) - event_ms AS delay_ms
FROM lines
WHERE status <> 'short' AND event_ms IS NOT NULL AND epoch_ms(received_at) - event_ms > 3600000
""")

STATUS_COUNTS_SQL = _with("""
SELECT status, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS rejected
FROM (SELECT DISTINCT line_id, regexp_replace(f[11], '\r$', '') AS status, status = 'valid' AS ok
      FROM lines WHERE status <> 'short')
GROUP BY status
""")

PHONE_SESSIONS_SQL = _with("""
, ordered AS (
    SELECT phone, event_ms, up, down,
           CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY phone ORDER BY event_ms) <= 1800000
                THEN 0 ELSE 1 END AS brk
    FROM unique_valid WHERE event_ms IS NOT NULL
),
numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY phone ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid FROM ordered
)
SELECT phone, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms)) AS session_end, count(*) AS lines,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM numbered GROUP BY phone, sid
""")

RETENTION_SQL = f"""
WITH daily AS ({DAILY_PHONE_TOTALS_SQL}),
firsts AS (SELECT phone, min(day) AS first_day FROM daily GROUP BY phone),
sizes AS (SELECT first_day, count(*) AS new_phones FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, any_value(new_phones) AS new_phones,
       count(*) AS phones, count(*) / any_value(new_phones) AS share
FROM daily JOIN firsts USING (phone) JOIN sizes USING (first_day) GROUP BY 1, 2
"""

ALLOWANCE_REACHED_SQL = _with("""
, used AS (
    SELECT phone, date_trunc('month', epoch_ms(event_ms))::DATE AS month, event_ms,
           sum(up + down) OVER (PARTITION BY phone, month ORDER BY event_ms RANGE UNBOUNDED PRECEDING) AS used,
           sum(up + down) OVER (PARTITION BY phone, month) AS month_total
    FROM unique_valid WHERE event_ms IS NOT NULL
)
SELECT phone, month, epoch_ms(min(event_ms)) AS reached_at, CAST(arg_min(used, event_ms) AS BIGINT) AS used,
       CAST(any_value(month_total) AS BIGINT) AS month_total
FROM used WHERE used >= 1000000 GROUP BY phone, month
""")

PEAK_ONLINE_SQL = f"""
WITH sessions AS (SELECT epoch_ms(session_start) AS a, epoch_ms(session_end) AS b FROM ({PHONE_SESSIONS_SQL})),
instants AS (
    SELECT a AS t FROM sessions
    UNION SELECT unnest(generate_series((a // 3600000 + 1) * 3600000, b, 3600000)) FROM sessions
),
online AS (SELECT t, count(*) AS phones FROM instants JOIN sessions ON t BETWEEN a AND b GROUP BY t)
SELECT epoch_ms(t // 3600000 * 3600000) AS hour, max(phones) AS peak_phones,
       epoch_ms(CAST(arg_max(t, phones * 10000000 - t % 3600000) AS BIGINT)) AS peak_at
FROM online GROUP BY 1
"""

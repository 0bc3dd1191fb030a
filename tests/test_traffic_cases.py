"""Hand-built traffic lines with every edge of the line rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry.operators import traffic as T
from quarry.operators.sessions import gap_sessions
from quarry.plans.traffic_jobs import apply_deliveries, read_traffic_report, write_traffic_report

T0 = dt.datetime(2026, 10, 1, 0, 0)


def line(phone, up, down, fields):
    parts = ["1790000000000", phone, "-", "-", "-", "-", "-", "-", up, down, "200", "z"][:fields]
    return "\t".join(parts)


# (phone, up, down, number of fields, expected class); phone numbers are made up for the test
CASES = [
    ("100", "10", "20", 11, "valid"),
    ("100", "1", "2", 10, "valid"),
    ("200", "+5", "-3", 11, "valid"),
    ("", "4", "4", 11, "valid"),
    ("0400", "1500000000", "0", 11, "valid"),
    ("0400", "1500000000", "0", 12, "valid"),
    ("300", "7", "", 9, "short"),
    ("300", "1", "", 10, "short"),
    ("300", "1", "", 11, "rejected"),
    ("300", "x", "1", 11, "rejected"),
    ("300", " 5", "1", 11, "rejected"),
    ("300", "9223372036854775808", "1", 11, "rejected"),
]


@pytest.fixture()
def log(spark):
    rows = [(i, "gw.log", T0, line(*c[:4])) for i, c in enumerate(CASES)]
    rows.append((len(CASES), "gw.log", T0, ""))
    return spark.createDataFrame(rows, "line_id long, source string, received_at timestamp, line string")


def test_classes(log):
    got = {r["line_id"]: r["status"] for r in T.classify(log).collect()}
    want = {i: c[4] for i, c in enumerate(CASES)}
    want[len(CASES)] = "short"
    assert got == want


def test_report_written_in_byte_order(spark, log, scratch):
    out = f"{scratch}/report"
    write_traffic_report(log, out)
    assert [tuple(r) for r in read_traffic_report(spark, out).collect()] == [
        ("", 4, 4, 8), ("0400", 3000000000, 0, 3000000000), ("100", 11, 22, 33), ("200", 5, -3, 2),
    ]
    lines = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(f"{out}/{p}").read() for p in lines)
    assert text.splitlines()[1] == "0400\t3000000000\t0\t3000000000"
    with pytest.raises(Exception):
        write_traffic_report(log, out)


def test_wrapped_totals(log):
    wrapped = {r["phone"]: tuple(r)[1:] for r in T.wrap_totals(T.phone_totals(log)).collect()}
    assert wrapped["0400"] == (-1294967296, 0, -1294967296)
    assert wrapped["100"] == (11, 22, 33)


def test_rejects_name_the_bad_counter(log):
    got = sorted((r["line_id"], r["bad_field"]) for r in T.rejects(log).collect())
    assert got == [(8, "down"), (9, "up"), (10, "up"), (11, "up")]


def test_valid_short_rejected_add_up(log):
    c = T.classify(log)
    assert c.count() == T.valid_records(log).count() + T.rejects(log).count() + c.filter("status = 'short'").count()


def test_sessions_equal_plain_sessionizing(spark):
    # made-up event times (ms) for two phones, with gaps just under, at and over 30 minutes
    times = [0, 60_000, 1_860_000, 3_660_000, 5_460_001, 5_460_001, 9_000_000, 20_000_000]
    rows = [("a", t, 1, 2) for t in times] + [("b", t * 2, 3, 4) for t in times]
    df = spark.createDataFrame(rows, "phone string, event_ms long, up long, down long")
    got = sorted(
        tuple(r) for r in gap_sessions(df, "phone", "event_ms", ["up", "down"]).collect()
    )
    want = []
    for phone, scale in (("a", 1), ("b", 2)):
        ts = sorted(t * scale for t in times)
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > 1_800_000:
                want.append((phone, start, prev, n, n * (1 if phone == "a" else 3), n * (2 if phone == "a" else 4)))
                start, n = t, 0
            prev = t
            n += 1
        want.append((phone, start, prev, n, n * (1 if phone == "a" else 3), n * (2 if phone == "a" else 4)))
    assert got == sorted(want)


def test_daily_upsert_is_idempotent_and_restartable(spark, scratch):
    # two made-up deliveries; the second re-delivers line 1 and adds line 2
    day1, day2 = dt.datetime(2026, 10, 1, 5), dt.datetime(2026, 10, 2, 5)
    ev = "1790812800000"  # 2026-10-01T00:00:00Z
    rows = [
        (1, "a", day1, "\t".join([ev, "p", "-", "-", "h", "s", "1", "1", "10", "5", "200"])),
        (1, "b", day2, "\t".join([ev, "p", "-", "-", "h", "s", "1", "1", "10", "5", "200"])),
        (2, "b", day2, "\t".join([ev, "p", "-", "-", "h", "s", "1", "1", "1", "1", "200"])),
    ]
    log = spark.createDataFrame(rows, "line_id long, source string, received_at timestamp, line string")
    state = f"{scratch}/daily"
    first = apply_deliveries(spark, log.filter("source = 'a'"), state).collect()
    assert [tuple(r)[2:] for r in first] == [(1, 10, 5, 15)]
    again = apply_deliveries(spark, log, state).collect()
    assert [tuple(r)[2:] for r in again] == [(2, 11, 6, 17)]
    assert [tuple(r) for r in apply_deliveries(spark, log, state).collect()] == [tuple(r) for r in again]


def test_allowance_counts_the_first_time_and_peaks_hold_over_hours(spark):
    # made-up lines: 60 bytes, then 50 in two lines of one moment, then a correction below the allowance, then more in a later hour
    hour = 3_600_000
    rows = [("a", 5, 60, 0), ("a", 9, 20, 0), ("a", 9, 0, 30), ("a", 11, -90, 0), ("a", 2 * hour, 70, 0), ("b", 5, 99, 0), ("c", 7, 90, 0), ("c", hour, 10, 0)]
    lines = spark.createDataFrame(rows, "phone string, event_ms long, up long, down long")
    got = {r.phone: (r.reached_at.timestamp() * 1000, r.used, r.month_total) for r in T.allowance_reached(lines, 100).collect()}
    assert got == {"a": (9, 110, 90), "c": (hour, 100, 100)}
    # made-up sessions: two meet in one instant, one goes on alone through the next hour and ends as a third begins
    sessions = spark.createDataFrame([(10, 50), (50, 2 * hour), (2 * hour, 2 * hour)], "session_start_ms long, session_end_ms long")
    peaks = sorted((r.hour.timestamp() * 1000, r.peak_phones, r.peak_at.timestamp() * 1000) for r in T.peak_online(sessions).collect())
    assert peaks == [(0, 2, 50), (hour, 1, hour), (2 * hour, 2, 2 * hour)]

"""Tables that are loaded, merged or streamed into again and again. All log lines and ratings are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quarry.operators import ratings as R
from quarry.operators import traffic as T
from quarry.plans import rating_jobs, traffic_jobs
from quarry.streaming import sinks, traffic_stream

DAY_MS = 1_790_812_800_000  # 2026-10-01
HOUR = 3_600_000


def line(phone: str, up: int, ms: int = DAY_MS) -> str:
    return "\t".join([str(ms), phone, "ap", "ip", "host", "type", "1", "x", str(up), "5", "200"])


def files_below(folder: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_a_delivery_rewrites_only_the_days_it_touches(spark, scratch):
    def deliver(*rows):
        traffic_jobs.merge_delivery(spark, scratch, spark.createDataFrame(rows, "line_id long, line string"))

    deliver((1, line("a", 1)), (2, line("b", 2, DAY_MS + 24 * HOUR)))
    before = files_below(f"{scratch}/totals")
    deliver((3, line("a", 4, DAY_MS + 24 * HOUR)), (2, line("b", 2, DAY_MS + 24 * HOUR)))
    after = files_below(f"{scratch}/totals")
    first_day = [f for f in before if "day_number=20727" in f]
    assert first_day and all(after.get(f) == before[f] for f in first_day)
    assert not {f for f in before if f not in first_day} & set(after)
    totals = spark.read.parquet(f"{scratch}/totals").select("phone", "day_number", "lines", "up")
    assert sorted(map(tuple, totals.collect())) == [("a", 20727, 1, 1), ("a", 20728, 1, 4), ("b", 20728, 1, 2)]


def test_log_files_load_twice_and_keep_other_folders(spark, scratch):
    folder = Path(scratch, "logs")
    texts = {"d1/gw1.log": [line("a", 1) + "\r", "short\tline", line("b", 2)], "d2/gw 2+é.log": [line("c", 3), line("c", 3).replace("\t3\t", "\tn/a\t")]}
    for name, lines in texts.items():
        (folder / name).parent.mkdir(parents=True)
        (folder / name).write_text("".join(text + "\n" for text in lines), encoding="utf-8", newline="")
    for _ in range(2):
        table = traffic_jobs.load_log_files(spark, str(folder), f"{scratch}/table")
    rows = sorted((r.source, r.phone, r.up, r.up_packets, r.down_packets, r.status) for r in table.collect())
    assert rows == [("d1/gw1.log", "a", 1, 1, None, "200"), ("d1/gw1.log", "b", 2, 1, None, "200"), ("d2/gw 2+é.log", "c", 3, 1, None, "200")]
    assert [(r.source, r.bad_field) for r in spark.read.parquet(f"{scratch}/table/rejects").collect()] == [("d2/gw 2+é.log", "up")]
    more = Path(scratch, "more", "d3")
    more.mkdir(parents=True)
    (more / "x.log").write_text(line("d", 4))
    assert traffic_jobs.load_log_files(spark, str(more.parent), f"{scratch}/table").count() == 4


def test_many_log_files_become_one_table_file_a_folder(spark, scratch):
    for i in range(60):
        path = Path(scratch, "logs", f"d{i % 2}", f"gw{i}.log")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(line("a", i) + "\n")
    table = traffic_jobs.load_log_files(spark, f"{scratch}/logs", f"{scratch}/table")
    assert sorted((r.source, r.up) for r in table.collect()) == sorted((f"d{i % 2}/gw{i}.log", i) for i in range(60))
    assert len(list(Path(scratch, "table", "lines").glob("folder=*/part-*.parquet"))) == 2


def test_spikes_skip_missing_days_and_an_exact_multiple(spark):
    days = [(0, 10), (1, 10), (2, 30), (20, 100), (25, 301), (27, 2**62), (28, 2**61)]
    rows = [("a", datetime(2026, 10, 1).date() + timedelta(d), total) for d, total in days]
    found = T.usage_spikes(spark.createDataFrame(rows, "phone string, day date, total long")).collect()
    assert [(r.day.day, r.earlier_days, r.usual_total) for r in found] == [(26, 1, 100.0), (28, 2, 200.5)]


def test_rating_questions_from_the_wide_table(spark, scratch):
    users = spark.createDataFrame([(1, 1, "M", 25), (2, 2, "F", 30), (3, 2, "F", 30), (4, None, "M", 1)], "line_id long, userid int, sex string, age int")
    users = users.withColumns({"occupation": F.lit(1), "zipcode": F.lit(2)})
    movies = spark.createDataFrame([(1, 5, "A"), (2, 6, "A"), (3, 7, None)], "line_id long, movieid int, moviename string").withColumn("movietype", F.lit("g"))
    rated = [(1, 1, 5, 4, 1_000_000_000), (2, 2, 5, 2, None), (3, 1, 6, 5, 1_100_000_000), (4, 9, 5, 1, 1), (5, 1, 8, 1, 1), (6, 2, 7, None, 1_000_000_000)]
    ratings = spark.createDataFrame(rated, "line_id long, userid int, movieid int, rate int, times int")
    for _ in range(2):
        facts = rating_jobs.build_rating_facts(users, movies, ratings, f"{scratch}/facts")
    assert sorted((r.rating_line_id, r.year or 0) for r in facts.collect()) == [(1, 2001), (2, 0), (2, 0), (3, 2004), (6, 2001), (6, 2001)]
    by_age = facts.filter("movieid = 5").groupBy("age").agg(F.avg("rate"))
    assert sorted(map(tuple, by_age.collect())) == sorted(map(tuple, R.avg_rating_by_age(users, movies, ratings, 5).collect()))
    top = facts.filter("sex = 'M' and moviename is not null").groupBy("moviename").agg(F.avg("rate"), F.count(F.lit(1)))
    assert sorted(map(tuple, top.collect())) == [("A", 4.5, 2)] == [(r.name, r.avgrate, r.total) for r in R.top_rated_movies(users, movies, ratings, "M", 1, 10).collect()]


def test_the_wide_table_is_split_by_year_without_sorting_it_first(spark, scratch, monkeypatch):
    open_files, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def watched(writer, path):
        seen.append(int(spark.conf.get(open_files)))  # at 0, every task sorts its rows before it writes any
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before, years = spark.conf.get(open_files), rating_jobs.YEARS_AT_ONCE + 8
    users = spark.createDataFrame([(1, 1, "M", 25, 1, 2)], "line_id long, userid int, sex string, age int, occupation int, zipcode int")
    movies = spark.createDataFrame([(1, 5, "A", "g")], "line_id long, movieid int, moviename string, movietype string")
    ratings = spark.range(years * 3).selectExpr("id as line_id", "1 as userid", "5 as movieid", "3 as rate", f"cast(id % {years} * 31557600 + 86400 as int) as times")
    facts = rating_jobs.build_rating_facts(users, movies, ratings.coalesce(1), f"{scratch}/facts")
    assert min(seen) > 0 and spark.conf.get(open_files) == before
    assert sorted((r.year, r.rating_line_id) for r in facts.collect()) == sorted((1970 + i % years, i) for i in range(years * 3))


def test_keyed_parts_give_the_newest_row_and_repeat_safely(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "FULL_EVERY", 3)
    schema, want = "k string, n long", {}
    write = sinks.upsert_keys(scratch, schema, ["k"])
    for epoch in range(8):
        rows = {f"k{epoch % 4}": epoch, "k9": epoch * 10}
        want |= rows
        for _ in range(2 if epoch in (3, 4) else 1):
            write(spark.createDataFrame(list(rows.items()), schema), epoch)
        assert {r.k: r.n for r in sinks.keyed_rows(spark, scratch, schema, ["k"]).collect()} == want


def test_each_window_is_written_once_and_open_ones_are_shown(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    hours = [[0, 0, 1], [4, 0, 5], [5, 9]]
    for part, events in enumerate(hours):
        rows = [(part * 10 + i, "s", datetime(2026, 10, 1), line("a", 1, DAY_MS + h * HOUR)) for i, h in enumerate(events)]
        spark.createDataFrame(rows, traffic_stream.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = traffic_stream.run_hourly_windows(spark, landing, state)
    closed = spark.read.parquet(f"{state}/closed").collect()
    assert sorted((r.window_start.hour, r.lines) for r in closed) == [(0, 3), (1, 1), (4, 1), (5, 2)]
    assert sorted((r.window_start.hour, r.lines) for r in found.collect()) == [(0, 3), (1, 1), (4, 1), (5, 2), (9, 1)]

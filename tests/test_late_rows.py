"""Rows that come late, twice, or with awkward values. All log lines and changes are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from quarry.plans import rating_jobs, traffic_jobs
from quarry.plans.cell_store import CellStore
from quarry.streaming import cell_stream

DAY_MS = 1_790_812_800_000  # 2026-10-01


def line(phone: str, up: object, ms: int = DAY_MS) -> str:
    return "\t".join([str(ms), phone, "ap", "ip", "host", "type", "1", "1", str(up), "5", "200"])


def log(spark, *rows):
    received = datetime(2026, 10, 1, 12)
    return spark.createDataFrame([(i, received, text) for i, text in rows], "line_id long, received_at timestamp, line string")


def test_a_merged_day_takes_later_lines(spark, scratch):
    first, second = (1, line("a", 10)), (2, line("a", 20))
    traffic_jobs.apply_deliveries(spark, log(spark, first), scratch)
    for _ in range(2):
        table = traffic_jobs.apply_deliveries(spark, log(spark, first, second), scratch)
        assert [(r.phone, r.lines, r.up) for r in table.collect()] == [("a", 2, 30)]


def test_a_grown_rating_file_is_merged_again(spark, scratch):
    rows = [(1, "f", "1::5::3::100"), (2, "f", "1::5::4::200")]
    for n in (1, 2, 1):
        given = spark.createDataFrame(rows[:n], "line_id long, file string, line string")
        table = rating_jobs.latest_rating_table(spark, given, scratch)
    assert [(r.userid, r.rate) for r in table.collect()] == [(1, 4)]


def test_two_flushes_decide_both_batches(spark, scratch):
    tables = spark.createDataFrame([("n:t", ["f"])], "table_name string, families array<string>")
    state = cell_stream.CellStreamState(spark, scratch, tables)
    for seq in (1, 2):
        state.step(spark.createDataFrame([(seq, seq, "n:t", f"row{seq}", "f", "q", "v", "put")], cell_stream.CHANGE_SCHEMA), f"step-{seq}")
        assert cell_stream.flush(state).count() == seq


def test_a_cell_batch_is_read_once_and_older_cells_stay(spark, scratch, monkeypatch):
    monkeypatch.setattr(cell_stream, "FULL_EVERY", 2)
    tables = spark.createDataFrame([("n:t", ["f"])], "table_name string, families array<string>")
    state = cell_stream.CellStreamState(spark, scratch, tables)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for seq in range(5):
        row = (seq, seq, "n:t", f"row{seq % 3}", "f", "q", f"v{seq}", "delete" if seq == 3 else "put")
        arrived = spark.createDataFrame([row], cell_stream.CHANGE_SCHEMA).mapInArrow(counted, cell_stream.CHANGE_SCHEMA)
        state.step(arrived, f"step-{seq}")
    assert read.value == 5
    assert {r.row_key: r.value for r in cell_stream.flush(state).collect()} == {"row1": "v4", "row2": "v2"}


def test_reports_with_a_return_in_a_phone_and_huge_sums(spark, scratch):
    rows = log(spark, *[(i, line("7\r8", 2**62 + 1)) for i in range(4)])
    traffic_jobs.write_traffic_report(rows, f"{scratch}/report", wrap32=True)
    assert [tuple(r) for r in traffic_jobs.read_traffic_report(spark, f"{scratch}/report").collect()] == [("7\r8", 4, 20, 24)]


def test_times_past_the_year_9999_count(spark):
    from quarry.operators import traffic as T

    rows = log(spark, (1, line("a", 1)), (2, line("a", 1, 300_000_000_000_000)))
    assert T.unique_valid_lines(rows, event_time=True).count() == 2


def test_an_undeclared_family_is_refused(spark, scratch):
    store = CellStore(spark, scratch, prefix=f"late_{abs(hash(scratch))}_")
    store.create_table("n:t", ["f"])
    change = spark.createDataFrame([(1, 1, "r", "meta", "q", "v", "put")], "seq long, batch_id long, row_key string, family string, qualifier string, value string, op string")
    with pytest.raises(ValueError):
        store.append("n:t", change)
    assert store.log("n:t").count() == 0


def test_a_filter_on_parsed_fields_splits_each_line_once(spark, scratch):
    from quarry.operators import traffic as T

    log(spark, (1, line("a", 1)), (2, "short"), (3, line("b", "x"))).write.parquet(f"{scratch}/log")
    valid = T.classify(spark.read.parquet(f"{scratch}/log"), fields={"first": 0}).filter("status = 'valid' and first is not null")
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [r.line_id for r in valid.collect()] == [1]

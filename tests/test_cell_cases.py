"""Cell change sequences, catalog behaviour and the student records loader."""

from __future__ import annotations

import itertools
import random
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.plans.cell_jobs import (
    QUARANTINE_SCHEMA, STUDENTS, apply_change_log, cell_table_create, compact_log, create_cell_tables, delete_cells, load_records, namespace_create,
)
from quarry.plans.cell_store import CellStore
from quarry.plans.versioned import VersionedTable

CHANGE = "seq long, batch_id long, table_name string, row_key string, family string, qualifier string, value string, op string"


def changes_for(spark, seqs):
    rows = []
    for cell, ops in enumerate(seqs):
        for i, op in enumerate(ops):
            kind, _, value = op.partition(" ")
            rows.append((cell * 100 + i, cell, "ns:t", f"r{cell}", "f", "q", value or None, kind))
    return spark.createDataFrame(rows, CHANGE)


def stack_model(ops):
    stack = []
    for op in ops:
        kind, _, value = op.partition(" ")
        if kind == "put":
            stack.append(value)
        elif stack:
            stack.pop()
    return stack[-1] if stack else None


def newest_model(ops):
    kind, _, value = ops[-1].partition(" ")
    return value if kind == "put" else None


SEQUENCES = [
    ["put a", "put b"], ["put a", "delete"], ["put a", "put b", "delete"], ["put a", "put b", "delete", "delete"],
    ["delete", "put a"], ["put a", "delete", "put b"],
]


def resolve(df):
    return {int(r["row_key"][1:]): r["value"] for r in df.collect()}


def test_documented_sequences(spark):
    df = changes_for(spark, SEQUENCES)
    assert resolve(C.current_cells(df)) == {i: v for i, s in enumerate(SEQUENCES) if (v := newest_model(s))}
    assert resolve(C.current_cells_with_history(df)) == {i: v for i, s in enumerate(SEQUENCES) if (v := stack_model(s))}


def test_history_matches_stack_model_on_all_short_sequences(spark):
    seqs = []
    for n in range(1, 6):
        for pattern in itertools.product(["put", "delete"], repeat=n):
            seqs.append([f"put v{i}" if p == "put" else "delete" for i, p in enumerate(pattern)])
    df = changes_for(spark, seqs)
    assert resolve(C.current_cells_with_history(df)) == {i: v for i, s in enumerate(seqs) if (v := stack_model(s))}


def test_versions_of_a_busy_cell_match_a_stack_in_runs_of_any_length(spark):
    rng = random.Random(4)
    seqs = [["put" if rng.random() < share else "delete" for _ in range(n)] for share, n in ((0.6, 3000), (0.5, 60), (0.3, 60), (0.9, 40), (1, 5), (0, 5))]
    rows = [(i * 10_000 + j, 0, "ns:t", f"r{i}", "f", "q", f"v{j}" if op == "put" else None, op) for i, ops in enumerate(seqs) for j, op in enumerate(ops)]
    want = set()
    for i, ops in enumerate(seqs):
        stack = []
        for j, op in enumerate(ops):
            stack = [*stack, j] if op == "put" else stack[:-1]
        want |= {(f"r{i}", version, f"v{j}", i * 10_000 + j) for version, j in enumerate(reversed(stack[-4:]), 1)}
    df = spark.createDataFrame(rows, CHANGE)
    for length in (3, 50, 1_000_000):
        found = C.cell_versions(df, 4, length).select("row_key", "version", "value", "seq")
        assert {tuple(r) for r in found.collect()} == want


def test_differences_lead_from_one_state_to_the_other(spark):
    df = changes_for(spark, [["put a", "put b"], ["put a", "delete"], ["delete", "put a"], ["put a", "put a"], ["put a", "put b", "delete", "put a"]])
    df = df.withColumn("seq", F.col("seq") % 100)
    for a, b in itertools.product(range(-1, 4), repeat=2):
        before, after = (resolve(C.current_cells(df.filter(F.col("seq") <= s))) for s in (a, b))
        rows = C.changes_between(df, a, b).collect()
        assert all((r.change == "added") == (r.old_value is None) and (r.change == "removed") == (r.new_value is None) for r in rows)
        assert before | {int(r.row_key[1:]): r.new_value for r in rows} == {i: after.get(i) for i in before | after}
        assert len(rows) == sum(before.get(i) != after.get(i) for i in before | after)


def test_deleted_cells_stay_away_and_scans_skip_files(spark, scratch):
    s = store(spark, scratch)
    s.create_table("ns:t", ["f"])
    rows = [(i, 0, f"k{i % 500:03}", "f", "q", f"v{i}", "put") for i in range(1000)]
    s.append("ns:t", spark.createDataFrame(rows, "seq long, batch_id long, row_key string, family string, qualifier string, value string, op string"))
    cells = spark.createDataFrame([("k001", "f", "q"), ("k001", "f", "q"), ("k499", "f", "q"), ("none", "f", "q")], "row_key string, family string, qualifier string")
    left = delete_cells(s, "ns:t", cells)
    assert [r.row_key for r in left.collect()] == [f"k{i:03}" for i in range(500) if i not in (1, 499)]
    changes = s.log("ns:t").count()
    assert changes == 1002
    s.delete("ns:t", cells)
    assert s.log("ns:t").count() == changes
    found = s.scan("ns:t", "k0005", "k003")
    assert [(r.row_key, r.value) for r in found.collect()] == [("k002", "v502")]
    assert [s.scan("ns:t", *bounds).count() for bounds in ((None, ""), ("k490", None), ("k003", "k003"), ("k4", "k3"))] == [498, 9, 0, 0]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(row_key,k0005)" in plan and "LessThan(row_key,k003)" in plan


def store(spark, scratch):
    return CellStore(spark, scratch, prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_create_twice_keeps_data_and_drop_missing_fails(spark, scratch):
    s = store(spark, scratch)
    tables = spark.createDataFrame([("ns:t", ["f"], "ns")], "table_name string, families array<string>, namespace string")
    assert [r["created"] for r in create_cell_tables(s, tables).collect()] == [True]
    s.append("ns:t", changes_for(spark, [["put a"]]).drop("table_name"))
    assert [r["created"] for r in create_cell_tables(s, tables).collect()] == [False]
    assert s.log("ns:t").count() == 1
    assert s.families("ns:t") == ["f"]
    s.drop_tables(["ns:t"])
    with pytest.raises(LookupError, match="ns:t"):
        s.drop_tables(["ns:t"])


def test_bad_batch_changes_nothing(spark, scratch):
    s = store(spark, scratch)
    tables = spark.createDataFrame([("ns:t", ["f"], "ns")], "table_name string, families array<string>, namespace string")
    # made-up batch 7 names an undeclared family, batch 8 is clean
    log = spark.createDataFrame(
        [(1, 7, "ns:t", "r", "f", "q", "a", "put"), (2, 7, "ns:t", "r", "meta", "q", "b", "put"),
         (3, 8, "ns:t", "r", "f", "q2", "c", "put"), (3, 8, "ns:t", "r", "f", "q2", "c", "put")],
        CHANGE,
    )
    report = [tuple(r) for r in apply_change_log(s, log, tables).collect()]
    assert report == [("ns:t", 1, 1, 1, 1)]
    assert [r["value"] for r in s.log("ns:t").collect()] == ["c"]
    again = [tuple(r) for r in apply_change_log(s, log, tables).collect()]
    assert again == report and s.log("ns:t").count() == 1
    kept = VersionedTable(spark, f"{s.root}/quarantine", QUARANTINE_SCHEMA).current()
    assert sorted((r["seq"], r["reasons"]) for r in kept.collect()) == [(1, []), (2, ["family"])]


def test_second_run_on_one_store_finds_everything(spark, scratch, sf_small):
    s = store(spark, scratch)
    assert {r["existed"] for r in namespace_create(spark, sf_small, s).collect()} == {False}
    assert {r["existed"] for r in namespace_create(spark, sf_small, s).collect()} == {True}
    assert {r["created"] for r in cell_table_create(spark, sf_small, s).collect()} == {True}
    assert {r["created"] for r in cell_table_create(spark, sf_small, s).collect()} == {False}


def test_compacting_twice_changes_nothing(spark, scratch):
    once = compact_log(spark, changes_for(spark, [["put a", "put b"], ["put a", "delete"]]), scratch)
    rows = sorted((r["row_key"], r["seq"], r["op"], r["value"]) for r in once.collect())
    assert rows == [("r0", 1, "put", "b"), ("r1", 101, "delete", None)]
    assert sorted((r["row_key"], r["seq"], r["op"], r["value"]) for r in compact_log(spark, once, scratch).collect()) == rows


def test_student_records_scan(spark, scratch):
    s = store(spark, scratch)
    # records made up for this test: a name that comes twice, missing scores, and names outside ASCII
    rows = [("noor", 901, 4, 51, 52), ("Çelik", 902, None, 0, 100), ("ada b.", 903, 5, None, 33), ("noor", 904, None, 17, None), ("學生", 905, 4, 99, 1)]
    records = spark.createDataFrame(rows, "name string, student_id long, class long, understanding long, programming long")
    load_records(s, records)
    scan = [tuple(r) for r in C.scan(C.current_cells(s.log(STUDENTS).select(*C.CHANGE_COLS)), STUDENTS).collect()]
    assert list(dict.fromkeys(r[0] for r in scan)) == ["ada b.", "noor", "Çelik", "學生"]
    assert [(r[1], r[2]) for r in scan if r[0] == "noor"] == [("info", "class"), ("info", "student_id"), ("score", "programming"), ("score", "understanding")]
    noor = {r[2]: r[3] for r in scan if r[0] == "noor"}
    assert noor == {"class": "4", "student_id": "904", "understanding": "17", "programming": "52"}
    load_records(s, records)
    again = [tuple(r) for r in C.scan(C.current_cells(s.log(STUDENTS).select(*C.CHANGE_COLS)), STUDENTS).collect()]
    assert again == scan

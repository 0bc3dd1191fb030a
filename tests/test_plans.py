"""Plan shape: no Python evaluation in the SQL-expressible jobs, top-k without a global sort."""

from __future__ import annotations

from quarry.plans import rating_jobs, traffic_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_traffic_totals_stay_in_the_jvm(spark, sf_small):
    text = plan(traffic_jobs.traffic_totals_dedup(spark, sf_small))
    assert "Python" not in text and "ArrowEval" not in text
    assert "HashAggregate" in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan(traffic_jobs.traffic_totals_dedup(spark, sf_small))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text


def test_top_k_uses_bounded_sort(spark, sf_small):
    text = plan(rating_jobs.top_rated_movies(spark, sf_small))
    assert "TakeOrderedAndProject" in text

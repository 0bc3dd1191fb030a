"""quarry: Spark-native batch and streaming jobs for three kinds of data work.

* traffic: raw tab-separated gateway logs to per-phone, per-host, per-hour and
  per-session byte totals (``quarry.operators.traffic``).
* ratings: ``::``-delimited user, movie and rating files to typed tables and
  demographic / top-k / co-rating questions (``quarry.operators.ratings``).
* cells: a wide-column cell store kept as a Parquet change log, with batch
  validation, newest-wins resolution, history, compaction and scans
  (``quarry.operators.cells``).

Every job is expressed with the DataFrame API so Catalyst can prune columns,
push filters into the Parquet scan and plan partial aggregation; Python only
runs where a job needs per-block numeric work (``quarry.operators.cooccurrence``).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

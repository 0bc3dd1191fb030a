"""UTC calendar arithmetic on epoch numbers.

Days and hours are computed from the epoch value itself rather than through
the session time zone, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# The last epoch millisecond that a TIMESTAMP, which counts microseconds in 64 bits, can hold.
LAST_TIMESTAMP_MS = 9_223_372_036_854_775


def epoch_ms_from_digits(text: Column) -> Column:
    """Epoch milliseconds from a field of ASCII digits only; NULL for anything else."""
    ms = F.regexp_extract(text, r"\A([0-9]+)\z", 1).try_cast("long")
    return F.when(ms <= F.lit(LAST_TIMESTAMP_MS), ms)


def utc_hour_from_ms(ms: Column) -> Column:
    """TIMESTAMP of the UTC hour that contains ``ms``."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_day_from_ms(ms: Column) -> Column:
    """DATE of the UTC calendar day that contains ``ms``."""
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_from_seconds(seconds: Column) -> Column:
    """DATE of the UTC calendar day of an epoch-second value."""
    s = seconds.cast("long")
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(86_400))) / F.lit(86_400)).cast("int"))


def ms_from_timestamp(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (fractions of a millisecond are dropped)."""
    return F.unix_millis(ts)


def utc_day_from_timestamp(ts: Column) -> Column:
    """UTC calendar day of a TIMESTAMP, independent of the session time zone."""
    return utc_day_from_ms(F.unix_millis(ts))

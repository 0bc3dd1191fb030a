"""Column expressions shared by the jobs: strict number parsing and UTC time arithmetic."""

from quarry.functions.numbers import strict_long, trimmed_int, wrap_int32
from quarry.functions.timecols import (
    epoch_ms_from_digits,
    utc_day_from_ms,
    utc_hour_from_ms,
    utc_day_from_seconds,
    ms_from_timestamp,
    utc_day_from_timestamp,
)

__all__ = [
    "strict_long",
    "trimmed_int",
    "wrap_int32",
    "epoch_ms_from_digits",
    "utc_day_from_ms",
    "utc_hour_from_ms",
    "utc_day_from_seconds",
    "ms_from_timestamp",
    "utc_day_from_timestamp",
]

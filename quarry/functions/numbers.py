"""Strict integer parsing that stays inside whole-stage codegen.

Spark's plain cast trims blanks and tolerates some decimal text, so every
parse is guarded by a pattern first; ``try_cast`` then turns out-of-range
values into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_GROUP = r"\A([+-]?[0-9]+)\z"
_SPACED_INT_GROUP = r"\A *([+-]?[0-9]+) *\z"

# Each parser refers to its input exactly once: when Catalyst pushes a filter
# on a parsed column below the projection, it inlines the expression, and an
# input used twice would double the inlined work at every level. A text that
# does not match extracts as '', which ``try_cast`` turns into NULL.


def strict_long(text: Column) -> Column:
    """BIGINT if ``text`` is exactly a signed decimal that fits 64 bits, else NULL."""
    return F.regexp_extract(text, _INT_GROUP, 1).try_cast("long")


def trimmed_int(text: Column) -> Column:
    """INT from a field with surrounding spaces removed; NULL unless sign + digits in 32-bit range.

    Only the space character counts as surrounding space, not tabs or other blanks.
    """
    return F.regexp_extract(text, _SPACED_INT_GROUP, 1).try_cast("int")


def wrap_int32(value: Column) -> Column:
    """The value congruent to ``value`` modulo 2^32 in the signed 32-bit range, as BIGINT."""
    return F.shiftright(F.shiftleft(value.cast("long"), 32), 32)

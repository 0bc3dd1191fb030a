"""Gateway traffic logs: line classification and per-key byte totals.

A log row carries a raw tab-separated ``line``. Trailing empty fields are
discarded; a line with fewer than 10 fields left is *short*. Field 1 is the
phone (exact text), fields 8 and 9 the up and down byte counters. A counter is
readable when it is an optional sign and ASCII digits that fit 64 bits. A line
that is not short is *valid* when both counters read, otherwise *rejected*.

All functions are DataFrame to DataFrame and stay in built-in expressions, so
the parse, filter and partial aggregation run in one codegen stage before the
single shuffle on the grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import strict_long, wrap_int32
from quarry.functions.timecols import (
    MS_PER_HOUR,
    epoch_ms_from_digits,
    ms_from_timestamp,
    utc_day_from_ms,
    utc_hour_from_ms,
)

MIN_FIELDS = 10
PHONE, HOST, SITE_TYPE, UP, DOWN, STATUS = 1, 4, 5, 8, 9, 10
INT32_MIN, INT32_MAX = -2_147_483_648, 2_147_483_647


def line_fields(line: Column) -> Column:
    """Fields of a line split at every tab, trailing empty fields discarded."""
    return F.split(F.regexp_replace(line, "\t+\\z", ""), "\t", -1)


def classify(log: DataFrame, keep: tuple[str, ...] = ("line_id",), fields: dict[str, int] | None = None) -> DataFrame:
    """Columns ``keep`` + phone, up, down, status ('valid' | 'short' | 'rejected') + named ``fields``.

    ``fields`` maps output names to zero-based field positions (NULL when absent).
    """
    # Spark does not move filters below an explode, where each use of a field would split the line again.
    parts = log.select(*keep, F.explode(F.array(line_fields(F.col("line")))).alias("_f"))
    f = F.col("_f")
    up = strict_long(F.get(f, UP))
    down = strict_long(F.get(f, DOWN))
    status = (
        F.when(F.size(f) < MIN_FIELDS, F.lit("short"))
        .when(up.isNull() | down.isNull(), F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
    extra = [F.get(f, pos).alias(name) for name, pos in (fields or {}).items()]
    return parts.select(
        *keep,
        F.get(f, PHONE).alias("phone"),
        up.alias("up"),
        down.alias("down"),
        status.alias("status"),
        *extra,
    )


def valid_records(log: DataFrame) -> DataFrame:
    """One row per valid log row, copies included: line_id, phone, up, down, total."""
    return (
        classify(log)
        .filter(F.col("status") == "valid")
        .select("line_id", "phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    )


def rejects(log: DataFrame, name: str = "line_id") -> DataFrame:
    """Rejected rows, copies included: the column ``name``, line, bad_field ('up' if the up counter fails)."""
    parts = log.select(name, "line", line_fields(F.col("line")).alias("_f"))
    f = F.col("_f")
    up = strict_long(F.get(f, UP))
    down = strict_long(F.get(f, DOWN))
    return parts.filter((F.size(f) >= MIN_FIELDS) & (up.isNull() | down.isNull())).select(
        name, "line", F.when(up.isNull(), F.lit("up")).otherwise(F.lit("down")).alias("bad_field")
    )


def line_quality(log: DataFrame) -> DataFrame:
    """Per source: lines, distinct_lines, valid, short, rejected (copies counted)."""
    c = classify(log, keep=("line_id", "source"))
    return c.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("status") == "short", 1)).alias("short"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
    )


def phone_totals(log: DataFrame) -> DataFrame:
    """Exact 64-bit per-phone sums over valid rows, copies counted again: phone, up, down, total."""
    sums = (
        classify(log)
        .filter(F.col("status") == "valid")
        .groupBy("phone")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    )
    return sums.select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def wrapped_phone_totals(log: DataFrame) -> DataFrame:
    """Per-phone sums in signed 32-bit arithmetic. Every value is wrapped before it is added, so no sum overflows 64 bits."""
    valid = classify(log).filter(F.col("status") == "valid")
    sums = valid.groupBy("phone").agg(F.sum(wrap_int32(F.col("up"))).alias("up"), F.sum(wrap_int32(F.col("down"))).alias("down"))
    return wrap_totals(sums)


def wrap_totals(totals: DataFrame) -> DataFrame:
    """The per-phone totals with every sum wrapped to signed 32 bits (total wraps up + down)."""
    up32, down32 = wrap_int32(F.col("up")), wrap_int32(F.col("down"))
    return totals.select("phone", up32.alias("up"), down32.alias("down"), wrap_int32(up32 + down32).alias("total"))


def overflow_phones(totals: DataFrame) -> DataFrame:
    """Phones whose exact up, down or total leaves the 32-bit range, with wrapped values beside."""

    def outside(c: str) -> Column:
        return (F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX)

    up32, down32 = wrap_int32(F.col("up")), wrap_int32(F.col("down"))
    return totals.filter(outside("up") | outside("down") | outside("total")).select(
        "phone", "up", "down", "total",
        up32.alias("up32"), down32.alias("down32"), wrap_int32(up32 + down32).alias("total32"),
    )


def unique_valid_lines(log: DataFrame, fields: dict[str, int] | None = None, event_time: bool = False) -> DataFrame:
    """Valid lines, each line_id once: line_id, phone, up, down (+ fields, + event_ms).

    Copies of a line are identical, so a hash ``distinct`` over the projected
    columns equals keeping one row per line_id and stays a hash aggregate.
    ``event_time=True`` adds ``event_ms`` from field 0 and drops lines where it
    is not ASCII digits.
    """
    wanted = dict(fields or {})
    if event_time:
        wanted["_t0"] = 0
    c = classify(log, fields=wanted).filter(F.col("status") == "valid")
    cols = ["line_id", "phone", "up", "down", *(fields or {}).keys()]
    if event_time:
        c = c.withColumn("event_ms", epoch_ms_from_digits(F.col("_t0"))).filter(F.col("event_ms").isNotNull())
        cols.append("event_ms")
    return c.select(*cols).distinct()


def _sums(*keys: str, phones: bool = True) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("lines")]
    if phones:
        aggs.append(F.count_distinct("phone").alias("phones"))
    aggs += [F.sum("up").alias("up"), F.sum("down").alias("down")]
    return aggs


def dedup_phone_totals(log: DataFrame) -> DataFrame:
    """Per phone over distinct valid line_ids: phone, lines, up, down, total."""
    g = unique_valid_lines(log).groupBy("phone").agg(*_sums(phones=False))
    return g.select("phone", "lines", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def top_phones(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k phones with the largest total (ties by phone bytes): rank, phone, total, lines."""
    order = [F.col("total").desc(), F.col("phone").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "phone", "total", "lines"
    )


def totals_by_field(log: DataFrame, name: str, position: int) -> DataFrame:
    """Per value of one line field over distinct valid lines: lines, phones, up, down, total."""
    g = unique_valid_lines(log, fields={name: position}).groupBy(name).agg(*_sums())
    return g.select(name, "lines", "phones", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def totals_with_share(by_key: DataFrame) -> DataFrame:
    """Adds share = total / grand total (NULL when the grand total is 0).

    The grand total is a scalar subquery, so no row is funnelled into one task.
    """
    grand = by_key.agg(F.sum("total").alias("g")).scalar()
    return by_key.withColumn("share", F.when(grand != 0, F.col("total").cast("double") / grand))


def hourly_volume(log: DataFrame) -> DataFrame:
    """Per UTC hour of event time over distinct valid lines: hour, lines, phones, up, down, total."""
    lines = unique_valid_lines(log, event_time=True).withColumn("hour", utc_hour_from_ms(F.col("event_ms")))
    g = lines.groupBy("hour").agg(*_sums())
    return g.select("hour", "lines", "phones", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def daily_phone_totals(lines: DataFrame) -> DataFrame:
    """Per (phone, UTC day) over distinct valid lines with event_ms: lines, up, down, total."""
    g = lines.withColumn("day", utc_day_from_ms(F.col("event_ms"))).groupBy("phone", "day").agg(*_sums(phones=False))
    return g.select("phone", "day", "lines", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def usage_spikes(daily: DataFrame, days: int = 7, factor: int = 3) -> DataFrame:
    """Days on which a phone moved more than ``factor`` times its usual total, from rows of :func:`daily_phone_totals`.

    (phone, day, total, earlier_days, usual_total, ratio). Usual is the mean over the phone's rows of the ``days`` calendar days
    before; days without a row are skipped. Totals are compared as whole numbers, so an exact multiple is no spike.
    """
    number = F.unix_date("day")
    earlier = Window.partitionBy("phone").orderBy(number).rangeBetween(-days, -1)
    seen = daily.select("phone", "day", "total", F.count(F.lit(1)).over(earlier).alias("earlier_days"), F.sum(F.col("total").cast("decimal(28,0)")).over(earlier).alias("moved"))
    spikes = seen.filter((F.col("moved") > 0) & (F.col("total").cast("decimal(28,0)") * F.col("earlier_days") > F.col("moved") * factor))
    usual = F.col("moved").cast("double") / F.col("earlier_days")
    return spikes.select("phone", "day", "total", "earlier_days", usual.alias("usual_total"), (F.col("total") / usual).alias("ratio"))


def first_and_last_seen(lines: DataFrame) -> DataFrame:
    """Per phone the first and last event time and the number of lines, from distinct valid lines with event_ms."""
    g = lines.groupBy("phone").agg(F.min("event_ms").alias("a"), F.max("event_ms").alias("b"), F.count(F.lit(1)).alias("lines"))
    return g.select("phone", F.timestamp_millis("a").alias("first_time"), F.timestamp_millis("b").alias("last_time"), "lines")


def retention(daily: DataFrame) -> DataFrame:
    """How many of the phones first seen on a day are active again later, from rows of (phone, day).

    (first_day, days_later, new_phones, phones, share). ``days_later`` is 0 for the first day itself; days without any of its phones have no row.
    """
    first = F.min("day").over(Window.partitionBy("phone"))
    active = daily.select("phone", "day").distinct().withColumn("first_day", first)
    found = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("phones"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("phones"))).over(Window.partitionBy("first_day"))
    return found.select("first_day", "days_later", new.alias("new_phones"), "phones", (F.col("phones") / new).alias("share"))


def allowance_reached(lines: DataFrame, allowance: int = 1_000_000) -> DataFrame:
    """When each phone has moved ``allowance`` bytes in a UTC month, from distinct valid lines with event_ms.

    (phone, month, reached_at, used, month_total) for phones that get there; lines of equal time count together. Negative counters can
    take a phone below the allowance again; the first time counts. Running sums are taken inside each hour and then over the
    hours of a month, so a phone with a large share of all lines is spread over many tasks.
    """
    hour = F.col("event_ms") - F.pmod("event_ms", F.lit(MS_PER_HOUR))
    moments = lines.groupBy("phone", hour.alias("hour"), "event_ms").agg(F.sum(F.col("up") + F.col("down")).alias("moved"))
    running = moments.withColumn("in_hour", F.sum("moved").over(Window.partitionBy("phone", "hour").orderBy("event_ms")))
    hours = running.groupBy("phone", "hour").agg(F.sum("moved").alias("moved"), F.max("in_hour").alias("most"))
    hours = hours.withColumn("month", F.trunc(utc_day_from_ms(F.col("hour")), "month"))
    month = Window.partitionBy("phone", "month")
    earlier = F.sum("moved").over(month.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("phone", "month", "hour", "most", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("moved").over(month).alias("month_total"))
    reached = hours.filter(F.col("before") + F.col("most") >= allowance).groupBy("phone", "month", "month_total").agg(F.min(F.struct("hour", "before")).alias("at"))
    inside = running.join(reached.select("phone", "month", "month_total", "at.*"), ["phone", "hour"]).withColumn("used", F.col("before") + F.col("in_hour"))
    first = inside.filter(F.col("used") >= allowance).groupBy("phone", "month", "month_total").agg(F.min(F.struct("event_ms", "used")).alias("at"))
    return first.select("phone", "month", F.timestamp_millis("at.event_ms").alias("reached_at"), "at.used", "month_total")


def peak_online(sessions: DataFrame) -> DataFrame:
    """The most sessions open at one moment of each UTC hour, from rows of (session_start_ms, session_end_ms), both ends included.

    (hour, peak_phones, peak_at), with the earliest such moment. A session counts in every hour that it touches. Arrivals and
    departures are added up by millisecond before they are put in order, so an hour never has more rows than milliseconds.
    """
    start, end, hour = F.col("session_start_ms"), F.col("session_end_ms"), F.col("hour")
    first, last = start - F.pmod(start, F.lit(MS_PER_HOUR)), end - F.pmod(end, F.lit(MS_PER_HOUR))
    parts = sessions.select("*", F.explode(F.sequence(first, last, F.lit(MS_PER_HOUR).cast("long"))).alias("hour"))
    arrives = F.struct(F.greatest(start, hour).alias("ms"), F.lit(1).alias("change"))
    leaves = F.struct((end + 1).alias("ms"), F.lit(-1).alias("change"))
    changes = parts.select("hour", F.explode(F.array(arrives, leaves)).alias("c")).filter(F.col("c.ms") < hour + MS_PER_HOUR)
    moments = changes.groupBy("hour", "c.ms").agg(F.sum("c.change").alias("change"))
    online = moments.select("hour", "ms", F.sum("change").over(Window.partitionBy("hour").orderBy("ms")).alias("phones"))
    peak = online.groupBy("hour").agg(F.max(F.struct("phones", (-F.col("ms")).alias("earliest"))).alias("peak"))
    return peak.select(F.timestamp_millis("hour").alias("hour"), F.col("peak.phones").alias("peak_phones"), F.timestamp_millis(-F.col("peak.earliest")).alias("peak_at"))


def typed_lines(log: DataFrame) -> DataFrame:
    """Every field of the valid lines of (source, line), copies included.

    (source, event_time, phone, access_point, client_ip, host, site_type, up_packets, down_packets, up, down, status). Fields that cannot be read are NULL; the status is text without a trailing CR.
    """
    texts = {"access_point": 2, "client_ip": 3, "host": HOST, "site_type": SITE_TYPE}
    c = classify(log, keep=("source",), fields={"_t0": 0, **texts, "_up_packets": 6, "_down_packets": 7, "_code": STATUS})
    return c.filter(F.col("status") == "valid").select(
        "source", F.timestamp_millis(epoch_ms_from_digits(F.col("_t0"))).alias("event_time"), "phone", *texts,
        strict_long(F.col("_up_packets")).alias("up_packets"), strict_long(F.col("_down_packets")).alias("down_packets"),
        "up", "down", F.regexp_replace("_code", "\r\\z", "").alias("status"),
    )


def late_lines(log: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Non-short lines, each once, received more than ``threshold_ms`` after their event time."""
    c = classify(log, keep=("line_id", "received_at"), fields={"_t0": 0}).filter(F.col("status") != "short")
    event_ms = epoch_ms_from_digits(F.col("_t0"))
    delay = ms_from_timestamp(F.col("received_at")) - event_ms
    late = c.select(
        "line_id", "phone", F.timestamp_millis(event_ms).alias("event_time"), "received_at", delay.alias("delay_ms")
    ).filter(F.col("delay_ms") > threshold_ms)
    return late.distinct()


def status_counts(log: DataFrame) -> DataFrame:
    """Per HTTP status (field 10, one trailing CR removed) over non-short distinct lines."""
    c = classify(log, fields={"_s": STATUS}).filter(F.col("status") != "short")
    lines = c.select(
        "line_id",
        F.regexp_replace(F.col("_s"), "\r\\z", "").alias("code"),
        (F.col("status") == "valid").alias("ok"),
    ).distinct()
    return lines.groupBy(F.col("code").alias("status")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("ok"), 1)).alias("valid"),
        F.count(F.when(~F.col("ok"), 1)).alias("rejected"),
    )


def approx_distinct_phones(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phones per host over valid lines.

    Copies cannot change a distinct estimate, so no de-duplication shuffle is needed.
    """
    c = classify(log, fields={"host": HOST}).filter(F.col("status") == "valid")
    return c.groupBy("host").agg(F.approx_count_distinct("phone", rsd).cast("long").alias("phones_estimate"))


def approx_line_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of per-line totals over distinct valid lines, from a mergeable sketch."""
    lines = unique_valid_lines(log).select((F.col("up") + F.col("down")).alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return lines.agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")
    )

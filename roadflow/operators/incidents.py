"""Incident analytics over the archived incident feed.

An *incident* is a distinct (type, latitude, longitude, message) - the feed
re-polls an open incident every few minutes, so the archive repeats it.  Its
`ingested_at` is the first sighting (to the second) and `occurred_at` the local
report time parsed from the message, with the year chosen nearest the first
sighting.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.messages import incident_body, incident_date, incident_time, with_report_time
from roadflow.functions.timefns import (as_instant, local_day_bounds, local_day_of, local_month_bounds,
                                        parse_stamp, stamp_text_range, to_local, trunc_seconds, ts_lit)
from roadflow.operators.common import asc_last, ranked

INCIDENT_KEY = ["type", "latitude", "longitude", "message"]
POLL_SECONDS = 300


def incident_rows(log: DataFrame) -> DataFrame:
    """Archive rows with a readable stamp, with `ts` as an instant."""
    ts = parse_stamp(F.col("logged_at"))
    return log.where(ts.isNotNull()).withColumn("ts", ts)


def distinct_incidents(log: DataFrame, tz: str = DEFAULT_TZ, year: int | None = None) -> DataFrame:
    """One row per incident with its first sighting and reported local time.

    Grouping on the four key columns treats nulls as equal; map-side partial
    aggregation collapses the re-polled copies before the shuffle.  `year`
    fixes the report year instead of choosing the one nearest the sighting.
    """
    first = incident_rows(log).groupBy(*INCIDENT_KEY).agg(F.min("ts").alias("first_ts"))
    incidents = first.select(*INCIDENT_KEY, trunc_seconds(F.col("first_ts")).alias("ingested_at"))
    return with_report_time(incidents, "message", F.col("ingested_at"), "occurred_at", tz, year)


def with_message_parts(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        "*", incident_date(F.col("message")).alias("incident_date"),
        incident_time(F.col("message")).alias("incident_time"),
        incident_body(F.col("message")).alias("incident_message"))


def split_incident_messages(log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every archive row with its message split and its local report time."""
    rows = log.select("logged_at", "message",
                      incident_date(F.col("message")).alias("incident_date"),
                      incident_time(F.col("message")).alias("incident_time"),
                      incident_body(F.col("message")).alias("incident_message"))
    return with_report_time(rows, "message", parse_stamp(F.col("logged_at")), "occurred_at", tz)


def _local_midnights(as_of, tz: str) -> tuple[datetime, datetime]:
    day = local_day_of(as_of, tz)
    return datetime.combine(day, time.min), datetime.combine(day + timedelta(days=1), time.min)


def incidents_today(incidents: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents whose reported local date is the local date of `as_of`.

    The report date's day and month must be the day's, so that cheap test on
    the message text runs first and the full report-time expression only on
    the few rows that pass it.
    """
    start, end = _local_midnights(as_of, tz)
    date_text = incident_date(F.col("message"))
    same_day = ((F.regexp_extract(date_text, r"^(\d+)/", 1).try_cast("int") == F.lit(start.day))
                & (F.regexp_extract(date_text, r"/(\d+)$", 1).try_cast("int") == F.lit(start.month)))
    occ = F.col("occurred_at")
    return incidents.where(same_day & (occ >= F.lit(start).cast("timestamp_ntz"))
                           & (occ < F.lit(end).cast("timestamp_ntz")))


def incident_count_today(incidents: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    return incidents_today(incidents, as_of, tz).agg(F.count("*").alias("incident_count"))


def incident_timeline(incidents: DataFrame) -> DataFrame:
    """Incidents per reported minute, ascending, null minute last."""
    return (incidents.groupBy(F.col("occurred_at").alias("incident_datetime"))
            .agg(F.count("*").alias("incident_count"))
            .orderBy(F.col("incident_datetime").asc_nulls_last()))


def incident_timeline_today(incidents: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    return incident_timeline(incidents_today(incidents, as_of, tz))


def incident_types_today(incidents: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's incidents per type, most frequent first."""
    return (incidents_today(incidents, as_of, tz).groupBy("type").agg(F.count("*").alias("incident_count"))
            .orderBy(F.col("incident_count").desc(), F.col("type").asc_nulls_last()))


def incident_hotspots(incidents: DataFrame, as_of, min_count: int = 2, k: int = 500,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Exact coordinates with at least `min_count` incidents today, densest first, top `k`."""
    today = incidents_today(incidents, as_of, tz).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    dense = (today.groupBy("latitude", "longitude").agg(F.count("*").alias("incident_density"))
             .where(F.col("incident_density") >= min_count))
    order = [F.col("incident_density").desc(), F.col("latitude").asc(), F.col("longitude").asc()]
    return ranked(dense, order, limit=k).select("rank", "latitude", "longitude", "incident_density")


def recent_incidents(incidents: DataFrame, k: int = 50) -> DataFrame:
    """The `k` most recently reported incidents, newest first."""
    order = [F.col("occurred_at").desc_nulls_last(), F.col("ingested_at").desc_nulls_last(),
             *asc_last("message", "type", "latitude", "longitude")]
    top = ranked(with_message_parts(incidents), order, limit=k)
    return top.select("rank", "incident_date", "incident_time", "incident_message", "occurred_at")


def incident_durations(log: DataFrame, tz: str = DEFAULT_TZ, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """How long each incident stayed on the feed: first/last sighting, sightings and polls.

    Polls are counted exactly in two aggregation steps (per incident and poll
    bucket, then per incident) instead of a distinct count, so both steps
    combine map-side.
    """
    rows = incident_rows(log).withColumn(
        "_poll", F.floor(F.unix_seconds(F.col("ts")) / F.lit(poll_seconds)))
    per_poll = rows.groupBy(*INCIDENT_KEY, "_poll").agg(
        F.min("ts").alias("a"), F.max("ts").alias("b"), F.count("*").alias("c"))
    per_inc = per_poll.groupBy(*INCIDENT_KEY).agg(
        F.min("a").alias("first_seen"), F.max("b").alias("last_seen"),
        F.sum("c").alias("sightings"), F.count("*").alias("polls"))
    per_inc = with_report_time(per_inc, "message", trunc_seconds(F.col("first_seen")), "_occ", tz)
    occ_instant = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("_occ")).cast("timestamp")
    return per_inc.select(
        *INCIDENT_KEY, "first_seen", "last_seen", "sightings", "polls",
        minutes(F.col("last_seen"), F.col("first_seen")).alias("minutes_on_feed"),
        minutes(F.col("first_seen"), occ_instant).alias("report_delay_minutes"))


def approx_daily_distinct_incidents(log: DataFrame, tz: str = DEFAULT_TZ, lg_nom_entries: int = 14) -> DataFrame:
    """Per local date of archiving: exact row count and a Theta-sketch estimate of distinct incidents.

    The incident key is hashed with explicit null markers (so a null field is
    a value of its own); the sketch is exact up to 2**lg_nom_entries distinct
    keys per day and merges map-side, so the shuffle carries one sketch per
    day and partition.
    """
    key = F.xxhash64(*[x for c in INCIDENT_KEY for x in (F.col(c), F.col(c).isNull())])
    return (incident_rows(log).groupBy(F.to_date(to_local(F.col("ts"), tz)).alias("local_date"))
            .agg(F.count("*").alias("records"),
                 F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_nom_entries)).alias("approx_incidents")))


def minutes(a, b):
    """(a - b) in minutes as double, for two instants."""
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(60_000_000.0)


def daily_incidents_by_type(incidents: DataFrame) -> DataFrame:
    """Incidents per reported local date and type."""
    return (incidents.where(F.col("occurred_at").isNotNull())
            .groupBy(F.to_date("occurred_at").alias("local_date"), "type")
            .agg(F.count("*").alias("incident_count")))


# ---------------------------------------------------------------- daily report

def daily_incident_report(log: DataFrame, as_of, distinct: bool = False, tz: str = DEFAULT_TZ) -> DataFrame:
    """One identified report row counting archive rows of `as_of`'s local date up to `as_of`.

    Always exactly one row (result 0 when nothing matches).  The id is the
    epoch milliseconds of `as_of`; the name carries the date as ddMMyy.
    """
    from roadflow.functions.reports import report_identity
    instant = as_instant(as_of)
    rid, name, day = report_identity(instant, tz)
    start, _ = local_day_bounds(day, tz)
    rows = log.where(stamp_text_range(F.col("logged_at"), start, instant, hi_inclusive=True))
    ts = parse_stamp(F.col("logged_at"))
    rows = rows.where(ts.isNotNull() & (ts >= ts_lit(start)) & (ts <= ts_lit(instant)))
    if distinct:
        counted = rows.select(*INCIDENT_KEY).distinct().agg(F.count("*").alias("n"))
    else:
        counted = rows.agg(F.count("*").alias("n"))
    return counted.select(F.lit(rid).alias("id"), F.lit(name).alias("name"),
                          F.col("n").cast("int").alias("result"), F.lit(day).alias("date"))


def incident_report_backfill(log: DataFrame, first_day, last_day, tz: str = DEFAULT_TZ,
                             run_hour: int = 23) -> DataFrame:
    """The daily report for every local date from `first_day` to `last_day` (run at `run_hour` local)."""
    rows = incident_rows(log)
    local = to_local(F.col("ts"), tz)
    run_of_day = F.to_date(local).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(run_hour), F.lit(0), F.lit(0))
    counted = (rows.where(local <= run_of_day)
               .groupBy(F.to_date(local).alias("date")).agg(F.count("*").alias("n")))
    spark = log.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("date"))
    run_at = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.make_timestamp_ntz(
        F.year("date"), F.month("date"), F.dayofmonth("date"), F.lit(run_hour), F.lit(0), F.lit(0))).cast("timestamp")
    return days.join(counted, "date", "left").select(
        F.unix_millis(run_at).cast("string").alias("id"),
        F.concat(F.lit("Incident Report "), F.date_format("date", "ddMMyy")).alias("name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("result"), "date")


def reports_this_month(reports: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Report results of the local calendar month of `as_of` (half-open month)."""
    first, nxt = local_month_bounds(as_of, tz)
    return (reports.where((F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(nxt)))
            .select("date", "result").orderBy("date"))

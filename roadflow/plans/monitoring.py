"""Watching the feeds over longer spans: provider outages, records by age and changes from week to week."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.numeric import degrees_from_text
from roadflow.functions.timefns import (as_instant, as_interval, epoch_micros, local_date, local_hour, parse_stamp,
                                        stamp_text_range, ts_lit)
from roadflow.operators.speed import speed_readings
from roadflow.plans.sqlparts import deg, local, readable
from roadflow.session import ensure_utc
from roadflow.sources.snapshots import flatten_cameras, response_elements
from roadflow.sources.tables import read_table, table_path

MAP_AS_OF = "2025-01-06T15:59:59Z"
WEEK_AS_OF = "2025-01-06T16:00:00Z"


def provider_poll_health(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per provider feed and local day: polls, refused and usable ones, records delivered and the longest gap between usable
    polls, which tells provider outages from quiet roads.

    Gaps are taken within each day; those across midnight follow from the days' first and last usable polls.
    """
    ensure_utc(spark)
    elements = F.when(F.col("status") == 200, response_elements(F.col("body")))
    polls = spark.read.parquet(table_path(data_dir, "provider_responses")).select(
        "feed", "fetched_at", "status", local_date(F.col("fetched_at"), tz).alias("local_date"), F.size(elements).alias("held"))
    usable = F.when(F.col("held") >= 0, F.col("fetched_at"))  # the size of a missing list is null or -1
    polls = polls.withColumn("usable_at", usable)
    order = Window.partitionBy("feed", "local_date").orderBy(F.col("usable_at").asc_nulls_last())
    gaps = polls.withColumn("gap", epoch_micros(F.col("usable_at")) - epoch_micros(F.lag("usable_at").over(order)))
    days = gaps.groupBy("feed", "local_date").agg(
        F.count("*").alias("polls"), F.count_if(F.col("status") == 429).alias("refused_polls"),
        F.count("usable_at").alias("usable_polls"), F.sum(F.when(F.col("usable_at").isNotNull(), F.col("held"))).alias("records"),
        F.max("gap").alias("gap"), F.min("usable_at").alias("first"), F.max("usable_at").alias("last"))
    earlier = Window.partitionBy("feed").orderBy("local_date").rowsBetween(Window.unboundedPreceding, -1)
    overnight = epoch_micros(F.col("first")) - epoch_micros(F.max("last").over(earlier))
    return days.select("feed", "local_date", "polls", "refused_polls", "usable_polls",
                       F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                       (F.greatest("gap", overnight) / 60e6).alias("longest_gap_minutes"))


PROVIDER_POLL_HEALTH_SQL = f"""
WITH p AS (SELECT feed, status, timezone('UTC', fetched_at) AS polled_at, CAST({local("timezone('UTC', fetched_at)")} AS DATE) AS local_date,
             CASE WHEN status = 200 AND json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.value') = 'ARRAY'
               THEN json_array_length(body, '$.value') END END AS held
           FROM provider_responses),
g AS (SELECT feed, local_date, epoch_us(polled_at) - epoch_us(lag(polled_at) OVER (PARTITION BY feed ORDER BY polled_at)) AS gap
      FROM p WHERE held IS NOT NULL),
m AS (SELECT feed, local_date, max(gap) / 60e6 AS longest FROM g GROUP BY ALL)
SELECT p.feed, p.local_date, count(*) AS polls, count(*) FILTER (WHERE status = 429) AS refused_polls, count(held) AS usable_polls,
       CAST(coalesce(sum(held), 0) AS BIGINT) AS records, any_value(longest) AS longest_gap_minutes
FROM p LEFT JOIN m ON p.feed IS NOT DISTINCT FROM m.feed AND p.local_date = m.local_date GROUP BY 1, 2
"""


def feed_records_by_age(spark: SparkSession, data_dir: str, side: str = "older", as_of=MAP_AS_OF, age="1 day") -> DataFrame:
    """All incident, speed band and camera records at or before (`older`) or at or after (`newer`) the moment `as_of - age`."""
    if side not in ("older", "newer"):
        raise ValueError("side must be 'older' or 'newer'")
    ensure_utc(spark)
    cutoff = as_instant(as_of) - as_interval(age)

    def wanted(rows: DataFrame, feed: str, label: str) -> DataFrame:
        at = F.col("recorded_at")
        return (rows.where(at <= ts_lit(cutoff) if side == "older" else at >= ts_lit(cutoff))
                .select(F.lit(feed).alias("feed"), "recorded_at", "latitude", "longitude", F.col(label).alias("label")))

    def logged(table: str) -> DataFrame:
        text = F.col("logged_at")
        near = stamp_text_range(text, hi=cutoff, hi_inclusive=True) if side == "older" else stamp_text_range(text, lo=cutoff)
        return read_table(spark, data_dir, table).where(near).withColumn("recorded_at", parse_stamp(text))

    bands = logged("speedband_log").withColumns({"latitude": degrees_from_text(F.col("start_lat")),
                                                 "longitude": degrees_from_text(F.col("start_lon"))})
    frames = flatten_cameras(read_table(spark, data_dir, "camera_snapshots")).withColumnRenamed("captured_at", "recorded_at")
    return (wanted(logged("incident_log"), "incidents", "message").unionByName(wanted(bands, "speed_bands", "link_id"))
            .unionByName(wanted(frames, "cameras", "image_url")))


FEED_RECORDS_BY_AGE_SQL = f"""
WITH frames AS (SELECT unnest(item.cameras) AS cam, timezone('UTC', try_cast(item.timestamp AS TIMESTAMPTZ)) AS taken_at
                FROM (SELECT unnest(items) AS item FROM camera_snapshots)),
r AS (
  SELECT 'incidents' AS feed, {readable('logged_at')} AS recorded_at, latitude, longitude, message AS label FROM incident_log
  UNION ALL SELECT 'speed_bands', {readable('logged_at')}, {deg('start_lat')}, {deg('start_lon')}, link_id FROM speedband_log
  UNION ALL SELECT 'cameras', taken_at, cam.location.latitude, cam.location.longitude, cam.image FROM frames)
SELECT * FROM r WHERE recorded_at <= TIMESTAMP '2025-01-05 15:59:59'
"""


def congestion_week_change(spark: SparkSession, data_dir: str, as_of=WEEK_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean speed band per road and local hour in the last seven days and in the seven before; a negative change is slower."""
    ensure_utc(spark)
    end = as_instant(as_of)
    middle = end - timedelta(days=7)
    log = read_table(spark, data_dir, "speedband_log").where(F.col("speed_band").between(1, 8))
    readings = speed_readings(log, since=end - timedelta(days=14), until=end,
                              columns=("road_name", "ts", "speed_band"))
    current = F.col("ts") >= ts_lit(middle)
    band = F.col("speed_band")
    means = readings.groupBy("road_name", local_hour(F.col("ts"), tz).alias("hour_of_day")).agg(
        F.avg(F.when(~current, band)).alias("previous_band"), F.avg(F.when(current, band)).alias("current_band"),
        F.count_if(~current).alias("previous_readings"), F.count_if(current).alias("current_readings"))
    return means.select("road_name", "hour_of_day", "previous_band", "current_band",
                        (F.col("current_band") - F.col("previous_band")).alias("band_change"), "previous_readings", "current_readings")


CONGESTION_WEEK_CHANGE_SQL = f"""
WITH r AS (SELECT DISTINCT *, {readable('logged_at')} AS ts FROM speedband_log WHERE speed_band BETWEEN 1 AND 8),
w AS (SELECT road_name, CAST(hour({local('ts')}) AS INTEGER) AS hour_of_day, speed_band, ts >= TIMESTAMP '2024-12-30 16:00:00' AS now
      FROM r WHERE ts >= TIMESTAMP '2024-12-23 16:00:00' AND ts < TIMESTAMP '2025-01-06 16:00:00')
SELECT road_name, hour_of_day, avg(speed_band) FILTER (WHERE NOT now) AS previous_band, avg(speed_band) FILTER (WHERE now) AS current_band,
       avg(speed_band) FILTER (WHERE now) - avg(speed_band) FILTER (WHERE NOT now) AS band_change,
       count(*) FILTER (WHERE NOT now) AS previous_readings, count(*) FILTER (WHERE now) AS current_readings
FROM w GROUP BY 1, 2
"""

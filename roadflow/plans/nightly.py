"""The nightly run on the raw archive that the live feed writes.

Below one root folder lie the archive, the stored congestion profiles and the
incident reports.  A run first brings the archive up to date, then both nightly jobs
read only that archive, store their results, and what the stored tables say is
returned.  Runs can be repeated and continued: the archive goes on where it stopped,
and a run's results replace those of an earlier run for the same moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.operators import incidents, speed
from roadflow.plans.feeds import _i, _obj, _s
from roadflow.plans.sqlparts import label, local
from roadflow.schemas import INCIDENT_WIRE, SPEED_BAND_WIRE, TOPIC_INCIDENTS, TOPIC_SPEED_BANDS
from roadflow.session import ensure_utc, fresh_work_dir
from roadflow.sources.feeds import read_archive, read_feed
from roadflow.sources.sinks import append_snapshot, publish_report
from roadflow.sources.tables import table_path
from roadflow.streaming import archive, ingest

RUN_AT = "2025-01-06T15:00:00Z"
PROFILES = ("road_name string, hour_of_day int, average_speedband double, rounded_speedband double,"
            " speedband_description string, recorded_at timestamp")
REPORTS = "id string, name string, result int, date date"


def nightly_run(feed: DataFrame, root: str, as_of=RUN_AT, tz: str = DEFAULT_TZ) -> None:
    """Archive what a feed stream has to offer, then compute and store the congestion profile and the incident report."""
    spark = feed.sparkSession
    ingest.await_all([archive.archive_feed(feed, f"{root}/archive", f"{root}/checkpoint")])
    bands = read_archive(spark, f"{root}/archive", SPEED_BAND_WIRE, topic=TOPIC_SPEED_BANDS)
    append_snapshot(speed.congestion_profile(bands, as_of, tz), f"{root}/profiles", as_of)
    records = read_archive(spark, f"{root}/archive", INCIDENT_WIRE, topic=TOPIC_INCIDENTS)
    publish_report(incidents.daily_incident_report(records, as_of, tz=tz), f"{root}/reports", f"{root}/report_archive")


def stored_profile(spark: SparkSession, root: str, as_of=RUN_AT) -> DataFrame:
    """The congestion profile as it stood at a moment, from the stored versions."""
    return speed.profile_as_of(spark.read.schema(PROFILES).parquet(f"{root}/profiles").drop("version"), as_of)


def stored_reports(spark: SparkSession, root: str, as_of=RUN_AT, tz: str = DEFAULT_TZ) -> DataFrame:
    """The month's incident reports, from the stored report table."""
    return incidents.reports_this_month(spark.read.schema(REPORTS).parquet(f"{root}/reports"), as_of, tz)


def nightly_run_from_feed(spark: SparkSession, data_dir: str, as_of=RUN_AT, tz: str = DEFAULT_TZ,
                          root: str | None = None) -> DataFrame:
    """Archive the live feed, run both nightly jobs on the archive and look the profile up in its stored table."""
    ensure_utc(spark)
    root = root or fresh_work_dir(spark, "nightly")
    nightly_run(read_feed(spark, "parquet", table_path(data_dir, "feed_envelope")), root, as_of, tz)
    return stored_profile(spark, root, as_of)


NIGHTLY_RUN_FROM_FEED_SQL = f"""
WITH d AS (SELECT timezone('UTC', arrived_at) AS ts, {_s('RoadName')} AS road_name, {_i('SpeedBand')} AS speed_band
           FROM {_obj('traffic_speedbands')}),
a AS (SELECT road_name, CAST(hour({local('ts')}) AS INTEGER) AS hour_of_day, avg(speed_band) AS average_speedband
      FROM d WHERE ts <= TIMESTAMP '2025-01-06 15:00:00' GROUP BY ALL)
SELECT road_name, hour_of_day, average_speedband, round(average_speedband) AS rounded_speedband,
       {label('round(average_speedband)')} AS speedband_description, TIMESTAMP '2025-01-06 15:00:00' AS recorded_at
FROM a
"""

"""Speed band jobs and dashboard queries over a data folder.

Each function takes the session and the folder holding the tables, reads
what it needs and returns the result DataFrame.  `*_SQL` constants state the
same results in DuckDB SQL over the stored tables; the test-suite compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.timefns import as_instant, ts_lit
from roadflow.operators import speed as ops
from roadflow.plans.sqlparts import LATEST_ORDER, READINGS, label, local, readable, readings_cte
from roadflow.session import ensure_utc, fresh_work_dir
from roadflow.sources.sinks import append_snapshot
from roadflow.sources.tables import read_table

# Moments used when a caller gives none: the nightly run and the dashboard view.
NIGHTLY_AS_OF = "2025-01-08T15:00:00Z"
DASHBOARD_AS_OF = "2025-01-06T15:59:59Z"
PROFILE_LOOKUP_AS_OF = "2025-01-01T12:00:00Z"


def _log(spark: SparkSession, data_dir: str, required: tuple[str, ...] = ()) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "speedband_log", required)


def nightly_congestion_profile(spark: SparkSession, data_dir: str, as_of=NIGHTLY_AS_OF,
                               tz: str = DEFAULT_TZ, profile_table: str | None = None) -> DataFrame:
    """Nightly job: mean band per road and local hour over the archive up to `as_of`.

    The archive is read with an explicit schema and must have its stamp
    column.  The result is appended to `profile_table` as the version
    recorded at `as_of` (earlier versions stay; a rerun replaces only its own)
    and returned as read back from the table.
    """
    profile = ops.congestion_profile(_log(spark, data_dir, required=("logged_at",)), as_of, tz)
    table = profile_table or fresh_work_dir(spark, "congestion_profile")
    append_snapshot(profile, table, as_of)
    stored = profile.select(*PROFILE_COLUMNS[:-1]).schema.add("recorded_at", "timestamp")
    return (spark.read.schema(stored).parquet(table).where(F.col("recorded_at") == ts_lit(as_instant(as_of)))
            .select(*PROFILE_COLUMNS))


PROFILE_COLUMNS = ["road_name", "hour_of_day", "average_speedband", "rounded_speedband", "speedband_description",
                   "recorded_at"]


NIGHTLY_CONGESTION_PROFILE_SQL = f"""
WITH r AS (SELECT road_name, speed_band, {readable('logged_at')} AS ts FROM speedband_log),
a AS (SELECT road_name, CAST(hour({local('ts')}) AS INTEGER) AS hour_of_day, avg(speed_band) AS average_speedband
      FROM r WHERE ts IS NOT NULL AND ts <= TIMESTAMP '2025-01-08 15:00:00' GROUP BY ALL)
SELECT road_name, hour_of_day, average_speedband, round(average_speedband) AS rounded_speedband,
       {label('round(average_speedband)')} AS speedband_description,
       TIMESTAMP '2025-01-08 15:00:00' AS recorded_at
FROM a
"""


def profile_versions(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every nightly profile version (not written), as if run at 23:00 local each day of the archive."""
    log = _log(spark, data_dir, required=("logged_at",))
    first, last = ops.archive_day_span(log, tz)
    if first is None:
        return ops.profile_versions(log, "1970-01-01", "1969-12-31", tz)
    return ops.profile_versions(log, first, last, tz)


def congestion_profile_backfill(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ,
                                profile_table: str | None = None) -> DataFrame:
    """Rebuild the versioned profile table as if the nightly job had run every day of the archive.

    Versions are partitions of the table; rerunning replaces exactly the
    versions it computes.
    """
    table = profile_table or fresh_work_dir(spark, "congestion_profile")
    versions = profile_versions(spark, data_dir, tz)
    (versions.withColumn("version", F.date_format("recorded_at", "yyyyMMddHHmmss"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(table))
    return spark.read.parquet(table).select("recorded_at", *PROFILE_COLUMNS[:-1])


CONGESTION_PROFILE_BACKFILL_SQL = f"""
WITH r AS (SELECT road_name, speed_band, {readable('logged_at')} AS ts FROM speedband_log),
rr AS (SELECT * FROM r WHERE ts IS NOT NULL),
days AS (SELECT unnest(generate_series(min(CAST({local('ts')} AS DATE)), max(CAST({local('ts')} AS DATE)),
                INTERVAL 1 DAY)) AS d FROM rr),
runs AS (SELECT CAST(d AS DATE) + INTERVAL 15 HOUR AS recorded_at FROM days),
a AS (SELECT recorded_at, road_name, CAST(hour({local('ts')}) AS INTEGER) AS hour_of_day,
             avg(speed_band) AS average_speedband
      FROM runs JOIN rr ON rr.ts <= runs.recorded_at GROUP BY ALL)
SELECT recorded_at, road_name, hour_of_day, average_speedband, round(average_speedband) AS rounded_speedband,
       {label('round(average_speedband)')} AS speedband_description
FROM a
"""


def profile_as_of(spark: SparkSession, data_dir: str, as_of=PROFILE_LOOKUP_AS_OF, road: str | None = None,
                  tz: str = DEFAULT_TZ, profile_table: str | None = None) -> DataFrame:
    """The profile per road and hour as it stood at `as_of` (newest version not after it).

    Versions come from `profile_table` if given.  Without one, the version of the last nightly run is computed from
    the archive up to that run.
    """
    if profile_table:
        ensure_utc(spark)
        return ops.profile_as_of(spark.read.parquet(profile_table), as_of, road).select(*PROFILE_COLUMNS)
    log = _log(spark, data_dir, required=("logged_at",))
    run = ops.last_nightly_run(as_of, ops.archive_day_span(log, tz)[1], tz)
    if road is not None:
        log = log.where(F.col("road_name") == F.lit(road))
    return ops.congestion_profile(log, run, tz).select(*PROFILE_COLUMNS)


PROFILE_AS_OF_SQL = f"""
WITH v AS ({CONGESTION_PROFILE_BACKFILL_SQL})
SELECT road_name, hour_of_day, average_speedband, rounded_speedband, speedband_description, recorded_at
FROM v WHERE recorded_at <= TIMESTAMP '2025-01-01 12:00:00'
QUALIFY row_number() OVER (PARTITION BY road_name, hour_of_day ORDER BY recorded_at DESC) = 1
"""


def order_by_severity(spark: SparkSession, data_dir: str, as_of=NIGHTLY_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The nightly profile sorted by severity with a marker colour per level."""
    return ops.order_by_severity(ops.congestion_profile(_log(spark, data_dir, required=("logged_at",)), as_of, tz))


ORDER_BY_SEVERITY_SQL = f"""
WITH p AS ({NIGHTLY_CONGESTION_PROFILE_SQL})
SELECT road_name, hour_of_day, speedband_description,
  CASE speedband_description WHEN 'Light congestion' THEN 1 WHEN 'Light to moderate congestion' THEN 2
    WHEN 'Moderate congestion' THEN 3 WHEN 'Heavy congestion' THEN 4 WHEN 'Unknown' THEN 5 END AS severity_rank,
  CASE speedband_description WHEN 'Light congestion' THEN 'green' WHEN 'Light to moderate congestion' THEN 'yellow'
    WHEN 'Moderate congestion' THEN 'orange' WHEN 'Heavy congestion' THEN 'red' WHEN 'Unknown' THEN 'gray' END
    AS marker_color
FROM p ORDER BY severity_rank, road_name NULLS LAST, hour_of_day
"""


def jam_summary(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF, below: int = 3,
                tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's jammed readings (band < below) and their mean midpoint speed."""
    return ops.jam_summary(_log(spark, data_dir), as_of, below, tz)


_TODAY = f"CAST({local('ts')} AS DATE) = DATE '2025-01-06'"

JAM_SUMMARY_SQL = f"""
WITH {readings_cte()}
SELECT count(*) AS jam_count, avg((min_speed + max_speed) / 2.0) AS avg_speed
FROM readings WHERE {_TODAY} AND speed_band < 3
"""


def speed_trend(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's mean maximum speed per ingest second."""
    return ops.speed_trend(_log(spark, data_dir), as_of, tz)


SPEED_TREND_SQL = f"""
WITH {readings_cte()}
SELECT date_trunc('second', ts) AS ingested_at, avg(max_speed) AS average_speed
FROM readings WHERE {_TODAY} GROUP BY 1 ORDER BY 1
"""


def road_speed_ranking(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's roads by mean midpoint speed, fastest first."""
    return ops.road_speed_ranking(_log(spark, data_dir), as_of, tz)


ROAD_SPEED_RANKING_SQL = f"""
WITH {readings_cte()},
a AS (SELECT road_name, avg((min_speed + max_speed) / 2.0) AS average_speed FROM readings WHERE {_TODAY} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY average_speed DESC NULLS LAST, road_name ASC NULLS LAST) AS INTEGER) AS rank,
       road_name, average_speed
FROM a ORDER BY rank
"""


def road_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct road names of the archive."""
    return ops.road_names(_log(spark, data_dir))


ROAD_NAMES_SQL = "SELECT DISTINCT road_name FROM speedband_log ORDER BY road_name NULLS LAST"


def road_category_daily_speed(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily mean midpoint speed and jam share per road category."""
    return ops.road_category_daily_speed(_log(spark, data_dir), tz)


ROAD_CATEGORY_DAILY_SPEED_SQL = f"""
WITH {readings_cte()}
SELECT CAST({local('ts')} AS DATE) AS local_date, road_category, count(*) AS readings,
       avg((min_speed + max_speed) / 2.0) AS avg_speed,
       CASE WHEN count(speed_band) > 0 THEN count(*) FILTER (WHERE speed_band < 3) / count(speed_band) END AS jam_share
FROM readings GROUP BY 1, 2
"""


def latest_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest whole reading of each road."""
    return ops.latest_per_road(_log(spark, data_dir))


LATEST_PER_ROAD_SQL = f"""
SELECT road_name, ts AS logged_at, link_id, road_category, speed_band, minimum_speed, maximum_speed,
       start_lon, start_lat, end_lon, end_lat
FROM ({READINGS}) QUALIFY row_number() OVER (PARTITION BY road_name ORDER BY {LATEST_ORDER}) = 1
"""


def latest_per_link(spark: SparkSession, data_dir: str, road: str | None = None) -> DataFrame:
    """For one road (default: the busiest), the newest reading of each link."""
    return ops.latest_per_link(_log(spark, data_dir), road)


_BUSIEST = ("(SELECT road_name FROM speedband_log GROUP BY road_name "
            "ORDER BY count(*) DESC, road_name NULLS LAST LIMIT 1)")

LATEST_PER_LINK_SQL = f"""
WITH {readings_cte()}
SELECT link_id, road_name, ts AS logged_at, speed_band, min_speed, max_speed,
       slon AS start_lon, slat AS start_lat, elon AS end_lon, elat AS end_lat
FROM readings WHERE road_name = {_BUSIEST}
QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY {LATEST_ORDER}) = 1
"""


def road_segments(spark: SparkSession, data_dir: str, road: str | None = None) -> DataFrame:
    """Map segments of one road's links, labelled by traffic level."""
    return ops.road_segments(_log(spark, data_dir), road)


ROAD_SEGMENTS_SQL = f"""
WITH l AS ({LATEST_PER_LINK_SQL})
SELECT link_id, start_lat, start_lon, end_lat, end_lon, speed_band,
  CASE WHEN speed_band IS NULL THEN NULL WHEN speed_band <= 2 THEN 'Heavy Traffic'
       WHEN speed_band <= 5 THEN 'Moderate Traffic' ELSE 'Light Traffic' END AS label,
  CASE WHEN speed_band IS NULL THEN NULL WHEN speed_band <= 2 THEN 'red'
       WHEN speed_band <= 5 THEN 'orange' ELSE 'green' END AS color
FROM l WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND end_lat IS NOT NULL AND end_lon IS NOT NULL
"""


def road_centre(spark: SparkSession, data_dir: str, road: str | None = None) -> DataFrame:
    """Map centre of one road: mean of its segments' start points."""
    return ops.road_centre(road_segments(spark, data_dir, road))


ROAD_CENTRE_SQL = f"""
WITH s AS ({ROAD_SEGMENTS_SQL})
SELECT avg(start_lat) AS latitude, avg(start_lon) AS longitude FROM s
"""


def heat_points(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Evenly spaced weighted points along every link's latest segment."""
    return ops.heat_points(_log(spark, data_dir), n)


_LATEST_LINK = f"""(SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY {LATEST_ORDER}) = 1)"""

HEAT_POINTS_SQL = f"""
WITH {readings_cte()}, l AS {_LATEST_LINK},
ok AS (SELECT * FROM l WHERE speed_band IS NOT NULL AND slat IS NOT NULL AND slon IS NOT NULL
       AND elat IS NOT NULL AND elon IS NOT NULL AND slat <> 0 AND slon <> 0 AND elat <> 0 AND elon <> 0)
SELECT link_id, CAST(i AS INTEGER) AS point_index, slat + i * (elat - slat) / 9.0 AS latitude,
       slon + i * (elon - slon) / 9.0 AS longitude, speed_band AS weight
FROM ok, range(0, 10) t(i)
"""


def band_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour of every link's latest band on the live map scale."""
    return ops.band_colors(_log(spark, data_dir))


BAND_COLORS_SQL = f"""
WITH {readings_cte()}, l AS {_LATEST_LINK}
SELECT link_id, speed_band, CASE speed_band WHEN 1 THEN 'green' WHEN 2 THEN 'yellowgreen' WHEN 3 THEN 'yellow'
  WHEN 4 THEN 'orange' WHEN 5 THEN 'red' ELSE 'black' END AS color
FROM l
"""


def link_geometry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose road, category or geometry differ between readings."""
    return ops.link_geometry_conflicts(_log(spark, data_dir))


def _ndv(c: str) -> str:
    return f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))"


LINK_GEOMETRY_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT link_id, {_ndv('road_name')} AS road_names, {_ndv('road_category')} AS road_categories,
         {_ndv('start_lon')} AS start_lons, {_ndv('start_lat')} AS start_lats,
         {_ndv('end_lon')} AS end_lons, {_ndv('end_lat')} AS end_lats
  FROM speedband_log WHERE link_id IS NOT NULL GROUP BY link_id)
WHERE road_names > 1 OR road_categories > 1 OR start_lons > 1 OR start_lats > 1 OR end_lons > 1 OR end_lats > 1
"""


def jam_onsets_per_link(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per link: readings, jammed readings, jam onsets and minutes spent jammed."""
    return ops.jam_onsets_per_link(_log(spark, data_dir), 3, tz)


JAM_ONSETS_PER_LINK_SQL = f"""
WITH r AS (SELECT link_id, ts, speed_band FROM ({READINGS}) WHERE speed_band IS NOT NULL),
p AS (SELECT *, lag(speed_band) OVER w AS pb, lag(ts) OVER w AS pt FROM r
      WINDOW w AS (PARTITION BY link_id ORDER BY ts, speed_band))
SELECT link_id, count(*) AS readings, count(*) FILTER (WHERE speed_band < 3) AS jammed_readings,
       count(*) FILTER (WHERE pb IS NOT NULL AND pb >= 3 AND speed_band < 3) AS onsets,
       coalesce(sum(CASE WHEN pb < 3 THEN (epoch_us(ts) - epoch_us(pt)) / 60000000.0 END), 0.0) AS jammed_minutes
FROM p GROUP BY link_id
"""


def approx_links_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct links per road (exact for small roads)."""
    return ops.approx_links_per_road(_log(spark, data_dir))


APPROX_LINKS_PER_ROAD_SQL = "SELECT road_name, count(DISTINCT link_id) AS approx_links FROM speedband_log GROUP BY 1"


def approx_band_quantiles(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Median and 90th percentile band per road and local hour (exact from band histograms)."""
    return ops.approx_band_quantiles(_log(spark, data_dir), tz)


# First local day held out from training when judging the forecast.
FORECAST_SPLIT_DAY = "2025-01-03"


def speed_band_forecast(spark: SparkSession, data_dir: str, split_day: str = FORECAST_SPLIT_DAY,
                        tz: str = DEFAULT_TZ) -> DataFrame:
    """Expected band per road, local hour and weekday/weekend learnt from days before `split_day`."""
    from roadflow.operators.models import speed_band_forecast as fit
    predictions, _, _ = fit(_log(spark, data_dir), split_day, tz=tz)
    return predictions


def speed_band_forecast_evaluation(spark: SparkSession, data_dir: str, split_day: str = FORECAST_SPLIT_DAY,
                                   tz: str = DEFAULT_TZ) -> DataFrame:
    """Held-out error of the forecast beside the training mean per road and hour."""
    from roadflow.operators.models import forecast_errors
    from roadflow.operators.models import speed_band_forecast as fit
    predictions, chosen, hist = fit(_log(spark, data_dir), split_day, tz=tz)
    try:
        model_mae, baseline_mae, n = forecast_errors(predictions, hist)
    finally:
        hist.unpersist()
    return spark.createDataFrame([(chosen, model_mae, baseline_mae, n)],
                                 "model string, test_mae double, baseline_mae double, test_readings bigint")


def link_speed_anomalies(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings two or more bands away from their link's usual band for that hour and day type."""
    return ops.link_speed_anomalies(_log(spark, data_dir), tz=tz)


LINK_SPEED_ANOMALIES_SQL = f"""
WITH r AS (SELECT link_id, road_name, ts AS logged_at, speed_band, CAST(hour({local('ts')}) AS INTEGER) AS hour_of_day,
                  dayofweek({local('ts')}) IN (0, 6) AS is_weekend
           FROM ({READINGS}) WHERE speed_band BETWEEN 1 AND 8),
p AS (SELECT link_id, hour_of_day, is_weekend, avg(speed_band) AS expected_band FROM r GROUP BY ALL
      HAVING count(*) >= 5)
SELECT r.link_id, road_name, logged_at, r.hour_of_day, r.is_weekend, speed_band, expected_band,
       speed_band - expected_band AS deviation
FROM r JOIN p ON r.link_id IS NOT DISTINCT FROM p.link_id AND r.hour_of_day = p.hour_of_day
     AND r.is_weekend = p.is_weekend
WHERE abs(speed_band - expected_band) >= 2
"""


APPROX_BAND_QUANTILES_SQL = f"""
WITH h AS (SELECT road_name, CAST(hour({local('ts')}) AS INTEGER) AS hour_of_day, speed_band, count(*) AS c
           FROM (SELECT road_name, speed_band, {readable('logged_at')} AS ts FROM speedband_log)
           WHERE ts IS NOT NULL AND speed_band IS NOT NULL GROUP BY ALL),
k AS (SELECT *, sum(c) OVER (PARTITION BY road_name, hour_of_day ORDER BY speed_band) AS cum,
             sum(c) OVER (PARTITION BY road_name, hour_of_day) AS n FROM h)
SELECT road_name, hour_of_day, CAST(max(n) AS BIGINT) AS readings,
       CAST(min(speed_band) FILTER (WHERE cum >= 0.5 * n) AS INTEGER) AS median_band,
       CAST(min(speed_band) FILTER (WHERE cum >= 0.9 * n) AS INTEGER) AS p90_band
FROM k GROUP BY 1, 2
"""

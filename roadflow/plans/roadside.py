"""Sign and camera queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.operators import cameras as cam
from roadflow.operators import signs as sg
from roadflow.operators.incidents import distinct_incidents
from roadflow.plans.sqlparts import INCIDENTS_CTE, readable
from roadflow.session import ensure_utc, fresh_work_dir
from roadflow.sources.snapshots import flatten_cameras
from roadflow.sources.tables import read_table

DASHBOARD_AS_OF = "2025-01-06T15:59:59Z"


def _signs(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "sign_log")


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return flatten_cameras(read_table(spark, data_dir, "camera_snapshots"))


_SIGNS = f"(SELECT *, {readable('logged_at')} AS ts FROM sign_log)"


def recent_sign_messages(spark: SparkSession, data_dir: str, k: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """The k most recently archived sign messages, in local time."""
    return sg.recent_sign_messages(_signs(spark, data_dir), k, tz)


RECENT_SIGN_MESSAGES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM {_SIGNS} WHERE ts IS NOT NULL AND message IS NOT NULL AND message <> '')
SELECT CAST(row_number() OVER (ORDER BY ts DESC, equipment_id NULLS LAST, message NULLS LAST) AS INTEGER) AS rank,
       ts + INTERVAL 8 HOUR AS local_time, equipment_id, message
FROM s ORDER BY rank LIMIT 10
"""


def signs_by_age(spark: SparkSession, data_dir: str, side: str = "older", as_of=DASHBOARD_AS_OF, age="1 day",
                 limit: int = 500) -> DataFrame:
    """Sign records older (default, as the dashboard scan does) or newer than `as_of - age`."""
    return sg.signs_by_age(_signs(spark, data_dir), as_of, side, age, limit)


SIGNS_BY_AGE_SQL = f"""
WITH s AS (SELECT * FROM {_SIGNS} WHERE ts <= TIMESTAMP '2025-01-05 15:59:59')
SELECT CAST(row_number() OVER (ORDER BY ts DESC, equipment_id NULLS LAST, message NULLS LAST) AS INTEGER) AS rank,
       ts AS logged_at, equipment_id, latitude, longitude, message
FROM s ORDER BY rank LIMIT 500
"""


def sign_message_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods during which each sign showed one unchanged message."""
    return sg.sign_message_periods(_signs(spark, data_dir))


SIGN_MESSAGE_PERIODS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM {_SIGNS} WHERE ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(1) OVER w IS NOT NULL AND message IS NOT DISTINCT FROM lag(message) OVER w
                     THEN 0 ELSE 1 END AS st
      FROM s WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, message NULLS FIRST)),
g AS (SELECT *, sum(st) OVER (PARTITION BY equipment_id ORDER BY ts, message NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f)
SELECT equipment_id, min(ts) AS first_seen, max(ts) AS last_seen, any_value(message) AS message,
       count(*) AS readings
FROM g GROUP BY equipment_id, run
"""


def flatten_camera_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat frame row per camera per poll, carrying the item's time."""
    return _frames(spark, data_dir)


_FRAMES = """(
  SELECT timezone('UTC', fetched_at) AS fetched_at, c.camera_id, c.image AS image_url,
         c.location.latitude AS latitude, c.location.longitude AS longitude, i.timestamp AS img_timestamp,
         timezone('UTC', try_cast(i.timestamp AS TIMESTAMPTZ)) AS captured_at
  FROM (SELECT fetched_at, unnest(items) AS i FROM camera_snapshots) s, unnest(s.i.cameras) AS t(c))"""

FLATTEN_CAMERA_SNAPSHOTS_SQL = f"SELECT * FROM {_FRAMES}"


def latest_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest frame of each camera."""
    return cam.latest_per_camera(_frames(spark, data_dir))


LATEST_PER_CAMERA_SQL = f"""
SELECT camera_id, image_url, latitude, longitude, img_timestamp, captured_at, fetched_at FROM {_FRAMES}
QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY captured_at DESC NULLS LAST, fetched_at DESC NULLS LAST,
                           image_url ASC NULLS LAST) = 1
"""


def labelled_latest_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each camera's newest frame labelled with its place name (or its id)."""
    places = read_table(spark, data_dir, "camera_places")
    return cam.labelled_latest_cameras(_frames(spark, data_dir), places)


LABELLED_LATEST_CAMERAS_SQL = f"""
WITH l AS ({LATEST_PER_CAMERA_SQL})
SELECT l.camera_id, coalesce(p.place, l.camera_id) AS road_name, image_url, latitude, longitude, captured_at
FROM l LEFT JOIN (SELECT camera_id, min(place) AS place FROM camera_places GROUP BY 1) p USING (camera_id)
"""


def retain_latest_frames(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep each camera's newest frames (every tie kept); survivors are written to a new location."""
    path = target or fresh_work_dir(spark, "latest_frames")
    cam.retain_latest_frames(_frames(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


RETAIN_LATEST_FRAMES_SQL = f"""
WITH f AS {_FRAMES}
SELECT * FROM f WHERE camera_id IS NULL OR captured_at IS NULL
   OR captured_at = (SELECT max(captured_at) FROM f f2 WHERE f2.camera_id = f.camera_id)
"""


def camera_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera: polls lacking a usable frame and the longest gap between usable frames."""
    ensure_utc(spark)
    snaps = read_table(spark, data_dir, "camera_snapshots")
    polls = snaps.agg(F.countDistinct("fetched_at").alias("p")).first()["p"]
    return cam.camera_outages(snaps, flatten_cameras(snaps), polls)


CAMERA_OUTAGES_SQL = f"""
WITH f AS {_FRAMES},
p AS (SELECT count(DISTINCT fetched_at) AS p FROM camera_snapshots),
u AS (SELECT DISTINCT camera_id, fetched_at FROM f
      WHERE camera_id IS NOT NULL AND image_url IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
g AS (SELECT camera_id, count(*) AS n,
             max((epoch_us(fetched_at) - epoch_us(pf)) / 60000000.0) AS gap
      FROM (SELECT *, lag(fetched_at) OVER (PARTITION BY camera_id ORDER BY fetched_at) AS pf FROM u) GROUP BY 1),
s AS (SELECT DISTINCT camera_id FROM f WHERE camera_id IS NOT NULL)
SELECT s.camera_id, coalesce(n, 0) AS polls_usable, (SELECT p FROM p) - coalesce(n, 0) AS polls_missing,
       gap AS longest_gap_minutes
FROM s LEFT JOIN g USING (camera_id)
"""


def camera_place_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cameras without a place name and places never seen."""
    places = read_table(spark, data_dir, "camera_places")
    return cam.camera_place_coverage(_frames(spark, data_dir), places)


CAMERA_PLACE_COVERAGE_SQL = f"""
WITH s AS (SELECT camera_id, count(*) AS frames FROM {_FRAMES} WHERE camera_id IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT camera_id FROM camera_places)
SELECT coalesce(s.camera_id, l.camera_id) AS camera_id,
       CASE WHEN s.camera_id IS NOT NULL AND l.camera_id IS NOT NULL THEN 'labelled'
            WHEN s.camera_id IS NOT NULL THEN 'unlabelled' ELSE 'unused' END AS status,
       coalesce(frames, 0) AS frames
FROM s FULL OUTER JOIN l ON s.camera_id = l.camera_id
"""


def incident_camera_frames(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """For each incident, the picture that shows it best: the nearest camera's first frame in the hour after it was reported."""
    ensure_utc(spark)
    incidents = distinct_incidents(read_table(spark, data_dir, "incident_log"), tz)
    return cam.incident_frames(incidents, flatten_cameras(read_table(spark, data_dir, "camera_snapshots")))


INCIDENT_CAMERA_FRAMES_SQL = f"""
WITH {INCIDENTS_CTE},
f AS (SELECT DISTINCT cam.camera_id AS camera_id, cam.image AS image_url, cam.location.latitude AS lat, cam.location.longitude AS lon,
             captured_at
      FROM (SELECT unnest(item.cameras) AS cam, timezone('UTC', try_cast(item.timestamp AS TIMESTAMPTZ)) AS captured_at
            FROM (SELECT unnest(items) AS item FROM camera_snapshots))
      WHERE cam.camera_id IS NOT NULL AND cam.image IS NOT NULL),
i AS (SELECT *, row_number() OVER () AS n FROM incidents),
m AS (SELECT n, camera_id, image_url, captured_at, sqrt((lat - latitude) * (lat - latitude) + (lon - longitude) * (lon - longitude)) AS distance
      FROM i JOIN f ON abs(lat - latitude) <= 0.02 AND abs(lon - longitude) <= 0.02
        AND captured_at BETWEEN ingested_at AND ingested_at + INTERVAL 1 HOUR),
b AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance, captured_at, camera_id, image_url) = 1),
c AS (SELECT n, count(DISTINCT camera_id) AS cameras FROM m GROUP BY n)
SELECT type, latitude, longitude, message, ingested_at, camera_id, image_url, captured_at, distance, coalesce(cameras, 0) AS cameras
FROM i LEFT JOIN b USING (n) LEFT JOIN c USING (n)
"""

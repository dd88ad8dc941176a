"""Spatial queries over a data folder: space-time joins, map layers and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow import DEFAULT_TZ
from roadflow.operators import spatial as ops
from roadflow.operators import message_reach
from roadflow.operators.incidents import distinct_incidents
from roadflow.operators.signs import shown_messages
from roadflow.plans.roadside import SIGN_MESSAGE_PERIODS_SQL
from roadflow.plans.sqlparts import INCIDENTS_CTE, LATEST_ORDER, readable, readings_cte
from roadflow.session import ensure_utc
from roadflow.sources.snapshots import flatten_cameras
from roadflow.sources.tables import read_table

DASHBOARD_AS_OF = "2025-01-06T15:59:59Z"


def sign_incident_counts(spark: SparkSession, data_dir: str, degrees: float = 0.1, seconds: int = 3600,
                         tz: str = DEFAULT_TZ, year: int | None = None) -> DataFrame:
    """Per sign message text, incidents nearby in space and time.

    `tz` is the zone of the report times in incident messages and `year`
    optionally fixes their year (both matter only for comparing with systems
    that read the messages differently).
    """
    ensure_utc(spark)
    signs = shown_messages(read_table(spark, data_dir, "sign_log"))
    incidents = distinct_incidents(read_table(spark, data_dir, "incident_log"), tz, year)
    return ops.sign_incident_counts(signs, incidents, degrees, seconds, tz)


SIGN_INCIDENT_COUNTS_SQL = f"""
WITH {INCIDENTS_CTE},
s AS (SELECT DISTINCT * FROM (SELECT *, {readable('logged_at')} AS ts FROM sign_log)
      WHERE ts IS NOT NULL AND message IS NOT NULL AND message <> ''),
i AS (SELECT latitude AS ilat, longitude AS ilon, occurred_at - INTERVAL 8 HOUR AS it FROM incidents_t),
m AS (SELECT s.logged_at, s.equipment_id, s.latitude, s.longitude, s.message, count(i.it) AS m
      FROM s LEFT JOIN i ON abs(s.latitude - i.ilat) <= 0.1e0 AND abs(s.longitude - i.ilon) <= 0.1e0
           AND abs(epoch_us(s.ts) - epoch_us(i.it)) <= 3600000000
      GROUP BY ALL)
SELECT message AS vms_message, sum(greatest(m, 1)) AS incident_count, sum(m) AS matched_count
FROM m GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def incidents_near_jams(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per incident, jammed readings nearby within an hour after its first sighting."""
    ensure_utc(spark)
    incidents = distinct_incidents(read_table(spark, data_dir, "incident_log"), tz)
    return ops.incidents_near_jams(incidents, read_table(spark, data_dir, "speedband_log"))


INCIDENTS_NEAR_JAMS_SQL = f"""
WITH {INCIDENTS_CTE}, {readings_cte()},
j AS (SELECT link_id, slat, slon, ts FROM readings WHERE speed_band < 3 AND slat IS NOT NULL AND slon IS NOT NULL),
i AS (SELECT * FROM incidents WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT type, latitude, longitude, message, count(j.ts) AS jammed_readings, count(DISTINCT j.link_id) AS jammed_links
FROM i LEFT JOIN j ON abs(j.slat - i.latitude) <= 0.01e0 AND abs(j.slon - i.longitude) <= 0.01e0
     AND j.ts >= i.ingested_at AND j.ts <= i.ingested_at + INTERVAL 1 HOUR
GROUP BY ALL
"""


def map_markers(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF,
                layers=("incidents", "images", "vms"), limit: int = 500, tz: str = DEFAULT_TZ) -> DataFrame:
    """Recent incidents, camera frames and sign messages as coloured map markers."""
    ensure_utc(spark)
    incidents = distinct_incidents(read_table(spark, data_dir, "incident_log"), tz)
    frames = flatten_cameras(read_table(spark, data_dir, "camera_snapshots"))
    signs = shown_messages(read_table(spark, data_dir, "sign_log"))
    return ops.map_markers(incidents, frames, signs, as_of, layers, limit)


_FRAMES = """(
  SELECT c.image AS image_url, c.location.latitude AS latitude, c.location.longitude AS longitude,
         timezone('UTC', try_cast(i.timestamp AS TIMESTAMPTZ)) AS captured_at
  FROM (SELECT unnest(items) AS i FROM camera_snapshots) s, unnest(s.i.cameras) AS t(c))"""


def _layer(name: str, source: str, t: str, label: str, color: str) -> str:
    return f"""(SELECT '{name}' AS layer, latitude, longitude, {label} AS label, '{color}' AS color FROM {source}
  WHERE {t} >= TIMESTAMP '2025-01-05 15:59:59' AND {t} <= TIMESTAMP '2025-01-06 15:59:59'
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
  ORDER BY {t} DESC, latitude NULLS LAST, longitude NULLS LAST, label NULLS LAST LIMIT 500)"""


MAP_MARKERS_SQL = f"""
WITH {INCIDENTS_CTE},
s AS (SELECT DISTINCT * FROM (SELECT *, {readable('logged_at')} AS ts FROM sign_log)
      WHERE ts IS NOT NULL AND message IS NOT NULL AND message <> '')
{_layer('incidents', 'incidents', 'ingested_at', 'message', 'red')}
UNION ALL {_layer('images', _FRAMES, 'captured_at', 'image_url', 'purple')}
UNION ALL {_layer('vms', 's', 'ts', 'message', 'orange')}
"""


def incident_location_clusters(spark: SparkSession, data_dir: str, degrees: float = 0.0005) -> DataFrame:
    """Incident locations grouped into clusters of chained nearby points."""
    ensure_utc(spark)
    return ops.incident_location_clusters(read_table(spark, data_dir, "incident_log"), degrees)


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected pieces of the road network formed by links sharing end points."""
    ensure_utc(spark)
    return ops.road_network_components(read_table(spark, data_dir, "speedband_log"))


def sign_road_reach(spark: SparkSession, data_dir: str, degrees: float = 0.01) -> DataFrame:
    """Per sign position, the roads with a link starting within about a kilometre."""
    ensure_utc(spark)
    return ops.sign_road_reach(read_table(spark, data_dir, "sign_log"), read_table(spark, data_dir, "speedband_log"),
                               degrees)


SIGN_ROAD_REACH_SQL = f"""
WITH {readings_cte().replace("SELECT DISTINCT *", "SELECT *")},
l AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY {LATEST_ORDER}) = 1),
k AS (SELECT * FROM l WHERE link_id IS NOT NULL AND slat IS NOT NULL AND slon IS NOT NULL AND slat <> 0 AND slon <> 0),
s AS (SELECT DISTINCT equipment_id, latitude, longitude FROM sign_log
      WHERE equipment_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT equipment_id, latitude, longitude, road_name, count(*) AS links
FROM s JOIN k ON abs(k.slat - s.latitude) <= 0.01e0 AND abs(k.slon - s.longitude) <= 0.01e0
GROUP BY ALL
"""


def sign_message_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shown sign message, the roads within its reach and their readings meanwhile: how many drivers saw it."""
    ensure_utc(spark)
    return message_reach.sign_message_exposure(read_table(spark, data_dir, "sign_log"), read_table(spark, data_dir, "speedband_log"))


_MESSAGES = f"""periods AS ({SIGN_MESSAGE_PERIODS_SQL}),
shown AS (SELECT * FROM periods WHERE message <> ''),
positions AS (SELECT DISTINCT equipment_id, latitude, longitude FROM sign_log)"""

SIGN_MESSAGE_EXPOSURE_SQL = f"""
WITH {_MESSAGES}, {readings_cte()},
starts AS (SELECT DISTINCT road_name, TRY_CAST(start_lat AS DOUBLE) AS lat, TRY_CAST(start_lon AS DOUBLE) AS lon
           FROM speedband_log WHERE road_name IS NOT NULL),
reach AS (SELECT DISTINCT equipment_id, road_name FROM positions
          JOIN starts ON abs(lat - latitude) <= 0.01e0 AND abs(lon - longitude) <= 0.01e0)
SELECT equipment_id, first_seen, last_seen, message,
  (SELECT count(*) FROM reach r WHERE r.equipment_id IS NOT DISTINCT FROM s.equipment_id) AS roads,
  (SELECT count(*) FROM reach r JOIN readings d ON d.road_name = r.road_name
   WHERE r.equipment_id IS NOT DISTINCT FROM s.equipment_id AND d.ts >= s.first_seen
     AND d.ts < s.last_seen + INTERVAL 5 MINUTE) AS readings
FROM shown s
"""


def incident_type_impact(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """How far traffic slows near incidents, per incident type."""
    ensure_utc(spark)
    incidents = distinct_incidents(read_table(spark, data_dir, "incident_log"), tz)
    return message_reach.incident_type_impact(incidents, read_table(spark, data_dir, "speedband_log"))


INCIDENT_TYPE_IMPACT_SQL = f"""
WITH {INCIDENTS_CTE}, {readings_cte()},
near AS (
  SELECT i.type, i.latitude, i.longitude, i.message, r.link_id,
    avg(r.speed_band) FILTER (WHERE r.ts < i.ingested_at) AS b, avg(r.speed_band) FILTER (WHERE r.ts >= i.ingested_at) AS a
  FROM incidents i JOIN readings r ON abs(r.slat - i.latitude) <= 0.01e0 AND abs(r.slon - i.longitude) <= 0.01e0
    AND r.ts >= i.ingested_at - INTERVAL 1 HOUR AND r.ts < i.ingested_at + INTERVAL 1 HOUR
  WHERE i.latitude <> 0 AND i.longitude <> 0 AND r.speed_band BETWEEN 1 AND 8 AND r.link_id IS NOT NULL
  GROUP BY ALL)
SELECT type, count(DISTINCT (latitude, longitude, coalesce(message, 'none'), message IS NULL)) AS incidents, count(*) AS pairs,
       avg(b) AS band_before, avg(a) AS band_after
FROM near WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY type
"""


def incident_sign_response(spark: SparkSession, data_dir: str, degrees: float = 0.1, seconds: int = 3600,
                           tz: str = DEFAULT_TZ) -> DataFrame:
    """How soon nearby signs put up a new message after an incident reached the feed; unanswered incidents included."""
    ensure_utc(spark)
    incidents = distinct_incidents(read_table(spark, data_dir, "incident_log"), tz).drop("occurred_at")
    return message_reach.incident_sign_response(incidents, read_table(spark, data_dir, "sign_log"), degrees, seconds, tz)


INCIDENT_SIGN_RESPONSE_SQL = f"""
WITH {INCIDENTS_CTE}, {_MESSAGES},
starts AS (SELECT s.equipment_id, s.first_seen, p.latitude AS lat, p.longitude AS lon
           FROM shown s JOIN positions p ON p.equipment_id IS NOT DISTINCT FROM s.equipment_id)
SELECT i.type, i.latitude, i.longitude, i.message, i.ingested_at,
  count(DISTINCT CASE WHEN s.first_seen IS NOT NULL THEN coalesce('x' || s.equipment_id, '') END) AS responding_signs,
  min(s.first_seen) AS first_response_at,
  (epoch_us(min(s.first_seen)) - epoch_us(i.ingested_at)) / 60000000.0 AS response_minutes
FROM incidents i LEFT JOIN starts s ON abs(s.lat - i.latitude) <= 0.1e0 AND abs(s.lon - i.longitude) <= 0.1e0
  AND s.first_seen >= i.ingested_at AND s.first_seen <= i.ingested_at + INTERVAL 1 HOUR
GROUP BY i.type, i.latitude, i.longitude, i.message, i.ingested_at
"""

"""Live feed jobs over a data folder: ingest streams, archive, quarantine and feed health.

The ingest and archive jobs read the stored feed (`feed_envelope`) as a
stream in offset order, write their serving tables and checkpoints below a
fresh folder under the session's checkpoint root, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.operators import decode as dec
from roadflow.operators import quality as qa
from roadflow.plans.sqlparts import occurred
from roadflow.schemas import JSON_STAMPS
from roadflow.session import ensure_utc, fresh_work_dir
from roadflow.sources.feeds import read_feed
from roadflow.sources.sinks import publish_records, write_records
from roadflow.sources.snapshots import flatten_cameras, unwrap_snapshot
from roadflow.sources.tables import read_table, table_path
from roadflow.streaming import aggregates as agg
from roadflow.streaming import archive as arch
from roadflow.streaming import ingest

INCIDENT_COLUMNS = ["seq", "type", "latitude", "longitude", "message", "incident_date", "incident_time",
                    "incident_message", "ingested_at", "occurred_at"]
SPEED_BAND_COLUMNS = ["seq", "link_id", "road_name", "road_category", "speed_band", "min_speed", "max_speed",
                      "start_lon", "start_lat", "end_lon", "end_lat", "ingested_at"]
CAMERA_COLUMNS = ["seq", "camera_id", "image_url", "latitude", "longitude", "img_timestamp", "captured_at"]
SIGN_COLUMNS = ["seq", "equipment_id", "latitude", "longitude", "message", "ingested_at"]
COLUMNS = {"incidents": INCIDENT_COLUMNS, "speed_bands": SPEED_BAND_COLUMNS, "cameras": CAMERA_COLUMNS,
           "signs": SIGN_COLUMNS}


def _envelope(spark: SparkSession, data_dir: str, stream: bool) -> DataFrame:
    ensure_utc(spark)
    return read_feed(spark, "parquet", table_path(data_dir, "feed_envelope"), stream=stream)


def run_feed_ingest(spark: SparkSession, data_dir: str, only=ingest.INGEST_TARGETS, root: str | None = None,
                    period_seconds: int | None = dec.POLL_SECONDS, tz: str = DEFAULT_TZ) -> ingest.IngestTargets:
    """Consume the stored feed as a stream into serving tables; returns where they are."""
    targets = ingest.IngestTargets(root or fresh_work_dir(spark, "ingest"))
    queries = ingest.run_ingest(_envelope(spark, data_dir, True), targets, tz, only=only,
                                period_seconds=period_seconds)
    ingest.await_all(queries)
    return targets


def _ingested(spark, data_dir, name, period_seconds=dec.POLL_SECONDS) -> DataFrame:
    targets = run_feed_ingest(spark, data_dir, only=(name,), period_seconds=period_seconds)
    return ingest.read_serving_table(spark, targets.table(name), COLUMNS[name])


def ingest_incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incident topic into its serving table: decoded, split, first sighting only."""
    return _ingested(spark, data_dir, "incidents")


def ingest_speed_band_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the speed band topic into its serving table: typed, first reading per link and poll."""
    return _ingested(spark, data_dir, "speed_bands")


def ingest_camera_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the camera topic into its serving table: complete frames only."""
    return _ingested(spark, data_dir, "cameras")


def ingest_sign_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sign topic into its serving table: non-empty messages, first per sign and poll."""
    return _ingested(spark, data_dir, "signs")


def speed_bands_first_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed bands deduplicated on the link alone: only each link's first reading ever."""
    return _ingested(spark, data_dir, "speed_bands", period_seconds=None)


def signs_first_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signs deduplicated on the sign alone: each sign's first non-empty message ever."""
    return _ingested(spark, data_dir, "signs", period_seconds=None)


def ingest_live_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four ingest streams from the one stored feed and report rows written per table."""
    targets = run_feed_ingest(spark, data_dir)
    counts = [(name, ingest.read_serving_table(spark, targets.table(name)).count())
              for name in ingest.INGEST_TARGETS]
    return spark.createDataFrame(counts, "target string, rows_written bigint")


# ---- batch definitions of the ingest results (same decoders, batch dedup)

def decoded_batch(spark: SparkSession, data_dir: str, name: str, period_seconds=dec.POLL_SECONDS,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """The ingest result computed in one batch over the stored feed."""
    env = _envelope(spark, data_dir, False)
    if name == "incidents":
        return dec.dedup_incidents(dec.decode_incidents(env, tz)).select(*INCIDENT_COLUMNS)
    if name == "speed_bands":
        return dec.dedup_speed_bands(dec.decode_speed_bands(env), period_seconds).select(*SPEED_BAND_COLUMNS)
    if name == "signs":
        return dec.dedup_signs(dec.decode_signs(env), period_seconds).select(*SIGN_COLUMNS)
    return dec.decode_cameras(env).select(*CAMERA_COLUMNS)


def _obj(topic: str) -> str:
    return (f"(SELECT seq, arrived_at, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END"
            f" AS v FROM feed_envelope WHERE topic = '{topic}')")


def _s(field: str) -> str:
    return f"json_extract_string(v, '$.{field}')"


def _d(field: str) -> str:
    return (f"CASE WHEN json_type(v, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(v, '$.{field}') AS DOUBLE) END")


def _i(field: str) -> str:
    return (f"CASE WHEN json_type(v, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(v, '$.{field}') AS INTEGER) END")


_ING = "date_trunc('second', timezone('UTC', arrived_at))"

INGEST_SPEED_BAND_FEED_SQL = f"""
WITH d AS (
  SELECT seq, {_s('LinkID')} AS link_id, {_s('RoadName')} AS road_name, {_s('RoadCategory')} AS road_category,
    {_i('SpeedBand')} AS speed_band,
    CAST(trunc(TRY_CAST({_s('MinimumSpeed')} AS DECIMAL(38,9))) AS INTEGER) AS min_speed,
    CAST(trunc(TRY_CAST({_s('MaximumSpeed')} AS DECIMAL(38,9))) AS INTEGER) AS max_speed,
    TRY_CAST({_s('StartLon')} AS DOUBLE) AS start_lon, TRY_CAST({_s('StartLat')} AS DOUBLE) AS start_lat,
    TRY_CAST({_s('EndLon')} AS DOUBLE) AS end_lon, TRY_CAST({_s('EndLat')} AS DOUBLE) AS end_lat,
    {_ING} AS ingested_at
  FROM {_obj('traffic_speedbands')})
SELECT * FROM d
QUALIFY row_number() OVER (PARTITION BY link_id, time_bucket(INTERVAL 5 MINUTE, ingested_at) ORDER BY seq) = 1
"""

SPEED_BANDS_FIRST_EVER_SQL = INGEST_SPEED_BAND_FEED_SQL.replace(
    "PARTITION BY link_id, time_bucket(INTERVAL 5 MINUTE, ingested_at)", "PARTITION BY link_id")

_SIGNS_DECODED = f"""
  SELECT seq, {_s('EquipmentID')} AS equipment_id, {_d('Latitude')} AS latitude, {_d('Longitude')} AS longitude,
    {_s('Message')} AS message, {_ING} AS ingested_at
  FROM {_obj('traffic_vms')}"""

INGEST_SIGN_FEED_SQL = f"""
SELECT * FROM ({_SIGNS_DECODED}) WHERE message IS NOT NULL AND message <> ''
QUALIFY row_number() OVER (PARTITION BY equipment_id, time_bucket(INTERVAL 5 MINUTE, ingested_at) ORDER BY seq) = 1
"""

SIGNS_FIRST_EVER_SQL = INGEST_SIGN_FEED_SQL.replace(
    "PARTITION BY equipment_id, time_bucket(INTERVAL 5 MINUTE, ingested_at)", "PARTITION BY equipment_id")

INGEST_CAMERA_FEED_SQL = f"""
SELECT * FROM (
  SELECT seq, {_s('camera_id')} AS camera_id, {_s('image_url')} AS image_url, {_d('latitude')} AS latitude,
    {_d('longitude')} AS longitude, {_s('img_timestamp')} AS img_timestamp,
    timezone('UTC', TRY_CAST({_s('img_timestamp')} AS TIMESTAMPTZ)) AS captured_at
  FROM {_obj('traffic_images')})
WHERE camera_id IS NOT NULL AND image_url IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND img_timestamp IS NOT NULL
"""

INGEST_INCIDENT_FEED_SQL = f"""
WITH d AS (
  SELECT seq, {_s('Type')} AS type, {_d('Latitude')} AS latitude, {_d('Longitude')} AS longitude,
    {_s('Message')} AS message, {_ING} AS ingested_at
  FROM {_obj('traffic_incidents')}),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY type, latitude, longitude, message ORDER BY seq) = 1)
SELECT seq, type, latitude, longitude, message,
  regexp_extract(message, '\\((\\d{{1,2}}/\\d{{1,2}})\\)\\d{{1,2}}:\\d{{2}}', 1) AS incident_date,
  regexp_extract(message, '(\\d{{1,2}}:\\d{{2}})', 1) AS incident_time,
  trim(regexp_replace(message, '\\(\\d{{1,2}}/\\d{{1,2}}\\)\\s*\\d{{1,2}}:\\d{{2}}\\s*', '', 'g'), ' ')
    AS incident_message,
  ingested_at, {occurred('message', 'ingested_at')} AS occurred_at
FROM f
"""

INGEST_LIVE_FEEDS_SQL = f"""
SELECT 'incidents' AS target, (SELECT count(*) FROM ({INGEST_INCIDENT_FEED_SQL})) AS rows_written
UNION ALL SELECT 'speed_bands', (SELECT count(*) FROM ({INGEST_SPEED_BAND_FEED_SQL}))
UNION ALL SELECT 'cameras', (SELECT count(*) FROM ({INGEST_CAMERA_FEED_SQL}))
UNION ALL SELECT 'signs', (SELECT count(*) FROM ({INGEST_SIGN_FEED_SQL}))
"""


# ---- quarantine, health and archive

def quarantine_job(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Write bad records to `quarantine_path` and return the good records unchanged."""
    bad, good = dec.quarantine_records(_envelope(spark, data_dir, False))
    bad.write.mode("append").parquet(quarantine_path)
    return good


def quarantine_malformed_records(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Set aside feed records that cannot be decoded for their topic; returns the quarantine table."""
    path = quarantine_path or fresh_work_dir(spark, "quarantine")
    quarantine_job(spark, data_dir, path)
    return spark.read.parquet(path).select("seq", "topic", "value", "reason")


_TOPIC_KEYS = {
    "traffic_incidents": ["Type", "Latitude", "Longitude", "Message"],
    "traffic_speedbands": ["LinkID", "RoadName", "RoadCategory", "SpeedBand", "MinimumSpeed", "MaximumSpeed",
                           "StartLon", "StartLat", "EndLon", "EndLat"],
    "traffic_vms": ["EquipmentID", "Latitude", "Longitude", "Message"],
    "traffic_images": ["camera_id", "image_url", "latitude", "longitude", "img_timestamp"],
}
_KNOWN = " ".join(
    f"WHEN topic = '{t}' AND NOT list_has_any(json_keys(value), {['' + k for k in ks]}) THEN 'no_known_field'"
    for t, ks in _TOPIC_KEYS.items())
_REASON = f"""CASE WHEN topic NOT IN ({', '.join(repr(t) for t in _TOPIC_KEYS)}) THEN 'unknown_topic'
  WHEN value IS NULL THEN 'null_value'
  WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'unparseable'
  {_KNOWN} END"""

QUARANTINE_MALFORMED_RECORDS_SQL = f"""
SELECT seq, topic, value, reason FROM (SELECT *, {_REASON} AS reason FROM feed_envelope) WHERE reason IS NOT NULL
"""


def feed_quality_daily(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily volume and health of each feed topic."""
    return qa.feed_quality_daily(_envelope(spark, data_dir, False), tz)


FEED_QUALITY_DAILY_SQL = f"""
WITH e AS (SELECT *, {_REASON} AS reason,
             max(arrived_at) OVER (PARTITION BY topic ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS pm
           FROM feed_envelope)
SELECT topic, CAST(timezone('UTC', arrived_at) + INTERVAL 8 HOUR AS DATE) AS local_date, count(*) AS records,
  count(*) FILTER (WHERE reason IS NOT NULL) AS bad_records, count(DISTINCT value) AS distinct_values,
  count(*) - count(DISTINCT value) - count(*) FILTER (WHERE value IS NULL) AS repeated_records,
  count(*) FILTER (WHERE arrived_at < pm) AS late_records
FROM e GROUP BY 1, 2
"""


def archive_feed_records(spark: SparkSession, data_dir: str, fmt: str = "json") -> DataFrame:
    """Stream every raw incident, speed band and sign record into the date-partitioned archive."""
    root = fresh_work_dir(spark, "archive")
    q = arch.archive_feed(_envelope(spark, data_dir, True), f"{root}/archive", f"{root}/checkpoint", fmt)
    ingest.await_all([q])
    schema = "seq BIGINT, archived_at TIMESTAMP, payload STRING, topic STRING, ingest_date DATE"
    return (spark.read.schema(schema).format(fmt).load(f"{root}/archive")
            .select("seq", "topic", "ingest_date", "archived_at", "payload"))


ARCHIVE_FEED_RECORDS_SQL = """
SELECT seq, topic, CAST(timezone('UTC', arrived_at) AS DATE) AS ingest_date, timezone('UTC', arrived_at) AS archived_at,
       value AS payload
FROM feed_envelope WHERE topic IN ('traffic_incidents', 'traffic_speedbands', 'traffic_vms')
"""


# ---- camera documents and provider responses

# Topic that the records of each polled provider feed belong to.
FEED_TOPICS = {"speedbands": "traffic_speedbands", "incidents": "traffic_incidents", "vms": "traffic_vms"}


def unwrap_api_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed provider responses as single feed records: one row per element, ready for its topic's decoder.

    Refused, failed, empty and cut-off responses give no records.
    """
    ensure_utc(spark)
    topics = F.create_map(*[F.lit(x) for pair in FEED_TOPICS.items() for x in pair])
    responses = spark.read.parquet(table_path(data_dir, "provider_responses"))
    records = unwrap_snapshot(responses, keep=("response_id", "fetched_at", "feed"))
    return records.select("response_id", "fetched_at", F.try_element_at(topics, F.col("feed")).alias("topic"),
                          "position", "value")


def publish_camera_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Serialise flattened camera frames as JSON records for the image topic and write them.

    `target` is 'kafka' (with options set on the session's Kafka writer) or a
    folder for a JSON file sink; by default a fresh folder.  Returns the
    records as written.
    """
    ensure_utc(spark)
    frames = flatten_cameras(read_table(spark, data_dir, "camera_snapshots")).select(
        "fetched_at", "camera_id", "image_url", "latitude", "longitude", "img_timestamp")
    records = publish_records(frames, "traffic_images")
    path = target or fresh_work_dir(spark, "camera_records")
    write_records(records, path)
    if path == "kafka":
        return records.select("fetched_at", "topic", "value")
    return (spark.read.options(**JSON_STAMPS).schema("fetched_at TIMESTAMP, key STRING, value STRING, topic STRING").json(path)
            .select("fetched_at", "topic", "value"))


# ---- live aggregates

def _speed_band_totals(spark: SparkSession, data_dir: str, totals_for) -> tuple:
    root = fresh_work_dir(spark, "speed_band_totals")
    totals = totals_for(f"{root}/totals")
    dedup = ingest.speed_band_stream(_envelope(spark, data_dir, True))
    q = ingest.write_first_sightings(dedup, f"{root}/speed_bands", f"{root}/checkpoint", on_fresh=totals.update)
    ingest.await_all([q])
    return totals


def live_jam_summary_stream(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Running jam count and mean jammed speed per local day over the live speed band stream."""
    totals = _speed_band_totals(spark, data_dir, lambda root: agg.jam_totals(root, 3, tz))
    state = totals.latest(spark, "local_date date, jam_count bigint, speed_sum double, speed_n bigint")
    return agg.jam_summary_result(state)


LIVE_JAM_SUMMARY_STREAM_SQL = f"""
WITH b AS ({INGEST_SPEED_BAND_FEED_SQL})
SELECT CAST(ingested_at + INTERVAL 8 HOUR AS DATE) AS local_date, count(*) FILTER (WHERE speed_band < 3) AS jam_count,
       avg(CASE WHEN speed_band < 3 THEN (min_speed + max_speed) / 2.0 END) AS avg_speed
FROM b GROUP BY 1
"""


def congestion_profile_stream(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Congestion profile per road and local hour maintained from the live speed band stream."""
    totals = _speed_band_totals(spark, data_dir, lambda root: agg.profile_totals(root, tz))
    state = totals.latest(spark, "road_name string, hour_of_day int, band_sum bigint, band_n bigint")
    return agg.profile_result(state)


CONGESTION_PROFILE_STREAM_SQL = f"""
WITH b AS ({INGEST_SPEED_BAND_FEED_SQL}),
a AS (SELECT road_name, CAST(hour(ingested_at + INTERVAL 8 HOUR) AS INTEGER) AS hour_of_day,
             avg(speed_band) AS average_speedband FROM b GROUP BY 1, 2)
SELECT road_name, hour_of_day, average_speedband, round(average_speedband) AS rounded_speedband,
  CASE WHEN round(average_speedband) IN (1, 2) THEN 'Heavy congestion'
       WHEN round(average_speedband) IN (3, 4) THEN 'Moderate congestion'
       WHEN round(average_speedband) IN (5, 6) THEN 'Light to moderate congestion'
       WHEN round(average_speedband) IN (7, 8) THEN 'Light congestion' ELSE 'Unknown' END AS speedband_description
FROM a
"""


def incident_counts_hourly_stream(spark: SparkSession, data_dir: str, lateness_hours: int = 3,
                                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Stream the stored feed through the hourly new-incident count; returns every window.

    Windows are emitted once final while the stream runs; at the end of the
    stored (bounded) feed the windows still open are added, which gives the
    same result as `incident_counts_hourly`.
    """
    root = fresh_work_dir(spark, "hourly_incidents")
    q = agg.start_new_incident_windows(_envelope(spark, data_dir, True), root, lateness_hours, tz)
    ingest.await_all([q])
    return agg.emitted_windows(spark, root, include_open=True)


def incident_counts_hourly(spark: SparkSession, data_dir: str, lateness_hours: int = 3,
                           tz: str = DEFAULT_TZ) -> DataFrame:
    """First-seen incidents per type and UTC hour of arrival, ignoring records later than the bound.

    A record is late when its arrival is more than `lateness_hours` before the
    latest arrival among lower offsets (a prefix maximum over the whole feed);
    first sightings are taken among the records that are not late.
    """
    env = _envelope(spark, data_dir, False)
    marked = qa.prior_max(env, "seq", "arrived_at")
    on_time = marked.where(F.col("prior_max").isNull() | (
        F.col("arrived_at") >= F.col("prior_max") - F.make_dt_interval(F.lit(0), F.lit(lateness_hours))))
    firsts = dec.dedup_incidents(dec.decode_incidents(on_time.drop("prior_max"), tz))
    return (firsts.groupBy(F.date_trunc("hour", "ingested_at").alias("window_start"), "type")
            .agg(F.count("*").alias("new_incidents")))


INCIDENT_COUNTS_HOURLY_STREAM_SQL = f"""
WITH e AS (SELECT *, max(arrived_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM feed_envelope),
ok AS (SELECT * FROM e WHERE topic = 'traffic_incidents' AND (pm IS NULL OR arrived_at >= pm - INTERVAL 3 HOUR)),
d AS (SELECT seq, arrived_at, {_s('Type')} AS type, {_d('Latitude')} AS latitude, {_d('Longitude')} AS longitude,
             {_s('Message')} AS message
      FROM (SELECT seq, arrived_at, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
            FROM ok)),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY type, latitude, longitude, message ORDER BY seq) = 1)
SELECT date_trunc('hour', timezone('UTC', arrived_at)) AS window_start, type, count(*) AS new_incidents
FROM f GROUP BY 1, 2
"""

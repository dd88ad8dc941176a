"""Decoding the mixed live feed into typed per-feed records.

Every decoder takes an envelope `(seq, topic, value, arrived_at)` - batch or
streaming - picks its topic and parses the JSON payload with the topic's wire
schema.  Broken, null or off-schema payloads decode to null fields rather than
failing the job; deduplication is separate (see `dedup_*`).
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.messages import incident_body, incident_date, incident_time, with_report_time
from roadflow.functions.numeric import degrees_from_text, speed_from_text
from roadflow.functions.timefns import epoch_bucket, trunc_seconds
from roadflow.operators.common import first_by_seq
from roadflow.schemas import (IMAGE_WIRE, INCIDENT_WIRE, SIGN_WIRE, SPEED_BAND_WIRE, TOPIC_IMAGES,
                              TOPIC_INCIDENTS, TOPIC_SIGNS, TOPIC_SPEED_BANDS, WIRE_SCHEMAS)

POLL_SECONDS = 300


def route_topic(envelope: DataFrame, topic: str) -> DataFrame:
    """Records of one feed out of the mixed stream."""
    return envelope.where(F.col("topic") == F.lit(topic))


def _carried(envelope: DataFrame) -> list[str]:
    """Envelope columns carried through decoding: the offset and, from Kafka, its partition."""
    return ["seq"] + [c for c in ("partition",) if c in envelope.columns]


#: Member names that no payload can know.
_ENCLOSED = [f"{name}-{uuid4().hex}" for name in ("value", "end")]
_STRICT = {"allowSingleQuotes": "false"}


def is_json_object(value: Column) -> Column:
    """Whether `value` is one complete JSON object with nothing after it.

    Parsers stop at the end of the first object; as a member of an enclosing
    object, anything that follows it shows.  Spark's parser also takes single
    quotes for double ones; values that hold any are parsed once more without that.
    """
    first, last = _ENCLOSED
    members = F.json_object_keys(F.concat(F.lit(f'{{"{first}":'), value, F.lit(f',"{last}":1}}')))
    quoted = F.when(value.contains("'"), F.from_json(value, "map<string,string>", _STRICT).isNotNull()).otherwise(True)
    return F.coalesce(F.json_object_keys(value).isNotNull() & (members == F.array(F.lit(first), F.lit(last))) & quoted,
                      F.lit(False))


def _payload(schema) -> Column:
    """Parsed payload; anything but one complete JSON object decodes to all-null fields."""
    return parsed_payload(F.col("value"), schema)


def parsed_payload(value: Column, schema) -> Column:
    return F.when(is_json_object(value), F.from_json(value, schema, {"mode": "PERMISSIVE", **_STRICT}))


def stamp_ingest(df: DataFrame, at: str = "arrived_at") -> DataFrame:
    """`ingested_at`: arrival time truncated to the second."""
    return df.withColumn("ingested_at", trunc_seconds(F.col(at)))


def decode_incidents(envelope: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Incident records with the message split into report date, time and body."""
    p = _payload(INCIDENT_WIRE)
    rows = route_topic(envelope, TOPIC_INCIDENTS).select(
        *_carried(envelope), p.getField("Type").alias("type"), p.getField("Latitude").alias("latitude"),
        p.getField("Longitude").alias("longitude"), p.getField("Message").alias("message"),
        trunc_seconds(F.col("arrived_at")).alias("ingested_at"))
    split = rows.select(
        *_carried(envelope), "type", "latitude", "longitude", "message",
        incident_date(F.col("message")).alias("incident_date"),
        incident_time(F.col("message")).alias("incident_time"),
        incident_body(F.col("message")).alias("incident_message"),
        "ingested_at")
    return with_report_time(split, "message", F.col("ingested_at"), "occurred_at", tz)


def decode_speed_bands(envelope: DataFrame) -> DataFrame:
    """Speed band records with speeds as whole km/h and coordinates as degrees."""
    p = _payload(SPEED_BAND_WIRE)
    return route_topic(envelope, TOPIC_SPEED_BANDS).select(
        *_carried(envelope),
        p.getField("LinkID").alias("link_id"),
        p.getField("RoadName").alias("road_name"),
        p.getField("RoadCategory").alias("road_category"),
        p.getField("SpeedBand").alias("speed_band"),
        speed_from_text(p.getField("MinimumSpeed")).alias("min_speed"),
        speed_from_text(p.getField("MaximumSpeed")).alias("max_speed"),
        degrees_from_text(p.getField("StartLon")).alias("start_lon"),
        degrees_from_text(p.getField("StartLat")).alias("start_lat"),
        degrees_from_text(p.getField("EndLon")).alias("end_lon"),
        degrees_from_text(p.getField("EndLat")).alias("end_lat"),
        trunc_seconds(F.col("arrived_at")).alias("ingested_at"))


def decode_cameras(envelope: DataFrame) -> DataFrame:
    """Camera frame records; only complete ones (all five fields present) are kept."""
    p = _payload(IMAGE_WIRE)
    fields = ["camera_id", "image_url", "latitude", "longitude", "img_timestamp"]
    rows = route_topic(envelope, TOPIC_IMAGES).select(*_carried(envelope), *[p.getField(f).alias(f) for f in fields])
    return (rows.na.drop(how="any", subset=fields)
            .withColumn("captured_at", F.col("img_timestamp").try_cast("timestamp")))


def decode_signs(envelope: DataFrame) -> DataFrame:
    """Sign messages; null and empty messages are dropped, whitespace-only ones kept."""
    p = _payload(SIGN_WIRE)
    rows = route_topic(envelope, TOPIC_SIGNS).select(
        *_carried(envelope), p.getField("EquipmentID").alias("equipment_id"), p.getField("Latitude").alias("latitude"),
        p.getField("Longitude").alias("longitude"), p.getField("Message").alias("message"),
        trunc_seconds(F.col("arrived_at")).alias("ingested_at"))
    return rows.where(F.col("message").isNotNull() & (F.col("message") != F.lit("")))


INCIDENT_KEY = ["type", "latitude", "longitude", "message"]


def poll_bucket(ts: Column, seconds: int = POLL_SECONDS) -> Column:
    return epoch_bucket(ts, seconds)


def dedup_incidents(incidents: DataFrame) -> DataFrame:
    """First sighting (lowest seq) per (type, latitude, longitude, message)."""
    return first_by_seq(incidents, INCIDENT_KEY)


def dedup_speed_bands(bands: DataFrame, period_seconds: int | None = POLL_SECONDS) -> DataFrame:
    """First reading per link, per poll period when `period_seconds` is set, else ever."""
    if period_seconds is None:
        return first_by_seq(bands, ["link_id"])
    keyed = bands.withColumn("_bucket", poll_bucket(F.col("ingested_at"), period_seconds))
    return first_by_seq(keyed, ["link_id", "_bucket"]).drop("_bucket")


def dedup_signs(signs: DataFrame, period_seconds: int | None = POLL_SECONDS) -> DataFrame:
    """First non-empty message per sign, per poll period when set, else ever."""
    if period_seconds is None:
        return first_by_seq(signs, ["equipment_id"])
    keyed = signs.withColumn("_bucket", poll_bucket(F.col("ingested_at"), period_seconds))
    return first_by_seq(keyed, ["equipment_id", "_bucket"]).drop("_bucket")


# Field names a payload of each topic may carry.
TOPIC_FIELDS = {topic: [f.name for f in schema.fields] for topic, schema in WIRE_SCHEMAS.items()}


def classify_records(envelope: DataFrame) -> DataFrame:
    """Adds `reason`: why a record cannot be decoded for its topic, or null when it can.

    'unknown_topic' for other topics, 'null_value' for a null payload,
    'unparseable' when the payload is not one complete JSON object and
    'no_known_field' when the object has none of its topic's field names.
    """
    keys = F.json_object_keys(F.col("value"))
    reason = F.when(~F.col("topic").isin(*TOPIC_FIELDS), F.lit("unknown_topic"))
    reason = reason.when(F.col("value").isNull(), F.lit("null_value"))
    reason = reason.when(~is_json_object(F.col("value")), F.lit("unparseable"))
    for topic, fields in TOPIC_FIELDS.items():
        reason = reason.when((F.col("topic") == topic) & ~F.arrays_overlap(keys, F.array(*map(F.lit, fields))),
                             F.lit("no_known_field"))
    return envelope.withColumn("reason", reason)


def quarantine_records(envelope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (quarantined records with a reason, good records unchanged)."""
    classified = classify_records(envelope)
    bad = classified.where(F.col("reason").isNotNull()).select("seq", "topic", "value", "reason")
    good = classified.where(F.col("reason").isNull()).drop("reason")
    return bad, good

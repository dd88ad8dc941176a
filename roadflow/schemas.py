"""Schemas of feed payloads, archives and yearly statistics.

Feed payload field names are case-sensitive and every field is nullable.
Speeds and coordinates of the speed band feed travel as texts and are typed
after decoding, so a dirty value nulls one field instead of the whole record.
"""

from pyspark.sql import types as T

S, I, D, L, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Mixed live feed: one JSON text per record, tagged with its topic.
ENVELOPE = _struct(("seq", L), ("topic", S), ("value", S), ("arrived_at", TS))

# Stamps in JSON files keep their microseconds; Spark's default writes milliseconds.
JSON_STAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

TOPIC_INCIDENTS = "traffic_incidents"
TOPIC_SPEED_BANDS = "traffic_speedbands"
TOPIC_SIGNS = "traffic_vms"
TOPIC_IMAGES = "traffic_images"
TOPICS = (TOPIC_INCIDENTS, TOPIC_SPEED_BANDS, TOPIC_SIGNS, TOPIC_IMAGES)

# Wire form of each topic's payload.
INCIDENT_WIRE = _struct(("Type", S), ("Latitude", D), ("Longitude", D), ("Message", S))
SPEED_BAND_WIRE = _struct(("LinkID", S), ("RoadName", S), ("RoadCategory", S), ("SpeedBand", I),
                          ("MinimumSpeed", S), ("MaximumSpeed", S), ("StartLon", S), ("StartLat", S),
                          ("EndLon", S), ("EndLat", S))
SIGN_WIRE = _struct(("EquipmentID", S), ("Latitude", D), ("Longitude", D), ("Message", S))
IMAGE_WIRE = _struct(("camera_id", S), ("image_url", S), ("latitude", D), ("longitude", D),
                     ("img_timestamp", S))

WIRE_SCHEMAS = {
    TOPIC_INCIDENTS: INCIDENT_WIRE,
    TOPIC_SPEED_BANDS: SPEED_BAND_WIRE,
    TOPIC_SIGNS: SIGN_WIRE,
    TOPIC_IMAGES: IMAGE_WIRE,
}

# Raw archives, one row per archived line; `logged_at` is naive UTC ISO text.
SPEEDBAND_LOG = _struct(("logged_at", S), ("link_id", S), ("road_name", S), ("road_category", S),
                        ("speed_band", I), ("minimum_speed", S), ("maximum_speed", S),
                        ("start_lon", S), ("start_lat", S), ("end_lon", S), ("end_lat", S))
INCIDENT_LOG = _struct(("logged_at", S), ("type", S), ("latitude", D), ("longitude", D), ("message", S))
SIGN_LOG = _struct(("logged_at", S), ("equipment_id", S), ("latitude", D), ("longitude", D), ("message", S))

# Camera API documents, one row per poll.
CAMERA_LOCATION = _struct(("latitude", D), ("longitude", D))
CAMERA_ELEMENT = _struct(("camera_id", S), ("image", S), ("location", CAMERA_LOCATION))
CAMERA_ITEM = _struct(("timestamp", S), ("cameras", T.ArrayType(CAMERA_ELEMENT)))
CAMERA_SNAPSHOTS = _struct(("fetched_at", TS), ("items", T.ArrayType(CAMERA_ITEM)))
CAMERA_PLACES = _struct(("camera_id", S), ("place", S))

# Yearly statistics.
VEHICLE_MAKES = _struct(("vehicle_class", S), ("year", I), ("make", S), ("fuel_type", S), ("number", I))
VEHICLE_ENGINES = _struct(("vehicle_class", S), ("year", I), ("cc_rating", S), ("number", I))
ROAD_YEARLY = _struct(("year", I), ("ave_speed_expressway", T.FloatType()),
                      ("ave_speed_arterial_roads", T.FloatType()),
                      ("ave_daily_traffic_volume_entering_city", I))
SIGNAL_COUNTS = _struct(("year", I), ("traffic_lights", I))

TABLE_SCHEMAS = {
    "feed_envelope": ENVELOPE,
    "speedband_log": SPEEDBAND_LOG,
    "incident_log": INCIDENT_LOG,
    "sign_log": SIGN_LOG,
    "camera_snapshots": CAMERA_SNAPSHOTS,
    "camera_places": CAMERA_PLACES,
    "vehicle_makes": VEHICLE_MAKES,
    "vehicle_engines": VEHICLE_ENGINES,
    "road_yearly": ROAD_YEARLY,
    "signal_counts": SIGNAL_COUNTS,
}

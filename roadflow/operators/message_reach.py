"""What signs and incidents do to traffic: who saw a message, who was warned, how far an incident slows its surroundings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow import DEFAULT_TZ
from roadflow.functions.numeric import degrees_from_text
from roadflow.operators.decode import POLL_SECONDS
from roadflow.operators.incidents import INCIDENT_KEY
from roadflow.operators.proximity import box_pairs, codes, with_near
from roadflow.operators.running_sums import HOUR_US
from roadflow.operators.signs import sign_message_periods
from roadflow.operators.speed import speed_readings

_US = 1_000_000
_BLOCK_US = 2 * HOUR_US
_MESSAGE = ["equipment_id", "first_seen", "last_seen", "message"]


def _new_messages(sign_log: DataFrame, tz: str) -> DataFrame:
    return (sign_message_periods(sign_log, tz).where(F.col("message").isNotNull() & (F.col("message") != ""))
            .select(*_MESSAGE))


def _sign_positions(sign_log: DataFrame, lat: str, lon: str) -> DataFrame:
    return sign_log.select(F.col("equipment_id").alias("sign"), F.col("latitude").alias(lat),
                           F.col("longitude").alias(lon)).distinct()


def _readings_meanwhile(shown: pa.Table, readings: pa.Table) -> pa.Table:
    """Parts of shown messages within one block of time, with the block's readings on their `roads` meanwhile."""
    names = pc.unique(readings["road_name"].combine_chunks())
    road = pc.index_in(readings["road_name"], value_set=names).to_numpy()
    roads = shown["roads"].combine_chunks()
    part = np.repeat(np.arange(len(roads)), pc.list_value_length(roads).to_numpy(zero_copy_only=False))
    asked = pc.index_in(roads.flatten(), value_set=names).fill_null(-1).to_numpy(zero_copy_only=False)
    part, asked = part[asked >= 0], asked[asked >= 0].astype("int64")
    # One sorted list of road and time: the readings of a span are those between two places in it.
    stamps = np.sort(road.astype("int64") * (_BLOCK_US + 1) + readings["t"].to_numpy() % _BLOCK_US)
    start, end = (np.searchsorted(stamps, asked * (_BLOCK_US + 1) + shown[c].to_numpy()[part]) for c in ("start", "end"))
    found = np.bincount(part, end - start, minlength=len(roads)).astype("int64")
    return shown.select(_MESSAGE).append_column("roads", pc.list_value_length(roads).cast("int64")).append_column(
        "readings", pa.array(found))


def sign_message_exposure(sign_log: DataFrame, log: DataFrame, degrees: float = 0.01, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per shown message, the roads within reach of its sign and their readings while it was shown.

    A message is shown from its first sighting until one poll after its last one.  A road is within reach when one of
    its links starts within `degrees` of the sign.  Readings are distinct archive rows; empty messages are left out.
    Messages meet the readings block of time by block of time, so that no row per message and road is needed.
    """
    shown = _new_messages(sign_log, tz)
    starts = log.where(F.col("road_name").isNotNull()).select(
        "road_name", degrees_from_text(F.col("start_lat")).alias("b_lat"),
        degrees_from_text(F.col("start_lon")).alias("b_lon")).distinct()
    reach = (box_pairs(_sign_positions(sign_log, "a_lat", "a_lon"), starts, degrees).select("sign", "road_name").distinct()
             .groupBy("sign").agg(F.sort_array(F.collect_list("road_name")).alias("roads")))
    first, last = F.unix_micros("first_seen"), F.unix_micros("last_seen") + F.lit(POLL_SECONDS * _US)
    begin = F.col("block") * F.lit(_BLOCK_US)
    parts = (shown.withColumn("block", F.explode(F.sequence(F.floor(first / F.lit(_BLOCK_US)), F.floor((last - 1) / F.lit(_BLOCK_US)))))
             .join(reach, F.col("equipment_id").eqNullSafe(F.col("sign")), "left")
             .select("block", *_MESSAGE, F.coalesce("roads", F.array().cast("array<string>")).alias("roads"),
                     F.greatest(first - begin, F.lit(0)).alias("start"), F.least(last - begin, F.lit(_BLOCK_US)).alias("end")))
    readings = speed_readings(log, columns=("road_name", "ts")).where(F.col("road_name").isNotNull()).select("road_name", F.unix_micros("ts").alias("t"))
    counted = (parts.groupBy("block").cogroup(readings.groupBy(F.floor(F.col("t") / F.lit(_BLOCK_US)).alias("block")))
               .applyInArrow(_readings_meanwhile, StructType([*shown.schema.fields, *StructType.fromDDL("roads long, readings long")])))
    return counted.groupBy(*_MESSAGE).agg(F.max("roads").alias("roads"), F.sum("readings").alias("readings"))


def _slowing(readings: pa.Table):
    link, band, t = codes(readings["link_id"]), readings["speed_band"].to_numpy(), readings["b_t"].to_numpy()

    def means(lat, lon, at, near):
        links, place = np.unique(link[near], return_inverse=True)
        place = place + len(links) * (t[near] >= at)
        number = np.bincount(place, minlength=2 * len(links)).reshape(2, -1)
        bands = np.bincount(place, band[near], minlength=2 * len(links)).reshape(2, -1)
        both = (number > 0).all(axis=0)
        before, after = (bands[:, both] / number[:, both]).sum(axis=1)
        return both.sum(), before, after
    return means


def incident_type_impact(incidents: DataFrame, log: DataFrame, degrees: float = 0.01) -> DataFrame:
    """Mean speed band on links near incidents in the hour before and after they reach the feed, per incident type.

    Every pair of an incident and a link with readings in both hours weighs the same.  Links are taken at the places
    where their readings start, so a link whose geometry changes counts where it was.
    """
    readings = (speed_readings(log, columns=("link_id", "speed_band", "slat", "slon", "ts"))
                .where(F.col("speed_band").between(1, 8) & F.col("link_id").isNotNull())
                .select("link_id", "speed_band", F.col("slat").alias("b_lat"), F.col("slon").alias("b_lon"),
                        F.unix_micros("ts").alias("b_t")))
    placed = incidents.where((F.col("latitude") != 0) & (F.col("longitude") != 0)).select(
        "type", F.unix_micros("ingested_at").alias("p_t"), F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    each = with_near(placed, readings, degrees, -HOUR_US, HOUR_US - 1, _slowing, "pairs long, before double, after double")
    return each.where("pairs > 0").groupBy("type").agg(
        F.count("*").alias("incidents"), F.sum("pairs").alias("pairs"),
        (F.sum("before") / F.sum("pairs")).alias("band_before"), (F.sum("after") / F.sum("pairs")).alias("band_after"))


def _answers(starts: pa.Table):
    sign, t = codes(starts["sign"]), starts["b_t"].to_numpy()
    return lambda lat, lon, at, near: (len(np.unique(sign[near])), t[near[0]])


def incident_sign_response(incidents: DataFrame, sign_log: DataFrame, degrees: float = 0.1, seconds: int = 3600,
                           tz: str = DEFAULT_TZ) -> DataFrame:
    """For each incident, how many nearby signs put up a new message within `seconds`, and how soon the first did.

    Incidents without an answer are included.
    """
    starts = (_new_messages(sign_log, tz).select("equipment_id", F.unix_micros("first_seen").alias("b_t")).distinct()
              .join(_sign_positions(sign_log, "b_lat", "b_lon"), F.col("equipment_id").eqNullSafe(F.col("sign"))).drop("equipment_id"))
    placed = incidents.select(*INCIDENT_KEY, "ingested_at", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                              F.unix_micros("ingested_at").alias("p_t"))
    answered = with_near(placed, starts, degrees, 0, seconds * _US, _answers, "signs long, first long")
    return answered.select(*INCIDENT_KEY, "ingested_at", F.coalesce("signs", F.lit(0)).alias("responding_signs"),
                           F.timestamp_micros("first").alias("first_response_at"),
                           ((F.col("first") - F.col("p_t")) / F.lit(60.0 * _US)).alias("response_minutes"))

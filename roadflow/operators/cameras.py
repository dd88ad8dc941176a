"""Camera frame analytics over flattened camera snapshots."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.operators.common import first_per_group
from roadflow.operators.incidents import INCIDENT_KEY
from roadflow.operators.proximity import codes, with_near


def latest_per_camera(frames: DataFrame) -> DataFrame:
    """The newest frame of each camera (exactly one per camera id, null its own group)."""
    order = [F.col("captured_at").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(),
             F.col("image_url").asc_nulls_last()]
    top = first_per_group(frames, ["camera_id"], order)
    return top.select("camera_id", "image_url", "latitude", "longitude", "img_timestamp", "captured_at",
                      "fetched_at")


def label_cameras(cameras: DataFrame, places: DataFrame) -> DataFrame:
    """Left lookup of each camera's place name; an unknown camera is labelled by its id."""
    dim = places.groupBy("camera_id").agg(F.min("place").alias("place"))
    joined = cameras.join(dim, "camera_id", "left")
    return joined.withColumn("road_name", F.coalesce(F.col("place"), F.col("camera_id"))).drop("place")


def labelled_latest_cameras(frames: DataFrame, places: DataFrame) -> DataFrame:
    latest = latest_per_camera(frames)
    return label_cameras(latest, places).select("camera_id", "road_name", "image_url", "latitude", "longitude",
                                                "captured_at")


def retain_latest_frames(frames: DataFrame) -> DataFrame:
    """Frames at their camera's newest `captured_at` (all ties kept), plus unprovable ones.

    The per-camera maximum is a small aggregate joined back on (camera,
    time); frames without a camera id or time are kept as not provably old.
    """
    newest = (frames.where(F.col("camera_id").isNotNull())
              .groupBy("camera_id").agg(F.max("captured_at").alias("captured_at")))
    keyed = frames.where(F.col("camera_id").isNotNull() & F.col("captured_at").isNotNull())
    survivors = keyed.join(newest, ["camera_id", "captured_at"], "left_semi")
    unknown = frames.where(F.col("camera_id").isNull() | F.col("captured_at").isNull())
    return survivors.unionByName(unknown).select(*frames.columns)


def camera_outages(snapshots: DataFrame, frames: DataFrame, polls: int) -> DataFrame:
    """Per camera: polls with and without a usable frame and the longest gap between usable ones.

    `polls` is the number of distinct poll times of the snapshot table.  Gaps
    are taken inside (camera, day) windows, plus one gap per day boundary from
    a small per-(camera, day) table of first and last polls, so no task holds
    a camera's whole history.
    """
    usable = (frames.where(F.col("camera_id").isNotNull() & F.col("image_url").isNotNull()
                           & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("camera_id", "fetched_at", F.to_date("fetched_at").alias("day")).distinct())
    minutes = (F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(
        Window.partitionBy("camera_id", "day").orderBy("fetched_at")))) / F.lit(60_000_000.0)
    in_day = (usable.withColumn("_gap", minutes).groupBy("camera_id", "day")
              .agg(F.count("*").alias("_n"), F.max("_gap").alias("_gap"),
                   F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")))
    by_day = Window.partitionBy("camera_id").orderBy("day")
    across = (F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_day))) / F.lit(60_000_000.0)
    per_cam = (in_day.withColumn("_cross", across).groupBy("camera_id")
               .agg(F.sum("_n").alias("polls_usable"),
                    F.greatest(F.max("_gap"), F.max("_cross")).alias("longest_gap_minutes")))
    seen = frames.where(F.col("camera_id").isNotNull()).select("camera_id").distinct()
    out = seen.join(per_cam, "camera_id", "left")
    usable_polls = F.coalesce(F.col("polls_usable"), F.lit(0)).cast("long")
    return out.select("camera_id", usable_polls.alias("polls_usable"),
                      (F.lit(polls).cast("long") - usable_polls).alias("polls_missing"),
                      "longest_gap_minutes")


def camera_place_coverage(frames: DataFrame, places: DataFrame) -> DataFrame:
    """Cameras seen without a place name ('unlabelled'), listed but unseen ('unused'), or both ('labelled')."""
    seen = frames.where(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(F.count("*").alias("frames"))
    listed = places.select("camera_id").distinct().withColumn("_listed", F.lit(True))
    both = seen.join(listed, "camera_id", "full_outer")
    status = (F.when(F.col("frames").isNotNull() & F.col("_listed").isNotNull(), F.lit("labelled"))
              .when(F.col("frames").isNotNull(), F.lit("unlabelled")).otherwise(F.lit("unused")))
    return both.select("camera_id", status.alias("status"), F.coalesce("frames", F.lit(0)).cast("long").alias("frames"))


def _best_frame(frames: pa.Table):
    camera, t, lat, lon = codes(frames["camera_id"]), *(frames[c].to_numpy() for c in ("b_t", "b_lat", "b_lon"))

    def best(incident_lat, incident_lon, at, near):
        north, east = lat[near] - incident_lat, lon[near] - incident_lon
        distance = np.sqrt(north * north + east * east)
        nearest = near[distance == distance.min()]
        ties = nearest[t[nearest] == t[nearest[0]]]
        camera_id, image_url = min((frames["camera_id"][n].as_py(), frames["image_url"][n].as_py()) for n in ties.tolist())
        return camera_id, image_url, t[nearest[0]], distance.min(), len(np.unique(camera[near]))
    return best


def incident_frames(incidents: DataFrame, frames: DataFrame, degrees: float = 0.02, seconds: int = 3600) -> DataFrame:
    """For each incident, the frame of the nearest camera that was taken first after the incident reached the feed.

    Frames within `degrees` in both coordinates and `seconds` count; `cameras` is the number of cameras that have one.
    Incidents without a frame stay, with nulls.
    """
    shots = frames.where("camera_id IS NOT NULL AND image_url IS NOT NULL").select(
        "camera_id", "image_url", F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
        F.unix_micros("captured_at").alias("b_t"))
    incident = [*INCIDENT_KEY, "ingested_at"]
    probe = incidents.select(*incident, F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                             F.unix_micros("ingested_at").alias("p_t"))
    best = with_near(probe, shots, degrees, 0, seconds * 1_000_000, _best_frame,
                     "camera_id string, image_url string, taken long, distance double, cameras long")
    return best.select(*incident, "camera_id", "image_url", F.timestamp_micros("taken").alias("captured_at"), "distance",
                       F.coalesce("cameras", F.lit(0)).alias("cameras"))

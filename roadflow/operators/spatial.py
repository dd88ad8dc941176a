"""Spatial questions: signs near incidents, incidents near jams, map layers and clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.timefns import as_instant, as_interval, local_to_instant, ts_lit
from roadflow.operators.components import connected_components
from roadflow.operators.incidents import INCIDENT_KEY
from roadflow.operators.proximity import box_pairs, codes, proximity_pairs, with_near
from roadflow.operators.speed import latest_per_link_all_roads, speed_readings

_US = 1_000_000


def sign_incident_counts(signs: DataFrame, incidents: DataFrame, degrees: float = 0.1, seconds: int = 3600,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """For each sign message text, incidents nearby in space and time (a left theta join).

    `signs` are shown sign rows (`latitude`, `longitude`, `ts`, `message`);
    `incidents` are distinct incidents with `occurred_at` (local wall time).
    A sign row matches an incident when both coordinate differences are within
    `degrees` and the times within `seconds`.  With m the matches of a sign
    row: incident_count = sum(max(m, 1)) (a left join's row count) and
    matched_count = sum(m).

    Matches depend only on a sign row's (position, time), so they are counted
    once per distinct sign point; incidents are pre-aggregated per (position,
    time) with a weight, which keeps hot junctions from multiplying pairs.
    """
    points = (signs.select(F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
                           F.unix_micros("ts").alias("b_t")).distinct())
    inc = (incidents.select(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                            F.unix_micros(local_to_instant(F.col("occurred_at"), tz)).alias("p_t"))
           .groupBy("p_lat", "p_lon", "p_t").agg(F.count("*").alias("w")))
    span = seconds * _US
    pairs = proximity_pairs(inc, points, degrees, -span, span)
    matches = pairs.groupBy("b_lat", "b_lon", "b_t").agg(F.sum("w").alias("m"))
    keyed = signs.select("message", F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
                         F.unix_micros("ts").alias("b_t"))
    joined = keyed.join(matches, ["b_lat", "b_lon", "b_t"], "left").withColumn("m", F.coalesce("m", F.lit(0)))
    return (joined.groupBy(F.col("message").alias("vms_message"))
            .agg(F.sum(F.greatest(F.col("m"), F.lit(1))).cast("long").alias("incident_count"),
                 F.sum("m").cast("long").alias("matched_count"))
            .orderBy(F.col("incident_count").desc(), F.col("vms_message").asc_nulls_last()))


def _jams(readings: pa.Table):
    link = codes(readings["link_id"])
    return lambda lat, lon, at, near: (len(near), np.count_nonzero(np.unique(link[near]) >= 0))


def incidents_near_jams(incidents: DataFrame, log: DataFrame, degrees: float = 0.01, seconds: int = 3600,
                        below: int = 3) -> DataFrame:
    """For each incident, jammed readings within `degrees` of it during the hour after its first sighting."""
    inc = incidents.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    jams = (speed_readings(log, columns=("link_id", "speed_band", "slat", "slon", "ts"))
            .where((F.col("speed_band") < below) & F.col("slat").isNotNull() & F.col("slon").isNotNull())
            .select("link_id", F.col("slat").alias("b_lat"), F.col("slon").alias("b_lon"),
                    F.unix_micros("ts").alias("b_t")))
    probe = inc.select(*INCIDENT_KEY, F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                       F.unix_micros("ingested_at").alias("p_t"))
    near = with_near(probe, jams, degrees, 0, seconds * _US, _jams, "readings long, links long")
    return near.select(*INCIDENT_KEY, F.coalesce("readings", F.lit(0)).alias("jammed_readings"),
                       F.coalesce("links", F.lit(0)).alias("jammed_links"))


def map_markers(incidents: DataFrame | None, frames: DataFrame | None, signs: DataFrame | None, as_of,
                layers=("incidents", "images", "vms"), limit: int = 500, window="1 day") -> DataFrame:
    """Recent incidents (red), camera frames (purple) and sign messages (orange) as map markers.

    Each layer keeps rows from the day before `as_of` (inclusive) with a
    non-null, non-zero position, newest `limit` first; unknown layer names are
    skipped.  The result is the union of the chosen layers.
    """
    end = as_instant(as_of)
    start = end - as_interval(window)
    sources = {
        "incidents": (incidents, "ingested_at", "message", "red"),
        "images": (frames, "captured_at", "image_url", "purple"),
        "vms": (signs, "ts", "message", "orange"),
    }
    out = None
    for layer in layers:
        if layer not in sources or sources[layer][0] is None:
            continue
        df, t, label, color = sources[layer]
        rows = df.where((F.col(t) >= ts_lit(start)) & (F.col(t) <= ts_lit(end))
                        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & (F.col("latitude") != 0) & (F.col("longitude") != 0))
        top = (rows.orderBy(F.col(t).desc(), F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last(),
                            F.col(label).asc_nulls_last()).limit(limit)
               .select(F.lit(layer).alias("layer"), "latitude", "longitude", F.col(label).alias("label"),
                       F.lit(color).alias("color")))
        out = top if out is None else out.unionByName(top)
    if out is None:
        spark = (incidents or frames or signs).sparkSession
        return spark.createDataFrame([], "layer string, latitude double, longitude double, label string, color string")
    return out


def incident_location_clusters(incident_log: DataFrame, degrees: float = 0.0005) -> DataFrame:
    """Clusters of incident points chained by nearness (connected components).

    Points are distinct non-null positions; two are linked when both
    coordinate differences are within `degrees`.  Each point gets its
    cluster's smallest point, the cluster size and its own incident count.

    All points of a cell half as wide as `degrees` belong together, so each is
    linked to the cell's smallest point.  Cells are compared by their border
    points only: a point with another one beyond it, seen from the other cell,
    is never the only link.
    """
    pts = (incident_log.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select("latitude", "longitude").distinct())
    point = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    cell = Window.partitionBy(*[F.floor(F.col(c) / (degrees / 2)) for c in ("latitude", "longitude")])
    on_border = F.lit(False)
    for east in (1, -1):
        for north in (1, -1):
            lon, lat = F.col("longitude") * east, F.col("latitude") * north
            beyond = cell.orderBy(lon.desc(), lat.desc()).rowsBetween(Window.unboundedPreceding, -1)
            on_border = on_border | F.coalesce(lat > F.max(lat).over(beyond), F.lit(True))
    cells = pts.select(point.alias("u"), F.min(point).over(cell).alias("v"), on_border.alias("border")).checkpoint()
    border = cells.where("border")
    pairs = box_pairs(border.select(F.col("u.lat").alias("a_lat"), F.col("u.lon").alias("a_lon")),
                      border.select(F.col("u.lat").alias("b_lat"), F.col("u.lon").alias("b_lon")), degrees)
    across = pairs.select(F.struct(F.col("a_lat").alias("lat"), F.col("a_lon").alias("lon")).alias("u"),
                          F.struct(F.col("b_lat").alias("lat"), F.col("b_lon").alias("lon")).alias("v"))
    edges = cells.select("u", "v").unionByName(across.where(F.col("u") < F.col("v")))
    nodes = cells.select(F.col("u").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    counts = (incident_log.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select(*INCIDENT_KEY).distinct().groupBy("latitude", "longitude").agg(F.count("*").alias("incidents")))
    out = comp.join(sizes.hint("merge"), "component").select(
        F.col("node.lat").alias("latitude"), F.col("node.lon").alias("longitude"),
        F.col("component.lat").alias("cluster_lat"), F.col("component.lon").alias("cluster_lon"), "cluster_size")
    return out.join(counts.hint("merge"), ["latitude", "longitude"], "left").select(
        "latitude", "longitude", "cluster_lat", "cluster_lon", "cluster_size",
        F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"))


def road_network_components(log: DataFrame, decimals: int = 4) -> DataFrame:
    """Connected pieces of the road network: links sharing a (rounded) end point.

    Each link's geometry is its latest reading's.  Links meeting at an end
    point are linked to that point's smallest link (a star, never all pairs),
    which preserves connectivity with edges linear in the number of links.
    """
    latest = latest_per_link_all_roads(log)
    ok = F.col("link_id").isNotNull()
    for c in ("slat", "slon", "elat", "elon"):
        ok = ok & F.col(c).isNotNull() & (F.col(c) != 0)
    links = latest.where(ok).select("link_id", "slat", "slon", "elat", "elon")
    ends = links.select("link_id", F.explode(F.array(
        F.struct(F.round("slat", decimals).alias("lat"), F.round("slon", decimals).alias("lon")),
        F.struct(F.round("elat", decimals).alias("lat"), F.round("elon", decimals).alias("lon")))).alias("pt"))
    hub = ends.groupBy("pt").agg(F.min("link_id").alias("hub"))
    edges = ends.join(hub, "pt").select(F.col("link_id").alias("u"), F.col("hub").alias("v"))
    nodes = links.select(F.col("link_id").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(sizes.hint("merge"), "component").select(F.col("node").alias("link_id"),
                                                F.col("component").alias("component_id"), "component_size")


def sign_road_reach(sign_log: DataFrame, log: DataFrame, degrees: float = 0.01) -> DataFrame:
    """Per sign position, the roads with a link starting within `degrees` of it, and how many links.

    Links take their latest geometry; links with a null or zero start point
    are left out.  Sign positions and link start points meet through the
    bucketed box join, never a nested loop.
    """
    signs = (sign_log.where(F.col("equipment_id").isNotNull() & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull())
             .select("equipment_id", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon")).distinct())
    latest = latest_per_link_all_roads(log)
    links = (latest.where(F.col("link_id").isNotNull() & F.col("slat").isNotNull() & F.col("slon").isNotNull()
                          & (F.col("slat") != 0) & (F.col("slon") != 0))
             .select("link_id", "road_name", F.col("slat").alias("b_lat"), F.col("slon").alias("b_lon")))
    pairs = box_pairs(signs, links, degrees)
    return (pairs.groupBy("equipment_id", F.col("a_lat").alias("latitude"), F.col("a_lon").alias("longitude"),
                          "road_name")
            .agg(F.count("*").alias("links")))

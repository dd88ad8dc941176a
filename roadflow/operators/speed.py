"""Speed band analytics over the archived readings.

Input is the raw speed band archive (`speedband_log`): one row per archived
line with texts for stamps, speeds and coordinates.  `speed_readings` turns it
into typed readings; the other functions aggregate them.  Day-bounded queries
filter the raw stamp text first so the range reaches the Parquet reader.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.labels import band_color, congestion_label, traffic_level
from roadflow.functions.numeric import degrees_from_text, midpoint_speed, round_half_up, speed_from_text
from roadflow.functions.timefns import (as_instant, local_date, local_day_bounds, local_day_of, local_hour,
                                        parse_stamp, stamp_text_range, to_local, trunc_seconds, ts_lit)
from roadflow.operators.common import asc_last, first_per_group, line_marks, ranked

RAW_COLUMNS = ["logged_at", "link_id", "road_name", "road_category", "speed_band", "minimum_speed",
               "maximum_speed", "start_lon", "start_lat", "end_lon", "end_lat"]
#: Classes of roads or links whose newest stamps are remembered; a few MB at most.
SLOTS = 1 << 17


def speed_readings(log: DataFrame, distinct: bool = True, since=None, until=None,
                   until_inclusive: bool = False, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed readings: rows with a readable stamp, replayed lines removed when `distinct`.

    Adds `ts` (instant), `min_speed`/`max_speed` (whole km/h) and the four
    coordinates as doubles (`slon`, `slat`, `elon`, `elat`).  `since`/`until`
    bound `ts` (until exclusive unless `until_inclusive`).  With `columns`, only
    these are returned, and removing replayed lines holds no others.
    """
    rows = log.select(*RAW_COLUMNS)
    if since is not None or until is not None:
        lo = as_instant(since) if since is not None else None
        hi = as_instant(until) if until is not None else None
        rows = rows.where(stamp_text_range(F.col("logged_at"), lo, hi, until_inclusive))
    ts = parse_stamp(F.col("logged_at"))
    cond = ts.isNotNull()
    if since is not None:
        cond = cond & (ts >= ts_lit(lo))
    if until is not None:
        cond = cond & ((ts <= ts_lit(hi)) if until_inclusive else (ts < ts_lit(hi)))
    rows = rows.where(cond)
    if distinct and columns is None:
        rows = rows.distinct()
    typed = rows.select(
        *RAW_COLUMNS,
        parse_stamp(F.col("logged_at")).alias("ts"),
        speed_from_text(F.col("minimum_speed")).alias("min_speed"),
        speed_from_text(F.col("maximum_speed")).alias("max_speed"),
        degrees_from_text(F.col("start_lon")).alias("slon"),
        degrees_from_text(F.col("start_lat")).alias("slat"),
        degrees_from_text(F.col("end_lon")).alias("elon"),
        degrees_from_text(F.col("end_lat")).alias("elat"),
    )
    if columns is None:
        return typed
    if distinct:
        typed = typed.select(*columns, *line_marks(RAW_COLUMNS)).distinct()
    return typed.select(*columns)


def readings_on_local_day(log: DataFrame, as_of, tz: str = DEFAULT_TZ, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct readings logged on the local calendar date of `as_of`."""
    start, end = local_day_bounds(local_day_of(as_of, tz), tz)
    return speed_readings(log, since=start, until=end, columns=columns)


# ---------------------------------------------------------------- profiles

def congestion_profile(log: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean band per road and local hour of day over the raw archive up to `as_of`.

    Replayed lines count as they stand (no dedup), band 0 included.  The mean
    is rounded half away from zero and labelled; `recorded_at` is `as_of`.
    """
    rows = speed_readings(log, distinct=False, until=as_of, until_inclusive=True)
    agg = (rows.groupBy("road_name", local_hour(F.col("ts"), tz).alias("hour_of_day"))
           .agg(F.avg("speed_band").alias("average_speedband")))
    rounded = round_half_up(F.col("average_speedband"))
    return agg.select(
        "road_name", "hour_of_day", "average_speedband",
        rounded.alias("rounded_speedband"),
        congestion_label(rounded).alias("speedband_description"),
        ts_lit(as_instant(as_of)).alias("recorded_at"))


def profile_versions(log: DataFrame, first_day, last_day, tz: str = DEFAULT_TZ,
                     run_hour: int = 23) -> DataFrame:
    """All nightly profile versions for local dates `first_day`..`last_day`, run at `run_hour` local.

    Equivalent to running `congestion_profile` once per day, computed in one
    pass: band sums and counts are aggregated per road, local hour and *run
    day* (the first nightly run at or after the reading), a running sum over
    run days gives each version, and each cumulative row is spread over the
    days until the group's next change.
    """
    rows = speed_readings(log, distinct=False)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("ts").cast("timestamp_ntz"))
    # A reading joins the run of its own local date unless it came after run_hour:00.
    shift = F.make_dt_interval(F.lit(0), F.lit(24 - run_hour), F.lit(0), F.lit(-0.000001))
    run_day = F.to_date(local + shift)
    last = F.lit(last_day).cast("date")
    daily = (rows.groupBy("road_name", F.hour(local).alias("hour_of_day"), run_day.alias("run_day"))
             .agg(F.sum("speed_band").alias("s"), F.count("speed_band").alias("n"))
             .where((F.col("run_day") <= last) & (F.col("run_day") >= F.lit(first_day).cast("date"))))
    grp = Window.partitionBy("road_name", "hour_of_day").orderBy("run_day")
    cum = daily.select(
        "road_name", "hour_of_day", "run_day",
        F.sum("s").over(grp.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.sum("n").over(grp.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.lead("run_day").over(grp).alias("next_day"))
    until = F.coalesce(F.date_sub("next_day", 1), last)
    spread = cum.select("road_name", "hour_of_day", "s", "n",
                        F.explode(F.sequence("run_day", until)).alias("day"))
    avg = F.when(F.col("n") > 0, F.col("s") / F.col("n")).cast("double")
    rounded = round_half_up(avg)
    run_at = F.convert_timezone(F.lit(tz), F.lit("UTC"),
                                F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"),
                                                     F.lit(run_hour), F.lit(0), F.lit(0))).cast("timestamp")
    return spread.select(
        run_at.alias("recorded_at"), "road_name", "hour_of_day",
        avg.alias("average_speedband"), rounded.alias("rounded_speedband"),
        congestion_label(rounded).alias("speedband_description"))


def archive_day_span(log: DataFrame, tz: str = DEFAULT_TZ):
    """First and last local dates of readable stamps (one small aggregate)."""
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz),
                                         parse_stamp(F.col("logged_at")).cast("timestamp_ntz")))
    row = log.select(local.alias("d")).agg(F.min("d").alias("a"), F.max("d").alias("b")).first()
    return row["a"], row["b"]


def last_nightly_run(as_of, last_day: date | None, tz: str = DEFAULT_TZ) -> datetime:
    """The newest run at 23:00 local time that is neither after `as_of` nor after `last_day`."""
    def run_on(day: date) -> datetime:
        return local_day_bounds(day, tz)[1] - timedelta(hours=1)

    day = local_day_of(as_of, tz)
    if run_on(day) > as_instant(as_of):
        day -= timedelta(days=1)
    return run_on(min(day, last_day or day))


def profile_as_of(versions: DataFrame, as_of, road: str | None = None) -> DataFrame:
    """Newest version per road and hour with `recorded_at <= as_of` (an as-of lookup)."""
    rows = versions.where(F.col("recorded_at") <= ts_lit(as_instant(as_of)))
    if road is not None:
        rows = rows.where(F.col("road_name") == F.lit(road))
    return first_per_group(rows, ["road_name", "hour_of_day"], [F.col("recorded_at").desc()])


def order_by_severity(profile: DataFrame) -> DataFrame:
    """Profile rows with a severity rank and marker colour, most free-flowing first."""
    from roadflow.functions.labels import severity_color, severity_rank
    out = profile.select("road_name", "hour_of_day", "speedband_description",
                         severity_rank(F.col("speedband_description")).alias("severity_rank"),
                         severity_color(F.col("speedband_description")).alias("marker_color"))
    return out.orderBy(F.col("severity_rank").asc(), F.col("road_name").asc_nulls_last(),
                       F.col("hour_of_day").asc())


# ---------------------------------------------------------------- today's dashboard

def jam_summary(log: DataFrame, as_of, below: int = 3, tz: str = DEFAULT_TZ) -> DataFrame:
    """Count of today's readings with band < `below` and their mean midpoint speed."""
    jams = readings_on_local_day(log, as_of, tz, ("speed_band", "min_speed", "max_speed")).where(F.col("speed_band") < below)
    return jams.agg(F.count("*").alias("jam_count"),
                    F.avg(midpoint_speed(F.col("min_speed"), F.col("max_speed"))).alias("avg_speed"))


def speed_trend(log: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's mean maximum speed per ingest second, in time order."""
    today = readings_on_local_day(log, as_of, tz, ("ts", "max_speed"))
    return (today.groupBy(trunc_seconds(F.col("ts")).alias("ingested_at"))
            .agg(F.avg(F.col("max_speed").cast("double")).alias("average_speed"))
            .orderBy("ingested_at"))


def road_speed_ranking(log: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's roads by mean midpoint speed, fastest first, with their rank."""
    today = readings_on_local_day(log, as_of, tz, ("road_name", "min_speed", "max_speed"))
    per_road = today.groupBy("road_name").agg(
        F.avg(midpoint_speed(F.col("min_speed"), F.col("max_speed"))).alias("average_speed"))
    order = [F.col("average_speed").desc_nulls_last(), F.col("road_name").asc_nulls_last()]
    return ranked(per_road, order).select("rank", "road_name", "average_speed").orderBy("rank")


def road_names(log: DataFrame) -> DataFrame:
    """Distinct road names, ascending by code point, null last."""
    return log.select("road_name").distinct().orderBy(F.col("road_name").asc_nulls_last())


def road_category_daily_speed(log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local date and road category: readings, mean midpoint speed and jam share."""
    rows = speed_readings(log, columns=("ts", "road_category", "speed_band", "min_speed", "max_speed"))
    return (rows.groupBy(local_date(F.col("ts"), tz).alias("local_date"), "road_category")
            .agg(F.count("*").alias("readings"),
                 F.avg(midpoint_speed(F.col("min_speed"), F.col("max_speed"))).alias("avg_speed"),
                 F.count_if(F.col("speed_band") < 3).alias("_jams"),
                 F.count("speed_band").alias("_banded"))
            .select("local_date", "road_category", "readings", "avg_speed",
                    F.when(F.col("_banded") > 0, F.col("_jams") / F.col("_banded")).alias("jam_share")))


# ---------------------------------------------------------------- latest state

# Order of readings within a road or link: newest first, then a full tie-break.
def latest_order() -> list[Column]:
    return [F.col("ts").desc_nulls_last(), F.col("speed_band").asc_nulls_last(),
            *asc_last("road_category", "minimum_speed", "maximum_speed", "start_lon", "start_lat",
                      "end_lon", "end_lat", "link_id")]


def latest_reading(readings: DataFrame, key: str) -> DataFrame:
    """The newest of `readings` for every value of `key`.

    The newest stamps are found first, from numbers alone.  Each of `SLOTS` classes of keys remembers the oldest of
    them; earlier readings of the class go before any whole reading is sorted.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    newest = readings.groupBy(key).agg(F.max("ts").alias("newest"))
    since = newest.groupBy(slot.alias("_slot")).agg(F.min("newest").alias("_since"))
    late = readings.join(F.broadcast(since), (slot == F.col("_slot")) & (F.col("ts") >= F.col("_since")))
    return first_per_group(late.drop("_slot", "_since"), [key], latest_order())


def latest_per_road(log: DataFrame) -> DataFrame:
    """The newest whole reading of each road, raw texts with the stamp as an instant."""
    # Replayed lines are identical rows, so they cannot change a group's first row: no dedup shuffle needed.
    top = latest_reading(speed_readings(log, distinct=False), "road_name")
    return top.select("road_name", F.col("ts").alias("logged_at"), "link_id", "road_category", "speed_band",
                      "minimum_speed", "maximum_speed", "start_lon", "start_lat", "end_lon", "end_lat")


def busiest_road(log: DataFrame) -> DataFrame:
    """One row: the road name with the most archive rows (ties: smallest name)."""
    return (log.groupBy("road_name").count()
            .orderBy(F.col("count").desc(), F.col("road_name").asc_nulls_last()).limit(1)
            .select(F.col("road_name").alias("_road")))


def _road_rows(readings: DataFrame, log: DataFrame, road: str | None) -> DataFrame:
    if road is not None:
        return readings.where(F.col("road_name") == F.lit(road))
    # The default road is a one-row frame: a broadcast of provably bounded size.
    return readings.join(F.broadcast(busiest_road(log)), F.col("road_name") == F.col("_road")).drop("_road")


def latest_per_link(log: DataFrame, road: str | None = None) -> DataFrame:
    """For one road (default: the busiest), the newest reading of each link, typed."""
    rows = _road_rows(speed_readings(log, distinct=False), log, road)
    top = latest_reading(rows, "link_id")
    return top.select("link_id", "road_name", F.col("ts").alias("logged_at"), "speed_band", "min_speed",
                      "max_speed", F.col("slon").alias("start_lon"), F.col("slat").alias("start_lat"),
                      F.col("elon").alias("end_lon"), F.col("elat").alias("end_lat"))


def road_segments(log: DataFrame, road: str | None = None) -> DataFrame:
    """Map segments of one road's links with a traffic level label and colour."""
    links = latest_per_link(log, road).na.drop(subset=["start_lat", "start_lon", "end_lat", "end_lon"])
    label, color = traffic_level(F.col("speed_band"))
    return links.select("link_id", "start_lat", "start_lon", "end_lat", "end_lon", "speed_band",
                        label.alias("label"), color.alias("color"))


def road_centre(segments: DataFrame) -> DataFrame:
    """Mean of the segments' start points; one row, nulls when there are none."""
    return segments.agg(F.avg("start_lat").alias("latitude"), F.avg("start_lon").alias("longitude"))


def latest_per_link_all_roads(log: DataFrame) -> DataFrame:
    """The newest reading of every link over all roads (typed)."""
    return latest_reading(speed_readings(log, distinct=False), "link_id")


def band_colors(log: DataFrame) -> DataFrame:
    """Live map colour of each link's latest band."""
    latest = latest_per_link_all_roads(log)
    return latest.select("link_id", "speed_band", band_color(F.col("speed_band")).alias("color"))


def heat_points(log: DataFrame, n: int = 10) -> DataFrame:
    """`n` evenly spaced points along each link's latest segment, weighted by its band."""
    if n < 2:
        raise ValueError("n must be at least 2")
    latest = latest_per_link_all_roads(log)
    coords = ["slat", "slon", "elat", "elon"]
    ok = F.col("speed_band").isNotNull()
    for c in coords:
        ok = ok & F.col(c).isNotNull() & (F.col(c) != 0)
    pts = latest.where(ok).select("link_id", "speed_band", *coords,
                                  F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("point_index"))
    return pts.select(
        "link_id", "point_index",
        (F.col("slat") + F.col("point_index") * (F.col("elat") - F.col("slat")) / F.lit(float(n - 1))).alias("latitude"),
        (F.col("slon") + F.col("point_index") * (F.col("elon") - F.col("slon")) / F.lit(float(n - 1))).alias("longitude"),
        F.col("speed_band").alias("weight"))


# ---------------------------------------------------------------- link history

def link_geometry_conflicts(log: DataFrame) -> DataFrame:
    """Links whose road, category or geometry texts vary between readings.

    Exact distinct counts without per-key collections: every reading is
    unfolded into (link, column, value) triples, distinct triples are counted
    per (link, column) - both steps aggregate map-side - and the six counts are
    pivoted back.  A null is one more value.
    """
    cols = [("road_name", "road_names"), ("road_category", "road_categories"), ("start_lon", "start_lons"),
            ("start_lat", "start_lats"), ("end_lon", "end_lons"), ("end_lat", "end_lats")]
    triples = log.where(F.col("link_id").isNotNull()).select(
        "link_id", F.explode(F.array(*[F.struct(F.lit(out).alias("col"), F.col(c).alias("val"))
                                       for c, out in cols])).alias("t"))
    distinct_vals = triples.select("link_id", "t.col", "t.val").distinct()
    counts = (distinct_vals.groupBy("link_id").pivot("col", [out for _, out in cols])
              .agg(F.count(F.lit(1))))
    cond = None
    for _, out in cols:
        cond = (F.col(out) > 1) if cond is None else (cond | (F.col(out) > 1))
    return counts.where(cond).select("link_id", *[F.col(out).cast("long").alias(out) for _, out in cols])


def jam_onsets_per_link(log: DataFrame, below: int = 3, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per link: readings, jammed readings, jam onsets and minutes spent jammed.

    Consecutive readings are paired within (link, local day) windows, so no
    single task holds the whole history of a busy link.  Each (link, day) is
    summarised right away (same partitioning, no further shuffle) with its
    first and last reading; the pair that crosses from one day to the next is
    then formed in that small per-(link, day) table.
    """
    # One shuffle by (link, day) serves the dedup of replayed lines, the window and the day summary:
    # hash partitioning on a subset of the grouping keys already clusters equal rows.
    raw = speed_readings(log, distinct=False).where(F.col("speed_band").isNotNull())
    rows = (raw.select("link_id", "ts", "speed_band", local_date(F.col("ts"), tz).alias("day"), *line_marks(RAW_COLUMNS))
            .repartition("link_id", "day").distinct()
            .select("link_id", "ts", "speed_band", "day"))
    w = Window.partitionBy("link_id", "day").orderBy("ts", "speed_band")
    prev_ts, prev_band = F.lag("ts").over(w), F.lag("speed_band").over(w)
    inday = rows.select("link_id", "day", "ts", "speed_band", prev_ts.alias("prev_ts"), prev_band.alias("prev_band"))
    jammed = F.col("speed_band") < below
    minutes_since = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))) / F.lit(60_000_000.0)
    days = inday.groupBy("link_id", "day").agg(
        F.count("*").alias("n"), F.count_if(jammed).alias("nj"),
        F.count_if(F.col("prev_band").isNotNull() & (F.col("prev_band") >= below) & jammed).alias("on"),
        F.coalesce(F.sum(F.when(F.col("prev_band") < below, minutes_since)), F.lit(0.0)).alias("jm"),
        F.min(F.struct("ts", "speed_band")).alias("first"), F.max(F.struct("ts", "speed_band")).alias("last"))
    prev_last = F.lag("last").over(Window.partitionBy("link_id").orderBy("day"))
    days = days.withColumn("_prev", prev_last)
    cross_onset = (F.col("_prev").isNotNull() & (F.col("_prev.speed_band") >= below)
                   & (F.col("first.speed_band") < below))
    cross_minutes = F.when(F.col("_prev.speed_band") < below,
                           (F.unix_micros(F.col("first.ts")) - F.unix_micros(F.col("_prev.ts"))) / F.lit(60_000_000.0))
    return days.groupBy("link_id").agg(
        F.sum("n").alias("readings"), F.sum("nj").alias("jammed_readings"),
        (F.sum("on") + F.count_if(cross_onset)).alias("onsets"),
        (F.sum("jm") + F.coalesce(F.sum(cross_minutes), F.lit(0.0))).alias("jammed_minutes"))


# ---------------------------------------------------------------- approximate summaries

def approx_links_per_road(log: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct links per road from a Theta sketch.

    The sketch is exact while a road has at most 2**lg_nom_entries links and
    has about 1/sqrt(2**lg_nom_entries) relative error beyond; sketches merge
    map-side, so the shuffle carries one small sketch per road and partition.
    """
    link = F.when(F.col("link_id").isNotNull(), F.xxhash64("link_id"))  # sketches skip empty text, not its hash
    return (log.groupBy("road_name")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(link, lg_nom_entries)).alias("approx_links")))


def approx_band_quantiles(log: DataFrame, tz: str = DEFAULT_TZ, quantiles=(0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile band per road and local hour (exact, within any rank tolerance).

    Bands take a handful of values, so a per-group band histogram (partially
    aggregated before the shuffle) is both exact and far smaller than a
    quantile sketch: each quantile is the smallest band whose cumulative
    count reaches q * n, a value that occurs in the group.
    """
    rows = speed_readings(log, distinct=False).where(F.col("speed_band").isNotNull())
    keys = ["road_name", local_hour(F.col("ts"), tz).alias("hour_of_day")]
    hist = rows.groupBy(*keys, "speed_band").agg(F.count("*").alias("c"))
    grp = Window.partitionBy("road_name", "hour_of_day")
    cum = hist.select("road_name", "hour_of_day", "speed_band",
                      F.sum("c").over(grp.orderBy("speed_band").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                      F.sum("c").over(grp).alias("n"))
    picks = [F.min(F.when(F.col("cum") >= F.lit(q) * F.col("n"), F.col("speed_band"))) for q in quantiles]
    return cum.groupBy("road_name", "hour_of_day").agg(
        F.max("n").alias("readings"), picks[0].cast("int").alias("median_band"),
        picks[1].cast("int").alias("p90_band"))


# ---------------------------------------------------------------- anomalies

def link_speed_anomalies(log: DataFrame, min_deviation: float = 2.0, min_support: int = 5,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings whose band departs from the link's usual band for that local hour and day type.

    The usual band is the mean over all distinct readings (band 1-8) of the
    same link, local hour and weekday/weekend; groups with fewer than
    `min_support` readings are not judged.  The per-group profile is a small
    partial aggregate joined back on its key, so a busy link never gathers its
    readings in one place.
    """
    rows = (speed_readings(log, columns=("link_id", "road_name", "ts", "speed_band")).where(F.col("speed_band").between(1, 8))
            .select("link_id", "road_name", F.col("ts").alias("logged_at"), "speed_band",
                    local_hour(F.col("ts"), tz).alias("hour_of_day"),
                    F.dayofweek(to_local(F.col("ts"), tz)).isin(1, 7).alias("is_weekend")))
    keys = ["link_id", "hour_of_day", "is_weekend"]
    profile = (rows.groupBy(*keys).agg(F.avg("speed_band").alias("expected_band"), F.count("*").alias("_n"))
               .where(F.col("_n") >= min_support)
               .select(*[F.col(k).alias(f"_{k}") for k in keys], "expected_band"))
    joined = rows.join(profile, [rows[k].eqNullSafe(profile[f"_{k}"]) for k in keys])
    dev = F.col("speed_band") - F.col("expected_band")
    return joined.where(F.abs(dev) >= min_deviation).select(
        "link_id", "road_name", "logged_at", "hour_of_day", "is_weekend", "speed_band", "expected_band",
        dev.alias("deviation"))

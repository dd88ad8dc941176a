"""Live aggregates maintained over the ingested streams.

Running aggregates keep sums and counts per key: `RunningTotals` folds each
epoch's newly ingested rows into an epoch-versioned state table next to the
stream's checkpoint, so a replayed epoch rewrites its own state; the stateless
helpers (`jam_summary_by_day`, `profile_by_hour`) state the same results for
a batch or a plain streaming aggregation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow import DEFAULT_TZ
from roadflow.functions.labels import congestion_label
from roadflow.functions.numeric import midpoint_speed, round_half_up
from roadflow.functions.timefns import local_date, local_hour
from roadflow.streaming.folders import epoch_folders


class RunningTotals:
    """Sums and counts per key, kept as one state table per epoch.

    State of epoch N is the state of the latest earlier epoch plus the
    epoch's new rows, written with overwrite, so replaying an epoch after a
    failure recomputes the same state instead of adding twice.
    """

    def __init__(self, root: str, keys: dict, measures: dict):
        self.root, self.keys, self.measures = root, dict(keys), dict(measures)

    def update(self, rows: DataFrame, epoch: int) -> None:
        spark = rows.sparkSession
        delta = (rows.groupBy(*[expr.alias(name) for name, expr in self.keys.items()])
                 .agg(*[expr.alias(name) for name, expr in self.measures.items()]))
        earlier = epoch_folders(spark, f"{self.root}/state", "e=", epoch)
        if earlier:
            delta = delta.unionByName(spark.read.parquet(earlier[-1]))
        state = delta.groupBy(*self.keys).agg(*[F.sum(n).alias(n) for n in self.measures])
        state.write.mode("overwrite").parquet(f"{self.root}/state/e={epoch:012d}")

    def latest(self, spark: SparkSession, schema: str) -> DataFrame:
        folders = epoch_folders(spark, f"{self.root}/state", "e=", 1 << 62)
        return spark.read.parquet(folders[-1]) if folders else spark.createDataFrame([], schema)


def jam_totals(root: str, below: int = 3, tz: str = DEFAULT_TZ) -> RunningTotals:
    """Running jam count and jammed-speed sums per local date of ingest."""
    jammed = F.col("speed_band") < below
    mid = midpoint_speed(F.col("min_speed"), F.col("max_speed"))
    return RunningTotals(root, {"local_date": local_date(F.col("ingested_at"), tz)}, {
        "jam_count": F.count_if(jammed), "speed_sum": F.sum(F.when(jammed, mid)),
        "speed_n": F.count(F.when(jammed, mid))})


def jam_summary_result(state: DataFrame) -> DataFrame:
    return state.select("local_date", F.col("jam_count").cast("long").alias("jam_count"),
                        F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n")).alias("avg_speed"))


def profile_totals(root: str, tz: str = DEFAULT_TZ) -> RunningTotals:
    """Running band sums and counts per road and local hour of ingest."""
    return RunningTotals(root, {"road_name": F.col("road_name"),
                                "hour_of_day": local_hour(F.col("ingested_at"), tz)}, {
        "band_sum": F.sum("speed_band").cast("long"), "band_n": F.count("speed_band")})


def profile_result(state: DataFrame) -> DataFrame:
    avg = F.when(F.col("band_n") > 0, F.col("band_sum") / F.col("band_n")).cast("double")
    rounded = round_half_up(avg)
    return state.select("road_name", "hour_of_day", avg.alias("average_speedband"),
                        rounded.alias("rounded_speedband"), congestion_label(rounded).alias("speedband_description"))


def jam_summary_by_day(bands: DataFrame, below: int = 3, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local date of ingest: jammed readings and the mean midpoint speed of jammed readings.

    Works on a batch or a streaming DataFrame of ingested speed bands.
    """
    jammed = F.col("speed_band") < below
    mid = midpoint_speed(F.col("min_speed"), F.col("max_speed"))
    agg = bands.groupBy(local_date(F.col("ingested_at"), tz).alias("local_date")).agg(
        F.count_if(jammed).alias("jam_count"),
        F.sum(F.when(jammed, mid)).alias("_s"), F.count(F.when(jammed, mid)).alias("_n"))
    return agg.select("local_date", "jam_count",
                      F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_speed"))


def profile_by_hour(bands: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Congestion profile per road and local hour of ingest from band sums and counts."""
    agg = bands.groupBy("road_name", local_hour(F.col("ingested_at"), tz).alias("hour_of_day")).agg(
        F.sum("speed_band").alias("_s"), F.count("speed_band").alias("_n"))
    avg = F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).cast("double")
    rounded = round_half_up(avg)
    return agg.select("road_name", "hour_of_day", avg.alias("average_speedband"),
                      rounded.alias("rounded_speedband"), congestion_label(rounded).alias("speedband_description"))


def new_incident_windows(root: str, lateness_hours: int = 3, tz: str = DEFAULT_TZ):
    """foreachBatch function counting first-seen incidents per type and UTC hour of arrival.

    Per micro-batch (raw feed records in offset order):
    1. a record is late when it arrived more than `lateness_hours` before the
       latest arrival among lower offsets - the running maximum carried from
       earlier epochs combined with a prefix maximum inside the batch;
    2. first sightings are the lowest-offset on-time record of incident keys
       never seen in earlier epochs (those epochs' first sightings are the
       dedup state);
    3. the watermark is the latest arrival so far minus the lateness bound;
       windows that end at or before it can gain no more sightings, and those
       that became final in this epoch are emitted, each exactly once.
    Every output goes to an epoch folder written with overwrite, so a replay
    after a failure rewrites only its own epoch.  "Lower offset" needs one
    total order, which a stored feed or a single-partition topic gives; with
    several Kafka partitions run one such stream per partition.
    """
    from roadflow.operators.decode import decode_incidents, dedup_incidents
    from roadflow.operators.quality import prior_max

    firsts_dir, windows_dir, marks_dir = f"{root}/first_sightings", f"{root}/windows", f"{root}/marks"
    lateness = F.make_dt_interval(F.lit(0), F.lit(lateness_hours))

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        marks = epoch_folders(spark, marks_dir, "e=", epoch)
        prev = spark.read.parquet(marks[-1]).first() if marks else None
        prev_max = prev["max_arrival"] if prev else None
        prev_wm = prev["watermark"] if prev else None
        batch = batch.persist()
        try:
            top = batch.agg(F.max("arrived_at").alias("m")).first()["m"]
            if top is None:
                return
            marked = prior_max(batch, "seq", "arrived_at")
            prior = F.greatest(F.col("prior_max"), F.lit(prev_max).cast("timestamp")) if prev_max else F.col("prior_max")
            on_time = marked.where(prior.isNull() | (F.col("arrived_at") >= prior - lateness)).drop("prior_max")
            firsts = dedup_incidents(decode_incidents(on_time, tz)).select(
                "seq", "type", "latitude", "longitude", "message", "ingested_at")
            earlier = epoch_folders(spark, firsts_dir, "epoch=", epoch)
            if earlier:
                seen = spark.read.parquet(*earlier).select("type", "latitude", "longitude", "message")
                cond = [firsts[c].eqNullSafe(seen[c]) for c in ("type", "latitude", "longitude", "message")]
                firsts = firsts.join(seen, cond, "left_anti")
            firsts.write.mode("overwrite").parquet(f"{firsts_dir}/epoch={epoch:012d}")
            max_arrival = top if prev_max is None else max(top, prev_max)
            wm = max_arrival - timedelta(hours=lateness_hours)
            everything = spark.read.parquet(*epoch_folders(spark, firsts_dir, "epoch=", epoch + 1))
            start = F.date_trunc("hour", "ingested_at")
            done = everything.where(start + F.make_dt_interval(F.lit(0), F.lit(1)) <= F.lit(wm).cast("timestamp"))
            if prev_wm is not None:
                done = done.where(start + F.make_dt_interval(F.lit(0), F.lit(1)) > F.lit(prev_wm).cast("timestamp"))
            (done.groupBy(start.alias("window_start"), "type").agg(F.count("*").alias("new_incidents"))
             .write.mode("overwrite").parquet(f"{windows_dir}/epoch={epoch:012d}"))
            (spark.createDataFrame([(max_arrival, wm)], "max_arrival timestamp, watermark timestamp")
             .coalesce(1).write.mode("overwrite").parquet(f"{marks_dir}/e={epoch:012d}"))
        finally:
            batch.unpersist()

    return write


def start_new_incident_windows(envelope: DataFrame, root: str, lateness_hours: int = 3, tz: str = DEFAULT_TZ,
                               trigger: dict | None = None) -> StreamingQuery:
    """Start the hourly new-incident count over a feed stream (all topics, offset order)."""
    return (envelope.writeStream.foreachBatch(new_incident_windows(root, lateness_hours, tz))
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def emitted_windows(spark: SparkSession, root: str, include_open: bool = False) -> DataFrame:
    """Windows emitted so far; with `include_open`, also the windows still open at the end of a bounded input."""
    schema = "window_start timestamp, type string, new_incidents bigint"
    done = epoch_folders(spark, f"{root}/windows", "epoch=", 1 << 62)
    out = spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)
    if include_open:
        marks = epoch_folders(spark, f"{root}/marks", "e=", 1 << 62)
        firsts = epoch_folders(spark, f"{root}/first_sightings", "epoch=", 1 << 62)
        if marks and firsts:
            wm = spark.read.parquet(marks[-1]).first()["watermark"]
            start = F.date_trunc("hour", "ingested_at")
            rest = (spark.read.parquet(*firsts)
                    .where(start + F.make_dt_interval(F.lit(0), F.lit(1)) > F.lit(wm).cast("timestamp"))
                    .groupBy(start.alias("window_start"), "type").agg(F.count("*").alias("new_incidents")))
            out = out.unionByName(rest)
    return out

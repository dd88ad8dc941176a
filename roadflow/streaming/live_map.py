"""The live map's current state, kept up to date by one stream over the mixed feed.

A batch is reduced to one row per map item, merged with the last stored state and
written as a new version; readers take the newest complete version, so they see every
item once.  Merging keeps the greater of two rows, which gives the same state for any
split of the feed into batches.  Links and signs count once per poll period, by the
record with the lowest offset, so their greatest poll period decides and no list of
seen records is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.decode import decode_cameras, decode_signs, decode_speed_bands, poll_bucket
from roadflow.streaming.folders import complete_folders

SHOWN = ["updated_at", "seq", "latitude", "longitude", "value"]
STATE = ("layer string, item_id string, age struct<time: timestamp, place: bigint>,"
         " shown struct<updated_at: timestamp, seq: bigint, latitude: double, longitude: double, value: string>")


def _items(rows: DataFrame, layer: str, item: str, time: Column, place: Column, shown: dict[str, str]) -> DataFrame:
    columns = [F.col(shown.get(c, c)).alias(c) for c in SHOWN if c != "value"]
    return rows.select(F.lit(layer).alias("layer"), F.col(item).alias("item_id"),
                       F.struct(time.alias("time"), place.alias("place")).alias("age"),
                       F.struct(*columns, F.col(shown["value"]).cast("string").alias("value")).alias("shown"))


def map_items(envelope: DataFrame) -> DataFrame:
    """Speed bands, camera frames and sign messages of the feed as items with their age; the greatest age is shown."""
    polled = poll_bucket(F.col("ingested_at"))
    bands = _items(decode_speed_bands(envelope), "speedbands", "link_id", polled, -F.col("seq"),
                   {"updated_at": "ingested_at", "latitude": "start_lat", "longitude": "start_lon", "value": "speed_band"})
    signs = _items(decode_signs(envelope), "vms", "equipment_id", polled, -F.col("seq"),
                   {"updated_at": "ingested_at", "value": "message"})
    frames = _items(decode_cameras(envelope), "images", "camera_id", F.col("captured_at"), F.col("seq"),
                    {"updated_at": "captured_at", "value": "image_url"})
    return bands.unionByName(signs).unionByName(frames)


def newest(items: DataFrame) -> DataFrame:
    """The item row of greatest age per layer and item; a missing time is the oldest."""
    return items.groupBy("layer", "item_id").agg(
        F.max("age").alias("age"), F.max_by("shown", "age").alias("shown"))


def start_live_map(envelope: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the state below `root` up to date with a feed stream; it goes on where it stopped."""
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        stored = complete_folders(spark, f"{root}/state", "epoch=")
        target = f"{root}/state/epoch={epoch:012d}"
        if target in stored:  # a repeated batch: its state is the same
            return
        batch = batch.persist()
        try:
            state = newest(map_items(batch))
            if stored:
                state = newest(state.unionByName(spark.read.schema(STATE).parquet(stored[-1])))
            state.write.mode("overwrite").parquet(target)
        finally:
            batch.unpersist()

    return (envelope.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def live_map(spark: SparkSession, root: str) -> DataFrame:
    """The current state: one row per layer and item."""
    stored = complete_folders(spark, f"{root}/state", "epoch=")
    state = spark.read.schema(STATE).parquet(stored[-1]) if stored else spark.createDataFrame([], STATE)
    return state.select("layer", "item_id", *[f"shown.{c}" for c in SHOWN])

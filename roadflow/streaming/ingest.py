"""Feed ingest streams: route, decode, deduplicate and append to serving tables.

One mixed feed fans out to four streaming queries (incidents, speed bands,
cameras, signs), each with its own checkpoint and Parquet serving table.

Deduplication keeps the *first sighting* - the record with the lowest offset -
per key, whatever the split into micro-batches.  What was seen before is the
serving table itself, so there is no state beside it that grows with the feed.
The table is partitioned by a value that follows from the key (the day of the
poll, an incident's report date); a batch reads only the key columns of the
partitions it touches.  A record that comes days late is looked up in its own
day and kept once.  Every batch's rows go to their own folders with overwrite, so
a replayed batch rewrites only itself: the result is exactly-once across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow import DEFAULT_TZ
from roadflow.functions.messages import incident_date
from roadflow.operators.common import first_per_group
from roadflow.operators.decode import (INCIDENT_KEY, POLL_SECONDS, decode_cameras, decode_incidents, decode_signs,
                                       decode_speed_bands, poll_bucket)
from roadflow.streaming.folders import epoch_folders


@dataclass
class FirstSighting:
    """A stream of records of which each key's first is kept.

    `keys` are column names or expressions over the records; `part` follows from them and names the partition in
    which records of the same key are found.
    """
    records: DataFrame
    keys: list[Column]
    part: Column

    def with_keys(self, rows: DataFrame, prefix: str) -> DataFrame:
        return rows.withColumns({f"{prefix}{i}": key for i, key in enumerate(self.keys)})


def first_sighting(stream: DataFrame, keys: list[str], bucket_seconds: int | None = None,
                   time_col: str = "ingested_at", part: Column | None = None) -> FirstSighting:
    """Per key (and poll bucket of `time_col` when given): the record with the lowest offset."""
    columns = [F.col(k) for k in keys]
    if bucket_seconds is not None:
        bucket = poll_bucket(F.col(time_col), bucket_seconds)
        columns.append(bucket)
        part = F.date_format(bucket, "yyyy-MM-dd")
    return FirstSighting(stream, columns, F.coalesce(part, F.lit("none")) if part is not None else F.lit("all"))


def write_first_sightings(dedup: FirstSighting, target: str, checkpoint: str,
                          trigger: dict | None = None, on_fresh=None) -> StreamingQuery:
    """Append each key's first sighting to `target`, in folders `part=.../epoch=...` (replay-safe).

    `on_fresh(rows, epoch)`, when given, receives each epoch's new rows (read
    back from their folders) to maintain downstream results.
    """
    spark, schema = dedup.records.sparkSession, dedup.records.schema
    # Offsets repeat between source partitions; the partition breaks ties.
    order = [F.col(c).asc() for c in ("seq", "partition") if c in schema.names]
    names = [f"_key{i}" for i in range(len(dedup.keys))]
    if not epoch_folders(spark, f"{target}/part=schema", "epoch=", 1):
        # Gives the table its columns before the first record comes.
        spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{target}/part=schema/epoch=0")

    def stored(parts: list[str], since: int, before: int, session: SparkSession) -> DataFrame | None:
        folders = [f for p in parts for f in epoch_folders(session, f"{target}/part={p}", "epoch=", before, since)]
        return session.read.schema(schema).parquet(*folders) if folders else None

    def write(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        firsts = first_per_group(dedup.with_keys(batch, "_key"), names, order).withColumn("part", dedup.part).persist()
        try:
            parts = [r["part"] for r in firsts.select("part").distinct().collect()]
            fresh, known = firsts, stored(parts, 0, epoch, session)
            if known is not None:
                known = dedup.with_keys(known, "_seen").select(*[f"_seen{i}" for i in range(len(names))])
                fresh = firsts.join(known, [F.col(n).eqNullSafe(F.col(f"_seen{i}")) for i, n in enumerate(names)], "left_anti")
            (fresh.select(*schema.names, "part", F.lit(f"{epoch:012d}").alias("epoch")).hint("rebalance", "part")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "epoch").parquet(target))
        finally:
            firsts.unpersist()
        if on_fresh is not None:
            rows = stored(parts, epoch, epoch + 1, session)
            on_fresh(rows if rows is not None else session.createDataFrame([], schema), epoch)

    return (dedup.records.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/stream")
            .trigger(**(trigger or {"availableNow": True})).start())


def incident_stream(envelope: DataFrame, tz: str = DEFAULT_TZ) -> FirstSighting:
    """Decoded incidents, first sighting per (type, latitude, longitude, message)."""
    report_date = F.nullif(F.translate(incident_date(F.col("message")), "/", "-"), F.lit(""))
    return first_sighting(decode_incidents(envelope, tz), INCIDENT_KEY, part=report_date)


def speed_band_stream(envelope: DataFrame, period_seconds: int | None = POLL_SECONDS) -> FirstSighting:
    """Decoded speed bands, first reading per link per poll period (or ever when None)."""
    return first_sighting(decode_speed_bands(envelope), ["link_id"], period_seconds)


def sign_stream(envelope: DataFrame, period_seconds: int | None = POLL_SECONDS) -> FirstSighting:
    """Decoded non-empty sign messages, first per sign per poll period (or ever when None)."""
    return first_sighting(decode_signs(envelope), ["equipment_id"], period_seconds)


def camera_stream(envelope: DataFrame) -> DataFrame:
    """Complete camera frame records (no dedup)."""
    return decode_cameras(envelope)


def append_stream(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                  query_name: str | None = None, jdbc: dict | None = None) -> StreamingQuery:
    """Append a stream to a serving table.

    By default the target is a Parquet folder written by the exactly-once
    file sink.  With `jdbc` options (url, driver, credentials) `target` names
    a database table: each micro-batch is appended through JDBC with its
    batch id in a `batch_id` column, because a replayed batch can be written
    twice and the id lets readers drop the repeat.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if jdbc:
        def write(batch: DataFrame, epoch: int) -> None:
            (batch.withColumn("batch_id", F.lit(epoch).cast("long"))
             .write.mode("append").format("jdbc").options(dbtable=target, **jdbc).save())
        writer = writer.outputMode("append").foreachBatch(write)
    else:
        writer = writer.format("parquet").outputMode("append").option("path", target)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


@dataclass
class IngestTargets:
    """Serving table and checkpoint folders for the four feeds below one root."""
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


INGEST_TARGETS = ("incidents", "speed_bands", "cameras", "signs")


def run_ingest(envelope: DataFrame, targets: IngestTargets, tz: str = DEFAULT_TZ,
               trigger: dict | None = None, only: tuple[str, ...] = INGEST_TARGETS,
               period_seconds: int | None = POLL_SECONDS) -> list[StreamingQuery]:
    """Start the ingest queries of `only` (default all four) from one envelope stream.

    `period_seconds=None` switches speed bands and signs to first-ever
    dedup per link or sign.
    """
    queries = []
    for name in only:
        table, checkpoint = targets.table(name), targets.checkpoint(name)
        if name == "cameras":
            queries.append(append_stream(camera_stream(envelope), table, checkpoint, trigger))
            continue
        dedup = {"incidents": lambda: incident_stream(envelope, tz),
                 "speed_bands": lambda: speed_band_stream(envelope, period_seconds),
                 "signs": lambda: sign_stream(envelope, period_seconds)}[name]()
        queries.append(write_first_sightings(dedup, table, checkpoint, trigger))
    return queries


def read_serving_table(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """A serving table written by the ingest streams (file sink or epoch folders)."""
    df = spark.read.parquet(path).drop("part", "epoch")
    return df.select(*columns) if columns else df


def preview_stream(stream: DataFrame, rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch to the console without truncating values (for inspection)."""
    return (stream.writeStream.format("console").outputMode("append").option("truncate", "false")
            .option("numRows", rows).trigger(**(trigger or {"availableNow": True})).start())


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for bounded (availableNow) queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

"""Feed sources: the mixed live feed, raw archives and yearly CSV files.

The live feed is an *envelope* of `(seq, topic, value, arrived_at)`: `value`
is the payload JSON text, `seq` the broker offset (arrival order) and
`arrived_at` the broker time.  Kafka supplies all four; an offline copy of the
feed stored as Parquet gives the same envelope, as a stream or as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators.decode import parsed_payload
from roadflow.schemas import ENVELOPE, JSON_STAMPS, TOPICS


def read_feed(spark: SparkSession, source: str = "parquet", path: str | None = None,
              topics: tuple[str, ...] = TOPICS, options: dict | None = None,
              stream: bool = True) -> DataFrame:
    """The live feed as an envelope DataFrame.

    source='kafka' subscribes to `topics` (options carry
    `kafka.bootstrap.servers`, and `startingOffsets` defaults to 'latest');
    Kafka offsets order one partition only, so its `partition` is kept and
    deduplication compares offsets within a partition (records are published
    keyed by entity, see `publish_records`);
    source='parquet' reads a stored envelope at `path`.  With stream=True the
    result is a streaming DataFrame; `maxFilesPerTrigger` etc. pass through
    `options`.
    """
    options = dict(options or {})
    if source == "kafka":
        options.setdefault("subscribe", ",".join(topics))
        options.setdefault("startingOffsets", "latest")
        reader = spark.readStream if stream else spark.read
        raw = reader.format("kafka").options(**options).load()
        return raw.select(F.col("offset").alias("seq"), "topic",
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("arrived_at"), "partition")
    if source == "parquet":
        if path is None:
            raise ValueError("path is required for a parquet feed")
        reader = (spark.readStream if stream else spark.read).schema(ENVELOPE).options(**options)
        return reader.parquet(_stream_path(spark, path) if stream else path)
    raise ValueError(f"unknown feed source {source!r}")


def _stream_path(spark: SparkSession, path: str) -> str:
    """File stream sources watch folders; a single stored file is addressed by a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


#: Archive columns of the payload fields that the nightly jobs read.
ARCHIVE_NAMES = {"LinkID": "link_id", "RoadName": "road_name", "RoadCategory": "road_category", "SpeedBand": "speed_band",
                 "MinimumSpeed": "minimum_speed", "MaximumSpeed": "maximum_speed", "StartLon": "start_lon",
                 "StartLat": "start_lat", "EndLon": "end_lon", "EndLat": "end_lat", "EquipmentID": "equipment_id",
                 "Type": "type", "Latitude": "latitude", "Longitude": "longitude", "Message": "message"}


def read_archive(spark: SparkSession, path: str, payload_schema: T.StructType,
                 layout: str = "payload", topic: str | None = None) -> DataFrame:
    """One topic's JSON-lines archive as a log table: `logged_at` text and the payload fields under their column names.

    layout='payload' reads the archive written by `archive_feed` (seq,
    archived_at, payload text), of which `topic` picks one topic's partitions.
    `path` must be the archive's root: its log tells finished files from those of
    a stopped run.  Payloads are decoded as by the ingest streams; broken ones
    are rows with null fields.  layout='flat' reads JSON lines whose fields are
    the payload's own plus a `timestamp` text.
    """
    if layout == "payload":
        archived = spark.read.options(**JSON_STAMPS).schema(
            "seq BIGINT, archived_at TIMESTAMP, payload STRING, topic STRING, ingest_date DATE").json(path)
        if topic is not None:
            archived = archived.where(F.col("topic") == topic)
        rows = archived.select(F.date_format("archived_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("logged_at"),
                               parsed_payload(F.col("payload"), payload_schema).alias("fields"))
        fields = [F.col(f"fields.{name}") for name in payload_schema.names]
    elif layout == "flat":
        schema = T.StructType([T.StructField("timestamp", T.StringType()), *payload_schema.fields])
        rows = spark.read.schema(schema).json(path).withColumnRenamed("timestamp", "logged_at")
        fields = [F.col(name) for name in payload_schema.names]
    else:
        raise ValueError(f"unknown archive layout {layout!r}")
    return rows.select("logged_at", *[f.alias(ARCHIVE_NAMES.get(n, n)) for f, n in zip(fields, payload_schema.names)])


def read_annual_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A yearly statistics CSV with a header; columns are bound by position to `schema`, whatever the header says.

    Text comes through as it was written: quotes are doubled inside quoted text, which may hold commas and line breaks,
    and edge spaces stay.  Only empty text becomes null.  In files whose own lines end with CR LF, such line breaks
    inside text are read as LF.
    """
    header = spark.read.text(path, lineSep="\n").first()
    ends = {} if header and header["value"].endswith("\r") else {"lineSep": "\n"}
    rows = spark.read.csv(path, header=True, schema=schema, mode="PERMISSIVE", multiLine=True, quote='"', escape='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **ends)
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name) for f in schema.fields])

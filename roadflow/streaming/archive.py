"""Raw feed archive: every incident, speed band and sign record, partitioned by topic and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.decode import is_json_object
from roadflow.schemas import JSON_STAMPS, TOPIC_INCIDENTS, TOPIC_SIGNS, TOPIC_SPEED_BANDS

# Payloads repeat their field names in every record; compressed, they take a fraction of the disk.
JSON_ARCHIVE = JSON_STAMPS | {"compression": "gzip"}
ARCHIVED_TOPICS = (TOPIC_INCIDENTS, TOPIC_SPEED_BANDS, TOPIC_SIGNS)
# A payload 'timestamp' counts only when it starts with an ISO date and time.
_ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


def archive_records(envelope: DataFrame, topics: tuple[str, ...] = ARCHIVED_TOPICS) -> DataFrame:
    """Archive rows: payload text unchanged, stamped with its own 'timestamp' or the arrival time.

    Nothing is decoded, deduplicated or dropped, so unknown fields and broken
    payloads are archived as they came.
    """
    own = F.when(is_json_object(F.col("value")), F.get_json_object(F.col("value"), "$.timestamp"))
    own_ts = F.when(own.rlike(_ISO_PREFIX), own.try_cast("timestamp"))
    archived_at = F.coalesce(own_ts, F.col("arrived_at"))
    return (envelope.where(F.col("topic").isin(*topics))
            .select("seq", "topic", archived_at.alias("archived_at"), F.col("value").alias("payload"))
            .withColumn("ingest_date", F.to_date("archived_at")))


def archive_feed(envelope: DataFrame, path: str, checkpoint: str, fmt: str = "json",
                 trigger: dict | None = None) -> StreamingQuery:
    """Append the archive rows of a feed stream, partitioned by topic and ingest date (exactly once)."""
    return (archive_records(envelope).writeStream.format(fmt).outputMode("append")
            .partitionBy("topic", "ingest_date")
            .options(**(JSON_ARCHIVE if fmt == "json" else JSON_STAMPS)).option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())

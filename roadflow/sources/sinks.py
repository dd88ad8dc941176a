"""Writers: feed records, serving tables, versioned snapshots and reports.

File targets are Parquet by default.  Rewrites go to a partition or a new
location, never to the path being read, because Parquet has no transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.timefns import as_instant
from roadflow.schemas import JSON_STAMPS


def publish_records(df: DataFrame, topic: str, key: str | None = None) -> DataFrame:
    """Serialise every row as one JSON object for `topic`.

    All columns are written in order, nulls as JSON null.  The result has
    `topic`, `key` (text of the key column, or null) and `value`, ready for a
    Kafka or file writer; other columns named `fetched_at` are kept to tell
    records apart.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "fetched_at"]),
                      {"ignoreNullFields": "false"})
    out = [F.lit(topic).alias("topic"),
           (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
           value.alias("value")]
    if "fetched_at" in df.columns:
        out.insert(0, F.col("fetched_at"))
    return df.select(*out)


def write_records(records: DataFrame, target: str, options: dict | None = None) -> None:
    """Send published records to Kafka (target 'kafka') or append them as JSON files at `target`."""
    if target == "kafka":
        records.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save()
    else:
        records.write.mode("append").partitionBy("topic").options(**JSON_STAMPS).json(target)


def overwrite_table(df: DataFrame, target: str, jdbc: dict | None = None) -> None:
    """Replace a table: Parquet at `target`, or a JDBC table when `jdbc` options are given."""
    if jdbc:
        df.write.mode("overwrite").format("jdbc").options(dbtable=target, **jdbc).save()
    else:
        df.write.mode("overwrite").parquet(target)


def append_snapshot(df: DataFrame, target: str, as_of, version_col: str = "recorded_at") -> None:
    """Stamp `df` with `as_of` and write it as one version of a versioned table.

    Versions are partitions of `version_col`; rerunning the same `as_of`
    replaces that version only (dynamic partition overwrite), earlier versions
    stay.
    """
    stamped = df if version_col in df.columns else df.withColumn(
        version_col, F.lit(as_instant(as_of)).cast("timestamp"))
    (stamped.withColumn("version", F.date_format(version_col, "yyyyMMddHHmmss"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(target))


def publish_report(report: DataFrame, table: str, archive: str, jdbc: dict | None = None) -> None:
    """Insert report rows into the report table and append them to a stamped JSON archive.

    The file table is partitioned by report date, so a rerun for a date
    replaces that date's row; the archive keeps every run with its stamp.
    """
    report = report.persist()
    try:
        if jdbc:
            report.write.mode("append").format("jdbc").options(dbtable=table, **jdbc).save()
        else:
            (report.withColumn("report_date", F.col("date"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("report_date").parquet(table))
        (report.withColumn("timestamp", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
         .write.mode("append").json(archive))
    finally:
        report.unpersist()


def scan_table(df: DataFrame, limit: int = 500) -> DataFrame:
    """Unordered capped preview of a table with lower-cased column names."""
    return df.toDF(*[c.lower() for c in df.columns]).limit(limit)

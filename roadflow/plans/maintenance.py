"""Table maintenance jobs: retention purge, archive audits and versioned nightly outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.timefns import as_instant, as_interval, parse_stamp, ts_lit
from roadflow.operators import quality as qa
from roadflow.operators import speed as speed_ops
from roadflow.operators.incidents import daily_incident_report as report_op
from roadflow.plans.sqlparts import readable
from roadflow.session import ensure_utc, fresh_work_dir
from roadflow.sources.sinks import append_snapshot, publish_report
from roadflow.sources.tables import read_table

ARCHIVES = ("incident_log", "speedband_log", "sign_log")
PURGE_AS_OF = "2025-01-06T16:00:00Z"


def apply_retention(df: DataFrame, as_of, keep="2 days", stamp_col: str = "logged_at") -> tuple[DataFrame, DataFrame]:
    """(survivors, removed): rows stamped strictly before `as_of - keep` are removed.

    Rows on the cutoff and rows whose stamp is null or unreadable stay.
    """
    cutoff = ts_lit(as_instant(as_of) - as_interval(keep))
    ts = parse_stamp(F.col(stamp_col))
    old = ts.isNotNull() & (ts < cutoff)
    return df.where(~old), df.where(old)


def serving_retention_purge(spark: SparkSession, data_dir: str, as_of=PURGE_AS_OF, keep="2 days",
                            target_dir: str | None = None) -> DataFrame:
    """Purge old incident, speed band and sign rows; survivors go to a new location per table.

    Inputs are never overwritten in place.  Returns rows kept and removed per table.
    """
    ensure_utc(spark)
    target_dir = target_dir or fresh_work_dir(spark, "retention")
    report = []
    for name in ARCHIVES:
        df = read_table(spark, data_dir, name)
        survivors, _ = apply_retention(df, as_of, keep)
        survivors.write.mode("overwrite").parquet(f"{target_dir}/{name}")
        kept = spark.read.parquet(f"{target_dir}/{name}").count()
        report.append((name, kept, df.count() - kept))
    return spark.createDataFrame(report, "table_name string, rows_kept bigint, rows_removed bigint")


SERVING_RETENTION_PURGE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE NOT coalesce(ts < TIMESTAMP '2025-01-04 16:00:00', false))"
    f" AS rows_kept, count(*) FILTER (WHERE ts < TIMESTAMP '2025-01-04 16:00:00') AS rows_removed "
    f"FROM (SELECT {readable('logged_at')} AS ts FROM {t})" for t in ARCHIVES)


def archive_duplicate_audit(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ,
                            target: str | None = None) -> DataFrame:
    """Per raw archive and local date: lines, distinct lines and repeats; the audit is written per run."""
    ensure_utc(spark)
    audit = qa.archive_duplicate_audit({name: read_table(spark, data_dir, name) for name in
                                        ("speedband_log", "incident_log", "sign_log")}, tz)
    path = target or fresh_work_dir(spark, "archive_audit")
    audit.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ARCHIVE_DUPLICATE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({readable('logged_at')} + INTERVAL 8 HOUR AS DATE) AS local_date, "
    f"sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS repeated_lines "
    f"FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY 2"
    for t in ("speedband_log", "incident_log", "sign_log"))


def nightly_profile_job(spark: SparkSession, data_dir: str, profile_table: str, as_of, tz: str = DEFAULT_TZ) -> None:
    """The nightly profile run: append one version (rerunning the same moment replaces it)."""
    ensure_utc(spark)
    log = read_table(spark, data_dir, "speedband_log", required=("logged_at",))
    append_snapshot(speed_ops.congestion_profile(log, as_of, tz), profile_table, as_of)


def profile_backfill_job(spark: SparkSession, data_dir: str, profile_table: str, tz: str = DEFAULT_TZ) -> None:
    """Write every daily profile version at once; each version replaces only itself."""
    ensure_utc(spark)
    log = read_table(spark, data_dir, "speedband_log", required=("logged_at",))
    first, last = speed_ops.archive_day_span(log, tz)
    versions = speed_ops.profile_versions(log, first, last, tz)
    (versions.withColumn("version", F.date_format("recorded_at", "yyyyMMddHHmmss"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version")
     .parquet(profile_table))


def daily_report_job(spark: SparkSession, data_dir: str, report_table: str, report_archive: str, as_of,
                     distinct: bool = False, tz: str = DEFAULT_TZ) -> None:
    """The nightly incident report: insert into the report table and append to the stamped archive."""
    ensure_utc(spark)
    report = report_op(read_table(spark, data_dir, "incident_log"), as_of, distinct, tz)
    publish_report(report, report_table, report_archive)

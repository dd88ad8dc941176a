"""Incident jobs and dashboard queries over a data folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.operators import incidents as ops
from roadflow.plans.sqlparts import INCIDENTS_CTE, incident_body, local, occurred, readable
from roadflow.session import ensure_utc, fresh_work_dir
from roadflow.sources.sinks import publish_report
from roadflow.sources.tables import read_table

# Moments used when a caller gives none: the dashboard view and the nightly report run.
DASHBOARD_AS_OF = "2025-01-06T15:59:59Z"
REPORT_AS_OF = "2025-01-06T15:00:00Z"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "incident_log")


def _incidents(spark: SparkSession, data_dir: str, tz: str) -> DataFrame:
    return ops.distinct_incidents(_log(spark, data_dir), tz)


_KEYS = "type, latitude, longitude, message"


def split_incident_messages(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every archived message split into report date, time and body, with its local report time."""
    return ops.split_incident_messages(_log(spark, data_dir), tz)


SPLIT_INCIDENT_MESSAGES_SQL = f"""
SELECT logged_at, message,
  regexp_extract(message, '\\((\\d{{1,2}}/\\d{{1,2}})\\)\\d{{1,2}}:\\d{{2}}', 1) AS incident_date,
  regexp_extract(message, '(\\d{{1,2}}:\\d{{2}})', 1) AS incident_time,
  {incident_body('message')} AS incident_message,
  {occurred('message', readable('logged_at'))} AS occurred_at
FROM incident_log
"""


def incidents_today(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct incidents reported on the local date of `as_of`."""
    return ops.incidents_today(_incidents(spark, data_dir, tz), as_of, tz).select(
        "type", "latitude", "longitude", "message", "occurred_at", "ingested_at")


_TODAY = "occurred_at >= TIMESTAMP '2025-01-06 00:00:00' AND occurred_at < TIMESTAMP '2025-01-07 00:00:00'"

INCIDENTS_TODAY_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT {_KEYS}, occurred_at, ingested_at FROM incidents_t WHERE {_TODAY}
"""


def incident_count_today(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Number of distinct incidents reported today."""
    return ops.incident_count_today(_incidents(spark, data_dir, tz), as_of, tz)


INCIDENT_COUNT_TODAY_SQL = f"WITH {INCIDENTS_CTE} SELECT count(*) AS incident_count FROM incidents_t WHERE {_TODAY}"


def incident_timeline_today(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF,
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's incident count per reported minute."""
    return ops.incident_timeline_today(_incidents(spark, data_dir, tz), as_of, tz)


INCIDENT_TIMELINE_TODAY_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT occurred_at AS incident_datetime, count(*) AS incident_count FROM incidents_t WHERE {_TODAY}
GROUP BY 1 ORDER BY 1
"""


def incident_timeline(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Incident count per reported minute over the whole archive."""
    return ops.incident_timeline(_incidents(spark, data_dir, tz))


INCIDENT_TIMELINE_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT occurred_at AS incident_datetime, count(*) AS incident_count FROM incidents_t GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def incident_types_today(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's incidents per type, most frequent first."""
    return ops.incident_types_today(_incidents(spark, data_dir, tz), as_of, tz)


INCIDENT_TYPES_TODAY_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT type, count(*) AS incident_count FROM incidents_t WHERE {_TODAY} GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def incident_hotspots(spark: SparkSession, data_dir: str, as_of=DASHBOARD_AS_OF, min_count: int = 2, k: int = 500,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Exact coordinates with repeated incidents today, densest first."""
    return ops.incident_hotspots(_incidents(spark, data_dir, tz), as_of, min_count, k, tz)


INCIDENT_HOTSPOTS_SQL = f"""
WITH {INCIDENTS_CTE},
d AS (SELECT latitude, longitude, count(*) AS incident_density FROM incidents_t
      WHERE {_TODAY} AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY incident_density DESC, latitude, longitude) AS INTEGER) AS rank,
       latitude, longitude, incident_density
FROM d ORDER BY rank LIMIT 500
"""


def recent_incidents(spark: SparkSession, data_dir: str, k: int = 50, tz: str = DEFAULT_TZ) -> DataFrame:
    """The k most recently reported incidents."""
    return ops.recent_incidents(_incidents(spark, data_dir, tz), k)


RECENT_INCIDENTS_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY occurred_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
         message NULLS LAST, type NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS INTEGER) AS rank,
  regexp_extract(message, '\\((\\d{{1,2}}/\\d{{1,2}})\\)\\d{{1,2}}:\\d{{2}}', 1) AS incident_date,
  regexp_extract(message, '(\\d{{1,2}}:\\d{{2}})', 1) AS incident_time,
  {incident_body('message')} AS incident_message, occurred_at
FROM incidents_t ORDER BY rank LIMIT 50
"""


def incident_durations(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """How long each distinct incident stayed on the feed."""
    return ops.incident_durations(_log(spark, data_dir), tz)


INCIDENT_DURATIONS_SQL = f"""
WITH r AS (SELECT *, {readable('logged_at')} AS ts FROM incident_log),
a AS (SELECT {_KEYS}, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS sightings,
             count(DISTINCT floor(epoch(ts) / 300)) AS polls
      FROM r WHERE ts IS NOT NULL GROUP BY ALL),
o AS (SELECT *, {occurred('message', "date_trunc('second', first_seen)")} AS occ FROM a)
SELECT {_KEYS}, first_seen, last_seen, sightings, polls,
  (epoch_us(last_seen) - epoch_us(first_seen)) / 60000000.0 AS minutes_on_feed,
  (epoch_us(first_seen) - epoch_us(occ - INTERVAL 8 HOUR)) / 60000000.0 AS report_delay_minutes
FROM o
"""


def daily_incidents_by_type(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct incidents per local reported date and type."""
    return ops.daily_incidents_by_type(_incidents(spark, data_dir, tz))


DAILY_INCIDENTS_BY_TYPE_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT CAST(occurred_at AS DATE) AS local_date, type, count(*) AS incident_count
FROM incidents_t WHERE occurred_at IS NOT NULL GROUP BY 1, 2
"""


def daily_incident_report(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, distinct: bool = False,
                          tz: str = DEFAULT_TZ, report_table: str | None = None,
                          report_archive: str | None = None) -> DataFrame:
    """Nightly job: count incident records archived on the report day up to `as_of` and publish the row.

    The row is inserted into the report table (created on first write;
    partitioned by date, so a rerun replaces that date's row) and appended to
    a stamped JSON archive.  Returns the row as stored.
    """
    root = None if report_table and report_archive else fresh_work_dir(spark, "incident_report")
    table = report_table or f"{root}/table"
    report = ops.daily_incident_report(_log(spark, data_dir), as_of, distinct, tz)
    publish_report(report, table, report_archive or f"{root}/archive")
    day = ops.local_day_of(as_of, tz)
    return spark.read.parquet(table).where(F.col("date") == F.lit(day)).select("id", "name", "result", "date")


DAILY_INCIDENT_REPORT_SQL = f"""
SELECT '1736175600000' AS id, 'Incident Report 060125' AS name, CAST(count(*) AS INTEGER) AS result,
       DATE '2025-01-06' AS date
FROM (SELECT {readable('logged_at')} AS ts FROM incident_log)
WHERE ts >= TIMESTAMP '2025-01-05 16:00:00' AND ts <= TIMESTAMP '2025-01-06 15:00:00'
"""


def incident_report_rows(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, month_of=None) -> DataFrame:
    """The daily report for every local date the incident archive covers (not written), or those of one month."""
    log = _log(spark, data_dir)
    local_day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz),
                                             ops.parse_stamp(F.col("logged_at")).cast("timestamp_ntz")))
    span = log.select(local_day.alias("d")).agg(F.min("d").alias("a"), F.max("d").alias("b")).first()
    first, last = span["a"], span["b"]
    if first is not None and month_of is not None:
        month, after = ops.local_month_bounds(month_of, tz)
        first, last = max(first, month), min(last, after - timedelta(days=1))
        log = log.where(ops.stamp_text_range(F.col("logged_at"), ops.local_day_bounds(month, tz)[0],
                                             ops.local_day_bounds(after, tz)[0]))
    if first is None or first > last:
        return ops.incident_report_backfill(log, "1970-01-01", "1970-01-01", tz).limit(0)
    return ops.incident_report_backfill(log, first, last, tz)


def incident_report_backfill(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ,
                             report_table: str | None = None) -> DataFrame:
    """Write the daily report row of every archive date; a rerun replaces rows of the same dates."""
    table = report_table or f"{fresh_work_dir(spark, 'incident_report')}/table"
    rows = incident_report_rows(spark, data_dir, tz)
    (rows.withColumn("report_date", F.col("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(table))
    return spark.read.schema(rows.schema).parquet(table).select("id", "name", "result", "date")


INCIDENT_REPORT_BACKFILL_SQL = f"""
WITH r AS (SELECT {readable('logged_at')} AS ts FROM incident_log),
rr AS (SELECT {local('ts')} AS l FROM r WHERE ts IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(CAST(l AS DATE)), max(CAST(l AS DATE)), INTERVAL 1 DAY)) AS DATE) AS d
         FROM rr),
c AS (SELECT CAST(l AS DATE) AS d, count(*) AS n FROM rr WHERE l <= CAST(CAST(l AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR
      GROUP BY 1)
SELECT CAST(epoch_ms(CAST(days.d AS TIMESTAMP) + INTERVAL 15 HOUR) AS VARCHAR) AS id,
       'Incident Report ' || strftime(days.d, '%d%m%y') AS name, CAST(coalesce(n, 0) AS INTEGER) AS result,
       days.d AS date
FROM days LEFT JOIN c USING (d)
"""


def reports_this_month(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, tz: str = DEFAULT_TZ,
                       report_table: str | None = None) -> DataFrame:
    """Daily report results of the local calendar month of `as_of`, from `report_table` or else from the archive."""
    ensure_utc(spark)
    reports = (spark.read.parquet(report_table) if report_table
               else incident_report_rows(spark, data_dir, tz, month_of=as_of))
    return ops.reports_this_month(reports, as_of, tz)


REPORTS_THIS_MONTH_SQL = f"""
WITH b AS ({INCIDENT_REPORT_BACKFILL_SQL})
SELECT date, result FROM b WHERE date >= DATE '2025-01-01' AND date < DATE '2025-02-01' ORDER BY date
"""


# Incidents first seen on or after this local day are held out when judging the clearance model.
CLEARANCE_SPLIT_DAY = "2025-01-03"


def incident_clearance_model(spark: SparkSession, data_dir: str, split_day: str = CLEARANCE_SPLIT_DAY,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    """Predicted minutes on feed for held-out incidents from their type, place and reported hour.

    The lookup model is fitted on archive rows before `split_day` only;
    each held-out incident gets the median of the most specific level with
    enough history (type and place, type and hour, type, all incidents).
    """
    from roadflow.operators import models
    log = _log(spark, data_dir)
    split_at = models.local_midnight(split_day, tz)
    split = ops.ts_lit(split_at)
    # Training sees only archive rows before the split, so no later sighting shapes the model.
    before = log.where(ops.stamp_text_range(F.col("logged_at"), hi=split_at))
    model = models.fit_clearance_model(models.clearance_training_set(before, tz))
    held_out = models.clearance_training_set(log, tz).where(F.col("first_seen") >= split)
    return models.predict_clearance(model, held_out).select(
        "type", "latitude", "longitude", "message", "first_seen", "minutes_on_feed", "predicted_minutes", "basis")


def approx_daily_distinct_incidents(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Approximate number of distinct incidents archived per local day."""
    return ops.approx_daily_distinct_incidents(_log(spark, data_dir), tz)


APPROX_DAILY_DISTINCT_INCIDENTS_SQL = f"""
SELECT CAST({local('ts')} AS DATE) AS local_date, count(*) AS records,
       count(DISTINCT row(type, latitude, longitude, message)) AS approx_incidents
FROM (SELECT *, {readable('logged_at')} AS ts FROM incident_log) WHERE ts IS NOT NULL GROUP BY 1
"""

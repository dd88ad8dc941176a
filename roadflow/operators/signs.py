"""Variable message sign analytics over the archived sign feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.timefns import parse_stamp, to_local
from roadflow.operators.common import asc_last, filter_by_age, ranked


def sign_rows(log: DataFrame, distinct: bool = False) -> DataFrame:
    """Archive rows with a readable stamp (`ts`), replayed lines removed when `distinct`."""
    ts = parse_stamp(F.col("logged_at"))
    rows = log.where(ts.isNotNull())
    if distinct:
        rows = rows.distinct()
    return rows.withColumn("ts", parse_stamp(F.col("logged_at")))


def shown_messages(log: DataFrame) -> DataFrame:
    """Distinct rows whose message is present (a single space counts, empty text does not)."""
    return sign_rows(log, distinct=True).where(F.col("message").isNotNull() & (F.col("message") != ""))


def recent_sign_messages(log: DataFrame, k: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """The k most recently archived sign messages, with the time in local wall time."""
    order = [F.col("ts").desc(), *asc_last("equipment_id", "message")]
    top = ranked(shown_messages(log), order, limit=k)
    return top.select("rank", to_local(F.col("ts"), tz).alias("local_time"), "equipment_id", "message")


def signs_by_age(log: DataFrame, as_of, side: str, age="1 day", limit: int = 500) -> DataFrame:
    """Sign records at or before (`older`) or at or after (`newer`) `as_of - age`, newest first."""
    out = filter_by_age(sign_rows(log), "ts", as_of, side, age, limit, asc_last("equipment_id", "message"))
    return out.select("rank", F.col("ts").alias("logged_at"), "equipment_id", "latitude", "longitude", "message")


def sign_message_periods(log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Maximal runs of consecutive readings of a sign showing one unchanged message.

    Gaps and islands computed without ever holding a sign's whole history in
    one task: runs are first found inside (sign, local day) windows; then a
    small per-(sign, day) table decides which day-edge runs continue across
    days.  Along each sign, the first and last run of every day form a path
    (first_1, last_1, first_2, last_2, ...); a break sits before a day's first
    run unless it repeats the previous day's last message, and between a
    day's first and last run unless the day has a single run.  A running sum
    of breaks numbers the merged runs.
    """
    # One shuffle by (sign, day) serves both the dedup of replayed lines and the windows.
    raw = sign_rows(log)
    rows = (raw.withColumn("day", F.to_date(to_local(F.col("ts"), tz)))
            .repartition("equipment_id", "day").distinct()
            .select("equipment_id", "ts", "message", "day"))
    w = Window.partitionBy("equipment_id", "day").orderBy(F.col("ts"), F.col("message").asc_nulls_first())
    prev_exists = F.lag(F.lit(1)).over(w).isNotNull()
    starts = rows.withColumn(
        "_start", F.when(prev_exists & F.col("message").eqNullSafe(F.lag("message").over(w)), 0).otherwise(1))
    numbered = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    day_runs = numbered.groupBy("equipment_id", "day", "_run").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.first("message", ignorenulls=False).alias("message"), F.count("*").alias("readings"))

    edges = day_runs.groupBy("equipment_id", "day").agg(
        F.max("_run").alias("_runs"),
        F.min_by(F.struct("message"), F.col("_run")).getField("message").alias("_first_msg"),
        F.max_by(F.struct("message"), F.col("_run")).getField("message").alias("_last_msg"))
    wd = Window.partitionBy("equipment_id").orderBy("day")
    continues = F.lag(F.lit(1)).over(wd).isNotNull() & F.col("_first_msg").eqNullSafe(F.lag("_last_msg").over(wd))
    brk_first = F.when(continues, 0).otherwise(1)
    brk_last = F.when(F.col("_runs") == 1, 0).otherwise(1)
    seg = edges.select("equipment_id", "day", "_runs", brk_last.alias("_bl"),
                       F.sum(brk_first + brk_last).over(wd.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"))
    seg = seg.select(F.col("equipment_id").alias("_sid"), F.col("day").alias("_sday"), "_runs",
                     (F.col("_cum") - F.col("_bl")).alias("_seg_first"), F.col("_cum").alias("_seg_last"))

    joined = day_runs.join(seg, day_runs["equipment_id"].eqNullSafe(seg["_sid"]) & (day_runs["day"] == seg["_sday"]))
    group = (F.when(F.col("_run") == 1, F.struct(F.lit(0).alias("k"), F.col("_seg_first").alias("a"),
                                                   F.lit(None).cast("date").alias("d"), F.lit(None).cast("long").alias("r")))
             .when(F.col("_run") == F.col("_runs"), F.struct(F.lit(0).alias("k"), F.col("_seg_last").alias("a"),
                                                            F.lit(None).cast("date").alias("d"),
                                                            F.lit(None).cast("long").alias("r")))
             .otherwise(F.struct(F.lit(1).alias("k"), F.lit(None).cast("long").alias("a"), F.col("day").alias("d"),
                                 F.col("_run").alias("r"))))
    return (joined.groupBy("equipment_id", group.alias("_g"))
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.first("message", ignorenulls=False).alias("message"), F.sum("readings").alias("readings"))
            .select("equipment_id", "first_seen", "last_seen", "message", "readings"))

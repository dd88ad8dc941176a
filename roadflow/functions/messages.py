"""Incident message parsing.

Incident messages usually start with the local report stamp `(d/M)H:mm`
(for example `(14/12)9:48 Roadworks on ...`).  The stamp carries no year; the
year is chosen to put the reported time nearest an anchor instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.timefns import to_local

# The first "(d/M)" directly followed by "H:mm": its d/M text is the report date.
STAMP_DATE_PATTERN = r"\((\d{1,2}/\d{1,2})\)\d{1,2}:\d{2}"
# The first "H:mm" anywhere in the text is the report time.
TIME_PATTERN = r"(\d{1,2}:\d{2})"
# Every "(d/M)", optional white space, "H:mm", optional white space is cut from the body.
STAMP_PATTERN = r"\(\d{1,2}/\d{1,2}\)\s*\d{1,2}:\d{2}\s*"


def incident_date(message: Column) -> Column:
    return F.regexp_extract(message, STAMP_DATE_PATTERN, 1)


def incident_time(message: Column) -> Column:
    return F.regexp_extract(message, TIME_PATTERN, 1)


def incident_body(message: Column) -> Column:
    return F.trim(F.regexp_replace(message, STAMP_PATTERN, ""))


def reported_wall_time(date_text: Column, time_text: Column, anchor_local: Column,
                       year: int | None = None) -> Column:
    """Local report time (TIMESTAMP_NTZ) from `d/M` and `H:mm` texts.

    The year is whichever of the anchor's local year minus one, itself and
    plus one puts the result nearest `anchor_local`, or `year` when given.
    Empty texts or an impossible date (31/2) give null.
    """
    day = F.regexp_extract(date_text, r"^(\d+)/", 1).try_cast("int")
    month = F.regexp_extract(date_text, r"/(\d+)$", 1).try_cast("int")
    hour = F.regexp_extract(time_text, r"^(\d+):", 1).try_cast("int")
    minute = F.regexp_extract(time_text, r":(\d+)$", 1).try_cast("int")
    if year is not None:
        return F.try_make_timestamp_ntz(F.lit(year), month, day, hour, minute, F.lit(0))
    year = F.year(anchor_local)
    ref_us = F.unix_micros(anchor_local.cast("timestamp"))
    options = []
    for shift in (-1, 0, 1):
        cand = F.try_make_timestamp_ntz(year + F.lit(shift), month, day, hour, minute, F.lit(0))
        dist = F.abs(F.unix_micros(cand.cast("timestamp")) - ref_us)
        options.append(F.when(cand.isNotNull(), F.struct(dist.alias("d"), cand.alias("t"))))
    return F.array_min(F.array(*options)).getField("t")


def occurred_at(message: Column, anchor: Column, tz: str = DEFAULT_TZ, year: int | None = None) -> Column:
    """Reported local time of an incident message, relative to instant `anchor` (or in `year`)."""
    return reported_wall_time(incident_date(message), incident_time(message), to_local(anchor, tz), year)


def with_report_time(df: DataFrame, message: str, anchor: Column, name: str = "occurred_at",
                     tz: str = DEFAULT_TZ, year: int | None = None) -> DataFrame:
    """`df` plus column `name`: the report time of `message` relative to instant `anchor`.

    Same result as `occurred_at`, but the parsed parts are staged as columns
    in separate projections, so each regular expression runs once per row
    (Spark does not share subexpressions across conditional branches, and
    does not merge projections that would repeat non-trivial expressions).
    """
    cols = df.columns
    msg = F.col(message)
    parts = df.select("*", incident_date(msg).alias("_rt_d"), incident_time(msg).alias("_rt_t"),
                      to_local(anchor, tz).alias("_rt_ref"))
    nums = parts.select(
        "*",
        F.regexp_extract("_rt_d", r"^(\d+)/", 1).try_cast("int").alias("_rt_day"),
        F.regexp_extract("_rt_d", r"/(\d+)$", 1).try_cast("int").alias("_rt_month"),
        F.regexp_extract("_rt_t", r"^(\d+):", 1).try_cast("int").alias("_rt_hour"),
        F.regexp_extract("_rt_t", r":(\d+)$", 1).try_cast("int").alias("_rt_min"))
    shifts = (0,) if year is not None else (-1, 0, 1)
    base_year = F.lit(year) if year is not None else F.year("_rt_ref")
    cands = nums.select("*", *[F.try_make_timestamp_ntz(base_year + F.lit(k), F.col("_rt_month"), F.col("_rt_day"),
                                                        F.col("_rt_hour"), F.col("_rt_min"), F.lit(0)).alias(f"_rt_c{i}")
                               for i, k in enumerate(shifts)])
    ref_us = F.unix_micros(F.col("_rt_ref").cast("timestamp"))
    options = [F.when(F.col(f"_rt_c{i}").isNotNull(),
                      F.struct(F.abs(F.unix_micros(F.col(f"_rt_c{i}").cast("timestamp")) - ref_us).alias("d"),
                               F.col(f"_rt_c{i}").alias("t")))
               for i in range(len(shifts))]
    return cands.select(*cols, F.array_min(F.array(*options)).getField("t").alias(name))


def split_incident_message(message: Column) -> Column:
    """Struct of (incident_date, incident_time, incident_message); '' when a part is absent, null for null."""
    return F.struct(incident_date(message).alias("incident_date"), incident_time(message).alias("incident_time"),
                    incident_body(message).alias("incident_message"))


def incident_timestamp(date_text: Column, time_text: Column, anchor: Column, year: int | None = None,
                       tz: str = DEFAULT_TZ) -> Column:
    """Report time from split texts, with the year nearest instant `anchor` unless `year` is given."""
    return reported_wall_time(date_text, time_text, to_local(anchor, tz), year)

"""Time helpers: archive stamps, local wall time and calendar bounds.

Archive stamps are naive UTC ISO texts (`yyyy-MM-ddTHH:mm:ss`, optionally with
up to six fraction digits).  A text is *readable* when it has exactly that
shape and denotes a real instant.  Because the shape is fixed-width, text order
equals time order, which lets range filters on the raw text reach the Parquet
reader as pushed filters (row-group and partition pruning) before the exact
typed filter runs.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ

# Shape of a readable archive stamp: naive ISO date-time, optional fraction.
ISO_STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_stamp(text: Column) -> Column:
    """Naive UTC ISO text -> TIMESTAMP instant; null when unreadable."""
    return F.when(text.rlike(ISO_STAMP_PATTERN), text.try_cast("timestamp"))


def to_local(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Instant -> local wall time (TIMESTAMP_NTZ) in `tz`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts.cast("timestamp_ntz"))


def local_time(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """A UTC instant shown as the city's wall time (same as `to_local`)."""
    return to_local(ts, tz)


def local_to_instant(wall: Column, tz: str = DEFAULT_TZ) -> Column:
    """Local wall time (TIMESTAMP_NTZ) in `tz` -> instant."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), wall).cast("timestamp")


def local_date(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    return F.to_date(to_local(ts, tz))


def local_hour(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    return F.hour(to_local(ts, tz))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def as_instant(value) -> datetime:
    """Parse an `as_of` parameter (ISO text or datetime) into an aware UTC datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def as_interval(value) -> timedelta:
    """Parse '2 days', '1 day', '36 hours', '30 minutes' or a timedelta."""
    if isinstance(value, timedelta):
        return value
    amount, unit = str(value).split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return timedelta(seconds=float(amount) * seconds)


def local_day_of(as_of, tz: str = DEFAULT_TZ) -> date:
    return as_instant(as_of).astimezone(ZoneInfo(tz)).date()


def local_day_bounds(day: date, tz: str = DEFAULT_TZ) -> tuple[datetime, datetime]:
    """[local midnight of `day`, next local midnight) as UTC instants."""
    zone = ZoneInfo(tz)
    start = datetime.combine(day, time.min, tzinfo=zone).astimezone(timezone.utc)
    end = datetime.combine(day + timedelta(days=1), time.min, tzinfo=zone).astimezone(timezone.utc)
    return start, end


def local_month_bounds(as_of, tz: str = DEFAULT_TZ) -> tuple[date, date]:
    """First day of the local month of `as_of` and first day of the next month."""
    day = local_day_of(as_of, tz)
    first = day.replace(day=1)
    nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
           else first.replace(month=first.month + 1))
    return first, nxt


def stamp_text(instant: datetime) -> str:
    """UTC instant -> archive stamp text (whole seconds)."""
    return instant.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def stamp_text_range(text: Column, lo: datetime | None = None, hi: datetime | None = None,
                     hi_inclusive: bool = False) -> Column:
    """A pushed-down superset filter on raw stamp text for an instant range.

    Readable stamps are fixed-width ISO texts, so `lo <= t` implies
    `stamp_text(lo) <= text`; for the upper bound a fraction may follow the
    seconds, so the inclusive bound is padded with '.999999'.  The exact typed
    predicate must still be applied afterwards.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (text >= F.lit(stamp_text(lo)))
    if hi is not None:
        bound = stamp_text(hi)
        if hi_inclusive or hi.microsecond:
            cond = cond & (text <= F.lit(bound + ".999999"))
        else:
            cond = cond & (text < F.lit(bound))
    return cond


def ts_lit(instant: datetime) -> Column:
    return F.lit(instant).cast("timestamp")


def trunc_seconds(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of `seconds` containing `ts`."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))

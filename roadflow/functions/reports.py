"""Identity of a daily incident report."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from roadflow.functions.timefns import as_instant

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def report_id(as_of) -> str:
    """Epoch milliseconds of the run instant, as decimal text."""
    return str((as_instant(as_of) - _EPOCH) // timedelta(milliseconds=1))


def report_name(day: date) -> str:
    """'Incident Report ' followed by the date as ddMMyy."""
    return "Incident Report " + day.strftime("%d%m%y")


def report_identity(as_of, tz: str = "Asia/Singapore") -> tuple[str, str, date]:
    """(id, name, date) of the report run at `as_of`; the date is the local date of the run."""
    from roadflow.functions.timefns import local_day_of
    day = local_day_of(as_of, tz)
    return report_id(as_of), report_name(day), day

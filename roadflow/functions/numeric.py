"""Typed readings of numeric texts sent by the speed band feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def speed_from_text(text: Column) -> Column:
    """km/h text read as a decimal number truncated toward zero ('9.5' -> 9); else null."""
    return text.try_cast("decimal(38,9)").try_cast("int")


def degrees_from_text(text: Column) -> Column:
    """Coordinate text read as double; else null."""
    return text.try_cast("double")


def midpoint_speed(lo: Column, hi: Column) -> Column:
    """(lo + hi) / 2 in floating point; null if either side is null."""
    return (lo.cast("double") + hi.cast("double")) / F.lit(2.0)


def round_half_up(x: Column) -> Column:
    """Round half away from zero to a whole number, as double."""
    return F.round(x, 0).cast("double")

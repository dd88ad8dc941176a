"""Label and colour scales for speed bands and congestion levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Congestion description of a rounded mean band (nightly profile scale).
HEAVY = "Heavy congestion"
MODERATE = "Moderate congestion"
LIGHT_TO_MODERATE = "Light to moderate congestion"
LIGHT = "Light congestion"
UNKNOWN = "Unknown"

# Live map colour of a speed band: 1 green, 2 yellowgreen, 3 yellow, 4 orange, 5 red, else black.
BAND_COLORS = {1: "green", 2: "yellowgreen", 3: "yellow", 4: "orange", 5: "red"}

# Severity order and marker colour of each congestion description.
SEVERITY = [
    (LIGHT, 1, "green"),
    (LIGHT_TO_MODERATE, 2, "yellow"),
    (MODERATE, 3, "orange"),
    (HEAVY, 4, "red"),
    (UNKNOWN, 5, "gray"),
]


def congestion_label(band: Column) -> Column:
    """1-2 heavy, 3-4 moderate, 5-6 light to moderate, 7-8 light, else Unknown."""
    return (F.when(band.isin(1, 2), F.lit(HEAVY))
            .when(band.isin(3, 4), F.lit(MODERATE))
            .when(band.isin(5, 6), F.lit(LIGHT_TO_MODERATE))
            .when(band.isin(7, 8), F.lit(LIGHT))
            .otherwise(F.lit(UNKNOWN)))


def traffic_level(band: Column) -> tuple[Column, Column]:
    """Map segment label and colour: <=2 heavy/red, <=5 moderate/orange, else light/green."""
    label = (F.when(band.isNull(), F.lit(None).cast("string"))
             .when(band <= 2, F.lit("Heavy Traffic"))
             .when(band <= 5, F.lit("Moderate Traffic"))
             .otherwise(F.lit("Light Traffic")))
    color = (F.when(band.isNull(), F.lit(None).cast("string"))
             .when(band <= 2, F.lit("red"))
             .when(band <= 5, F.lit("orange"))
             .otherwise(F.lit("green")))
    return label, color


def band_color(band: Column) -> Column:
    mapping = F.create_map(*[x for k, v in BAND_COLORS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, band), F.lit("black"))


def severity_rank(description: Column) -> Column:
    expr = None
    for label, rank, _ in SEVERITY:
        expr = (F.when(description == label, F.lit(rank)) if expr is None
                else expr.when(description == label, F.lit(rank)))
    return expr


def severity_color(description: Column) -> Column:
    expr = None
    for label, _, color in SEVERITY:
        expr = (F.when(description == label, F.lit(color)) if expr is None
                else expr.when(description == label, F.lit(color)))
    return expr

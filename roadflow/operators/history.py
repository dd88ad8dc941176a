"""Yearly vehicle population and road statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clean_population(makes: DataFrame, keep_fuel: bool = False) -> DataFrame:
    """Vehicle-by-make rows as stored; blank fuel types become null, the fuel column is dropped unless kept.

    Nothing is merged: spelling variants stay separate makes and fuel splits
    stay separate rows.
    """
    cols = [c for c in ("vehicle_class", "year", "make") if c in makes.columns]
    if keep_fuel:
        cols.append(F.when(F.col("fuel_type") != "", F.col("fuel_type")).alias("fuel_type"))
    return makes.select(*cols, "number")


def clean_road_conditions(road: DataFrame) -> DataFrame:
    """Year and the two average road speeds, widened exactly from single precision."""
    renamed = road
    for c in road.columns:
        if c.endswith("*"):
            renamed = renamed.withColumnRenamed(c, c.rstrip("*"))
    return renamed.select("year", F.col("ave_speed_expressway").cast("double").alias("ave_speed_expressway"),
                          F.col("ave_speed_arterial_roads").cast("double").alias("ave_speed_arterial_roads"))


def annual_speeds(conditions: DataFrame) -> DataFrame:
    """Long series: one row per year and road type ('Expressway', 'Arterial Roads')."""
    long = conditions.select(
        "year",
        F.explode(F.array(
            F.struct(F.lit("Expressway").alias("road_type"), F.col("ave_speed_expressway").alias("avg_speed")),
            F.struct(F.lit("Arterial Roads").alias("road_type"), F.col("ave_speed_arterial_roads").alias("avg_speed")),
        )).alias("s"))
    return long.select("year", "s.road_type", "s.avg_speed").orderBy("year", "road_type")


def annual_traffic_lights(counts: DataFrame) -> DataFrame:
    return counts.select("year", "traffic_lights").orderBy("year")


def population_by_year(df: DataFrame, vehicle_class: str) -> DataFrame:
    """Total vehicles of a class per year (null when all numbers of a year are null)."""
    return (df.where(F.col("vehicle_class") == F.lit(vehicle_class)).groupBy("year")
            .agg(F.sum("number").cast("long").alias("total_number")).orderBy("year"))


def largest_category(df: DataFrame, vehicle_class: str, column: str) -> DataFrame:
    """One row: the value of `column` with the largest total in a class (ties: smallest text)."""
    return (df.where(F.col("vehicle_class") == F.lit(vehicle_class)).groupBy(column)
            .agg(F.sum("number").alias("_t"))
            .orderBy(F.col("_t").desc_nulls_last(), F.col(column).asc_nulls_last()).limit(1)
            .select(F.col(column).alias("_pick")))


def population_for(df: DataFrame, vehicle_class: str, column: str, value: str | None = None) -> DataFrame:
    """Vehicles per year for one exact make or engine-size class (default: the largest)."""
    rows = df.where(F.col("vehicle_class") == F.lit(vehicle_class))
    if value is not None:
        rows = rows.where(F.col(column) == F.lit(value))
    else:
        pick = largest_category(df, vehicle_class, column)
        rows = rows.join(F.broadcast(pick), F.col(column) == F.col("_pick")).drop("_pick")
    return rows.groupBy("year").agg(F.sum("number").cast("long").alias("total_number")).orderBy("year")


def population_for_make(makes: DataFrame, vehicle_class: str, make: str | None = None) -> DataFrame:
    """Vehicles per year of one exact make (default: the class's largest); fuel splits are summed."""
    return population_for(makes, vehicle_class, "make", make)


def population_for_cc(engines: DataFrame, vehicle_class: str, cc_rating: str | None = None) -> DataFrame:
    """Vehicles per year of one engine-size class (default: the class's largest)."""
    return population_for(engines, vehicle_class, "cc_rating", cc_rating)


def population_categories(df: DataFrame, vehicle_class: str, column: str) -> DataFrame:
    """Sorted distinct makes or engine-size ratings of a class."""
    return (df.where(F.col("vehicle_class") == F.lit(vehicle_class)).select(F.col(column).alias("category"))
            .distinct().orderBy(F.col("category").asc_nulls_last()))


def make_totals(makes: DataFrame) -> DataFrame:
    return makes.groupBy("vehicle_class", "make", "year").agg(F.sum("number").cast("long").alias("total_number"))


def population_year_over_year(makes: DataFrame) -> DataFrame:
    """Change per class and make from the previous year's total."""
    totals = make_totals(makes)
    prev = totals.select("vehicle_class", "make", (F.col("year") + 1).alias("year"),
                         F.col("total_number").alias("previous_total"))
    joined = totals.join(prev, ["vehicle_class", "make", "year"], "left")
    valid = F.col("total_number").isNotNull() & F.col("previous_total").isNotNull() & (F.col("previous_total") != 0)
    change = F.when(valid, F.col("total_number") - F.col("previous_total"))
    return joined.select("vehicle_class", "make", "year", "total_number", "previous_total",
                         change.alias("change"),
                         F.when(valid, F.lit(100.0) * change / F.col("previous_total")).alias("change_pct"))


def top_makes_by_year(makes: DataFrame, k: int = 5) -> DataFrame:
    """The k largest makes per class and year with their share of the class-year total."""
    totals = make_totals(makes).where(F.col("total_number").isNotNull())
    grp = Window.partitionBy("vehicle_class", "year")
    ordered = grp.orderBy(F.col("total_number").desc(), F.col("make").asc())
    ranked = (totals.withColumn("share", F.col("total_number") / F.sum("total_number").over(grp))
              .withColumn("rank", F.row_number().over(ordered)))
    return ranked.where(F.col("rank") <= k).select("vehicle_class", "year", "rank", "make", "total_number", "share")

"""Learned expectations from history: speed band forecasts and incident clearance times.

Both are lookup models fitted with grouped aggregations (medians minimise
absolute error; means minimise squared error), evaluated on held-out days.
Model choice uses a validation slice carved from the training days only, so
no held-out reading influences a prediction.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow import DEFAULT_TZ
from roadflow.functions.timefns import local_hour, parse_stamp, to_local, ts_lit
from roadflow.operators.incidents import INCIDENT_KEY

# Rank accuracy of the clearance-time medians (relative rank error about 1/_ACCURACY).
_ACCURACY = 1000


def _median(col: str) -> Column:
    return F.percentile_approx(col, 0.5, _ACCURACY).cast("double")


def band_readings(log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings with a readable stamp and a band 1-8 (repeats counted), with their local features."""
    ts = parse_stamp(F.col("logged_at"))
    rows = log.where(ts.isNotNull() & F.col("speed_band").between(1, 8)).select(
        "road_name", "speed_band", ts.alias("ts"))
    return rows.select("road_name", "speed_band", "ts", local_hour(F.col("ts"), tz).alias("hour_of_day"),
                       F.dayofweek(to_local(F.col("ts"), tz)).isin(1, 7).alias("is_weekend"))


# Candidate forecasts: (name, grouping keys, statistic).
FORECASTS = [
    ("mean_road_hour", ["road_name", "hour_of_day"], "mean"),
    ("median_road_hour", ["road_name", "hour_of_day"], "median"),
    ("mean_road_hour_weekend", ["road_name", "hour_of_day", "is_weekend"], "mean"),
    ("median_road_hour_weekend", ["road_name", "hour_of_day", "is_weekend"], "median"),
]
GROUP = ["road_name", "hour_of_day", "is_weekend"]


def local_midnight(day: str, tz: str = DEFAULT_TZ):
    from datetime import date

    from roadflow.functions.timefns import local_day_bounds
    return local_day_bounds(date.fromisoformat(day), tz)[0]


def band_histograms(log: DataFrame, split, validation_days: int, tz: str = DEFAULT_TZ) -> DataFrame:
    """Reading counts per (road, hour, weekend, part, band); part is 'fit', 'val' or 'test'.

    One pass over the archive; every later step works on this small table
    (roads x 24 x 2 x 3 x 8 rows at most), so model choice and scoring never
    rescan the readings.
    """
    readings = band_readings(log, tz)
    val_start = split - timedelta(days=validation_days)
    part = (F.when(F.col("ts") < ts_lit(val_start), F.lit("fit"))
            .when(F.col("ts") < ts_lit(split), F.lit("val")).otherwise(F.lit("test")))
    return readings.groupBy(*GROUP, part.alias("part"), "speed_band").agg(F.count("*").alias("c"))


def _fit(hist: DataFrame, keys: list[str], stat: str) -> DataFrame:
    """Per `keys`: the mean band, or the median (smallest band whose cumulative count reaches half)."""
    per_band = hist.groupBy(*keys, "speed_band").agg(F.sum("c").alias("c"))
    if stat == "mean":
        return per_band.groupBy(*keys).agg((F.sum(F.col("speed_band") * F.col("c")) / F.sum("c"))
                                           .alias("predicted_band"))
    w = Window.partitionBy(*keys)
    cum = Window.partitionBy(*keys).orderBy("speed_band").rowsBetween(Window.unboundedPreceding, 0)
    ranked_bands = per_band.select(*keys, "speed_band", F.sum("c").over(cum).alias("cum"),
                                   F.sum("c").over(w).alias("n"))
    return (ranked_bands.where(F.col("cum") * 2 >= F.col("n")).groupBy(*keys)
            .agg(F.min("speed_band").cast("double").alias("predicted_band")))


def _score(pred: DataFrame, hist: DataFrame, keys: list[str]) -> DataFrame:
    """Mean absolute error of per-`keys` predictions over a histogram (null-safe keys)."""
    p = pred.select(*[F.col(k).alias(f"_p_{k}") for k in keys], "predicted_band")
    joined = hist.join(p, [hist[k].eqNullSafe(p[f"_p_{k}"]) for k in keys])
    return joined.agg((F.sum(F.col("c") * F.abs(F.col("speed_band") - F.col("predicted_band"))) / F.sum("c"))
                      .alias("mae"), F.sum("c").alias("n"))


def speed_band_forecast(log: DataFrame, split_local_day: str, validation_days: int = 3,
                        tz: str = DEFAULT_TZ) -> tuple[DataFrame, str, DataFrame]:
    """Expected band per road, local hour and weekday/weekend, fitted on readings before `split_local_day`.

    The candidate with the lowest absolute error on the last
    `validation_days` training days (fitted on the days before them) is
    refitted on all training days.  Returns (predictions, chosen candidate,
    histogram table) - the histograms let callers score without a rescan.
    """
    hist = band_histograms(log, local_midnight(split_local_day, tz), validation_days, tz).persist()
    fit_part = hist.where(F.col("part") == "fit")
    val_part = hist.where(F.col("part") == "val")
    scores = {}
    for name, keys, stat in FORECASTS:
        row = _score(_fit(fit_part, keys, stat), val_part, keys).first()
        scores[name] = row["mae"] if row["mae"] is not None else float("inf")
    chosen = min(scores, key=lambda n: (scores[n], n))
    _, keys, stat = next(c for c in FORECASTS if c[0] == chosen)
    train = hist.where(F.col("part") != "test")
    fitted = _fit(train, keys, stat)
    groups = train.select(*GROUP).distinct()
    f = fitted.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "predicted_band")
    pred = groups.join(f, [groups[k].eqNullSafe(f[f"_f_{k}"]) for k in keys], "left")
    return (pred.select(*GROUP, F.least(F.greatest("predicted_band", F.lit(1.0)), F.lit(8.0))
                        .alias("predicted_band")), chosen, hist)


def forecast_errors(predictions: DataFrame, hist: DataFrame) -> tuple[float, float, int]:
    """(model MAE, baseline MAE, test readings) on held-out readings of covered groups.

    The baseline is the training mean per road and hour.
    """
    test = hist.where(F.col("part") == "test")
    train = hist.where(F.col("part") != "test")
    base = _fit(train, ["road_name", "hour_of_day"], "mean")
    covered = test.join(predictions.select(*[F.col(k).alias(f"_c_{k}") for k in GROUP]),
                        [test[k].eqNullSafe(F.col(f"_c_{k}")) for k in GROUP], "left_semi")
    m = _score(predictions, covered, GROUP).first()
    b = _score(base, covered, ["road_name", "hour_of_day"]).first()
    return m["mae"], b["mae"], m["n"]


def clearance_training_set(log: DataFrame, tz: str = DEFAULT_TZ, cell: float = 0.01) -> DataFrame:
    """One row per incident: features (type, place cell, local report hour, weekend) and minutes on feed."""
    ts = parse_stamp(F.col("logged_at"))
    rows = log.where(ts.isNotNull()).withColumn("ts", ts)
    per = rows.groupBy(*INCIDENT_KEY).agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    local = to_local(F.col("first_seen"), tz)
    return per.select(
        *INCIDENT_KEY, "first_seen",
        F.concat_ws(":", F.floor(F.col("latitude") / cell).cast("string"),
                    F.floor(F.col("longitude") / cell).cast("string")).alias("place"),
        F.hour(local).alias("hour_of_day"), F.dayofweek(local).isin(1, 7).alias("is_weekend"),
        ((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(60_000_000.0)).alias("minutes_on_feed"))


# Levels of the clearance lookup, most specific first.
CLEARANCE_LEVELS = [
    ("type_place", ["type", "place"]),
    ("type_hour", ["type", "hour_of_day"]),
    ("type", ["type"]),
    ("all", []),
]


def fit_clearance_model(train: DataFrame, min_support: int = 5) -> dict:
    """Median minutes on feed per lookup level, keeping groups with at least `min_support` incidents.

    The last level is the overall median, a single number.
    """
    out = {}
    for level, keys in CLEARANCE_LEVELS:
        if keys:
            out[level] = (train.groupBy(*keys).agg(_median("minutes_on_feed").alias(f"m_{level}"),
                                                   F.count("*").alias("_n"))
                          .where(F.col("_n") >= min_support).drop("_n"))
        else:
            out[level] = train.agg(_median("minutes_on_feed").alias("m")).first()["m"]
    return out


def predict_clearance(model: dict, incidents: DataFrame) -> DataFrame:
    """Predicted minutes on feed: the most specific level with enough support."""
    out = incidents
    for level, keys in CLEARANCE_LEVELS:
        table = model[level]
        if keys:
            t = table.select(*[F.col(k).alias(f"_k_{k}") for k in keys], f"m_{level}")
            out = out.join(t, [out[k].eqNullSafe(t[f"_k_{k}"]) for k in keys], "left").drop(
                *[f"_k_{k}" for k in keys])
        else:
            out = out.withColumn(f"m_{level}", F.lit(table).cast("double"))
    pred = F.coalesce(*[F.col(f"m_{lvl}") for lvl, _ in CLEARANCE_LEVELS])
    basis = F.coalesce(*[F.when(F.col(f"m_{lvl}").isNotNull(), F.lit(lvl)) for lvl, _ in CLEARANCE_LEVELS])
    return out.select(*incidents.columns, pred.alias("predicted_minutes"), basis.alias("basis"))

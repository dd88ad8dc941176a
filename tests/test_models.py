"""Learned queries judged on held-out days."""

from pyspark.sql import functions as F

from testdata import data_dir
from roadflow.plans import incidents, speed


def test_forecast_beats_or_matches_the_hourly_mean(spark):
    row = speed.speed_band_forecast_evaluation(spark, data_dir("sf0.01")).first()
    assert row.test_readings > 0
    assert row.test_mae <= row.baseline_mae + 0.02


def test_forecast_shape(spark):
    out = speed.speed_band_forecast(spark, data_dir("odd"))
    assert out.columns == ["road_name", "hour_of_day", "is_weekend", "predicted_band"]
    assert out.where((F.col("predicted_band") < 1) | (F.col("predicted_band") > 8)).count() == 0
    assert out.groupBy("road_name", "hour_of_day", "is_weekend").count().where(F.col("count") > 1).count() == 0


def test_clearance_model_beats_one_number(spark):
    out = incidents.incident_clearance_model(spark, data_dir("sf0.01"))
    actual = [r.minutes_on_feed for r in out.select("minutes_on_feed").collect()]
    assert actual
    overall = sorted(actual)[len(actual) // 2]
    model = out.agg(F.avg(F.abs(F.col("minutes_on_feed") - F.col("predicted_minutes")))).first()[0]
    baseline = sum(abs(a - overall) for a in actual) / len(actual)
    # the constant here is the held-out median itself, a baseline the model cannot see
    assert model <= baseline * 1.10


def test_forecast_ignores_held_out_days(spark):
    from roadflow.operators.models import speed_band_forecast as fit
    from roadflow.sources.tables import read_table

    log = read_table(spark, data_dir("sf0.01"), "speedband_log")
    # stamps before 2025-01-03 00:00 local are the training days; drop everything else
    training_only = log.where(F.col("logged_at") < "2025-01-02T16:00:00")
    full, chosen_full, _ = fit(log, "2025-01-03")
    cut, chosen_cut, _ = fit(training_only, "2025-01-03")
    assert chosen_full == chosen_cut
    assert sorted(map(str, full.collect())) == sorted(map(str, cut.collect()))

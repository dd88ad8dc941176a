"""Replayed and newest speed readings on hand-built rows."""

import random

import pytest

from roadflow.operators import speed
from roadflow.operators.common import first_per_group
from roadflow.schemas import SPEEDBAND_LOG


def reading(second, link="1", road="A ROAD", band=3, lon="103.8", lat="1.3"):
    return (f"2025-01-01T00:00:{second:02d}", link, road, "2", band, "20", "29", lon, lat, "103.9", "1.4")


def grouped_columns(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return " ".join(line for line in plan.splitlines() if "Aggregate [" in line)


def test_replayed_lines_count_once_and_only_wanted_columns_are_grouped(spark):
    rows = [reading(0), reading(0), reading(0, lon=None, lat="1.3"), reading(0, lon="1.3", lat=None), reading(1, band=None)]
    daily = speed.road_category_daily_speed(spark.createDataFrame(rows, SPEEDBAND_LOG))
    assert [(r.readings, r.avg_speed, r.jam_share) for r in daily.collect()] == [(4, 24.5, 0.0)]
    assert "start_lon" not in grouped_columns(daily)


def test_anomalies_count_replayed_lines_once(spark):
    rows = [reading(s, band=8) for s in range(9)] + [reading(9, band=1)] * 5
    found = speed.link_speed_anomalies(spark.createDataFrame(rows, SPEEDBAND_LOG))
    assert [(r.speed_band, round(r.expected_band, 6)) for r in found.collect()] == [(1, 7.3)]
    assert "start_lon" not in grouped_columns(found)


@pytest.mark.parametrize("slots", [1, 3, 1 << 17])
@pytest.mark.parametrize("key", ["road_name", "link_id"])
def test_newest_reading_of_every_key(spark, monkeypatch, slots, key):
    monkeypatch.setattr(speed, "SLOTS", slots)
    rng = random.Random(slots)
    rows = [reading(rng.randrange(8), rng.choice(["1", "2", "3", None]), rng.choice(["A ROAD", "B ROAD", None]),
                    rng.choice([1, 2, None])) for _ in range(60)]
    readings = speed.speed_readings(spark.createDataFrame(rows, SPEEDBAND_LOG), distinct=False)
    want = first_per_group(readings, [key], speed.latest_order()).collect()
    assert sorted(map(repr, speed.latest_reading(readings, key).collect())) == sorted(map(repr, want))


def test_heat_points_sort_only_late_readings(spark):
    log = spark.createDataFrame([reading(s, band=s % 8) for s in range(30)], SPEEDBAND_LOG)
    points = speed.heat_points(log, n=2)
    assert {(r.point_index, r.weight) for r in points.collect()} == {(0, 5), (1, 5)}
    assert "max(ts" in grouped_columns(points)

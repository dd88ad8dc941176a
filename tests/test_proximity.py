"""The bucketed space-time join finds exactly the pairs of a naive nested loop."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.operators.proximity import box_pairs, proximity_pairs, with_near
from roadflow.plans import roadside, spatial
from testdata import data_dir


def _naive(probe, build, deg, lo, hi):
    return sorted((p[0], b[0]) for p in probe for b in build
                  if None not in (p[1], p[2], p[3], b[1], b[2], b[3])
                  and abs(b[1] - p[1]) <= deg and abs(b[2] - p[2]) <= deg and lo <= b[3] - p[3] <= hi)


def test_matches_nested_loop(spark):
    rng = random.Random(7)
    deg, lo, hi = 0.1, -3_600_000_000, 3_600_000_000
    probe = [(i, round(1.3 + rng.random() * 0.4, 3), round(103.6 + rng.random() * 0.4, 3),
              rng.randrange(0, 10 * 3_600_000_000)) for i in range(150)]
    build = [(1000 + i, round(1.3 + rng.random() * 0.4, 3), round(103.6 + rng.random() * 0.4, 3),
              rng.randrange(0, 10 * 3_600_000_000)) for i in range(150)]
    # edge rows: exactly on the distance and time bounds, and nulls
    probe += [(900, 1.5, 103.8, 0), (901, None, 103.8, 0)]
    build += [(2000, 1.6, 103.9, 3_600_000_000), (2001, 1.5, 103.8, None), (2002, 1.4, 103.7, -3_600_000_000)]
    p = spark.createDataFrame(probe, "pid long, p_lat double, p_lon double, p_t long")
    b = spark.createDataFrame(build, "bid long, b_lat double, b_lon double, b_t long")
    got = sorted((r.pid, r.bid) for r in proximity_pairs(p, b, deg, lo, hi).select("pid", "bid").collect())
    assert got == _naive(probe, build, deg, lo, hi)


def test_one_sided_window(spark):
    rng = random.Random(3)
    probe = [(i, rng.random(), rng.random(), rng.randrange(0, 10_000)) for i in range(80)]
    build = [(100 + i, rng.random(), rng.random(), rng.randrange(0, 10_000)) for i in range(80)]
    p = spark.createDataFrame(probe, "pid long, p_lat double, p_lon double, p_t long")
    b = spark.createDataFrame(build, "bid long, b_lat double, b_lon double, b_t long")
    got = sorted((r.pid, r.bid) for r in proximity_pairs(p, b, 0.3, 0, 2_000).select("pid", "bid").collect())
    assert got == _naive(probe, build, 0.3, 0, 2_000)


def test_box_pairs(spark):
    rng = random.Random(11)
    pts = [(round(rng.random() / 100, 5), round(rng.random() / 100, 5)) for _ in range(120)]
    a = spark.createDataFrame(pts, "a_lat double, a_lon double")
    b = spark.createDataFrame(pts, "b_lat double, b_lon double")
    got = sorted(tuple(r) for r in box_pairs(a, b, 0.0005).select("a_lat", "a_lon", "b_lat", "b_lon").collect())
    want = sorted((x[0], x[1], y[0], y[1]) for x in pts for y in pts
                  if abs(x[0] - y[0]) <= 0.0005 and abs(x[1] - y[1]) <= 0.0005)
    assert got == want


def test_no_nested_loop_in_the_plan(spark):
    p = spark.createDataFrame([(1, 1.0, 1.0, 1)], "pid long, p_lat double, p_lon double, p_t long")
    b = spark.createDataFrame([(2, 1.0, 1.0, 1)], "bid long, b_lat double, b_lon double, b_t long")
    plan = proximity_pairs(p, b, 0.1, -10, 10)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_summaries_equal_naive_pairs(spark):
    rng = random.Random(11)
    deg, lo, hi = 0.1, -50, 70

    def points(first):
        return [(first + i, rng.choice([None, *(n / 10 for n in range(-4, 5))]), round(rng.uniform(-0.4, 0.4), 2),
                 rng.choice([None, *range(-900, 900)])) for i in range(400)]
    probe, build = points(0), points(1000)
    near = with_near(spark.createDataFrame(probe, "pid long, p_lat double, p_lon double, p_t long"),
                     spark.createDataFrame(build, "bid long, b_lat double, b_lon double, b_t long"), deg, lo, hi,
                     lambda rows: lambda lat, lon, at, found: (len(found), int(np.sum(rows["bid"].to_numpy()[found]))),
                     "number long, total long")
    want = {p[0]: [] for p in probe}
    for pid, bid in _naive(probe, build, deg, lo, hi):
        want[pid].append(bid)
    assert any(want.values())
    assert sorted(tuple(r) for r in near.select("pid", "number", "total").collect()) == [
        (pid, len(found) or None, sum(found) or None) for pid, found in sorted(want.items())]


@pytest.mark.parametrize("query,key", [
    (spatial.incident_sign_response, "_tb#"),
    (spatial.sign_message_exposure, "road_name#"),
    (spatial.incident_type_impact, "_cy#"),
    (roadside.incident_camera_frames, "_tb#"),
    (spatial.incidents_near_jams, "_tb#")])
def test_dense_surroundings_are_not_stored_as_pairs(spark, query, key):
    plan = query(spark, data_dir("sf0.001")).select(F.struct("*"))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join [" in line and key in line]

"""Plans stay in the JVM: no Python evaluation in batch queries, no nested loops in joins."""

import pytest

from testdata import data_dir
from roadflow.plans import history, incidents, maintenance, roadside, spatial, speed

QUERIES = [speed.jam_summary, speed.latest_per_road, speed.heat_points, speed.jam_onsets_per_link,
           speed.link_speed_anomalies, speed.approx_links_per_road, incidents.incident_hotspots,
           incidents.incident_durations, incidents.recent_incidents, roadside.sign_message_periods,
           roadside.camera_outages, spatial.sign_incident_counts, spatial.incidents_near_jams, spatial.map_markers,
           history.top_makes_by_year, maintenance.archive_duplicate_audit, spatial.sign_road_reach,
           speed.approx_band_quantiles, speed.link_geometry_conflicts, incidents.approx_daily_distinct_incidents]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_jvm_only_plan(spark, fn):
    df = fn(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_day_filter_reaches_the_scan(spark):
    df = speed.jam_summary(spark, data_dir("sf0.001"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "GreaterThanOrEqual(logged_at,2025-01-05T16:00:00)" in plan
    assert "LessThan(logged_at,2025-01-06T16:00:00)" in plan

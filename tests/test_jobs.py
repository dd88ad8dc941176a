"""Jobs that write tables: reruns, idempotence and missing inputs."""

import os

from pyspark.sql import functions as F

from testdata import data_dir
from roadflow.plans import history, incidents, maintenance, speed
from roadflow.sources.tables import read_table


def test_retention_purge_is_idempotent(spark, scratch):
    first = {r.table_name: (r.rows_kept, r.rows_removed)
             for r in maintenance.serving_retention_purge(spark, data_dir("odd"), target_dir=scratch).collect()}
    log = read_table(spark, data_dir("odd"), "sign_log")
    assert sum(first["sign_log"]) == log.count()
    survivors = spark.read.parquet(os.path.join(scratch, "sign_log"))
    kept, removed = maintenance.apply_retention(survivors, maintenance.PURGE_AS_OF)
    assert removed.count() == 0 and kept.count() == first["sign_log"][0]


def test_nightly_versions_accumulate_and_rerun_replaces(spark, scratch):
    table = os.path.join(scratch, "profile")
    speed.nightly_congestion_profile(spark, data_dir("sf0.001"), "2025-01-05T15:00:00Z", profile_table=table)
    n = speed.nightly_congestion_profile(spark, data_dir("sf0.001"), "2025-01-06T15:00:00Z",
                                         profile_table=table).count()
    speed.nightly_congestion_profile(spark, data_dir("sf0.001"), "2025-01-06T15:00:00Z", profile_table=table)
    versions = spark.read.parquet(table).groupBy("recorded_at").count().collect()
    assert len(versions) == 2
    assert {r["count"] for r in versions if r.recorded_at.day == 6} == {n}


def test_backfill_versions_equal_single_runs(spark):
    versions = speed.profile_versions(spark, data_dir("sf0.001"))
    one = speed.nightly_congestion_profile(spark, data_dir("sf0.001"), "2024-12-20T15:00:00Z")
    cols = ["road_name", "hour_of_day", "average_speedband", "rounded_speedband", "speedband_description"]
    v = versions.where(F.col("recorded_at") == F.lit("2024-12-20 15:00:00").cast("timestamp"))
    assert sorted(tuple(r) for r in v.select(*cols).collect()) == sorted(tuple(r) for r in one.select(*cols).collect())


def test_report_rerun_replaces_its_date(spark, scratch):
    table, arch = os.path.join(scratch, "t"), os.path.join(scratch, "a")
    for _ in range(2):
        incidents.daily_incident_report(spark, data_dir("sf0.001"), report_table=table, report_archive=arch)
    assert spark.read.parquet(table).count() == 1
    assert spark.read.json(arch).count() == 2


def test_history_load_reports_missing_sources(spark, scratch):
    sources = {"vehicle_makes": read_table(spark, data_dir("sf0.001"), "vehicle_makes"), "vehicle_engines": None,
               "road_yearly": read_table(spark, data_dir("sf0.001"), "road_yearly"), "signal_counts": None}
    got = {r.dataset: (r.rows_loaded, r.status) for r in history.load_history(spark, sources, scratch).collect()}
    assert got["cars_cc"] == (0, "missing") and got["annual_traffic_lights"] == (0, "missing")
    assert got["road_traffic_condition"] == (20, "loaded")
    assert "fuel_type" not in spark.read.parquet(os.path.join(scratch, "cars_make")).columns


def test_retention_boundaries(spark):
    rows = [("2025-01-04T16:00:00",), ("2025-01-04T16:00:00.000000",), ("2025-01-04T15:59:59.999999",),
            ("not a stamp",), (None,), ("2025-01-06T00:00:00",)]
    df = spark.createDataFrame(rows, "logged_at string")
    kept, removed = maintenance.apply_retention(df, "2025-01-06T16:00:00Z", "2 days")
    assert sorted(r.logged_at for r in removed.collect()) == ["2025-01-04T15:59:59.999999"]
    assert kept.count() == 5


def test_daily_report_counts_up_to_the_run(spark):
    from datetime import date

    from roadflow.operators.incidents import daily_incident_report, incident_report_backfill

    # archive lines made up for the test; 15:00 UTC is 23:00 local, the nightly run
    rows = [("2025-01-05T16:00:00", "Accident", 1.3, 103.8, "a"), ("2025-01-06T15:00:00", "Accident", 1.3, 103.8, "a"),
            ("2025-01-06T15:00:01", "Accident", 1.3, 103.8, "a"), ("2025-01-05T15:59:59", "Roadwork", 1.3, 103.8, "b"),
            ("garbled", "Roadwork", 1.3, 103.8, "b"), ("2025-01-08T01:00:00", None, None, None, None)]
    log = spark.createDataFrame(rows, "logged_at string, type string, latitude double, longitude double, message string")
    one = daily_incident_report(log, "2025-01-06T15:00:00Z").first()
    assert (one.id, one.name, one.result, one.date) == ("1736175600000", "Incident Report 060125", 2, date(2025, 1, 6))
    assert daily_incident_report(log, "2025-01-06T15:00:00Z", distinct=True).first().result == 1
    days = {r.date: r.result for r in incident_report_backfill(log, date(2025, 1, 5), date(2025, 1, 8)).collect()}
    # 2025-01-05T15:59:59 UTC is 23:59:59 local, after that night's run, so the 5th counts nothing
    assert days == {date(2025, 1, 5): 0, date(2025, 1, 6): 2, date(2025, 1, 7): 0, date(2025, 1, 8): 1}


def test_jobs_over_nothing_give_nothing(spark, scratch):
    from roadflow.plans import incidents, speed
    from roadflow.schemas import TABLE_SCHEMAS

    assert speed.nightly_congestion_profile(spark, data_dir("sf0.001"), as_of="2020-01-01T00:00:00Z").count() == 0
    spark.createDataFrame([], TABLE_SCHEMAS["incident_log"]).write.parquet(f"{scratch}/incident_log.parquet")
    assert incidents.incident_report_backfill(spark, scratch).count() == 0


def test_published_stamps_keep_their_microseconds(spark):
    from roadflow.plans import feeds
    from roadflow.sources.tables import read_table

    stored = {r[0] for r in read_table(spark, data_dir("odd"), "camera_snapshots").select("fetched_at").collect()}
    got = {r[0] for r in feeds.publish_camera_records(spark, data_dir("odd")).select("fetched_at").collect()}
    assert got and got <= stored

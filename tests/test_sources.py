"""Readers and writers: archive layouts, yearly CSVs, snapshots and feed records round-trip."""

import json
import os

from pyspark.sql import functions as F

from testdata import data_dir
from roadflow.operators.common import filter_by_age
from roadflow.operators.speed import speed_readings
from roadflow.schemas import INCIDENT_WIRE, VEHICLE_ENGINES
from roadflow.sources.feeds import read_annual_csv, read_archive, read_feed
from roadflow.sources.sinks import scan_table
from roadflow.sources.tables import read_table
from roadflow.streaming import archive, ingest


def test_archive_then_read_back_as_incidents(spark, scratch):
    env = read_feed(spark, "parquet", os.path.join(data_dir("sf0.001"), "feed_envelope.parquet"))
    ingest.await_all([archive.archive_feed(env, os.path.join(scratch, "a"), os.path.join(scratch, "c"))])
    back = read_archive(spark, os.path.join(scratch, "a"), INCIDENT_WIRE, topic="traffic_incidents")
    raw = read_table(spark, data_dir("sf0.001"), "feed_envelope").where(F.col("topic") == "traffic_incidents")
    assert back.count() == raw.count()
    assert set(back.columns) == {"logged_at", "type", "latitude", "longitude", "message"}


def test_json_archive_takes_less_room_than_its_payloads(spark, scratch):
    env = read_feed(spark, "parquet", os.path.join(data_dir("sf0.001"), "feed_envelope.parquet"))
    ingest.await_all([archive.archive_feed(env, os.path.join(scratch, "a"), os.path.join(scratch, "c"))])
    stored = sum(os.path.getsize(os.path.join(top, f)) for top, _, files in os.walk(os.path.join(scratch, "a"))
                 for f in files if f.startswith("part-"))
    payloads = spark.read.json(os.path.join(scratch, "a")).agg(F.sum(F.length("payload"))).first()[0]
    assert 0 < stored < payloads


def test_flat_archive_lines(spark, scratch):
    # archive lines made up for the test, in the flat layout with a stamp field
    lines = [{"timestamp": "2024-11-02T15:05:58.252036", "Type": "Accident", "Latitude": 1.3, "Longitude": 103.8,
              "Message": "(2/11)23:01 Accident on ROAD"}, {"timestamp": "2024-11-02T15:06:00", "speed": 80}]
    path = os.path.join(scratch, "flat.json")
    with open(path, "w") as fh:
        fh.write("\n".join(json.dumps(x) for x in lines))
    rows = read_archive(spark, path, INCIDENT_WIRE, layout="flat").collect()
    assert [r.logged_at for r in rows] == ["2024-11-02T15:05:58.252036", "2024-11-02T15:06:00"]
    assert rows[1].type is None


def test_annual_csv_round_trip(spark, scratch):
    engines = read_table(spark, data_dir("sf0.001"), "vehicle_engines")
    engines.coalesce(1).write.option("header", True).csv(os.path.join(scratch, "cc"))
    back = read_annual_csv(spark, os.path.join(scratch, "cc"), VEHICLE_ENGINES)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, engines.collect()), key=str)


def test_every_record_of_the_stored_responses_is_unwrapped(spark):
    from roadflow.plans.feeds import unwrap_api_snapshots

    want = []
    for r in spark.read.parquet(os.path.join(data_dir("odd"), "provider_responses.parquet")).collect():
        try:
            records = json.loads(r.body or "{}").get("value") or []
        except ValueError:
            continue
        want += [(r.response_id, i, record) for i, record in enumerate(records)]
    got = [(r.response_id, r.position, json.loads(r.value)) for r in unwrap_api_snapshots(spark, data_dir("odd")).collect()]
    assert len(want) > 100 and sorted(got, key=str) == sorted(want, key=str)


def test_scan_preview_and_age_filter(spark):
    makes = read_table(spark, data_dir("sf0.001"), "vehicle_makes")
    prev = scan_table(makes.toDF(*[c.upper() for c in makes.columns]), 7)
    assert prev.columns == makes.columns and prev.count() == 7
    ts = spark.createDataFrame([("2025-01-01 00:00:00",), ("2025-01-02 00:00:00",), ("2025-01-03 00:00:00",)],
                               "t string").select(F.col("t").cast("timestamp").alias("t"))
    older = filter_by_age(ts, "t", "2025-01-03T00:00:00Z", "older", "1 day", limit=None)
    assert [r.rank for r in older.collect()] == [1, 2]


def test_speed_history_needs_its_stamp(spark, tmp_path):
    log = read_table(spark, data_dir("sf0.001"), "speedband_log")
    assert dict(speed_readings(log).dtypes)["min_speed"] == "int"
    log.drop("logged_at").write.parquet(f"{tmp_path}/speedband_log.parquet")
    try:
        read_table(spark, str(tmp_path), "speedband_log", ("logged_at",))
    except ValueError:
        pass
    else:
        raise AssertionError("a history without stamps must be refused")

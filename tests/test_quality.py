"""Feed health helpers on hand-built records."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadflow.operators.decode import classify_records
from roadflow.operators.quality import archive_duplicate_audit, prior_max


def test_prior_max_matches_a_global_window(spark):
    rng = random.Random(2)
    base = datetime(2025, 1, 1)
    rows = [(i, "t" + str(i % 2), base + timedelta(seconds=rng.randrange(0, 10_000))) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, topic string, arrived_at timestamp")
    got = {r.seq: r.prior_max for r in prior_max(df, "seq", "arrived_at", ["topic"], block=37).collect()}
    w = Window.partitionBy("topic").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.seq: r.m for r in df.select("seq", F.max("arrived_at").over(w).alias("m")).collect()}
    assert got == want


def test_quarantine_reasons(spark):
    # payloads made up for the test, including broken ones
    rows = [
        (1, "traffic_incidents", None),
        (2, "traffic_incidents", '{"Type": "Accident", "Latitude": 1.3'),
        (3, "traffic_incidents", '{"speed": 80}'),
        (4, "traffic_incidents", '{"Type": "Accident", "Message": null}'),
        (5, "traffic_vms", '[1, 2]'),
        (6, "traffic_weather", '{"a": 1}'),
        (7, "traffic_speedbands", '{"LinkID": "1"}'),
        (8, "traffic_images", '{}'),
    ]
    df = spark.createDataFrame(rows, "seq long, topic string, value string")
    got = {r.seq: r.reason for r in classify_records(df).collect()}
    assert got == {1: "null_value", 2: "unparseable", 3: "no_known_field", 4: None, 5: "unparseable",
                   6: "unknown_topic", 7: None, 8: "no_known_field"}


def test_duplicate_audit_tells_lines_apart_without_grouping_their_texts(spark):
    # lines made up for the test
    stamp = "2025-01-01T00:00:00"
    lines = [(stamp, "a", None), (stamp, None, "a"), (stamp, "a", None), (stamp, "", "a"), (None, None, None), (None, None, None)]
    audit = archive_duplicate_audit({"log": spark.createDataFrame(lines, "logged_at string, type string, message string")})
    got = {(str(r.local_date), r.lines, r.distinct_lines, r.repeated_lines) for r in audit.collect()}
    assert got == {("2025-01-01", 4, 3, 1), ("None", 2, 1, 1)}
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("message" in line for line in grouped)

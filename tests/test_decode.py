"""Feed decoders on dirty records: broken, null, off-schema and mistyped payloads."""

from pyspark.sql import functions as F
from datetime import datetime

from roadflow.operators import decode

SCHEMA = "seq long, topic string, value string, arrived_at timestamp"
T0 = datetime(2025, 1, 1, 8, 0, 0, 500000)


def _env(spark, rows):
    return spark.createDataFrame([(i, t, v, T0) for i, (t, v) in enumerate(rows)], SCHEMA)


def test_speed_bands_null_out_broken_payloads(spark):
    # payloads made up for the test
    rows = [
        ("traffic_speedbands", '{"LinkID": "1", "RoadName": "A", "SpeedBand": 5, "MinimumSpeed": "40", '
                               '"MaximumSpeed": "49", "StartLon": "103.8", "StartLat": "1.3", "EndLon": "0", '
                               '"EndLat": null}'),
        ("traffic_speedbands", '{"LinkID": "2", "RoadName": "B", "SpeedBand": 5, "MinimumSpeed": "4'),
        ("traffic_speedbands", '{"speed": 80}'),
        ("traffic_speedbands", None),
        ("traffic_speedbands", '{"LinkID": "3", "SpeedBand": "5", "MinimumSpeed": "9.5", "MaximumSpeed": "x"}'),
        ("traffic_vms", '{"EquipmentID": "V1", "Message": "HELLO"}'),
    ]
    out = {r.seq: r for r in decode.decode_speed_bands(_env(spark, rows)).collect()}
    assert set(out) == {0, 1, 2, 3, 4}
    assert (out[0].link_id, out[0].speed_band, out[0].min_speed, out[0].max_speed) == ("1", 5, 40, 49)
    assert (out[0].start_lon, out[0].end_lon, out[0].end_lat) == (103.8, 0.0, None)
    for seq in (1, 2, 3):
        r = out[seq]
        assert r.link_id is None and r.road_name is None and r.speed_band is None and r.min_speed is None
    assert (out[4].link_id, out[4].speed_band, out[4].min_speed, out[4].max_speed) == ("3", None, 9, None)
    assert out[0].ingested_at == datetime(2025, 1, 1, 8, 0, 0)


def test_signs_drop_empty_but_keep_spaces(spark):
    rows = [("traffic_vms", '{"EquipmentID": "V1", "Message": ""}'),
            ("traffic_vms", '{"EquipmentID": "V1", "Message": " "}'),
            ("traffic_vms", '{"EquipmentID": "V1", "Message": null}'),
            ("traffic_vms", '{"EquipmentID": "V1", "Mess'),
            ("traffic_vms", '{"EquipmentID": "V2", "Message": "SLOW DOWN"}')]
    out = sorted((r.seq, r.message) for r in decode.decode_signs(_env(spark, rows)).collect())
    assert out == [(1, " "), (4, "SLOW DOWN")]


def test_cameras_keep_complete_frames_only(spark):
    good = ('{"camera_id": "1001", "image_url": "u", "latitude": 1.3, "longitude": 103.8, '
            '"img_timestamp": "2024-12-10T00:11:00+08:00"}')
    rows = [("traffic_images", good), ("traffic_images", good),
            ("traffic_images", good.replace('"latitude": 1.3', '"latitude": null')),
            ("traffic_images", good[:40])]
    out = decode.decode_cameras(_env(spark, rows)).collect()
    assert [r.seq for r in out] == [0, 1]
    assert out[0].captured_at == datetime(2024, 12, 9, 16, 11, 0)


def test_incidents_keep_broken_rows_as_nulls(spark):
    rows = [("traffic_incidents", '{"Type": "Accident", "Latitude": 1.3, "Longitude": 103.8, '
                                  '"Message": "(1/1)7:05 Accident on ROAD"}'),
            ("traffic_incidents", '{"Type": "Acc'), ("traffic_incidents", None)]
    out = {r.seq: r for r in decode.decode_incidents(_env(spark, rows)).collect()}
    assert out[0].occurred_at == datetime(2025, 1, 1, 7, 5)
    assert out[0].incident_message == "Accident on ROAD"
    assert out[1].type is None and out[1].message is None and out[2].incident_date is None


def test_only_one_complete_object_counts(spark):
    from roadflow.operators.decode import is_json_object

    values = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False,
              '{"a":1': False, "[1]": False, "": False, None: False}
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert {r[0]: r[1] for r in df.select("value", is_json_object(F.col("value"))).collect()} == values


def test_only_one_complete_json_object_counts(spark):
    # Made-up broken payloads beside sound ones.
    good = ['{}', '{"Type":"a"}', ' {"Type":"it\'s"} ', '{"Type":{"end":1}}']
    bad = [None, "", "5", "[]", '{"Type":"a"', "{'Type':'a'}", '{"Type":"a"} xyz', '{"Type":"a"},"end":1}',
           '{"Type":"a"},"v":{"b":1}', "{\"Type\":'a'}"]
    rows = spark.createDataFrame([(v, v in good) for v in good + bad], "value string, sound boolean")
    assert rows.where(decode.is_json_object(F.col("value")) != F.col("sound")).collect() == []

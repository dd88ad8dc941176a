"""Column functions on hand-built rows, including awkward ones."""

from datetime import datetime

from pyspark.sql import functions as F

from roadflow.functions import labels, messages, numeric
from roadflow.functions.timefns import parse_stamp


def _one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_split_incident_message_variants(spark):
    rows = [
        ("(14/12)9:48 Roadworks on VENMA DRIVE",),
        ("(10/12) 0:58 Accident on ROAD (space after the date)",),
        ("(04/01)07:05 Padded stamp",),
        ("Accident until 6:09 with no stamp",),
        ("(1/1)0:10 first (2/1)11:20  second stamp  ",),
        (None,),
        ("Überfall (3/2)5:07 non-ASCII",),
    ]
    out = _one(spark, rows, "m string", messages.incident_date(F.col("m")), messages.incident_time(F.col("m")),
               messages.incident_body(F.col("m")))
    assert tuple(out[0]) == ("14/12", "9:48", "Roadworks on VENMA DRIVE")
    assert tuple(out[1]) == ("", "0:58", "Accident on ROAD (space after the date)")
    assert tuple(out[2]) == ("04/01", "07:05", "Padded stamp")
    assert tuple(out[3]) == ("", "6:09", "Accident until 6:09 with no stamp")
    assert tuple(out[4]) == ("1/1", "0:10", "first second stamp")
    assert tuple(out[5]) == (None, None, None)
    assert tuple(out[6]) == ("3/2", "5:07", "Überfall non-ASCII")


def test_reported_time_picks_the_nearest_year(spark):
    rows = [
        ("31/12", "23:50", datetime(2025, 1, 1, 0, 5)),    # reported just before the new year
        ("1/1", "0:10", datetime(2024, 12, 31, 23, 55)),   # reported just after, seen before midnight
        ("31/2", "10:00", datetime(2025, 2, 1, 0, 0)),     # impossible date
        ("", "10:00", datetime(2025, 2, 1, 0, 0)),
        ("29/2", "8:00", datetime(2025, 3, 1, 0, 0)),      # only valid in the previous (leap) year
    ]
    out = _one(spark, rows, "d string, t string, ref timestamp_ntz",
               messages.reported_wall_time(F.col("d"), F.col("t"), F.col("ref")).alias("o"))
    assert [r.o for r in out] == [datetime(2024, 12, 31, 23, 50), datetime(2025, 1, 1, 0, 10), None, None,
                                  datetime(2024, 2, 29, 8, 0)]


def test_speed_texts(spark):
    rows = [("40",), ("9.5",), ("x",), ("",), (None,), ("999",), ("-3.7",)]
    out = _one(spark, rows, "s string", numeric.speed_from_text(F.col("s")).alias("v"))
    assert [r.v for r in out] == [40, 9, None, None, None, 999, -3]


def test_stamp_shape(spark):
    rows = [("2024-12-09T16:00:27.673538",), ("2024-12-09T16:00:27",), ("2024-12-09 16:00:27",), ("16:00:27",),
            ("2024-13-09T16:00:27",), (None,)]
    out = _one(spark, rows, "s string", parse_stamp(F.col("s")).alias("t"))
    assert [r.t is not None for r in out] == [True, True, False, False, False, False]


def test_label_scales(spark):
    rows = [(b,) for b in [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]]
    out = _one(spark, rows, "b int", labels.congestion_label(F.col("b")).alias("c"),
               labels.band_color(F.col("b")).alias("k"), *labels.traffic_level(F.col("b")))
    assert [r.c for r in out] == ["Unknown", "Unknown", "Heavy congestion", "Heavy congestion",
                                  "Moderate congestion", "Moderate congestion", "Light to moderate congestion",
                                  "Light to moderate congestion", "Light congestion", "Light congestion", "Unknown"]
    assert [r.k for r in out] == ["black", "black", "green", "yellowgreen", "yellow", "orange", "red", "black",
                                  "black", "black", "black"]
    assert [tuple(r)[2:] for r in out][:4] == [(None, None), ("Heavy Traffic", "red"), ("Heavy Traffic", "red"),
                                               ("Heavy Traffic", "red")]
    assert tuple(out[6])[2:] == ("Moderate Traffic", "orange") and tuple(out[7])[2:] == ("Light Traffic", "green")


def test_half_up_rounding(spark):
    out = _one(spark, [(2.5,), (3.5,), (-2.5,), (None,)], "x double", numeric.round_half_up(F.col("x")).alias("r"))
    assert [r.r for r in out] == [3.0, 4.0, -3.0, None]


def test_fixed_report_year(spark):
    out = _one(spark, [("31/12", "23:50", datetime(2025, 1, 1, 0, 5))], "d string, t string, ref timestamp_ntz",
               messages.reported_wall_time(F.col("d"), F.col("t"), F.col("ref"), year=2025).alias("o"),
               messages.split_incident_message(F.lit("(1/2)3:04 text")).alias("s"))
    assert out[0].o == datetime(2025, 12, 31, 23, 50)
    assert tuple(out[0].s) == ("1/2", "3:04", "text")

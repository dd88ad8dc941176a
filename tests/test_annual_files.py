"""Yearly statistics from CSV files: text survives exactly, and a missing file does not stop the others."""

import csv
import os

from roadflow.plans.history import annual_figures, load_annual_files


def test_text_survives_and_missing_files_are_reported(spark, scratch):
    # Made-up makes with everything that CSV readers tend to change.
    makes = ["Plain", " edges ", 'a "quoted" one', "comma, comma", "two\nlines", "return\r\nfeed", "back\\slash", "Škoda 車", "'", "NULL", ""]
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    with open(os.path.join(files, "cars_make.csv"), "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(["Make", "x", "year", "y"])      # columns are bound by position, not by name
        writer.writerows([(2005 + i, make, "", i if i else None) for i, make in enumerate(makes)])
    with open(os.path.join(files, "road_traffic_condition.csv"), "w", newline="", encoding="utf-8") as out:
        out.write("year,ave_speed_expressway,ave_speed_arterial_roads*,volume\r\n2005,61.5,,7\r\n2005,61.5,,7\r\n")

    tables = os.path.join(scratch, "tables")
    for _ in range(2):      # loading again replaces the tables
        report = {r.dataset: (r.rows_loaded, r.status) for r in load_annual_files(spark, files, tables).collect()}
        assert report == {"cars_make": (11, "loaded"), "mc_make": (0, "missing"), "cars_cc": (0, "missing"),
                          "mc_cc": (0, "missing"), "road_traffic_condition": (2, "loaded"), "annual_traffic_lights": (0, "missing")}
    figures = annual_figures(spark, tables, ["cars_make", "road_traffic_condition"]).collect()
    got = {r.year: (r.category, r.value) for r in figures if r.dataset == "cars_make"}
    assert got == {2005 + i: (make or None, float(i) if i else None) for i, make in enumerate(makes)}
    roads = sorted((r.year, r.category, r.value or 0.0) for r in figures if r.dataset != "cars_make")
    assert roads == [(2005, "ave_speed_arterial_roads", 0.0)] * 2 + [(2005, "ave_speed_expressway", 61.5)] * 2

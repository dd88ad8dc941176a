"""The command-line runner writes a job's result."""

import os

from roadflow.__main__ import main
from testdata import data_dir


def test_runs_a_job_with_parameters(spark, scratch):
    out = os.path.join(scratch, "hot")
    main(["plans.incidents.incident_hotspots", "--data", data_dir("sf0.001"), "--out", out, "--param", "k=2",
          "--param", "min_count=1"])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 2 and sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))

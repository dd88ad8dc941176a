"""Running sums against plain counting, and joins over spans of time without nested loops."""

import random

from pyspark.sql import functions as F

from roadflow.operators.running_sums import sums_before
from roadflow.plans import spatial
from testdata import data_dir


def test_sums_before_equal_plain_sums(spark):
    rng = random.Random(3)
    keys = ["a", "b", None, ""]
    events = [(rng.choice(keys), rng.choice([None, *range(-50, 50)]), rng.randint(0, 9)) for _ in range(300)]
    moments = [(k, t) for k in [*keys, "unseen"] for t in (None, -60, -7, 0, 1, 49, 99)] * 2
    got = sums_before(spark.createDataFrame(events, "key string, t long, n int"),
                      spark.createDataFrame(moments, "key string, t long"), "key", ["n"], block_us=10).collect()
    want = {(k, t): sum(n for key, at, n in events if key == k and at is not None and at < t)
            for k, t in moments if k is not None and t is not None}
    assert len(got) == len(want) and {(r.key, r.t): r.n for r in got} == want


def test_time_span_joins_have_no_nested_loop(spark):
    folder = data_dir("sf0.001")
    for query in (spatial.sign_message_exposure, spatial.incident_type_impact, spatial.incident_sign_response):
        rows = query(spark, folder)
        plan = rows.select(F.struct("*"))._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan

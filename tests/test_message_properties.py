"""Message splitting agrees with a plain regular-expression reading of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow.functions import messages

DATE = re.compile(r"\((\d{1,2}/\d{1,2})\)\d{1,2}:\d{2}")
TIME = re.compile(r"(\d{1,2}:\d{2})")
STAMP = re.compile(r"\(\d{1,2}/\d{1,2}\)\s*\d{1,2}:\d{2}\s*")


def _expected(m):
    if m is None:
        return (None, None, None)
    d, t = DATE.search(m), TIME.search(m)
    return (d.group(1) if d else "", t.group(1) if t else "", STAMP.sub("", m).strip(" "))


stamp = st.builds(lambda d, mo, sp, h, mi: f"({d}/{mo}){sp}{h}:{mi:02d}",
                  st.sampled_from(["1", "9", "04", "31"]), st.sampled_from(["1", "12", "02"]),
                  st.sampled_from(["", " ", "  "]), st.sampled_from(["0", "7", "23", "09"]),
                  st.integers(0, 59))
words = st.sampled_from(["Accident on", "ROAD", "Überfall", "until 6:09", "  ", "(towards X)", "1234:567"])
message = st.one_of(st.none(), st.lists(st.one_of(stamp, words), max_size=6).map(" ".join))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=25))
def test_split_matches_regex_rules(spark, msgs):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "i int, m string")
    out = df.select("i", messages.incident_date(F.col("m")).alias("d"), messages.incident_time(F.col("m")).alias("t"),
                    messages.incident_body(F.col("m")).alias("b")).collect()
    got = {r.i: (r.d, r.t, r.b) for r in out}
    assert got == {i: _expected(m) for i, m in enumerate(msgs)}

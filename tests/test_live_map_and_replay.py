"""The live map and replayed responses do not depend on how the feed is split, nor on restarts."""

from pyspark.sql import functions as F

from roadflow.plans import serving
from roadflow.sources.feeds import read_feed
from roadflow.sources.tables import table_path
from roadflow.streaming import ingest, live_map
from testdata import data_dir


def test_live_map_is_the_same_for_any_split(spark, scratch):
    path = data_dir("odd")
    want = sorted(map(repr, serving.live_map_stream(spark, path).collect()))
    feed = read_feed(spark, "parquet", table_path(path, "feed_envelope"), stream=False)
    for part in (2, 0, 1):  # not even in the order of arrival
        feed.where(F.col("seq") % 3 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        ingest.await_all([live_map.start_live_map(read_feed(spark, "parquet", f"{scratch}/feed"), f"{scratch}/map")])
    assert want and sorted(map(repr, live_map.live_map(spark, f"{scratch}/map").collect())) == want
